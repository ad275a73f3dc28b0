"""Helpers for functions that work on tables and Arrow batches of texts."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

# Texts are handled in slices of about this many bytes, so that working arrays
# stay small whatever the batch that Spark hands over.
SLICE_BYTES = 1 << 20


def utf8(array: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of a string array, without a copy, and where each text starts
    (one more entry than texts). A null has no bytes."""
    if len(array) == 0:
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    wide = pa.types.is_large_string(array.type)
    _, offsets, data = array.buffers()
    width = np.int64 if wide else np.int32
    starts = np.frombuffer(offsets, width)[array.offset:array.offset + len(array) + 1].astype(np.int64)
    raw = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    return raw[starts[0]:starts[-1]], starts - starts[0]


def slices(array: pa.Array, limit: int = SLICE_BYTES) -> Iterator[pa.Array]:
    """Consecutive slices of about ``limit`` bytes, each of one text at least."""
    _, starts = utf8(array)
    at = 0
    while at < len(array):
        end = int(np.searchsorted(starts, starts[at] + limit, side="right")) - 1
        end = min(max(end, at + 1), len(array))
        yield array.slice(at, end - at)
        at = end


def unused(frame: DataFrame, name: str) -> str:
    """``name``, or a longer one where the frame has such a column."""
    taken = {c.lower() for c in frame.columns}
    while name.lower() in taken:
        name += "_"
    return name


def mix(values: np.ndarray) -> np.ndarray:
    """Scramble unsigned 64-bit integers; equal values stay equal."""
    values = values ^ (values >> np.uint64(32))
    values = values * np.uint64(0xD6E8FEB86659FD93)
    values = values ^ (values >> np.uint64(32))
    values = values * np.uint64(0xD6E8FEB86659FD93)
    return values ^ (values >> np.uint64(32))
