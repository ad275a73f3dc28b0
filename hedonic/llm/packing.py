"""Packing of tokenised documents into training sequences of fixed length.

Packing is hierarchical. Tasks first pack their own share of the pieces by best
fit and set aside the sequences that are nearly full. The underfull ones go on
as items of the next round, which mixes them over fewer tasks and packs them
again, until a round no longer saves anything.
"""

from __future__ import annotations

import json
import os
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hedonic.session import run_folder

# How byte-level BPE splits a text before merging; the possessive groups match
# the same pieces as plain ones and never go back.
SPLIT = r"""'(?:[sdmt]|ll|ve|re)| ?\p{L}++| ?\p{N}++| ?[^\s\p{L}\p{N}]++|\s++$|\s+(?!\S)|\s"""
VOCABULARY = "byte_bpe_50k.json"

# Sequences this full are final. The rest may take further pieces.
FULL_SHARE = 0.998
# Items that one task packs. Rounds use as many tasks as this needs.
ITEMS_PER_TASK = 200_000
# Packing ends after a round that saves less than this share of the sequences.
LEAST_SAVING = 0.001

PIECE = "struct<doc_id:bigint,piece:int,start:bigint,length:bigint,ids_crc32:bigint>"
PIECE_ARROW = pa.struct([("doc_id", pa.int64()), ("piece", pa.int32()), ("start", pa.int64()),
                         ("length", pa.int64()), ("ids_crc32", pa.int64())])


def byte_names() -> dict[str, int]:
    """The character by which byte-level vocabularies write each byte: printable
    ones stand for themselves, the others for code points from 256 on."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    rest = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(rest)}


def encoder(vocabulary: str) -> tiktoken.Encoding:
    """A byte-level BPE encoder from the text of a tokenizer's JSON file.

    Ids are in order of merging, so they serve as merge ranks. The name of a
    special token in a text is that token.
    """
    spec = json.loads(vocabulary)
    names, special = byte_names(), {t["content"]: t["id"] for t in spec.get("added_tokens", [])}
    ranks = {bytes(names[c] for c in token): i
             for token, i in spec["model"]["vocab"].items() if token not in special}
    return tiktoken.Encoding("byte-bpe", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens=special)


def pieces(ids: np.ndarray, capacity: int) -> list[tuple[int, int, int, int]]:
    """Cut ids into (piece, start, length, checksum). Only documents over
    ``capacity`` are cut; then the first piece takes the odd length."""
    ids = ids.astype("<u4", copy=False)
    first = len(ids) % capacity or min(len(ids), capacity)
    cuts = [0, *range(first, len(ids) + 1, capacity)]
    return [(k, a, b - a, zlib.crc32(ids[a:b].tobytes())) for k, (a, b) in enumerate(zip(cuts, cuts[1:], strict=False))]


def tokenize(documents: DataFrame, vocabulary: str, capacity: int, end_id: int) -> DataFrame:
    """One row per piece of each document (doc_id, text). A null text is empty:
    it holds only the end mark. ``vocabulary`` is the tokenizer's JSON text."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = encoder(vocabulary)
        for batch in batches:
            rows = []
            for doc, text in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
                ids = np.append(own.encode_to_numpy(text.as_py() or "", allowed_special="all"), end_id)
                rows += [(doc, *p) for p in pieces(ids, capacity)]
            columns = zip(*rows, strict=True) if rows else [[]] * 5
            arrays = [pa.array(c, f.type) for c, f in zip(columns, PIECE_ARROW, strict=True)]
            yield pa.record_batch(arrays, names=[f.name for f in PIECE_ARROW])

    return documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, PIECE[7:-1].replace(":", " "))


def best_fit(sizes: list[int], capacity: int) -> list[list[int]]:
    """Positions of ``sizes`` in bins: largest first, each into the open bin that
    it fills best. The room that open bins have is kept as bits of one integer,
    so the best bin is the lowest bit at or above the size."""
    bins: list[list[int]] = []
    by_room: list[list[int]] = [[] for _ in range(capacity + 1)]
    rooms = 0
    for i in sorted(range(len(sizes)), key=lambda i: -sizes[i]):
        size = sizes[i]
        fitting = rooms >> size
        if fitting:
            room = size + (fitting & -fitting).bit_length() - 1
            b = by_room[room].pop()
            if not by_room[room]:
                rooms ^= 1 << room
            bins[b].append(i)
        else:
            room, b = capacity, len(bins)
            bins.append([i])
        if left := room - size:
            by_room[left].append(b)
            rooms |= 1 << left
    return bins


def pack_round(bins: DataFrame, tasks: int, capacity: int) -> DataFrame:
    """Pack bins (fill, members) as items into fuller bins, task by task."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = list(batches)
        if not held:
            return
        table = pa.Table.from_batches(held).combine_chunks()
        fills, members = table["fill"].to_pylist(), table["members"].combine_chunks()
        packed = best_fit(fills, capacity)
        for at in range(0, len(packed), 10_000):
            part = packed[at:at + 10_000]
            taken = members.take(pa.array([i for b in part for i in b], pa.int64()))
            items = taken.flatten()
            per_item = np.diff(taken.offsets.to_numpy())
            ends = np.cumsum([len(b) for b in part])
            offsets = np.concatenate([[0], np.cumsum(per_item)])[np.concatenate([[0], ends])]
            yield pa.record_batch(
                [pa.array([sum(fills[i] for i in b) for b in part], pa.int64()),
                 pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), items)], names=["fill", "members"])

    return bins.repartition(tasks).mapInArrow(run, f"fill bigint, members array<{PIECE}>")


def pack(documents: DataFrame, vocabulary: str, capacity: int = 2048, end_id: int = 0) -> DataFrame:
    """Pack whole documents (doc_id, text) into sequences of ``capacity`` ids.

    Returns a row per piece: doc_id, piece, start, length, ids_crc32,
    sequence_id, offset. Each row of ``documents`` is packed, repeated rows and
    null ids too; no documents give no rows. Rounds are written to the shared
    checkpoint folder, so a lost executor costs its own tasks only.
    """
    spark = documents.sparkSession
    folder = run_folder(spark, "packing")
    tokenize(documents, vocabulary, capacity, end_id).write.parquet(f"{folder}/pieces")
    piece = F.struct("doc_id", "piece", "start", "length", "ids_crc32")
    current = spark.read.parquet(f"{folder}/pieces").select(
        F.col("length").alias("fill"), F.array(piece).alias("members"))
    full = F.col("fill") >= int(capacity * FULL_SHARE)
    done = [current.where(full)]
    current = current.where(~full)
    count, level = current.count(), 0
    while count:
        tasks = -(-count // ITEMS_PER_TASK)
        path = f"{folder}/round-{level}"
        pack_round(current, tasks, capacity).write.parquet(path)
        packed = spark.read.parquet(path)
        left = packed.where(~full).count()
        saved, count, level = count - packed.count(), left, level + 1
        if tasks == 1 or saved < LEAST_SAVING * (saved + left):
            done.append(packed)
            break
        done.append(packed.where(full))
        current = packed.where(~full)
    sequences = done[0]
    for part in done[1:]:
        sequences = sequences.unionAll(part)
    before = F.expr("aggregate(slice(members, 1, at), 0L, (sum, m) -> sum + m.length)")
    return (sequences.withColumn("sequence_id", F.monotonically_increasing_id())
            .select("sequence_id", "members", F.posexplode("members").alias("at", "one"))
            .select("one.*", "sequence_id", before.alias("offset")))


def read_vocabulary(path: str | None = None) -> str:
    """The text of a tokenizer file; by default the one in ``TOKENIZER_DIR``."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY), encoding="utf-8") as file:
        return file.read()


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents packed into training sequences of 2,048 tokens."""
    return pack(spark.read.parquet(f"{data_dir}/documents.parquet"), read_vocabulary())
