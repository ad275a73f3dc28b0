"""Document fingerprints from closed syncmers.

A window of ``K`` bytes is an anchor when the smallest of its inner strings of
``S`` bytes is the first or the last one. That depends on the window alone, so
a passage yields the same anchors in any document. A fingerprint keeps the
anchors with the smallest hashes, with their positions, and two fingerprints
are alike as far as their anchors match in the same order.
"""

from __future__ import annotations

import hashlib
from bisect import bisect_left
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hedonic.llm.arrow import mix, slices, utf8

K, S = 20, 8
# Anchors that a fingerprint keeps; the error of a likeness is about 1/sqrt(ANCHORS).
ANCHORS = 96
ANCHOR = np.dtype([("hash", "<u4"), ("at", "<u4")])


def syncmers(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Starts and 64-bit hashes of the closed syncmers of a byte string."""
    if len(data) < K:
        return np.zeros(0, np.int64), np.zeros(0, np.uint64)
    data = np.ascontiguousarray(data)
    words = np.ndarray(len(data) - S + 1, "<u8", buffer=data, strides=(1,)).copy()
    inner = mix(words)
    low, width, span = inner, 1, K - S + 1
    while 2 * width <= span:
        low, width = np.minimum(low[:-width], low[width:]), 2 * width
    if width < span:
        low = np.minimum(low[:len(inner) - span + 1], low[span - width:])
    n = len(low)
    starts = np.flatnonzero((inner[:n] == low) | (inner[span - 1:] == low))
    hashes = mix(inner[starts] ^ (inner[starts + K - S] * np.uint64(0x9E3779B97F4A7C15))
                 ^ (inner[starts + (K - S) // 2] << np.uint64(1)))
    return starts, hashes


def fingerprints(data: np.ndarray, offsets: np.ndarray) -> list[np.ndarray]:
    """A fingerprint (sorted by hash) for each text of a byte buffer.

    A text of fewer than ``K`` bytes has one anchor, the whole text; an empty
    one has none.
    """
    starts, hashes = syncmers(data)
    first = np.searchsorted(starts, offsets[:-1])
    last = np.searchsorted(starts, np.maximum(offsets[1:] - K + 1, offsets[:-1]))
    found = []
    for i, (a, b) in enumerate(zip(first, last, strict=True)):
        begin, end = offsets[i], offsets[i + 1]
        if a == b:
            # No window, or none of a text that has no anchor: the text itself.
            whole = hashlib.blake2b(data[begin:end].tobytes(), digest_size=4).digest()
            row = np.zeros(int(end > begin), ANCHOR)
            row["hash"] = np.frombuffer(whole, "<u4")[:len(row)]
            found.append(row)
            continue
        names = (hashes[a:b] >> np.uint64(32)).astype(np.uint32)
        names, at = np.unique(names, return_index=True)
        row = np.zeros(min(len(names), ANCHORS), ANCHOR)
        row["hash"] = names[:ANCHORS]
        row["at"] = starts[a:b][at[:ANCHORS]] - begin
        found.append(row)
    return found


def likeness(one: np.ndarray, other: np.ndarray) -> float:
    """How alike two fingerprints are, from 0 to 1.

    Of the smallest hashes of both together, as many as a fingerprint keeps,
    the share that both hold in the same order of position. Two empty texts are
    alike; an empty and another text are not.
    """
    if not len(one) or not len(other):
        return float(len(one) == len(other))
    union = np.union1d(one["hash"], other["hash"])[:ANCHORS]
    _, a, b = np.intersect1d(one["hash"], other["hash"], assume_unique=True, return_indices=True)
    within = one["hash"][a] <= union[-1]
    a, b = a[within], b[within]
    order = other["at"][b][np.argsort(one["at"][a], kind="stable")]
    if len(order) > 1 and (order[1:] < order[:-1]).any():
        rising: list[int] = []
        for at in order.tolist():
            k = bisect_left(rising, at)
            rising[k:k + 1] = [at]
        return len(rising) / len(union)
    return len(order) / len(union)


def encoded(fingerprint: np.ndarray) -> str:
    """A fingerprint as hexadecimal text, 16 digits an anchor."""
    return fingerprint.tobytes().hex()


def decoded(text: str) -> np.ndarray:
    return np.frombuffer(bytes.fromhex(text), ANCHOR)


def fingerprint(text: Column) -> Column:
    """Fingerprints of a text column as hexadecimal text; null counts as empty."""

    @F.arrow_udf("string")
    def rows(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in texts:
            yield pa.array([encoded(f) for part in slices(batch) for f in fingerprints(*utf8(part))], pa.string())

    return rows(text)


def with_next(documents: DataFrame) -> DataFrame:
    """Documents (doc_id, text) dealt into runs of descending id, in order.

    Adds ``run`` and ``carried``: a run ends with a carried copy of the document
    that follows its last one, so every document meets its next one in its own
    task. The last run is followed by the first document of all. Bounds of the
    runs come from quantiles of the ids; only they and a highest id for each run
    reach the driver. Rows without id come last; rows of one id are in the order
    of their texts.
    """
    spark = documents.sparkSession
    # Ids decide the order; as doubles, which may be equal for close ids, they only
    # decide the run.
    key = F.coalesce(F.col("doc_id").cast("long"), F.lit(-2 ** 63))
    rows = documents.select(F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).alias("text"),
                            key.alias("rank"), key.cast("double").alias("place"))
    runs = 4 * int(spark.conf.get("spark.sql.shuffle.partitions"))
    cuts = rows.approxQuantile("place", [i / runs for i in range(1, runs)], 0.25 / runs)
    splits = [-float("inf"), *sorted(set(cuts) or {0.0}), float("inf")]
    bucketed = Bucketizer(splits=splits, inputCol="place", outputCol="run").transform(rows)
    tops = {r.run: r.top for r in bucketed.groupBy("run").agg(F.max("rank").alias("top")).collect()}
    order = sorted(tops, reverse=True)
    # The head of each run also goes to the run before it; that of the first run to the last.
    carried = [(tops[b], a) for a, b in zip(order, order[1:] + order[:1], strict=True)]
    heads = spark.createDataFrame(carried, "rank long, before double")
    own = F.struct("run", F.lit(False).alias("carried"))
    other = F.struct(F.col("before").alias("run"), F.lit(True).alias("carried"))
    return (bucketed.join(F.broadcast(heads), "rank", "left")
            .select("doc_id", "text", "rank", F.explode(
                F.when(F.col("before").isNull(), F.array(own)).otherwise(F.array(own, other))).alias("to"))
            .select("doc_id", "text", "rank", "to.run", "to.carried")
            .repartition("run").sortWithinPartitions("run", "carried", F.desc("rank"), "text")
            .drop("rank"))


def compare_edited(documents: DataFrame) -> DataFrame:
    """Fingerprint each document and a copy whose second half is overwritten.

    The last half of a text's characters gives way to the first as many of the
    next document in descending order of id. The result holds both fingerprints,
    a checksum of the edited text, and the likeness of the document to its edited
    text and to the next document. A null text is empty, and an empty table gives an empty table.
    """
    schema = ("doc_id bigint, n_chars bigint, edited_sha256 string, fingerprint string, "
              "edited_fingerprint string, near_edited double, near_next double")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = None  # a document that waits for the next one: run, id, text, fingerprint
        over = None  # the run whose carried document has been used
        for batch in batches:
            at = 0
            for part in slices(batch.column("text")):
                own = batch.slice(at, len(part))
                at += len(part)
                ready = []
                for doc, name, carried, text, found in zip(
                        own.column("doc_id").to_pylist(), own.column("run").to_pylist(),
                        own.column("carried").to_pylist(), part.to_pylist(), fingerprints(*utf8(part)), strict=True):
                    if name == over:
                        continue  # further documents that share the carried id
                    if held:
                        half = len(held[1]) // 2
                        ready.append((*held, held[1][:len(held[1]) - half] + text[:half], found))
                    held = None if carried else (doc, text, found)
                    over = name if carried else None
                if ready:
                    yield rows(ready)

    def rows(ready: list[tuple]) -> pa.RecordBatch:
        edited = [e for *_, e, _ in ready]
        found = [f for part in slices(pa.array(edited, pa.large_string())) for f in fingerprints(*utf8(part))]
        return pa.record_batch([
            pa.array([r[0] for r in ready], pa.int64()), pa.array([len(r[1]) for r in ready], pa.int64()),
            pa.array([hashlib.sha256(e.encode()).hexdigest() for e in edited]),
            pa.array([encoded(r[2]) for r in ready]), pa.array([encoded(f) for f in found]),
            pa.array([likeness(r[2], f) for r, f in zip(ready, found, strict=True)], pa.float64()),
            pa.array([likeness(r[2], r[4]) for r in ready], pa.float64())],
            names=["doc_id", "n_chars", "edited_sha256", "fingerprint", "edited_fingerprint", "near_edited", "near_next"])

    return with_next(documents).mapInArrow(run, schema)


def document_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprints of all documents, each compared with an edited text."""
    return compare_edited(spark.read.parquet(f"{data_dir}/documents.parquet"))
