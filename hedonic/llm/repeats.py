"""Removal of long passages that stand more than once in a corpus.

A byte goes when a string of ``LENGTH`` bytes that covers it also starts
elsewhere. Equal strings hold the same smallest inner string of ``INNER`` bytes,
their anchor, so strings are compared with others of their anchor only.

Where all places of an anchor read the same, every string there is repeated.
The others are compared through a Burrows-Wheeler transform of their texts.
Its suffixes start out as one interval of common prefix 0. Each round extends
all intervals backwards by a byte, which yields the borders of the next longer
common prefix, and stops at ``LENGTH``: suffixes with no border between them
then share that many bytes.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hedonic.llm.arrow import mix, slices, utf8
from hedonic.llm.words import BASE, powers
from hedonic.session import run_folder

LENGTH = 200
INNER = 100
# An anchor with more different texts than this is dealt out again by anchors
# that are only SLACK bytes shorter than a string, so that no task has to hold
# all of them.
MOST_VARIANTS = 20_000
SLACK = 4
# Texts are transformed in blocks of about this size, each of whole anchors.
TRANSFORM_BYTES = 1 << 20
# What one task transforms in all is about this much at most; it takes a minute.
TASK_BYTES = 32 << 20


def sliding(values: np.ndarray, width: int, pick: np.ufunc) -> np.ndarray:
    """The least or greatest value (as ``pick`` says) of each ``width`` in a row."""
    out, have = values, 1
    while 2 * have <= width:
        out, have = pick(out[:-have], out[have:]), 2 * have
    if have < width:
        end = len(values) - width + 1
        out = pick(out[:end], out[width - have:][:end])
    return out


def anchored(data: np.ndarray, offsets: np.ndarray, length: int, inner: int) -> tuple[np.ndarray, ...]:
    """Runs of neighbouring strings of ``length`` bytes with the same anchor.

    Returns for each run the anchor, a hash of all its bytes, its text, the
    position of its first string there, how many strings it has, and whether
    the anchor may stand in it twice, so that its own strings may be equal.
    """
    starts = offsets[1:] - length + 1
    some = starts > offsets[:-1]
    if not some.any():
        return tuple(np.zeros(0, t) for t in (np.uint64, np.uint64, np.int64, np.int64, np.int64, bool))
    n, width = len(data), length - inner + 1
    room = 1 << max(16, (n - 1).bit_length())
    back = powers(room, pow(BASE, -1, 1 << 64))
    total = np.zeros(n + 1, np.uint64)
    np.cumsum(mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(BASE))[data] * powers(room, BASE)[:n], out=total[1:])
    hashes = mix((total[inner:] - total[:-inner]) * back[:n - inner + 1])
    least = sliding(hashes, width, np.minimum)
    # Strings that lie within one text, and where a run of them begins.
    edge = np.zeros(len(least) + 1, np.int8)
    edge[offsets[:-1][some]] += 1
    edge[starts[some]] -= 1
    inside = np.cumsum(edge[:-1], dtype=np.int8) > 0
    new = inside.copy()
    new[1:] &= (least[1:] != least[:-1]) | (edge[1:-1] != 0) | ~inside[:-1]
    new[offsets[:-1][some]] = True
    first = np.flatnonzero(new)
    text = np.searchsorted(offsets, first, side="right") - 1
    count = np.minimum(np.append(first[1:], len(least)), starts[text]) - first
    # Inner strings that are the least of some string, where two in a row are equal.
    padded = np.concatenate([np.zeros(width - 1, np.uint64), least, np.zeros(width - 1, np.uint64)])
    chosen = np.flatnonzero(hashes == sliding(padded, width, np.maximum))
    pair = np.flatnonzero(hashes[chosen[1:]] == hashes[chosen[:-1]])
    near = np.zeros(len(first) + 1, np.int64)
    np.add.at(near, np.maximum(np.searchsorted(first, chosen[pair] - width, side="right") - 1, 0), 1)
    np.add.at(near, np.searchsorted(first, chosen[pair + 1], side="right"), -1)
    variant = mix((total[first + count + length - 1] - total[first]) * back[first] + count.astype(np.uint64))
    return least[first], variant, text, first - offsets[text], count, np.cumsum(near[:-1]) > 0


def anchor_runs(texts: DataFrame, length: int) -> DataFrame:
    """The runs of all ``texts`` (key, text). A task names the runs of a text
    twice at most, however many copies of it there are."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: dict[int, int] = {}
        for batch in batches:
            at, keys = 0, batch.column(0).to_numpy()
            for part in slices(batch.column(1)):
                own = keys[at:at + len(part)]
                at += len(part)
                anchor, variant, text, start, count, twice = anchored(*utf8(part), length, length // 2)
                new = np.zeros(len(own), bool)
                for i, key in enumerate(own.tolist()):
                    seen[key] = seen.get(key, 0) + 1
                    new[i] = seen[key] <= 2
                keep = new[text]
                yield pa.record_batch(
                    [anchor.view(np.int64)[keep], variant.view(np.int64)[keep], own[text][keep],
                     start.astype(np.int32)[keep], count.astype(np.int32)[keep], pa.array(twice[keep])],
                    names=["anchor", "variant", "key", "start", "strings", "twice"])

    return texts.mapInArrow(run, "anchor long, variant long, key long, start int, strings int, twice boolean")


def transform(data: np.ndarray, depth: int) -> np.ndarray:
    """The Burrows-Wheeler transform of a byte string taken as a ring, as the
    order of its suffixes by ``depth`` bytes at least.

    Ranks by 5 bytes are doubled: two ranks in a row order twice the length.
    """
    n, bits = len(data), 21
    places = np.arange(n)
    first, second = np.zeros(n, np.int64), data.astype(np.int64)
    for k in range(1, 5):
        byte = np.roll(data, -(k % n)).astype(np.int64)
        first, second = (first, second << 8 | byte) if k < 2 else (first << 8 | byte, second)
    # The first two bytes, then the other three.
    first, second, known = second, first, 5
    while True:
        if n < 1 << bits and known > 5:
            # Two ranks and a place fit in one number, and numbers sort fastest.
            order = np.sort(first << 2 * bits | second << bits | places) & (1 << bits) - 1
        elif n < 1 << bits:
            order = np.sort(first << 24 + bits | second << bits | places) & (1 << bits) - 1
        else:
            order = np.lexsort((second, first))
        one, other = first[order], second[order]
        first = np.zeros(n, np.int64)
        first[order] = np.cumsum(np.concatenate([[False], (one[1:] != one[:-1]) | (other[1:] != other[:-1])]))
        if known >= depth or first[order[-1]] == n - 1:
            return order
        second = np.roll(first, -(known % n))
        known *= 2


def common_prefixes(data: np.ndarray, order: np.ndarray, length: int) -> np.ndarray:
    """Intervals of suffixes, in ``order``, that share their first ``length`` bytes.

    Returns where its interval begins for each place in the order. The suffix at
    a place continues at its ``tail``. Two neighbours share a byte more than their
    tails do, so a border between two tails becomes one between the neighbours in
    the next round. Only what continues in an interval that was split in one
    round is looked at in the next.
    """
    n = len(order)
    last = data[order - 1]
    tail = np.argsort(last, kind="stable")
    before = np.empty(n, np.int64)
    before[tail] = np.arange(n)
    border = np.ones(n + 1, bool)
    border[1:n] = last[tail[1:]] != last[tail[:-1]]
    places, ends = np.arange(n), np.full(n, n)
    begin = np.zeros(n, np.int64)
    for shared in range(1, length + 1):
        # ``places`` are those of all intervals with new borders, in order.
        starts = np.flatnonzero(border[places])
        begin[places] = np.repeat(places[starts], np.diff(np.append(starts, len(places))))
        ends[places[starts]] = places[starts] + np.diff(np.append(starts, len(places)))
        if shared == length:
            break
        found = before[places]
        found = found[~border[found]]
        found = found[begin[tail[found - 1]] != begin[tail[found]]]
        if not len(found):
            break
        border[found] = True
        split = np.unique(begin[found])
        sizes = ends[split] - split
        places = np.repeat(split - np.cumsum(sizes) + sizes, sizes) + np.arange(sizes.sum())
    return begin


def repeated_strings(data: np.ndarray, starts: np.ndarray, weights: np.ndarray, length: int) -> np.ndarray:
    """Which of the strings of ``length`` bytes at ``starts`` are repeated: their
    interval has a weight of two or more."""
    order = transform(data, length)
    at = np.zeros(len(data), np.int32)
    at[order] = common_prefixes(data, order, length)
    return np.bincount(at[starts], weights)[at[starts]] >= 2


def compare_variants(runs: DataFrame, length: int) -> DataFrame:
    """The repeated strings of ``runs`` (part, anchor, variant, base, strings,
    weight, bytes), compared within each part: anchor, variant, and the first and
    number of neighbouring repeated strings."""

    def compared(table: pa.Table) -> pa.RecordBatch:
        anchor, variant, base, count, weight = (table[c].to_numpy() for c in ("anchor", "variant", "base", "strings", "weight"))
        texts = [x.as_buffer() for x in table["bytes"]]
        data = np.concatenate([np.frombuffer(x, np.uint8) for x in texts])
        begin = np.concatenate([[0], np.cumsum([len(x) for x in texts])])[:-1]
        owner = np.repeat(np.arange(len(count)), count)
        inner = np.arange(len(owner)) - np.repeat(np.cumsum(count) - count, count)
        found = repeated_strings(data, begin[owner] + inner, weight[owner], length)
        owner, inner = owner[found], inner[found]
        new = np.ones(len(owner), bool)
        new[1:] = (owner[1:] != owner[:-1]) | (inner[1:] != inner[:-1] + 1)
        first = np.flatnonzero(new)
        return pa.record_batch(
            [anchor[owner[first]], variant[owner[first]], (base[owner[first]] + inner[first]).astype(np.int32),
             np.diff(np.append(first, len(owner))).astype(np.int32)], names=["anchor", "variant", "first", "number"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Parts arrive one after the other and are compared some at a time."""
        held: list[pa.RecordBatch] = []
        for batch in batches:
            while batch.num_rows:
                _, starts = utf8(batch["bytes"].cast(pa.large_binary()).view(pa.large_string()))
                room = TRANSFORM_BYTES - sum(b["bytes"].nbytes for b in held)
                part = batch["part"].to_numpy()
                edges = np.flatnonzero(np.append(part[1:] != part[:-1], False)) + 1
                if held and held[-1]["part"][-1].as_py() != part[0]:
                    edges = np.concatenate([[0], edges])
                full = edges[starts[edges] >= room]
                if not len(full):
                    held.append(batch)
                    break
                table = pa.Table.from_batches([*held, batch.slice(0, full[0])])
                yield compared(table.combine_chunks())
                held, batch = [], batch.slice(full[0])
        if held:
            yield compared(pa.Table.from_batches(held).combine_chunks())

    size = runs.agg(F.sum(F.length("bytes"))).first()[0] or 0
    tasks = max(int(runs.sparkSession.conf.get("spark.sql.shuffle.partitions")), -(-size // TASK_BYTES))
    return (runs.repartition(tasks, "part").sortWithinPartitions("part")
            .mapInArrow(run, "anchor long, variant long, first int, number int"))


def dealt_again(runs: DataFrame, length: int, inner: int) -> DataFrame:
    """Runs cut up by longer anchors, which become their parts."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for r in batch.to_pylist():
                data = np.frombuffer(r["bytes"], np.uint8)
                part, _, _, start, count, _ = anchored(data, np.array([0, len(data)]), length, inner)
                rows += [r | {"part": p, "base": r["base"] + s, "strings": n, "bytes": r["bytes"][s:s + n + length - 1]}
                         for p, s, n in zip(part.view(np.int64).tolist(), start.tolist(), count.tolist(), strict=True)]
            yield pa.RecordBatch.from_pylist(rows, schema=batch.schema)

    return runs.mapInArrow(run, runs.schema)


def repeated_passages(texts: DataFrame, length: int = LENGTH, most_variants: int = MOST_VARIANTS) -> DataFrame:
    """The repeated strings of ``texts`` (key, text) as key and ``found``, a list
    of first and number of neighbouring ones. Rows with one key have one text."""
    spark, folder = texts.sparkSession, run_folder(texts.sparkSession, "repeats")
    whole = Window.partitionBy("anchor")
    (anchor_runs(texts, length)
     .withColumn("places", F.count("*").over(whole))
     .withColumn("same", F.min("variant").over(whole) == F.max("variant").over(whole))
     .where("places > 1 OR twice").withColumn("same", F.expr("same AND places > 1"))
     .drop("places", "twice").write.parquet(f"{folder}/runs"))
    runs = spark.read.parquet(f"{folder}/runs")
    varied = runs.where("NOT same")
    one = (varied.groupBy("anchor", "variant")
           .agg(F.min(F.struct("key", "start", "strings")).alias("at"), F.least(F.count("*"), F.lit(2)).alias("weight"))
           .select("anchor", "variant", "weight", "at.*"))
    content = F.expr(f"substring(CAST(text AS BINARY), start + 1, strings + {length - 1})")
    (texts.join(one, "key").select(
        F.col("anchor").alias("part"), "anchor", "variant", F.lit(0).alias("base"), "strings", "weight",
        content.alias("bytes")).dropDuplicates(["anchor", "variant"]).write.parquet(f"{folder}/variants"))
    variants = spark.read.parquet(f"{folder}/variants")
    crowded = variants.groupBy("anchor").count().where(F.col("count") > most_variants).select("anchor")
    parts = variants.join(crowded, "anchor", "left_anti").select(variants.columns).unionAll(
        dealt_again(variants.join(crowded, "anchor", "left_semi").select(variants.columns), length, length - SLACK))
    compare_variants(parts, length).write.parquet(f"{folder}/found")
    found = spark.read.parquet(f"{folder}/found")
    return (runs.where("same").select("key", F.col("start").alias("first"), F.col("strings").alias("number"))
            .unionAll(varied.join(found, ["anchor", "variant"])
                      .select("key", (F.col("start") + F.col("first")).alias("first"), "number"))
            .groupBy("key").agg(F.collect_set(F.struct("first", "number")).alias("found")))


def remove_repeats(documents: DataFrame, length: int = LENGTH, most_variants: int = MOST_VARIANTS) -> DataFrame:
    """Take repeated passages out of ``documents`` (doc_id, text).

    Returns doc_id, n_bytes, n_removed, n_spans and kept, the bytes that are
    left. A null text is empty. Strings are judged on the texts as they came, so
    all copies of a passage go. Rows that share an id stay separate rows.
    """

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, removed, spans, kept = [], [], [], []
            for text, found in zip(batch.column(1), batch.column(2), strict=True):
                data = text.as_buffer().to_pybytes() if text.is_valid else b""
                pieces, at, count, gone = [], 0, 0, 0
                end = -1
                for r in sorted((x["first"], x["number"]) for x in found.as_py() or ()):
                    if r[0] > end:
                        pieces.append(data[at:r[0]])
                        count += 1
                        gone += r[1] + length - 1
                        end = at = r[0] + r[1] + length - 1
                    elif (new := r[0] + r[1] + length - 1) > end:
                        gone += new - end
                        end = at = new
                pieces.append(data[at:])
                sizes.append(len(data))
                removed.append(gone)
                spans.append(count)
                kept.append(b"".join(pieces))
            yield pa.record_batch([batch.column(0), *(pa.array(x, pa.int64()) for x in (sizes, removed, spans)),
                                   pa.array(kept, pa.binary())], names=["doc_id", "n_bytes", "n_removed", "n_spans", "kept"])

    texts = documents.select(F.col("doc_id").cast("long"), "text", F.xxhash64("text").alias("key"))
    found = repeated_passages(texts.select("key", "text"), length, most_variants)
    return (texts.join(found, "key", "left").select("doc_id", "text", "found")
            .mapInArrow(cut, "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary"))


def documents_without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of each document without repeated passages of 200 bytes."""
    return remove_repeats(spark.read.parquet(f"{data_dir}/documents.parquet")).select(
        "doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
