"""The trie of conversations: which beginnings they share, and what that saves.

A node stands for a distinct sequence of first turns. Every prefix has a digest,
and a count-min sketch counts the digests of all prefixes. It never counts too
few, so an estimate of one proves that a prefix belongs to one conversation.
What follows such a prefix is a single path, and the task that reads the
conversation emits it. Only prefixes that may be shared are shuffled and grouped
exactly; a sketch that is too small costs time, never a result.

Sums over subtrees need no walk through the levels. The smallest member of a node
is also the smallest of its nodes further down the same conversation, so nodes
with one smallest member form a chain. A chain adds up its own nodes and hands
one total to each prefix above it.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from hashlib import blake2b

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hedonic.session import run_folder

# Rows of the sketch, and the bounds of their width. Counters stop at 255.
SKETCH_ROWS = 3
LEAST_WIDTH = 1 << 12
MOST_WIDTH = 1 << 23
BLOCK = 1 << 16
FULL = 255
# Copies of a prefix with so many members, over which those that look it up spread.
SPREAD = 64
DIGEST = 16

NODE_COLUMNS = ["node", "conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved"]


@dataclass
class Trie:
    """``nodes``: node (a digest), conv_id (its smallest member), depth,
    parent_conv_id, n_convs, n_children, n_leaves and saved, the bytes of text that
    its subtree need not repeat. ``ends``: for each conversation the node where it
    ends, and whether it is known to share it with no other (alone)."""
    nodes: DataFrame
    ends: DataFrame


def gather_turns(rows: DataFrame) -> DataFrame:
    """One row (conv_id, turns) for each conversation of ``rows`` (conv_id, turn,
    role, text), in the order of turn, null first, then of role and text."""
    turn = F.struct("turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    return rows.groupBy("conv_id").agg(F.sort_array(F.collect_list(turn)).alias("turns")).select(
        "conv_id", F.transform("turns", lambda t: F.struct(t["role"], t["text"])).alias("turns"))


def digest_prefixes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The digests of all prefixes of each conversation, the empty one first, and
    the bytes of text in their last turns."""
    for batch in batches:
        turns = batch.column(2)
        roles, texts = turns.flatten().flatten() if len(turns.flatten()) else (pa.array([]), pa.array([]))
        at, digests, sizes = 0, [], []
        for count in turns.value_lengths().to_pylist():
            last = bytes(DIGEST)
            path, own = [last], [0]
            for role, text in zip(roles.slice(at, count or 0), texts.slice(at, count or 0), strict=True):
                said = text.as_buffer().to_pybytes() if text.is_valid else b""
                who = role.as_buffer().to_pybytes() if role.is_valid else b""
                last = blake2b(last + len(who).to_bytes(8, "little") + who + said, digest_size=DIGEST).digest()
                path.append(last)
                own.append(len(said))
            at += count or 0
            digests.append(b"".join(path))
            sizes.append(own)
        yield pa.record_batch([batch.column(0), batch.column(1), pa.array(digests, pa.binary()),
                               pa.array(sizes, pa.list_(pa.int64()))], names=["member", "conv_id", "path", "sizes"])


def places(digests: np.ndarray, width: int) -> Iterator[np.ndarray]:
    """The counter of each digest in every row of the sketch."""
    for k in range(SKETCH_ROWS):
        yield ((digests[:, 0] + np.uint64(k) * digests[:, 1]) % np.uint64(width)).astype(np.int64)


def count_prefixes(paths: DataFrame, width: int) -> np.ndarray:
    """The sketch of all prefixes: tasks count, blocks of counters are added up in
    parallel, and the driver gets ``SKETCH_ROWS`` bytes for each place of a row."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sketch = np.zeros((SKETCH_ROWS, width), np.uint8)
        for batch in batches:
            found = np.frombuffer(b"".join(batch.column(0).to_pylist()), np.uint64).reshape(-1, 2)
            for row, at in zip(sketch, places(found, width), strict=True):
                at, times = np.unique(at, return_counts=True)
                row[at] = np.minimum(row[at] + times, FULL)
        flat = sketch.ravel()
        used = [i for i in range(0, len(flat), BLOCK) if flat[i:i + BLOCK].any()]
        yield pa.record_batch([pa.array([i // BLOCK for i in used], pa.int32()),
                               pa.array([flat[i:i + BLOCK].tobytes() for i in used], pa.binary())], names=["block", "counts"])

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total: dict[int, np.ndarray] = {}
        for batch in batches:
            for block, counts in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
                total[block] = np.minimum(total.get(block, np.uint16(0)) + np.frombuffer(counts, np.uint8).astype(np.uint16), FULL)
        yield pa.record_batch([pa.array(list(total), pa.int32()), pa.array([x.astype(np.uint8).tobytes() for x in total.values()], pa.binary())],
                              names=["block", "counts"])

    schema = "block int, counts binary"
    sketch = np.zeros(SKETCH_ROWS * width, np.uint8)
    for r in paths.select("path").mapInArrow(count, schema).repartition("block").mapInArrow(add, schema).collect():
        sketch[r.block * BLOCK:r.block * BLOCK + len(r.counts)] = np.frombuffer(r.counts, np.uint8)
    return sketch.reshape(SKETCH_ROWS, width)


def screen(paths: DataFrame, sketch: np.ndarray) -> DataFrame:
    """One row for each prefix of each conversation. ``alone`` counts from 1 where
    the sketch proves that no other conversation has the prefix, and is 0 before."""
    shared_sketch = paths.sparkSession.sparkContext.broadcast(sketch)
    names = ["member", "conv_id", "depth", "node", "parent", "size", "is_last", "alone", "busy", "parent_busy"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = shared_sketch.value
        for batch in batches:
            if not batch.num_rows:
                continue
            raw = b"".join(batch.column(2).to_pylist())
            found = np.frombuffer(raw, np.uint64).reshape(-1, 2)
            estimate = np.min([row[at] for row, at in zip(counts, places(found, counts.shape[1]), strict=True)], axis=0)
            lengths = batch.column(3).value_lengths().to_numpy()
            starts = np.cumsum(lengths) - lengths
            of = np.repeat(np.arange(len(lengths)), lengths)
            depth = np.arange(len(found)) - starts[of]
            # The empty prefix belongs to all; from the first proof on, all is proved.
            proved = np.where((estimate == 1) & (depth > 0), depth, len(found) + 1)
            first = np.minimum.reduceat(proved, starts)[of]
            alone = np.maximum(depth - first + 1, 0)
            digests = pa.array(np.frombuffer(raw, f"V{DIGEST}").tolist(), pa.binary())
            before = np.maximum(np.arange(len(found)) - 1, 0)
            busy = estimate == FULL
            yield pa.record_batch([
                batch.column(0).take(pa.array(of)), batch.column(1).take(pa.array(of)), pa.array(depth, pa.int64()),
                digests, digests.take(pa.array(before, mask=depth == 0)), batch.column(3).flatten(),
                pa.array(depth == lengths[of] - 1), pa.array(alone, pa.int64()), pa.array(busy), pa.array(busy[before])], names=names)

    return paths.mapInArrow(run, "member long, conv_id long, depth long, node binary, parent binary, size long, "
                                 "is_last boolean, alone long, busy boolean, parent_busy boolean")


def prefix_trie(conversations: DataFrame) -> Trie:
    """The trie of ``conversations`` (conv_id, turns: a list of role and text).

    Null roles and texts count as empty, null turns as none. A conversation
    without turns ends at the root, which all share. Rows with a repeated or null
    conv_id are conversations of their own; a node whose members all lack an id has
    none. An empty table gives a trie without nodes.
    """
    spark = conversations.sparkSession
    folder = run_folder(spark, "prefix-trie")

    def stored(frame: DataFrame, name: str) -> DataFrame:
        frame.write.parquet(f"{folder}/{name}")
        return spark.read.parquet(f"{folder}/{name}")

    turns = F.transform("turns", lambda t: F.struct(t["role"].cast("string").alias("role"), t["text"].cast("string").alias("text")))
    paths = stored(conversations.select(F.monotonically_increasing_id().alias("member"), F.col("conv_id").cast("long"), turns.alias("turns"))
                   .mapInArrow(digest_prefixes, "member long, conv_id long, path binary, sizes array<long>"), "paths")
    total = paths.agg(F.sum(F.size("sizes"))).first()[0] or 0
    width = min(max(1 << int(total).bit_length(), LEAST_WIDTH), MOST_WIDTH)
    prefixes = stored(screen(paths, count_prefixes(paths, width)), "prefixes")

    maybe = prefixes.where("alone = 0")
    least = F.min(F.struct(F.col("conv_id").isNull().alias("no_id"), "conv_id", "member")).alias("least")
    grouped = stored(maybe.groupBy("node").agg(
        least, F.count("*").alias("n_convs"), F.max("depth").alias("depth"), F.max("parent").alias("parent"),
        F.max("size").alias("size"), F.max("busy").alias("busy"), F.max("parent_busy").alias("parent_busy"))
        .select("node", "least.conv_id", "least.member", "n_convs", "depth", "parent", "size", "busy", "parent_busy"), "grouped")
    # The first prefix of a conversation that is proved to be its own.
    border = prefixes.where("alone = 1").withColumn("n_convs", F.lit(1).cast("long"))
    columns = ["node", "conv_id", "member", "n_convs", "depth", "parent", "size", "busy", "parent_busy"]
    known = grouped.withColumn("is_own", F.lit(False)).unionByName(
        border.select(*columns, (~F.col("is_last")).alias("is_own")))
    children = known.where("parent IS NOT NULL").groupBy("parent").agg(F.count("*").alias("n_children"))
    nodes = stored(known.join(children.withColumnRenamed("parent", "node"), "node", "left")
                   .withColumn("n_children", F.coalesce("n_children", F.col("is_own").cast("long"))), "nodes")

    below = Window.partitionBy("member").orderBy(F.desc("depth"))
    top = F.min("depth").over(Window.partitionBy("member"))
    # The border stands for the leaf at the end of its path.
    leaf = (F.col("is_own") | (F.col("n_children") == 0)).cast("long")
    chained = stored(nodes.withColumn("own_leaves", F.sum(leaf).over(below)).withColumn("top", top)
                     .withColumn("own_saved", F.sum((F.col("n_convs") - 1) * F.col("size")).over(below)), "chained")
    tops = chained.where("depth = top")
    handed = (maybe.select("member", "node", "depth")
              .join(tops.select("member", "top", "own_leaves", "own_saved"), "member").where("depth < top")
              .groupBy("node").agg(F.sum("own_leaves").alias("more_leaves"), F.sum("own_saved").alias("more_saved")))
    # A prefix that very many look up stands in several copies.
    copies = F.when(F.col("busy"), F.sequence(F.lit(0), F.lit(SPREAD - 1))).otherwise(F.array(F.lit(0)))
    parents = grouped.select(F.col("node").alias("parent"), F.col("conv_id").alias("above"), F.explode(copies).alias("copy"))
    chosen = F.when(F.col("parent_busy"), F.pmod("member", F.lit(SPREAD))).otherwise(0).cast("int")
    above = tops.withColumn("copy", chosen).join(parents, ["parent", "copy"]).select("node", "above")
    upper = (chained.join(handed, "node", "left").join(above, "node", "left")
             .withColumn("parent_conv_id", F.when(F.col("depth") > F.col("top"), F.col("conv_id")).otherwise(F.col("above")))
             .withColumn("n_leaves", F.col("own_leaves") + F.coalesce("more_leaves", F.lit(0)))
             .withColumn("saved", F.col("own_saved") + F.coalesce("more_saved", F.lit(0))))
    one, none = F.lit(1).cast("long"), F.lit(0).cast("long")
    lower = prefixes.where("alone > 1").select(
        "node", "conv_id", "depth", F.col("conv_id").alias("parent_conv_id"), one.alias("n_convs"),
        F.when(F.col("is_last"), none).otherwise(one).alias("n_children"), one.alias("n_leaves"), none.alias("saved"))
    ends = prefixes.where("is_last").select("conv_id", "node", (F.col("alone") > 0).alias("alone"))
    return Trie(upper.select(NODE_COLUMNS).unionByName(lower), ends)
