"""Exact similarity join of documents on their sets of word n-grams.

Two documents are linked when the Jaccard similarity of their sets reaches a
threshold. N-grams are ordered from rare to frequent. Linked sets must share
one among the first few of each, the prefix, so only documents that meet there
are compared. A fixed share of all n-grams, somewhat more than prefixes need, comes
first in the order. Only these are counted, exactly, and once counted the few that
documents share are left to join. Bounds from the sizes of the sets, from the position of the
shared n-gram and from how the rest of the sets spreads over fixed ranges drop
most pairs; what is left is verified once, on the full sets. Documents that
meet many others there are ordered anew, with all their n-grams counted.

Documents with equal sets form one node. Of the links between nodes, as many
are found as connect every group that the full set of links would connect:
nodes that are already connected are not compared again, so a large group of
near copies costs about as many comparisons as it has members.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hedonic.llm.arrow import mix, slices, unused, utf8
from hedonic.llm.components import connected_components
from hedonic.llm.words import hashed_shingles, hashed_words
from hedonic.session import run_folder

# N-grams that are counted, for each that a prefix needs.
COUNTED = 1.5
# Groups up to this size are compared all at once.
SMALL = 8
# Fixed ranges over which the suffix filter counts the members of a set.
RANGES = 64
# Members of the sets that a block holds, about. Each set counts for some more, which
# bounds the number of sets, and so of pairs, too.
BLOCK = 1 << 17
SET_COST = 256
# Where members of shared n-grams make more pairs than this for each row, they
# are first compared with one leader each, which connects groups of near copies
# in a few comparisons. After so many rounds, or once few pairs are open, all
# that are still open are compared.
PAIRS_PER_ROW = 4
LEADER_ROUNDS = 3


@dataclass(frozen=True)
class Rule:
    """N-grams of ``size`` words; linked at a similarity of ``percent`` / 100."""
    size: int = 5
    percent: int = 80

    def prefix(self, n: int) -> int:
        """Members of a set of ``n`` of which a linked set must hold one. A set
        so small that only equal sets can be linked needs none."""
        if 100 * n < self.percent * (n + 1):
            return 0
        return n - -(-self.percent * n // 100) + 1

    @property
    def border(self) -> int:
        """N-grams with a hash below this one come first and are counted."""
        return min(int(COUNTED * (100 - self.percent) / 100 * 2 ** 64), 2 ** 64 - 1)

    def prefix_column(self, n: Column) -> Column:
        """The length of a prefix, as a column."""
        least = F.floor((self.percent * n + 99) / 100)
        return F.when(100 * n < self.percent * (n + 1), 0).otherwise(n - least + 1)

    def overlap(self, n: Column, m: Column) -> Column:
        """How many members linked sets of ``n`` and ``m`` share at least."""
        return F.ceil(self.percent * (n + m) / F.lit(100.0 + self.percent) - 1e-9)


def shingle_sets(texts: pa.Array, size: int) -> Iterator[tuple[int, np.ndarray]]:
    """The row and the sorted set of n-grams of each text."""
    at = 0
    for part in slices(texts):
        words, _, _, bounds = hashed_words(*utf8(part))
        yield from enumerate(hashed_shingles(words, bounds, size), at)
        at += len(part)


def node_of(own: np.ndarray) -> int:
    """One number for a set: equal for equal sets."""
    mixed = mix(own + np.uint64(0x1F83D9ABFB41BD6B))
    total = np.bitwise_xor.reduce(mixed, keepdims=True) + mix(mixed).sum(dtype=np.uint64, keepdims=True)
    return int(mix(total).view(np.int64)[0])


def describe(documents: DataFrame, rule: Rule) -> DataFrame:
    """The node of each document, the size of its set, and how many of its n-grams
    are counted. ``text_key`` is a hash of the text."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [(len(own), node_of(own) if len(own) else None, int(np.searchsorted(own, np.uint64(rule.border))))
                     for _, own in shingle_sets(batch.column(2), rule.size)]
            sizes, nodes, counted = zip(*found, strict=True) if found else ((), (), ())
            yield pa.record_batch([batch.column(0), batch.column(1), pa.array(sizes, pa.int64()), pa.array(nodes, pa.int64()),
                                   pa.array(counted, pa.int64())], names=["doc_id", "text_key", "n_shingles", "node", "counted"])

    return documents.select(F.col("doc_id").cast("long"), F.xxhash64("text"), "text").mapInArrow(
        run, "doc_id long, text_key long, n_shingles long, node long, counted long")


def first_grams(documents: DataFrame, rule: Rule) -> DataFrame:
    """The counted n-grams of every node, and the next ones where they are too few for
    its prefix: gram, node, and for the latter their position (-1 for the others).

    A task names each node once, however many copies it reads.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: set[int] = set()
        for batch in batches:
            grams, nodes, places = [], [], []
            for _, own in shingle_sets(batch.column(0), rule.size):
                length = rule.prefix(len(own))
                if not length or (node := node_of(own)) in seen:
                    continue
                seen.add(node)
                counted = int(np.searchsorted(own, np.uint64(rule.border)))
                found = own[:max(counted, length)]
                at = np.arange(len(found), dtype=np.int32)
                at[:counted] = -1
                grams.append(found.view(np.int64))
                nodes.append(np.full(len(found), node))
                places.append(at)
            if grams:
                yield pa.record_batch([np.concatenate(x) for x in (grams, nodes, places)], names=["gram", "node", "place"])

    return documents.select("text").mapInArrow(run, "gram long, node long, place int")


def prefixes(documents: DataFrame, first: DataFrame, rule: Rule) -> DataFrame:
    """The n-grams that nodes share in their prefixes: gram, node, its size n, the
    position at, and how many nodes have the n-gram.

    ``first`` has one row for each node. N-grams of one node only come before all
    others, so a node with enough of them can have no partner.
    """
    gram, own = Window.partitionBy("gram"), Window.partitionBy("node").orderBy("has", "gram")
    shared = (first_grams(documents, rule)
              .withColumn("low", F.min("node").over(gram)).withColumn("high", F.max("node").over(gram)).where("low <> high")
              .select("gram", "node", "place").dropDuplicates(["gram", "node"]).withColumn("has", F.count("*").over(gram)))
    known = shared.join(first.select("node", F.col("n_shingles").cast("int").alias("n"), "counted"), "node")
    inside = F.col("place") < 0
    rank = F.count(F.when(inside, 1)).over(own)
    alone = F.col("counted") - F.count(F.when(inside, 1)).over(Window.partitionBy("node"))
    return (known.withColumn("at", F.when(inside, alone + rank - 1).otherwise(F.col("place")).cast("int"))
            .where(F.col("at") < rule.prefix_column(F.col("n"))).select("gram", "node", "n", "at", "has"))


def texts_of(documents: DataFrame, nodes: DataFrame) -> DataFrame:
    """One text for each of ``nodes`` (node, doc_id, text_key): node, text."""
    named = documents.select(F.col("doc_id").cast("long").alias("id"), F.xxhash64("text").alias("key"), "text")
    return named.join(nodes, F.col("id").eqNullSafe(F.col("doc_id")) & (F.col("key") == F.col("text_key"))).select("node", "text")


def rarest_first(documents: DataFrame, nodes: DataFrame, rule: Rule) -> DataFrame:
    """The n-grams that ``nodes`` (node, doc_id, text_key) share in their prefixes when
    all their n-grams are counted among them. Columns are those of ``prefixes``.

    Near copies of one text differ in n-grams that no other has. All of these now come
    first, so copies that differ too much share nothing in their prefixes.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at = 0
            for part in slices(batch.column(1)):
                own = [grams for _, grams in shingle_sets(part, rule.size)]
                sizes = np.array([len(x) for x in own])
                yield pa.record_batch([np.concatenate(own).view(np.int64), np.repeat(batch.column(0).slice(at, len(part)).to_numpy(), sizes),
                                       np.repeat(sizes, sizes).astype(np.int32)], names=["gram", "node", "n"])
                at += len(part)

    gram, own = Window.partitionBy("gram"), Window.partitionBy("node")
    shared = (texts_of(documents, nodes).mapInArrow(run, "gram long, node long, n int")
              .withColumn("low", F.min("node").over(gram)).withColumn("high", F.max("node").over(gram)).where("low <> high")
              .select("gram", "node", "n").dropDuplicates(["gram", "node"]).withColumn("has", F.count("*").over(gram)))
    rank = F.row_number().over(own.orderBy("has", "gram"))
    return (shared.withColumn("at", (F.col("n") - F.count("*").over(own) + rank - 1).cast("int"))
            .where(F.col("at") < rule.prefix_column(F.col("n")))
            .withColumn("has", F.count("*").over(gram)).where("has > 1").select("gram", "node", "n", "at", "has"))


def similar(a: np.ndarray, b: np.ndarray, sets: list[np.ndarray], rule: Rule) -> np.ndarray:
    """Whether ``sets`` number ``a`` and ``b`` reach the threshold, for each pair of
    numbers. Pairs are sorted by ``a``.

    How the members spread over fixed ranges is compared before the members.
    """
    sizes = np.array([len(x) for x in sets])
    spread = np.array([np.bincount((x >> np.uint64(58)).astype(np.int64), minlength=RANGES) for x in sets])
    members = np.unique(np.concatenate(sets), return_inverse=True)[1]
    members = np.split(members, np.cumsum(sizes)[:-1])
    held = np.zeros(sum(sizes), bool)
    linked = np.zeros(len(a), bool)
    starts = np.flatnonzero(np.r_[True, a[1:] != a[:-1]])
    for start, end in zip(starts, [*starts[1:], len(a)], strict=True):
        one, others = a[start], b[start:end]
        least = -(-rule.percent * (sizes[one] + sizes[others]) // (100 + rule.percent))
        held[members[one]] = True
        for at in np.flatnonzero(np.minimum(spread[one], spread[others]).sum(axis=1) >= least):
            linked[start + at] = np.count_nonzero(held[members[others[at]]]) >= least[at]
        held[members[one]] = False
    return linked


def blocks(shared: DataFrame) -> DataFrame:
    """A block for each node: nodes whose most frequent n-gram is the same share
    blocks of bounded size, so that near copies can be compared block by block."""
    home = shared.groupBy("node").agg(F.max(F.struct("has", "gram")).alias("home"), F.max("n").alias("n")).select("node", "home.gram", "n")
    parts = home.groupBy("gram").agg(F.ceil(F.sum(F.col("n") + SET_COST) / BLOCK).alias("parts"))
    return home.join(parts, "gram").select("node", F.xxhash64("gram", F.pmod(F.xxhash64("node"), "parts")).alias("block"))


def linked_pairs(documents: DataFrame, candidates: DataFrame, blocks: DataFrame, first: DataFrame, rule: Rule) -> DataFrame:
    """The candidates (a, b) whose sets reach the threshold.

    ``first`` names one document for each node by doc_id and text_key. Sets are
    computed anew for the nodes concerned. A set is sent once to each pair of
    blocks in which it has a candidate, not once for each candidate.
    """

    def sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [own.view("<u8").tobytes() for _, own in shingle_sets(batch.column(1), rule.size)]
            yield pa.record_batch([batch.column(0), pa.array(found, pa.binary())], names=["node", "members"])

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for pairs, held in zip(batch.column(0), batch.column(1), strict=True):
                a, b = (x.to_numpy() for x in pairs.values.flatten())
                node, members = held.values.flatten()
                order = np.argsort(node.to_numpy())
                known = node.to_numpy()[order]
                own = [np.frombuffer(members[i].as_buffer(), "<u8") for i in order.tolist()]
                by_a = np.argsort(a, kind="stable")
                a, b = a[by_a], b[by_a]
                linked = similar(np.searchsorted(known, a), np.searchsorted(known, b), own, rule)
                yield pa.record_batch([a[linked], b[linked]], names=["a", "b"])

    # Files of pairs are far smaller than the pairs in memory, so these joins must not
    # be planned as broadcasts by the size of the files.
    placed = candidates
    for name in "ab":
        placed = placed.hint("merge").join(blocks.toDF(name, f"block_{name}"), name)
    placed = placed.select("a", "b", F.xxhash64("block_a", "block_b").alias("cell"))
    needed = placed.select("cell", F.explode(F.array("a", "b")).alias("node")).distinct()
    concerned = candidates.select(F.explode(F.array("a", "b")).alias("node")).distinct().join(first, "node")
    own = texts_of(documents, concerned).mapInArrow(sets, "node long, members binary").dropDuplicates(["node"])
    held = needed.hint("merge").join(own, "node").groupBy("cell").agg(F.collect_list(F.struct("node", "members")).alias("sets"))
    cells = placed.groupBy("cell").agg(F.collect_list(F.struct("a", "b")).alias("pairs"))
    return cells.hint("merge").join(held, "cell").select("pairs", "sets").mapInArrow(compare, "a long, b long")


def similar_components(documents: DataFrame, rule: Rule | None = None) -> DataFrame:
    """Group ``documents`` (doc_id, text) by links of similar n-gram sets.

    Returns doc_id, n_shingles and component_id, the smallest id that links can
    reach, for each row. Words end at ASCII white space, and A-Z count as a-z. A
    text with fewer words than an n-gram has one member, all its words; a null
    text, or one without words, has none and stands alone. Rows that share an
    id stay separate rows of their own texts.
    """
    rule, spark = rule or Rule(), documents.sparkSession
    folder = run_folder(spark, "ngram-join")

    def stored(frame: DataFrame, name: str) -> DataFrame:
        frame.write.parquet(f"{folder}/{name}")
        return spark.read.parquet(f"{folder}/{name}")

    described = stored(describe(documents, rule), "nodes")
    first = (described.where("node IS NOT NULL").groupBy("node")
             .agg(F.min(F.struct("doc_id", "text_key")).alias("one"), F.max("n_shingles").alias("n_shingles"), F.max("counted").alias("counted"))
             .select("node", "one.doc_id", "one.text_key", "n_shingles", "counted"))
    whole = Window.partitionBy("gram")
    shared = stored(prefixes(documents, first, rule), "shared")
    one = first.select("node", "doc_id", "text_key")
    placed = stored(blocks(shared), "blocks")

    def fitting(met: DataFrame) -> DataFrame:
        """The pairs (node and other) that sizes and positions allow to be linked."""
        n, m = F.col("n"), F.col("other.n")
        left = 1 + F.least(n - F.col("at") - 1, m - F.col("other.at") - 1)
        fits = (100 * F.least(n, m) >= rule.percent * F.greatest(n, m)) & (left >= rule.overlap(n, m))
        return met.where(fits).select(F.least("node", "other.node").alias("a"), F.greatest("node", "other.node").alias("b"))

    def pairs(rows: DataFrame, *more: str) -> DataFrame:
        """All pairs of nodes with a common n-gram."""
        other = rows.select("gram", F.struct("node", "n", "at", *more).alias("other"))
        return rows.join(other, "gram").where("node < other.node")

    few = shared.where(F.col("has") <= SMALL)
    links = stored(linked_pairs(documents, stored(fitting(pairs(few)).distinct(), "met-few"), placed, one, rule), "links-few")
    crowded = shared.where(F.col("has") > SMALL).select("node").distinct().join(one, "node")
    many, level, last = stored(rarest_first(documents, crowded, rule), "crowded"), 0, False
    while not last:
        # Nodes with the same smallest node within two links are connected, which
        # holds for all that met one leader. Longer chains can wait.
        both = links.unionAll(links.select("b", "a"))
        near = both.groupBy("a").agg(F.least("a", F.min("b")).alias("low")).withColumnRenamed("a", "b")
        groups = both.join(near, "b").groupBy(F.col("a").alias("node")).agg(F.min("low").alias("component"))
        # Members of a gram that no link has connected yet.
        open_ = many.join(groups, "node", "left").withColumn("part", F.coalesce("component", "node")).drop("component", "has")
        open_ = stored(open_.withColumn("low", F.min("part").over(whole)).withColumn("high", F.max("part").over(whole))
                       .where("low <> high").withColumn("met", F.count("*").over(whole)).drop("low", "high"), f"open-{level}")
        rows, chances = open_.agg(F.count("*"), F.sum((F.col("met") - 1) / 2)).first()
        if not rows:
            break
        last = chances <= PAIRS_PER_ROW * rows or level == LEADER_ROUNDS
        if last:
            met = pairs(open_, "part")
        else:
            # The set that meets most others is the likeliest to be what they were copied from.
            met = open_.withColumn("all_met", F.sum("met").over(Window.partitionBy("node"))).withColumn(
                "other", F.first(F.struct("node", "n", "at", "part")).over(whole.orderBy(F.desc("all_met"), "node")))
        candidates = stored(fitting(met.where("part <> other.part")).distinct(), f"met-{level}")
        links = links.unionAll(stored(linked_pairs(documents, candidates, placed, one, rule), f"links-{level}"))
        # A leader has now been compared with all others of its n-gram.
        many = (open_ if last else met.where("node <> other.node")).withColumn("has", F.col("met")).select(shared.columns)
        level += 1
    labels = described.select("doc_id", "n_shingles", "node")
    labels = labels.join(connected_components(links), "node", "left")
    labels = labels.withColumn("part", F.coalesce("component", "node"))
    least = labels.where("part IS NOT NULL").groupBy("part").agg(F.min("doc_id").alias("least"))
    return labels.join(least, "part", "left").select(
        "doc_id", "n_shingles", F.coalesce("least", "doc_id").alias("component_id"))


def drop_near_copies(documents: DataFrame, rule: Rule | None = None) -> DataFrame:
    """``documents`` (doc_id, text and more) with one row of each group of linked
    texts: the one with the smallest id, or without id where none has one.

    Of rows that agree in id and text one stays. Texts without words are linked
    with nothing, so all of them stay.
    """
    name, copies, row = (unused(documents, x) for x in ("text_hash", "copies", "row_id"))
    keyed = documents.withColumn(name, F.xxhash64("text"))
    own = keyed.select(F.col("doc_id").alias("row"), F.col(name).alias("doc_id"), "text")
    groups = similar_components(own.select("doc_id", "text"), rule).where("n_shingles > 0").dropDuplicates(["doc_id"])
    rows = own.select("row", "doc_id").groupBy("row", "doc_id").agg(F.count("*").alias("copies"))
    first = F.min(F.struct(F.col("row").isNull().alias("no_id"), "row", "doc_id", "copies")).alias("first")
    kept = (rows.join(groups, "doc_id").groupBy("component_id").agg(first)
            .select(F.col("first.row").alias(row), F.col("first.doc_id").alias(name), F.col("first.copies").alias(copies)))
    chosen = keyed.join(kept, name).where(F.col("doc_id").eqNullSafe(F.col(row)))
    wordless = documents.where(~F.coalesce("text", F.lit("")).rlike(r"[^ \t-\r]"))
    return (chosen.where(F.col(copies) == 1).unionAll(chosen.where(F.col(copies) > 1).dropDuplicates([name]))
            .select(documents.columns).unionAll(wordless))


def document_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Components of all documents linked at 85% of their four-word sequences."""
    return similar_components(spark.read.parquet(f"{data_dir}/documents.parquet"), Rule(4, 85))
