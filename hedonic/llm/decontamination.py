"""Search for benchmark items in documents, also where they were reworded.

Passages of the documents and the items are compared in a latent space: the
leading directions of the TF-IDF matrix of the items' passages, found by a
distributed randomised singular value decomposition. Text of other content has
next to no extent there. Passages near an item are candidates. Of each, the
longest common subsequence of words with the item decides, and for those that
differ more, whether the end of the item, its answer, is there too.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hedonic.llm.arrow import slices, utf8
from hedonic.llm.words import hashed_words

# Places into which words are hashed, and directions of the latent space.
TERMS = 1 << 14
DIRECTIONS = 64
# Passages start every BLOCK words. Items meet passages of the next larger of
# these sizes, counted in blocks; longer items are searched in pieces.
BLOCK = 8
SIZES = (2, 3, 4, 6, 8)
# Items that one search holds at a time.
ITEMS_AT_ONCE = 20_000
# A candidate has this cosine with an item, and this share of its extent.
NEAR, EXTENT = 0.5, 0.45
# Share of an item's words that a passage must hold in order; from SAME on the
# answer is not looked at.
ALIKE, SAME = 0.6, 0.8
ANSWER_WORDS = 6
SLICE_BYTES = 1 << 17


def first_words(bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Texts cut into blocks of ``BLOCK`` words: the first word and the text of
    each block, and the first block of each text (one more entry than texts)."""
    count = -(-np.diff(bounds) // BLOCK)
    blocks = np.concatenate([[0], np.cumsum(count)])
    text = np.repeat(np.arange(len(count)), count)
    return bounds[text] + (np.arange(len(text)) - blocks[text]) * BLOCK, text, blocks


def block_sums(vectors: np.ndarray, own: np.ndarray, first: np.ndarray, end: np.ndarray) -> np.ndarray:
    """The sum of the vectors of each block's words; a text's last may be short."""
    sums = np.zeros((len(first), vectors.shape[1]), np.float32)
    for k in range(BLOCK):
        inside = first + k < end
        if inside.all():
            sums += vectors[own[first + k]]
        else:
            sums[inside] += vectors[own[first[inside] + k]]
    return sums


def unit(rows: np.ndarray) -> np.ndarray:
    return rows / np.maximum(np.sqrt(np.einsum("ij,ij->i", rows, rows))[:, None], 1e-12)


def words_of(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashed lower-case words of the texts, and the first word of each text."""
    words, _, _, bounds = hashed_words(*utf8(pc.utf8_lower(texts)))
    return words, bounds


def terms(words: np.ndarray) -> np.ndarray:
    return (words % np.uint64(TERMS)).astype(np.int64)


def word_weights(documents: DataFrame) -> np.ndarray:
    """A weight for each hashed word from its frequency in all ``documents``: the
    cube of the usual logarithm, as a passage is known by its rare words."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(TERMS, np.int64)
        for batch in batches:
            for part in slices(batch.column(0)):
                total += np.bincount(terms(words_of(part)[0]), minlength=TERMS)
        yield pa.record_batch([pa.array(np.arange(TERMS)), pa.array(total)], names=["term", "n"])

    counts = np.zeros(TERMS)
    for r in (documents.select("text").mapInArrow(count, "term long, n long").groupBy("term")
              .agg(F.sum("n").alias("n")).collect()):
        counts[r.term] = r.n
    return (np.log((counts.sum() + 1) / (counts + 1)) ** 3).astype(np.float32)


def latent_space(texts: DataFrame, weights: np.ndarray, directions: int = DIRECTIONS, rounds: int = 2) -> np.ndarray:
    """A vector for each hashed word: its weight in the leading directions.

    Randomised decomposition of the matrix A of passages by words: products of
    A'A with a few random columns, summed over the tasks, span its leading
    directions.
    """
    texts = texts.select("text").repartition(texts.sparkSession.sparkContext.defaultParallelism).persist()

    def product(base: np.ndarray, small: bool) -> np.ndarray:
        """The sum over passages of A'(A base), or of (A base)'(A base)."""

        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            width = base.shape[1]
            total = np.zeros((width if small else TERMS, width), np.float32)
            scaled = base * weights[:, None]
            for batch in batches:
                for part in slices(batch.column(0), SLICE_BYTES):
                    words, bounds = words_of(part)
                    if not len(words):
                        continue
                    own = terms(words)
                    first, text, blocks = first_words(bounds)
                    sums = block_sums(scaled, own, first, bounds[text + 1])
                    # A passage has the blocks up to the fourth in the same text.
                    run_of = np.concatenate([np.zeros((1, width), np.float32), np.cumsum(sums, axis=0, dtype=np.float64)])
                    at = np.arange(len(sums))
                    passage = (run_of[np.minimum(at + 4, blocks[text + 1])] - run_of[at]).astype(np.float32)
                    if small:
                        total += passage.T @ passage
                        continue
                    # A word counts for each passage that its block is in.
                    back = np.concatenate([np.zeros((1, width)), np.cumsum(passage, axis=0, dtype=np.float64)])
                    held = (back[at + 1] - back[np.maximum(at - 3, blocks[text])]).astype(np.float32)
                    place = np.repeat(at, np.diff(np.append(first, len(words))))
                    order = np.argsort(own, kind="stable")
                    edge = np.flatnonzero(np.concatenate([[True], np.diff(own[order]) > 0]))
                    total[own[order][edge]] += np.add.reduceat(held[place[order]], edge, axis=0)
            if not small:
                total *= weights[:, None]
            yield pa.record_batch([pa.array([total.tobytes()], pa.binary())], names=["total"])

        shape = (base.shape[1] if small else TERMS, base.shape[1])
        total = np.zeros(shape)
        for r in texts.mapInArrow(run, "total binary").toLocalIterator():
            total += np.frombuffer(r.total, np.float32).reshape(shape)
        return total

    try:
        base = np.random.default_rng(0).standard_normal((TERMS, directions + 8)).astype(np.float32)
        for _ in range(rounds):
            base = np.linalg.qr(product(base, False))[0].astype(np.float32)
        values, vectors = np.linalg.eigh(product(base, True))
    finally:
        texts.unpersist()
    best = np.argsort(values)[::-1][:directions]
    return (weights[:, None] * (base @ vectors[:, best])).astype(np.float32)


def common_words(item: dict[int, int], size: int, words: list[int]) -> int:
    """Length of the longest common subsequence of an item and other words.

    ``item`` gives the places of each word as bits; one addition advances the
    whole column of the usual table.
    """
    full = (1 << size) - 1
    row = full
    for word in words:
        hit = row & item.get(word, 0)
        row = (row + hit | row - hit) & full
    return size - row.bit_count()


@dataclass(frozen=True)
class Items:
    """Pieces of benchmark items: ids, words, and vectors by passage size."""
    ids: list[int]
    words: list[list[int]]
    by_size: dict[int, tuple[np.ndarray, np.ndarray]]


def prepare_items(ids: list[int], texts: list[str], space: np.ndarray) -> Items:
    """Cut items into pieces of the largest passage size at most and place them
    in the latent space. Items without words are left out."""
    most, found, pieces = SIZES[-1] * BLOCK, [], []
    words, bounds = words_of(pa.array(texts, pa.string()))
    for name, a, b in zip(ids, bounds[:-1], bounds[1:], strict=True):
        for start in range(a, max(a + 1, b - most // 2), most // 2) if b - a > most else [a]:
            if b > a:
                found.append(name)
                pieces.append(words[start:min(b, start + most)])
    size = np.array([next(s for s in SIZES if s * BLOCK >= min(len(p), most)) for p in pieces], np.int64)
    vectors = np.array([space[terms(p)].sum(axis=0) for p in pieces], np.float32).reshape(len(pieces), -1)
    return Items(found, [p.tolist() for p in pieces],
                 {s: (np.flatnonzero(size == s), vectors[size == s]) for s in SIZES if (size == s).any()})


def holds(item: list[int], places: dict[int, int], around: list[int]) -> float:
    """The share of an item's words that stand in order in a passage, or 0 where
    that is too little to count as the item."""
    missing = len(places) - len(places.keys() & set(around))
    if len(item) - missing < ALIKE * len(item):
        return 0.0
    share = common_words(places, len(item), around) / len(item)
    if share >= SAME:
        return share
    answer = set(item[-ANSWER_WORDS:])
    return share if share >= ALIKE and 2 * len(answer.intersection(around)) >= len(answer) else 0.0


def leaked_items(text: Column, items: Items, space: np.ndarray) -> Column:
    """The benchmark items that each text holds, with the share of their words
    that it has in order. Null and empty texts hold none."""

    @F.arrow_udf("array<struct<item_id:bigint,share:double>>")
    def search(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        places = []
        for item in items.words:
            bits: dict[int, int] = {}
            for i, word in enumerate(item):
                bits[word] = bits.get(word, 0) | 1 << i
            places.append(bits)
        for batch in texts:
            rows: list[list[dict]] = []
            for part in slices(batch, SLICE_BYTES):
                words, bounds = words_of(part)
                first, text_of, _ = first_words(bounds)
                sums = block_sums(space, terms(words), first, bounds[text_of + 1])
                best: dict[tuple[int, int], float] = {}
                passage, have = sums, 1
                for size, (own, vectors) in items.by_size.items():
                    while have < size and len(passage):
                        # The next block joins where it is of the same text.
                        further = np.zeros_like(passage)
                        further[:-have] = sums[have:] * (text_of[have:] == text_of[:-have])[:, None]
                        passage, have = passage + further, have + 1
                    if not len(passage):
                        break
                    extent = np.einsum("ij,ij->i", vectors, vectors)
                    near, which = np.nonzero(passage @ vectors.T >= EXTENT * extent)
                    cosine = np.einsum("ij,ij->i", unit(passage[near]), unit(vectors[which]))
                    for block, k in zip(near[cosine >= NEAR], which[cosine >= NEAR], strict=True):
                        item, key = int(own[k]), (int(text_of[block]), items.ids[own[k]])
                        if best.get(key, 0) == 1:
                            continue
                        a, b = bounds[text_of[block]], bounds[text_of[block] + 1]
                        around = words[max(a, first[block] - BLOCK):min(b, first[block] + (size + 1) * BLOCK)].tolist()
                        if share := holds(items.words[item], places[item], around):
                            best[key] = max(share, best.get(key, 0))
                own_rows: list[list[dict]] = [[] for _ in range(len(part))]
                for (row, name), share in sorted(best.items()):
                    own_rows[row].append({"item_id": name, "share": share})
                rows += own_rows
            yield pa.array(rows, pa.list_(pa.struct([("item_id", pa.int64()), ("share", pa.float64())])))

    return search(text)


def benchmark_leaks(documents: DataFrame, benchmark: DataFrame) -> Column:
    """A column of ``documents`` (text): the items of ``benchmark`` (item_id,
    text) that each text holds. Without items, none. Word frequencies are those
    of all documents.

    Items are searched in blocks of ``ITEMS_AT_ONCE``, each against all passages.
    """
    space = latent_space(benchmark, word_weights(documents))
    found, ids, texts = [], [], []

    def flush() -> None:
        if texts:
            found.append(leaked_items(F.col("text"), prepare_items(ids, texts, space), space))
        ids.clear(), texts.clear()

    for r in benchmark.where("text IS NOT NULL").select(F.col("item_id").cast("long"), "text").toLocalIterator():
        ids.append(r.item_id)
        texts.append(r.text)
        if len(ids) == ITEMS_AT_ONCE:
            flush()
    flush()
    none = F.array().cast("array<struct<item_id:bigint,share:double>>")
    return F.concat(none, *found) if found else none


def drop_leaked(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The rows of ``documents`` (doc_id, text) that hold no benchmark item."""
    return documents.where(F.size(benchmark_leaks(documents, benchmark)) == 0)


def leaked_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document that holds a benchmark item, with the item and the share
    of its words."""
    documents = spark.read.parquet(f"{data_dir}/documents.parquet")
    leaks = benchmark_leaks(documents, spark.read.parquet(f"{data_dir}/benchmark.parquet"))
    return documents.select("doc_id", F.explode(leaks).alias("leak")).select("doc_id", "leak.item_id", "leak.share")
