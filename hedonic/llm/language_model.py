"""Probabilities of whole texts under a recurrent language model.

The frequencies of all words come from every text to learn from. The network
predicts the most frequent words by themselves and all others by their last two
letters, which tell languages and word forms apart; among words with one ending,
their frequencies decide. So every word has a probability, also one never seen.

Each task learns from its own texts, and the mean of all tasks' weights starts
the next round. Every text is learned from once. A text is scored as a whole: its
state passes from window to window up to its end.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hedonic.llm import gated
from hedonic.llm.arrow import mix, slices, utf8
from hedonic.llm.words import byte_values, hashed_words
from hedonic.session import run_folder

# Words that the network tells apart, groups of endings, and the size of its state.
WORDS = 2048
ENDINGS = 128
HIDDEN = 16
# Words whose counts each task holds, at most; counts of rarer ones are joined.
HELD = 1 << 19
# The share of the texts in each round of learning.
ROUNDS = (1 / 16, 3 / 16, 3 / 4)
SLICE = 8 << 20
# Weights that one task adds up.
SUMMED = 32


@dataclass
class LanguageModel:
    """``counts`` is a table (word, ending, n) of all words, ``words`` and
    ``frequencies`` hold those that stand ``held_from`` times or more, by hash."""
    network: gated.Network
    counts: DataFrame
    held_from: int
    words: np.ndarray
    frequencies: np.ndarray
    codes: np.ndarray
    n_tokens: int
    n_types: int
    ends: int
    ending_mass: np.ndarray


def words_in(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The hash and the ending of each word, A-Z in lower case, and the texts' borders."""
    data, offsets = utf8(texts)
    words, first, after, bounds = hashed_words(data, offsets)
    if not len(words):
        return words.view(np.int64), np.zeros(0, np.int64), bounds
    value = byte_values()
    last = value[data[after - 1]]
    before = np.where(after - first > 1, value[data[np.maximum(after - 2, 0)]], np.uint64(0))
    ending = mix(last + before * np.uint64(3)) % np.uint64(ENDINGS)
    return words.view(np.int64), ending.astype(np.int64), bounds


def count_words(texts: DataFrame) -> DataFrame:
    """How often each word stands in ``texts`` (text): word (a hash), ending, n."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch.column(0), SLICE):
                words, endings, _ = words_in(part)
                found, at, n = np.unique(words, return_index=True, return_counts=True)
                yield pa.record_batch([pa.array(found), pa.array(endings[at].astype(np.int32)), pa.array(n)], names=["word", "ending", "n"])

    return (texts.select("text").mapInArrow(run, "word long, ending int, n long")
            .groupBy("word").agg(F.max("ending").alias("ending"), F.sum("n").alias("n")))


def known_codes(words: np.ndarray, endings: np.ndarray, top: np.ndarray, codes: np.ndarray) -> np.ndarray:
    """The network's code of each word; ``top`` are the words it knows, by hash."""
    if not len(top):
        return WORDS + endings
    at = np.minimum(np.searchsorted(top, words), len(top) - 1)
    return np.where(top[at] == words, codes[at], WORDS + endings)


def train(texts: DataFrame, network: gated.Network, top: np.ndarray, codes: np.ndarray) -> gated.Network:
    """Learn from ``texts`` (text), each task by itself; the mean of what they learn."""
    arrays = {f"{kind}.{name}": values for kind in ("weights", "squares") for name, values in getattr(network, kind).items()}

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = gated.Network(WORDS, *({k: v.copy() for k, v in x.items()} for x in (network.weights, network.squares)))
        total = 0
        for batch in batches:
            for part in slices(batch.column(0), SLICE):
                words, endings, bounds = words_in(part)
                gated.learn(own, known_codes(words, endings, top, codes), bounds)
                total += len(words) + len(part)
        if total:
            flat = np.concatenate([getattr(own, key.split(".")[0])[key.split(".")[1]].ravel() for key in arrays])
            yield pa.record_batch([pa.array([total]), pa.array([(flat * np.float64(total)).tobytes()], pa.binary())], names=["n", "sums"])

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        n, sums = 0, None
        for batch in batches:
            for one, values in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
                values = np.frombuffer(values.as_buffer())
                n, sums = n + one, values.copy() if sums is None else sums + values
        if n:
            yield pa.record_batch([pa.array([n]), pa.array([sums.tobytes()], pa.binary())], names=["n", "sums"])

    tasks, learned = texts.rdd.getNumPartitions(), texts.mapInArrow(run, "n long, sums binary")
    while tasks > 1:
        tasks = -(-tasks // SUMMED)
        learned = learned.repartition(tasks).mapInArrow(add, "n long, sums binary")
    rows = learned.collect()
    if not rows:
        return network
    mean = sum(np.frombuffer(r.sums) for r in rows) / sum(r.n for r in rows)
    parts = np.split(mean.astype(np.float32), np.cumsum([v.size for v in arrays.values()])[:-1])
    fresh = {key: part.reshape(arrays[key].shape) for key, part in zip(arrays, parts, strict=True)}
    return gated.Network(WORDS, *({k: fresh[f"{kind}.{k}"] for k in network.weights} for kind in ("weights", "squares")))


def fit_language_model(texts: DataFrame) -> LanguageModel:
    """Learn from all ``texts`` (text). Null counts as an empty text. Without texts
    every word is as likely as an unseen one."""
    spark = texts.sparkSession
    folder = run_folder(spark, "language-model")
    texts = texts.select(F.col("text").cast("string").alias("text"))
    count_words(texts).write.parquet(f"{folder}/counts")
    counts = spark.read.parquet(f"{folder}/counts")
    ends = texts.count()
    # Counts on a scale of few steps tell which words are frequent enough to be held.
    step = F.floor(8 * F.log2("n"))
    held, from_step = 0, None
    for r in sorted(counts.groupBy(step.alias("step")).agg(F.count("*").alias("n"), F.min("n").alias("least")).collect(), reverse=True):
        if held + r.n > HELD:
            break
        held, from_step = held + r.n, r
    held_from = from_step.least if from_step else 1 << 62
    table = counts.where(F.col("n") >= held_from).toArrow() if held else None
    words, endings, frequencies = ((table.column(k).to_numpy().astype(np.int64) for k in range(3)) if held
                                   else (np.zeros(0, np.int64) for _ in range(3)))
    order = np.argsort(words)
    words, endings, frequencies = words[order], endings[order], frequencies[order]
    best = np.lexsort((words, -frequencies))[:WORDS]
    codes = WORDS + endings
    codes[best] = np.arange(len(best))
    n, types = np.zeros(ENDINGS), np.zeros(ENDINGS)
    for r in counts.groupBy("ending").agg(F.sum("n").alias("n"), F.count("*").alias("types")).collect():
        n[r.ending], types[r.ending] = r.n, r.types
    n_tokens, n_types = int(n.sum()) + ends, int(types.sum()) + (ends > 0)
    n -= np.bincount(endings[best], frequencies[best], ENDINGS)
    types -= np.bincount(endings[best], minlength=ENDINGS)
    shares = np.zeros(WORDS)
    shares[:len(best)] = frequencies[best]
    network = gated.new_network(np.concatenate([shares, n, [ends]]), WORDS, HIDDEN)
    top = np.sort(best)
    part, upto = texts.withColumn("part", F.rand(11)), np.cumsum([0, *ROUNDS])
    for low, high in zip(upto, upto[1:], strict=False):
        network = train(part.where((F.col("part") >= float(low)) & (F.col("part") < float(high))).select("text"), network, words[top], codes[top])
    return LanguageModel(network, counts, held_from, words, frequencies, codes, n_tokens, n_types, ends, n + 0.1 * (types + 1))


def score_texts(documents: DataFrame, model: LanguageModel) -> DataFrame:
    """The log10 probability of each text of ``documents`` (doc_id, text).

    Returns doc_id, n_tokens (words and one end), n_known (those that the model has
    seen), base_score (from frequencies alone) and score. A null text is empty, and
    an empty text is its end. Each row is scored by itself, so ids may be null or
    repeated; an empty table gives an empty table.
    """
    spark = documents.sparkSession
    folder = run_folder(spark, "text-scores")
    total = np.log10(model.n_tokens + 0.1 * (model.n_types + 1))
    end = np.log10(model.ends + 0.1) - total
    mass = np.log10(model.ending_mass)
    held = spark.sparkContext.broadcast((model.network, model.words, model.frequencies, model.codes))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        network, known, frequencies, known_as = held.value
        for batch in batches:
            at = 0
            for part in slices(batch.column(2), SLICE):
                words, endings, bounds = words_in(part)
                place = np.minimum(np.searchsorted(known, words), max(len(known) - 1, 0))
                found = known[place] == words if len(known) else np.zeros(len(words), bool)
                codes = WORDS + endings
                codes[found] = known_as[place[found]]
                text = np.repeat(np.arange(len(part)), np.diff(bounds))
                # Words that are not held get the logarithm of their count later.
                count = np.zeros(len(words))
                count[found] = np.log10(frequencies[place[found]] + 0.1)
                among = np.where(codes >= WORDS, count - mass[endings], 0)
                base = np.bincount(text, count - total, len(part)) + end
                score = gated.score(network, codes, bounds) / np.log(10) + np.bincount(text, among, len(part))
                other = np.flatnonzero(~found)
                rest = pa.ListArray.from_arrays(
                    pa.array(np.searchsorted(text[other], np.arange(len(part) + 1)).astype(np.int32)), pa.array(words[other]))
                yield pa.record_batch([
                    *(batch.column(k).slice(at, len(part)) for k in (0, 1)), pa.array(np.diff(bounds) + 1),
                    pa.array(np.bincount(text, found, len(part)).astype(np.int64) + (model_ends > 0)),
                    pa.array(base), pa.array(score), rest], names=names)
                at += len(part)

    model_ends = model.ends
    names = ["row", "doc_id", "n_tokens", "n_known", "base_score", "score", "rest"]
    (documents.select(F.monotonically_increasing_id().alias("row"), F.col("doc_id").cast("long"), F.col("text").cast("string"))
     .mapInArrow(run, "row long, doc_id long, n_tokens long, n_known long, base_score double, score double, rest array<long>")
     .write.parquet(f"{folder}/scores"))
    scores = spark.read.parquet(f"{folder}/scores")
    rare = model.counts.where(F.col("n") < model.held_from).select("word", "n")
    more = (scores.select("row", F.explode("rest").alias("word")).join(rare, "word", "left")
            .groupBy("row").agg(F.count("n").alias("more_known"), F.sum(F.log10(F.coalesce("n", F.lit(0)) + 0.1)).alias("more")))
    more_score = F.coalesce("more", F.lit(0.0))
    return scores.join(more, "row", "left").select(
        "doc_id", "n_tokens", (F.col("n_known") + F.coalesce("more_known", F.lit(0))).alias("n_known"),
        (F.col("base_score") + more_score).alias("base_score"), (F.col("score") + more_score).alias("score"))


def document_likelihoods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scores of all documents from a model that one in ten was kept from."""
    documents = spark.read.parquet(f"{data_dir}/documents.parquet")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 10 == 0
    model = fit_language_model(documents.where(~held_out))
    return score_texts(documents, model).select(
        "doc_id", held_out.alias("held_out"), "n_tokens", "n_known", F.lit(model.n_tokens).cast("long").alias("train_tokens"),
        "base_score", "score")
