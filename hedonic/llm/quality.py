"""Selection of documents that resemble a target, by importance resampling.

Two generative models, of the target texts and of all texts, give each hashed
word and word pair a probability. The log ratio of what they say of a document
is its importance weight. Adding Gumbel noise and keeping the highest sums
draws documents without replacement in proportion to their weights.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hedonic.llm.arrow import slices, utf8
from hedonic.llm.words import BASE, hashed_words
from hedonic.session import run_folder

# Places into which words and pairs of words are hashed.
PLACES = 1 << 14
# Share of the documents that is selected.
SHARE = 0.5


def grams(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The place of every word and word pair of the texts, and whose text it is."""
    words, _, _, bounds = hashed_words(*utf8(texts))
    owner = np.repeat(np.arange(len(texts)), np.diff(bounds))
    pairs = (words[:-1] * np.uint64(BASE)) ^ words[1:]
    inside = owner[:-1] == owner[1:]
    places = np.concatenate([words, pairs[inside] * np.uint64(BASE) >> np.uint64(8)]) % np.uint64(PLACES)
    return places.astype(np.int64), np.concatenate([owner, owner[:-1][inside]])


def gram_counts(documents: DataFrame) -> np.ndarray:
    """How often each place is met in all texts, and in the target ones.

    ``documents`` has text and target. Tasks count for themselves, so what is
    shuffled and collected has the size of the models, whatever the input.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((2, PLACES), np.int64)
        for batch in batches:
            target, at = np.array(batch.column(1).to_pylist(), bool), 0
            for part in slices(batch.column(0)):
                places, owner = grams(part)
                total[0] += np.bincount(places, minlength=PLACES)
                total[1] += np.bincount(places[target[at:at + len(part)][owner]], minlength=PLACES)
                at += len(part)
        yield pa.record_batch([pa.array(np.arange(PLACES)), *map(pa.array, total)], names=["place", "raw", "target"])

    out = np.zeros((2, PLACES))
    for r in (documents.select("text", "target").mapInArrow(count, "place long, raw long, target long")
              .groupBy("place").agg(F.sum("raw").alias("raw"), F.sum("target").alias("target")).collect()):
        out[:, r.place] = r.raw, r.target
    return out


def importance(text: Column, ratios: np.ndarray) -> Column:
    """The log importance weight of a text column: the sum of the log ratios of
    its words and word pairs. Null and empty texts have 0."""

    @F.arrow_udf("double")
    def rows(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in texts:
            found = [np.zeros(0)]
            for part in slices(batch):
                places, owner = grams(part)
                found.append(np.bincount(owner, ratios[places], len(part)))
            yield pa.array(np.concatenate(found))

    return rows(text)


def threshold(values: DataFrame, name: str, count: int) -> float:
    """The ``count``-th highest value of a column, by narrowing histograms.

    Each pass counts values in equal steps of the interval that holds the rank,
    so no task ever has more than the counts.
    """
    low, high = values.agg(F.min(name), F.max(name)).first()
    above = 0
    while low < high:
        step = (high - low) / 1024
        if step <= 0 or low + step == low:
            break
        place = F.least(F.lit(1023), F.floor((F.col(name) - low) / step))
        counts = {r.place: r for r in values.where(F.col(name).between(low, high)).groupBy(place.alias("place"))
                  .agg(F.count("*").alias("n"), F.min(name).alias("low"), F.max(name).alias("high")).collect()}
        for k in sorted(counts, reverse=True):
            if above + counts[k].n >= count:
                break
            above += counts[k].n
        if (counts[k].low, counts[k].high) == (low, high):
            break
        low, high = counts[k].low, counts[k].high
    return low


def select_alike(documents: DataFrame, labels: DataFrame, share: float = SHARE, seed: int = 1) -> DataFrame:
    """Weigh ``documents`` (doc_id, text) by likeness to those that ``labels``
    (doc_id, quality) marks with 1, and select a ``share`` of them.

    Returns doc_id, log_weight, draw and selected. The noise of ``draw`` depends
    on the id and the seed only, so repeated rows stand or fall together, and so
    do ties at the limit. Without target rows all weights are 0 and the
    selection is a uniform draw. The log weight is that of a whole text, so of two
    documents alike the longer one has the clearer weight. The model of all texts
    counts every document, that of the target every document marked with 1.
    """
    spark = documents.sparkSession
    good = (labels.where("quality = 1 AND doc_id IS NOT NULL").select("doc_id").distinct()
            .withColumn("target", F.lit(True)))
    marked = documents.select("doc_id", "text").join(good.hint("merge"), "doc_id", "left").withColumn(
        "target", F.coalesce("target", F.lit(False)))
    raw, target = gram_counts(marked)
    ratios = np.zeros(PLACES)
    if target.sum():
        ratios = np.log((target + 1) / (target.sum() + PLACES)) - np.log((raw + 1) / (raw.sum() + PLACES))
    uniform = (F.pmod(F.xxhash64("doc_id", F.lit(seed)), F.lit(1 << 52)) + 0.5) / float(1 << 52)
    scored = (documents.select("doc_id", importance(F.col("text"), ratios).alias("log_weight"))
              .withColumn("draw", F.col("log_weight") - F.log(-F.log(uniform))))
    path = run_folder(spark, "quality")
    scored.write.parquet(path)
    scored = spark.read.parquet(path)
    rows = scored.count()
    if not rows:
        return scored.withColumn("selected", F.lit(False))
    limit = threshold(scored, "draw", max(1, round(rows * share)))
    return scored.withColumn("selected", F.col("draw") >= limit)


def selected_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Half of all documents, drawn by likeness to those labelled as good."""
    return select_alike(spark.read.parquet(f"{data_dir}/documents.parquet"), spark.read.parquet(f"{data_dir}/labels.parquet"))
