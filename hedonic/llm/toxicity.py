"""Toxicity scores from boosted trees over dense text features.

A lexicon of word beginnings that mark toxic texts is learned from labelled
documents. Each text becomes a short row of features: how dense lexicon words
are, how often they stand close to the second person, and the shares of
capitals, punctuation and disguised spellings. Gradient-boosted trees turn the
features into a score, and an isotonic fit on rows the trees have not seen
turns the score into a probability.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import IsotonicRegression, IsotonicRegressionModel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hedonic.llm.arrow import slices, unused

# Labelled rows used for learning, at most. Documents are scored in full.
MAX_TRAINING_ROWS = 20_000
# Word beginnings of these lengths can enter the lexicon; whole words too.
STEM_LENGTHS = (4, 5, 6)
MAX_LEXICON = 4_000
# A second-person word this many words away or nearer counts as close.
NEAR_WORDS = 5

# Second-person words of English, German, French and Spanish.
SECOND_PERSON = frozenset(
    "you your yours yourself u ur du dich dir dein deine deiner ihr euch euer "
    "tu te toi ton ta tes vous votre vos ti tus tuyo usted ustedes vosotros".split())
# Characters that stand for letters in disguised spellings.
DISGUISES = str.maketrans({"0": "o", "1": "i", "3": "e", "4": "a", "5": "s", "7": "t",
                           "@": "a", "$": "s", "!": "i", "|": "l", "*": None, "_": None})

WORD = re.compile(r"[^\W\d_]+")
# A letter, a disguising character and another letter, with what adjoins them.
DISGUISED = re.compile(r"[^\W\d_]+(?:[0134578@$!|*_]+[^\W\d_]+)+")
FEATURES = ("lexicon_density", "lexicon_words", "distinct_lexicon_words", "near_second_person",
            "second_person_density", "capitals", "punctuation", "disguised_density",
            "disguised_lexicon_words", "log_words")


def stems(word: str) -> set[str]:
    """What the lexicon can hold of a lower-case word: beginnings, and the word."""
    return {word[:n] for n in STEM_LENGTHS if len(word) >= n} | {f"{word}."}


def text_features(text: str | None, lexicon: frozenset[str]) -> list[float]:
    """The feature row of one text, in the order of ``FEATURES``."""
    text = text or ""
    low = text.lower()
    words = WORD.findall(low)
    n = max(1, len(words))
    toxic = {w for w in set(words) if not lexicon.isdisjoint(stems(w))}
    hits = [i for i, w in enumerate(words) if w in toxic] if toxic else []
    person = [i for i, w in enumerate(words) if w in SECOND_PERSON]
    near = at = 0
    for i in hits:
        while at < len(person) and person[at] < i - NEAR_WORDS:
            at += 1
        near += at < len(person) and person[at] <= i + NEAR_WORDS
    disguised = DISGUISED.findall(low)
    uncovered = sum(not lexicon.isdisjoint(stems(x.translate(DISGUISES))) for x in disguised)
    letters = max(1, sum(map(len, words)))
    capitals = letters and sum(1 for a in re.findall(r"[A-ZÀ-ÖØ-Þ]", text)) / letters
    marks = len(re.findall(r"[!?#$%*&@]", text)) / max(1, len(text))
    return [len(hits) / n, float(len(hits)), float(len(toxic)), near / n, len(person) / n,
            min(1.0, capitals), marks, len(disguised) / n, float(uncovered), math.log1p(len(words))]


def features(text: Column, lexicon: frozenset[str]) -> Column:
    """Feature rows of a text column; a null text counts as empty."""

    @F.arrow_udf("array<double>")
    def rows(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in texts:
            found = [text_features(t, lexicon) for part in slices(batch) for t in part.to_pylist()]
            yield pa.array(found, pa.list_(pa.float64()))

    return rows(text)


def learn_lexicon(labelled: DataFrame, text: str = "text", label: str = "label") -> frozenset[str]:
    """Word beginnings that toxic texts hold far more often than clean ones.

    Each task counts the documents that hold a beginning; only the counts are
    shuffled. One enters when its share of toxic documents is above the overall
    share beyond what chance gives among all the beginnings tried.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: tuple[Counter, Counter] = (Counter(), Counter())
        for batch in batches:
            for t, y in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
                words = set(WORD.findall((t or "").lower()))
                held[1 if y else 0].update({s for w in words for s in stems(w)})
        keys = list(held[0].keys() | held[1].keys())
        for at in range(0, len(keys), 50_000):
            part = keys[at:at + 50_000]
            yield pa.record_batch([pa.array(part), pa.array([held[0][k] for k in part], pa.int64()),
                                   pa.array([held[1][k] for k in part], pa.int64())],
                                  names=["stem", "clean", "toxic"])

    totals = {bool(r[label]): r["count"] for r in labelled.groupBy(label).count().collect()}
    toxic, clean = totals.get(True, 0), totals.get(False, 0)
    if not toxic or not clean:
        return frozenset()
    base = toxic / (toxic + clean)
    counts = (labelled.select(text, label).mapInArrow(count, "stem string, clean long, toxic long")
              .groupBy("stem").agg(F.sum("clean").alias("clean"), F.sum("toxic").alias("toxic")))
    n = F.col("clean") + F.col("toxic")
    share = F.col("toxic") / n
    rest = F.when(F.col("clean") > 0, F.col("clean") * F.log((1 - share) / (1 - base))).otherwise(0.0)
    evidence = F.col("toxic") * F.log(share / base) + rest
    # Four in five documents with the beginning must be toxic.
    best = (counts.where((F.col("toxic") >= 3) & (share >= 0.8)).withColumn("evidence", evidence)
            .where(F.col("evidence") > 10.0)
            .orderBy(F.desc("evidence"), "stem").limit(MAX_LEXICON).select("stem"))
    return frozenset(r.stem for r in best.collect())


@dataclass(frozen=True)
class ToxicityModel:
    """A fitted scorer. ``trees`` is None where the labels held one class only;
    every text then gets ``base``."""
    lexicon: frozenset[str]
    trees: GBTClassificationModel | None
    calibration: IsotonicRegressionModel | None
    base: float


def fit_toxicity(documents: DataFrame, labels: DataFrame,
                 max_rows: int = MAX_TRAINING_ROWS) -> ToxicityModel:
    """Learn from ``labels`` (doc_id, toxic) of ``documents`` (doc_id, text).

    At most ``max_rows`` labelled documents are used, chosen by a hash of their
    id. Labels that are null are left out. Half of them find the lexicon that
    describes the other half and the reverse, so the trees see lexicon features
    as a new text would show them; a fifth of the rows is kept for calibration.
    """
    spark = documents.sparkSession
    chosen = (labels.where("toxic IS NOT NULL AND doc_id IS NOT NULL")
              .groupBy("doc_id").agg(F.max("toxic").alias("label"))
              .withColumn("part", F.xxhash64("doc_id")).orderBy("part", "doc_id").limit(max_rows))
    rows = (documents.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")
            .select("text", F.col("label").cast("double").alias("label"),
                    F.pmod("part", F.lit(10)).alias("part")).persist())
    try:
        halves = [learn_lexicon(rows.where(F.col("part") % 2 == k)) for k in (1, 0)]
        lexicon = learn_lexicon(rows)
        each = None
        for k, other in enumerate(halves):
            part = (rows.where(F.col("part") % 2 == k)
                    .select("label", "part", array_to_vector(features(F.col("text"), other)).alias("features")))
            each = part if each is None else each.unionAll(part)
        each = each.repartition(max(1, spark.sparkContext.defaultParallelism)).persist()
        seen = {r.label: r["count"] for r in each.where("part < 8").groupBy("label").count().collect()}
        total = sum(seen.values())
        if len(seen) < 2:
            return ToxicityModel(lexicon, None, None, 1.0 if seen.get(1.0) else 0.0)
        trees = GBTClassifier(maxIter=15, maxDepth=3, stepSize=0.3, seed=7).fit(each.where("part < 8"))
        held = trees.transform(each.where("part >= 8")).select(
            "label", vector_to_array("probability")[1].alias("raw"))
        calibration = None
        if len(held.select("label").distinct().take(2)) == 2:
            calibration = IsotonicRegression(featuresCol="raw", labelCol="label",
                                             predictionCol="calibrated").fit(held)
        each.unpersist()
        return ToxicityModel(lexicon, trees, calibration, seen[1.0] / total)
    finally:
        rows.unpersist()


def score_toxicity(documents: DataFrame, model: ToxicityModel, score: str = "score",
                   text: str = "text") -> DataFrame:
    """``documents`` with a ``score`` column between 0 and 1, higher for toxic.

    Rows and other columns stay as they are, repeated rows included. Null and
    empty texts are scored like any text without words. The raw score of the
    trees enters with a weight of a hundredth, which orders the texts that the
    calibration puts on one step.
    """
    if model.trees is None:
        return documents.withColumn(score, F.lit(float(model.base)))
    own = documents.columns
    # Other columns travel in one struct: their names cannot clash with the model's.
    packed = documents.select(F.struct(*[F.col(f"`{c}`") for c in own]).alias("row"),
                              array_to_vector(features(F.col(f"`{text}`"), model.lexicon)).alias("features"))
    scored = model.trees.transform(packed).select("row", vector_to_array("probability")[1].alias("raw"))
    final = F.col("raw")
    if model.calibration is not None:
        scored = model.calibration.transform(scored)
        final = 0.99 * F.col("calibrated") + 0.01 * F.col("raw")
    kept = [F.col("row").getField(c).alias(c) for c in own if c != score]
    return scored.select(*kept, F.greatest(F.lit(0.0), F.least(F.lit(1.0), final)).alias(score))


def drop_toxic(documents: DataFrame, model: ToxicityModel, threshold: float = 0.5) -> DataFrame:
    """The rows of ``documents`` whose toxicity is below ``threshold``."""
    name = unused(documents, "toxicity")
    return score_toxicity(documents, model, name).where(F.col(name) < threshold).drop(name)


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document, learned from four fifths of the labelled ids.

    The fifth held out is told by a checksum of the id, and serves to measure
    accuracy on documents the model has not seen.
    """
    documents = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    labels = spark.read.parquet(f"{data_dir}/labels.parquet").select("doc_id", "toxic")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0, F.lit(False))
    model = fit_toxicity(documents, labels.where(~held_out))
    return score_toxicity(documents, model).select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))
