"""Language identification with a string kernel.

Two texts are alike as far as they hold the same character sequences: the
kernel counts the sequences of one to four bytes present in both, divided by
the geometric mean of what each holds. Landmark texts of every language stand
in for the full kernel matrix (Nystroem's method), and one ridge regression for
each language against the rest is fitted on the likeness to the landmarks.
Scoring a batch of texts is then two matrix products.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hedonic.llm.arrow import mix, slices, utf8

# Sequences of one to this many bytes, hashed into this many places.
SPECTRUM = 4
PLACES = 1 << 13
# Landmarks in all, and labelled rows for learning of each language, at most.
LANDMARKS = 256
ROWS_PER_LANGUAGE = 2_000
RIDGE = 1e-3
BATCH_BYTES = 1 << 20


def presence(texts: pa.Array) -> np.ndarray:
    """A row for each text with 1 where one of its byte sequences is hashed to.

    Upper case counts as lower case. Each row is divided by its length, so a
    product of two rows is their kernel value. A text without bytes is all 0.
    """
    data, offsets = utf8(pc.utf8_lower(texts))
    out = np.zeros(len(texts) * PLACES, np.float32)
    row = np.repeat(np.arange(len(texts), dtype=np.int64) * PLACES, np.diff(offsets))
    left = np.repeat(offsets[1:], np.diff(offsets)) - np.arange(len(data))
    joined = np.zeros(len(data), np.uint64)
    for n in range(1, SPECTRUM + 1):
        joined = joined[:len(data) - n + 1]
        if not len(joined):
            break
        joined = (joined << np.uint64(8)) | data[n - 1:]
        whole = left[:len(joined)] >= n
        place = (mix(joined + np.uint64(n << 40)) % np.uint64(PLACES)).astype(np.int64)
        out[(row[:len(joined)] + place)[whole]] = 1
    out = out.reshape(len(texts), PLACES)
    return out / np.sqrt(np.maximum(out.sum(axis=1, keepdims=True), 1))


@dataclass(frozen=True)
class LanguageModel:
    """Landmark rows, and for each language the weight of each landmark."""
    languages: list[str]
    landmarks: np.ndarray
    weights: np.ndarray


def fit_languages(documents: DataFrame, rows_per_language: int = ROWS_PER_LANGUAGE,
                  landmarks: int = LANDMARKS) -> LanguageModel:
    """Learn from ``documents`` (text, lang); rows without either are left out.

    Of each language, at most ``rows_per_language`` different texts enter, those
    with the smallest hashes, and the first of these are its landmarks. Only
    hashes are ranked; texts are picked where they are read. The tasks send sums of
    the size of the landmark matrix to the driver, never rows.
    """
    spark = documents.sparkSession
    hashed = (documents.where("lang IS NOT NULL AND length(text) > 0").select("text", "lang")
              .withColumn("at", F.xxhash64("text")))
    first = (hashed.select("lang", "at").distinct()
             .withColumn("n", F.row_number().over(Window.partitionBy("lang").orderBy("at")))
             .where(F.col("n") <= rows_per_language))
    chosen = hashed.join(F.broadcast(first), ["lang", "at"]).dropDuplicates(["lang", "at"]).persist()
    try:
        languages = [r.lang for r in chosen.select("lang").distinct().orderBy("lang").collect()]
        if not languages:
            return LanguageModel([], np.zeros((0, PLACES), np.float32), np.zeros((0, 0), np.float32))
        each = max(1, landmarks // len(languages))
        texts = [r.text for r in chosen.where(F.col("n") <= each).orderBy("lang", "n").select("text").collect()]
        marks = np.concatenate([presence(part) for part in slices(pa.array(texts), BATCH_BYTES)])
        number = {name: i for i, name in enumerate(languages)}

        def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            size = len(marks)
            total = np.zeros((size, size + len(number)))
            for batch in batches:
                at = 0
                for part in slices(batch.column(0), BATCH_BYTES):
                    kernel = presence(part) @ marks.T
                    target = np.full((len(part), len(number)), -1, np.float32)
                    names = batch.column(1).slice(at, len(part)).to_pylist()
                    target[np.arange(len(part)), [number[x] for x in names]] = 1
                    total += kernel.T @ np.hstack([kernel, target])
                    at += len(part)
            yield pa.record_batch([pa.array([total.tobytes()], pa.binary())], names=["sums"])

        parts = (chosen.select("text", "lang").repartition(spark.sparkContext.defaultParallelism)
                 .mapInArrow(sums, "sums binary").toLocalIterator())
        total = np.zeros((len(marks), len(marks) + len(languages)))
        for part in parts:
            total += np.frombuffer(part.sums).reshape(total.shape)
    finally:
        chosen.unpersist()
    gram, target = total[:, :len(marks)], total[:, len(marks):]
    own = (marks @ marks.T).astype(np.float64)
    ridge = RIDGE * max(1.0, gram.trace() / len(marks))
    weights = np.linalg.solve(gram + ridge * (own + 1e-6 * np.eye(len(marks))), target)
    return LanguageModel(languages, marks, weights.astype(np.float32))


def language(text: Column, model: LanguageModel) -> Column:
    """The language of a text column and a score from 0 to 1, as a struct.

    A text that is null or has no letter is ``und`` with score 0, as is any text
    where nothing could be learned.
    """
    names, marks, weights = model.languages, model.landmarks, model.weights

    @F.arrow_udf("lang string, score double")
    def predict(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in texts:
            langs, scores = [], []
            for part in slices(batch, BATCH_BYTES):
                values = (presence(part) @ marks.T) @ weights
                best = values.argmax(axis=1)
                langs += [names[i] for i in best]
                scores.append(np.clip((values[np.arange(len(best)), best] + 1) / 2, 0, 1))
            yield pa.StructArray.from_arrays(
                [pa.array(langs, pa.string()), pa.array(np.concatenate([np.zeros(0), *scores]), pa.float64())],
                names=["lang", "score"])

    unknown = F.struct(F.lit("und").alias("lang"), F.lit(0.0).alias("score"))
    if not names:
        return unknown
    return F.when(F.coalesce(text, F.lit("")).rlike(r"\p{L}"), predict(text)).otherwise(unknown)


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document, learned from two thirds of the ids.

    The third held out is told by a checksum of the id, and serves to measure
    accuracy on documents the model has not seen.
    """
    documents = spark.read.parquet(f"{data_dir}/documents.parquet")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1, F.lit(False))
    model = fit_languages(documents.where(~held_out))
    return (documents.select("doc_id", held_out.alias("held_out"), language(F.col("text"), model).alias("found"))
            .select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"), "found.score"))
