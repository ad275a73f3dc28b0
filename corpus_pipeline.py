"""From raw documents to packed training sequences, in five stages.

Each stage takes the session, the documents that the one before it kept, and
the folder of the tables, and returns what goes on. Its result is written as
Parquet to the shared checkpoint folder and read again, so a stage never repeats
the work of an earlier one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hedonic.llm.decontamination import drop_leaked
from hedonic.llm.ngram_join import drop_near_copies
from hedonic.llm.packing import pack, read_vocabulary
from hedonic.llm.privacy import replace_private, surrogate_key
from hedonic.llm.toxicity import drop_toxic, fit_toxicity
from hedonic.session import run_folder


def without_toxic(spark: SparkSession, docs: DataFrame, data: str) -> DataFrame:
    """Documents that a classifier trained on the labelled ones doesn't reject."""
    return drop_toxic(docs, fit_toxicity(docs, spark.read.parquet(f"{data}/labels.parquet")))


def without_near_copies(spark: SparkSession, docs: DataFrame, data: str) -> DataFrame:
    """One document of each group linked at 80% of their five-word sequences."""
    return drop_near_copies(docs)


def without_benchmark(spark: SparkSession, docs: DataFrame, data: str) -> DataFrame:
    """Documents that hold no benchmark item."""
    return drop_leaked(docs, spark.read.parquet(f"{data}/benchmark.parquet"))


def without_private_data(spark: SparkSession, docs: DataFrame, data: str) -> DataFrame:
    """All documents, with surrogates for personal data."""
    replaced = replace_private(docs, surrogate_key(spark))
    return replaced.withColumn("n_chars", F.length("text").cast("long")) if "n_chars" in docs.columns else replaced


def packed(spark: SparkSession, docs: DataFrame, data: str) -> DataFrame:
    """The pieces of all documents, with their places in sequences of 2,048 tokens."""
    return pack(docs, read_vocabulary())


STAGES = [
    ("toxicity", without_toxic),
    ("near_copies", without_near_copies),
    ("decontamination", without_benchmark),
    ("privacy", without_private_data),
    ("packing", packed),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a folder of tables."""
    folder = run_folder(spark, "corpus")
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
