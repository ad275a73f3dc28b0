"""Structured Streaming versions of the ingest, profile and scoring jobs.

Every query keeps its progress in a checkpoint folder, so a stopped or
failed run restarts where it left off. Sinks are idempotent per micro-batch:
``foreachBatch`` writers overwrite a folder named after the batch id, so a
batch replayed after a failure replaces its own output instead of adding to
it, and the built-in file sink records committed batches in its own log.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from hedonic.functions.stats import stddev_sample


def stream_source(spark: SparkSession, path: str, schema: StructType,
                  max_files_per_trigger: int | None = None) -> DataFrame:
    """A Parquet file source over ``path`` (a folder of arriving files, or one file).

    The file source needs a folder as its base; a single file is named
    through a one-character glob so only that file matches.
    """
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", int(max_files_per_trigger))
    fs_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    fs = fs_path.getFileSystem(spark._jsc.hadoopConfiguration())
    if fs.exists(fs_path) and fs.getFileStatus(fs_path).isFile():
        path = path[:-1] + "[" + path[-1] + "]"
    return reader.parquet(path)


def run_available(query: StreamingQuery) -> None:
    """Wait until an ``availableNow`` query has processed everything and stopped."""
    query.awaitTermination()
    error = query.exception()
    if error is not None:
        raise RuntimeError(f"streaming query {query.name or query.id} failed: {error}")


def batch_folder_writer(targets: dict[str, Callable[[DataFrame], DataFrame]], root: str,
                        prepare: Callable[[DataFrame], DataFrame] | None = None):
    """A ``foreachBatch`` function writing each target to ``root/<name>/batch_id=<id>``.

    ``prepare`` runs once per batch and its result is kept for all targets.
    Overwriting the batch's own folder makes a replayed batch idempotent;
    reading ``root/<name>`` afterwards unions all batches.
    """
    def write(batch: DataFrame, batch_id: int) -> None:
        b = (prepare(batch) if prepare else batch).persist()
        try:
            for name, make in targets.items():
                make(b).write.mode("overwrite").parquet(f"{root}/{name}/batch_id={batch_id}")
        finally:
            b.unpersist()
    return write


def read_batches(spark: SparkSession, root: str, name: str, schema: str) -> DataFrame:
    """All batch folders of a target (empty when nothing was written yet)."""
    path = f"{root}/{name}"
    try:
        return spark.read.parquet(path).drop("batch_id")
    except Exception as missing:
        if "PATH_NOT_FOUND" not in str(missing) and "UNABLE_TO_INFER_SCHEMA" not in str(missing):
            raise
        return spark.createDataFrame([], schema)


def running_summary(stream: DataFrame, variables: list[str]) -> DataFrame:
    """Streaming aggregate: n, mean, sample std, min and max per variable.

    The aggregation state is one buffer per variable, so it stays constant
    in size however many records arrive; no watermark is needed and late
    records are always counted.
    """
    items = F.explode(F.array(*[
        F.struct(F.lit(i).alias("position"), F.lit(v).alias("variable"),
                 F.col(v).cast("double").alias("x"))
        for i, v in enumerate(variables)]))
    long = stream.select(items.alias("s")).select("s.*")
    return long.groupBy("position", "variable").agg(
        F.count("x").alias("n"), F.avg("x").alias("mean"), stddev_sample("x").alias("std"),
        F.min("x").alias("min"), F.max("x").alias("max"))
