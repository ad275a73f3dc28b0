"""Streaming jobs over the sale tables.

Each job streams its input with ``trigger(availableNow=True)`` into sinks
under a run folder in the shared checkpoint location, waits for the input to
be drained and returns the sink read back as a batch DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hedonic.plans import records as R
from hedonic.plans import sales as S
from hedonic.plans.context import SalesData
from hedonic.plans.scoring import SCORED_COLUMNS, model_for_scoring, scored_requests
from hedonic.session import run_folder
from hedonic.sources.tables import Tables
from hedonic.streaming import streams
from hedonic.streaming.bucketed import BucketedTable

STREAM_FEED_COLUMNS = ["feed_file", "line_no", "received_at", "sale_id", "ms_zoning",
                       "neighborhood", "overall_qual", "gr_liv_area", "sale_price", "remarks"]
ACCEPTED_SCHEMA = ("feed_file string, line_no bigint, received_at timestamp, "
                   + ", ".join(f"{f.name} {'bigint' if f.kind == 'long' else f.kind}"
                               for f in R.FEED_FIELDS))
REJECTED_SCHEMA = "feed_file string, line_no bigint, reason string, line string"


def feed_ingest(spark: SparkSession, lines: DataFrame, folder: str,
                trigger_once: bool = True):
    """Start the feed ingest: per micro-batch, accepted records go to the
    staging table (also the change set the sales table merges) and refused
    lines to the quarantine table."""
    writer = streams.batch_folder_writer(
        {"staging": R.accepted_records, "quarantine": R.rejected_lines}, folder,
        prepare=R.parse_feed)
    w = (lines.writeStream.foreachBatch(writer)
         .option("checkpointLocation", f"{folder}/checkpoint/feed"))
    if trigger_once:
        w = w.trigger(availableNow=True)
    return w.start()


def _feed_stream(spark: SparkSession, data_dir: str, max_files: int | None = None) -> DataFrame:
    t = Tables(spark, data_dir)
    return streams.stream_source(spark, t.path("sale_feed_lines"), t.sale_feed_lines.schema, max_files)


def stream_sale_feed(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Ingest feed lines as files arrive; the staging table ends equal to the
    batch load, and the quarantine to its rejected lines."""
    folder = output_dir or run_folder(spark, "stream_sale_feed")
    streams.run_available(feed_ingest(spark, _feed_stream(spark, data_dir), folder))
    return staged(spark, folder).select(*STREAM_FEED_COLUMNS)


def staged(spark: SparkSession, folder: str) -> DataFrame:
    return streams.read_batches(spark, folder, "staging", ACCEPTED_SCHEMA)


def quarantined(spark: SparkSession, folder: str) -> DataFrame:
    return streams.read_batches(spark, folder, "quarantine", REJECTED_SCHEMA)


# Hash buckets of the streamed sales table; a micro-batch rewrites only those
# that its sales fall in. Choose more for a larger table when it is created.
SALES_BUCKETS = 64


def bucketed_sales(spark: SparkSession, folder: str) -> BucketedTable:
    return BucketedTable(spark, f"{folder}/sales", S.KEY)


def merge_batch_into(table: BucketedTable, accepted: DataFrame) -> None:
    """Merge one batch's accepted records into the buckets that it touches.

    The table has one row per sale, so it meets the updates directly. Merging
    the same batch again changes nothing, so a replayed batch is harmless.
    """
    touched = table.touched(accepted)
    if touched:
        table.replace(R.merge_updates(table.read(touched), accepted))


def upsert_writer(spark: SparkSession, data_dir: str, folder: str, buckets: int = SALES_BUCKETS):
    """The per-batch function of the streamed upsert: stage and quarantine the
    batch, then merge its accepted records into the sales table.

    The table starts as the current version of every sale. A restart finds it
    as it stands, with the buckets it was created with."""
    table = bucketed_sales(spark, folder)
    table.create(R.current_table(Tables(spark, data_dir).house_sales).withColumn("from_feed", F.lit(False)), buckets)
    stage = streams.batch_folder_writer(
        {"staging": R.accepted_records, "quarantine": R.rejected_lines}, folder,
        prepare=R.parse_feed)

    def write(batch: DataFrame, batch_id: int) -> None:
        stage(batch, batch_id)
        merge_batch_into(table, staged_batch(spark, folder, batch_id))
    return write


def staged_batch(spark: SparkSession, folder: str, batch_id: int) -> DataFrame:
    return spark.read.parquet(f"{folder}/staging/batch_id={batch_id}")


def stream_upsert_sales(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Merge arriving feed records into the current sales table, batch by batch.

    The sales table starts as the current version of every sale and is kept
    bucketed by a hash of the sale; each micro-batch stages its records,
    quarantines refused lines and merges into the buckets it touches. Files
    may arrive in any order (the newest version wins), and a restart resumes
    from the checkpoint.
    """
    folder = output_dir or run_folder(spark, "stream_upsert_sales")
    writer = upsert_writer(spark, data_dir, folder)
    q = (_feed_stream(spark, data_dir).writeStream.foreachBatch(writer)
         .option("checkpointLocation", f"{folder}/checkpoint/feed")
         .trigger(availableNow=True).start())
    streams.run_available(q)
    return sales_table(spark, folder).select(*R.UPSERT_COLUMNS)


def sales_table(spark: SparkSession, folder: str) -> DataFrame:
    """The streamed sales table as it stands."""
    return bucketed_sales(spark, folder).read()


def stream_sales_profile(spark: SparkSession, data_dir: str, output_dir: str | None = None,
                         max_files: int | None = None) -> DataFrame:
    """Keep the key-variable summary current while sale records arrive."""
    folder = output_dir or run_folder(spark, "stream_sales_profile")
    t = Tables(spark, data_dir)
    source = streams.stream_source(spark, t.path("house_sales"), t.house_sales.schema, max_files)
    summary = streams.running_summary(source, S.SUMMARY_VARIABLES)

    def replace(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{folder}/summary")

    q = (summary.writeStream.outputMode("complete").foreachBatch(replace)
         .option("checkpointLocation", f"{folder}/checkpoint/summary")
         .trigger(availableNow=True).start())
    streams.run_available(q)
    return spark.read.parquet(f"{folder}/summary").select(
        "position", "variable", "n", "mean", "std", "min", "max")


def score_request_stream(spark: SparkSession, data_dir: str, output_dir: str | None = None,
                         max_files: int | None = None) -> DataFrame:
    """Score requests as they arrive with a model fixed for the whole run.

    The model is kept beside the stream's checkpoint, where a restart finds it.
    Scoring keeps no state, so late requests are scored like any other; the
    file sink's commit log makes output exactly-once across restarts.
    """
    folder = output_dir or run_folder(spark, "score_request_stream")
    data = SalesData(spark, data_dir)
    fit, cv_mae = model_for_scoring(spark, data_dir, f"{folder}/model")
    t = data.tables
    source = streams.stream_source(spark, t.path("scoring_requests"), t.scoring_requests.schema,
                                   max_files)
    scored = scored_requests(data, fit, cv_mae, requests=source)
    q = (scored.writeStream.format("parquet").option("path", f"{folder}/scored")
         .option("checkpointLocation", f"{folder}/checkpoint/scored")
         .trigger(availableNow=True).start())
    streams.run_available(q)
    return spark.read.parquet(f"{folder}/scored").select(*SCORED_COLUMNS)
