"""Streaming jobs survive a failure mid-run without losing or repeating rows."""

from __future__ import annotations

import os
import tempfile

import pandas as pd
import pytest
from pyspark.sql import functions as F

from sale_data import data_root
from hedonic.plans import streams as J
from hedonic.streaming import streams


@pytest.fixture(scope="module")
def split_feed(spark):
    """The feed table written as several files, each holding whole feed files."""
    folder = tempfile.mkdtemp(prefix="run-feed-")
    lines = spark.read.parquet(os.path.join(data_root(), "sf0.01", "sale_feed_lines.parquet"))
    (lines.withColumn("part", F.pmod(F.xxhash64("feed_file"), F.lit(4)))
     .repartition(4, "part").write.partitionBy("part").parquet(f"{folder}/lines"))
    return folder, lines


def test_streamed_profile_equals_summary_table(spark):
    from hedonic.plans import profile
    path = os.path.join(data_root(), "sf0.01")
    out = tempfile.mkdtemp(prefix="run-profile-")
    got = J.stream_sales_profile(spark, path, out).toPandas().sort_values("position")
    want = profile.summary_table(spark, path).toPandas().sort_values("position")
    assert list(got.variable) == list(want.variable)
    assert (got.n.values == want.n.values).all()
    for col in ["mean", "std", "min", "max"]:
        pd.testing.assert_series_equal(got[col].reset_index(drop=True),
                                       want[col].reset_index(drop=True), rtol=1e-9)


def test_streamed_scores_equal_batch_scores(spark):
    from hedonic.plans import scoring
    path = os.path.join(data_root(), "sf0.001")
    out = tempfile.mkdtemp(prefix="run-score-")
    got = J.score_request_stream(spark, path, out).toPandas().sort_values("request_id")
    want = scoring.score_requests(spark, path, out + "/batch").toPandas().sort_values("request_id")
    assert got.request_id.is_unique and len(got) == len(want)
    pd.testing.assert_frame_equal(got.reset_index(drop=True), want.reset_index(drop=True))


def test_profile_stream_restart_neither_loses_nor_double_counts(spark):
    from hedonic.plans import profile, sales
    path = os.path.join(data_root(), "sf0.01")
    folder = tempfile.mkdtemp(prefix="run-sales-")
    sales_df = spark.read.parquet(f"{path}/house_sales.parquet")
    (sales_df.withColumn("year", F.year("recorded_at")).repartition(3, "year")
     .write.partitionBy("year").parquet(f"{folder}/sales"))
    out = tempfile.mkdtemp(prefix="run-summary-")
    schema = spark.read.parquet(f"{folder}/sales").schema

    def start(write):
        source = streams.stream_source(spark, f"{folder}/sales", schema, max_files_per_trigger=2)
        summary = streams.running_summary(source, sales.SUMMARY_VARIABLES)
        return (summary.writeStream.outputMode("complete").foreachBatch(write)
                .option("checkpointLocation", f"{out}/checkpoint").trigger(availableNow=True).start())

    def replace(batch, batch_id):
        batch.write.mode("overwrite").parquet(f"{out}/summary")

    def failing(batch, batch_id):
        replace(batch, batch_id)
        if batch_id == 2:
            raise RuntimeError("injected failure after the batch wrote its output")

    with pytest.raises(Exception):
        streams.run_available(start(failing))
    streams.run_available(start(replace))
    got = spark.read.parquet(f"{out}/summary").toPandas().sort_values("position")
    want = profile.summary_table(spark, path).toPandas().sort_values("position")
    assert (got.n.values == want.n.values).all()
    for col in ["mean", "std", "min", "max"]:
        pd.testing.assert_series_equal(got[col].reset_index(drop=True),
                                       want[col].reset_index(drop=True), rtol=1e-9)


def test_scoring_uses_the_saved_model(spark, monkeypatch):
    from hedonic.plans import fitting, scoring
    path = os.path.join(data_root(), "sf0.001")
    fitting.refit_selected(spark, path).collect()
    out = tempfile.mkdtemp(prefix="run-score-")
    J.score_request_stream(spark, path, out)
    monkeypatch.setattr(scoring, "_selected", lambda *_: pytest.fail("the model was fitted again"))
    assert scoring.score_requests(spark, path).count() > 0
    assert J.score_request_stream(spark, path, out).count() > 0
