"""End-to-end jobs write the same rows as the standalone queries."""

from __future__ import annotations

import os
import tempfile

import pandas as pd

from sale_data import data_root
from hedonic.plans import fitting, jobs, profile, scoring, validation


def test_write_results_manifest_matches_each_query(spark):
    path = os.path.join(data_root(), "sf0.001")
    out = tempfile.mkdtemp(prefix="run-results-")
    manifest = {r["result_name"]: r["row_count"] for r in jobs.write_results(spark, path, out).collect()}
    standalone = {
        "price_histogram": profile.price_histogram, "summary_table": profile.summary_table,
        "scatter_density": profile.scatter_density, "parsimony_select": validation.parsimony_select,
        "coefficient_table": fitting.coefficient_table, "top_coefficients": fitting.top_coefficients,
        "residuals": scoring.residuals, "predicted_vs_actual": scoring.predicted_vs_actual,
        "variable_panels": jobs.variable_panels}
    for name, job in standalone.items():
        assert manifest[name] == job(spark, path).count(), name
    assert manifest["cv_leaderboard"] == 7
    written = spark.read.parquet(f"{out}/coefficient_table").toPandas().sort_values("index")
    direct = fitting.coefficient_table(spark, path).toPandas().sort_values("index")
    pd.testing.assert_frame_equal(written.reset_index(drop=True), direct.reset_index(drop=True))


def test_full_run_is_repeatable(spark):
    path = os.path.join(data_root(), "sf0.001")
    out = tempfile.mkdtemp(prefix="run-full-")
    first = jobs.full_analysis_run(spark, path, out).toPandas().sort_values("position")
    scored = spark.read.parquet(f"{out}/scoring/scored_requests").count()
    second = jobs.full_analysis_run(spark, path, out).toPandas().sort_values("position")
    assert first.is_selected.sum() == 1
    pd.testing.assert_frame_equal(first.reset_index(drop=True), second.reset_index(drop=True))
    assert spark.read.parquet(f"{out}/scoring/scored_requests").count() == scored
    for table in ["cv_fold_metrics", "cv_leaderboard", "refit_selected", "coefficient_table",
                  "top_coefficients", "residuals", "residual_spread", "predicted_vs_actual"]:
        assert spark.read.parquet(f"{out}/{table}").count() > 0, table
