"""Scoring jobs and in-sample diagnostics of the selected model."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hedonic.functions import binning
from hedonic.functions.reshape import stack
from hedonic.functions.terms import level_or_missing
from hedonic.model import load_model, model_folder, save_model
from hedonic.operators import scoring
from hedonic.operators.ols import Fit
from hedonic.plans import sales as S
from hedonic.plans.context import SalesData
from hedonic.plans.fitting import _selected, in_sample
from hedonic.session import run_folder
from hedonic.specs import union_terms

REQUEST_KEY = "request_id"
SCORED_COLUMNS = ["request_id", "requested_at", "channel", "spec_name", "prediction",
                  "low", "high", "unseen_count"]


def _aligned(data: SalesData, requests: DataFrame, keep: list[str]) -> DataFrame:
    _, categorical, derived = union_terms(data.main)
    return scoring.align_rows(requests, keep, S.MODEL_NUMERICS, list(derived.values()),
                              categorical)


def align_scoring_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Requests widened to the model inputs, derived terms recomputed, nothing filled."""
    data = SalesData(spark, data_dir)
    return _aligned(data, data.tables.scoring_requests, [REQUEST_KEY])


def score_frame(data: SalesData, requests: DataFrame, fit: Fit, cv_mae: float | None,
                keep: list[str]) -> DataFrame:
    """Price aligned requests with ``fit`` and a ± ``cv_mae`` range."""
    return scoring.score(_aligned(data, requests, keep), fit, cv_mae, keep)


def predict_with_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every request priced by the selected model, ± its cross-validated MAE."""
    data = SalesData(spark, data_dir)
    sel, fit = _selected(data)
    return score_frame(data, data.tables.scoring_requests, fit, sel.cv_mae, [REQUEST_KEY])


def model_for_scoring(spark: SparkSession, data_dir: str, model_dir: str) -> tuple[Fit, float | None]:
    """The saved model at ``model_dir``; when none is saved yet, select, refit and save it."""
    try:
        return load_model(spark, model_dir)
    except Exception as missing:
        if "PATH_NOT_FOUND" not in str(missing) and not isinstance(missing, FileNotFoundError):
            raise
    sel, fit = _selected(SalesData(spark, data_dir))
    save_model(spark, fit, sel.cv_mae, model_dir)
    return fit, sel.cv_mae


def score_requests(spark: SparkSession, data_dir: str, output_dir: str | None = None,
                   model_dir: str | None = None) -> DataFrame:
    """The batch scoring job: load the model that the last refit saved (fitting it
    once if absent), price all requests with ranges and write the scored table."""
    folder = output_dir or run_folder(spark, "score_requests")
    fit, cv_mae = model_for_scoring(spark, data_dir, model_dir or model_folder(spark, data_dir))
    data = SalesData(spark, data_dir)
    scored = scored_requests(data, fit, cv_mae)
    path = f"{folder}/scored_requests"
    scored.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def scored_requests(data: SalesData, fit: Fit, cv_mae: float | None,
                    requests: DataFrame | None = None) -> DataFrame:
    """Requests (batch or streaming) priced by a fixed model, in output layout."""
    reqs = data.tables.scoring_requests if requests is None else requests
    return score_frame(data, reqs, fit, cv_mae,
                       [REQUEST_KEY, "requested_at", "channel"]).select(*SCORED_COLUMNS)


def unseen_scoring_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Request category values never seen in training, which score as the
    column's dropped reference level."""
    data = SalesData(spark, data_dir)
    items = [(c, level_or_missing(c)) for c in S.MODEL_CATEGORIES]
    train = (data.labelled().select(stack(items, "column_name", "value", None).alias("s"))
             .select("s.*").groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("n")))
    dropped = train.groupBy("column_name").agg(F.min("value").alias("scored_as"))
    asked = (data.tables.scoring_requests.select(stack(items, "column_name", "value", None).alias("s"))
             .select("s.*").groupBy("column_name", "value")
             .agg(F.count(F.lit(1)).alias("request_count")))
    unseen = asked.join(train.select("column_name", "value"), ["column_name", "value"], "left_anti")
    return unseen.join(dropped, "column_name", "left").select(
        "column_name", "value", "request_count", "scored_as")


def residuals(spark: SparkSession, data_dir: str) -> DataFrame:
    """In-sample prediction and residual of the selected model for every labelled row."""
    sel, fit = _selected(SalesData(spark, data_dir))
    return _residuals(sel, fit).select(S.KEY, S.LABEL, "prediction", "residual")


def _residuals(sel, fit: Fit) -> DataFrame:
    return in_sample(sel.fits, fit).withColumn("residual", F.col(S.LABEL) - F.col("prediction"))


def predicted_vs_actual(spark: SparkSession, data_dir: str, bins: int = 50) -> DataFrame:
    """Joint counts of actual and predicted price on shared bounds."""
    sel, fit = _selected(SalesData(spark, data_dir))
    return predicted_vs_actual_from(_residuals(sel, fit), bins)


def predicted_vs_actual_from(res: DataFrame, bins: int = 50) -> DataFrame:
    r = res.agg(F.least(F.min(S.LABEL), F.min("prediction")).alias("lo"),
                F.greatest(F.max(S.LABEL), F.max("prediction")).alias("hi")).first()
    lo, hi = binning.span(F.lit(r["lo"]), F.lit(r["hi"]))
    return (res.groupBy(binning.bin_index(F.col(S.LABEL), lo, hi, bins).alias("actual_bin"),
                        binning.bin_index(F.col("prediction"), lo, hi, bins).alias("predicted_bin"))
            .agg(F.count(F.lit(1)).alias("row_count"))
            .select("actual_bin", "predicted_bin", "row_count",
                    F.lit(r["lo"]).cast("double").alias("lo"),
                    F.lit(r["hi"]).cast("double").alias("hi")))


def residual_spread(spark: SparkSession, data_dir: str, bins: int = 20) -> DataFrame:
    """Residual mean, spread and mean absolute size per bin of the prediction."""
    sel, fit = _selected(SalesData(spark, data_dir))
    return residual_spread_from(_residuals(sel, fit), bins)


def residual_spread_from(res: DataFrame, bins: int = 20) -> DataFrame:
    spark = res.sparkSession
    r = res.agg(F.min("prediction").alias("lo"), F.max("prediction").alias("hi")).first()
    lo, hi = binning.span(F.lit(r["lo"]), F.lit(r["hi"]))
    e = F.col("residual")
    per_bin = res.groupBy(binning.bin_index(F.col("prediction"), lo, hi, bins).alias("bin")).agg(
        F.count(F.lit(1)).alias("n"), F.avg(e).alias("mean_residual"),
        F.when(F.count(e) >= 2, F.stddev_samp(e)).alias("std_residual"),
        F.avg(F.abs(e)).alias("mean_abs_residual"))
    grid = spark.range(bins).select(F.col("id").cast("int").alias("bin"))
    return grid.join(per_bin, "bin", "left").select(
        "bin", binning.edge(lo, hi, bins, F.col("bin")).alias("low"),
        binning.edge(lo, hi, bins, F.col("bin") + 1).alias("high"),
        F.coalesce("n", F.lit(0)).cast("long").alias("n"),
        "mean_residual", "std_residual", "mean_abs_residual")


def largest_residuals(spark: SparkSession, data_dir: str, k: int = 20) -> DataFrame:
    """The ``k`` labelled rows the selected model prices worst (a top-k, not a sort)."""
    sel, fit = _selected(SalesData(spark, data_dir))
    res = _residuals(sel, fit)
    order = [F.abs("residual").desc(), F.col(S.KEY), F.col("prediction")]
    top = res.orderBy(*order).limit(k)
    w = Window.orderBy(*order)
    return top.select(F.row_number().over(w).cast("int").alias("rank"), S.KEY, S.LABEL,
                      "prediction", "residual",
                      F.col(f"raw_{S.LIVING_AREA}").alias(S.LIVING_AREA),
                      F.col(f"raw_{S.NEIGHBORHOOD}").alias(S.NEIGHBORHOOD))


# ---------------------------------------------------------------------------
# DuckDB statements of the same results, over views named like the tables.

ALIGN_SCORING_ROWS_SQL = """
SELECT request_id, overall_qual::DOUBLE AS overall_qual, overall_cond::DOUBLE AS overall_cond,
  gr_liv_area::DOUBLE AS gr_liv_area, total_bsmt_sf::DOUBLE AS total_bsmt_sf,
  garage_cars::DOUBLE AS garage_cars, year_built::DOUBLE AS year_built,
  lot_area::DOUBLE AS lot_area, full_bath::DOUBLE AS full_bath,
  tot_rms_abv_grd::DOUBLE AS tot_rms_abv_grd,
  gr_liv_area::DOUBLE * gr_liv_area AS gr_liv_area_sq,
  year_built::DOUBLE * year_built AS year_built_sq,
  lot_area::DOUBLE * lot_area AS lot_area_sq,
  overall_qual::DOUBLE * gr_liv_area AS qual_x_area,
  gr_liv_area::DOUBLE * (CASE WHEN neighborhood IS NOT DISTINCT FROM 'KestrlHt' THEN 1 ELSE 0 END) AS kestrel_x_area,
  year_built::DOUBLE * overall_cond AS built_x_cond,
  coalesce(neighborhood, 'Missing') AS neighborhood, coalesce(ms_zoning, 'Missing') AS ms_zoning,
  coalesce(kitchen_qual, 'Missing') AS kitchen_qual, coalesce(exter_qual, 'Missing') AS exter_qual
FROM scoring_requests
"""

UNSEEN_SCORING_LEVELS_SQL = "WITH t AS (" + "\nUNION ALL\n".join(
    f"SELECT DISTINCT '{c}' AS column_name, coalesce({c}, 'Missing') AS value FROM house_sales "
    f"WHERE sale_price IS NOT NULL" for c in S.MODEL_CATEGORIES) + "),\nq AS (" + "\nUNION ALL\n".join(
    f"SELECT '{c}' AS column_name, coalesce({c}, 'Missing') AS value FROM scoring_requests"
    for c in S.MODEL_CATEGORIES) + """),
d AS (SELECT column_name, min(value COLLATE "C") AS scored_as FROM t GROUP BY column_name)
SELECT q.column_name, q.value, count(*)::BIGINT AS request_count, any_value(d.scored_as) AS scored_as
FROM q LEFT JOIN d USING (column_name)
WHERE NOT EXISTS (SELECT 1 FROM t WHERE t.column_name = q.column_name AND t.value = q.value)
GROUP BY q.column_name, q.value
"""
