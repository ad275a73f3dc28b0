"""Retraining on newly delivered sales, and the choice between the old model and the new."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hedonic.model import model_folder, save_model
from hedonic.plans import sales as S
from hedonic.plans.context import SalesData
from hedonic.plans.fitting import _selected
from hedonic.plans.records import accepted_records, parse_feed, rejected_lines, upsert
from hedonic.plans.scoring import REQUEST_KEY, score_frame
from hedonic.session import run_folder

CURRENT, REFRESHED = "current", "refreshed"


def refresh_model(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Fit the selected spec again with the sales that offices have delivered since,
    and keep whichever model prices requests better whose houses have sold.

    Writes refused feed lines and the merged sales. Both models are saved as versions
    of the run, and the kept one in a place of its own, apart from the model that
    prices requests, so that a change of model stays a decision. A tie, or no house
    sold since, keeps the current model.
    """
    folder = output_dir or run_folder(spark, "refresh_model")
    data = SalesData(spark, data_dir)
    parsed = parse_feed(data.tables.sale_feed_lines).persist()
    try:
        rejected_lines(parsed).write.mode("overwrite").parquet(f"{folder}/quarantine")
        upsert(data.tables.house_sales, accepted_records(parsed)).write.mode("overwrite").parquet(f"{folder}/sales")
    finally:
        parsed.unpersist()
    selected, current = _selected(data)
    refreshed = data.fits([data.spec(selected.spec)], folds=None, sales=spark.read.parquet(f"{folder}/sales")).full_fit(selected.spec)
    sold = data.tables.request_outcomes.where("sale_price IS NOT NULL").select(REQUEST_KEY, F.col(S.LABEL).cast("double").alias("realised"))
    asked = data.tables.scoring_requests.join(sold, REQUEST_KEY)
    models, errors = {CURRENT: current, REFRESHED: refreshed}, {}
    for name, fit in models.items():
        save_model(spark, fit, selected.cv_mae, f"{folder}/models/{name}")
        miss = F.col("realised") - F.col("prediction")
        errors[name] = (score_frame(data, asked, fit, selected.cv_mae, [REQUEST_KEY, "realised"])
                        .agg(F.count("*").alias("n"), F.avg(F.abs(miss)).alias("mae"), F.sqrt(F.avg(miss * miss)).alias("rmse")).first())
    better = bool(errors[CURRENT].n) and errors[REFRESHED].mae < errors[CURRENT].mae
    kept = REFRESHED if better else CURRENT
    save_model(spark, models[kept], selected.cv_mae, f"{output_dir}/kept_model" if output_dir else model_folder(spark, data_dir) + "-kept")
    return spark.createDataFrame(
        [(name, selected.spec, fit.n_rows, errors[name].n, errors[name].mae, errors[name].rmse, name == kept) for name, fit in models.items()],
        "model string, spec_name string, n_train bigint, n_scored bigint, mae double, rmse double, is_kept boolean")
