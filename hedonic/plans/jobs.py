"""End-to-end jobs: profiling, framing, result writing and the full analysis.

Each job writes its result tables under an output folder (one sub-folder per
table, replaced on rerun) and computes shared work once: the cross-validated
selection feeds the leaderboard, the coefficients, the residual diagnostics
and the scoring of requests.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hedonic.model import save_model
from hedonic.operators import crossval
from hedonic.operators import profile as P
from hedonic.operators import selection as sel_ops
from hedonic.plans import fitting, scoring
from hedonic.plans import profile as prof
from hedonic.plans import sales as S
from hedonic.plans import validation as V
from hedonic.plans.context import SalesData, Selection
from hedonic.session import concurrently, run_folder
from hedonic.sources.tables import Tables


def _write(df: DataFrame, folder: str, name: str) -> DataFrame:
    """Replace table ``name`` under ``folder`` and return it read back."""
    path = f"{folder}/{name}"
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.parquet(path)


def profile_sales(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """The descriptive job: writes the table shape, preview, key-variable
    summary and price histogram; returns the price summary."""
    folder = output_dir or run_folder(spark, "profile_sales")
    _write(prof.table_shape(spark, data_dir), folder, "table_shape")
    _write(prof.preview(spark, data_dir), folder, "preview")
    _write(prof.summary_table(spark, data_dir), folder, "summary_table")
    _write(prof.price_histogram(spark, data_dir), folder, "price_histogram")
    return prof.target_summary(spark, data_dir)


def frame_problem(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """The framing job: flags the sale-time (leaky) columns, computes the
    in-sample naive benchmark and writes the quality-versus-price table."""
    folder = output_dir or run_folder(spark, "frame_problem")
    t = Tables(spark, data_dir)
    _write(prof.scatter_density(spark, data_dir), folder, "scatter_density")
    columns = t.house_sales.columns
    bench = P.baseline_in_sample(t.house_sales, S.LABEL).first()
    forbidden = t.model_specs.select(F.explode("forbidden").alias("column_name")).distinct()
    return forbidden.select(
        "column_name", F.col("column_name").isin(*columns).alias("present"),
        F.lit(bench["mae"] if bench else None).cast("double").alias("benchmark_mae"),
        F.lit(bench["rmse"] if bench else None).cast("double").alias("benchmark_rmse"))


def variable_panels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-variable evidence for the inputs of the categorical model: line fits
    for numerics, price quartiles and median rank per level for categories."""
    data = SalesData(spark, data_dir)
    spec = data.spec(S.CATEGORICAL_SPEC)
    sales = data.tables.house_sales
    fits = P.simple_regression(sales, list(spec.numeric), S.LABEL).select(
        F.col("predictor").alias("variable"), F.lit("numeric").alias("kind"),
        F.lit(None).cast("string").alias("level"), F.col("n_pairs").alias("n"),
        "slope", "intercept", "r2", F.lit(None).cast("double").alias("q1"),
        F.lit(None).cast("double").alias("median"), F.lit(None).cast("double").alias("q3"),
        F.lit(None).cast("int").alias("rank"))
    cats = list(spec.categorical)
    boxes = P.box_stats(sales, cats, S.LABEL)
    ranks = P.group_median_rank(sales, cats, S.LABEL).select("column_name", "level", "rank")
    levels = boxes.join(ranks, ["column_name", "level"]).select(
        F.col("column_name").alias("variable"), F.lit("categorical").alias("kind"), "level",
        F.col("row_count").alias("n"), F.lit(None).cast("double").alias("slope"),
        F.lit(None).cast("double").alias("intercept"), F.lit(None).cast("double").alias("r2"),
        "q1", "median", "q3", F.col("rank").cast("int").alias("rank"))
    return fits.unionByName(levels)


def _selection_outputs(spark: SparkSession, data: SalesData):
    """Cross-validate once and derive every selection-dependent table."""
    lf = data.fits(carry=(S.LIVING_AREA, S.NEIGHBORHOOD))
    metrics = crossval.fold_metrics(lf).select(*V.FOLD_METRIC_COLUMNS)
    return lf, metrics


def write_results(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Save each analysis output as its own table and return a manifest.

    The profile tables and the cross-validation branch are independent and
    run concurrently; so do the tables derived from the selected model.
    """
    folder = output_dir or run_folder(spark, "write_results")
    data = SalesData(spark, data_dir)

    def model_tables() -> dict[str, DataFrame]:
        lf, metrics = _selection_outputs(spark, data)
        metrics = _write(metrics, folder, "cv_fold_metrics")
        lb = _write(crossval.leaderboard(metrics).select(*V.LEADERBOARD_COLUMNS), folder,
                    "cv_leaderboard")
        chosen = _write(sel_ops.parsimony_select(lb, data.benchmark.position), folder,
                        "parsimony_select")
        row = chosen.where("is_selected").select("spec_name").first()
        fit = lf.full_fit(row["spec_name"])
        coefs = _write(fitting.coefficient_frame(spark, fit), folder, "coefficient_table")
        res = scoring._residuals(Selection(lf, row["spec_name"], None), fit)
        top, resid, pva = concurrently([
            lambda: _write(fitting.top_by_size(coefs.where(F.col("index") >= 0), 25), folder,
                           "top_coefficients"),
            lambda: _write(res.select(S.KEY, S.LABEL, "prediction", "residual"), folder,
                           "residuals"),
            lambda: _write(scoring.predicted_vs_actual_from(res), folder, "predicted_vs_actual")])
        return {"cv_leaderboard": lb, "parsimony_select": chosen, "coefficient_table": coefs,
                "top_coefficients": top, "residuals": resid, "predicted_vs_actual": pva}

    profile_jobs = {"price_histogram": prof.price_histogram, "summary_table": prof.summary_table,
                    "scatter_density": prof.scatter_density, "variable_panels": variable_panels}
    tasks = [model_tables] + [
        (lambda name=name, job=job: {name: _write(job(spark, data_dir), folder, name)})
        for name, job in profile_jobs.items()]
    written: dict[str, DataFrame] = {}
    for part in concurrently(tasks):
        written.update(part)
    order = ["price_histogram", "summary_table", "scatter_density", "cv_leaderboard",
             "parsimony_select", "coefficient_table", "top_coefficients", "residuals",
             "predicted_vs_actual", "variable_panels"]
    counts = concurrently([(lambda name=name: (name, written[name].count())) for name in order])
    return spark.createDataFrame(counts, "result_name string, row_count bigint")


def full_analysis_run(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """The entry point: profile, compare the ladder by cross-validation, select,
    refit, explain and score requests, writing every result table.

    Stops before writing a selection when a main-ladder spec fails the
    leakage guard. Returns the model comparison rows. The profile, the
    framing and the model branch run in this order, so nothing is selected when
    an earlier stage fails; only the reports on the selected model run together.
    """
    folder = output_dir or run_folder(spark, "full_analysis_run")
    data = SalesData(spark, data_dir)
    data.check_main_specs()

    def profile() -> None:
        _write(profile_sales(spark, data_dir, f"{folder}/profile"), f"{folder}/profile",
               "target_summary")

    def framing() -> None:
        _write(frame_problem(spark, data_dir, f"{folder}/framing"), f"{folder}/framing",
               "leaky_columns")

    def model() -> DataFrame:
        lf, metrics = _selection_outputs(spark, data)
        metrics = _write(metrics, folder, "cv_fold_metrics")
        lb = _write(crossval.leaderboard(metrics).select(*V.LEADERBOARD_COLUMNS), folder,
                    "cv_leaderboard")
        comparison = sel_ops.compare(lb, data.benchmark.name, data.benchmark.position)
        comparison = _write(comparison.select(*V.COMPARE_COLUMNS), folder, "selection")
        row = comparison.where("is_selected").select("spec_name", "cv_mae").first()
        fit = lf.full_fit(row["spec_name"])
        save_model(spark, fit, row["cv_mae"], f"{folder}/model")
        sel = Selection(lf, row["spec_name"], row["cv_mae"])
        res = scoring._residuals(sel, fit)

        def coefficients() -> None:
            coefs = _write(fitting.coefficient_frame(spark, fit), folder, "coefficient_table")
            _write(fitting.top_by_size(coefs.where(F.col("index") >= 0), 25), folder,
                   "top_coefficients")

        concurrently([
            lambda: _write(fitting.refit_summary(sel, fit), folder, "refit_selected"),
            coefficients,
            lambda: _write(res.select(S.KEY, S.LABEL, "prediction", "residual"), folder,
                           "residuals"),
            lambda: _write(scoring.residual_spread_from(res), folder, "residual_spread"),
            lambda: _write(scoring.predicted_vs_actual_from(res), folder, "predicted_vs_actual"),
            lambda: scoring.score_requests(spark, data_dir, f"{folder}/scoring",
                                           model_dir=f"{folder}/model")])
        return comparison

    profile()
    framing()
    return model()
