"""Cross-validation and selection jobs over the model ladder.

All of them run the same three-pass cross-validation (statistics, moments,
scoring) on the sale rows that have a fold-plan entry; the hashed variant
draws folds from a seeded hash of the sale identifier instead.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hedonic.operators import crossval, selection
from hedonic.plans import sales as S
from hedonic.plans.context import SalesData
from hedonic.session import run_folder

FOLD_METRIC_COLUMNS = ["spec_name", "position", "fold", "n_train", "n_valid", "p",
                       "mae", "rmse", "r2", "adjusted_r2"]
LEADERBOARD_COLUMNS = ["position", "spec_name", "n_folds", "cv_mae", "cv_rmse", "cv_adj_r2"]


def _leaderboard(data: SalesData, folds: str = "plan", approx: bool = False) -> DataFrame:
    lf = data.fits(folds=folds, approx=approx)
    return crossval.leaderboard(crossval.fold_metrics(lf)).select(*LEADERBOARD_COLUMNS)


def _saved(df: DataFrame, folder: str, name: str) -> DataFrame:
    """Write a (small) result table and return it read back."""
    path = f"{folder}/{name}"
    df.coalesce(1).write.mode("overwrite").parquet(path)
    return df.sparkSession.read.parquet(path)


def cv_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Held-out error of the constant benchmark per supplied fold."""
    data = SalesData(spark, data_dir)
    lf = data.fits([data.benchmark])
    return crossval.baseline_by_fold(lf)


def cv_fold_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per spec and fold: held-out MAE, RMSE, R² and adjusted R² of the fit
    trained on the other folds."""
    data = SalesData(spark, data_dir)
    specs = [s for s in data.main if not s.is_constant]
    lf = data.fits(specs)
    return crossval.fold_metrics(lf).select(*FOLD_METRIC_COLUMNS)


def cv_leaderboard(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Mean held-out MAE, RMSE and adjusted R² of the benchmark and every spec,
    written as a table (specs failing the leakage guard stop the job first)."""
    folder = output_dir or run_folder(spark, "cv_leaderboard")
    return _saved(_leaderboard(SalesData(spark, data_dir)), folder, "cv_leaderboard")


def cv_leaderboard_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """The comparison with fill and benchmark medians from merged KLL sketches."""
    return _leaderboard(SalesData(spark, data_dir), approx=True)


def cv_leaderboard_hashed(spark: SparkSession, data_dir: str) -> DataFrame:
    """The comparison with seeded hash folds instead of the supplied plan."""
    return _leaderboard(SalesData(spark, data_dir), folds="hash")


def cv_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Out-of-fold prediction of every spec for every labelled, planned row."""
    lf = SalesData(spark, data_dir).fits()
    return crossval.predictions_long(lf)


def cv_fold_coefficients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Intercept, coefficients and fills of every per-fold fit."""
    data = SalesData(spark, data_dir)
    lf = data.fits([s for s in data.main if not s.is_constant], all_medians=True)
    return spark.createDataFrame(
        crossval.fold_coefficients(lf),
        "spec_name string, fold int, index int, feature string, coefficient double, "
        "fill_median double")


def cv_error_by_neighborhood(spark: SparkSession, data_dir: str) -> DataFrame:
    """Held-out error of each spec per neighborhood, worst first."""
    lf = SalesData(spark, data_dir).fits()
    preds = crossval.predictions_long(lf, extra=[S.NEIGHBORHOOD])
    e = F.col("error")
    agg = preds.groupBy("spec_name", S.NEIGHBORHOOD).agg(
        F.count(F.lit(1)).alias("n"), F.avg(F.abs(e)).alias("mae"), F.avg(e).alias("bias"),
        F.sqrt(F.avg(e * e)).alias("rmse"))
    w = Window.partitionBy("spec_name").orderBy(F.col("mae").desc(), F.col(S.NEIGHBORHOOD))
    return agg.withColumn("rank", F.row_number().over(w))


def quality_beats_median(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether the quality score alone beats guessing the median on held-out rows."""
    data = SalesData(spark, data_dir)
    lf = data.fits([data.benchmark, data.spec(S.QUALITY_SPEC)])
    lb = crossval.leaderboard(crossval.fold_metrics(lf))
    wide = lb.agg(F.max(F.when(F.col("spec_name") == data.benchmark.name, F.col("cv_mae")))
                  .alias("baseline_mae"),
                  F.max(F.when(F.col("spec_name") == S.QUALITY_SPEC, F.col("cv_mae")))
                  .alias("model_mae"))
    gain = F.try_divide(100 * (F.col("baseline_mae") - F.col("model_mae")),
                        F.when(F.col("baseline_mae") != 0, F.col("baseline_mae")))
    return wide.select("baseline_mae", "model_mae", gain.alias("gain_pct"),
                       (F.col("model_mae") < F.col("baseline_mae")).alias("passed"))


def best_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """The spec with the lowest CV MAE, the benchmark included."""
    return selection.best_model(_leaderboard(SalesData(spark, data_dir)))


def benchmark_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether the best spec strictly beats the CV benchmark, and by how much."""
    data = SalesData(spark, data_dir)
    return selection.benchmark_gate(_leaderboard(data), data.benchmark.name)


def parsimony_select(spark: SparkSession, data_dir: str) -> DataFrame:
    """The earliest spec within 1% of the best CV MAE, with flags for every spec."""
    data = SalesData(spark, data_dir)
    return selection.parsimony_select(_leaderboard(data), data.benchmark.position)


def parsimony_select_by_size(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 1% rule with simplicity measured by coefficient count."""
    data = SalesData(spark, data_dir)
    lf = data.fits()
    sizes = spark.createDataFrame([(s.name, lf.full_fit(s.name).p) for s in data.main],
                                  "spec_name string, n_coefficients int")
    lb = crossval.leaderboard(crossval.fold_metrics(lf)).select(*LEADERBOARD_COLUMNS)
    return selection.parsimony_by_size(lb, sizes, data.benchmark.position)


COMPARE_COLUMNS = ["position", "spec_name", "cv_mae", "cv_rmse", "cv_adj_r2",
                   "within_tolerance", "is_best", "is_selected", "gain_pct", "passed"]


def compare_models(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """The comparison job: check specs, cross-validate the ladder and the
    benchmark, select with the 1% rule and gate against the benchmark.

    Writes the per-fold metrics, the leaderboard and the selection.
    """
    data = SalesData(spark, data_dir)
    folder = output_dir or run_folder(spark, "compare_models")
    lf = data.fits()
    metrics = _saved(crossval.fold_metrics(lf).select(*FOLD_METRIC_COLUMNS), folder,
                     "cv_fold_metrics")
    lb = _saved(crossval.leaderboard(metrics).select(*LEADERBOARD_COLUMNS), folder,
                "cv_leaderboard")
    out = selection.compare(lb, data.benchmark.name, data.benchmark.position)
    return _saved(out.select(*COMPARE_COLUMNS), folder, "selection")


# ---------------------------------------------------------------------------
# DuckDB statements of the same results, over views named like the tables.

CV_BASELINE_SQL = """
WITH r AS (SELECT h.sale_price::DOUBLE AS y, p.fold FROM house_sales h JOIN fold_plan p USING (sale_id)
           WHERE h.sale_price IS NOT NULL),
f AS (SELECT DISTINCT fold FROM r),
t AS (SELECT f.fold, count(*) AS n_train, quantile_cont(r.y, 0.5) AS m, avg(r.y) AS mu
      FROM f JOIN r ON r.fold <> f.fold GROUP BY f.fold)
SELECT r.fold::INT AS fold, any_value(t.n_train)::BIGINT AS n_train, count(*)::BIGINT AS n_valid,
       any_value(t.m) AS train_median, any_value(t.mu) AS train_mean,
       avg(abs(r.y - t.m)) AS mae, sqrt(avg((r.y - t.mu) * (r.y - t.mu))) AS rmse,
       0.0::DOUBLE AS adjusted_r2
FROM r JOIN t USING (fold) GROUP BY r.fold
"""


def cv_coefficient_spread(spark: SparkSession, data_dir: str) -> DataFrame:
    """How stable each coefficient is across folds: its mean, sample deviation,
    range and relative spread over the per-fold fits of every spec.

    A coefficient that changes sign or scale between folds marks a term the
    data cannot pin down (collinear terms, rare levels).
    """
    coefs = cv_fold_coefficients(spark, data_dir)
    c = F.col("coefficient")
    # A level's design index can shift between folds whose level sets differ,
    # so coefficients are matched by feature name.
    return coefs.groupBy("spec_name", "feature").agg(
        F.min("index").alias("index"),
        F.count(F.lit(1)).cast("int").alias("n_folds"), F.avg(c).alias("mean"),
        F.when(F.count(c) >= 2, F.stddev_samp(c)).alias("std"), F.min(c).alias("min"),
        F.max(c).alias("max"),
        ((F.min(c) < 0) & (F.max(c) > 0)).alias("sign_changes")) \
        .withColumn("relative_spread", F.try_divide(F.col("std"), F.abs(F.col("mean"))))
