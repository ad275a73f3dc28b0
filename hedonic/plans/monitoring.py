"""Checks of the selected model and its scored requests over time."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hedonic.operators import crossval, records, selection
from hedonic.plans import sales as S
from hedonic.plans.context import HASH_FOLDS, SalesData
from hedonic.plans.fitting import _selected
from hedonic.plans.scoring import REQUEST_KEY, score_frame
from hedonic.session import run_folder

NUMERIC_INPUTS = ["overall_qual", "overall_cond", "gr_liv_area", "total_bsmt_sf", "garage_cars", "year_built",
                  "lot_area", "full_bath", "tot_rms_abv_grd"]
CATEGORICAL_INPUTS = ["neighborhood", "ms_zoning", "kitchen_qual", "exter_qual"]
STABILITY_SEEDS = range(42, 52)


def range_coverage(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """How often the reported price range held for requests that have since sold,
    and how far predictions missed, over all and by year of sale.

    Writes every such request with its prediction, range and realised price.
    """
    folder = output_dir or run_folder(spark, "range_coverage")
    data = SalesData(spark, data_dir)
    sel, fit = _selected(data)
    sold = (data.tables.request_outcomes.where("sale_price IS NOT NULL")
            .select(REQUEST_KEY, "sold_at", F.col("sale_price").alias("realised")))
    priced = score_frame(data, data.tables.scoring_requests, fit, sel.cv_mae, [REQUEST_KEY])
    (priced.join(sold, REQUEST_KEY).select(REQUEST_KEY, "sold_at", "prediction", "low", "high", "realised")
     .write.mode("overwrite").parquet(f"{folder}/realised"))
    miss = F.col("realised") - F.col("prediction")
    held = F.col("realised").between(F.col("low"), F.col("high")).cast("double")
    measures = [F.count("realised").alias("n"), F.avg(held).alias("coverage"), F.avg(F.abs(miss)).alias("mae"),
                F.avg(miss).alias("bias")]
    rows = spark.read.parquet(f"{folder}/realised")
    zone = spark.conf.get("spark.sql.session.timeZone")
    year = F.date_format(F.to_utc_timestamp("sold_at", zone), "yyyy")
    years = rows.groupBy(year.alias("period")).agg(*measures)
    return (rows.agg(*measures).select(F.lit("all").alias("period"), "n", "coverage", "mae", "bias")
            .unionAll(years).withColumn("cv_mae", F.lit(float(sel.cv_mae))))


def input_values(rows: DataFrame, *keep: str) -> DataFrame:
    """A row for each request input of ``rows``: column_name, kind, and its value
    as text (level) and, for numbers, as a number (x)."""
    items = [F.struct(F.lit(c).alias("column_name"), F.lit("numeric" if c in NUMERIC_INPUTS else "categorical").alias("kind"),
                      F.col(c).cast("string").alias("level"),
                      (F.col(c) if c in NUMERIC_INPUTS else F.lit(None)).cast("double").alias("x"))
             for c in [*NUMERIC_INPUTS, *CATEGORICAL_INPUTS]]
    return rows.select(*keep, F.explode(F.array(*items)).alias("s")).select(*keep, "s.*")


def scoring_drift(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """How far each request input has moved from the labelled sales.

    The distance is the largest gap between the two cumulative distributions of a
    number, or half the sum of the differences in share of a category's levels.
    Both sides are counted by value first, so what is compared has one row for
    each value. Writes the requests with an input outside the training data.
    """
    folder = output_dir or run_folder(spark, "scoring_drift")
    data = SalesData(spark, data_dir)
    requests = data.tables.scoring_requests
    value = ["column_name", "kind", "level", "x"]
    counts = (input_values(data.labelled()).groupBy(*value).agg(F.count("*").alias("trained"), F.lit(0).cast("long").alias("asked"))
              .unionByName(input_values(requests).groupBy(*value).agg(F.lit(0).cast("long").alias("trained"), F.count("*").alias("asked")))
              .groupBy(*value).agg(F.sum("trained").alias("trained"), F.sum("asked").alias("asked")))
    column, given = Window.partitionBy("column_name"), F.col("level").isNotNull()
    upto = column.orderBy("x").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    known = F.when(given & (F.col("trained") > 0), F.col("x"))
    total = {c: F.sum(F.when(given, F.col(c))).over(column) for c in ("trained", "asked")}
    share = {c: F.try_divide(F.when(given, F.col(c)), total[c]) for c in total}
    below = {c: F.try_divide(F.sum(F.when(given, F.col(c))).over(upto), total[c]) for c in total}
    beyond = F.when(F.col("kind") == "numeric", (F.col("x") < F.min(known).over(column)) | (F.col("x") > F.max(known).over(column))
                    | F.max(known).over(column).isNull()).otherwise(F.col("trained") == 0)
    compared = counts.select(
        *value, "trained", "asked", (given & (F.col("asked") > 0) & beyond).alias("outside"),
        F.when(F.col("kind") == "numeric", F.when(given, F.abs(below["trained"] - below["asked"])))
        .otherwise(F.abs(share["trained"] - share["asked"])).alias("gap")).persist()
    try:
        strange = compared.where("outside").select("column_name", "level")
        (input_values(requests, REQUEST_KEY).join(strange, ["column_name", "level"]).groupBy(REQUEST_KEY)
         .agg(F.sort_array(F.collect_set("column_name")).alias("outside_inputs"))
         .write.mode("overwrite").parquet(f"{folder}/outside_requests"))
        missing = {c: F.try_divide(F.sum(F.when(~given, F.col(c)).otherwise(0)), F.sum(c)) for c in total}
        (compared.groupBy("column_name", "kind").agg(
            missing["trained"].alias("training_missing"), missing["asked"].alias("request_missing"),
            F.when(F.col("kind") == "numeric", F.max("gap")).otherwise(F.sum("gap") / 2).alias("distance"),
            F.sum(F.when(F.col("outside"), F.col("asked")).otherwise(0)).alias("outside_count"))
         .write.mode("overwrite").parquet(f"{folder}/drift"))
    finally:
        compared.unpersist()
    return spark.read.parquet(f"{folder}/drift")


def cv_selection_stability(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """How often each spec is best and selected when the folds are drawn anew.

    The ladder is compared once for each seed of the hash folds, all seeds in the
    same scans. Writes the leaderboard and selection of every seed.
    """
    folder = output_dir or run_folder(spark, "cv_selection_stability")
    data = SalesData(spark, data_dir)
    draws = {seed: records.fold_of(F.col(S.KEY), HASH_FOLDS, seed) for seed in STABILITY_SEEDS}
    data.repeated_metrics(draws).coalesce(1).write.mode("overwrite").parquet(f"{folder}/fold_metrics")
    metrics = spark.read.parquet(f"{folder}/fold_metrics")
    chosen = [selection.parsimony_select(crossval.leaderboard(metrics.where(F.col("draw") == seed)), data.benchmark.position)
              .withColumn("seed", F.lit(seed)) for seed in draws]
    reduce(DataFrame.unionByName, chosen).coalesce(1).write.mode("overwrite").partitionBy("seed").parquet(f"{folder}/selections")
    runs = spark.read.parquet(f"{folder}/selections")
    return runs.groupBy(F.col("position").cast("int").alias("position"), "spec_name").agg(
        F.count("*").cast("int").alias("n_seeds"), F.count_if("is_best").cast("int").alias("times_best"),
        F.count_if("is_selected").cast("int").alias("times_selected"), F.avg("cv_mae").alias("mean_cv_mae"),
        F.min("cv_mae").alias("min_cv_mae"), F.max("cv_mae").alias("max_cv_mae"))
