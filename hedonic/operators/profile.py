"""Descriptive statistics of a table: shapes, summaries, distributions.

Every operator takes column names as parameters and returns a DataFrame.
Statistics over several columns are computed in one aggregate (stacked to
long form where the grouping differs), so each operator costs one or two
scans regardless of how many columns it describes. Scalars that a second
pass needs (a histogram's range, a median) are model-sized and are read back
with one small action.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from hedonic.functions import binning
from hedonic.functions.reshape import stack
from hedonic.functions.stats import (ols_intercept, ols_slope, pearson_r,
                                     skewness_unbiased, stddev_sample)
from hedonic.functions.terms import level_or_missing
from hedonic.operators import ranks


def table_shape(df: DataFrame, key: str) -> DataFrame:
    """Row count (repeats included), column count and distinct keys."""
    return df.agg(F.count(F.lit(1)).alias("row_count"),
                  F.count_distinct(F.col(key)).alias("distinct_sales")) \
        .select("row_count", F.lit(len(df.columns)).cast("int").alias("column_count"),
                "distinct_sales")


def preview(df: DataFrame, order_by: Sequence[str], columns: Sequence[str], k: int = 5) -> DataFrame:
    """The first ``k`` rows in key order with a 1-based rank (a top-k, not a sort)."""
    top = df.select(*dict.fromkeys([*order_by, *columns])).orderBy(*order_by).limit(k)
    w = Window.orderBy(*order_by)
    return top.select(F.row_number().over(w).alias("rank"), *columns)


def target_summary(df: DataFrame, label: str) -> DataFrame:
    """Count, missing labels, mean, exact median, sample std, extremes, skewness.

    The median is found first, by ranges of sorted values.
    """
    y = F.col(label)
    return df.agg(
        F.count(y).alias("n"),
        F.count_if(y.isNull()).alias("null_labels"),
        F.avg(y.cast("double")).alias("mean"),
        F.lit(ranks.exact_median(df, label)).cast("double").alias("median"),
        stddev_sample(y).alias("std"),
        F.min(y).alias("min"),
        F.max(y).alias("max"),
        skewness_unbiased(y).alias("skewness"))


def summary_table(df: DataFrame, variables: Sequence[str]) -> DataFrame:
    """n, mean, sample std, min and max per variable, one row each, in one pass."""
    aggs = []
    for i, v in enumerate(variables):
        x = F.col(v).cast("double")
        aggs += [F.count(x).alias(f"n{i}"), F.avg(x).alias(f"mean{i}"),
                 stddev_sample(x).alias(f"std{i}"), F.min(x).alias(f"min{i}"),
                 F.max(x).alias(f"max{i}")]
    wide = df.agg(*aggs)
    rows = F.explode(F.array(*[
        F.struct(F.lit(i).alias("position"), F.lit(v).alias("variable"),
                 F.col(f"n{i}").alias("n"), F.col(f"mean{i}").alias("mean"),
                 F.col(f"std{i}").alias("std"), F.col(f"min{i}").alias("min"),
                 F.col(f"max{i}").alias("max"))
        for i, v in enumerate(variables)]))
    return wide.select(rows.alias("r")).select("r.*")


def missing_value_report(df: DataFrame) -> DataFrame:
    """Nulls, NaNs and blank strings per column, one aggregate over all columns."""
    aggs = [F.count(F.lit(1)).alias("rows")]
    for i, f in enumerate(df.schema.fields):
        c = F.col(f.name)
        aggs.append(F.count_if(c.isNull()).alias(f"null{i}"))
        if isinstance(f.dataType, (T.DoubleType, T.FloatType)):
            aggs.append(F.count_if(F.isnan(c)).alias(f"nan{i}"))
        else:
            aggs.append(F.lit(0).cast("long").alias(f"nan{i}"))
        if isinstance(f.dataType, T.StringType):
            aggs.append(F.count_if(c.rlike(r"^\s*$")).alias(f"empty{i}"))
        else:
            aggs.append(F.lit(0).cast("long").alias(f"empty{i}"))
    wide = df.agg(*aggs)
    rows = F.explode(F.array(*[
        F.struct(F.lit(f.name).alias("column_name"), F.lit(i).alias("position"),
                 F.col("rows").alias("row_count"), F.col(f"null{i}").alias("null_count"),
                 F.col(f"nan{i}").alias("nan_count"), F.col(f"empty{i}").alias("empty_count"))
        for i, f in enumerate(df.schema.fields)]))
    return (wide.select(rows.alias("r")).select("r.*")
            .withColumn("missing_share",
                        F.try_divide((F.col("null_count") + F.col("nan_count")).cast("double"),
                                     F.col("row_count").cast("double"))))


def histogram(df: DataFrame, value: str, bins: int = 50, scale: float = 1.0) -> DataFrame:
    """Equal-width histogram of ``value / scale`` with mean and median markers.

    All bins are returned, empty ones with count 0. The range and mean come
    from one aggregate; the median and the bin counts from one more pass each. Rows are
    counted per bin with map-side partial aggregation, so no row moves.
    """
    x = (F.col(value).cast("double") / F.lit(float(scale))).alias("x")
    vals = df.where(F.col(value).isNotNull()).select(x)
    stats = vals.agg(F.min("x").alias("lo"), F.max("x").alias("hi"),
                     F.avg("x").alias("mean")).first()
    spark = df.sparkSession
    empty_schema = "bin int, low double, high double, row_count bigint, " \
                   "mean_thousands double, median_thousands double"
    if stats["lo"] is None:
        return spark.createDataFrame([], empty_schema)
    lo, hi = binning.span(F.lit(stats["lo"]), F.lit(stats["hi"]))
    counts = vals.groupBy(binning.bin_index(F.col("x"), lo, hi, bins).alias("bin")) \
        .agg(F.count(F.lit(1)).alias("row_count"))
    grid = spark.range(bins).select(F.col("id").cast("int").alias("bin"))
    return (grid.join(counts, "bin", "left")
            .select("bin",
                    binning.edge(lo, hi, bins, F.col("bin")).alias("low"),
                    binning.edge(lo, hi, bins, F.col("bin") + 1).alias("high"),
                    F.coalesce("row_count", F.lit(0)).cast("long").alias("row_count"),
                    F.lit(stats["mean"]).cast("double").alias("mean_thousands"),
                    F.lit(ranks.exact_median(vals, "x")).cast("double").alias("median_thousands")))


def scatter_density(df: DataFrame, x: str, y: str, bins: int = 50) -> DataFrame:
    """Counts of (x value, y bin) over rows with both present; occupied cells only."""
    pairs = df.where(F.col(x).isNotNull() & F.col(y).isNotNull()) \
        .select(F.col(x).alias("xv"), F.col(y).cast("double").alias("yv"))
    r = pairs.agg(F.min("yv").alias("lo"), F.max("yv").alias("hi")).first()
    if r["lo"] is None:
        return df.sparkSession.createDataFrame(
            [], f"{x} {dict(df.dtypes)[x]}, price_bin int, price_low double, "
                "price_high double, row_count bigint")
    lo, hi = binning.span(F.lit(r["lo"]), F.lit(r["hi"]))
    b = binning.bin_index(F.col("yv"), lo, hi, bins)
    return (pairs.groupBy(F.col("xv").alias(x), b.alias("price_bin"))
            .agg(F.count(F.lit(1)).alias("row_count"))
            .select(x, "price_bin",
                    binning.edge(lo, hi, bins, F.col("price_bin")).alias("price_low"),
                    binning.edge(lo, hi, bins, F.col("price_bin") + 1).alias("price_high"),
                    "row_count"))


def _pairs_long(df: DataFrame, predictors: Sequence[str], label: str) -> DataFrame:
    """(position, predictor, x, y) rows for non-null pairs of each predictor."""
    items = [(p, F.col(p).cast("double")) for p in predictors]
    return (df.select(F.col(label).cast("double").alias("y"),
                      stack(items, "predictor", "x").alias("s"))
            .select("s.position", "s.predictor", "s.x", "y")
            .where(F.col("x").isNotNull() & F.col("y").isNotNull()))


def pearson_corr(df: DataFrame, predictors: Sequence[str], label: str) -> DataFrame:
    """Correlation of each predictor with the label over complete pairs."""
    return (_pairs_long(df, predictors, label)
            .groupBy("position", "predictor")
            .agg(F.count(F.lit(1)).alias("n_pairs"), pearson_r("x", "y").alias("r")))


def simple_regression(df: DataFrame, predictors: Sequence[str], label: str,
                      with_range: bool = False) -> DataFrame:
    """Slope, intercept and r² of the label on each predictor alone."""
    aggs = [F.count(F.lit(1)).alias("n_pairs"),
            ols_slope("y", "x").alias("slope"),
            ols_intercept("y", "x").alias("intercept"),
            F.when(ols_slope("y", "x").isNotNull(), F.pow(pearson_r("x", "y"), 2)).alias("r2")]
    if with_range:
        aggs += [F.min("x").alias("x_min"), F.max("x").alias("x_max")]
    return _pairs_long(df, predictors, label).groupBy("position", "predictor").agg(*aggs)


def trend_line(df: DataFrame, predictors: Sequence[str], label: str, steps: int = 300) -> DataFrame:
    """Each predictor's fitted line at ``steps`` even points across its range."""
    fits = simple_regression(df, predictors, label, with_range=True)
    step = F.explode(F.sequence(F.lit(0), F.lit(steps - 1))).alias("step")
    pts = fits.select("predictor", "slope", "intercept", "x_min", "x_max", step)
    x = F.col("x_min") + F.col("step") * (F.col("x_max") - F.col("x_min")) / F.lit(float(steps - 1))
    return pts.select("predictor", F.col("step").cast("int").alias("step"), x.alias("x"),
                      (F.col("intercept") + F.col("slope") * x).alias("fitted_price"))


def group_slopes(df: DataFrame, group: str, x: str, y: str) -> DataFrame:
    """Least-squares line of y on x within each level of ``group``.

    Groups without a complete pair are omitted; rank orders groups by slope
    descending (NULL last), ties by group text.
    """
    pairs = df.where(F.col(x).isNotNull() & F.col(y).isNotNull()) \
        .select(level_or_missing(group).alias(group), F.col(x).cast("double").alias("x"),
                F.col(y).cast("double").alias("y"))
    fits = pairs.groupBy(group).agg(
        F.count(F.lit(1)).alias("n_pairs"), ols_slope("y", "x").alias("slope"),
        ols_intercept("y", "x").alias("intercept"),
        F.when(ols_slope("y", "x").isNotNull(), F.pow(pearson_r("x", "y"), 2)).alias("r2"))
    w = Window.orderBy(F.col("slope").desc_nulls_last(), F.col(group))
    return fits.withColumn("rank", F.row_number().over(w))


def _levels_long(df: DataFrame, categories: Sequence[str], label: str | None) -> DataFrame:
    items = [(c, level_or_missing(c)) for c in categories]
    cols = [stack(items, "column_name", "level").alias("s")]
    if label is not None:
        cols.insert(0, F.col(label).cast("double").alias("y"))
        return (df.where(F.col(label).isNotNull()).select(*cols)
                .select("s.position", "s.column_name", "s.level", "y"))
    return df.select(*cols).select("s.position", "s.column_name", "s.level")


def level_value_counts(df: DataFrame, categories: Sequence[str], label: str) -> DataFrame:
    """(column_name, level, y, weight): label frequencies per category level.

    The table of distinct label values per level is what exact per-level
    quantiles need; a level holding a third of all rows still reduces to its
    distinct values in the map-side partial aggregate.
    """
    return (_levels_long(df, categories, label)
            .groupBy("position", "column_name", "level", "y")
            .agg(F.count(F.lit(1)).alias("weight")))


def group_median_rank(df: DataFrame, categories: Sequence[str], label: str) -> DataFrame:
    """Median label per category level, ranked ascending within each column."""
    counts = level_value_counts(df, categories, label)
    med = ranks.exact_quantiles(counts, ["column_name", "level"], "y", "weight", [0.5]).select(
        "column_name", "level", F.col("n").alias("row_count"), F.col("quantiles")[0].alias("median_price"))
    w = Window.partitionBy("column_name").orderBy("median_price", "level")
    return med.select("column_name", "level", "row_count", "median_price",
                      F.row_number().over(w).alias("rank"))


def box_stats(df: DataFrame, categories: Sequence[str], label: str) -> DataFrame:
    """Quartiles, whisker ends (clamped to the box) and outlier counts per level.

    The quartiles come from sorted ranges of values and are joined to the
    value counts, so no task holds all prices of a level.
    """
    counts = level_value_counts(df, categories, label)
    q = ranks.exact_quantiles(counts, ["column_name", "level"], "y", "weight", [0.25, 0.5, 0.75])
    rows = counts.join(q, ["column_name", "level"]).select(
        "column_name", "level", "y", "weight", F.col("quantiles")[0].alias("q1"),
        F.col("quantiles")[1].alias("median"), F.col("quantiles")[2].alias("q3"))
    iqr = F.col("q3") - F.col("q1")
    low_fence, high_fence = F.col("q1") - 1.5 * iqr, F.col("q3") + 1.5 * iqr
    return rows.groupBy("column_name", "level").agg(
        F.sum("weight").alias("row_count"),
        F.first("q1").alias("q1"), F.first("median").alias("median"), F.first("q3").alias("q3"),
        F.least(F.min(F.when(F.col("y") >= low_fence, F.col("y"))), F.first("q1")).alias("whisker_low"),
        F.greatest(F.max(F.when(F.col("y") <= high_fence, F.col("y"))), F.first("q3")).alias("whisker_high"),
        F.sum(F.when((F.col("y") < low_fence) | (F.col("y") > high_fence), F.col("weight"))
              .otherwise(0)).cast("long").alias("outlier_count"))


def typical_profile(df: DataFrame, numeric: Sequence[str], categorical: Sequence[str]) -> DataFrame:
    """Medians of numeric columns and the modal level (with its share) of categories."""
    counts = (df.select(stack([(c, F.col(c).cast("double")) for c in numeric], "column_name", "x").alias("s"))
              .groupBy("s.column_name", "s.x").agg(F.count(F.lit(1)).alias("weight")))
    medians = ranks.exact_quantiles(counts, ["column_name"], "x", "weight", [0.5])
    names = df.sparkSession.range(1).select(F.explode(F.array(*[F.lit(c) for c in numeric])).alias("column_name"))
    num_rows = names.join(medians, "column_name", "left").select(
        "column_name", F.lit("numeric").alias("kind"), F.col("quantiles")[0].alias("median_value"),
        F.lit(None).cast("string").alias("mode_level"), F.lit(None).cast("double").alias("mode_share"))
    levels = _levels_long(df, categorical, None).groupBy("column_name", "level") \
        .agg(F.count(F.lit(1)).alias("cnt"))
    w = Window.partitionBy("column_name").orderBy(F.col("cnt").desc(), F.col("level"))
    total = Window.partitionBy("column_name")
    modes = (levels.select("column_name", "level", "cnt",
                           F.row_number().over(w).alias("rn"),
                           F.sum("cnt").over(total).alias("total"))
             .where("rn = 1")
             .select("column_name", F.lit("categorical").alias("kind"),
                     F.lit(None).cast("double").alias("median_value"),
                     F.col("level").alias("mode_level"),
                     (F.col("cnt") / F.col("total")).alias("mode_share")))
    return num_rows.unionByName(modes)


def approx_group_quantiles(df: DataFrame, group: str, value: str,
                           quantiles: Sequence[float], accuracy: int = 10000) -> DataFrame:
    """Approximate quantiles per group with Spark's mergeable quantile sketch.

    Each returned value occurs in its group, and its rank is within
    ``row_count / accuracy`` of the exact one.
    """
    rows = df.where(F.col(value).isNotNull()).select(level_or_missing(group).alias(group),
                                                     F.col(value))
    q = F.array(*[F.lit(float(p)) for p in quantiles])
    agg = rows.groupBy(group).agg(F.count(F.lit(1)).alias("row_count"),
                                  F.percentile_approx(value, q, accuracy).alias("qs"))
    return agg.select(group, F.posexplode("qs").alias("i", "price"), "row_count") \
        .select(group, F.element_at(q, F.col("i") + 1).alias("quantile"), "row_count", "price")


def baseline_in_sample(df: DataFrame, label: str) -> DataFrame:
    """In-sample errors of the constant predictors: median (absolute) and mean (squared).

    The RMSE of predicting the mean is the population standard deviation; the
    MAE needs the median, so that is found first, by ranges of sorted values.
    """
    y = F.col(label).cast("double")
    median = ranks.exact_median(df, label)
    if median is None:
        return df.sparkSession.createDataFrame(
            [], "n bigint, median_price double, mean_price double, mae double, rmse double")
    m = F.lit(median)
    out = df.where(y.isNotNull()).agg(
        F.count(F.lit(1)).alias("n"),
        F.avg(y).alias("mean_price"),
        F.avg(F.abs(y - m)).alias("mae"),
        F.sqrt(F.var_pop(y)).alias("rmse"))
    return out.select("n", m.cast("double").alias("median_price"), "mean_price", "mae", "rmse")
