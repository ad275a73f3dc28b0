"""Profiling jobs over the sale records.

Each function takes a SparkSession and the folder holding the tables and
returns a DataFrame. The SQL constants beside them state the same results
for DuckDB over the same tables; the tests compare the two.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hedonic.operators import profile as P
from hedonic.plans import sales as S
from hedonic.sources.tables import Tables


def table_shape(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row count, column count and distinct sales of the loaded sale records."""
    return P.table_shape(Tables(spark, data_dir).house_sales, S.KEY)


def preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """The first five records by sale and load time, six key columns."""
    return P.preview(Tables(spark, data_dir).house_sales, [S.KEY, S.RECORDED_AT],
                     S.PREVIEW_COLUMNS, 5)


def target_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distribution of the sale price: count, mean, median, std, extremes, skewness."""
    return P.target_summary(Tables(spark, data_dir).house_sales, S.LABEL)


def summary_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean, std, min and max of the eight key variables."""
    return P.summary_table(Tables(spark, data_dir).house_sales, S.SUMMARY_VARIABLES)


def price_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fifty equal-width bins of the price in thousands with mean and median."""
    return P.histogram(Tables(spark, data_dir).house_sales, S.LABEL, bins=50, scale=1000.0)


def missing_value_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Nulls, NaNs and blank strings in every column of the sale records."""
    return P.missing_value_report(Tables(spark, data_dir).house_sales)


def scatter_density(spark: SparkSession, data_dir: str) -> DataFrame:
    """Joint counts of quality score and price bin (the quality-versus-price chart)."""
    return P.scatter_density(Tables(spark, data_dir).house_sales, S.QUALITY, S.LABEL, 50)


def pearson_corr(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correlation of each core predictor with the price over complete pairs."""
    return P.pearson_corr(Tables(spark, data_dir).house_sales, S.CORE_PREDICTORS, S.LABEL)


def simple_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Straight-line fit of the price on each core predictor alone."""
    return P.simple_regression(Tables(spark, data_dir).house_sales, S.CORE_PREDICTORS, S.LABEL)


def trend_line(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each core predictor's fitted line at 300 steps across its range."""
    return P.trend_line(Tables(spark, data_dir).house_sales, S.CORE_PREDICTORS, S.LABEL, 300)


def group_median_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Median price per level of each model category, cheapest first."""
    return P.group_median_rank(Tables(spark, data_dir).house_sales, S.MODEL_CATEGORIES, S.LABEL)


def box_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quartiles, whiskers and outlier counts of the price per category level."""
    return P.box_stats(Tables(spark, data_dir).house_sales, S.MODEL_CATEGORIES, S.LABEL)


def typical_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Medians of the numeric inputs and modal level of each category."""
    return P.typical_profile(Tables(spark, data_dir).house_sales, S.MODEL_NUMERICS,
                             S.MODEL_CATEGORIES)


def approx_price_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate price deciles per neighborhood from mergeable sketches."""
    out = P.approx_group_quantiles(Tables(spark, data_dir).house_sales, S.NEIGHBORHOOD, S.LABEL,
                                   [i / 10 for i in range(1, 10)], accuracy=10000)
    return out.select(S.NEIGHBORHOOD, "quantile", "row_count", F.col("price").cast("long"))


def baseline_in_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """In-sample error of guessing the median (absolute) and mean (squared)."""
    return P.baseline_in_sample(Tables(spark, data_dir).house_sales, S.LABEL)


def neighborhood_price_slopes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Price per extra square foot of living area within each neighborhood."""
    return P.group_slopes(Tables(spark, data_dir).house_sales, S.NEIGHBORHOOD,
                          S.LIVING_AREA, S.LABEL)


# ---------------------------------------------------------------------------
# DuckDB statements of the same results, over views named like the tables.

TABLE_SHAPE_SQL = """
SELECT count(*)::BIGINT AS row_count,
       (SELECT count(*) FROM (DESCRIBE house_sales))::INT AS column_count,
       count(DISTINCT sale_id)::BIGINT AS distinct_sales
FROM house_sales
"""

PREVIEW_SQL = """
SELECT row_number() OVER (ORDER BY sale_id, recorded_at)::INT AS rank,
       sale_id, overall_qual, gr_liv_area, year_built, neighborhood, sale_price
FROM house_sales ORDER BY sale_id, recorded_at LIMIT 5
"""

TARGET_SUMMARY_SQL = """
SELECT count(sale_price)::BIGINT AS n,
       count(*) FILTER (WHERE sale_price IS NULL)::BIGINT AS null_labels,
       avg(sale_price::DOUBLE) AS mean,
       quantile_cont(sale_price::DOUBLE, 0.5) AS median,
       CASE WHEN count(sale_price) >= 2 THEN stddev_samp(sale_price::DOUBLE) END AS std,
       min(sale_price) AS min, max(sale_price) AS max,
       CASE WHEN count(sale_price) < 3 THEN NULL
            WHEN var_pop(sale_price::DOUBLE) = 0 THEN 0.0
            ELSE skewness(sale_price::DOUBLE) END AS skewness
FROM house_sales
"""


def _summary_sql() -> str:
    parts = []
    for i, v in enumerate(S.SUMMARY_VARIABLES):
        parts.append(
            f"SELECT {i}::INT AS position, '{v}' AS variable, count({v})::BIGINT AS n, "
            f"avg({v}::DOUBLE) AS mean, "
            f"CASE WHEN count({v}) >= 2 THEN stddev_samp({v}::DOUBLE) END AS std, "
            f"min({v})::DOUBLE AS min, max({v})::DOUBLE AS max FROM house_sales")
    return "\nUNION ALL\n".join(parts)


SUMMARY_TABLE_SQL = _summary_sql()

# Bins are half-open [low, high) except the last; a value on an edge belongs
# to the bin whose low edge it equals.
PRICE_HISTOGRAM_SQL = """
WITH v AS (SELECT sale_price::DOUBLE / 1000 AS x FROM house_sales WHERE sale_price IS NOT NULL),
s AS (SELECT min(x) AS lo0, max(x) AS hi0, avg(x) AS mean, quantile_cont(x, 0.5) AS med FROM v),
r AS (SELECT CASE WHEN lo0 = hi0 THEN lo0 - 0.5 ELSE lo0 END AS lo,
             CASE WHEN lo0 = hi0 THEN hi0 + 0.5 ELSE hi0 END AS hi, mean, med FROM s),
g AS (SELECT x, lo, hi, least(greatest(floor((x - lo) / ((hi - lo) / 50)), 0), 49)::INT AS b FROM v, r),
c AS (SELECT CASE WHEN x < lo + b * ((hi - lo) / 50) THEN b - 1
                  WHEN b < 49 AND x >= lo + (b + 1) * ((hi - lo) / 50) THEN b + 1
                  ELSE b END AS bin FROM g),
k AS (SELECT bin, count(*) AS n FROM c GROUP BY bin)
SELECT i.bin::INT AS bin, r.lo + i.bin * ((r.hi - r.lo) / 50) AS low,
       CASE WHEN i.bin + 1 >= 50 THEN r.hi ELSE r.lo + (i.bin + 1) * ((r.hi - r.lo) / 50) END AS high,
       coalesce(k.n, 0)::BIGINT AS row_count, r.mean AS mean_thousands, r.med AS median_thousands
FROM range(50) i(bin) CROSS JOIN r LEFT JOIN k ON k.bin = i.bin
"""

SCATTER_DENSITY_SQL = """
WITH v AS (SELECT overall_qual, sale_price::DOUBLE AS y FROM house_sales
           WHERE overall_qual IS NOT NULL AND sale_price IS NOT NULL),
s AS (SELECT min(y) AS lo0, max(y) AS hi0 FROM v),
r AS (SELECT CASE WHEN lo0 = hi0 THEN lo0 - 0.5 ELSE lo0 END AS lo,
             CASE WHEN lo0 = hi0 THEN hi0 + 0.5 ELSE hi0 END AS hi FROM s),
g AS (SELECT overall_qual, y, lo, hi, least(greatest(floor((y - lo) / ((hi - lo) / 50)), 0), 49)::INT AS b FROM v, r),
c AS (SELECT overall_qual, lo, hi,
             CASE WHEN y < lo + b * ((hi - lo) / 50) THEN b - 1
                  WHEN b < 49 AND y >= lo + (b + 1) * ((hi - lo) / 50) THEN b + 1
                  ELSE b END AS bin FROM g)
SELECT overall_qual, bin::INT AS price_bin, lo + bin * ((hi - lo) / 50) AS price_low,
       CASE WHEN bin + 1 >= 50 THEN hi ELSE lo + (bin + 1) * ((hi - lo) / 50) END AS price_high,
       count(*)::BIGINT AS row_count
FROM c GROUP BY overall_qual, bin, lo, hi
"""


def _pairs_sql(select: str) -> str:
    parts = []
    for i, p in enumerate(S.CORE_PREDICTORS):
        parts.append(
            f"SELECT {i}::INT AS position, '{p}' AS predictor, {p}::DOUBLE AS x, "
            f"sale_price::DOUBLE AS y FROM house_sales "
            f"WHERE {p} IS NOT NULL AND sale_price IS NOT NULL")
    pairs = "\nUNION ALL\n".join(parts)
    return f"WITH p AS ({pairs})\n{select}"


PEARSON_CORR_SQL = _pairs_sql("""
SELECT position, predictor, count(*)::BIGINT AS n_pairs,
       CASE WHEN count(*) >= 2 AND var_pop(x) > 0 AND var_pop(y) > 0
            THEN covar_pop(x, y) / sqrt(var_pop(x) * var_pop(y)) END AS r
FROM p GROUP BY position, predictor
""")

SIMPLE_REGRESSION_SQL = _pairs_sql("""
SELECT position, predictor, count(*)::BIGINT AS n_pairs,
       CASE WHEN count(*) >= 2 AND var_pop(x) > 0 THEN covar_pop(x, y) / var_pop(x) END AS slope,
       CASE WHEN count(*) >= 2 AND var_pop(x) > 0 THEN avg(y) - covar_pop(x, y) / var_pop(x) * avg(x) END AS intercept,
       CASE WHEN count(*) >= 2 AND var_pop(x) > 0 AND var_pop(y) > 0
            THEN covar_pop(x, y) * covar_pop(x, y) / (var_pop(x) * var_pop(y)) END AS r2
FROM p GROUP BY position, predictor
""")

TREND_LINE_SQL = _pairs_sql("""
, f AS (
SELECT predictor, min(x) AS lo, max(x) AS hi,
       CASE WHEN count(*) >= 2 AND var_pop(x) > 0 THEN covar_pop(x, y) / var_pop(x) END AS slope,
       CASE WHEN count(*) >= 2 AND var_pop(x) > 0 THEN avg(y) - covar_pop(x, y) / var_pop(x) * avg(x) END AS intercept
FROM p GROUP BY predictor)
SELECT predictor, s.step::INT AS step, lo + s.step * (hi - lo) / 299 AS x,
       intercept + slope * (lo + s.step * (hi - lo) / 299) AS fitted_price
FROM f CROSS JOIN range(300) s(step)
""")


def _levels_sql(select: str) -> str:
    parts = [f"SELECT '{c}' AS column_name, coalesce({c}, 'Missing') AS level, "
             f"sale_price::DOUBLE AS y FROM house_sales WHERE sale_price IS NOT NULL"
             for c in S.MODEL_CATEGORIES]
    return "WITH l AS (" + "\nUNION ALL\n".join(parts) + ")\n" + select


GROUP_MEDIAN_RANK_SQL = _levels_sql("""
, m AS (SELECT column_name, level, count(*)::BIGINT AS row_count,
               quantile_cont(y, 0.5) AS median_price FROM l GROUP BY column_name, level)
SELECT column_name, level, row_count, median_price,
       row_number() OVER (PARTITION BY column_name ORDER BY median_price,
                          level COLLATE "C")::INT AS rank
FROM m
""")

BOX_STATS_SQL = _levels_sql("""
, q AS (SELECT column_name, level, count(*)::BIGINT AS row_count,
               quantile_cont(y, 0.25) AS q1, quantile_cont(y, 0.5) AS median,
               quantile_cont(y, 0.75) AS q3 FROM l GROUP BY column_name, level)
SELECT q.column_name, q.level, q.row_count, q.q1, q.median, q.q3,
       least(min(y) FILTER (WHERE y >= q1 - 1.5 * (q3 - q1)), q1) AS whisker_low,
       greatest(max(y) FILTER (WHERE y <= q3 + 1.5 * (q3 - q1)), q3) AS whisker_high,
       count(*) FILTER (WHERE y < q1 - 1.5 * (q3 - q1) OR y > q3 + 1.5 * (q3 - q1))::BIGINT AS outlier_count
FROM l JOIN q USING (column_name, level)
GROUP BY q.column_name, q.level, q.row_count, q.q1, q.median, q.q3
""")


def _typical_sql() -> str:
    num = [f"SELECT '{c}' AS column_name, 'numeric' AS kind, quantile_cont({c}::DOUBLE, 0.5) AS median_value, "
           f"NULL::VARCHAR AS mode_level, NULL::DOUBLE AS mode_share FROM house_sales"
           for c in S.MODEL_NUMERICS]
    cat = [f"SELECT '{c}' AS column_name, coalesce({c}, 'Missing') AS level FROM house_sales"
           for c in S.MODEL_CATEGORIES]
    return ("WITH l AS (" + "\nUNION ALL\n".join(cat) + "),\n"
            "c AS (SELECT column_name, level, count(*) AS n, sum(count(*)) OVER (PARTITION BY column_name) AS total "
            "FROM l GROUP BY column_name, level),\n"
            "r AS (SELECT *, row_number() OVER (PARTITION BY column_name ORDER BY n DESC, level COLLATE \"C\") AS rn FROM c)\n"
            + "\nUNION ALL\n".join(num)
            + "\nUNION ALL\nSELECT column_name, 'categorical', NULL::DOUBLE, level, n / total FROM r WHERE rn = 1")


TYPICAL_PROFILE_SQL = _typical_sql()

BASELINE_IN_SAMPLE_SQL = """
WITH v AS (SELECT sale_price::DOUBLE AS y FROM house_sales WHERE sale_price IS NOT NULL),
s AS (SELECT quantile_cont(y, 0.5) AS m, avg(y) AS mu FROM v)
SELECT count(*)::BIGINT AS n, any_value(m) AS median_price, any_value(mu) AS mean_price,
       avg(abs(y - m)) AS mae, sqrt(var_pop(y)) AS rmse
FROM v CROSS JOIN s
"""

NEIGHBORHOOD_PRICE_SLOPES_SQL = """
WITH p AS (SELECT coalesce(neighborhood, 'Missing') AS neighborhood, gr_liv_area::DOUBLE AS x,
                  sale_price::DOUBLE AS y FROM house_sales
           WHERE gr_liv_area IS NOT NULL AND sale_price IS NOT NULL),
f AS (SELECT neighborhood, count(*)::BIGINT AS n_pairs,
             CASE WHEN count(*) >= 2 AND var_pop(x) > 0 THEN covar_pop(x, y) / var_pop(x) END AS slope,
             CASE WHEN count(*) >= 2 AND var_pop(x) > 0 THEN avg(y) - covar_pop(x, y) / var_pop(x) * avg(x) END AS intercept,
             CASE WHEN count(*) >= 2 AND var_pop(x) > 0 AND var_pop(y) > 0
                  THEN covar_pop(x, y) * covar_pop(x, y) / (var_pop(x) * var_pop(y)) END AS r2
      FROM p GROUP BY neighborhood)
SELECT neighborhood, n_pairs, slope, intercept, r2,
       row_number() OVER (ORDER BY slope DESC NULLS LAST, neighborhood COLLATE "C")::INT AS rank
FROM f
"""


# Columns of the sale records with their kinds, in table order.
SALE_COLUMNS = [
    ("sale_id", "long"), ("recorded_at", "timestamp"), ("ms_sub_class", "long"),
    ("ms_zoning", "string"), ("lot_frontage", "double"), ("lot_area", "long"),
    ("street", "string"), ("alley", "string"), ("neighborhood", "string"),
    ("bldg_type", "string"), ("house_style", "string"), ("overall_qual", "long"),
    ("overall_cond", "long"), ("year_built", "long"), ("year_remod_add", "long"),
    ("exter_qual", "string"), ("foundation", "string"), ("total_bsmt_sf", "long"),
    ("central_air", "string"), ("gr_liv_area", "long"), ("full_bath", "long"),
    ("half_bath", "long"), ("bedroom_abv_gr", "long"), ("kitchen_qual", "string"),
    ("tot_rms_abv_grd", "long"), ("fireplaces", "long"), ("garage_type", "string"),
    ("garage_yr_blt", "double"), ("garage_cars", "long"), ("garage_area", "long"),
    ("pool_area", "long"), ("mo_sold", "long"), ("yr_sold", "long"), ("sale_type", "string"),
    ("sale_condition", "string"), ("sale_price", "long"), ("remarks", "string")]


def _missing_sql() -> str:
    parts = []
    for i, (c, kind) in enumerate(SALE_COLUMNS):
        nan = f"count(*) FILTER (WHERE isnan({c}))" if kind == "double" else "0"
        empty = (f"count(*) FILTER (WHERE regexp_matches({c}, '^\\s*$'))"
                 if kind == "string" else "0")
        parts.append(
            f"SELECT '{c}' AS column_name, {i}::INT AS position, count(*)::BIGINT AS row_count, "
            f"count(*) FILTER (WHERE {c} IS NULL)::BIGINT AS null_count, ({nan})::BIGINT AS nan_count, "
            f"({empty})::BIGINT AS empty_count, "
            f"(count(*) FILTER (WHERE {c} IS NULL) + {nan})::DOUBLE / count(*) AS missing_share "
            f"FROM house_sales")
    return "\nUNION ALL\n".join(parts)


MISSING_VALUE_REPORT_SQL = _missing_sql()
