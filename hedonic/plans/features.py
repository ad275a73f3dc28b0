"""Feature jobs: the modelling table, fills, levels, design names and matrix.

Everything here is learned from all labelled sale rows (the full-data
training set); the cross-validation jobs learn the same things per fold.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hedonic.functions.reshape import stack
from hedonic.functions.terms import level_or_missing
from hedonic.operators import records
from hedonic.operators.design import FULL, LABEL
from hedonic.operators.ranks import exact_quantiles
from hedonic.plans import sales as S
from hedonic.plans.context import HASH_FOLDS, HASH_SEED, SalesData
from hedonic.specs import union_terms


def derived_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label, core numerics, squared and interaction terms and filled categories
    for every labelled sale row; no sale-time column appears."""
    data = SalesData(spark, data_dir)
    _, categorical, derived = union_terms(data.main)
    frame = data.frame(folds=None, keep=False)
    return frame.select(S.KEY, F.col(LABEL).alias(S.LABEL), *S.MODEL_NUMERICS,
                        *derived.keys(), *categorical)


def _term_values(data: SalesData, spec_name: str) -> tuple[DataFrame, list[str]]:
    spec = data.spec(spec_name)
    frame = data.frame([spec], folds=None, keep=False)
    items = [(t, F.col(t)) for t in spec.numeric]
    long = frame.select(stack(items, "term", "x").alias("s")).select("s.*")
    return long, list(spec.numeric)


def impute_medians(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fill value of every numeric term of the widest model: the exact median
    of the derived term over labelled rows (a square's fill is the median of
    the squares). Values are counted first, and no task holds all of a term's."""
    long, _ = _term_values(SalesData(spark, data_dir), S.WIDEST_SPEC)
    term = ["position", "term"]
    counts = long.groupBy(*term, "x").agg(F.count(F.lit(1)).alias("weight"))
    missing = long.groupBy(*term).agg(F.count_if(F.col("x").isNull()).alias("missing_count"))
    medians = exact_quantiles(counts, term, "x", "weight", [0.5])
    return missing.join(medians, term, "left").select(
        *term, "missing_count", F.col("quantiles")[0].alias("median_value"))


def approx_impute_medians(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fill values from a mergeable quantile sketch (rank error under 0.01%)."""
    long, _ = _term_values(SalesData(spark, data_dir), S.WIDEST_SPEC)
    return long.groupBy("position", "term").agg(
        F.count_if(F.col("x").isNull()).alias("missing_count"),
        F.percentile_approx("x", 0.5, 10000).cast("double").alias("median_value"))


def _level_counts(data: SalesData) -> DataFrame:
    items = [(c, level_or_missing(c)) for c in S.MODEL_CATEGORIES]
    return (data.labelled().select(stack(items, "column_name", "level", "col_pos").alias("s"))
            .select("s.*").groupBy("col_pos", "column_name", "level")
            .agg(F.count(F.lit(1)).alias("row_count")))


def design_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-hot levels of each category over labelled rows; the first level in
    code-point order is the dropped reference."""
    counts = _level_counts(SalesData(spark, data_dir))
    w = Window.partitionBy("column_name").orderBy("level")
    pos = F.row_number().over(w) - 1
    return counts.select("column_name", "level", pos.cast("int").alias("position"),
                         "row_count").select(
        "column_name", "level", "position", "row_count",
        (F.col("position") == 0).alias("is_dropped"),
        F.when(F.col("position") > 0, F.concat_ws("_", "column_name", "level")).alias("feature"))


def _feature_rows(data: SalesData) -> DataFrame:
    """(spec_name, spec_position, block, order, feature, source_column) of every
    main spec's full-data design, computed from the spec table and the data."""
    specs = data.tables.model_specs.where(F.col("ladder") == "main")
    num = specs.select("spec_name", F.col("position").alias("spec_position"),
                       F.posexplode("numeric").alias("order", "term"))
    all_terms = sorted({t for s in data.main for t in s.numeric})
    frame = data.frame(folds=None, keep=False)
    items = [(t, F.col(t)) for t in all_terms]
    present = (frame.select(stack(items, "term", "x", None).alias("s")).select("s.*")
               .groupBy("term").agg(F.count("x").alias("n_present"))
               .where(F.col("n_present") > 0))
    num_rows = num.join(present, "term").select(
        "spec_name", "spec_position", F.lit(0).alias("block"), "order",
        F.lit(None).cast("string").alias("level"),
        F.col("term").alias("feature"), F.col("term").alias("source_column"))
    cats = specs.select("spec_name", F.col("position").alias("spec_position"),
                        F.posexplode("categorical").alias("order", "column_name"))
    levels = _level_counts(data)
    w = Window.partitionBy("column_name").orderBy("level")
    kept = levels.select("column_name", "level", F.row_number().over(w).alias("rn")) \
        .where(F.col("rn") > 1)
    cat_rows = cats.join(kept, "column_name").select(
        "spec_name", "spec_position", F.lit(1).alias("block"), "order", "level",
        F.concat_ws("_", "column_name", "level").alias("feature"),
        F.col("column_name").alias("source_column"))
    return num_rows.unionByName(cat_rows)


def feature_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Design columns of each main spec fitted on all labelled rows, in order:
    numeric terms with a value, then non-dropped levels per category."""
    rows = _feature_rows(SalesData(spark, data_dir))
    w = Window.partitionBy("spec_name").orderBy("block", "order", "level")
    return rows.select("spec_name", F.col("spec_position").cast("int").alias("spec_position"),
                       (F.row_number().over(w) - 1).cast("int").alias("index"),
                       "feature", "source_column")


def spec_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Inputs of each main spec and the number of coefficients its full-data fit has."""
    data = SalesData(spark, data_dir)
    sizes = _feature_rows(data).groupBy("spec_name").agg(F.count(F.lit(1)).alias("n"))
    specs = data.tables.model_specs.where(F.col("ladder") == "main")
    return specs.join(sizes, "spec_name", "left").select(
        F.col("position").cast("int").alias("position"), "spec_name",
        F.size("numeric").cast("int").alias("n_numeric"),
        F.size("categorical").cast("int").alias("n_categorical"),
        F.size("derived").cast("int").alias("n_derived"),
        F.coalesce(F.col("n"), F.lit(0)).cast("int").alias("n_coefficients"))


def design_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """The filled, one-hot design of the widest model for every labelled row."""
    data = SalesData(spark, data_dir)
    lf = data.fits([data.spec(S.WIDEST_SPEC)], folds=None, design_only=True)
    fit = lf.fits[S.WIDEST_SPEC][FULL]
    return lf.frame.select(S.KEY, F.col(LABEL).alias("label"),
                           design_array(fit).alias("features"))


def design_array(fit) -> F.Column:
    """Array column of a fit's design values (fills applied, one 0/1 per level)."""
    vals = [F.coalesce(F.col(t), F.lit(fit.fills[t])) for t in fit.numeric]
    for c in fit.categorical:
        vals += [(F.col(c) == F.lit(lv)).cast("double") for lv in fit.levels[c][1:]]
    return F.array(*[v.cast("double") for v in vals])


def leakage_guard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forbidden and unknown columns of every spec, with its validity."""
    return SalesData(spark, data_dir).guard_table()


def kfold_assign(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seeded hash folds (k = 5, seed = 42) for every distinct sale."""
    return records.hash_folds(SalesData(spark, data_dir).tables.house_sales, S.KEY,
                              HASH_FOLDS, HASH_SEED)


def fold_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sales, labelled rows and training rows per supplied fold."""
    t = SalesData(spark, data_dir).tables
    return records.fold_sizes(t.house_sales, t.fold_plan, S.KEY, S.LABEL)


# ---------------------------------------------------------------------------
# DuckDB statements of the same results, over views named like the tables.

_NUMERICS_SQL = ", ".join(f"{c}::DOUBLE AS {c}" for c in S.MODEL_NUMERICS)
_DERIVED_SQL = """
  gr_liv_area::DOUBLE * gr_liv_area AS gr_liv_area_sq,
  year_built::DOUBLE * year_built AS year_built_sq,
  lot_area::DOUBLE * lot_area AS lot_area_sq,
  overall_qual::DOUBLE * gr_liv_area AS qual_x_area,
  gr_liv_area::DOUBLE * (CASE WHEN neighborhood IS NOT DISTINCT FROM 'KestrlHt' THEN 1 ELSE 0 END) AS kestrel_x_area,
  year_built::DOUBLE * overall_cond AS built_x_cond"""
_CATEGORIES_SQL = ", ".join(f"coalesce({c}, 'Missing') AS {c}" for c in S.MODEL_CATEGORIES)

DERIVED_FEATURES_SQL = f"""
SELECT sale_id, sale_price::DOUBLE AS sale_price, {_NUMERICS_SQL}, {_DERIVED_SQL},
       {_CATEGORIES_SQL}
FROM house_sales WHERE sale_price IS NOT NULL
"""

_M5_TERMS = ["overall_qual", "gr_liv_area", "total_bsmt_sf", "garage_cars", "year_built",
             "lot_area", "full_bath", "tot_rms_abv_grd", "gr_liv_area_sq", "year_built_sq",
             "lot_area_sq", "qual_x_area", "kestrel_x_area", "built_x_cond"]

IMPUTE_MEDIANS_SQL = (f"WITH d AS ({DERIVED_FEATURES_SQL})\n" + "\nUNION ALL\n".join(
    f"SELECT {i}::INT AS position, '{t}' AS term, count(*) FILTER (WHERE {t} IS NULL)::BIGINT "
    f"AS missing_count, quantile_cont({t}, 0.5) AS median_value FROM d"
    for i, t in enumerate(_M5_TERMS)))

DESIGN_LEVELS_SQL = "WITH l AS (" + "\nUNION ALL\n".join(
    f"SELECT '{c}' AS column_name, coalesce({c}, 'Missing') AS level FROM house_sales "
    f"WHERE sale_price IS NOT NULL" for c in S.MODEL_CATEGORIES) + """),
c AS (SELECT column_name, level, count(*)::BIGINT AS row_count FROM l GROUP BY ALL),
r AS (SELECT *, (row_number() OVER (PARTITION BY column_name ORDER BY level COLLATE "C") - 1)::INT AS position FROM c)
SELECT column_name, level, position, row_count, position = 0 AS is_dropped,
       CASE WHEN position > 0 THEN column_name || '_' || level END AS feature FROM r
"""

FOLD_SIZES_SQL = """
WITH m AS (SELECT p.fold, h.sale_price FROM house_sales h LEFT JOIN fold_plan p USING (sale_id)),
v AS (SELECT fold, count(sale_price) AS valid FROM m WHERE fold IS NOT NULL GROUP BY fold),
d AS (SELECT fold, count(*) AS n FROM fold_plan GROUP BY fold)
SELECT d.fold::INT AS fold, d.n::BIGINT AS distinct_sales, coalesce(v.valid, 0)::BIGINT AS valid_rows,
       ((SELECT sum(valid) FROM v) - coalesce(v.valid, 0))::BIGINT AS train_rows,
       (SELECT count(*) FROM m WHERE fold IS NULL)::BIGINT AS unplanned_rows
FROM d LEFT JOIN v USING (fold)
"""
