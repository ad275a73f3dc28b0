"""Fold assignment, spec checks and the shape of the physical plans."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from sale_data import data_root
from hedonic.operators import records
from hedonic.operators.guard import leakage_guard, spec_violations
from hedonic.plans import features, scoring
from hedonic.plans.context import SalesData, SpecError
from hedonic.specs import ModelSpec


def test_hash_folds_are_balanced_and_stable(spark):
    keys = spark.range(100_000).select((F.col("id") * 7919 + 11).alias("sale_id"))
    folds = records.hash_folds(keys, "sale_id", 5, 42)
    sizes = [r["count"] for r in folds.groupBy("fold").count().collect()]
    assert len(sizes) == 5
    assert all(0.97 * 20_000 <= s <= 1.03 * 20_000 for s in sizes)
    again = records.hash_folds(keys.repartition(7).orderBy(F.rand(3)), "sale_id", 5, 42)
    diff = folds.join(again.withColumnRenamed("fold", "f2"), "sale_id") \
        .where(F.col("fold") != F.col("f2")).count()
    assert diff == 0
    other = records.hash_folds(keys, "sale_id", 5, 7).withColumnRenamed("fold", "f3")
    assert folds.join(other, "sale_id").where(F.col("fold") != F.col("f3")).count() > 0


def test_kfold_assign_has_one_row_per_sale(spark):
    path = os.path.join(data_root(), "odd")
    folds = features.kfold_assign(spark, path)
    n = spark.read.parquet(f"{path}/house_sales.parquet").select("sale_id").distinct().count()
    assert folds.count() == n == folds.select("sale_id").distinct().count()


def test_python_and_spark_spec_checks_agree(spark):
    path = os.path.join(data_root(), "sf0.01")
    data = SalesData(spark, path)
    table = {r["spec_name"]: r for r in data.guard_table().collect()}
    cols = set(data.tables.house_sales.columns)
    for spec in data.ladder.specs:
        forbidden, unknown = spec_violations(spec, cols)
        assert list(table[spec.name]["forbidden_used"]) == forbidden
        assert list(table[spec.name]["unknown_used"]) == unknown
    assert not table["m6_timing"]["is_valid"] and not table["m7_unknown"]["is_valid"]


def test_leaky_main_spec_stops_the_comparison(spark):
    path = os.path.join(data_root(), "sf0.001")
    data = SalesData(spark, path)
    leaky = ModelSpec("leaky", 9, numeric=("yr_sold",), forbidden=("yr_sold",))
    data.__dict__["ladder"] = type(data.ladder)(data.ladder.specs + [leaky])
    with pytest.raises(SpecError, match="leaky"):
        data.fits()


def test_guard_on_made_up_specs(spark):
    specs = spark.createDataFrame(
        [("a", "main", 0, ["x", "x_sq"], ["c"], [("x_sq", "square", "x", None, None)], ["z"]),
         ("b", "main", 1, ["z", "w_q"], [], [("w_q", "product", "w", "q", None)], ["z"])],
        "spec_name string, ladder string, position int, numeric array<string>, "
        "categorical array<string>, derived array<struct<name:string,kind:string,left:string,"
        "right:string,level:string>>, forbidden array<string>")
    rows = {r["spec_name"]: r for r in leakage_guard(specs, ["x", "c", "z", "w"]).collect()}
    assert rows["a"]["is_valid"]
    assert list(rows["b"]["forbidden_used"]) == ["z"] and list(rows["b"]["unknown_used"]) == ["q"]


def test_scoring_plan_has_no_shuffle_and_no_python(spark):
    path = os.path.join(data_root(), "sf0.001")
    plan = scoring.predict_with_range(spark, path)._jdf.queryExecution().executedPlan().toString()
    assert "Exchange" not in plan
    assert "Python" not in plan and "ArrowEval" not in plan


def test_per_level_statistics_shuffle_value_counts_not_rows(spark):
    from hedonic.plans import profile
    path = os.path.join(data_root(), "sf0.001")
    plan = profile.box_stats(spark, path)._jdf.queryExecution().executedPlan().toString()
    # Rows are reduced to (level, price) counts by a partial aggregate before
    # the first exchange, so a hot level costs its distinct prices, not its rows.
    assert "partial_count" in plan


def test_unseen_count_checks_all_four_categories(spark):
    from compare import duck
    path = os.path.join(data_root(), "sf0.01")
    got = {r["request_id"]: r["unseen_count"]
           for r in scoring.predict_with_range(spark, path).select("request_id", "unseen_count").collect()}
    cats = ["neighborhood", "ms_zoning", "kitchen_qual", "exter_qual"]
    sql = "SELECT request_id, (" + " + ".join(
        f"CASE WHEN coalesce(r.{c}, 'Missing') IN (SELECT DISTINCT coalesce({c}, 'Missing') "
        f"FROM house_sales WHERE sale_price IS NOT NULL) THEN 0 ELSE 1 END" for c in cats
    ) + ") AS n FROM scoring_requests r"
    want = dict(duck(path, sql).itertuples(index=False))
    assert got == want


def test_coefficient_spread_summarises_the_fold_fits(spark):
    from hedonic.plans import validation
    path = os.path.join(data_root(), "sf0.001")
    per_fold = validation.cv_fold_coefficients(spark, path).toPandas()
    spread = validation.cv_coefficient_spread(spark, path).toPandas().set_index(["spec_name", "feature"])
    want = per_fold.groupby(["spec_name", "feature"]).coefficient.agg(["count", "mean", "min", "max"])
    assert len(spread) == len(want)
    for key, row in want.iterrows():
        got = spread.loc[key]
        assert got.n_folds == row["count"]
        assert got["mean"] == pytest.approx(row["mean"], rel=1e-12, abs=1e-9)
        assert got.sign_changes == bool(row["min"] < 0 < row["max"])


def _rank_ok(sorted_values, value, target_rank, slack):
    """Whether ``value`` occurs at some 1-based rank within ``slack`` of ``target_rank``."""
    import bisect
    lo = bisect.bisect_left(sorted_values, value) + 1
    hi = bisect.bisect_right(sorted_values, value)
    return lo <= hi and lo - slack <= target_rank <= hi + slack


def test_approximate_price_deciles_are_within_one_percent_of_rank(spark):
    import math
    from hedonic.plans import profile
    path = os.path.join(data_root(), "sf0.01")
    got = profile.approx_price_quantiles(spark, path).toPandas()
    sales = spark.read.parquet(f"{path}/house_sales.parquet").toPandas()
    sales = sales[sales.sale_price.notna()]
    groups = {k: sorted(v.sale_price.astype(int)) for k, v in
              sales.assign(n=sales.neighborhood.fillna("Missing")).groupby("n")}
    for r in got.itertuples():
        values = groups[r.neighborhood]
        assert r.row_count == len(values)
        target = math.ceil(r.quantile * len(values))
        assert _rank_ok(values, int(r.price), target, 0.01 * len(values)), r


def test_approximate_fill_medians_are_within_a_thousandth_of_rank(spark):
    import bruteforce as BF
    from hedonic.plans import features
    path = os.path.join(data_root(), "sf0.01")
    got = features.approx_impute_medians(spark, path).toPandas()
    d = BF.labelled_frame(path, with_plan=False)
    for r in got.itertuples():
        values = sorted(d[r.term].dropna())
        n = len(values)
        middle = (n + 1) / 2
        assert r.missing_count == d[r.term].isna().sum()
        assert _rank_ok(values, r.median_value, middle, 0.001 * n + 0.5), r
