"""Cross-validation against a brute-force refit of every fold with NumPy."""

from __future__ import annotations

import os
from dataclasses import replace

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

import bruteforce as BF
from sale_data import data_root
from hedonic.operators import crossval, design, records
from hedonic.plans import fitting, validation
from hedonic.plans.context import SalesData
from hedonic.specs import ModelSpec


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request):
    return os.path.join(data_root(), request.param)


@pytest.fixture(scope="module")
def spark_metrics(spark, folder):
    return validation.cv_fold_metrics(spark, folder).toPandas()


def test_fold_metrics_match_bruteforce(spark_metrics, folder):
    want = BF.fold_metrics(folder).set_index(["spec_name", "fold"]).sort_index()
    got = spark_metrics.set_index(["spec_name", "fold"]).sort_index()
    assert list(got.index) == list(want.index)
    assert (got["p"] == want["p"]).all()
    assert (got["n_valid"] == want["n_valid"]).all()
    for col in ["mae", "rmse", "r2", "adjusted_r2"]:
        np.testing.assert_allclose(got[col].astype(float), want[col].astype(float),
                                   rtol=1e-8, atol=1e-8)


def test_leaderboard_is_mean_of_folds(spark, folder, spark_metrics):
    lb = validation.cv_leaderboard(spark, folder).toPandas().set_index("spec_name")
    means = spark_metrics.groupby("spec_name")[["mae", "rmse", "adjusted_r2"]].mean()
    for spec, row in means.iterrows():
        assert lb.loc[spec, "cv_mae"] == pytest.approx(row["mae"], rel=1e-12)
        assert lb.loc[spec, "cv_rmse"] == pytest.approx(row["rmse"], rel=1e-12)
    assert lb.loc["m0", "cv_adj_r2"] == 0.0
    assert set(lb.index) == {"m0", "m1", "m2", "m3", "m4", "m5", "m5_alt"}


def test_prediction_law_fold_mae(spark, folder, spark_metrics):
    preds = validation.cv_predictions(spark, folder).toPandas()
    per = preds.assign(a=preds.error.abs()).groupby(["spec_name", "fold"]).a.mean()
    for (spec, fold), mae in per.items():
        if spec == "m0":
            continue
        row = spark_metrics[(spark_metrics.spec_name == spec) & (spark_metrics.fold == fold)]
        assert float(row.mae.iloc[0]) == pytest.approx(mae, rel=1e-12)


def test_fold_coefficients_match_bruteforce(spark, folder):
    coefs = validation.cv_fold_coefficients(spark, folder).toPandas()
    d = BF.labelled_frame(folder)
    d = d[d.fold.notna()]
    spec = next(s for s in BF.specs(folder) if s["name"] == "m2")
    for f in sorted(d.fold.unique()):
        _, beta, b0, fills, _ = BF.fit(d[d.fold != f], spec)
        got = coefs[(coefs.spec_name == "m2") & (coefs.fold == f)].sort_values("index")
        assert got.coefficient.iloc[0] == pytest.approx(b0, rel=1e-8)
        np.testing.assert_allclose(got.coefficient.iloc[1:], beta, rtol=1e-7)
        np.testing.assert_allclose(got.fill_median.iloc[1:], list(fills.values()))


def test_approximate_leaderboard_within_tolerance(spark, folder):
    exact = validation.cv_leaderboard(spark, folder).toPandas().set_index("spec_name")
    approx = validation.cv_leaderboard_approx(spark, folder).toPandas().set_index("spec_name")
    for spec in exact.index:
        assert approx.loc[spec, "cv_mae"] == pytest.approx(exact.loc[spec, "cv_mae"], rel=5e-3)
        assert approx.loc[spec, "cv_rmse"] == pytest.approx(exact.loc[spec, "cv_rmse"], rel=5e-3)
        assert abs(approx.loc[spec, "cv_adj_r2"] - exact.loc[spec, "cv_adj_r2"]) <= 5e-3
        assert approx.loc[spec, "n_folds"] == exact.loc[spec, "n_folds"]


def test_results_do_not_depend_on_partitioning(spark, folder):
    data = SalesData(spark, folder)
    specs = [data.spec("m3")]
    base = data.frame(specs)
    a = crossval.fold_metrics(crossval.fit_ladder(base.repartition(1), specs, "sale_id"))
    b = crossval.fold_metrics(crossval.fit_ladder(base.repartition(7, "fold"), specs, "sale_id"))
    pa = a.toPandas().sort_values(["spec_name", "fold"]).reset_index(drop=True)
    pb = b.toPandas().sort_values(["spec_name", "fold"]).reset_index(drop=True)
    pd.testing.assert_frame_equal(pa, pb, check_exact=False, rtol=1e-9)


def test_full_refit_residuals_sum_to_zero(spark, folder):
    from hedonic.plans import scoring
    res = scoring.residuals(spark, folder).toPandas()
    assert abs(res.residual.sum()) <= 1e-6 * res.sale_price.abs().sum()


def test_iterative_fit_reaches_the_optimum(spark, folder):
    data = SalesData(spark, folder)
    fit = data.fits([data.spec("m5")], folds=None).full_fit("m5")
    exact_mse = fit.sse / fit.n_rows
    got = fitting.ols_fit_iterative(spark, folder).toPandas()
    assert got.train_mse.iloc[0] == pytest.approx(exact_mse, rel=1e-6)
    assert (got.feature.iloc[1:].tolist() == fit.features)


def test_design_matrix_matches_bruteforce_design(spark):
    from hedonic.plans import features
    path = os.path.join(data_root(), "sf0.01")
    got = features.design_matrix(spark, path).toPandas()
    d = BF.labelled_frame(path, with_plan=False)
    spec = next(s for s in BF.specs(path) if s["name"] == "m5")
    fills = {t: float(d[t].median()) for t in spec["numeric"] if d[t].notna().any()}
    levels = {c: sorted(d[c].unique()) for c in spec["categorical"]}
    cols = [d[t].fillna(m).to_numpy() for t, m in fills.items()]
    for c, lv in levels.items():
        cols += [(d[c] == x).astype(float).to_numpy() for x in lv[1:]]
    want = np.column_stack(cols)
    # Repeated sales may share key and price but differ elsewhere: sort whole rows.
    g = sorted(zip(got.sale_id, got.label, map(tuple, np.vstack(got.features.to_numpy()))))
    w = sorted(zip(d.sale_id, d.sale_price, map(tuple, want)))
    assert g == w


def test_medians_are_exact_where_only_the_middle_is_counted(spark):
    draw = np.random.default_rng(5)
    # Made-up values: fold 3 lies apart from the others, and one term has gaps.
    d = pd.DataFrame({"sale_id": range(6000), "fold": [i % 4 for i in range(6000)], "label": draw.lognormal(12, 1, 6000), "a": draw.normal(size=6000)})
    d["a"] = (d.a + 50 * (d.fold == 3)).where(d.sale_id % 7 > 0)
    spec = ModelSpec("s", 1, numeric=("a",))
    frame = spark.createDataFrame(d).withColumn("a", F.expr("nullif(a, double('NaN'))")).withColumn("fold", F.col("fold").cast("int"))
    profile = design.frame_profile(frame, ["a"])
    stats = design.design_stats(frame, [spec], profile)
    wrong = {t: (1e9, 2e9) for t in profile.middle}
    again = design.design_stats(frame, [spec], replace(profile, middle=wrong))
    for t, ts in stats.train.items():
        for term in ("a", "label"):
            values = d[d.fold != t][term]
            assert ts.terms[term].median == again.train[t].terms[term].median == values.median()
            assert (ts.terms[term].n_present, ts.terms[term].n_missing) == (values.count(), values.isna().sum())
    counted = design._value_counts(frame, ["a"], [], profile.middle).where("idx = 1").count()
    assert counted < 0.2 * len(d)


def test_repeated_draws_equal_single_comparisons(spark, folder):
    data = SalesData(spark, folder)
    draws = {seed: records.fold_of(F.col("sale_id"), 3, seed) for seed in (1, 2)}
    together = data.repeated_metrics(draws).toPandas()
    for seed, fold in draws.items():
        want = crossval.fold_metrics(data.fits(folds=fold)).toPandas().set_index(["spec_name", "fold"]).sort_index()
        got = together[together.draw == seed].set_index(["spec_name", "fold"]).sort_index()
        assert list(got.index) == list(want.index)
        for c in ("n_train", "n_valid", "p", "mae", "rmse"):
            np.testing.assert_allclose(got[c].astype(float), want[c].astype(float), rtol=1e-9)


def test_fold_plan_is_not_broadcast(spark, folder):
    plan = SalesData(spark, folder).frame(keep=False)._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin" in plan and "BroadcastHashJoin" not in plan
