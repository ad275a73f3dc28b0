"""Edge-case rules of the statistics and the fits, on small built inputs."""

from __future__ import annotations

import numpy as np
import pytest

from hedonic.operators import crossval, profile, selection
from hedonic.operators.design import model_frame
from hedonic.operators.ols import predict_column, solve_min_norm
from hedonic.specs import DerivedTerm, ModelSpec


def one_col(spark, values, name="x", kind="double"):
    return spark.createDataFrame([(v,) for v in values], f"{name} {kind}")


def test_bias_corrected_skewness_and_sample_std(spark):
    r = profile.target_summary(one_col(spark, [1.0, 2.0, 3.0, 4.0, 10.0]), "x").first()
    assert r["skewness"] == pytest.approx(1.697056, abs=1e-6)
    assert r["std"] == pytest.approx(3.535534, abs=1e-6)
    assert r["median"] == 3.0


def test_skewness_of_constant_and_tiny_columns(spark):
    assert profile.target_summary(one_col(spark, [5.0, 5.0, 5.0]), "x").first()["skewness"] == 0.0
    tiny = profile.target_summary(one_col(spark, [1.0, 2.0]), "x").first()
    assert tiny["skewness"] is None
    assert profile.target_summary(one_col(spark, [1.0]), "x").first()["std"] is None


def test_histogram_edges_and_closed_last_bin(spark):
    h = profile.histogram(one_col(spark, [0.0, 1.0, 2.0, 3.0, 4.0]), "x", bins=4).orderBy("bin")
    assert [r["row_count"] for r in h.collect()] == [1, 1, 1, 2]


def test_histogram_of_a_constant_spans_half_a_unit(spark):
    rows = profile.histogram(one_col(spark, [5.0, 5.0]), "x", bins=2).orderBy("bin").collect()
    assert [r["low"] for r in rows] == [4.5, 5.0]
    assert rows[-1]["high"] == 5.5
    assert [r["row_count"] for r in rows] == [0, 2]


def test_simple_regression_and_correlation(spark):
    df = spark.createDataFrame([(float(x), float(y)) for x, y in
                                zip([1, 2, 3, 4, 5], [2, 4, 5, 4, 5])], "x double, y double")
    fit = profile.simple_regression(df, ["x"], "y").first()
    assert fit["slope"] == pytest.approx(0.6)
    assert fit["intercept"] == pytest.approx(2.2)
    r = profile.pearson_corr(df, ["x"], "y").first()["r"]
    assert r == pytest.approx(0.774597, abs=1e-6)


def test_zero_variance_gives_null_not_an_error(spark):
    df = spark.createDataFrame([(1.0, 5.0), (2.0, 5.0), (3.0, 5.0)], "x double, y double")
    assert profile.pearson_corr(df, ["x"], "y").first()["r"] is None
    flat_x = spark.createDataFrame([(1.0, 5.0), (1.0, 6.0)], "x double, y double")
    fit = profile.simple_regression(flat_x, ["x"], "y").first()
    assert fit["slope"] is None and fit["intercept"] is None and fit["r2"] is None


def test_box_whiskers_stop_at_observed_values(spark):
    df = spark.createDataFrame([("a", float(v)) for v in [*range(1, 10), 100]], "c string, y double")
    b = profile.box_stats(df, ["c"], "y").first()
    assert (b["q1"], b["median"], b["q3"]) == (3.25, 5.5, 7.75)
    assert (b["whisker_low"], b["whisker_high"], b["outlier_count"]) == (1.0, 9.0, 1)


def test_minimum_norm_splits_duplicate_columns():
    x = np.array([1.0, 2, 3, 4, 5])
    y = np.array([2.0, 4, 5, 4, 5])
    xx = np.column_stack([x, x])
    xc = xx - xx.mean(axis=0)
    b, rank = solve_min_norm(xc.T @ xc, xc.T @ (y - y.mean()))
    assert rank == 1
    np.testing.assert_allclose(b, [0.3, 0.3], atol=1e-12)


def _tiny_fit(spark, rows, spec):
    df = spark.createDataFrame(rows, "id long, x double, c string, y double")
    frame = model_frame(df, [spec], "id", "y")
    return crossval.fit_ladder(frame, [spec], "id", with_folds=False).full_fit(spec.name)


def test_one_hot_drops_the_first_level_and_scores_unseen_as_reference(spark):
    spec = ModelSpec("s", 1, categorical=("c",))
    rows = [(1, 0.0, "A", 1.0), (2, 0.0, "B", 3.0), (3, 0.0, None, 7.0), (4, 0.0, "A", 1.0)]
    fit = _tiny_fit(spark, rows, spec)
    assert fit.features == ["c_B", "c_Missing"]
    score = spark.createDataFrame([("A",), ("Z",), ("Missing",)], "c string")
    preds = [r["p"] for r in score.select(predict_column(fit).alias("p")).collect()]
    assert preds == pytest.approx([1.0, 1.0, 7.0])


def test_derive_then_impute_fills_a_square_with_the_median_of_squares(spark):
    sq = DerivedTerm("x_sq", "square", "x")
    spec = ModelSpec("s", 1, numeric=("x", "x_sq"), derived=(sq,))
    rows = [(1, 1.0, "A", 1.0), (2, 3.0, "A", 2.0), (3, None, "A", 4.0)]
    fit = _tiny_fit(spark, rows, spec)
    assert fit.fills == {"x": 2.0, "x_sq": 5.0}


def test_squares_of_large_integers_do_not_overflow(spark):
    df = spark.createDataFrame([(1, 50000, 1.0)], "id long, x int, y double")
    spec = ModelSpec("s", 1, numeric=("x_sq",), derived=(DerivedTerm("x_sq", "square", "x"),))
    frame = model_frame(df, [spec], "id", "y")
    assert frame.first()["x_sq"] == 2.5e9


def _board(spark, maes):
    return spark.createDataFrame([(i, f"s{i}", float(m), None, None) for i, m in enumerate(maes)],
                                 "position int, spec_name string, cv_mae double, "
                                 "cv_rmse double, cv_adj_r2 double")


def test_parsimony_prefers_the_earliest_model_within_one_percent(spark):
    rows = {r["position"]: r for r in selection.parsimony_select(_board(spark, [100, 50.4, 50])).collect()}
    assert rows[2]["is_best"] and rows[1]["is_selected"]
    assert rows[1]["mae_given_up"] == pytest.approx(0.4)
    assert rows[2]["mae_given_up"] is None


def test_benchmark_best_selects_the_benchmark_and_fails_the_gate(spark):
    lb = _board(spark, [100, 120])
    rows = {r["position"]: r for r in selection.parsimony_select(lb).collect()}
    assert rows[0]["is_selected"] and rows[0]["is_best"]
    gate = selection.benchmark_gate(lb, "s0").first()
    assert gate["passed"] is False and gate["gain_pct"] == 0.0


def test_parsimony_by_size_picks_fewest_coefficients(spark):
    lb = _board(spark, [100, 50.3, 50, 50.2])
    sizes = spark.createDataFrame([("s0", 0), ("s1", 40), ("s2", 30), ("s3", 20)],
                                  "spec_name string, n_coefficients int")
    rows = {r["position"]: r for r in selection.parsimony_by_size(lb, sizes).collect()}
    assert [p for p, r in rows.items() if r["is_selected"]] == [3]


def test_gain_over_benchmark(spark):
    lb = _board(spark, [55656, 33814, 24307, 20728, 21249, 19345])
    gate = selection.benchmark_gate(lb, "s0").first()
    assert gate["best_spec"] == "s5" and gate["passed"]
    assert gate["gain_pct"] == pytest.approx(65.2, abs=0.05)


def test_missing_value_report_counts_nan_and_blank(spark):
    df = spark.createDataFrame([(1.0, " "), (float("nan"), None), (None, "a")], "x double, s string")
    rows = {r["column_name"]: r for r in profile.missing_value_report(df).collect()}
    assert (rows["x"]["null_count"], rows["x"]["nan_count"]) == (1, 1)
    assert (rows["s"]["null_count"], rows["s"]["empty_count"]) == (1, 1)
    assert rows["x"]["missing_share"] == pytest.approx(2 / 3)


def test_typical_profile_breaks_mode_ties_by_level(spark):
    df = spark.createDataFrame([(1.0, "b"), (2.0, "a"), (3.0, None), (4.0, None)], "x double, c string")
    rows = {r["column_name"]: r for r in profile.typical_profile(df, ["x"], ["c"]).collect()}
    assert rows["x"]["median_value"] == 2.5
    assert rows["c"]["mode_level"] == "Missing" and rows["c"]["mode_share"] == 0.5
