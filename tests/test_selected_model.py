"""Jobs on full-data fits against an independent fit with pandas and NumPy."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pytest

import bruteforce as BF
from hedonic.plans import features, fitting, jobs, profile, scoring, validation


@pytest.fixture(scope="module")
def rows(sf001):
    return BF.labelled_frame(sf001, with_plan=False)


@pytest.fixture(scope="module")
def ladder(sf001):
    """Mean held-out MAE by spec, the constant benchmark included."""
    means = BF.fold_metrics(sf001).groupby("spec_name").mae.mean().to_dict()
    d = BF.labelled_frame(sf001).dropna(subset="fold")
    means["m0"] = np.mean([(part.sale_price - d[d.fold != f].sale_price.median()).abs().mean() for f, part in d.groupby("fold")])
    return means


@pytest.fixture(scope="module")
def chosen(sf001, rows, ladder):
    """The selected spec by the rule of one percent, its fit and its predictions."""
    order = ["m0", *[s["name"] for s in BF.specs(sf001) if s["numeric"]]]
    best = min(order, key=lambda s: (ladder[s], order.index(s)))
    near = [s for s in order[1:order.index(best)] if ladder[s] <= 1.01 * ladder[best]]
    spec = next(s for s in BF.specs(sf001) if s["name"] == (near or [best])[0])
    predict, beta, b0, fills, levels = BF.fit(rows, spec)
    names = [*fills, *[f"{c}_{x}" for c, lv in levels.items() for x in lv[1:]]]
    return {"name": spec["name"], "predict": predict, "beta": pd.Series(beta, names), "b0": b0, "fills": fills, "levels": levels}


def close(got, want, rel=1e-6):
    np.testing.assert_allclose(np.asarray(got, float), np.asarray(want, float), rtol=rel, atol=1e-6)


def test_feature_names_and_spec_overview(spark, sf001, rows):
    got = features.feature_names(spark, sf001).toPandas().sort_values(["spec_position", "index"])
    sizes = features.spec_overview(spark, sf001).toPandas().set_index("spec_name")
    for s in BF.specs(sf001):
        want = [t for t in s["numeric"] if rows[t].notna().any()]
        want += [f"{c}_{x}" for c in s["categorical"] for x in sorted(rows[c].unique())[1:]]
        own = got[got.spec_name == s["name"]]
        assert own.feature.tolist() == want and own["index"].tolist() == list(range(len(want)))
        assert sizes.loc[s["name"], ["position", "n_numeric", "n_categorical", "n_coefficients"]].tolist() == [
            s["position"], len(s["numeric"]), len(s["categorical"]), len(want)]


def test_ols_fit(spark, sf001, rows):
    got = fitting.ols_fit(spark, sf001).toPandas().sort_values("index")
    predict, beta, b0, fills, _ = BF.fit(rows, next(s for s in BF.specs(sf001) if s["name"] == "m2"))
    close(got.coefficient, [b0, *beta])
    e = rows.sale_price - predict(rows)
    assert got.feature.tolist() == ["(intercept)", *fills] and (got.n_rows == len(rows)).all()
    close(got.r2, [1 - (e ** 2).sum() / ((rows.sale_price - rows.sale_price.mean()) ** 2).sum()] * len(got))


def test_best_and_selected_model(spark, sf001, ladder, chosen, rows):
    best = validation.best_model(spark, sf001).first()
    assert best.spec_name == min(ladder, key=ladder.get)
    close(best.cv_mae, ladder[best.spec_name])
    got = fitting.refit_selected(spark, sf001).first()
    e = rows.sale_price - chosen["predict"](rows)
    r2 = 1 - (e ** 2).sum() / ((rows.sale_price - rows.sale_price.mean()) ** 2).sum()
    assert (got.spec_name, got.n_rows, got.n_features) == (chosen["name"], len(rows), len(chosen["beta"]))
    close([got.intercept, got.mae, got.r2], [chosen["b0"], e.abs().mean(), r2], 1e-5)


def test_comparison(spark, sf001, ladder, chosen):
    got = validation.compare_models(spark, sf001).toPandas().set_index("spec_name")
    close(got.cv_mae, [ladder[s] for s in got.index])
    assert got.index[got.is_selected].tolist() == [chosen["name"]]
    low = min(ladder.values())
    close(got.gain_pct, [100 * (ladder["m0"] - low) / ladder["m0"]] * len(got))
    assert got.within_tolerance.tolist() == [ladder[s] <= 1.01 * low for s in got.index]


def test_coefficients(spark, sf001, chosen):
    got = fitting.coefficient_table(spark, sf001).toPandas().sort_values("index")
    assert got.feature.tolist() == ["(intercept)", *chosen["beta"].index]
    close(got.coefficient, [chosen["b0"], *chosen["beta"]], 1e-4)
    top = fitting.top_coefficients(spark, sf001).toPandas().sort_values("rank")
    want = chosen["beta"].abs().sort_values(ascending=False)[:25]
    assert top.feature.tolist() == want.index.tolist() and (top.omitted == len(chosen["beta"]) - 25).all()
    close(top.abs_coefficient, want, 1e-4)
    assert top.sign.tolist() == ["+" if chosen["beta"][f] >= 0 else "-" for f in want.index]


def test_priced_requests(spark, sf001, chosen, ladder):
    got = scoring.predict_with_range(spark, sf001).toPandas().sort_values("request_id")
    asked = pd.read_parquet(f"{sf001}/scoring_requests.parquet").sort_values("request_id")
    for c in BF.NUMERICS:
        asked[c] = asked[c].astype("float64")
    for name, term in BF.TERMS.items():
        asked[name] = term(asked)
    for c in BF.CATEGORIES:
        asked[c] = asked[c].astype(object).where(asked[c].notna(), "Missing")
    want = chosen["predict"](asked)
    close(got.prediction, want)
    close(got.high - got.prediction, [ladder[chosen["name"]]] * len(got))
    close(got.prediction - got.low, [ladder[chosen["name"]]] * len(got))


def test_diagnostics(spark, sf001, rows, chosen):
    p = chosen["predict"](rows)
    e = (rows.sale_price - p).to_numpy()
    worst = scoring.largest_residuals(spark, sf001).toPandas().sort_values("rank")
    close(worst.residual.abs(), np.sort(np.abs(e))[::-1][:20])
    spread = scoring.residual_spread(spark, sf001).toPandas().sort_values("bin")
    edges = np.linspace(p.min(), p.max(), 21)
    place = np.clip(np.searchsorted(edges, p, "right") - 1, 0, 19)
    assert abs(spread.n.to_numpy() - np.bincount(place, minlength=20)).sum() <= 2  # a value on an edge may fall either way
    own = pd.Series(np.abs(e)).groupby(place).mean()
    crowded = spread[spread.n > 1000]
    close(crowded.mean_abs_residual, own[crowded.bin], 1e-2)
    joint = scoring.predicted_vs_actual(spark, sf001).toPandas()
    low, high = min(p.min(), rows.sale_price.min()), max(p.max(), rows.sale_price.max())
    close([joint.lo.iloc[0], joint.hi.iloc[0]], [low, high])
    counts = np.histogram2d(rows.sale_price, p, 50, [[low, high]] * 2)[0]
    got = np.zeros((50, 50))
    got[joint.actual_bin, joint.predicted_bin] = joint.row_count
    assert got.sum() == len(rows) and np.abs(got - counts).sum() <= 4


def test_marginal_effect(spark, sf001, rows):
    _, beta, _, fills, levels = BF.fit(rows, next(s for s in BF.specs(sf001) if s["name"] == "m5"))
    b = dict(zip(fills, beta, strict=False))
    area, quality = rows.gr_liv_area.fillna(fills["gr_liv_area"]), rows.overall_qual.fillna(fills["overall_qual"])
    effect = (b["gr_liv_area"] + 2 * b.get("gr_liv_area_sq", 0) * area + b.get("qual_x_area", 0) * quality
              + b.get("kestrel_x_area", 0) * (rows.neighborhood == "KestrlHt"))
    want = effect.groupby(rows.neighborhood).agg(["size", "mean", "min", "max"])
    got = fitting.marginal_effect(spark, sf001).toPandas().set_index("neighborhood").loc[want.index]
    close(got[["n", "mean_effect", "min_effect", "max_effect"]], want, 1e-4)


def test_held_out_comparisons(spark, sf001, ladder):
    d = BF.labelled_frame(sf001).dropna(subset="fold")
    line = {"numeric": ["overall_qual"], "categorical": []}
    mae = np.mean([(part.sale_price - BF.fit(d[d.fold != f], line)[0](part)).abs().mean() for f, part in d.groupby("fold")])
    got = validation.quality_beats_median(spark, sf001).first()
    close([got.baseline_mae, got.model_mae, got.gain_pct], [ladder["m0"], mae, 100 * (ladder["m0"] - mae) / ladder["m0"]])
    assert got.passed
    table = validation.cv_error_by_neighborhood(spark, sf001).toPandas()
    spec = next(s for s in BF.specs(sf001) if s["name"] == "m3")
    error = pd.concat([part.sale_price - BF.fit(d[d.fold != f], spec)[0](part) for f, part in d.groupby("fold")])
    error = pd.DataFrame({"neighborhood": d.neighborhood[error.index], "e": error, "a": error.abs()})
    want = error.groupby("neighborhood").agg(n=("e", "size"), bias=("e", "mean"), mae=("a", "mean"))
    own = table[table.spec_name == "m3"].set_index("neighborhood").loc[want.index]
    close(own[["n", "bias", "mae"]], want)
    assert own.sort_values("rank").mae.is_monotonic_decreasing


def test_framing(spark, sf001, rows):
    got = jobs.frame_problem(spark, sf001).toPandas()
    assert sorted(got.column_name) == ["mo_sold", "sale_condition", "sale_type", "yr_sold"] and got.present.all()
    y = rows.sale_price
    close(got.benchmark_mae, [(y - y.median()).abs().mean()] * 4)
    close(got.benchmark_rmse, [np.sqrt(((y - y.mean()) ** 2).mean())] * 4)


def test_profile_of_sales(spark, sf001, rows):
    got = jobs.profile_sales(spark, sf001).toPandas()
    want = profile.target_summary(spark, sf001).toPandas()
    pd.testing.assert_frame_equal(got, want)
    assert "n" not in got or got.n.iloc[0] == len(rows)
