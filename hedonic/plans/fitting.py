"""Full-data fits: the core model, the selected model and their explanations."""

from __future__ import annotations

import numpy as np
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hedonic.model import model_folder, save_model
from hedonic.operators import scoring
from hedonic.operators.design import FULL, LABEL
from hedonic.operators.ols import INTERCEPT, Fit, design_rank, triangular_factor
from hedonic.plans import sales as S
from hedonic.plans.context import SalesData
from hedonic.plans.features import design_array
from hedonic.session import keep

COEFFICIENT_SCHEMA = "index int, feature string, coefficient double"


def coefficient_rows(fit: Fit) -> list[tuple]:
    rows = [(-1, INTERCEPT, float(fit.intercept))]
    rows += [(i, name, float(b)) for i, (name, b) in enumerate(zip(fit.features, fit.coef))]
    return rows


def _in_sample_r2(fit: Fit) -> float:
    return float(1 - fit.sse / fit.sst) if fit.sst > 0 else 0.0


def ols_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """The core numeric model fitted by least squares on all labelled rows."""
    data = SalesData(spark, data_dir)
    lf = data.fits([data.spec(S.CORE_NUMERIC_SPEC)], folds=None)
    fit = lf.full_fit(S.CORE_NUMERIC_SPEC)
    rows = [(i, f, b, fit.n_rows, _in_sample_r2(fit)) for i, f, b in coefficient_rows(fit)]
    return spark.createDataFrame(rows, "index int, feature string, coefficient double, "
                                       "n_rows bigint, r2 double")


def ols_fit_iterative(spark: SparkSession, data_dir: str) -> DataFrame:
    """The widest model fitted by MLlib's iterative L-BFGS solver.

    The design is built in Spark (fills and levels of the full-data fit) and
    never reaches the driver; each iteration is one distributed pass, so the
    width is not bounded by a driver-side solve.
    """
    data = SalesData(spark, data_dir)
    lf = data.fits([data.spec(S.WIDEST_SPEC)], folds=None, design_only=True)
    fit = lf.full_fit(S.WIDEST_SPEC)
    design = keep(lf.frame.select(F.col(LABEL).alias("label"),
                                  array_to_vector(design_array(fit)).alias("features")))
    # A relative tolerance of 1e-10 puts the training MSE within about 1e-11
    # of the exact optimum and every prediction within a few millionths of
    # the mean price of the direct solution.
    lr = LinearRegression(featuresCol="features", labelCol="label", regParam=0.0,
                          elasticNetParam=0.0, solver="l-bfgs", maxIter=1000, tol=1e-10,
                          standardization=True, fitIntercept=True)
    try:
        model = lr.fit(design)
    finally:
        design.unpersist()
    iterations = int(model.summary.totalIterations)
    mse = float(model.summary.meanSquaredError)
    coefs = [float(b) for b in model.coefficients.toArray()]
    rows = [(-1, INTERCEPT, float(model.intercept), mse, iterations)]
    rows += [(i, name, b, mse, iterations) for i, (name, b) in enumerate(zip(fit.features, coefs))]
    return spark.createDataFrame(rows, "index int, feature string, coefficient double, "
                                       "train_mse double, iterations int")


def _selected(data: SalesData):
    sel = data.selection(carry=(S.LIVING_AREA, S.NEIGHBORHOOD))
    return sel, sel.fit


def in_sample(lf, fit: Fit) -> DataFrame:
    """All labelled rows with the full-data prediction of ``fit``."""
    pred = scoring.predict_column(fit)
    return lf.frame.select(S.KEY, F.col(LABEL).alias(S.LABEL), pred.alias("prediction"),
                           *[c for c in lf.frame.columns if c.startswith("raw_")])


def refit_selected(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Refit the selected spec on all labelled rows, save it, report size and fit."""
    data = SalesData(spark, data_dir)
    sel, fit = _selected(data)
    save_model(spark, fit, sel.cv_mae, f"{output_dir}/model" if output_dir else model_folder(spark, data_dir))
    return refit_summary(sel, fit)


def refit_summary(sel, fit: Fit) -> DataFrame:
    """n_rows, size, intercept, in-sample MAE and R² of the full-data fit."""
    scored = in_sample(sel.fits, fit)
    y, p = F.col(S.LABEL), F.col("prediction")
    constant = not fit.numeric and not fit.categorical
    r2 = (F.lit(0.0) if constant else
          F.when(F.var_pop(y) > 0, 1 - F.avg(F.pow(y - p, 2)) / F.var_pop(y)).otherwise(0.0))
    return scored.agg(F.count(F.lit(1)).alias("n_rows"), F.avg(F.abs(y - p)).alias("mae"),
                      r2.alias("r2")).select(
        F.lit(fit.spec).alias("spec_name"), "n_rows", F.lit(fit.p).alias("n_features"),
        F.lit(float(fit.intercept)).alias("intercept"), "mae", "r2")


def coefficient_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every design column of the selected model with its raw-unit coefficient."""
    _, fit = _selected(SalesData(spark, data_dir))
    return coefficient_frame(spark, fit)


def coefficient_frame(spark: SparkSession, fit: Fit) -> DataFrame:
    return spark.createDataFrame(coefficient_rows(fit), COEFFICIENT_SCHEMA)


def top_coefficients(spark: SparkSession, data_dir: str, k: int = 25) -> DataFrame:
    """The ``k`` largest coefficients by absolute size, with sign and how many are left out."""
    coefs = coefficient_table(spark, data_dir).where(F.col("index") >= 0)
    return top_by_size(coefs, k)


def top_by_size(coefs: DataFrame, k: int) -> DataFrame:
    w = Window.orderBy(F.abs("coefficient").desc(), F.col("feature"))
    total = Window.partitionBy()
    ranked = coefs.select("feature", "coefficient",
                          F.row_number().over(w).alias("rank"),
                          F.count(F.lit(1)).over(total).alias("n"))
    return ranked.where(F.col("rank") <= k).select(
        F.col("rank").cast("int"), "feature", "coefficient",
        F.abs("coefficient").alias("abs_coefficient"),
        F.when(F.col("coefficient") >= 0, "+").otherwise("-").alias("sign"),
        F.greatest(F.col("n") - k, F.lit(0)).cast("int").alias("omitted"))


def marginal_effect(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dollar value of one more square foot of living area per house under the
    widest model, summarised by neighborhood."""
    data = SalesData(spark, data_dir)
    spec = data.spec(S.WIDEST_SPEC)
    lf = data.fits([spec], folds=None)
    fit = lf.full_fit(S.WIDEST_SPEC)
    effect = scoring.marginal_effect(fit, spec.derived_by_name(), S.LIVING_AREA)
    return (lf.frame.select(S.NEIGHBORHOOD, effect.alias("effect"))
            .groupBy(S.NEIGHBORHOOD).agg(F.count(F.lit(1)).alias("n"),
                                         F.avg("effect").alias("mean_effect"),
                                         F.min("effect").alias("min_effect"),
                                         F.max("effect").alias("max_effect")))


def duplicate_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Design rank of each spec and pairs of identical or collinear design columns.

    Ranks come from one orthogonal factor of the centred and scaled columns of all
    specs, and correlations from the full-data moments. Constant numeric
    columns are found from their filled extremes, and candidate pairs are
    confirmed identical (or not) with one exact comparison over the rows.
    """
    data = SalesData(spark, data_dir)
    specs = [s for s in data.main if not s.is_constant]
    lf = data.fits(specs, folds=None)
    frame = lf.frame
    out: list[tuple] = []
    fills: dict[str, float] = {}
    for s in specs:
        fills.update(lf.full_fit(s.name).fills)
    terms = sorted(fills)
    ext = frame.agg(*[F.min(F.coalesce(F.col(t), F.lit(fills[t]))).alias(f"lo_{t}") for t in terms],
                    *[F.max(F.coalesce(F.col(t), F.lit(fills[t]))).alias(f"hi_{t}") for t in terms]
                    ).first()
    constant = {t for t in terms if ext[f"lo_{t}"] == ext[f"hi_{t}"]}
    candidates: list[tuple[str, str, str, F.Column, F.Column]] = []
    varied: dict[str, tuple[F.Column, float, float]] = {}   # column, mean and spread of every feature that varies
    used: dict[str, list[str]] = {}
    for s in specs:
        fit = lf.full_fit(s.name)
        names = fit.features
        if not names:
            continue
        means, sxx = _design_covariance(lf, fit)
        sd = np.sqrt(np.clip(np.diag(sxx), 0.0, None))
        nonconst = [i for i, n in enumerate(names)
                    if not (i < len(fit.numeric) and n in constant) and sd[i] > 0]
        cols = _design_columns(fit)
        used[s.name] = [names[i] for i in nonconst]
        varied |= {names[i]: (cols[i].cast("double"), means[i], sd[i] / np.sqrt(fit.n_rows)) for i in nonconst}
        for i, n in enumerate(names):
            if i not in nonconst:
                out.append((s.name, "constant", n, None, None))
        for a_pos, a in enumerate(nonconst):
            for b in nonconst[a_pos + 1:]:
                r = sxx[a, b] / (sd[a] * sd[b])
                if abs(r) >= 1 - 1e-12:
                    candidates.append((s.name, names[a], names[b], cols[a], cols[b]))
    if varied:
        columns, shift, scale = zip(*varied.values())
        factor = triangular_factor(frame.select(F.array(*columns).alias("x")), np.array(shift), np.array(scale))
        place = {n: i for i, n in enumerate(varied)}
    # The factor's columns of a spec have the singular values of that spec's design.
    out += [(name, "rank", None, None, design_rank(factor[:, [place[n] for n in names]]) if names else 0) for name, names in used.items()]
    if candidates:
        checks = frame.agg(*[F.count_if(~a.eqNullSafe(b)).alias(f"d{i}")
                             for i, (_, _, _, a, b) in enumerate(candidates)]).first()
        for i, (spec, fa, fb, _, _) in enumerate(candidates):
            out.append((spec, "identical" if checks[f"d{i}"] == 0 else "collinear", fa, fb, None))
    return spark.createDataFrame(out, "spec_name string, kind string, feature_a string, "
                                      "feature_b string, rank int")


def _design_columns(fit: Fit) -> list[F.Column]:
    cols = [F.coalesce(F.col(t), F.lit(fit.fills[t])) for t in fit.numeric]
    for c in fit.categorical:
        cols += [(F.col(c) == F.lit(lv)).cast("double") for lv in fit.levels[c][1:]]
    return cols


def _design_covariance(lf, fit: Fit) -> tuple[np.ndarray, np.ndarray]:
    """Means and centred cross-product matrix of a fit's full-data design, from the moments."""
    from hedonic.operators.moments import training_moments
    layout = lf.layout
    gram = training_moments(lf.moments, FULL, lf.folds, FULL)
    t_index = {t: i for i, t in enumerate(layout.terms)}
    c_index = {c: i for i, c in enumerate(layout.categorical)}
    cols = []
    for term in fit.numeric:
        t = t_index[term]
        a = np.zeros(layout.width)
        a[layout.value(t)] = 1.0
        a[layout.flag(t)] = fit.fills[term] - layout.shifts[t]
        cols.append(a)
    for c in fit.categorical:
        pos = {lv: i for i, lv in enumerate(layout.levels[c_index[c]])}
        for lv in fit.levels[c][1:]:
            a = np.zeros(layout.width)
            a[layout.dummy_base(c_index[c]) + pos[lv]] = 1.0
            cols.append(a)
    e0 = np.zeros(layout.width)
    e0[0] = 1.0
    a = np.column_stack([e0, *cols])
    m = a.T @ gram @ a
    n = m[0, 0]
    xbar = m[0, 1:] / n
    shifts = [layout.shifts[t_index[t]] for t in fit.numeric]
    return xbar + np.array(shifts + [0.0] * (len(xbar) - len(shifts))), m[1:, 1:] - n * np.outer(xbar, xbar)
