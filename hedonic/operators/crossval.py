"""K-fold cross-validation of a ladder of least-squares specs, in three passes.

1. Statistics: sums per fold and one value-frequency aggregate give every
   training set's fill medians, means and level sets (``design_stats``).
2. Moments: one scan gives ``WᵀW`` per fold (``fold_moments``); every spec's
   training system is a sum and a linear map of those, solved on the driver.
3. Scoring: one scan predicts every row with every spec, using the fit
   trained without the row's fold, and sums the errors per fold.

The number of scans is fixed: it does not grow with folds × specs. Only
model-sized state (medians, levels, moment matrices, coefficients) reaches
the driver. Fold membership comes from a supplied plan or a seeded hash.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, replace

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hedonic.operators.design import (FOLD, FULL, LABEL, DesignStats, FrameProfile, design_stats, exact_medians, frame_profile,
                                      learned_stats)
from hedonic.operators.moments import Candidate, Layout, fold_moments, held_out_errors, training_moments
from hedonic.functions import sqltext as Q
from hedonic.operators.ols import (Fit, constant_fit, design_only_fit, fit_from_moments, fit_weights,
                                   level_position_sql, predict_by_fold_sql)
from hedonic.session import concurrently
from hedonic.specs import ModelSpec, union_terms


@dataclass
class LadderFits:
    """Fits of every spec on every training set, with what scoring needs."""

    specs: list[ModelSpec]
    stats: DesignStats
    layout: Layout
    fits: dict[str, dict[int, Fit]]
    frame: DataFrame
    key: str
    moments: dict = None
    growing: bool = False

    @property
    def folds(self) -> list[int]:
        return self.stats.folds

    def baseline(self, train: int) -> tuple[float | None, float | None]:
        """(median, mean) of the label on a training set."""
        ts = self.stats.train.get(train)
        if ts is None or LABEL not in ts.terms:
            return None, None
        t = ts.terms[LABEL]
        return t.median, t.mean

    def full_fit(self, spec: str) -> Fit:
        return self.fits[spec][FULL]


def _layout_of(terms, categorical, levels, means) -> Layout:
    shifts = tuple(float(means.get(t) or 0.0) for t in terms)
    return Layout(tuple(terms), tuple(categorical), tuple(tuple(levels[c]) for c in categorical),
                  shifts, float(means.get(LABEL) or 0.0))


def folds_of_moments(profile: FrameProfile, layout: Layout, moments: dict[int, np.ndarray]) -> tuple[FrameProfile, dict]:
    """The profile that a frame has with the folds of ``moments``, and the rows of every
    category, fold and level. The first row of a fold's moments holds its counts and sums."""
    sizes = {f: round(g[0, 0]) for f, g in moments.items()}
    sums = {LABEL: {f: (sizes[f], g[0, layout.label] + layout.label_shift * sizes[f]) for f, g in moments.items()}}
    missing = {}
    for t, term in enumerate(layout.terms):
        absent = {f: round(g[0, layout.flag(t)]) for f, g in moments.items()}
        missing[term] = sum(absent.values())
        sums[term] = {f: (sizes[f] - absent[f], g[0, layout.value(t)] + layout.shifts[t] * (sizes[f] - absent[f])) for f, g in moments.items()}
    counts = {c: {f: {lv: round(g[0, layout.dummy_base(i) + k]) for k, lv in enumerate(layout.levels[i]) if g[0, layout.dummy_base(i) + k] > 0}
                  for f, g in moments.items()} for i, c in enumerate(layout.categorical)}
    return replace(profile, fold_sizes=sizes, planned_missing=missing, sums=sums), counts


def fit_ladder(frame: DataFrame, specs: Sequence[ModelSpec], key: str,
               approx: bool = False, with_folds: bool = True,
               profile: FrameProfile | None = None, all_medians: bool = True,
               design_only: bool = False, growing: bool = False) -> LadderFits:
    """Learn statistics and moments once, then fit every spec on every training set.

    The ``profile`` of the frame (fold sizes, means, level sets) is taken first, so
    the moments pass does not wait for the statistics pass: both run at once.
    ``design_only`` learns fills and levels but no coefficients (no moments).
    With ``growing`` each fold's fit learns from the folds before it.
    """
    specs = list(specs)
    needs_moments = any(not s.is_constant for s in specs) and not design_only
    numeric, categorical, _ = union_terms(specs)

    if profile is None:
        profile = frame_profile(frame, numeric, categorical)

    def statistics() -> DesignStats:
        return design_stats(frame, specs, profile, approx=approx, all_medians=all_medians, growing=growing)

    layout = _layout_of(numeric, categorical, profile.levels, profile.means)
    if needs_moments:
        stats, moments = concurrently([statistics, lambda: fold_moments(frame, layout)[0]])
    else:
        stats, moments = statistics(), {}
    if growing:
        frame = frame.where(F.col(FOLD).isin(stats.folds))
    learned = LadderFits([], stats, layout, {}, frame, key, moments, growing)
    return fit_specs(learned, specs, with_folds, design_only)


def fit_specs(learned: LadderFits, specs: Sequence[ModelSpec], with_folds: bool = True,
              design_only: bool = False) -> LadderFits:
    """Fit ``specs`` on the statistics and moments already ``learned``, which must
    cover their terms. Needs no scan."""
    stats, moments = learned.stats, learned.moments
    fits: dict[str, dict[int, Fit]] = {}
    train_sets = ([*stats.folds] if with_folds else []) + [FULL]
    for s in specs:
        per: dict[int, Fit] = {}
        for g in train_sets:
            ts = stats.train.get(g)
            if ts is None:
                continue
            if s.is_constant:
                med = ts.terms[LABEL].median if LABEL in ts.terms else None
                per[g] = constant_fit(s.name, g, ts.n_rows, med)
            elif design_only:
                per[g] = design_only_fit(s, g, ts)
            else:
                gram = training_moments(moments, g, stats.folds, FULL, learned.growing)
                per[g] = fit_from_moments(s, g, gram, learned.layout, ts)
            if g == FULL:
                per[g].known_levels = {c: ts.level_list(c) for c in stats.categorical}
        fits[s.name] = per
    return replace(learned, specs=list(specs), fits=fits)


def _fold_pos_sql(folds: Sequence[int]) -> str:
    return f"CAST(array_position({Q.int_array(folds)}, {Q.ident(FOLD)}) AS INT)"


def _fold_pos(folds: Sequence[int]) -> Column:
    return F.expr(_fold_pos_sql(folds))


def _by_fold(values: Sequence[float | None], pos: Column) -> Column:
    return F.element_at(F.expr(Q.double_array(values)), pos)


def spec_predictions(lf: LadderFits, extra: Sequence[str] = ()
                     ) -> tuple[DataFrame, list[tuple[ModelSpec, str, str]]]:
    """Planned rows with one out-of-fold prediction column per spec.

    Returns the frame and, per spec, the names of its point-prediction column
    and of the column its squared error is measured against (the training mean
    for the constant benchmark, the prediction itself otherwise). All
    prediction columns are parsed from SQL text in one call.
    """
    folds = lf.folds
    # Positions of the row's fold and levels are computed once per row here;
    # every coefficient lookup below reads them.
    cats = list(lf.stats.categorical)
    rows = lf.frame.where(F.col(FOLD).isNotNull()).selectExpr(
        "*", f"{_fold_pos_sql(folds)} AS _fp",
        *[f"{level_position_sql(c, lf.stats.all_levels[c])} AS _lp{i}" for i, c in enumerate(cats)])
    pos_sql = "_fp"
    level_pos = {c: f"_lp{i}" for i, c in enumerate(cats)}
    exprs = [Q.ident(lf.key), Q.ident(FOLD), Q.ident(LABEL)]
    names = []
    for i, s in enumerate(lf.specs):
        p, q = f"_p{i}", f"_q{i}"
        if s.is_constant:
            meds = Q.double_array([lf.baseline(g)[0] for g in folds])
            means = Q.double_array([lf.baseline(g)[1] for g in folds])
            exprs += [f"element_at({meds}, {pos_sql}) AS {p}",
                      f"element_at({means}, {pos_sql}) AS {q}"]
            names.append((s, p, q))
        else:
            fits = {g: lf.fits[s.name][g] for g in folds}
            exprs.append(f"({predict_by_fold_sql(fits, folds, pos_sql, level_pos, lf.stats.all_levels)})"
                         f" AS {p}")
            names.append((s, p, p))
    exprs += [Q.ident(c) for c in extra]
    return rows.selectExpr(*exprs), names


def _candidates(lf: LadderFits) -> dict[int, list[Candidate]]:
    """Every spec's fit for each fold, as weights of the columns that the moments have."""
    def constant(value: float | None) -> np.ndarray:
        weights = np.zeros(lf.layout.width)
        weights[0] = np.nan if value is None else value
        return weights

    out = {}
    for g in lf.folds:
        n_train = lf.stats.train[g].n_rows if g in lf.stats.train else 0
        out[g] = []
        for s in lf.specs:
            if s.is_constant:
                point, centre, p = *[constant(v) for v in lf.baseline(g)], 0
            else:
                point = centre = fit_weights(lf.fits[s.name][g], lf.layout)
                p = lf.fits[s.name][g].p
            out[g].append(Candidate(s.name, s.position, n_train, p, s.is_constant, point, centre))
    return out


def fold_metrics(lf: LadderFits) -> DataFrame:
    """Per (spec, fold): sizes, MAE, RMSE, R², adjusted R² and bias of held-out rows.

    One scan computes every spec's sums side by side; the result has at most
    specs × folds rows.
    """
    return error_metrics(held_out_errors(lf.frame, lf.layout, [_candidates(lf)]))


def error_metrics(sums: DataFrame) -> DataFrame:
    """The metrics of summed held-out errors."""
    n, constant = F.col("n"), F.col("constant")

    def mean(c: str) -> Column:
        # A benchmark without training rows has no value and no error.
        return F.when(~(constant & F.isnan(c)), F.col(c) / n)

    var_y = F.when(F.col("low") < F.col("high"), F.col("y2") / n - F.pow(F.col("y") / n, 2)).otherwise(0.0)
    r2 = F.when(~constant, F.when(var_y > 0, 1 - mean("squared_point") / var_y).otherwise(0.0))
    dof = n - F.col("p") - 1
    adjusted = F.when(constant, 0.0).when(dof > 0, 1 - (1 - r2) * (n - 1) / dof)
    return sums.select(
        "draw", "spec_name", "position", "fold", "n_train", n.alias("n_valid"), "p", mean("absolute").alias("mae"),
        F.sqrt(mean("squared")).alias("rmse"), r2.alias("r2"), adjusted.alias("adjusted_r2"), mean("error").alias("bias"))


def repeated_metrics(frame: DataFrame, specs: Sequence[ModelSpec], key: str, draws: dict[int, Column],
                     profile: FrameProfile) -> DataFrame:
    """``fold_metrics`` for several draws of folds, told apart by the column draw.

    ``draws`` has a column of folds for each, and ``profile`` is that of the frame
    without folds. All draws share one scan for moments, which also tell sizes, sums
    and levels of every fold, and one for scoring; each has a small one for its medians.
    """
    numeric, categorical, _ = union_terms(specs)
    layout = _layout_of(numeric, categorical, profile.levels, profile.means)
    names = [f"_draw{d}" for d in draws]
    frame = frame.select("*", *[fold.cast("int").alias(name) for name, fold in zip(names, draws.values())])
    moments = fold_moments(frame, layout, names)
    rows = sum(profile.fold_sizes.values())
    middle = {t: profile.middle[t] for t in [*numeric, LABEL]
              if t in profile.middle and (t == LABEL or sum(n for n, _ in profile.sums[t].values()) < rows)}

    def fitted(name: str, grams: dict) -> LadderFits:
        own, counts = folds_of_moments(profile, layout, grams)
        sets = sorted(grams)
        medians, _ = exact_medians(frame.withColumn(FOLD, F.col(name)), numeric, [], middle, sets, list(middle))
        stats = learned_stats(specs, own, medians, counts, sets)
        return fit_specs(LadderFits([], stats, layout, {}, frame, key, grams), specs)

    fits = concurrently([lambda n=n, g=g: fitted(n, g) for n, g in zip(names, moments)])
    sums = held_out_errors(frame, layout, [_candidates(lf) for lf in fits], names)
    numbers = F.array(*[F.lit(d) for d in draws])
    return error_metrics(sums).withColumn("draw", F.get(numbers, F.col("draw")))


def leaderboard(metrics: DataFrame) -> DataFrame:
    """Unweighted means over folds; adjusted R² is NULL if any fold's is."""
    return metrics.groupBy("position", "spec_name").agg(
        F.count(F.lit(1)).cast("int").alias("n_folds"),
        F.avg("mae").alias("cv_mae"),
        F.avg("rmse").alias("cv_rmse"),
        F.when(F.count("adjusted_r2") == F.count(F.lit(1)), F.avg("adjusted_r2")).alias("cv_adj_r2"))


def predictions_long(lf: LadderFits, extra: Sequence[str] = ()) -> DataFrame:
    """One row per (planned labelled row, spec) with its out-of-fold prediction."""
    scored, names = spec_predictions(lf, extra)
    items = F.array(*[F.struct(F.lit(s.name).alias("spec_name"), F.col(p).alias("prediction"))
                      for s, p, _ in names])
    return (scored.select(lf.key, FOLD, LABEL, *extra, F.explode(items).alias("s"))
            .select(F.col(lf.key), F.col(FOLD).alias("fold"), *extra, "s.spec_name",
                    F.col(LABEL).alias("sale_price"), "s.prediction",
                    (F.col(LABEL) - F.col("s.prediction")).alias("error")))


def fold_coefficients(lf: LadderFits) -> list[tuple]:
    """(spec, fold, index, feature, coefficient, fill) for every per-fold fit."""
    out = []
    for s in lf.specs:
        if s.is_constant:
            continue
        for g in lf.folds:
            f = lf.fits[s.name].get(g)
            if f is None:
                continue
            out.append((s.name, g, -1, "(intercept)", f.intercept, None))
            for i, (name, b) in enumerate(zip(f.features, f.coef)):
                fill = f.fills.get(name) if i < len(f.numeric) else None
                out.append((s.name, g, i, name, b, fill))
    return out


def baseline_by_fold(lf: LadderFits) -> DataFrame:
    """The constant benchmark per fold: training median for MAE, mean for RMSE."""
    folds = lf.folds
    pos = _fold_pos(folds)
    meds = [lf.baseline(g)[0] for g in folds]
    means = [lf.baseline(g)[1] for g in folds]
    n_train = [lf.stats.train[g].n_rows if g in lf.stats.train else 0 for g in folds]
    rows = lf.frame.where(F.col(FOLD).isNotNull()).select(
        F.col(FOLD), F.col(LABEL), _by_fold(meds, pos).alias("m"), _by_fold(means, pos).alias("mu"),
        F.element_at(F.expr(Q.int_array(n_train)), pos).alias("n_train"))
    return rows.groupBy(FOLD).agg(
        F.first("n_train").cast("long").alias("n_train"),
        F.count(F.lit(1)).cast("long").alias("n_valid"),
        F.first("m").alias("train_median"),
        F.first("mu").alias("train_mean"),
        F.avg(F.abs(F.col(LABEL) - F.col("m"))).alias("mae"),
        F.sqrt(F.avg(F.pow(F.col(LABEL) - F.col("mu"), 2))).alias("rmse"),
        F.lit(0.0).alias("adjusted_r2")).select(
        F.col(FOLD).cast("int").alias("fold"), "n_train", "n_valid", "train_median",
        "train_mean", "mae", "rmse", "adjusted_r2")
