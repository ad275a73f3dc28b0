"""Least-squares fits solved from moment matrices, and their scoring columns.

A fit is learned on one training set: numeric terms with at least one
training value are filled with that set's median; each categorical column
contributes one dummy per training level except the first in code-point
order. The normal equations are centred and scaled before solving and the
coefficients are converted back to raw units. A rank-deficient design gets
the minimum-norm solution in raw units, like a least-squares solver applied
to the centred design.

Scoring is a pure column expression: coefficients, fills and level lists are
literals, so predicting needs no shuffle and no Python worker.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hedonic.functions import sqltext as Q
from hedonic.operators.design import TrainingStats
from hedonic.operators.moments import Layout
from hedonic.specs import ModelSpec

INTERCEPT = "(intercept)"
# Eigenvalues of the scaled normal matrix below this fraction of the largest
# are treated as zero (collinear directions).
RANK_TOL = 1e-11


@dataclass
class Fit:
    """A fitted linear model: coefficients in raw units plus its preprocessing."""

    spec: str
    train: int
    n_rows: int
    intercept: float
    numeric: list[str] = field(default_factory=list)       # kept numeric terms, design order
    fills: dict[str, float] = field(default_factory=dict)  # median per kept numeric term
    categorical: list[str] = field(default_factory=list)
    levels: dict[str, list[str]] = field(default_factory=dict)   # training levels, sorted
    coef: list[float] = field(default_factory=list)        # numeric terms, then dummies
    rank: int = 0
    sse: float = 0.0
    sst: float = 0.0
    # Training levels of every categorical input of the ladder (not only this
    # spec's), against which scored requests are checked for unseen values.
    known_levels: dict[str, list[str]] = field(default_factory=dict)

    @property
    def features(self) -> list[str]:
        out = list(self.numeric)
        for c in self.categorical:
            out += [f"{c}_{lv}" for lv in self.levels[c][1:]]
        return out

    @property
    def sources(self) -> list[str]:
        out = list(self.numeric)
        for c in self.categorical:
            out += [c] * max(len(self.levels[c]) - 1, 0)
        return out

    @property
    def p(self) -> int:
        return len(self.coef)

    def coefficient(self, feature: str) -> float:
        return dict(zip(self.features, self.coef)).get(feature, 0.0)

    def level_coefficients(self, column: str) -> dict[str, float]:
        """Coefficient per training level of ``column``; the dropped level gets 0."""
        lv = self.levels[column]
        out = {lv[0]: 0.0} if lv else {}
        for name, b in zip(self.features, self.coef):
            if name.startswith(column + "_"):
                out[name[len(column) + 1:]] = b
        return out


def constant_fit(spec: str, train: int, n_rows: int, value: float) -> Fit:
    return Fit(spec=spec, train=train, n_rows=n_rows, intercept=value, rank=0)


def design_only_fit(spec: ModelSpec, train: int, stats: TrainingStats) -> Fit:
    """The preprocessing a fit of ``spec`` on this training set would learn
    (kept terms, fills, levels), without coefficients."""
    numeric, fills = [], {}
    for term in spec.numeric:
        ts = stats.terms.get(term)
        if ts is None or ts.n_present == 0:
            continue
        numeric.append(term)
        fills[term] = float(ts.median if ts.median is not None else ts.mean)
    levels = {c: stats.level_list(c) for c in spec.categorical}
    return Fit(spec=spec.name, train=train, n_rows=stats.n_rows, intercept=0.0, numeric=numeric,
               fills=fills, categorical=list(spec.categorical), levels=levels)


def solve_min_norm(sxx: np.ndarray, sxy: np.ndarray) -> tuple[np.ndarray, int]:
    """Minimum-norm solution of ``sxx @ b = sxy`` (a centred normal system)."""
    p = sxx.shape[0]
    if p == 0:
        return np.zeros(0), 0
    d = np.sqrt(np.clip(np.diag(sxx), 0.0, None))
    d[d == 0] = 1.0
    z = sxx / np.outer(d, d)
    w, v = np.linalg.eigh((z + z.T) / 2)
    keep = w > RANK_TOL * max(w.max(), 0.0) if w.max() > 0 else np.zeros(p, bool)
    vk = v[:, keep]
    bs = vk @ ((vk.T @ (sxy / d)) / w[keep])
    b = bs / d
    if not keep.all():
        null = v[:, ~keep] / d[:, None]
        q, _ = np.linalg.qr(null)
        b = b - q @ (q.T @ b)
    return b, int(keep.sum())


def fit_from_moments(spec: ModelSpec, train: int, gram: np.ndarray, layout: Layout,
                     stats: TrainingStats) -> Fit:
    """Fit ``spec`` on the training set whose moments are ``gram``."""
    t_index = {t: i for i, t in enumerate(layout.terms)}
    c_index = {c: i for i, c in enumerate(layout.categorical)}
    cols: list[np.ndarray] = []
    numeric, fills = [], {}
    for term in spec.numeric:
        ts = stats.terms.get(term)
        if ts is None or ts.n_present == 0:
            continue
        # A median left uncomputed belongs to a term with no missing value
        # among the rows this fit touches; its fill is never applied.
        fill = ts.median if ts.median is not None else layout.shifts[t_index[term]]
        t = t_index[term]
        a = np.zeros(layout.width)
        a[layout.value(t)] = 1.0
        a[layout.flag(t)] = fill - layout.shifts[t]
        cols.append(a)
        numeric.append(term)
        fills[term] = float(fill)
    levels = {}
    for c in spec.categorical:
        present = stats.level_list(c)
        levels[c] = present
        pos = {lv: i for i, lv in enumerate(layout.levels[c_index[c]])}
        for lv in present[1:]:
            a = np.zeros(layout.width)
            a[layout.dummy_base(c_index[c]) + pos[lv]] = 1.0
            cols.append(a)
    e0 = np.zeros(layout.width)
    e0[0] = 1.0
    ey = np.zeros(layout.width)
    ey[layout.label] = 1.0
    a = np.column_stack([e0, *cols]) if cols else e0[:, None]
    m = a.T @ gram @ a
    v = a.T @ gram @ ey
    yy = float(ey @ gram @ ey)
    n = m[0, 0]
    xbar = m[0, 1:] / n
    ybar = v[0] / n
    sxx = m[1:, 1:] - n * np.outer(xbar, xbar)
    sxy = v[1:] - n * xbar * ybar
    syy = yy - n * ybar * ybar
    beta, rank = solve_min_norm(sxx, sxy)
    sse = float(syy - 2 * beta @ sxy + beta @ sxx @ beta)
    shift_terms = sum(beta[i] * layout.shifts[t_index[t]] for i, t in enumerate(numeric))
    intercept = layout.label_shift + ybar - float(xbar @ beta) - shift_terms
    return Fit(spec=spec.name, train=train, n_rows=int(round(n)), intercept=float(intercept),
               numeric=numeric, fills=fills, categorical=list(spec.categorical), levels=levels,
               coef=[float(b) for b in beta], rank=rank, sse=max(sse, 0.0), sst=max(syy, 0.0))


def fit_weights(fit: Fit, layout: Layout) -> np.ndarray:
    """The fit as weights of the columns of the extended design."""
    t_index = {t: i for i, t in enumerate(layout.terms)}
    weights = np.zeros(layout.width)
    weights[0] = fit.intercept
    for term, b in zip(fit.numeric, fit.coef):
        t = t_index[term]
        weights[0] += b * layout.shifts[t]
        weights[layout.value(t)] = b
        weights[layout.flag(t)] = b * (fit.fills[term] - layout.shifts[t])
    for c in fit.categorical:
        i = layout.categorical.index(c)
        known = fit.level_coefficients(c)
        base = layout.dummy_base(i)
        weights[base:base + len(layout.levels[i])] = [known.get(lv, 0.0) for lv in layout.levels[i]]
    return weights


# ---------------------------------------------------------------------------
# Scoring columns (built as SQL text: one JVM call however many coefficients)


def level_position_sql(column: str, levels: Sequence[str]) -> str:
    """1-based position of the row's level in ``levels``; 0 when not listed."""
    if not levels:
        return "0"
    return f"CAST(array_position({Q.string_array(levels)}, {Q.ident(column)}) AS INT)"


def level_position(column: str, levels: Sequence[str]) -> Column:
    return F.expr(level_position_sql(column, levels))


def predict_sql(fit: Fit) -> str:
    """SQL of one fit's prediction for rows carrying its raw terms (categoricals
    with 'Missing' for NULL). Unlisted levels score as the dropped level."""
    parts = [Q.dbl(fit.intercept)]
    k = 0
    for term in fit.numeric:
        parts.append(f"{Q.dbl(fit.coef[k])} * coalesce({Q.ident(term)}, {Q.dbl(fit.fills[term])})")
        k += 1
    for c in fit.categorical:
        lv = fit.levels[c]
        n = max(len(lv) - 1, 0)
        if n:
            table = [0.0, 0.0] + fit.coef[k:k + n]
            parts.append(f"element_at({Q.double_array(table)}, "
                         f"{level_position_sql(c, lv)} + 1)")
        k += n
    return " + ".join(parts)


def predict_column(fit: Fit) -> Column:
    return F.expr(predict_sql(fit))



def predict_by_fold_sql(fits: dict[int, Fit], folds: Sequence[int], fold_pos: str,
                        level_pos: dict[str, str], all_levels: dict[str, list[str]]) -> str:
    """Prediction of the fit trained without each row's fold.

    ``fold_pos`` is SQL for the 1-based position of the row's fold in
    ``folds`` and ``level_pos`` SQL for the 1-based position of its level in
    ``all_levels`` (0 when unseen). Coefficients sit in literal arrays indexed
    by those positions, so the expression does not grow with the data.
    """
    def by_fold(values: list[float]) -> str:
        return f"element_at({Q.double_array(values)}, {fold_pos})"

    ordered = [fits[g] for g in folds]
    parts = [by_fold([f.intercept for f in ordered])]
    terms: list[str] = []
    for f in ordered:
        for t in f.numeric:
            if t not in terms:
                terms.append(t)
    for t in terms:
        coefs = [f.coef[f.numeric.index(t)] if t in f.numeric else 0.0 for f in ordered]
        fills = [f.fills.get(t, 0.0) for f in ordered]
        parts.append(f"{by_fold(coefs)} * coalesce({Q.ident(t)}, {by_fold(fills)})")
    cats = ordered[0].categorical if ordered else []
    for c in cats:
        universe = all_levels[c]
        tables = []
        for f in ordered:
            lc = f.level_coefficients(c)
            tables.append(Q.double_array([0.0] + [lc.get(lv, 0.0) for lv in universe]))
        parts.append(f"element_at(element_at(array({', '.join(tables)}), {fold_pos}), "
                     f"{level_pos[c]} + 1)")
    return " + ".join(parts)


# Singular values below this share of the largest count as zero in a rank.
SINGULAR_TOL = 1e-9
# Triangular factors that one task merges into one.
FACTORS_PER_TASK = 64


def triangular_factor(design: DataFrame, shift: np.ndarray, scale: np.ndarray) -> np.ndarray:
    """The triangular factor R of a tall table of arrays, centred and scaled.

    Each task factorises its own rows, and factors are stacked and factorised
    again, in as many levels as their number needs. R has the singular values of
    the whole design to full precision, where those of the matrix of products
    are lost below about 1e-8.
    """

    def factorise(blocks: Iterator[np.ndarray]) -> Iterator[pa.RecordBatch]:
        own = None
        for block in blocks:
            own = np.linalg.qr(block if own is None else np.vstack([own, block]), mode="r")
        if own is not None:
            yield pa.record_batch([pa.array([own.tobytes()], pa.binary())], names=["factor"])

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return factorise((b.column(0).flatten().to_numpy().reshape(b.num_rows, -1) - shift) / scale
                         for b in batches if b.num_rows)

    def factors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return factorise(np.frombuffer(x.as_buffer()).reshape(-1, len(shift)) for b in batches for x in b.column(0))

    tasks = design.rdd.getNumPartitions()
    found = design.mapInArrow(rows, "factor binary")
    while tasks > FACTORS_PER_TASK:
        tasks = -(-tasks // FACTORS_PER_TASK)
        found = found.repartition(tasks).mapInArrow(factors, "factor binary")
    stacked = [np.frombuffer(r.factor).reshape(-1, len(shift)) for r in found.collect()]
    return np.linalg.qr(np.vstack(stacked), mode="r") if stacked else np.zeros((0, len(shift)))


def weighted_products(design: DataFrame, shift: np.ndarray, scale: np.ndarray) -> np.ndarray:
    """The sum over rows (x, weight) of weight times the products of all pairs of
    columns of x, centred and scaled, after a column of ones.

    Tasks sum their rows, and their sums are added in as many levels as needed.
    """
    width = len(shift) + 1

    def total(parts: Iterator[np.ndarray]) -> Iterator[pa.RecordBatch]:
        own = sum(parts, start=np.zeros((width, width)))
        yield pa.record_batch([pa.array([own.tobytes()], pa.binary())], names=["products"])

    def products(batch: pa.RecordBatch) -> np.ndarray:
        x = (batch.column(0).flatten().to_numpy().reshape(batch.num_rows, -1) - shift) / scale
        x = np.column_stack([np.ones(len(x)), x])
        return x.T @ (x * batch.column(1).to_numpy()[:, None])

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return total(products(b) for b in batches if b.num_rows)

    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return total(np.frombuffer(x.as_buffer()).reshape(width, width) for b in batches for x in b.column(0))

    tasks = design.rdd.getNumPartitions()
    found = design.select("x", "weight").mapInArrow(rows, "products binary")
    while tasks > FACTORS_PER_TASK:
        tasks = -(-tasks // FACTORS_PER_TASK)
        found = found.repartition(tasks).mapInArrow(sums, "products binary")
    return sum((np.frombuffer(r.products).reshape(width, width) for r in found.collect()), start=np.zeros((width, width)))


def design_rank(factor: np.ndarray) -> int:
    """The numerical rank of a design from its triangular factor."""
    values = np.linalg.svd(factor, compute_uv=False) if factor.size else np.zeros(0)
    return int((values > SINGULAR_TOL * values.max()).sum()) if len(values) and values.max() > 0 else 0
