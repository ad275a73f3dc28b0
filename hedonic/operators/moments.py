"""Per-fold moment matrices of a shared design space.

One pass over the model frame produces, for every fold (and for rows outside
the fold plan), the matrix ``WᵀW`` of an extended design ``W``:

    [1, shifted values (0 when missing), missing flags, one dummy per level
     of every categorical column, shifted label]

Any spec's design on any training set is a linear map of ``W``: a numeric
term filled with median ``m`` is ``shifted + (m - shift) * flag``, a dummy is
kept or left out, and a training set's moments are the sum of its folds'.
So one scan serves every spec, every fold and the full-data refit; the driver
only solves small p x p systems.

Each task builds ``W`` for its Arrow batches with NumPy and emits the packed
upper triangle of its per-fold sums; a second Arrow pass after a round-robin
exchange adds them up, so the reduction is a two-level tree. Shifting every column by its mean before summing
keeps the moments well conditioned (years and their squares are nearly
collinear in raw units).
"""

from __future__ import annotations

import sys
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hedonic.operators.design import FOLD, LABEL

# The per-task code of this module travels to the Python workers by value,
# so executors need only NumPy and PyArrow, not this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Fold id used in the moments for rows outside the fold plan.
UNPLANNED = -1


@dataclass(frozen=True)
class Layout:
    """Column positions of the extended design ``W``."""

    terms: tuple[str, ...]
    categorical: tuple[str, ...]
    levels: tuple[tuple[str, ...], ...]
    shifts: tuple[float, ...]
    label_shift: float

    @property
    def n_terms(self) -> int:
        return len(self.terms)

    def value(self, t: int) -> int:
        return 1 + t

    def flag(self, t: int) -> int:
        return 1 + self.n_terms + t

    def dummy_base(self, c: int) -> int:
        base = 1 + 2 * self.n_terms
        return base + sum(len(lv) for lv in self.levels[:c])

    @property
    def label(self) -> int:
        return 1 + 2 * self.n_terms + sum(len(lv) for lv in self.levels)

    @property
    def width(self) -> int:
        return self.label + 1


def _design_block(batch: pa.RecordBatch, layout: Layout) -> np.ndarray:
    """The transpose of ``W`` for the rows of a batch, so that columns of ``W`` are contiguous."""
    w = np.zeros((layout.width, batch.num_rows))
    w[0] = 1.0
    for t, name in enumerate(layout.terms):
        x = batch.column(name).to_numpy(zero_copy_only=False).astype(float)
        miss = np.isnan(x)
        w[layout.value(t)] = np.where(miss, 0.0, x - layout.shifts[t])
        w[layout.flag(t)] = miss
    for c, name in enumerate(layout.categorical):
        codes = pc.index_in(batch.column(name), pa.array(layout.levels[c], pa.string())).to_numpy(zero_copy_only=False)
        rows = np.nonzero(~np.isnan(codes.astype(float)))[0]
        w[layout.dummy_base(c) + codes[rows].astype(int), rows] = 1.0
    w[layout.label] = batch.column(LABEL).to_numpy(zero_copy_only=False).astype(float) - layout.label_shift
    return w


def _by_fold(batch: pa.RecordBatch, fold: str, w: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    """Each fold of a batch with its part of ``w``."""
    folds = batch.column(fold).to_numpy(zero_copy_only=False).astype(float)
    folds = np.where(np.isnan(folds), UNPLANNED, folds).astype(np.int64)
    for f in np.unique(folds):
        yield int(f), w[:, np.nonzero(folds == f)[0]]


def _packed(acc: dict[tuple[int, int], np.ndarray]) -> pa.RecordBatch:
    keys = sorted(acc)
    return pa.RecordBatch.from_arrays(
        [pa.array([k[0] for k in keys], pa.int32()), pa.array([k[1] for k in keys], pa.int32()),
         pa.array([acc[k].tobytes() for k in keys], type=pa.binary())], names=["draw", "fold", "gram"])


def _gram_partition(layout: Layout, draws: Sequence[str]):
    """Per task: the packed upper triangle of ``WᵀW`` for each fold it saw."""
    iu, ju = np.triu_indices(layout.width)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        acc: dict[tuple[int, int], np.ndarray] = {}
        for batch in batches:
            if batch.num_rows == 0:
                continue
            w = _design_block(batch, layout)
            for d, column in enumerate(draws):
                for f, part in _by_fold(batch, column, w):
                    acc[d, f] = acc.get((d, f), 0.0) + part @ part.T
        if acc:
            yield _packed({k: g[iu, ju] for k, g in acc.items()})
    return run


def _sum_packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Add up packed triangles per fold within one partition."""
    acc: dict[tuple[int, int], np.ndarray] = {}
    for batch in batches:
        for d, f, g in zip(*(column.to_pylist() for column in batch.columns)):
            acc[d, f] = acc.get((d, f), 0.0) + np.frombuffer(g, dtype=np.float64)
    if acc:
        yield _packed(acc)


# Partial sums that one task, or the driver, adds up for each fold at most.
REDUCE_WIDTH = 32


def fold_moments(frame: DataFrame, layout: Layout, draws: Sequence[str] = (FOLD,)) -> list[dict[int, np.ndarray]]:
    """``WᵀW`` per fold (``UNPLANNED`` for rows without one), summed across tasks.

    ``draws`` names columns of folds; each has its own moments, all from one scan.

    A tree reduction: every task emits one packed triangle per fold, and
    round-robin exchanges spread them over fewer and fewer tasks, which add up
    their share, until the driver can add the rest. An exchange carries one row
    per (task, fold), not one per matrix entry.
    """
    schema = "draw int, fold int, gram binary"
    per_task = frame.select(*draws, LABEL, *layout.terms, *layout.categorical).mapInArrow(_gram_partition(layout, draws), schema)
    tasks = frame.rdd.getNumPartitions()
    while tasks > REDUCE_WIDTH:
        tasks = -(-tasks // REDUCE_WIDTH)
        per_task = per_task.repartition(tasks).mapInArrow(_sum_packed, schema)
    iu, ju = np.triu_indices(layout.width)
    out: list[dict[int, np.ndarray]] = [{} for _ in draws]
    for r in per_task.collect():
        g = out[r["draw"]].setdefault(int(r["fold"]), np.zeros((layout.width, layout.width)))
        g[iu, ju] += np.frombuffer(r["gram"], dtype=np.float64)
    for per_fold in out:
        for g in per_fold.values():
            g[ju, iu] = g[iu, ju]
    return out


@dataclass(frozen=True)
class Candidate:
    """What scores the held-out rows of one fold: weights of the columns of ``W``
    for the prediction, and for the value that squared errors are taken from."""

    spec: str
    position: int
    n_train: int
    p: int
    constant: bool
    point: np.ndarray
    centre: np.ndarray


ERROR_KEYS = ["draw", "fold", "spec_name", "position", "n_train", "p", "constant"]
ERROR_SUMS = ["n", "absolute", "squared", "squared_point", "error", "y", "y2"]


def held_out_errors(frame: DataFrame, layout: Layout, candidates: Sequence[dict[int, list[Candidate]]],
                    draws: Sequence[str] = (FOLD,)) -> DataFrame:
    """Sums of the errors of every candidate on the rows of its fold.

    ``candidates`` has a list by fold for each column of ``draws``. One product of
    matrices predicts a fold's rows for all its candidates. ``y`` is the label less
    its shift; low and high are its extremes.
    """
    weights = [{f: (np.array([c.point for c in cs]), np.array([c.centre for c in cs])) for f, cs in by.items() if cs} for by in candidates]
    facts = [{f: [(c.spec, c.position, c.n_train, c.p, c.constant) for c in cs] for f, cs in by.items()} for by in candidates]
    types = [pa.int32(), pa.int32(), pa.string(), pa.int32(), pa.int64(), pa.int32(), pa.bool_(), pa.int64(), *[pa.float64()] * 8]
    names = [*ERROR_KEYS, *ERROR_SUMS, "low", "high"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[tuple[int, int], np.ndarray] = {}
        ends: dict[tuple[int, int], tuple[float, float]] = {}
        for batch in batches:
            if batch.num_rows == 0:
                continue
            w = _design_block(batch, layout)
            for d, column in enumerate(draws):
                for f, part in _by_fold(batch, column, w):
                    if f not in weights[d]:
                        continue
                    point, centre = weights[d][f]
                    y = part[layout.label]
                    # Weights give whole prices, so the label gets its shift back.
                    e = y + layout.label_shift - point @ part
                    q = y + layout.label_shift - centre @ part
                    every = np.ones(len(point))
                    own = np.stack([every * len(y), np.abs(e).sum(1), (q * q).sum(1), (e * e).sum(1), e.sum(1), every * y.sum(), every * (y @ y)])
                    sums[d, f] = sums.get((d, f), 0.0) + own
                    low, high = ends.get((d, f), (np.inf, -np.inf))
                    ends[d, f] = min(low, y.min()), max(high, y.max())
        rows = [(d, f, *fact, int(own[0]), *own[1:].tolist(), *ends[d, f])
                for (d, f), total in sums.items() for fact, own in zip(facts[d][f], total.T)]
        if rows:
            yield pa.RecordBatch.from_arrays([pa.array(v, t) for v, t in zip(zip(*rows), types)], names=names)

    schema = ("draw int, fold int, spec_name string, position int, n_train long, p int, constant boolean, n long, "
              + ", ".join(f"{c} double" for c in names[len(ERROR_KEYS) + 1:]))
    return (frame.select(*draws, LABEL, *layout.terms, *layout.categorical).mapInArrow(run, schema).groupBy(*ERROR_KEYS)
            .agg(*[F.sum(c).alias(c) for c in ERROR_SUMS], F.min("low").alias("low"), F.max("high").alias("high")))


def training_moments(moments: dict[int, np.ndarray], train: int, folds: Sequence[int],
                     full: int, growing: bool = False) -> np.ndarray:
    """Moments of a training set: all folds but ``train`` (with ``growing`` those
    before it), or everything for ``full``."""
    if train == full:
        keys = list(moments)
    elif growing:
        keys = sorted(f for f in moments if f != UNPLANNED and f < train)
    else:
        keys = [f for f in folds if f != train and f in moments]
    total = None
    for f in keys:
        total = moments[f].copy() if total is None else total + moments[f]
    if total is None:
        width = next(iter(moments.values())).shape[0] if moments else 0
        return np.zeros((width, width))
    return total
