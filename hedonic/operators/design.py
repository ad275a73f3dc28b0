"""Model frames and the statistics a least-squares design is learned from.

A *model frame* holds, per labelled row: the key, the fold (NULL for rows
outside the fold plan), the label, every numeric term as double (raw columns
and derived terms, NULL when missing) and every categorical column with NULL
turned into the level 'Missing'.

A *training set* is identified by an integer: fold ``g`` means "all planned
rows outside fold g" and ``FULL`` means "all labelled rows". Fill medians,
means and level sets are learned per training set from sums per fold and one
value-frequency aggregate: rows are counted per (fold, term, value) with
map-side partial aggregation. Only values near the middle are told apart there,
as no others can be a median, so little of a continuous term is shuffled.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, field
from math import isfinite

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hedonic.functions.terms import as_double, derived_term, level_or_missing
from hedonic.specs import DerivedTerm, ModelSpec, union_terms

FULL = -1
FOLD = "fold"
LABEL = "label"

# Largest number of distinct levels a categorical column may bring into a
# design. Moments grow with the square of the design width; beyond this the
# column needs hashing or grouping before it is one-hot encoded.
MAX_LEVELS = 2000

# Share of a fold's values on each side of its median that are told apart when
# medians are searched, and the size of the sketches that find this stretch. Their
# error in rank is about a third of the share.
MIDDLE = 0.03
MIDDLE_SKETCH = 400


def model_frame(sales: DataFrame, specs: Sequence[ModelSpec], key: str, label: str,
                raw_numeric: Sequence[str] | None = None,
                plan: DataFrame | Column | None = None, fold_col: str = FOLD,
                carry: Sequence[str] = ()) -> DataFrame:
    """Labelled rows with fold, label and all terms of ``specs``.

    ``plan`` is a table (key, fold) that attaches folds by a join on the key, or a
    column that computes the fold of a row; without it every row has a NULL fold
    and only the full-data training set exists. ``carry``
    names raw columns copied unchanged as ``raw_<name>``.
    """
    numeric, categorical, derived = union_terms(list(specs))
    raw = list(raw_numeric) if raw_numeric is not None else []
    for s in specs:
        for c in s.raw_numeric():
            if c not in raw and c not in derived:
                raw.append(c)
    rows = sales.where(F.col(label).isNotNull())
    if isinstance(plan, Column):
        rows = rows.withColumn(FOLD, plan.cast("int"))
    elif plan is not None:
        # Left join: rows without a plan entry keep a NULL fold and only
        # belong to the full-data training set.
        rows = rows.join(plan.select(key, F.col(fold_col).cast("int").alias(FOLD)), key, "left")
    else:
        rows = rows.withColumn(FOLD, F.lit(None).cast("int"))
    cols = ([F.col(key), F.col(FOLD), F.col(label).cast("double").alias(LABEL)]
            + [as_double(c).alias(c) for c in raw]
            + [derived_term(t).alias(t.name) for t in derived.values()]
            + [level_or_missing(c).alias(c) for c in categorical]
            + [F.col(c).alias(f"raw_{c}") for c in carry])
    return rows.select(*cols)


@dataclass
class TermStats:
    n_present: int
    n_missing: int
    mean: float | None
    median: float | None


@dataclass
class TrainingStats:
    """What one training set teaches: per-term fills and per-column levels."""

    n_rows: int
    terms: dict[str, TermStats] = field(default_factory=dict)
    levels: dict[str, dict[str, int]] = field(default_factory=dict)

    def level_list(self, column: str) -> list[str]:
        """Training levels of a column, sorted by code point."""
        return sorted(self.levels.get(column, {}))


@dataclass
class DesignStats:
    """Statistics of every training set plus the validation fold sizes."""

    terms: list[str]
    categorical: list[str]
    derived: dict[str, DerivedTerm]
    folds: list[int]
    train: dict[int, TrainingStats]
    valid_rows: dict[int, int]
    all_levels: dict[str, list[str]]


def _value_counts(frame: DataFrame, terms: Sequence[str], categorical: Sequence[str],
                  middle: dict[str, tuple[float, float]]) -> DataFrame:
    """(fold, idx, x, level, cnt): counts of each numeric value and each level.

    Numeric terms use idx 0..T-1 (the label is idx T) with x set; categoricals
    use idx T+1.. with level set. Only terms with a stretch in ``middle`` are
    counted; values below and above it become minus and plus infinity.
    """
    def near(t: str) -> Column:
        low, high = middle[t]
        return (F.when(F.col(t) < F.lit(low), F.lit(float("-inf")))
                .when(F.col(t) > F.lit(high), F.lit(float("inf"))).otherwise(F.col(t)))

    items = [F.struct(F.lit(i).alias("idx"), near(t).alias("x"),
                      F.lit(None).cast("string").alias("level"))
             for i, t in enumerate([*terms, LABEL]) if t in middle]
    base = len(terms) + 1
    items += [F.struct(F.lit(base + j).alias("idx"), F.lit(None).cast("double").alias("x"),
                       F.col(c).alias("level"))
              for j, c in enumerate(categorical)]
    return (frame.select(FOLD, F.explode(F.array(*items)).alias("s"))
            .select(FOLD, "s.idx", "s.x", "s.level")
            .groupBy(FOLD, "idx", "x", "level").agg(F.count(F.lit(1)).alias("cnt")))


def training_sets_of(folds: Sequence[int], include_folds: bool = True):
    """Column: the training sets a row of fold ``fold`` belongs to."""
    full = F.array(F.lit(FULL))
    if not include_folds or not folds:
        return full
    others = F.filter(F.array(*[F.lit(int(g)) for g in folds]), lambda g: g != F.col(FOLD))
    return F.when(F.col(FOLD).isNull(), full).otherwise(F.concat(others, full))


@dataclass
class FrameProfile:
    """What one pass over a model frame tells before any fit."""

    fold_sizes: dict            # {fold or None: rows}
    planned_missing: dict       # {term: missing values among rows with a fold}
    means: dict                 # {term or LABEL: mean over all rows}
    levels: dict                # {categorical: sorted levels over all rows}
    sums: dict                  # {term or LABEL: {fold or None: (values, their sum)}}
    middle: dict                # {term or LABEL: stretch that holds the median of any set of folds}


def frame_profile(frame: DataFrame, terms: Sequence[str],
                  categorical: Sequence[str] = ()) -> FrameProfile:
    """Rows and missing values per fold, term means and level sets, in one action.

    Run on a freshly cached frame, this is also the action that fills the
    cache. Level sets are gathered per fold (bounded by the columns'
    cardinality, checked against ``MAX_LEVELS``).

    The median of several folds together lies between the smallest and the largest
    of their own, so sketches of single folds tell where to look for it.
    """
    valued = [*terms, LABEL]

    def around(t: str) -> Column:
        sketch = F.kll_sketch_agg_double(F.col(t), MIDDLE_SKETCH)
        return F.when(F.count(F.col(t)) > 0, F.array(*[
            F.kll_sketch_get_quantile_double(sketch, F.lit(q)) for q in (0.5 - MIDDLE, 0.5 + MIDDLE)]))

    rows = frame.groupBy(FOLD).agg(
        F.count(F.lit(1)).alias("_n"),
        *[F.count_if(F.col(t).isNull()).alias(f"_m{i}") for i, t in enumerate(terms)],
        *[F.sum(F.col(t)).alias(f"_s{i}") for i, t in enumerate(valued)],
        *[F.count(F.col(t)).alias(f"_c{i}") for i, t in enumerate(valued)],
        *[around(t).alias(f"_q{i}") for i, t in enumerate(valued)],
        *[F.collect_set(F.col(c)).alias(f"_l{j}") for j, c in enumerate(categorical)]).collect()
    sizes = {r[FOLD]: int(r["_n"]) for r in rows}
    missing = {t: sum(int(r[f"_m{i}"]) for r in rows if r[FOLD] is not None)
               for i, t in enumerate(terms)}
    means, sums, middle = {}, {}, {}
    for i, t in enumerate(valued):
        sums[t] = {r[FOLD]: (int(r[f"_c{i}"]), float(r[f"_s{i}"] or 0.0)) for r in rows}
        found = [r[f"_q{i}"] for r in rows if r[f"_q{i}"]]
        if found:
            middle[t] = min(q[0] for q in found), max(q[1] for q in found)
        n = sum(int(r[f"_c{i}"]) for r in rows)
        means[t] = sum(float(r[f"_s{i}"] or 0.0) for r in rows) / n if n else None
    levels = {}
    for j, c in enumerate(categorical):
        lv = sorted({v for r in rows for v in (r[f"_l{j}"] or [])})
        if len(lv) > MAX_LEVELS:
            raise ValueError(f"categorical column {c!r} has {len(lv)} levels; "
                             f"at most {MAX_LEVELS} can be one-hot encoded")
        levels[c] = lv
    return FrameProfile(sizes, missing, means, levels, sums, middle)


def design_stats(frame: DataFrame, specs: Sequence[ModelSpec], profile: FrameProfile,
                 approx: bool = False, sketch_k: int = 8192,
                 all_medians: bool = True, growing: bool = False) -> DesignStats:
    """Learn fills and levels for every training set in one small action.

    Counts and means add up from the ``profile`` of the frame. Rows are counted per
    (fold, term, value near the middle). Medians are then aggregates over that
    table with the counts of the held-out fold masked to zero: exact medians are
    ``percentile(value, 0.5, masked count)``, so no row and no count is copied
    per training set. With ``approx`` each fold's values go into a KLL sketch
    instead, and a training set's median comes from merging the sketches of its folds.

    A fold's fill median only changes out-of-fold predictions when the term
    has missing values among the planned rows; with ``all_medians`` off, per-fold
    medians of complete terms are left out (their fill is never applied) while
    full-data medians, which score new requests, are always computed.

    With ``growing``, folds are in order and each learns from those before it;
    the first only teaches.
    """
    numeric, categorical, _ = union_terms(list(specs))
    sets = training_sets(profile, growing)
    if approx:
        medians = {(int(r["set"]), [*numeric, LABEL][int(r["idx"])]): r["median"]
                   for r in _sketched_terms(frame, numeric, [t for t in sets if t != FULL], sketch_k)}
        levels = _level_counts(_value_counts(frame, numeric, categorical, {}), len(numeric)).collect() if categorical else []
    else:
        medians, levels = exact_medians(frame, numeric, categorical, profile.middle, sets,
                                        [*numeric, LABEL] if all_medians else incomplete_terms(profile), growing)
    counts = {c: {} for c in categorical}
    for r in levels:
        counts[categorical[int(r["idx"]) - len(numeric) - 1]].setdefault(r["set"], {})[r["level"]] = int(r["n_present"])
    return learned_stats(specs, profile, medians, counts, sets, growing)


def training_sets(profile: FrameProfile, growing: bool = False) -> list[int]:
    """The folds to hold out, in order, and the full data; none without rows."""
    folds = sorted(int(f) for f in profile.fold_sizes if f is not None)
    return [*(folds[1:] if growing else folds), FULL] if profile.fold_sizes else []


def incomplete_terms(profile: FrameProfile) -> list[str]:
    """Terms whose fill is applied to rows with a fold, and the label, whose median
    is the benchmark."""
    return [*(t for t, n in profile.planned_missing.items() if n > 0), LABEL]


def learned_stats(specs: Sequence[ModelSpec], profile: FrameProfile, medians: dict, counts: dict,
                  sets: Sequence[int], growing: bool = False) -> DesignStats:
    """The statistics of training sets, added up from those of folds.

    ``medians`` go by (training set, term), ``counts`` are rows by category, fold and level.
    """
    numeric, categorical, derived = union_terms(list(specs))

    def teaches(f: int | None, t: int) -> bool:
        return t == FULL or f is not None and (f < t if growing else f != t)

    train: dict[int, TrainingStats] = {}
    for t in sets:
        rows = sum(n for f, n in profile.fold_sizes.items() if teaches(f, t))
        ts = train[t] = TrainingStats(rows)
        for name in [*numeric, LABEL]:
            held = [v for f, v in profile.sums[name].items() if teaches(f, t)]
            n = sum(v[0] for v in held)
            ts.terms[name] = TermStats(n, rows - n, sum(v[1] for v in held) / n if n else None, medians.get((t, name)) if n else None)
        for c, by_fold in counts.items():
            own = ts.levels.setdefault(c, {})
            for f, levels in by_fold.items():
                if teaches(f, t):
                    for level, n in levels.items():
                        own[level] = own.get(level, 0) + n
    return DesignStats(numeric, categorical, derived, [t for t in sets if t != FULL], train,
                       {int(f): int(n) for f, n in profile.fold_sizes.items() if f is not None}, profile.levels)


def _level_counts(counts: DataFrame, n_terms: int) -> DataFrame:
    """Rows per (fold, categorical column, level), in the layout of the medians."""
    return counts.where(F.col("idx") > n_terms).select(
        F.lit("level").alias("kind"), F.col(FOLD).alias("set"), "idx", "level", F.col("cnt").alias("n_present"),
        F.lit(None).cast("double").alias("median"))


def exact_medians(frame: DataFrame, numeric: Sequence[str], categorical: Sequence[str], middle: dict[str, tuple[float, float]],
                  sets: Sequence[int], per_fold: Sequence[str], growing: bool = False) -> tuple[dict, list]:
    """Medians by (training set, term) of the terms in ``middle``, and the counts of
    levels. Only those in ``per_fold`` have medians without a fold.

    A median outside the stretch that was told apart comes out infinite or not a
    number; such terms are counted again with all their values.
    """
    names = [*numeric, LABEL]
    counts = _value_counts(frame, numeric, categorical, middle)
    needs_fold_median = F.col("idx").isin(*[i for i, t in enumerate(names) if t in per_fold])
    aggs = []
    for t in sets:
        w = (F.col("cnt") if t == FULL else
             F.when(F.col(FOLD) < t if growing else F.col(FOLD) != t, F.col("cnt")).otherwise(0))
        value = F.col("x") if t == FULL else F.when(needs_fold_median, F.col("x"))
        aggs.append(F.struct(F.lit(t).alias("set"), F.percentile(value, F.lit(0.5), w).alias("median")))
    if not aggs or not (middle or categorical):
        return {}, []
    terms = counts.where(F.col("idx") <= len(numeric)).groupBy("idx").agg(F.array(*aggs).alias("r")).select(
        "idx", F.explode("r").alias("r")).select(
        F.lit("term").alias("kind"), "r.set", "idx", F.lit(None).cast("string").alias("level"),
        F.lit(None).cast("long").alias("n_present"), "r.median")
    rows = terms.unionByName(_level_counts(counts, len(numeric))).collect()
    medians = {(int(r["set"]), names[int(r["idx"])]): r["median"] for r in rows if r["kind"] == "term"}
    everything = (float("-inf"), float("inf"))
    again = {t: everything for (_, t), m in medians.items() if m is not None and not isfinite(m) and middle[t] != everything}
    if again:
        medians |= exact_medians(frame, numeric, [], again, sets, per_fold, growing)[0]
    return medians, [r for r in rows if r["kind"] == "level"]


def _sketched_terms(frame: DataFrame, numeric: Sequence[str], folds: Sequence[int], k: int) -> list[dict]:
    """Counts, sums and approximate medians per (training set, term).

    Each fold is reduced in one pass to counts, sums and a KLL sketch of every
    term; a training set adds up and merges those of its folds.
    """
    terms = [*numeric, LABEL]
    per_fold = frame.groupBy(FOLD).agg(*[
        F.struct(F.count(t).alias("n_present"), F.count_if(F.col(t).isNull()).alias("n_missing"),
                 F.sum(t).alias("sum_x"), F.kll_sketch_agg_double(F.col(t), k).alias("sketch")).alias(f"t{i}")
        for i, t in enumerate(terms)])
    long = (per_fold.withColumn("set", F.explode(training_sets_of(folds)))
            .select("set", F.posexplode(F.array(*[F.col(f"t{i}") for i in range(len(terms))])).alias("idx", "s")))
    merged = long.groupBy("set", "idx").agg(
        F.sum("s.n_present").alias("n_present"), F.sum("s.n_missing").alias("n_missing"), F.sum("s.sum_x").alias("sum_x"),
        F.kll_merge_agg_double(F.when(F.col("s.n_present") > 0, F.col("s.sketch")), k).alias("sketch"))
    median = F.when(F.col("n_present") > 0, F.kll_sketch_get_quantile_double("sketch", F.lit(0.5)))
    return [r.asDict() for r in merged.select("set", "idx", "n_present", "n_missing", "sum_x", median.alias("median")).collect()]
