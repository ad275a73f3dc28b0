"""Scoring with a fitted model: aligning inputs, predictions, ranges, effects.

Scoring is one projection: coefficients, fills and levels are literals in
the expression, so it runs inside whole-stage codegen with no shuffle and
no Python worker, and works the same on a streaming DataFrame.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hedonic.functions.terms import as_double, derived_term, level_or_missing
from hedonic.operators.ols import Fit, level_position, predict_column
from hedonic.specs import LEVEL_PRODUCT, PRODUCT, SQUARE, DerivedTerm


def align_rows(df: DataFrame, keep: Sequence[str], raw_numeric: Sequence[str],
               derived: Sequence[DerivedTerm], categorical: Sequence[str]) -> DataFrame:
    """Widen partial records to the model inputs.

    Absent numeric inputs stay NULL (fills are applied by the model), derived
    terms are recomputed from the raw values, and NULL categories become
    'Missing'. Columns the records lack entirely are added as NULL.
    """
    have = set(df.columns)
    cols = [F.col(c) for c in keep]
    for c in raw_numeric:
        cols.append((as_double(c) if c in have else F.lit(None).cast("double")).alias(c))
    base = df.select(*cols, *[F.col(c) if c in have else F.lit(None).cast("string").alias(c)
                              for c in categorical])
    derived_cols = [derived_term(t).alias(t.name) for t in derived]
    return base.select(*keep, *raw_numeric, *derived_cols,
                       *[level_or_missing(c).alias(c) for c in categorical])


def unseen_count(fit: Fit) -> Column:
    """How many of the row's category values are not training levels.

    Uses the training levels of every categorical input the model was
    compared with (``known_levels``), falling back to the fit's own columns.
    """
    levels = fit.known_levels or fit.levels
    total = F.lit(0)
    for c, lv in levels.items():
        total = total + (level_position(c, lv) == 0).cast("int")
    return total.cast("int")


def score(aligned: DataFrame, fit: Fit, half_width: float | None, keep: Sequence[str]) -> DataFrame:
    """Prediction with a constant-width range of ± ``half_width`` (a CV MAE).

    The range has no stated coverage; it is not a confidence interval.
    """
    pred = predict_column(fit)
    hw = F.lit(half_width).cast("double")
    return aligned.select(
        *keep, F.lit(fit.spec).alias("spec_name"), pred.alias("prediction"),
        (pred - hw).alias("low"), (pred + hw).alias("high"),
        unseen_count(fit).alias("unseen_count"))


def marginal_effect(fit: Fit, derived: dict[str, DerivedTerm], x: str) -> Column:
    """d prediction / d x at each row, with terms filled as the model fills them.

    Sums the coefficient of ``x`` itself, 2·b·x for its square, b·z for a
    product with z, and b·[level] for a level product.
    """
    def filled(name: str) -> Column:
        if name in fit.fills:
            return F.coalesce(F.col(name), F.lit(fit.fills[name]))
        return F.col(name).cast("double")

    expr = F.lit(0.0)
    for name, b in zip(fit.numeric, fit.coef):
        if name == x:
            expr = expr + F.lit(b)
            continue
        t = derived.get(name)
        if t is None:
            continue
        if t.kind == SQUARE and t.left == x:
            expr = expr + F.lit(2 * b) * filled(x)
        elif t.kind == PRODUCT and x in (t.left, t.right):
            other = t.right if t.left == x else t.left
            expr = expr + F.lit(b) * filled(other)
        elif t.kind == LEVEL_PRODUCT and t.left == x:
            hit = F.col(t.right).eqNullSafe(F.lit(t.level)).cast("double")
            expr = expr + F.lit(b) * hit
    return expr
