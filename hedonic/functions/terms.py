"""Column expressions for model terms.

Numeric inputs are cast to double before any product, so squares of large
integer measures never overflow (ANSI integer arithmetic would raise). A
derived term is NULL when a value it multiplies is NULL; filling happens
later, per training set, on the derived value itself.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from hedonic.specs import LEVEL_PRODUCT, PRODUCT, SQUARE, DerivedTerm

MISSING_LEVEL = "Missing"


def as_double(name: str) -> Column:
    return F.col(name).cast("double")


def derived_term(term: DerivedTerm) -> Column:
    """The value of one derived term from raw columns."""
    left = as_double(term.left)
    if term.kind == SQUARE:
        return left * left
    if term.kind == PRODUCT:
        return left * as_double(term.right)
    if term.kind == LEVEL_PRODUCT:
        hit = F.col(term.right).eqNullSafe(F.lit(term.level)).cast("double")
        return left * hit
    raise ValueError(f"unknown derived term kind {term.kind!r} for {term.name}")


def level_or_missing(name: str) -> Column:
    """Category text exactly as stored, with NULL turned into its own level."""
    return F.coalesce(F.col(name).cast("string"), F.lit(MISSING_LEVEL))
