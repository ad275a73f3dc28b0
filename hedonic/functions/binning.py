"""Equal-width binning that agrees with the reported bin edges.

Bin ``b`` of ``bins`` over ``[lo, hi]`` covers ``[lo + b*w, lo + (b+1)*w)``
with ``w = (hi - lo) / bins``; the last bin also holds ``hi``. A constant
column spans ``value - 0.5`` to ``value + 0.5``. The index is first estimated
by division and then corrected against the edges, so a value lying exactly on
an edge falls in the bin whose reported ``low`` equals it.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def span(lo: Column, hi: Column) -> tuple[Column, Column]:
    """Bin range for observed extremes; widens a zero-width range by 0.5 each way."""
    same = lo == hi
    return (F.when(same, lo - 0.5).otherwise(lo), F.when(same, hi + 0.5).otherwise(hi))


def edge(lo: Column, hi: Column, bins: int, b: Column) -> Column:
    """Left edge of bin ``b``; edge ``bins`` is ``hi`` itself."""
    width = (hi - lo) / F.lit(float(bins))
    return F.when(b >= bins, hi).otherwise(lo + b.cast("double") * width)


def bin_index(x: Column, lo: Column, hi: Column, bins: int) -> Column:
    """0-based bin of ``x`` in ``bins`` equal-width bins over ``[lo, hi]``."""
    width = (hi - lo) / F.lit(float(bins))
    guess = F.least(F.greatest(F.floor((x - lo) / width), F.lit(0)), F.lit(bins - 1)).cast("int")
    below = x < edge(lo, hi, bins, guess)
    above = (guess < bins - 1) & (x >= edge(lo, hi, bins, guess + 1))
    return (F.when(below, guess - 1).when(above, guess + 1).otherwise(guess)).cast("int")
