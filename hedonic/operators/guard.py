"""Spec validation: forbidden (leaky) and unknown columns.

Evaluated in Spark over the spec table with higher-order array functions, so
the check is one projection per spec row.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hedonic.specs import ModelSpec


def _used_columns() -> Column:
    """Numeric and categorical names, each derived term replaced by its inputs."""
    names = F.concat(F.col("numeric"), F.col("categorical"))

    def expand(t: Column) -> Column:
        hits = F.filter(F.col("derived"), lambda d: d["name"] == t)
        inputs = F.flatten(F.transform(hits, lambda d: F.filter(
            F.array(d["left"], d["right"]), lambda c: c.isNotNull())))
        return F.when(F.size(hits) > 0, inputs).otherwise(F.array(t))

    return F.array_distinct(F.flatten(F.transform(names, expand)))


def leakage_guard(specs: DataFrame, table_columns: Sequence[str]) -> DataFrame:
    """Per spec: forbidden columns used, names that exist nowhere, and validity."""
    known = F.array(*[F.lit(c) for c in table_columns])
    derived_names = F.transform(F.col("derived"), lambda d: d["name"])
    used = _used_columns()
    with_used = specs.select("spec_name", "position", "derived", "forbidden",
                             used.alias("used"), derived_names.alias("derived_names"))
    forbidden_used = F.array_sort(F.filter("used", lambda c: F.array_contains("forbidden", c)))
    unknown_used = F.array_sort(F.filter("used", lambda c: ~F.array_contains(known, c)
                                         & ~F.array_contains("derived_names", c)))
    out = with_used.select("spec_name", F.col("position").cast("int").alias("position"),
                           forbidden_used.alias("forbidden_used"),
                           unknown_used.alias("unknown_used"))
    return out.select("spec_name", "position",
                      ((F.size("forbidden_used") == 0) & (F.size("unknown_used") == 0)).alias("is_valid"),
                      "forbidden_used", "unknown_used")


def spec_violations(spec: ModelSpec, table_columns: set[str]) -> tuple[list[str], list[str]]:
    """(forbidden used, unknown used) of one spec, sorted by code point."""
    used = spec.used_columns()
    derived = {t.name for t in spec.derived}
    forbidden = sorted({c for c in used if c in spec.forbidden})
    unknown = sorted({c for c in used if c not in table_columns and c not in derived})
    return forbidden, unknown
