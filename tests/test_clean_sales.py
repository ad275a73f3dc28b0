"""Cleaned sales against a plain computation row by row."""

from __future__ import annotations

import math
import os

import pytest

from hedonic.operators.records import repair_levels


def repaired(value, codes):
    """What a value becomes, and whether it still is none of the codes."""
    if value is None:
        return ("NA" if "NA" in codes else None), False
    alike = [c for c in codes if c.strip(" ").lower() == value.strip(" ").lower()]
    if value not in codes and len(alike) == 1:
        value = alike[0]
    return value, value not in codes


def test_ambiguous_and_unknown_spellings_stay(spark):
    codebook = spark.createDataFrame([("a", "X"), ("a", "x"), ("a", "Gd"), ("b", "NA"), ("b", "Pave")], "column_name string, code string")
    rows = [(1, "X", None), (2, " X", "na "), (3, " gD ", "pave"), (4, "other", "Pave"), (5, None, "")]
    once = repair_levels(spark.createDataFrame(rows, "id long, a string, b string"), codebook, ["b", "a"])
    want = [(1, "X", "NA", []), (2, " X", "NA", ["a"]), (3, "Gd", "Pave", []), (4, "other", "Pave", ["a"]), (5, None, "", ["b"])]
    assert sorted(tuple(r) for r in once.collect()) == want
    again = repair_levels(once.drop("unresolved"), codebook, ["a", "b"])
    assert sorted(tuple(r) for r in again.collect()) == want
