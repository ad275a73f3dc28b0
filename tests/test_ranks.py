"""Exact quantiles by ranges against NumPy's."""

from __future__ import annotations

import random

import numpy as np
from pyspark.sql import functions as F

from hedonic.operators.ranks import exact_quantiles

FRACTIONS = (0.0, 0.25, 0.5, 0.9, 1.0)


def test_quantiles_equal_numpy(spark):
    draw = random.Random(3)
    rows = [("continuous", draw.gauss(0, 1000)) for _ in range(3001)]
    rows += [("ties", float(draw.randint(1, 4))) for _ in range(500)]
    rows += [(None, float(i)) for i in range(10)] + [("one", 7.0), ("ties", None), ("empty", None)]
    counts = spark.createDataFrame(rows, "level string, y double").groupBy("level", "y").agg(F.count("*").alias("weight"))
    got = {r.level: r for r in exact_quantiles(counts, ["level"], "y", "weight", FRACTIONS).collect()}
    assert set(got) == {"continuous", "ties", None, "one"}
    for level, row in got.items():
        values = [y for name, y in rows if name == level and y is not None]
        assert row.n == len(values)
        np.testing.assert_allclose(row.quantiles, np.quantile(values, FRACTIONS), rtol=1e-12)


def test_no_task_holds_all_values_of_a_group(spark):
    counts = spark.range(100_000).select(F.lit("a").alias("k"), F.hash("id").cast("double").alias("x"), F.lit(1).alias("w")) \
        .groupBy("k", "x").agg(F.sum("w").alias("w"))
    plan = exact_quantiles(counts, ["k"], "x", "w", [0.5])._jdf.queryExecution().executedPlan().toString()
    assert "percentile" not in plan and "collect" not in plan


def test_empty_table(spark):
    empty = spark.createDataFrame([], "k string, x double, w long")
    assert exact_quantiles(empty, ["k"], "x", "w", [0.5]).count() == 0
