"""Monitoring jobs against pandas, and the rank of nearly dependent designs."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from hedonic.operators.ols import design_rank, triangular_factor
from hedonic.plans import monitoring, scoring


def read(path, name):
    return pd.read_parquet(f"{path}/{name}.parquet")


def test_range_coverage(spark, sf001):
    got = monitoring.range_coverage(spark, sf001).toPandas().set_index("period")
    priced = scoring.predict_with_range(spark, sf001).toPandas()
    rows = read(sf001, "request_outcomes").dropna(subset="sale_price").merge(priced, on="request_id")
    rows["period"] = pd.to_datetime(rows.sold_at).dt.strftime("%Y")
    for period, part in [("all", rows), *rows.groupby("period")]:
        miss = part.sale_price - part.prediction
        want = [len(part), ((part.sale_price >= part.low) & (part.sale_price <= part.high)).mean(), miss.abs().mean(), miss.mean()]
        assert got.loc[period, ["n", "coverage", "mae", "bias"]].tolist() == pytest.approx(want)
    assert len(got) == rows.period.nunique() + 1


def test_years_of_sale_are_those_of_utc(spark, sf001):
    zone = spark.conf.get("spark.sql.session.timeZone")
    want = {r.period: r.n for r in monitoring.range_coverage(spark, sf001).collect()}
    try:
        spark.conf.set("spark.sql.session.timeZone", "Pacific/Kiritimati")
        assert {r.period: r.n for r in monitoring.range_coverage(spark, sf001).collect()} == want
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)


def test_scoring_drift(spark, sf001):
    got = monitoring.scoring_drift(spark, sf001).toPandas().set_index("column_name")
    train, asked = read(sf001, "house_sales").dropna(subset="sale_price"), read(sf001, "scoring_requests")
    assert len(got) == 13
    for c in monitoring.NUMERIC_INPUTS:
        a, b = np.sort(train[c].dropna()), np.sort(asked[c].dropna())
        at = np.concatenate([a, b])
        gap = np.abs(np.searchsorted(a, at, "right") / len(a) - np.searchsorted(b, at, "right") / len(b)).max()
        want = [train[c].isna().mean(), asked[c].isna().mean(), gap, ((b < a[0]) | (b > a[-1])).sum()]
        assert got.loc[c, ["training_missing", "request_missing", "distance", "outside_count"]].tolist() == pytest.approx(want)
    for c in monitoring.CATEGORICAL_INPUTS:
        a, b = train[c].value_counts(normalize=True), asked[c].value_counts(normalize=True)
        want = [a.sub(b, fill_value=0).abs().sum() / 2, (~asked[c].dropna().isin(a.index)).sum()]
        assert got.loc[c, ["distance", "outside_count"]].tolist() == pytest.approx(want)


@pytest.mark.parametrize(("gap", "rank"), [(1e-7, 3), (1e-11, 2)])
def test_rank_tells_nearly_dependent_columns(spark, gap, rank):
    noise = F.randn(7) * gap
    x = F.randn(1)
    rows = spark.range(4000, numPartitions=70).select(F.randn(3).alias("a"), x.alias("b"), noise.alias("e"))
    design = rows.select(F.array("a", "b", F.col("b") + F.col("e")).alias("x"))
    assert design_rank(triangular_factor(design, np.zeros(3), np.ones(3))) == rank
