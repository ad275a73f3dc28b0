"""Comparisons share their scans, and tables that grow with the sales are not broadcast."""

from __future__ import annotations

import pytest

from hedonic.operators import crossval
from hedonic.plans import fitting, monitoring
from hedonic.plans.context import SalesData


@pytest.fixture
def calls(monkeypatch):
    """Counts the calls of a function from now on."""
    def count(module, name: str) -> list:
        seen, wrapped = [], getattr(module, name)
        monkeypatch.setattr(module, name, lambda *args, **named: seen.append(name) or wrapped(*args, **named))
        return seen
    return count


def test_draws_of_folds_share_a_scan(spark, sf001, calls):
    moments = calls(crossval, "fold_moments")
    assert {r.n_seeds for r in monitoring.cv_selection_stability(spark, sf001).collect()} == {10}
    assert len(moments) == 1


def test_one_factor_serves_all_specs(spark, sf001, calls):
    factors = calls(fitting, "triangular_factor")
    assert fitting.duplicate_features(spark, sf001).where("kind = 'rank'").count() > 1
    assert len(factors) == 1


def test_sales_meet_their_folds_in_tasks_that_grow_with_the_table(spark, sf001):
    setting = "spark.sql.files.maxPartitionBytes"
    usual = spark.conf.get(setting)
    spark.conf.set(setting, "64k")
    try:
        data = SalesData(spark, sf001)
        splits = data.tables.house_sales.rdd.getNumPartitions()
        frame = data.frame()
        assert frame.rdd.getNumPartitions() == 4 * splits > int(spark.conf.get("spark.sql.shuffle.partitions"))
        assert frame.count() == data.labelled().count()
    finally:
        spark.conf.set(setting, usual)
