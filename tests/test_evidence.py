"""Jobs on the worth of terms and models against fits made one by one."""

from __future__ import annotations

import os

import numpy as np
import pytest

import bruteforce as plain
from hedonic.model import load_model, model_folder
from hedonic.plans import fitting, retraining, validation
from sale_data import data_root


@pytest.fixture(scope="module")
def selected(spark, sf001):
    name = validation.parsimony_select(spark, sf001).where("is_selected").first().spec_name
    return next(s for s in plain.specs(sf001) if s["name"] == name)


def cross_validated_mae(rows, spec):
    rows = rows[rows.fold.notna()]
    errors = []
    for fold in sorted(rows.fold.unique()):
        held = rows[rows.fold == fold]
        predict = plain.fit(rows[rows.fold != fold], spec)[0]
        errors.append(np.abs(held.sale_price - predict(held)).mean())
    return np.mean(errors)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_refresh_model_leaves_the_scoring_model(spark, folder):
    path = os.path.join(data_root(), folder)
    fitting.refit_selected(spark, path)
    before = load_model(spark, model_folder(spark, path))
    first, again = ([tuple(r) for r in retraining.refresh_model(spark, path).collect()] for _ in range(2))
    assert [r[:4] + r[6:] for r in first] == [r[:4] + r[6:] for r in again]
    for one, other in zip(first, again, strict=True):
        assert one[4:6] == pytest.approx(other[4:6])
    assert load_model(spark, model_folder(spark, path)) == before
    current, refreshed = first
    assert (current[0], refreshed[0]) == ("current", "refreshed")
    assert current[2] == before[0].n_rows
    assert refreshed[6] == (refreshed[4] < current[4]) and current[6] != refreshed[6]
