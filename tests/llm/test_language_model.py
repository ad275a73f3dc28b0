"""The recurrent model: its gradients, its probabilities and its counts."""

from __future__ import annotations

import math
import random
from collections import Counter

import numpy as np
import pytest

from hedonic.llm import gated
from hedonic.llm import language_model as model_module
from hedonic.llm.language_model import fit_language_model, score_texts


def small_network(rng):
    net = gated.new_network(rng.integers(1, 50, 261).astype(float), 256, 4)
    net.weights = {k: rng.normal(0, 0.5, v.shape) for k, v in net.weights.items()}
    return net


def test_learning_follows_the_gradient(monkeypatch):
    rng = np.random.default_rng(1)
    net = small_network(rng)
    codes, bounds = rng.integers(0, 260, 40), np.array([0, 7, 7, 40])
    dealt = gated.side_by_side(codes, bounds, net.end, 2)
    found = {k: np.zeros_like(v) for k, v in net.weights.items()}

    def collect(_, name, rows, change):
        found[name][rows] += change

    monkeypatch.setattr(gated, "update", collect)
    gated.learn_window(net, dealt.read, dealt.said, dealt.fresh, np.zeros((2, 4)))
    for name, values in net.weights.items():
        strong = np.argsort(-np.abs(found[name]).ravel())[:5]
        for at in strong:
            place, sides = np.unravel_index(at, values.shape), []
            for step in (0.01, -0.02):
                values[place] += step
                sides.append(gated.score(net, codes, bounds).sum())
            values[place] += 0.01
            assert (sides[1] - sides[0]) / 0.02 == pytest.approx(found[name][place], rel=0.02, abs=1e-3), name


def test_probabilities_sum_to_one_and_texts_do_not_mix():
    rng = np.random.default_rng(2)
    net = small_network(rng)
    state = np.repeat(rng.normal(size=(1, 4)), 261, axis=0)
    assert np.exp(gated.log_likelihood(net, state, np.arange(261))).sum() == pytest.approx(1)
    texts = [rng.integers(0, 260, n) for n in (3, 0, 700, 1, 40)]
    bounds = np.cumsum([0, *map(len, texts)])
    together = gated.score(net, np.concatenate(texts), bounds)
    alone = [gated.score(net, t, np.array([0, len(t)]))[0] for t in texts]
    assert together == pytest.approx(alone, rel=1e-5)


def test_very_large_scores_stay_finite():
    rng = np.random.default_rng(5)
    net = small_network(rng)
    net.weights = {k: (v * 200).astype(np.float32) for k, v in net.weights.items()}
    state = np.repeat(rng.uniform(-1, 1, (1, 4)), 261, axis=0).astype(np.float32)
    assert np.exp(gated.log_likelihood(net, state, np.arange(261))).sum() == pytest.approx(1, rel=1e-4)


def made_up_texts(n):
    """Two made-up languages, each with its own words."""
    rng = random.Random(4)
    words = [[a + b for a in "bdgk" for b in ends] for ends in (("an", "en", "In"), ("os", "as", "us"))]
    return [" ".join(rng.choice(words[k % 2]) for _ in range(rng.randint(5, 40))) for k in range(n)]


@pytest.mark.parametrize("held", [1 << 19, 5])
def test_counts_and_held_out_texts(spark, documents, monkeypatch, held):
    """Also where tasks hold the counts of few words."""
    monkeypatch.setattr(model_module, "HELD", held)
    learned, other = made_up_texts(2000), [*made_up_texts(60)[30:], "never seen", "", "ban BEN"]
    model = fit_language_model(documents(enumerate([*learned, None, "rare"])).coalesce(1))
    got = {r.doc_id: r for r in score_texts(documents([*enumerate(other), (99, None)]), model).collect()}
    seen = Counter(w for t in [*learned, "", "rare"] for w in [*t.lower().split(), ""])
    total = math.log10(sum(seen.values()) + 0.1 * (len(seen) + 1))
    for i, text in [*enumerate(other), (99, "")]:
        words = [*text.lower().split(), ""]
        assert (got[i].n_tokens, got[i].n_known) == (len(words), sum(w in seen for w in words))
        assert got[i].base_score == pytest.approx(sum(math.log10(seen[w] + 0.1) - total for w in words))
    assert got[99].score == pytest.approx(got[other.index("")].score)
    better = [got[i].score > got[i].base_score for i in range(30)]
    assert sum(better) >= 28


def test_tables_without_texts(spark, documents):
    model = fit_language_model(documents([]))
    assert score_texts(documents([]), model).count() == 0
    row = score_texts(documents([(None, "a b")]), model).first()
    assert (row.doc_id, row.n_tokens, row.n_known, row.base_score) == (None, 3, 0, 0)
    assert row.score < 0
