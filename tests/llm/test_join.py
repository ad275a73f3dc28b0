"""The n-gram join against a comparison of all pairs."""

from __future__ import annotations

import random
import re
from itertools import combinations

import pytest

from hedonic.llm import ngram_join
from hedonic.llm.ngram_join import Rule, drop_near_copies, similar_components


def all_pairs(rows, rule):
    """Set size and component of each id, by comparing all pairs."""
    sets = {}
    for i, text in rows:
        words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        k = rule.size
        sets[i] = {tuple(words[j:j + k]) for j in range(len(words) - k + 1)} or ({tuple(words)} if words else set())
    part = {i: i for i in sets}
    for a, b in combinations(sorted(sets), 2):
        both = len(sets[a] & sets[b])
        if both and 100 * both >= rule.percent * len(sets[a] | sets[b]):
            low, high = sorted((part[a], part[b]))
            part = {i: low if p == high else p for i, p in part.items()}
    return {i: (len(sets[i]), part[i]) for i in sets}


def texts(seed, count):
    """Made-up texts with copies that differ in more and more words."""
    draw = random.Random(seed)
    words = [f"w{i}" for i in range(300)]
    base = [[draw.choice(words) for _ in range(draw.randint(1, 120))] for _ in range(count // 6)]
    rows = []
    for i in range(count):
        own = list(draw.choice(base))
        for _ in range(draw.randint(0, max(1, len(own) // 25))):
            own[draw.randrange(len(own))] = draw.choice(words)
        rows.append((i, draw.choice([" ", "\n", "\t "]).join(own).upper() if i % 7 == 0 else " ".join(own)))
    return rows


@pytest.mark.parametrize("rule", [Rule(4, 85), Rule(), Rule(1, 50)])
@pytest.mark.parametrize("pairs_per_row", [4, 0])
def test_components_equal_all_pairs(documents, monkeypatch, rule, pairs_per_row):
    monkeypatch.setattr(ngram_join, "PAIRS_PER_ROW", pairs_per_row)
    monkeypatch.setattr(ngram_join, "SMALL", 2 * pairs_per_row)
    rows = texts(rule.percent, 150) + [(1000, None), (1001, ""), (1002, " \n"), (1003, "a"), (1004, "A"), (1005, "é É"),
                                       (1006, "w1 " * 20_000), (1007, "w1 " * 20_001)]
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in similar_components(documents(rows), rule).collect()}
    assert got == all_pairs(rows, rule)


def test_copies_that_differ_too_much_are_hardly_compared(documents, monkeypatch):
    """A large group of made-up copies of one text, few of which are linked."""
    draw, words = random.Random(3), [f"w{i}" for i in range(150)]
    rows = []
    for i in range(120):
        own = list(words)
        for k in draw.sample(range(4, 146), 1 if i % 20 == 0 else 5):
            own[k] = f"new{i}-{k}"
        rows.append((i, " ".join(own)))
    compared = []
    verify = ngram_join.linked_pairs

    def counted(documents, candidates, *more):
        compared.append(candidates.count())
        return verify(documents, candidates, *more)

    monkeypatch.setattr(ngram_join, "linked_pairs", counted)
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in similar_components(documents(rows), Rule(4, 85)).collect()}
    assert got == all_pairs(rows, Rule(4, 85))
    assert sum(compared) < 4 * len(rows)


def test_one_row_of_each_group_stays(documents):
    a, b = " ".join(f"a{i}" for i in range(60)), " ".join(f"b{i}" for i in range(60))
    rows = [(5, a), (3, a + " end"), (3, a + " end"), (None, a), (7, b), (None, "alone here"), (None, None), (8, ""), (9, "")]
    kept = drop_near_copies(documents(rows))
    assert kept.columns == documents(rows).columns
    assert sorted((r.doc_id or 0, r.text) for r in kept.collect() if r.text) == [(0, "alone here"), (3, a + " end"), (7, b)]
    assert kept.where("text IS NULL OR text = ''").count() == 3


def test_empty_table(documents):
    assert similar_components(documents([])).count() == 0
    assert drop_near_copies(documents([])).count() == 0


def test_texts_under_one_id_and_without_id_keep_their_links(documents):
    text = " ".join(f"w{i}" for i in range(60))
    near = text.replace("w59", "other")
    rows = [(1, "something else altogether in this row"), (1, text), (2, near), (None, near + " more"), (7, text + " end")]
    got = sorted((r.component_id for r in similar_components(documents(rows), Rule(4, 85)).collect()), key=str)
    assert got == [1, 1, 1, 1, 1]
    lost = [(None, text), (None, near), (3, text + " end")]
    assert {r.component_id for r in similar_components(documents(lost), Rule(4, 85)).collect()} == {3}
