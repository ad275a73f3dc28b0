"""Run detection against plain versions that follow the definitions."""

from __future__ import annotations

import random

import numpy as np

from hedonic.llm.periodic import collapse_runs, find_runs, lyndon_lengths


def plain_runs(words, least=6, times=4):
    """Every run, from the words that equal the one a period later."""
    found, n = [], len(words)
    for q in range(1, n):
        i = 0
        while i + q < n:
            start = i
            while i + q < n and words[i] == words[i + q]:
                i += 1
            length = i - start + q
            run = words[start:start + length]
            if i > start and length >= max(least, times * q) and not any(run[d:] == run[:-d] for d in range(1, q)):
                found.append((start, length, q))
            i += i == start
    return sorted(found, key=lambda r: (r[0], r[2]))


def repetitive(rng, size):
    words = []
    while len(words) < size:
        unit = [rng.randint(0, 3) for _ in range(rng.randint(1, 6))]
        words += (unit * 7)[:rng.randint(1, 7 * len(unit))] if rng.random() < 0.5 else [rng.randint(0, 8) for _ in unit]
    return words


def test_lyndon_lengths_follow_the_definition():
    rng = random.Random(1)
    for _ in range(500):
        ranks = [rng.randint(0, 3) for _ in range(rng.randint(1, 14))]
        want = [max(j - i for j in range(i + 1, len(ranks) + 1)
                    if all(ranks[i:j] < ranks[k:j] for k in range(i + 1, j))) for i in range(len(ranks))]
        assert lyndon_lengths(np.array(ranks)).tolist() == want


def test_runs_equal_those_of_the_definition():
    rng = random.Random(2)
    found = 0
    for _ in range(500):
        words = repetitive(rng, rng.randint(5, 60))
        for least, times in ((6, 4), (1, 3)):
            want = plain_runs(words, least, times)
            found += len(want)
            assert find_runs(np.array(words), least, times) == want
    assert found > 1000


def test_a_long_run_is_found_whole():
    words = np.concatenate([np.arange(50_000), np.tile(np.arange(7_000), 6), np.arange(9_000, 9_500)])
    assert find_runs(words) == [(50_000, 42_000, 7_000)]
    assert find_runs(np.zeros(200_000, np.int64)) == [(0, 200_000, 1)]


def test_texts_lose_all_but_the_first_period(documents):
    rows = [(1, "so  x y x y x y\tx y end"), (1, "a a a a a"), (2, "A a A a A a A a"), (None, "b b b b b b"), (3, None), (4, " \n")]
    got = collapse_runs(documents(rows)).collect()
    assert sorted((r.text, r.n_words, [tuple(x) for x in r.runs]) for r in got) == [
        ("", 0, []), ("", 0, []), ("A a", 8, [(0, 8, 2)]), ("a a a a a", 5, []), ("b", 6, [(0, 6, 1)]),
        ("so x y end", 10, [(1, 8, 2)])]
    assert collapse_runs(documents([])).count() == 0
