"""Removal of repeats against a table of all strings of the given length."""

from __future__ import annotations

import random
from collections import Counter

import pytest

from hedonic.llm.repeats import remove_repeats


def by_all_strings(rows, length):
    counts = Counter(t[i:i + length] for _, t in rows for i in range(len(t) - length + 1))
    out = []
    for name, text in rows:
        gone = bytearray(len(text))
        for i in range(len(text) - length + 1):
            if counts[text[i:i + length]] > 1:
                gone[i:i + length] = b"\1" * length
        kept = bytes(b for b, g in zip(text, gone, strict=True) if not g)
        spans = sum(g and not before for g, before in zip(gone, b"\0" + gone))
        out.append((name, len(text), sum(gone), spans, kept))
    return sorted(out, key=repr)


@pytest.mark.parametrize("most_variants", [20_000, 2])
def test_equals_table_of_all_strings(documents, most_variants):
    draw = random.Random(3)

    def text(n):
        return "".join(draw.choice("abcdef é") for _ in range(n))

    passage = [text(300) for _ in range(4)]
    rows = [(0, "a" * 1000), (1, "ab" * 300), (2, text(50)), (3, ""), (3, None), (None, passage[0]), (5, passage[0]),
            (6, text(30) + passage[1] + text(40) + passage[2]), (7, passage[2][:199]), (8, text(9) + passage[1][20:260]),
            (9, "a" * 201 + text(10)), (10, passage[3] * 3), (11, "b" * 200), (12, "xyz" * 67), (13, "c" * 199)]
    rows += [(100 + i, text(40) + passage[3][i % 7:] + text(60)) for i in range(20)]
    got = sorted(map(tuple, remove_repeats(documents(rows), most_variants=most_variants).collect()), key=repr)
    want = by_all_strings([(i, (t or "").encode()) for i, t in rows], 200)
    assert [(*r[:4], bytes(r[4])) for r in got] == want


def test_empty_table(documents):
    assert remove_repeats(documents([])).count() == 0
