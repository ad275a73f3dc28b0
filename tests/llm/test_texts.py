"""Packing, fingerprints, privacy and selection on small made-up tables."""

from __future__ import annotations

import hashlib
import math
import os
import random
import re
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from hedonic.llm import fingerprints, packing, privacy, quality

ODD = [None, "", " ", "a", "É'll 12  \n\t", "<|endoftext|> 👍 中文", "word " * 9_000]


def test_packed_pieces_are_the_documents(documents):
    draw = random.Random(1)
    rows = list(enumerate(ODD + ["lot and house " * draw.randint(1, 900) for _ in range(60)])) + [(3, "a"), (None, "b")]
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], packing.VOCABULARY))
    ids = {(i, len(x)): x for i, t in rows for x in [[*tokenizer.encode(t or "", add_special_tokens=False).ids, 0]]}
    got = packing.pack(documents(rows), packing.read_vocabulary()).collect()
    sizes = {(r.doc_id, r.piece, r.start, r.length, r.ids_crc32) for r in got}
    want = set()
    for (name, n), own in ids.items():
        cuts = [0, n] if n <= 2048 else [0, *range(n % 2048 or 2048, n + 1, 2048)]
        want |= {(name, k, a, b - a, zlib.crc32(np.array(own[a:b], "<u4").tobytes())) for k, (a, b) in enumerate(zip(cuts, cuts[1:]))}
    assert sizes == want
    places = {}
    for r in got:
        places.setdefault(r.sequence_id, []).append((r.offset, r.length))
    for held in places.values():
        at = 0
        for offset, length in sorted(held):
            assert offset == at
            at += length
        assert at <= 2048
    assert len(places) <= -(-sum(r.length for r in got) // 2048) + 1


def test_no_documents_pack_to_nothing(documents):
    assert packing.pack(documents([]), packing.read_vocabulary()).count() == 0


def test_best_fit_fills_bins():
    bins = packing.best_fit([6, 5, 4, 3, 1, 1], 10)
    assert sorted(sum([6, 5, 4, 3, 1, 1][i] for i in b) for b in bins) == [10, 10]


def test_next_document_of_large_ids(documents):
    """Ids that are equal as doubles still have their own order."""
    rows = [(2 ** 60 + i, f"{i}{i}") for i in range(9)]
    got = {r.doc_id: r.edited_sha256 for r in fingerprints.compare_edited(documents(rows)).collect()}
    assert got == {2 ** 60 + i: hashlib.sha256(f"{i}{(i - 1) % 9}".encode()).hexdigest() for i in range(9)}
    assert fingerprints.compare_edited(documents([])).count() == 0


def test_edited_texts_and_likeness(documents):
    rows = [(i, t) for i, t in enumerate(ODD)] + [(50, "the same text " * 30), (51, "the same text " * 30), (51, "another")]
    got = fingerprints.compare_edited(documents(rows)).collect()
    order = sorted(((i, t or "") for i, t in rows), key=lambda r: (-r[0], r[1]))
    want = []
    for (name, text), (_, after) in zip(order, order[1:] + order[:1], strict=True):
        half = len(text) // 2
        edited = text[:len(text) - half] + after[:half]
        want.append((name, len(text), hashlib.sha256(edited.encode()).hexdigest()))
    assert sorted(map(tuple, ((r.doc_id, r.n_chars, r.edited_sha256) for r in got))) == sorted(want)
    assert all(0 <= r.near_edited <= 1 and 0 <= r.near_next <= 1 for r in got)


def test_likeness_follows_shared_text():
    draw = random.Random(2)
    text = "".join(draw.choice("abcdefgh ") for _ in range(4000)).encode()
    other = "".join(draw.choice("abcdefgh ") for _ in range(4000)).encode()
    data = [text, text, text[:3600] + other[:400], text[:2000] + other[:2000], other]
    prints = [fingerprints.fingerprints(np.frombuffer(x, np.uint8), np.array([0, len(x)]))[0] for x in data]
    near = [fingerprints.likeness(prints[0], p) for p in prints]
    assert near[1] == 1 and near[4] == 0 and near[1] > near[2] > near[3] > near[4]
    assert np.array_equal(fingerprints.decoded(fingerprints.encoded(prints[0])), prints[0])


# All persons, numbers and secrets below are made up for the test.
PRIVATE = [
    ("mail ann.12@corp.test now", r"mail [a-z]{3}\.\d\d@[a-z]{4}\.test\.example now"),
    ("at 83.229.25.121.", r"at (\d{1,3}\.){3}\d{1,3}\."),
    ("call +1 (443) 555-5793", r"call \+1 \(\d{3}\) 555-\d{4}"),
    ("card 4111 1111 1111 1111", r"card 4\d{3} \d{4} \d{4} \d{4}"),
    ('token = "9233a8ecf7c5b09f"', r'token = "[0-9a-f]{16}"'),
    ("Mr. Smith left", r"Mr\. [A-Z][a-z]{4} left"),
    ("Maria Lopez left", r"[A-Z][a-z]+ [A-Z][a-z]{4} left"),
]


@pytest.mark.parametrize(("text", "form"), PRIVATE)
def test_surrogates_keep_the_form(text, form):
    new, count = privacy.Surrogates("k").replace(text)
    assert count and new != text and re.fullmatch(form, new)
    assert privacy.Surrogates("k").replace(text) == (new, count)
    assert privacy.Surrogates("other").replace(text)[0] != new


def test_surrogates_are_distinct_and_consistent():
    own = privacy.Surrogates("k")
    assert sorted(own.step(i, 1000, "x") for i in range(1000)) == list(range(1000))
    assert all(own.step(i, 1000, "x") != i for i in range(1000))
    assert len({own.phone(f"+1 (443) 555-{i:04}") for i in range(2000)}) == 2000
    # Made-up numbers of both kinds: with and without the exchange for fiction.
    mixed = {f"+1 443 {exchange} {i:04}" for exchange in (555, 554, 116, 829) for i in range(0, 10_000, 2)}
    assert len({own.phone(number) for number in mixed}) == len(mixed)
    assert all((own.phone(n)[7:10] == "555") == (n[7:10] == "555") for n in mixed)
    text, _ = own.replace("Anna met Mr. Smith. Later Smith called Maria Smith.")
    names = re.findall(r"Mr\. (\w+)\. Later (\w+) called (\w+) (\w+)", text)[0]
    assert names[0] == names[1] == names[3] and names[2] in privacy.WOMEN
    plain = "This work, version 3.0, is under CC BY-NC 4.0. In 2010 it was new."
    assert own.replace(plain) == (plain, 0)


@pytest.mark.parametrize("phone, after", [
    ("+1 (826) 555-4081", "190.137.223.204"), ("+1 826 555 4081", "10.0.0.1"), ("+1 826 555 4081", "12.50"),
    ("+49 30 1234 5678", "190.137.223.204"), ("+493012345678", "10.0.0.1"), ("+49 30 12 34 56 78", "12.50")])
def test_phone_number_before_a_dotted_number(phone, after):
    # The numbers and addresses are made up for the test.
    own = privacy.Surrogates("k")
    assert own.replace(f"{phone} {after}")[0] == f"{own.replace(phone)[0]} {own.replace(after)[0]}"


def test_other_columns_stay(documents):
    table = documents([(1, None), (2, ""), (3, "at 10.20.30.40 now"), (3, "plain")])
    got = privacy.replace_private(table, "k")
    assert got.columns == table.columns
    assert [r.text for r in got.orderBy("doc_id", "text").collect()][:2] == [None, ""]


def test_selection_prefers_the_target(spark, documents):
    good, bad = "clear and careful prose about houses ", "zz qq xx buy buy buy "
    rows = [(i, (good if i % 2 else bad) * (1 + i % 5)) for i in range(200)] + [(900, None), (901, "")]
    labels = spark.createDataFrame([(i, i % 2) for i in range(0, 200, 3)], "doc_id long, quality int")
    got = quality.select_alike(documents(rows), labels).collect()
    assert len(got) == len(rows) and sum(r.selected for r in got) == 101
    chosen = [r.doc_id for r in got if r.selected and r.doc_id < 200]
    assert sum(i % 2 for i in chosen) > 0.9 * len(chosen)
    assert quality.select_alike(documents([]), labels).count() == 0


def test_documents_are_drawn_by_their_importance_weights(documents):
    """In a small share of many documents, two texts appear in the ratio of their weights."""
    rows = [(i, "plain" if i % 2 else "good") for i in range(20_000)]
    marks = documents([(i, "") for i, text in rows if text == "good" or i % 4 == 1])
    got = quality.select_alike(documents(rows), marks.selectExpr("doc_id", "1 AS quality"), share=0.02).collect()
    weight = {rows[r.doc_id][1]: r.log_weight for r in got}
    drawn = [rows[r.doc_id][1] for r in got if r.selected]
    assert len(drawn) == 400
    share = 1 / (1 + math.exp(weight["plain"] - weight["good"]))
    assert abs(drawn.count("good") / 400 - share) < 0.08


def test_every_target_document_counts(spark, monkeypatch):
    counted, count = [], quality.gram_counts

    def counts(marked):
        counted.append(marked.where("target").count())
        return count(marked)

    monkeypatch.setattr(quality, "gram_counts", counts)
    table = spark.range(30_000).selectExpr("id AS doc_id", "'a house' AS text")
    quality.select_alike(table, table.selectExpr("doc_id", "1 AS quality"))
    assert counted == [30_000]
