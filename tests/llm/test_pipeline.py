"""The corpus pipeline stage by stage on a small table with odd rows."""

from __future__ import annotations

import os
import random

import corpus_pipeline


def test_each_stage_takes_effect(spark, scratch):
    draw = random.Random(6)
    words = ["".join(draw.choice("abcdefghijklm") for _ in range(5)) for _ in range(2000)]

    def text(n=60):
        return " ".join(draw.choice(words) for _ in range(n))

    copied, item = text(200), text(40)
    rows = [(i, text() + (" you nasty troll" if i % 5 == 0 else "")) for i in range(150)]
    # Made-up contact data, a group of near copies and a leaked item.
    rows += [(200, f"{text()} call +1 (443) 555-5793"), (300, copied), (301, copied + " end"), (302, copied), (302, copied),
             (400, f"{text()} {item} {text()}"), (500, None), (501, ""), (None, text())]
    folder = os.path.join(scratch, "corpus")
    documents = spark.createDataFrame([(i, t, "en", "s", len(t or ""), 1.0) for i, t in rows],
                                      "doc_id long, text string, lang string, source string, n_chars long, score double")
    documents.write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([(i, int(i % 5 == 0)) for i in range(150)], "doc_id long, toxic int").write.parquet(f"{folder}/labels.parquet")
    spark.createDataFrame([(7, item)], "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")

    left = {i for i, _ in rows} - {i for i in range(0, 150, 5)}
    docs, gone = documents, {"near_copies": {301, 302}, "decontamination": {400}}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        stage(spark, docs, folder).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
        assert docs.columns == documents.columns
        left -= gone.get(name, set())
        assert {r.doc_id for r in docs.select("doc_id").collect()} == left, name
    assert docs.count() == len(left)
    assert docs.where("text LIKE '%555-5793%'").count() == 0
    assert docs.where("n_chars <> length(text)").count() == 0
    pieces = corpus_pipeline.run(spark, folder)
    assert {r.doc_id for r in pieces.select("doc_id").collect()} == left
