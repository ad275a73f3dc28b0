"""Trained models by their accuracy on rows held out, and on odd rows."""

from __future__ import annotations

import os
import random

from pyspark.sql import functions as F

from hedonic.llm import decontamination, language, licenses, toxicity
from sale_data import data_root


def table(spark, name):
    return spark.read.parquet(os.path.join(data_root(), "sf0.1", f"{name}.parquet"))


def test_toxicity_on_rows_held_out(spark):
    got = toxicity.toxicity_scores(spark, os.path.join(data_root(), "sf0.1")).where("held_out").join(table(spark, "labels"), "doc_id")
    counts = {(r.toxic, r.predicted): r["count"] for r in got.groupBy("toxic", "predicted").count().collect()}
    assert counts[1, 1] >= 0.8 * (counts[1, 1] + counts.get((1, 0), 0))
    assert counts.get((0, 1), 0) <= 0.02 * counts[0, 0]


def test_toxicity_of_odd_rows(spark, documents):
    rows = [(i, f"you are a {'nasty' if i % 3 == 0 else 'kind'} person, number {i}") for i in range(90)]
    labels = spark.createDataFrame([(i, int(i % 3 == 0)) for i in range(90)] + [(5, None)], "doc_id long, toxic int")
    model = toxicity.fit_toxicity(documents(rows), labels)
    odd = documents([(1, None), (1, ""), (None, "you nasty thing"), (4, "kind " * 30_000)])
    got = toxicity.score_toxicity(odd, model, "toxicity")
    assert got.columns == [*odd.columns, "toxicity"]
    assert all(0 <= r.toxicity <= 1 for r in got.collect())
    assert sorted(r.text or "" for r in toxicity.drop_toxic(odd, model).collect()) == ["", "", "kind " * 30_000]
    one_class = toxicity.fit_toxicity(documents(rows), labels.where("toxic = 0"))
    assert {r.toxicity for r in toxicity.score_toxicity(odd, one_class, "toxicity").collect()} == {0.0}


def test_language_on_rows_held_out(spark):
    got = language.document_languages(spark, os.path.join(data_root(), "sf0.1")).where("held_out").join(table(spark, "documents"), "doc_id")
    assert got.agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("double"))).first()[0] > 0.99


def test_language_of_odd_rows(spark, documents):
    train = spark.createDataFrame([("the house and the garden", "en"), ("das Haus und der Garten", "de"), (None, "de"), ("x", None)],
                                  "text string, lang string")
    model = language.fit_languages(train)
    odd = documents([(1, None), (2, ""), (3, "12 !?"), (4, "THE GARDEN AND THE HOUSE"), (4, "der Garten")])
    got = odd.select("text", language.language(F.col("text"), model).alias("found")).select("text", "found.lang").collect()
    assert [r.lang for r in got] == ["und", "und", "und", "en", "de"]
    nothing = language.fit_languages(train.where("lang IS NULL"))
    assert odd.select(language.language(F.col("text"), nothing).alias("found")).select("found.lang").distinct().count() == 1


def test_leaks_are_found_also_reworded(spark, documents):
    draw = random.Random(4)
    words = ["".join(draw.choice("abcdefghij") for _ in range(6)) for _ in range(3000)]

    def text(n):
        return [draw.choice(words) for _ in range(n)]

    items = [text(draw.randint(12, 150)) for _ in range(40)]
    rows = [(i, " ".join(text(draw.randint(5, 400)))) for i in range(300)]
    for i, item in enumerate(items):
        new = list(item)
        if i % 2:
            for k in range(3, len(new) - 6, 9):
                new[k] = draw.choice(words)
        rows.append((1000 + i, " ".join(text(draw.randint(0, 90)) + new + text(draw.randint(0, 90)))))
    rows += [(1, None), (2, ""), (None, " ".join(items[0]).upper())]
    benchmark = spark.createDataFrame([(i, " ".join(x)) for i, x in enumerate(items)] + [(90, None), (91, "")], "item_id long, text string")
    table = documents(rows)
    found = table.select("doc_id", F.explode(decontamination.benchmark_leaks(table, benchmark)).alias("leak")).collect()
    assert {(r.doc_id, r.leak.item_id) for r in found} == {(1000 + i, i) for i in range(40)} | {(None, 0)}
    assert decontamination.drop_leaked(table, benchmark).count() == 302
    assert decontamination.drop_leaked(table, benchmark.limit(0)).count() == len(rows)


def test_license_notices(spark, documents):
    draw = random.Random(5)
    words = "a small house with two rooms stands near the old river and its garden".split()
    rows = [(i, "\n".join(" ".join(draw.choice(words) for _ in range(12)) for _ in range(4))) for i in range(200)]
    notices = {300: ("Released under the MIT License.", "mit"),
               301: ("LICENSED!! UNDER!! CC!! BY-NC!! 4.0!!", "creative-commons-restricted"),
               302: ("The code is licensed under the Apache License, Version 2.0, as told above.", "apache")}
    rows += [(i, f"a house\n{text}\nnear the river") for i, (text, _) in notices.items()]
    rows += [(400, None), (401, ""), (402, "He renewed his driving license at the office.\nThe table was reserved.")]
    table = documents(rows)
    got = licenses.find_licenses(table, licenses.fit_licenses(table)).collect()
    assert {(r.doc_id, r.paragraph, r.family) for r in got} == {(i, 1, family) for i, (_, family) in notices.items()}


def test_license_notices_wrapped_over_lines(spark, documents):
    draw = random.Random(6)
    words = "a small house with two rooms stands near the old river and its garden".split()
    rows = [(i, "\n".join(" ".join(draw.choice(words) for _ in range(12)) for _ in range(4))) for i in range(200)]
    bsd = """Copyright (c) 2020, The Authors

Redistribution and use in source and binary forms, with or without
modification, are permitted provided that the following conditions are met:

1. Redistributions of source code must retain the above copyright notice, this
   list of conditions and the following disclaimer."""
    lgpl = """ * This library is free software; you can redistribute it and/or
 * modify it under the terms of the GNU Lesser General Public
 * License as published by the Free Software Foundation; either
 * version 2.1 of the License, or (at your option) any later version."""
    narrow = "a house\n" + "\n".join("Redistribution and use in source and binary forms, with or without modification, are permitted"
                                     " provided that the following conditions are met:".split()) + "\nnear the river"
    two = "Released under the MIT License.\nThis work is licensed under the GNU\nGeneral Public License, version 3."
    rows += [(300, bsd), (301, lgpl), (302, narrow), (303, two), (304, bsd), (304, bsd)]
    table = documents(rows)
    got = licenses.find_licenses(table, licenses.fit_licenses(table)).collect()
    assert sorted((r.doc_id, r.paragraph, r.family) for r in got) == [
        (300, 2, "bsd"), (301, 1, "lgpl"), (302, 1, "bsd"), (303, 0, "mit"), (303, 1, "gpl"), (304, 2, "bsd"), (304, 2, "bsd")]


def test_common_words_alone_make_no_notice():
    for pairs in licenses.NOTICE_PAIRS:
        assert sum(p not in licenses.TELLING_PAIRS for p in pairs) < licenses.CONFIRMED * len(pairs)
