"""Licence notices in documents, by a trained paragraph classifier.

A sparse logistic regression over word pairs and triples tells licence families
from each other and from other text. How far its probability can be trusted is
learned on paragraphs held out from training, and a paragraph that stays below
even odds is unknown. What passes must also hold most of one of the family's own
notices. A paragraph is a line, or a line joined with those after it, so notices
that are wrapped over lines are found too. All work on documents is done by
DataFrame functions.
"""

from __future__ import annotations

import re
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.ml import PipelineModel
from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import CountVectorizer, NGram, SQLTransformer
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import IsotonicRegression, IsotonicRegressionModel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# Customary notices of each licence family.
NOTICES = {
    "mit": [
        "Released under the MIT License.",
        "Licensed under the MIT license.",
        "This project is licensed under the terms of the MIT license.",
        "The MIT License (MIT)",
        "SPDX-License-Identifier: MIT",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files",
        "The above copyright notice and this permission notice shall be included in all copies or substantial portions of the Software.",
    ],
    "apache": [
        "Licensed under the Apache License, Version 2.0.",
        "Released under the Apache License 2.0.",
        "Apache License Version 2.0, January 2004",
        "SPDX-License-Identifier: Apache-2.0",
        "you may not use this file except in compliance with the License.",
        "You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0",
    ],
    "gpl": [
        "This work is licensed under the GNU General Public License, version 3.",
        "Released under the GNU General Public License.",
        "Licensed under the GPL version 2.",
        "GNU GENERAL PUBLIC LICENSE Version 3, 29 June 2007",
        "SPDX-License-Identifier: GPL-3.0-or-later",
        "it under the terms of the GNU General Public License as published by the Free Software Foundation, either"
        " version 3 of the License",
    ],
    "lgpl": [
        "Licensed under the GNU Lesser General Public License, version 3.",
        "Released under the LGPL version 2.1.",
        "SPDX-License-Identifier: LGPL-2.1-only",
        "it under the terms of the GNU Lesser General Public License as published by the Free Software Foundation",
    ],
    "agpl": [
        "Licensed under the GNU Affero General Public License, version 3.",
        "Released under the AGPL version 3.",
        "SPDX-License-Identifier: AGPL-3.0-only",
        "it under the terms of the GNU Affero General Public License as published by the Free Software Foundation",
    ],
    "bsd": [
        "Released under the BSD License.",
        "Licensed under the 3-Clause BSD License.",
        "Use of this source code is governed by a BSD-style license that can be found in the LICENSE file.",
        "SPDX-License-Identifier: BSD-3-Clause",
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the"
        " following conditions are met:",
    ],
    "mozilla": [
        "Licensed under the Mozilla Public License, version 2.0.",
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
        "SPDX-License-Identifier: MPL-2.0",
    ],
    "creative-commons": [
        "Licensed under CC BY 4.0.",
        "Licensed under CC BY-SA 4.0.",
        "Licensed under a Creative Commons Attribution 4.0 International License.",
        "This work is licensed under a Creative Commons Attribution-ShareAlike 3.0 license.",
    ],
    "creative-commons-restricted": [
        "Licensed under CC BY-NC 4.0.",
        "Licensed under CC BY-NC-SA 4.0.",
        "Licensed under CC BY-ND 4.0.",
        "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License.",
        "Licensed under a Creative Commons Attribution-NonCommercial-NoDerivatives 4.0 License.",
    ],
    "public-domain": [
        "This work is dedicated to the public domain.",
        "Released into the public domain under CC0 1.0 Universal.",
        "This is free and unencumbered software released into the public domain.",
    ],
    "reserved": [
        "All rights reserved.",
        "Copyright 2020. All rights reserved.",
        "No part of this publication may be reproduced, distributed, or transmitted in any form without prior written"
        " permission of the publisher.",
    ],
}
UNKNOWN = "unknown"
# Sentences that use the words of notices for something else.
OTHER_USES = [
    "He renewed his driving license at the office.", "The restaurant lost its license to sell alcohol.",
    "The public can visit the garden free of charge.", "She was granted permission to leave the room.",
    "The general public was asked to vote on version two of the plan.", "A copy of the letter was released to the press.",
    "All rights of way are marked on the map.", "The table was reserved under the name of Miller.",
    "The apache helicopter landed at noon.", "The work is subject to the terms of the contract.",
    "The source of the river was found in the hills.", "Students of MIT released a report under the bridge.",
]
# Paragraphs of documents that stand for other text in training, at most.
MAX_OTHER_PARAGRAPHS = 4_000
# Pieces of other text amid which notices are shown in training.
AMID = 12
# Share of a notice's word pairs that a paragraph must hold.
CONFIRMED = 0.6
# The word pairs of all notices, notice by notice.
NOTICE_PAIRS = [list(dict.fromkeys(f"{a} {b}" for a, b in zip(words, words[1:])))
                for group in NOTICES.values() for n in group for words in [re.findall(r"[^\W_]+", n.lower())]]
# Words that any text is full of. Pairs of them alone never make up CONFIRMED of a notice.
COMMON = set("a all and any are be by for in is it may no of or that the this to under use with you".split())
TELLING_PAIRS = sorted({p for pairs in NOTICE_PAIRS for p in pairs if not COMMON.issuperset(p.split())})
# Words around a line break in which a wrapped notice is looked for: half as many
# again as the longest notice has, as its wording may differ.
REACH = max(map(len, NOTICE_PAIRS)) * 3 // 2


def paragraphs(documents: DataFrame) -> DataFrame:
    """The lines of ``documents`` (doc_id, text) that hold text: doc_id, paragraph
    (its number, from 0) and words, in lower case."""
    lines = F.posexplode(F.split("text", "\n")).alias("paragraph", "line")
    return (documents.select("doc_id", lines).select("doc_id", "paragraph", tokens(F.col("line")).alias("words"))
            .where("size(words) > 1"))


@dataclass(frozen=True)
class LicenseModel:
    """A fitted classifier: what makes its features, the families by number, and
    how far its share for any family at all can be trusted."""
    features: PipelineModel
    families: list[str]
    classifier: LogisticRegressionModel
    trust: IsotonicRegressionModel


def tokens(text: Column) -> Column:
    return F.array_remove(F.split(F.lower(text), r"[^\p{L}\p{N}]+"), "")


def fit_licenses(documents: DataFrame, max_other: int = MAX_OTHER_PARAGRAPHS) -> LicenseModel:
    """Train on the customary notices, alone and amid other text, against
    paragraphs of ``documents`` (doc_id, text) that hold no word of licensing.

    At most ``max_other`` such paragraphs are used, the first of each of as many
    documents, chosen by a hash of the id.
    """
    spark = documents.sparkSession
    chosen = (documents.where("doc_id IS NOT NULL").select("doc_id").distinct()
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_other))
    legal = F.array(*map(F.lit, ["license", "licensed", "licence", "copyright", "rights", "domain", "permission",
                                 "gpl", "spdx"]))
    other = (paragraphs(documents.select("doc_id", "text").join(F.broadcast(chosen), "doc_id"))
             .where(~F.arrays_overlap("words", legal))
             .groupBy("doc_id").agg(F.min(F.struct("paragraph", "words")).alias("first")).select("first.words"))
    amid = [" ".join(r.words[:8]) for r in other.orderBy(F.xxhash64("words"), "words").limit(AMID).collect()]
    sentences = [(f, n) for f, group in NOTICES.items() for n in group] + [(UNKNOWN, n) for n in OTHER_USES]
    notices = [(f, text) for f, n in sentences for text in [n, n, n, *(f"{a} {n} {a}" for a in amid)]]
    rows = (spark.createDataFrame(notices, "family string, text string").select("family", tokens(F.col("text")).alias("words"))
            .unionAll(other.select(F.lit(UNKNOWN), "words")))

    pairs, triples = NGram(n=2, inputCol="words", outputCol="pairs"), NGram(n=3, inputCol="words", outputCol="triples")
    joined = SQLTransformer(statement="SELECT *, concat(pairs, triples) AS grams FROM __THIS__")
    grams = PipelineModel([pairs, triples, joined])
    alone = spark.createDataFrame(sentences, "family string, text string").select(tokens(F.col("text")).alias("words"))
    counted = CountVectorizer(inputCol="grams", outputCol="features", binary=True).fit(grams.transform(alone))
    features, families = PipelineModel([grams, counted]), [UNKNOWN, *NOTICES]
    number = F.array_position(F.array(*map(F.lit, families)), F.col("family")) - 1
    ready = features.transform(rows).select(
        number.cast("double").alias("label"), "features", F.pmod(F.xxhash64("words"), F.lit(5)).alias("part")).persist()
    try:
        classifier = LogisticRegression(maxIter=60, regParam=1e-3, elasticNetParam=0.2, family="multinomial").fit(
            ready.where("part > 0"))
        held = classifier.transform(ready.where("part = 0")).select(
            known().alias("known"), (F.col("label") > 0).cast("double").alias("label"))
        trust = IsotonicRegression(featuresCol="known", labelCol="label", predictionCol="probability").fit(held)
    finally:
        ready.unpersist()
    return LicenseModel(features, families, classifier, trust)


def known() -> Column:
    """The share that the classifier gives to all families together."""
    return 1 - vector_to_array("probability")[0]


def let(value: Column, then: Callable[[Column], Column]) -> Column:
    """``then`` of a value that is worked out once, however often it is used."""
    return F.transform(F.array(value), then)[0]


def word_pairs(words: Column) -> Column:
    """Each word with the one after it."""
    def of(words: Column) -> Column:
        count = F.greatest(F.size(words) - 1, F.lit(0))
        return F.zip_with(F.slice(words, 1, count), F.slice(words, 2, count), lambda a, b: F.concat(a, F.lit(" "), b))

    return let(words, of)


def tells(words: Column) -> Column:
    """Whether the words hold a pair that points to a notice."""
    return F.exists(word_pairs(words), lambda p: p.isin(TELLING_PAIRS))


def passages(text: Column) -> Column:
    """Each line of a text that holds words, alone and joined with the lines after
    it: an array of first and last (numbers of lines, from 0) and words.

    Lines are joined as far as a notice that begins in the first one can reach, and
    of joined lines only the words that it can reach are kept.
    """

    def from_line(line: Column, after: Column) -> Column:
        number, words = line["number"], line["words"]
        end = F.slice(words, F.greatest(F.size(words) - REACH + 1, F.lit(1)), REACH)
        alone = F.struct(number.alias("first"), number.alias("last"), words.alias("words"))
        return F.concat(F.array(alone), F.transform(F.array_distinct(after["number"]), lambda last: F.struct(
            number.alias("first"), last.alias("last"),
            F.concat(end, F.filter(after, lambda w: w["number"] <= last)["word"]).alias("words"))))

    def from_all(lines: Column) -> Column:
        def begin(line: Column) -> Column:
            return F.transform(F.slice(line["words"], 1, REACH),
                               lambda w: F.struct(line["number"].alias("number"), w.alias("word")))

        return F.flatten(F.transform(lines, lambda line, k: let(
            F.slice(F.flatten(F.transform(F.slice(lines, k + 2, REACH), begin)), 1, REACH),
            lambda after: from_line(line, after))))

    lines = F.transform(F.split(text, "\n"), lambda line, i: F.struct(i.alias("number"), tokens(line).alias("words")))
    return let(F.filter(lines, lambda line: F.size(line["words"]) > 0), from_all)


def likely_passages(documents: DataFrame) -> DataFrame:
    """The passages of ``documents`` (doc_id, text) that hold enough of any notice:
    document (a number for each row), doc_id, first, last and words."""
    notices = F.array(*(F.array(*map(F.lit, pairs)) for pairs in NOTICE_PAIRS))
    return (documents.where(tells(tokens(F.col("text"))))
            .select(F.monotonically_increasing_id().alias("document"), "doc_id", "text")
            .select("document", "doc_id", F.explode(passages(F.col("text"))).alias("passage"))
            .select("document", "doc_id", "passage.*").where(tells(F.col("words")))
            .where(let(word_pairs(F.col("words")), lambda pairs: F.exists(
                notices, lambda n: F.size(F.array_intersect(n, pairs)) >= CONFIRMED * F.size(n)))))


def without_overlaps(found: DataFrame) -> DataFrame:
    """One row for each notice of each document. Of passages that share a line, one
    that is a single line stays, else the most similar, else the shortest."""
    by_rank = F.struct((F.col("last") > F.col("first")).alias("joined"), (-F.col("similarity")).alias("unlike"),
                       (F.col("last") - F.col("first")).alias("more"), "first", "last", "family", "probability", "similarity")

    def add(kept: Column, new: Column) -> Column:
        shared = F.exists(kept, lambda k: (k["first"] <= new["last"]) & (new["first"] <= k["last"]))
        return F.when(new["joined"] & shared, kept).otherwise(F.concat(kept, F.array(new)))

    return (found.groupBy("document").agg(F.first("doc_id").alias("doc_id"), F.array_sort(F.collect_list(by_rank)).alias("all"))
            .select("doc_id", F.explode(F.aggregate("all", F.slice("all", 1, 0), add)).alias("notice"))
            .select("doc_id", F.col("notice.first").alias("paragraph"), "notice.family", "notice.probability", "notice.similarity"))


def find_licenses(documents: DataFrame, model: LicenseModel) -> DataFrame:
    """The paragraphs of ``documents`` (doc_id, text) that are licence notices.

    Returns doc_id, paragraph (the number of the line where it begins, from 0),
    family, probability and similarity, the share of the nearest notice's word pairs
    that the paragraph holds. Null and empty texts have no paragraphs. A row that is
    repeated has its notices repeated.
    """
    spark = documents.sparkSession
    place = ["document", "doc_id", "first", "last"]
    scored = model.classifier.transform(model.features.transform(likely_passages(documents)).select(*place, "pairs", "features"))
    family = F.array(*map(F.lit, model.families))[F.col("prediction").cast("int")]
    likely = (scored.select(*place, "pairs", family.alias("family"), known().alias("known"))
              .where((F.col("family") != UNKNOWN) & (F.col("known") > 0.5)))
    trusted = model.trust.transform(likely).where("probability >= 0.5")
    own = (spark.createDataFrame([(f, n) for f, group in NOTICES.items() for n in group], "family string, notice string")
           .select("family", word_pairs(tokens(F.col("notice"))).alias("pairs"))
           .groupBy("family").agg(F.collect_list("pairs").alias("notices")))
    nearest = F.expr("array_max(transform(notices, n -> size(array_intersect(n, pairs)) / size(array_distinct(n))))")
    return without_overlaps(trusted.join(F.broadcast(own), "family").withColumn("similarity", nearest)
                            .where(F.col("similarity") >= CONFIRMED))


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """All licence notices in all documents."""
    documents = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    return find_licenses(documents, fit_licenses(documents))
