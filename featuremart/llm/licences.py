"""Find licence notices in documents, paragraph by paragraph.

A multinomial logistic regression over word pairs tells the licence families and
an *unknown* class apart.  It is trained on the notices below and, for the
unknown class, on all paragraphs of the corpus, which also calibrate how
probable a licence must be.  What passes is compared with the notices of its
family: at least 80 % of a notice's five-word shingles must occur in the
paragraph, else the family is reported as unknown.

Only pairs that occur in a notice are features.  Paragraphs with the same of
them are the same to the model, so the corpus is read once and counted, and the
training passes over one weighted row for each such group.

Everything runs as DataFrame operations; each document is scored where it is
read, so no source or repeated notice can make a task heavy.

A paragraph is a line with a letter or digit.  Edge cases: NULL and empty texts
have none; repeated paragraphs and rows are each reported; very long paragraphs
are scored whole.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml import PipelineModel
from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import CountVectorizerModel, NGram
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from featuremart.llm.tables import saved

#: Standard notices by licence family.
NOTICES = {
    "apache-2.0": [
        "Licensed under the Apache License, Version 2.0.",
        "You may not use this file except in compliance with the License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0",
        "SPDX-License-Identifier: Apache-2.0",
    ],
    "mit": [
        "Released under the MIT License.",
        "Licensed under the MIT License.",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files",
        "SPDX-License-Identifier: MIT",
    ],
    "bsd": [
        "Released under the BSD 3-Clause License.",
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met",
        "SPDX-License-Identifier: BSD-3-Clause",
    ],
    "gpl-3.0": [
        "This work is licensed under the GNU General Public License, version 3.",
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation",
        "SPDX-License-Identifier: GPL-3.0-or-later",
    ],
    "mpl-2.0": [
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
        "SPDX-License-Identifier: MPL-2.0",
    ],
    "cc-by": ["Licensed under CC BY 4.0.", "This work is licensed under a Creative Commons Attribution 4.0 International License."],
    "cc-by-sa": ["Licensed under CC BY-SA 4.0.", "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License."],
    "cc-by-nc": ["Licensed under CC BY-NC 4.0.", "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License."],
    "all-rights-reserved": ["All rights reserved.", "Copyright. All rights reserved. No part of this work may be reproduced without written permission."],
}
UNKNOWN = "unknown"
_FAMILIES = [UNKNOWN, *NOTICES]
_WIDTH, _SIMILARITY = 5, 0.8
#: Weight in the training of each notice, and of all other paragraphs together.
_NOTICE_WEIGHT, _OTHER_WEIGHT = 20.0, 2000.0
#: One in so many paragraphs without a notice may pass as a likely licence; thresholds are multiples of 1 / _STEPS.
_PASSING, _STEPS = 2000, 1000


@dataclass(frozen=True)
class LicenceModel:
    """Trained classifier and the least probability of a licence."""

    features: PipelineModel
    classifier: LogisticRegressionModel
    least: float


def _words(text: Column) -> Column:
    return F.filter(F.split(F.lower(text), r"[^\p{L}\p{N}]+"), lambda w: w != "")


def _shingles(words: Column) -> Column:
    """Five-word shingles; fewer words are one shingle."""
    starts = F.sequence(F.lit(1), F.greatest(F.lit(1), F.size(words) - _WIDTH + 1))
    return F.array_distinct(F.transform(starts, lambda i: F.array_join(F.slice(words, i, _WIDTH), " ")))


def paragraphs(docs: DataFrame) -> DataFrame:
    """Lines with a word: doc_id, paragraph (line number from 0), text and words."""
    lines = docs.select("doc_id", F.posexplode(F.split("text", "\n")).alias("paragraph", "text"))
    return lines.withColumn("words", _words(F.col("text"))).where(F.size("words") > 0)


def _notices(docs: DataFrame) -> DataFrame:
    """The notices: label, notice, words and shingles."""
    rows = [(_FAMILIES.index(f), text) for f, texts in NOTICES.items() for text in texts]
    table = docs.sparkSession.createDataFrame(rows, "label int, notice string")
    return table.withColumn("words", _words(F.col("notice"))).withColumn("shingles", _shingles(F.col("words")))


def _similarity(words: Column, notice_shingles: Column) -> Column:
    """Share of a notice's shingles that occur in a paragraph."""
    found = F.filter(notice_shingles, lambda s: F.contains(F.concat(F.lit(" "), F.array_join(words, " "), F.lit(" ")), F.concat(F.lit(" "), s, F.lit(" "))))
    return F.size(found) / F.size(notice_shingles)


def _pairs(words: list[str]) -> list[str]:
    return [f"{a} {b}" for a, b in zip(words, words[1:])]


def _features(vocabulary: list[str]) -> PipelineModel:
    """Which pairs of the vocabulary a paragraph holds; none of the steps is fitted."""
    return PipelineModel([
        NGram(n=2, inputCol="words", outputCol="pairs"),
        CountVectorizerModel.from_vocabulary(vocabulary, inputCol="pairs", outputCol="features", binary=True),
    ])


def _threshold(licence: Column, others: DataFrame, notices: DataFrame) -> float:
    """Least probability that at most one in ``_PASSING`` other paragraphs reaches, at least 0.5; every notice reaches it."""
    steps = others.groupBy(F.floor(licence * _STEPS).alias("step")).agg(F.sum("n").alias("n")).collect()  # at most _STEPS + 1 rows
    allowed, least = sum(r.n for r in steps) / _PASSING, 0.5
    for r in sorted(steps, reverse=True):
        allowed -= r.n
        if allowed < 0:
            least = max(least, (r.step + 1) / _STEPS)
            break
    return min(least, notices.agg(F.min(licence)).first()[0])


def fit(docs: DataFrame) -> LicenceModel:
    """Train on the notices and on all paragraphs of the documents.

    Paragraphs with the pairs of a notice's shingle hold a notice or a part of
    one, and are no examples of the unknown class.
    """
    notices = _notices(docs)
    shingles = [_pairs(shingle.split(" ")) for r in notices.select("shingles").collect() for shingle in r.shingles]  # the list above
    vocabulary = sorted({pair for pairs in shingles for pair in pairs})
    features, place = _features(vocabulary), {pair: k for k, pair in enumerate(vocabulary)}
    counted = saved(features.transform(paragraphs(docs.select("doc_id", "text"))).groupBy("features").agg(F.count("*").alias("n")), "paragraph-pairs")
    held = vector_to_array("features")
    part = F.exists(F.lit([[place[p] for p in pairs] for pairs in shingles]), lambda s: F.forall(s, lambda k: F.get(held, k) > 0))
    others = saved(counted.where(~part), "other-pairs")
    total = others.agg(F.sum("n")).first()[0] or 1
    notices = features.transform(notices).select("label", "features", F.lit(_NOTICE_WEIGHT).alias("weight"))
    training = notices.union(others.select(F.lit(0), "features", _OTHER_WEIGHT / total * F.col("n")))
    classifier = LogisticRegression(weightCol="weight", regParam=1e-5, family="multinomial", maxIter=40).fit(training)
    licence = 1 - vector_to_array("probability")[0]
    return LicenceModel(features, classifier, _threshold(licence, classifier.transform(others), classifier.transform(notices)))


def find_notices(docs: DataFrame, model: LicenceModel) -> DataFrame:
    """One row per licence paragraph: doc_id, paragraph, family, probability, notice and similarity."""
    scored = model.classifier.transform(model.features.transform(paragraphs(docs.select("doc_id", "text"))))
    scored = scored.select("doc_id", "paragraph", "words", vector_to_array("probability").alias("p")).where(1 - F.col("p")[0] >= model.least)
    likely = F.slice("p", 2, len(NOTICES))
    place = F.array_position(likely, F.array_max(likely)).cast("int")
    notices = _notices(docs).select("label", F.struct("notice", "shingles")).collect()  # the list above
    option = lambda n: F.struct(F.lit(n.notice).alias("notice"), F.array(*map(F.lit, n.shingles)).alias("shingles"))
    options = F.array(*[F.array(*[option(n) for label, n in notices if label == k]) for k in range(1, len(_FAMILIES))])
    compared = F.transform(options[place - 1], lambda o: F.struct(_similarity(F.col("words"), o["shingles"]).alias("similarity"), o["notice"].alias("notice")))
    scored = scored.withColumn("best", F.array_max(compared))
    family = F.when(F.col("best.similarity") >= _SIMILARITY, F.array(*map(F.lit, NOTICES))[place - 1]).otherwise(F.lit(UNKNOWN))
    return scored.select("doc_id", "paragraph", family.alias("family"), F.element_at("p", place + 1).alias("probability"), "best.notice", "best.similarity")
