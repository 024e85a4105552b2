"""Licence notices planted among ordinary paragraphs."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from featuremart.llm import licences


def test_planted_notices(make_docs):
    rng = random.Random(12)
    line = lambda: " ".join("".join(rng.choice(["the", "an", "er", "on", "li"]) for _ in range(rng.randint(1, 3))) for _ in range(rng.randint(1, 25)))
    rows, want = [], {}
    notices = [(f, t) for f, texts in licences.NOTICES.items() for t in texts]
    for i in range(120):
        lines = [line() for _ in range(8)]
        if i % 3 == 0:
            family, text = notices[i // 3 % len(notices)]
            lines.insert(i % 8, text.upper() if i % 2 else text)
            want[(i, i % 8)] = family
        rows.append((i, "\n".join(lines)))
    rows += [(500, None), (501, ""), (502, "\n \n"), (503, "word " * 50_000), (504, "Released under the MIT License."), (504, "Released under the MIT License.")]
    docs = make_docs(rows).withColumnRenamed("lang", "label")
    found = licences.find_notices(docs, licences.fit(docs)).where("family <> 'unknown'").collect()
    assert {(r.doc_id, r.paragraph): r.family for r in found} == want | {(504, 0): "mit"}
    assert len(found) == len(want) + 2
    assert all(r.similarity >= 0.8 and r.notice in licences.NOTICES[r.family] for r in found)


def test_empty_table(make_docs):
    docs = make_docs([(1, "a")]).where("false")
    assert licences.find_notices(docs, licences.fit(docs)).count() == 0


def test_every_paragraph_counts_whatever_its_id(make_docs):
    rng = random.Random(5)
    pairs = [pair for texts in licences.NOTICES.values() for text in texts for pair in zip(text.lower().split(), text.lower().split()[1:])]
    texts = [" ".join(w for pair in rng.sample(pairs, 2) for w in pair) for _ in range(1500)]
    one, other = (licences.fit(make_docs([(first + i, text) for i, text in enumerate(texts)])) for first in (0, 10_000))
    assert abs(one.classifier.coefficientMatrix.toArray() - other.classifier.coefficientMatrix.toArray()).max() < 1e-3
    assert abs(one.least - other.least) < 2e-3


def test_threshold_counts_every_other_paragraph(spark):
    notices = spark.createDataFrame([(0.98,), (0.999,)], "p double")
    others = lambda high: spark.createDataFrame([(0.1, 40_000 - high), (0.7, high - 5), (0.9004, 5)], "p double, n long")
    least = lambda high: licences._threshold(F.col("p"), others(high), notices)
    assert least(20) == 0.5 and abs(least(21) - 0.701) < 1e-9
    assert licences._threshold(F.col("p"), spark.createDataFrame([(0.9995, 9)], "p double, n long"), notices) == 0.98
