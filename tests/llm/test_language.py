"""Cross-parsing against a brute-force parse, and accuracy on held-out documents."""

from __future__ import annotations

import os
import random

import pyarrow as pa
from pyspark.sql import functions as F

from featuremart.llm import language


def plain_phrases(text: str, sample: str) -> int:
    count, i = 0, 0
    while i < len(text):
        n = 1
        while i + n < len(text) and text[i : i + n + 1] in sample:
            n += 1
        count, i = count + 1, i + n
    return count


def test_phrases_match_brute_force():
    rng = random.Random(3)
    word = lambda letters: "".join(rng.choice(letters) for _ in range(rng.randint(1, 5)))
    samples = {"x": [" ".join(word("abc") for _ in range(300))], "y": [" ".join(word("bcd") for _ in range(300))]}
    model = language.build_model(samples)
    texts = [" ".join(word("abcd") for _ in range(n)) for n in (1, 2, 10, 30, 40)]
    counts, _ = language.phrases(pa.array(texts), model)
    for i, text in enumerate(texts):
        text = text[:256]
        assert len(texts[i]) <= 256
        assert counts[i].tolist() == [plain_phrases(text, samples["x"][0]), plain_phrases(text, samples["y"][0])]


def test_odd_texts(make_docs):
    docs = make_docs([(1, "ab ab ba", "x"), (2, "cd dc cd", "y"), (3, "ba ab", None), (4, None, "x"), (5, "", "x"), (6, "12 !?", "y"), (7, "CD " * 50_000, "x"), (3, "ba ab", None)])
    model = language.learn(docs.where("doc_id < 3"))
    rows = sorted((r.doc_id, r.lang_pred) for r in language.identify(docs, model).collect())
    assert rows == [(1, "x"), (2, "y"), (3, "x"), (3, "x"), (4, "und"), (5, "und"), (6, "und"), (7, "y")]
    kept = language.keep_identified(docs.withColumnRenamed("source", "score"), model)
    assert kept.columns == ["doc_id", "text", "lang", "score", "n_chars"]
    assert sorted((r.doc_id, r.lang) for r in kept.collect()) == [(1, "x"), (2, "y"), (3, "x"), (3, "x"), (7, "y")]
    nothing = language.learn(docs.where("false"))
    assert {r.lang_pred for r in language.identify(docs, nothing).collect()} == {"und"}
    assert language.identify(docs.where("false"), model).count() == 0


def test_accuracy_on_held_out_documents(spark, sf_medium):
    docs = spark.read.parquet(os.path.join(sf_medium, "documents.parquet"))
    model = language.learn(docs.where("doc_id % 4 <> 1"))
    held = docs.where("doc_id % 4 = 1 AND length(text) > 40").select("doc_id", "lang")
    right = language.identify(docs, model).join(held, "doc_id").agg(F.avg((F.col("lang_pred") == F.col("lang")).cast("int"))).first()[0]
    assert right > 0.98
