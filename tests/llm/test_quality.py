"""Quality rules against a plain Python version, and on invented good and bad text."""

from __future__ import annotations

import random
import re
import tracemalloc
from collections import Counter

import numpy as np
import pyarrow as pa

from featuremart.llm import arrow_text, quality

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def plain_stats(text: str) -> dict:
    words = WORD.findall(text)
    windows = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
    count = Counter(windows)
    inside = {i + k for i, w in enumerate(windows) if count[w] > 1 for k in range(5)}
    lines = [x for x in text.split("\n") if WORD.search(x)]
    return {
        "n_words": len(words), "word_chars": sum(map(len, words)), "n_symbols": sum(c in "#*$%&|<>" for c in text),
        "n_dup_lines": len(lines) - len(set(lines)), "n_repeat_words": len(inside),
    }


def odd_texts() -> list[str]:
    rng = random.Random(5)
    pool = ["a", "bb", "é#", "|", "x*y", "ü ü", " ", "z"]
    made = ["".join(rng.choice(pool) + rng.choice([" ", "\n", "\t", "\x0b", " \r\n", "  "]) for _ in range(rng.randint(0, 90))) for _ in range(200)]
    return ["", " ", "\n\n", "one", *made, "go on and on now " * 5000, "w" * 100_000]


def test_counts_match_plain_version():
    texts = odd_texts()
    found = quality.text_stats(pa.array(texts))
    for i, text in enumerate(texts):
        assert {k: int(v[i]) for k, v in found.items()} == plain_stats(text), text[:80]


def test_sliced_batches_count_the_same():
    texts = odd_texts()
    whole, part = quality.text_stats(pa.array(texts)), quality.text_stats(pa.array(["skipped # text", *texts]).slice(1))
    assert all((whole[k] == part[k]).all() for k in whole)


def invented(rng: random.Random, n: int) -> str:
    return " ".join("".join(rng.choice(["the", "an", "er", "on", "re"]) for _ in range(rng.randint(1, 3))) for _ in range(n))


def test_junk_goes_and_clean_text_stays(spark, make_docs):
    rng = random.Random(1)
    good = [(i, invented(rng, 60)) for i in range(80)]
    junk = [(i, invented(rng, 60).replace(" ", "*** ")) for i in range(100, 115)]  # made-up junk with a symbol after each word
    docs = make_docs(good + junk + [(200, None), (201, ""), (202, "too short")])
    labels = spark.createDataFrame([(i, 1, 0) for i in range(0, 80, 2)] + [(100, 0, 0)], "doc_id long, quality int, toxic int")
    weights = quality.fit(docs, labels)
    rows = {r.doc_id: r for r in quality.score_documents(docs, weights).collect()}
    assert len(rows) == 98
    assert all(rows[i].kept for i, _ in good)
    assert not any(rows[i].kept for i, _ in junk)
    assert all(rows[i].base_failed and not rows[i].kept for i in (200, 201, 202))
    kept = quality.keep_good(docs.withColumnRenamed("n_chars", "kept"), weights)
    assert kept.columns == ["doc_id", "text", "lang", "source", "kept"]
    assert {r.doc_id for r in kept.collect()} == {i for i, _ in good}


def test_one_insult_in_a_long_text_is_enough(spark, make_docs):
    rng = random.Random(3)
    rows = [(i, invented(rng, 600)) for i in range(160)]
    for i in range(0, 160, 4):  # made-up toxic text: one insult in normal prose
        words = rows[i][1].split(" ")
        words[rng.randrange(600)] = "scumbag"
        rows[i] = (i, " ".join(words))
    docs = make_docs(rows)
    labels = spark.createDataFrame([(i, 1, int(i % 4 == 0)) for i in range(120)], "doc_id long, quality int, toxic int")
    weights = quality.fit(docs, labels)
    rules = quality.calibrated(docs, labels, weights)
    assert {r.doc_id for r in quality.keep_good(docs, weights, rules).collect()} == {i for i in range(160) if i % 4}


def test_worst_window_matches_plain_version():
    rules = quality.QualityRules()
    weights = np.random.default_rng(2).normal(size=rules.buckets)
    texts = odd_texts()[:-2]
    found = quality.ratios(pa.array(texts), weights, rules)[1]
    for i, text in enumerate(texts):
        grams = quality._grams(pa.array([text]), rules)[0][: max(0, len(text.encode()) - rules.gram + 1)]
        values = weights[grams]
        windows = [values[k : k + rules.window].mean() for k in range(max(1, len(values) - rules.window + 1))] if len(values) else [0]
        assert abs(found[i] - min(windows)) < 1e-6


def test_a_large_batch_is_judged_in_little_memory():
    rng = random.Random(4)
    rules = quality.QualityRules()
    texts = pa.array([invented(rng, 1000) for _ in range(200)] * 10)
    batch = pa.RecordBatch.from_arrays([texts], names=["text"])
    assert batch.nbytes > 8 << 20
    tracemalloc.start()
    judged = sum(len(quality.verdicts(part.column("text"), np.zeros(rules.buckets), rules)["kept"]) for part in arrow_text.steps(iter([batch]), "text"))
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert judged == len(texts)
    assert peak < 100 << 20


def test_no_labels_and_no_documents(spark, make_docs):
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    docs = make_docs([(1, "some words " * 3 + "that are all different from each other here"), (1, None)])
    weights = quality.fit(docs, labels)
    assert abs(weights).max() == 0
    assert quality.calibrated(docs, labels, weights) == quality.QualityRules()
    assert quality.score_documents(docs, weights).count() == 2
    empty = docs.where("false")
    assert quality.score_documents(empty, quality.fit(empty, labels)).count() == 0
