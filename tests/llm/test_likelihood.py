"""Scores against a plain recomputation, slopes against differences, and word order against shuffled text."""

from __future__ import annotations

import math
import random
import zlib

import numpy as np
import pytest

from featuremart.llm import likelihood


@pytest.fixture(scope="module")
def trained(make_docs):
    """A model of sentences whose words follow each other in a fixed order, and some of the sentences."""
    rng = random.Random(8)
    words = [f"w{chr(97 + k)}" for k in range(20)]

    def text():
        k = rng.randrange(20)
        return " ".join(words[(k := (k + rng.choice([1, 2])) % 20)] for _ in range(100)) + "."

    rows = [(i, text()) for i in range(4000)]
    return likelihood.train(make_docs(rows)), rows[:100]


def by_hand(text: str, model: likelihood.LanguageModel) -> tuple[int, float]:
    """Number of tokens and log-likelihood, one token and one probability at a time."""
    tokens = []
    for token in likelihood._tokens(text.lower()):
        if token in model.frequent:
            tokens.append(model.frequent.index(token))
        else:
            tokens += [likelihood.VOCABULARY - 1 - zlib.crc32(token[i : i + 8].encode()) % likelihood.PIECES for i in range(0, len(token), 8)]
    w, total = model.weights, 0.0
    share = lambda logits, k: math.exp(logits[k]) / sum(map(math.exp, logits))
    for i, token in enumerate(tokens):
        hidden = w["hidden"].astype(float)
        near = [j for j in range(i - likelihood.SIDE, i + likelihood.SIDE + 1) if j != i]
        for part, j in zip(w["window"], near):
            hidden = hidden + w["embedding"][tokens[j] if 0 <= j < len(tokens) else likelihood.VOCABULARY] @ part
        hidden = np.tanh(hidden)
        group, member = divmod(token, likelihood.MEMBERS)
        total += math.log(share(hidden @ w["classes"] + w["class_bias"], group))
        total += math.log(share(hidden @ w["members"][group] + w["member_bias"][group], member))
    return len(tokens), total


def test_scores_match_plain_recomputation(make_docs, trained):
    model, known = trained
    texts = [known[0][1], "Wa, wb!  Émigrés\tincomprehensibilities\n", "wa", None, "", " \n", "x" * 100_000, "wa wb " * 30_000, "wa"]
    docs = make_docs(list(enumerate(texts))).withColumnRenamed("lang", "n_tokens").withColumnRenamed("source", "log_likelihood")
    found = {r.doc_id: r for r in likelihood.score(docs, model).collect()}
    for i in (0, 1, 2, 8):
        n, total = by_hand(texts[i], model)
        assert found[i].n_tokens == n and found[i].log_likelihood == pytest.approx(total, abs=1e-3 * n)
    assert all(found[i].n_tokens == found[i].log_likelihood == 0 and found[i].mean_log_likelihood is None for i in (3, 4, 5))
    assert found[6].n_tokens == 12_500 and found[7].n_tokens == 60_000 and len(found) == len(texts)


def test_slopes_match_differences():
    rng = np.random.default_rng(3)
    weights = {name: rng.normal(0, 0.3, shape) for name, shape in likelihood._SHAPES.items()}
    edge = [likelihood.VOCABULARY] * likelihood.SIDE
    stretch = np.array([*edge, 5, 70, 5, 900, *edge, 70, 6, *edge])
    found = likelihood.slopes(weights, stretch)
    places = {"embedding": (70, 2), "window": (1, 3, 4), "hidden": (7,), "classes": (3, 1), "class_bias": (0,), "members": (1, 5, 6), "member_bias": (0, 5)}
    for name, place in places.items():
        values = []
        for step in (1e-2, -1e-2):
            moved = weights | {name: weights[name].copy()}
            moved[name][place] += step
            values.append(likelihood.log_probabilities(moved, stretch).sum(dtype=float))
        assert found[name][place] == pytest.approx((values[1] - values[0]) / 2e-2, abs=2e-3), name


def test_text_scores_above_its_shuffled_words(make_docs, trained):
    model, known = trained
    rng = random.Random(9)
    shuffled = [(1000 + i, " ".join(rng.sample(t.split(), len(t.split())))) for i, t in known]
    found = {r.doc_id: r.mean_log_likelihood for r in likelihood.score(make_docs(known + shuffled), model).collect()}
    assert sum(found[i] > found[1000 + i] for i, _ in known) >= 95
    assert sum(found[i] for i, _ in known) / len(known) > -2.6  # by frequency alone a token would have -3.0


def test_averages_weigh_learners_by_tokens(spark, monkeypatch):
    monkeypatch.setattr(likelihood, "_SHAPES", {"a": (2,), "b": (1,)})
    value = lambda *x: np.array(x, dtype=np.float32).tobytes()
    rows = [(name, k, float(k % 3 + 1), value(*[k] * size)) for k in range(150) for name, size in (("a", 2), ("b", 1))]
    found = likelihood._averaged(spark.createDataFrame(rows, "name string, learner long, n double, value binary"), 150)
    want = np.average(range(150), weights=[k % 3 + 1 for k in range(150)])
    assert np.allclose(found["a"], [want] * 2) and np.allclose(found["b"], want)


def test_texts_are_read_twice(spark, make_docs):
    docs = make_docs([(i, f"wa wb wc {i}, unforgettable.") for i in range(200)] + [(200, None), (201, "")])
    read = spark.sparkContext.accumulator(0)

    def watched(batches):
        for batch in batches:
            read.add(batch.num_rows)
            yield batch

    corpus = likelihood.tokenized(docs.mapInArrow(watched, docs.schema))
    model = likelihood.train(corpus)
    found = {r.doc_id: (r.n_tokens, r.log_likelihood) for r in likelihood.score(corpus, model).collect()}
    assert read.value == 2 * 202 == 2 * len(found)
    for r in likelihood.score(docs, model).collect():
        assert found[r.doc_id] == (r.n_tokens, pytest.approx(r.log_likelihood, abs=1e-4))
    with pytest.raises(ValueError):
        likelihood.score(corpus, likelihood.LanguageModel(["other"], model.weights))


def test_empty_table(make_docs):
    docs = make_docs([(1, "a")]).where("false")
    assert likelihood.score(docs, likelihood.train(docs)).count() == 0
