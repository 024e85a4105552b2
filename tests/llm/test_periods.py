"""Runs compared with a search of every stretch and every period."""

from __future__ import annotations

import random

import pytest

from featuremart.llm import jobs, periods


def all_runs(words: list[str], min_length: int) -> list[tuple[int, int, int]]:
    """Every run by trying each period, keeping the smallest of each stretch."""
    found = {}
    for q in range(1, len(words) // 2 + 1):
        i = 0
        while i + q < len(words):
            j = i
            while j + q < len(words) and words[j] == words[j + q]:
                j += 1
            if j - i + q >= max(min_length, 2 * q):
                found.setdefault((i, j - i + q), q)
            i = max(j, i + 1)
    return sorted((s, n, q) for (s, n), q in found.items())


def without_copies(words: list[str], runs: list[tuple[int, int, int]]) -> str:
    dropped = {i for s, n, q in runs for i in range(s + q, s + n)}
    return " ".join(w for i, w in enumerate(words) if i not in dropped)


def made_up_texts() -> list[str | None]:
    rng = random.Random(4)
    word = lambda k: rng.choice("abcdefgh"[:k])
    texts = [" ".join(word(k) for _ in range(rng.randint(0, 90))) for k in (1, 2, 2, 2, 3, 4) for _ in range(25)]
    for _ in range(60):  # a repeated phrase between other words
        phrase = [word(8) for _ in range(rng.randint(1, 40))]
        copies = (phrase * 6)[: rng.randint(len(phrase), 6 * len(phrase))]
        texts.append(" ".join([word(8) for _ in range(rng.randint(0, 30))] + copies + [word(8) for _ in range(rng.randint(0, 30))]))
    twos = [bin(i).count("1") % 2 for i in range(700)]  # squares everywhere, no word three times in a row
    fib = ["a", "ab"]
    while len(fib[-1]) < 500:
        fib.append(fib[-1] + fib[-2])
    return [*texts, " ".join("xy"[t] for t in twos), " ".join(fib[-1]), "same " * 1500, "\t one\ntwo \r\n" * 9, "", "  \n", None, "ein Wort ü " * 7]


@pytest.mark.parametrize("min_length", [2, 12, 30])
def test_all_runs_are_found(make_docs, min_length):
    texts = made_up_texts()
    found = {r.doc_id: r for r in periods.find_runs(make_docs(list(enumerate(texts))), min_length).collect()}
    assert len(found) == len(texts)
    for i, text in enumerate(texts):
        words = [w for w in (text or "").replace("\n", " ").replace("\t", " ").replace("\r", " ").split(" ") if w]
        runs = all_runs(words, min_length)
        assert [tuple(r) for r in found[i].runs] == runs
        assert found[i].collapsed == without_copies(words, runs)


def test_summary_names_the_longest_run(make_docs):
    rows = [(1, "a b c d " * 3 + "x y " * 6), (2, "no run here"), (3, None), (3, None)]
    found = sorted(jobs.run_summary(periods.find_runs(make_docs(rows))).collect(), key=lambda r: r.doc_id)
    assert [(r.doc_id, r.n_runs, r.start, r.length, r.period, r.exponent_milli) for r in found] == [(1, 2, 0, 12, 4, 3000), (2, 0, None, None, None, None), (3, 0, None, None, None, None), (3, 0, None, None, None, None)]
    empty = "e3b0c44298fc1c149afbf4c8996fb92427ae41e4649b934ca495991b7852b855"
    assert found[1].runs_sha256 == empty != found[0].runs_sha256
    assert found[2].collapsed_sha256 == empty != found[1].collapsed_sha256


def test_empty_table_and_clashing_columns(make_docs):
    docs = make_docs([(1, "la " * 20)]).selectExpr("doc_id", "text", "1 as runs", "2 as collapsed", "3 as start")
    assert periods.find_runs(docs).collect()[0].collapsed == "la"
    assert periods.find_runs(docs.where("false")).count() == 0
