"""Leaked items against exact shingle containment of every pair."""

from __future__ import annotations

import random
import re

from featuremart.llm import decontaminate


def shingles(text: str | None) -> set:
    words = [w.strip(".,!?") for w in (text or "").lower().split()]
    words = [w for w in words if w]
    return {tuple(words[i : i + 5]) for i in range(len(words) - 4)}


def test_leaks_match_exact_containment(spark, make_docs, monkeypatch):
    monkeypatch.setattr(decontaminate, "BLOCK_SHINGLES", 300)
    rng = random.Random(7)
    text = lambda n: " ".join("".join(rng.choice("abcdeé") for _ in range(rng.randint(1, 4))) for _ in range(n))
    items = [(i, text(n)) for i, n in enumerate([5, 6, 15, 40, 80, 200, 30, 30])] + [(90, None), (91, ""), (92, "a b"), (2, items_text := text(25)), (93, items_text)]
    docs = [(i, text(50)) for i in range(20)]
    for i, (_, item) in enumerate(items[:9]):
        words = (item or "").split()
        docs.append((100 + i, f"{text(3000)}\n{(item or '').upper()}!\n{text(100)}"))
        changed = [*words[: len(words) // 2], "zz", *words[len(words) // 2 + 1 :]]  # one word replaced
        docs.append((200 + i, " ".join([text(20), *changed, text(20)])))
    docs += [(300, items_text), (301, None), (302, ""), (300, items_text)]
    want = sorted((d, i) for d, t in docs for i, x in items if shingles(x) and len(shingles(x) & shingles(t)) >= 0.8 * len(shingles(x)))
    table = spark.createDataFrame(items, "item_id long, text string")
    found = decontaminate.find_leaks(make_docs(docs), table).collect()
    assert sorted((r.doc_id, r.item_id) for r in found) == want and len(want) > 12
    clean = decontaminate.drop_leaks(make_docs(docs).withColumnRenamed("lang", "item_id"), table)
    assert clean.columns == ["doc_id", "text", "item_id", "source", "n_chars"]
    assert {r.doc_id for r in clean.collect()} == {d for d, _ in docs} - {d for d, _ in want}


def test_nothing_to_find(spark, make_docs):
    none = spark.createDataFrame([], "item_id long, text string")
    docs = make_docs([(1, "a b c d e f")])
    assert decontaminate.find_leaks(docs, none).count() == 0
    assert decontaminate.drop_leaks(docs, none).count() == 1
    items = spark.createDataFrame([(1, "a b c d e f")], none.schema)
    assert decontaminate.find_leaks(docs.where("false"), items).count() == 0
