"""Fingerprints and groups against a brute-force search over all pairs."""

from __future__ import annotations

import random
import re

import numpy as np
import xxhash

from featuremart.llm import components, neardup

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def plain_print(text: str | None, width: int) -> int:
    words = WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    shingles = [" ".join(words[i : i + width]) for i in range(len(words) - width + 1)] or ([" ".join(words)] if words else [])
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def plain_groups(prints: dict[int, int]) -> dict[int, int]:
    root = {i: i for i in prints}

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    ids = sorted(prints)
    for x in ids:
        for y in ids:
            if x < y and (prints[x] ^ prints[y]).bit_count() <= 4:
                a, b = sorted((find(x), find(y)))
                root[b] = a
    return {i: find(i) for i in ids}


def test_groups_match_brute_force(make_docs):
    rng = random.Random(2)
    word = lambda: "".join(rng.choice("aBcdé") for _ in range(rng.randint(1, 6)))
    rows = []
    for g in range(12):
        words = [word() for _ in range(300)]
        for _ in range(rng.randint(1, 12)):
            rows.append((len(rows) + 10, " ".join(words)))
            words[rng.randrange(300)] = word()  # each copy differs from the one before it by a word
    rows += [(1, None), (2, ""), (3, " \n"), (4, "one"), (5, "ONE"), (6, "a b c"), (7, "a  b\tc"), (8, "x " * 40_000)]
    want = {i: plain_print(t, 4) for i, t in rows}
    groups = plain_groups(want)
    found = {r.doc_id: r for r in neardup.near_duplicates(make_docs(rows)).collect()}
    assert {i: r.fingerprint for i, r in found.items()} == {i: f"{p:016x}" for i, p in want.items()}
    assert {i: r.component_id for i, r in found.items()} == groups
    assert len(set(groups.values())) < len(rows) - 20
    kept = neardup.keep_one_of_each(make_docs(rows).withColumnRenamed("lang", "component_id"))
    assert kept.columns == ["doc_id", "text", "component_id", "source", "n_chars"]
    assert {r.doc_id for r in kept.collect()} == set(groups.values())


def test_rows_with_a_shared_or_missing_id_are_removed_too(make_docs):
    rng = random.Random(6)
    a, b, c, d = (" ".join("".join(rng.choice("abcde") for _ in range(5)) for _ in range(40)) for _ in range(4))
    rows = [(1, a), (1, a), (1, a), (None, a), (5, a), (1, b), (None, c), (None, c), (7, d), (None, d)]
    kept = neardup.keep_one_of_each(make_docs(rows).withColumnRenamed("lang", "row_id"))
    assert kept.columns == ["doc_id", "text", "row_id", "source", "n_chars"]
    assert sorted(((r.doc_id or 0, r.text) for r in kept.collect())) == sorted([(1, a), (1, b), (0, c), (7, d)])


def test_empty_table(make_docs):
    docs = make_docs([(1, "a")]).where("false")
    assert neardup.near_duplicates(docs).count() == 0
    assert neardup.keep_one_of_each(docs).count() == 0


def test_large_shards_are_divided_without_losing_links(spark, monkeypatch):
    monkeypatch.setattr(neardup, "_SHARD", 60)
    rng = np.random.default_rng(4)
    centre = rng.integers(0, 1 << 63, 3, dtype=np.uint64)
    prints = {int(c) ^ sum(1 << int(b) for b in rng.choice(64, rng.integers(0, 9), replace=False)) for c in centre for _ in range(400)}
    rows = [(int(np.uint64(p).view(np.int64)),) for p in prints]
    links = neardup.near_links(spark.createDataFrame(rows, "print long"))
    assert links.count() < 60 * len(rows)
    found = {r.node: r.root for r in components.connected(links).collect()}
    want = plain_groups({p[0]: p[0] & (1 << 64) - 1 for p in rows})
    assert {n: found.get(n, n) for n in want} == want


def test_components_of_a_long_chain(spark):
    n = 60
    order = np.random.default_rng(1).permutation(n).tolist()
    links = spark.createDataFrame(list(zip(order, order[1:])) + [(1000, 1001), (1001, 1001)], "a long, b long")
    found = {r.node: r.root for r in components.connected(links).collect()}
    assert found == {i: 0 for i in range(n)} | {1000: 1000, 1001: 1000}
