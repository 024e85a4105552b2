"""Shards follow weights, grow with little movement and number their documents."""

from __future__ import annotations

import zlib
from collections import Counter

from featuremart.llm import sharding


def test_placement_and_growth(make_docs):
    rows = [(i, f"text ü {i}") for i in range(3000)] + [(5000, None), (5001, ""), (5002, "x" * 300_000), (5003, "same"), (5003, "same"), (None, "no id")]
    tree = sharding.even_tree()
    found = sharding.place(make_docs(rows).withColumnRenamed("lang", "shard"), tree, sharding.grown(tree)).collect()
    assert Counter((r.doc_id, r["size"], r.text_crc32) for r in found) == Counter((i, len((t or "").encode()) + 8, zlib.crc32((t or "").encode())) for i, t in rows)
    assert all(r.next_shard in (r.shard, 24) for r in found)
    assert 60 < sum(r.next_shard == 24 for r in found) < 190
    count = Counter(r.shard for r in found)
    assert set(count) == set(range(24)) and 70 < min(count.values()) and max(count.values()) < 190
    slots = {s: sorted(r.slot for r in found if r.shard == s) for s in count}
    assert all(slots[s] == list(range(count[s])) for s in count)


def test_changed_weight_moves_documents_only_through_its_subtree(make_docs):
    docs = make_docs([(i, "t") for i in range(4000)])
    tree = sharding.even_tree()
    heavier = {r: {k: dict(s) for k, s in racks.items()} for r, racks in tree.items()}
    heavier["region0"]["rack0.0"][0] = 3.0
    moved = [(r.shard, r.next_shard) for r in sharding.place(docs, tree, heavier).collect() if r.shard != r.next_shard]
    assert moved and all(b < 8 for _, b in moved)
    assert not any(a < 4 and b != 0 for a, b in moved)


def test_empty_table(make_docs):
    assert sharding.place(make_docs([(1, "a")]).where("false"), sharding.even_tree()).count() == 0
