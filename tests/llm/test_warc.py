"""Pages read back from deduplicated archives."""

from __future__ import annotations

import base64
import hashlib
from collections import Counter

import pytest

from featuremart.llm import warc
from featuremart.llm.tables import new_store

PAGES = "page_id long, url string, html string, size int"


@pytest.mark.parametrize("least", [0, 6])
def test_round_trip(spark, least):
    hard = "WARC/1.1\r\n\r\nContent-Length: 5\r\n\r\n\r\n"  # made up to look like a record
    rows = [(1, "http://a/1", "<p>same"), (9, "http://a/9", "<p>same"), (5, "http://a/5", "<p>same"), (5, "http://a/5", "<p>same"), (2, "http://b/ x\n", hard), (3, None, None), (4, "u", ""), (6, "u", "ü" * 70_000), (7, "u", "one"), (8, "v", "one"), (-12, "w", "other"), (30, "z", "twice!"), (30, "z", "twice!"), (None, "n", "no id at all")]
    folder = new_store(spark, "warc-test")
    warc.write_archives(spark.createDataFrame([(*r, 1) for r in rows], PAGES).repartition(3), folder, min_bytes=least)
    found = warc.read_archives(spark, folder, with_payload=True).collect()
    want, groups = Counter(), {}
    for i, _, html in rows:
        groups.setdefault((html or "").encode(), []).append(i)
    for body, ids in groups.items():
        key = (len(body), base64.b32encode(hashlib.sha1(body).digest()).decode())
        ids.sort(key=lambda i: (i is not None, i))
        for k, i in enumerate(ids):
            first = len(body) < least or k == len(ids) - 1
            want[(i, *key, "response" if first else "revisit", None if first else ids[-1])] += 1
    assert Counter((r.page_id, r.payload_bytes, r.payload_digest, r.record_type, r.refers_to) for r in found) == want
    assert all(bytes(r.payload) in groups for r in found if r.record_type == "response")


def test_empty_table(spark):
    folder = new_store(spark, "warc-test")
    warc.write_archives(spark.createDataFrame([], PAGES), folder)
    assert warc.read_archives(spark, folder).count() == 0
