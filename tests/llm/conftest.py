"""Small tables for the corpus operators."""

from __future__ import annotations

import os

import pytest

ROOT = os.path.dirname(os.path.dirname(os.path.dirname(os.path.abspath(__file__))))
os.environ["PYTHONPATH"] = os.pathsep.join(p for p in (ROOT, os.environ.get("PYTHONPATH")) if p)

DOCUMENTS = "doc_id long, text string, lang string, source string, n_chars long"


@pytest.fixture(scope="session")
def make_docs(spark):
    """Documents from (doc_id, text[, lang[, source]]) rows."""

    def make(rows):
        filled = [(*r, *[None] * (4 - len(r)), len(r[1]) if r[1] else None) for r in rows]
        return spark.createDataFrame(filled, DOCUMENTS).repartition(3)

    return make
