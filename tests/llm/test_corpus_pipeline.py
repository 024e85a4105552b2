"""The whole pipeline keeps clean documents and drops the planted ones."""

from __future__ import annotations

import os
import random

import pytest

import corpus_pipeline


def test_pipeline(spark, make_docs, tmp_path):
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR is not set")
    rng = random.Random(11)
    text = lambda n: " ".join("".join(rng.choice(["the", "an", "er", "on", "re"]) for _ in range(rng.randint(1, 4))) for _ in range(n))
    item = text(30)
    clean = [(i, text(80), "en", "s") for i in range(60)]
    rows = [*clean, (100, clean[0][1], "en", "s"), (101, f"{text(50)} {item} {text(50)}", "en", "s"), (102, None, "en", "s"), (103, "1 2 3 4 5 6 7 8 9 10 11 12", "en", "s")]
    make_docs(rows).write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(i, 1, 0) for i in range(60)], "doc_id long, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    assert {r.doc_id for r in corpus_pipeline.run(spark, str(tmp_path)).collect()} == {r[0] for r in clean}
