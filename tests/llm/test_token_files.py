"""Token files read back to the tokenizer's own ids."""

from __future__ import annotations

import os
import random

import numpy as np
import pytest
from tokenizers import Tokenizer

from featuremart.llm import jobs, token_files
from featuremart.llm.tables import new_store


@pytest.fixture(scope="module")
def definition():
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR is not set")
    return jobs.word_tokenizer()


@pytest.mark.parametrize("sizes", [[1], [5, 40_000, 31, 32, 33], [70_000, 16_384, 1]])
def test_blocks_decode_from_every_checkpoint(sizes):
    rng = np.random.default_rng(2)
    ids = np.minimum(rng.geometric(0.01, sum(sizes)), 900).astype(np.uint32) * 7
    ids[3:5] = 60_000  # a rare id
    seen, counts = np.unique(ids, return_counts=True)
    table = token_files.Frequencies(seen, counts)
    assert table.size.sum() == 1 << table.bits and table.size.min() >= 1
    blocks = token_files.encode_blocks(ids, np.array(sizes), table)
    assert [len(b[0]) for b in blocks] == [-(-n // (token_files.LANES * token_files.CHECKPOINT_STEPS)) for n in sizes]
    assert (token_files.decode_blocks(blocks, np.array(sizes), table) == ids).all()
    # one checkpoint alone gives its part of the block
    marks, states, words = blocks[-1]
    part = token_files.decode_blocks([(np.zeros(1, np.int64), states[-1:], words[marks[-1] :])], np.array([sizes[-1] - (len(marks) - 1) * token_files.LANES * token_files.CHECKPOINT_STEPS]), table)
    assert (part == ids[len(ids) - len(part) :]).all()


def test_coded_size_is_near_the_entropy():
    rng = np.random.default_rng(3)
    ids = np.minimum(rng.geometric(0.2, 60_000), 50).astype(np.uint32)
    seen, counts = np.unique(ids, return_counts=True)
    share = counts / counts.sum()
    (_, _, words), = token_files.encode_blocks(ids, np.array([len(ids)]), token_files.Frequencies(seen, counts))
    assert 32 * len(words) < 1.01 * len(ids) * -(share * np.log2(share)).sum()


def test_one_id_alone():
    ids = np.full(100, 5, dtype=np.uint32)
    table = token_files.Frequencies(np.array([5]), np.array([100]))
    assert (token_files.decode_blocks(token_files.encode_blocks(ids, np.array([100]), table), np.array([100]), table) == ids).all()


def test_round_trip_in_doc_id_order(spark, make_docs, definition):
    rng = random.Random(6)
    text = lambda n: " ".join(rng.choice(["The", "cat's", "über", "12a,", "<|endoftext|>", "don't!", "日本"]) for _ in range(n))
    rows = [(i * 3 % 400, text(rng.randint(0, 60))) for i in range(400)] + [(1000, None), (1001, ""), (1002, text(40_000)), (1003, "x"), (1003, "x"), (None, "no name")]
    docs = make_docs(rows).withColumnRenamed("source", "row")
    folder = new_store(spark, "files")
    token_files.write(docs, definition, folder, end_token=2)
    found = sorted(token_files.read(spark, folder).collect(), key=lambda r: r.start)
    names = [r.doc_id for r in found]
    assert names == [None, *sorted(r[0] for r in rows if r[0] is not None)]
    before = 0
    tokenizer, texts = Tokenizer.from_str(definition), dict(rows)
    for r in found:
        ids = np.frombuffer(r.ids, dtype="<u4").tolist()
        assert ids == tokenizer.encode(texts[r.doc_id] or "", add_special_tokens=False).ids + [2]
        assert (r.start, r.n_tokens) == (before, len(ids))
        before += len(ids)


def test_empty_table(spark, make_docs, definition):
    folder = new_store(spark, "files")
    token_files.write(make_docs([(1, "a")]).where("false"), definition, folder, end_token=2)
    assert token_files.read(spark, folder).count() == 0


def test_damaged_block_is_noticed(spark, make_docs, definition):
    folder = new_store(spark, "files")
    token_files.write(make_docs([(1, "some words to store " * 50)]), definition, folder, end_token=2)
    stored = spark.read.format("binaryFile").option("pathGlobFilter", "part-*").load(f"{folder}/blocks").where("length > 0").select("content").collect()
    broken = bytearray(b"".join(r.content for r in stored))
    broken[-3] ^= 1  # the last coded word, damaged for the test
    other = new_store(spark, "files")
    spark.read.parquet(f"{folder}/frequencies").write.parquet(f"{other}/frequencies")
    spark.createDataFrame([(broken[:-1],)], "x binary").selectExpr("cast(x as string)").write.text(f"{other}/blocks")
    with pytest.raises(Exception, match="checksum"):
        token_files.read(spark, other).collect()
