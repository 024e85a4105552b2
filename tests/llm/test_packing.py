"""Packed sequences read back to the documents' own token ids."""

from __future__ import annotations

import os
import random
from collections import Counter
from fractions import Fraction

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from featuremart.llm import jobs, packing


@pytest.fixture(scope="module")
def definition():
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR is not set")
    return jobs.word_tokenizer()


def restored(pieces) -> dict:
    """Ids by document; checks that sequences have no gap or overlap."""
    out, filled = {}, {}
    for p in sorted(pieces, key=lambda p: (p.sequence_id, p.offset)):
        assert filled.get(p.sequence_id, 0) == p.offset
        filled[p.sequence_id] = p.offset + p.length
        out.setdefault(p.doc_id, {})[p.start] = bytes(p.ids)
        assert len(p.ids) == 4 * p.length
    sizes = [filled[k] for k in range(len(filled))]
    assert all(n == 64 for n in sizes[:-1])
    for parts in out.values():
        at = 0
        for start in sorted(parts):
            assert start == at
            at += len(parts[start]) // 4
    return {d: np.frombuffer(b"".join(parts[s] for s in sorted(parts)), dtype="<u4").tolist() for d, parts in out.items()}


def test_round_trip_and_mixture(make_docs, definition):
    rng = random.Random(9)
    word = lambda: rng.choice(["The", "cat's", "über", "12a,", "<|endoftext|>", "İx", "ét", "x y", "—", "don't!", "".join(rng.choice("abcdef") for _ in range(6))])
    text = lambda n: "".join(word() + rng.choice([" ", "\n", "  ", "\t"]) for _ in range(n))
    rows = [(i, text(rng.randint(0, 60)), None, rng.choice("aaaab")) for i in range(150)] + [(900, None), (901, ""), (902, text(9000), None, "a")]
    pieces = packing.pack(make_docs(rows), definition, window=64, chunk=16).collect()
    tokenizer = Tokenizer.from_str(definition)
    assert restored(pieces) == {r[0]: tokenizer.encode(r[1] or "", add_special_tokens=False).ids + [1] for r in rows}
    source = {r[0]: r[3] if len(r) > 3 else "" for r in rows}
    share = Counter()
    for p in pieces:
        share[source[p.doc_id]] += p.length
    goal, packed = share["b"] / sum(share.values()), Counter()
    for p in sorted(pieces, key=lambda p: (p.sequence_id, p.offset)):
        packed[source[p.doc_id]] += p.length
        assert abs(packed["b"] - goal * sum(packed.values())) <= 3 * 16


def test_target_shares(make_docs, definition):
    docs = make_docs([(i, "one two three four five", None, "ab"[i % 2]) for i in range(400)])
    pieces = packing.pack(docs, definition, window=64, chunk=16, shares={"a": 3, "b": 1}).collect()
    early = Counter()
    for p in pieces:
        if p.sequence_id < 15:
            early[p.doc_id % 2] += p.length
    assert abs(early[0] / sum(early.values()) - 0.75) < 0.03
    assert len(restored(pieces)) == 400


def test_every_source_keeps_its_own_queue(make_docs, definition):
    docs = make_docs([(i, "one two three " * (1 + i % 3), None, f"s{i}") for i in range(1500)] + [(9000 + i, "four five", None, "s7") for i in range(40)])
    tokens = packing.encoded(docs, definition)
    assert tokens.select("queue").distinct().count() == 1500
    assert len(restored(packing.pack(docs, definition, window=64, chunk=16).collect())) == 1540


def test_schedule_serves_chunks_by_their_due_time():
    rng = random.Random(4)
    queues = sorted((rng.choice([1, 2, 3, 6]), rng.choice([5, 16, 40, 41, 90])) for _ in range(60))
    schedule = packing.Schedule([(w, n, c) for (w, n), c in Counter(queues).items()], chunk=16)
    seen, chunks = Counter(), []
    for rank, (weight, tokens) in enumerate(queues):
        turn = seen[weight, tokens]
        seen[weight, tokens] += 1
        chunks += [(Fraction(j + 1, weight), rank, schedule.kinds[weight, tokens], turn, j, min(16, tokens - 16 * j)) for j in range(-(-tokens // 16))]
    chunks.sort()
    kind, turn, number, size = (np.array(x) for x in list(zip(*chunks))[2:])
    assert schedule.positions(kind, turn, number).tolist() == (np.cumsum(size) - size).tolist()


def test_repeated_rows_and_empty_table(make_docs, definition):
    docs = make_docs([(1, "same"), (1, "same"), (2, None)])
    assert sum(p.length for p in packing.pack(docs, definition).collect()) == 5
    assert packing.pack(docs.where("false"), definition).count() == 0


def test_words_have_the_tokenizer_s_own_ids(definition):
    # made-up words around the shortcuts for plain words and closing marks
    words = ["Émigrés", "straße", "ÀÉ&&&", "été!", "dogs'", "it's", "'s", "É'", "a_b__", "b<|", "x²!", "½.", "µm", "Ÿ$$$", "a≠", "ΟΔΟΣ.", "été.", "≮", "x<|endoftext|>", "x<|endoftext|>.", "<|endoftext", "|>"]
    tokenizer = Tokenizer.from_str(definition)
    found = packing.WordTokenizer(definition).encode(pa.array([*words, " ".join(words)]))
    wanted = [tokenizer.encode(t, add_special_tokens=False).ids + [packing.END_TOKEN] for t in [*words, " ".join(words)]]
    assert [np.frombuffer(ids, dtype="<u4").tolist() for ids in found] == wanted


def test_marks_after_any_letter_have_the_tokenizer_s_own_ids(definition):
    # made-up words: every letter and digit before a full stop
    words = ["ALİ.", "पहाड़,", "שׁ,", *(f"a{c}." for c in map(chr, range(0x30000)) if c.isalnum())]
    found = packing.WordTokenizer(definition).encode(pa.array(words))
    wanted = Tokenizer.from_str(definition).encode_batch_fast(words, add_special_tokens=False)
    wrong = [w for w, ids, own in zip(words, found, wanted) if np.frombuffer(ids, dtype="<u4").tolist() != own.ids + [packing.END_TOKEN]]
    assert not wrong
