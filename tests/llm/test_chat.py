"""Conversations read back from their windows."""

from __future__ import annotations

import hashlib
import random

from featuremart.llm import chat

TURNS = "conv_id long, turn long, role string, text string"


def sha(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def test_round_trip_with_control_strings(spark):
    rng = random.Random(6)
    # made-up turns full of control strings and escapes
    part = lambda: rng.choice(["<|im_end|>", "<|im_start|>assistant", "\\", "<", "|", "<\\|", "\\\\|", "ü", "hello ", "\n", "<|im_sep|>", "$1"])
    rows = []
    for c in range(12):
        roles = (["system"] if c % 2 else []) + ["user", "assistant"] * rng.randint(1, 14)
        rows += [(c, k, role, "".join(part() for _ in range(rng.randint(0, 60)))) for k, role in enumerate(roles)]
    rows += [(20, 0, "assistant", None), (20, 1, None, "x"), (21, 0, "system", "only"), (22, 0, "user", "long " * 9000), (22, 1, "assistant", "w" * 50_000), (23, 0, "user", "twice"), (23, 0, "user", "twice"), (None, 0, "assistant", "no id")]
    windows = chat.format_windows(spark.createDataFrame(rows, TURNS), budget=300, history=60).persist()
    found = {r.conv_id: r for r in chat.conversation_digests(windows).collect()}
    chats = {}
    for c, _, role, text in rows:
        chats.setdefault(c, []).append((role or "", text or ""))
    assert set(found) == set(chats)
    for c, turns in chats.items():
        loss = "".join(t for r, t in turns if r == "assistant")
        assert (found[c].n_turns, found[c].turns_sha256) == (len(turns), sha("".join(f"{r}\n{t}\n" for r, t in turns)))
        assert (found[c].loss_chars, found[c].loss_sha256) == (len(loss), sha(loss))
    rows = windows.collect()
    assert sum(r.n_repeated for r in rows) > len(chats)
    system = {c: t[0][1] for c, t in chats.items() if t[0][0] == "system"}
    assert all(r.text.startswith("<|im_start|>system<|im_sep|>") for r in rows if r.conv_id in system)
    assert all(len(r.text) < 300 * 4 + 400 for r in rows if r.conv_id is not None and r.conv_id < 20)


def test_empty_table(spark):
    assert chat.conversation_digests(chat.format_windows(spark.createDataFrame([], TURNS))).count() == 0
