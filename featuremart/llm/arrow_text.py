"""Vectorised text helpers for Arrow batches inside Spark tasks.

A *word* is a run of characters other than the six ASCII white-space
characters (space, tab, line feed, vertical tab, form feed, carriage return).
NULL texts count as empty everywhere.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Texts of one step together stay near this size, whatever Spark's batch size.
#: A task needs up to 30 times as much for its arrays of bytes, words and hashes.
STEP_BYTES = 2 << 20


def steps(batches: Iterator[pa.RecordBatch], column: str, size: int = STEP_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut Arrow batches so that the texts of each part take about ``size`` bytes.

    One text longer than that is a part of its own.  Empty batches are dropped.
    """
    for batch in batches:
        sizes = np.asarray(pc.fill_null(pc.binary_length(batch.column(column)), 0), dtype=np.int64)
        group = np.cumsum(sizes) // size
        cuts = np.flatnonzero(np.diff(group)) + 1
        for start, end in zip([0, *cuts], [*cuts, len(sizes)]):
            if end > start:
                yield batch.slice(start, end - start)


def text_column(batch: pa.RecordBatch, column: str) -> pa.Array:
    """The texts of a column, NULL as empty."""
    return pc.fill_null(batch.column(column), "")


def raw_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes of all texts in a row, and the n + 1 offsets of the texts."""
    width = np.int64 if pa.types.is_large_string(texts.type) else np.int32
    _, offsets, data = texts.buffers()
    ends = np.frombuffer(offsets, dtype=width)[texts.offset : texts.offset + len(texts) + 1].astype(np.int64)
    body = np.frombuffer(data, dtype=np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    return body[ends[0] : ends[-1]], ends - ends[0]


def sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum of the values between neighbouring offsets (0 for empty stretches)."""
    total = np.zeros(len(values) + 1, dtype=np.float64 if values.dtype.kind == "f" else np.int64)
    np.cumsum(values, out=total[1:])
    return total[offsets[1:]] - total[offsets[:-1]]


def _flat(lists: pa.Array, keep) -> tuple[pa.Array, np.ndarray]:
    flat = lists.flatten()
    kept = np.asarray(keep(flat), dtype=bool)
    starts = np.asarray(lists.offsets, dtype=np.int64)
    starts = starts - starts[0]
    counts = sums(kept, starts)
    return flat.filter(pa.array(kept)), np.concatenate([[0], np.cumsum(counts)])


def words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """All words in order, and the n + 1 offsets of each text's words."""
    return _flat(pc.ascii_split_whitespace(texts), lambda w: pc.greater(pc.binary_length(w), 0))


def lines(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """All lines that hold a word, and the n + 1 offsets of each text's lines."""
    return _flat(pc.split_pattern(texts, "\n"), lambda s: pc.greater(pc.binary_length(pc.ascii_trim_whitespace(s)), 0))


def rows_of(offsets: np.ndarray) -> np.ndarray:
    """For each element, the text that it belongs to."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def mixed(values: np.ndarray) -> np.ndarray:
    """Scatter 64-bit integers (the finaliser of a multiplicative hash)."""
    v = values.astype(np.uint64)
    v = (v ^ (v >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    v = (v ^ (v >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return v ^ (v >> np.uint64(31))


def window_hashes(elements: np.ndarray, width: int) -> np.ndarray:
    """64-bit hash of every window of ``width`` neighbouring 64-bit elements."""
    n = max(0, len(elements) - width + 1)
    h = np.zeros(n, dtype=np.uint64)
    for k in range(width):
        h = mixed(h * np.uint64(0x9E3779B97F4A7C15) + elements[k : k + n].astype(np.uint64) + np.uint64(k + 1))
    return h
