"""Find stretches of text that repeat themselves at once, and collapse them.

A *run* is a longest stretch of words in which every word equals the one
``period`` words before it, two periods long at least.  Lists pasted twice,
looping generators and stuck templates all leave runs.

Texts are read once from left to right.  Whenever a block of 1, 2, 4, ... words
is complete, a catcher waits for its words to return between two and four block
lengths later: the fingerprint of the last words read is compared with that of
the block.  Any two neighbouring copies hold such a block in the first and its
return in the second, so no square is missed.  Catches of neighbouring blocks at
one distance belong to one run, and halving comparisons find its exact ends.
All texts of a batch advance together, as columns of one array.

The work for a text of n words is in proportion to n log n, whatever it repeats.
Texts never leave the task that reads them; nothing is shuffled.

Edge cases: a NULL or empty text has no runs and collapses to the empty text;
repeated rows are judged each on its own; other columns of the input are
ignored; an empty table gives an empty one.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from featuremart.llm import arrow_text as at

#: Texts that a task works on at once; a word takes 8 bytes for each block size.
_STEP_BYTES = 2 << 20
_PAIR = np.uint64(0x9E3779B97F4A7C15)
_RUN = pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())])


def _caught(prints: list[np.ndarray], lags: range) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start, end and period of every stretch that repeats a block of the last size.

    ``prints[j][i]`` is the fingerprint of the ``2**j`` words from word i on.
    Word i of a stretch equals word i + period.  ``lags`` are the distances to
    look at, in whole blocks.
    """
    now, size, n = prints[-1], 1 << (len(prints) - 1), len(prints[0])
    blocks = np.repeat(now[::size], size)
    found, period = [], []
    for lag in lags:
        hit = np.flatnonzero(now[lag * size :] == blocks[: max(0, len(now) - lag * size)])
        found.append(hit // size)
        period.append(hit % size + lag * size)
    block, period = np.concatenate(found), np.concatenate(period)
    block, period = block[period > 0], period[period > 0]
    order = np.lexsort((block, period))
    block, period = block[order], period[order]
    head = np.ones(len(block), dtype=bool)
    head[1:] = (period[1:] != period[:-1]) | (block[1:] != block[:-1] + 1)
    tail = np.append(head[1:], True)[: len(head)]
    start, end, period = block[head] * size, (block[tail] + 1) * size, period[head]
    for j in reversed(range(len(prints) - 1)):  # less than a block is left on either side
        part, same = 1 << j, prints[j]
        before = np.maximum(start - part, 0)
        start = np.where((start >= part) & (same[before] == same[before + period]), before, start)
        after = np.minimum(end + period, n - part)
        end = np.where((end + period <= n - part) & (same[after - period] == same[after]), end + part, end)
    return start, end, period


def runs_of(words: np.ndarray, longest: int, min_length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start, length and period of all runs, in order of start and period.

    ``words`` are distinct 64-bit numbers for distinct words; ``longest`` bounds
    the length of a run.
    """
    prints, size, found = [words], 1, []
    # short periods need no smaller blocks, since their runs are min_length long
    smallest = 1
    while 4 * smallest - 1 <= (min_length + 1) // 2:
        smallest *= 2
    while size <= smallest or 4 * size <= longest:
        if size >= smallest:
            found.append(_caught(prints, range(4) if size == smallest else range(2, 4)))
        last = prints[-1]
        if len(last) <= size:
            break
        prints.append(at.mixed(last[:-size] * _PAIR + last[size:]))
        size *= 2
    start, end, period = (np.concatenate(x) if found else np.zeros(0, np.int64) for x in (zip(*found) if found else ((), (), ())))
    length = end - start + period
    kept = length >= np.maximum(min_length, 2 * period)
    start, length, period = start[kept], length[kept], period[kept]
    order = np.lexsort((period, length, start))
    start, length, period = start[order], length[order], period[order]
    # multiples of a period make the same stretch
    new = np.ones(len(start), dtype=bool)
    new[1:] = (start[1:] != start[:-1]) | (length[1:] != length[:-1])
    start, length, period = start[new], length[new], period[new]
    order = np.lexsort((period, start))
    return start[order], length[order], period[order]


def _runs_and_rest(texts: pa.Array, min_length: int) -> tuple[pa.Array, pa.Array]:
    """Runs of each text, and its words without the later copies in runs."""
    words, ends = at.words(texts)
    row, number = at.rows_of(ends), np.arange(len(ends) - 1)
    # a mark of its own after each text keeps runs inside it
    marked = np.empty(len(words) + len(number), dtype=np.uint64)
    marked[np.arange(len(words)) + row] = words.dictionary_encode().indices.to_numpy()
    marked[ends[1:] + number] = len(words) + number
    start, length, period = runs_of(at.mixed(marked + np.uint64(1)), int(np.diff(ends).max(initial=0)), min_length)
    owner = np.searchsorted(ends[1:] + number, start)
    edges = np.bincount(start + period, minlength=len(marked) + 1) - np.bincount(start + length, minlength=len(marked) + 1)
    kept = np.cumsum(edges)[np.arange(len(words)) + row] == 0
    left = np.concatenate([[0], np.cumsum(np.bincount(row[kept], minlength=len(number)))])
    rest = pc.binary_join(pa.ListArray.from_arrays(pa.array(left, pa.int32()), words.filter(pa.array(kept))), " ")
    columns = [pa.array(x, pa.int64()) for x in (start - ends[owner] - owner, length, period)]
    counts = np.concatenate([[0], np.cumsum(np.bincount(owner, minlength=len(number)))])
    return pa.ListArray.from_arrays(pa.array(counts, pa.int32()), pa.StructArray.from_arrays(columns, fields=list(_RUN))), rest


def find_runs(docs: DataFrame, min_length: int = 12) -> DataFrame:
    """doc_id, ``runs`` and ``collapsed`` of every row of docs (doc_id, text).

    ``runs`` holds start, length and smallest period, in words, of every run of
    ``min_length`` words or more, by start and period.  ``collapsed`` is the
    text with only the first period of each run, its words joined by one space.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in at.steps(batches, "text", _STEP_BYTES):
            runs, rest = _runs_and_rest(at.text_column(batch, "text"), min_length)
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), runs, rest], names=["doc_id", "runs", "collapsed"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(run, f"doc_id {kind}, runs array<struct<start: long, length: long, period: long>>, collapsed string")
