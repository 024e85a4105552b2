"""Benchmark decontamination: find short test items inside documents of any length.

An item counts as leaked if at least 80 % of its five-word shingles occur in a
document.  Comparing sketches of whole documents would miss a short item in a
long document, so the sketch belongs to the item: items are partitioned by
size, each keeps its smallest shingle hashes (a MinHash sample, all of them for
small items), and a document is a candidate if it holds enough of that sample.
Candidates are verified on all shingles of the item.

Items are taken in blocks whose shingles fit a fixed memory bound; each block
is one pass over the documents, so neither side is shuffled and a passage that
many documents share costs no more than any other.

Words are compared in lower case without surrounding punctuation.  Edge cases:
NULL and empty texts hold nothing; items of fewer than five words could be
ordinary speech and are not searched; repeated items and repeated documents are
each reported.
"""

from __future__ import annotations

import string
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from featuremart.llm import arrow_text as at
from featuremart.llm.tables import saved

WIDTH = 5
CONTAINMENT = 0.8
#: Sample size of an item, and the share of the sample that makes a candidate.
#: A leaked item of any size misses that share with a probability below 1e-7.
SAMPLE = 64
CANDIDATE = 0.5
#: Most shingles that one block of items should hold.
BLOCK_SHINGLES = 2_000_000


def shingle_hashes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all five-word shingles, and the n + 1 offsets of the texts."""
    words, ends = at.words(pc.utf8_lower(texts))
    words = pc.ascii_trim(words, characters=string.punctuation)
    filled = np.asarray(pc.greater(pc.binary_length(words), 0), dtype=bool)
    ends = np.concatenate([[0], np.cumsum(at.sums(filled, ends))])
    coded = words.filter(pa.array(filled)).dictionary_encode()
    known = np.fromiter(map(xxhash.xxh64_intdigest, coded.dictionary.to_pylist()), dtype=np.uint64, count=len(coded.dictionary))
    hashes = at.window_hashes(known[np.asarray(coded.indices)], WIDTH)
    count = np.maximum(0, np.diff(ends) - WIDTH + 1)
    offsets = np.concatenate([[0], np.cumsum(count)])
    row = np.repeat(np.arange(len(texts)), count)
    return hashes[ends[:-1][row] + np.arange(len(row)) - offsets[row]], offsets


@dataclass(frozen=True)
class ItemIndex:
    """Items of one block: their shingles, and a sorted index of their samples."""

    ids: list
    shingles: list[np.ndarray]
    needed: np.ndarray
    sampled: np.ndarray
    item_of: np.ndarray
    seen: np.ndarray

    def leaks(self, texts: pa.Array) -> list[tuple[int, int, float]]:
        """(text, item, containment) of every leaked item."""
        hashes, ends = shingle_hashes(texts)
        near = np.flatnonzero(self.seen[(hashes >> np.uint64(42)).astype(np.int64)])
        row = np.searchsorted(ends, near, side="right") - 1
        order = np.lexsort((hashes[near], row))
        near, row = near[order], row[order]
        new = np.ones(len(near), dtype=bool)
        new[1:] = (row[1:] != row[:-1]) | (hashes[near][1:] != hashes[near][:-1])
        near, row = near[new], row[new]
        low = np.searchsorted(self.sampled, hashes[near], side="left")
        count = np.searchsorted(self.sampled, hashes[near], side="right") - low
        place = np.repeat(low - np.concatenate([[0], np.cumsum(count)[:-1]]), count) + np.arange(count.sum())
        pairs, hits = np.unique(np.repeat(row, count) * len(self.ids) + self.item_of[place], return_counts=True)
        found = []
        for pair in pairs[hits >= self.needed[pairs % len(self.ids)]]:
            text, item = divmod(int(pair), len(self.ids))
            share = float(np.isin(self.shingles[item], hashes[ends[text] : ends[text + 1]]).mean())
            if share >= CONTAINMENT:
                found.append((text, item, share))
        return found


def _index(rows: list) -> ItemIndex:
    sizes = np.array([len(r.shingles) // 8 for r in rows], dtype=np.int64)
    shingles = [np.frombuffer(r.shingles, dtype=np.uint64) for r in rows]
    sample = np.array([SAMPLE if n > SAMPLE else n for n in sizes])
    sampled = np.concatenate([s[:k] for s, k in zip(shingles, sample)])
    item_of = np.repeat(np.arange(len(rows)), sample)
    order = np.argsort(sampled, kind="stable")
    seen = np.zeros(1 << 22, dtype=bool)
    seen[(sampled >> np.uint64(42)).astype(np.int64)] = True
    return ItemIndex([r.item_id for r in rows], shingles, np.ceil(CANDIDATE * sample), sampled[order], item_of[order], seen)


def item_blocks(items: DataFrame) -> Iterator[ItemIndex]:
    """Indexes of all items (item_id, text), a bounded block at a time."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in at.steps(batches, "text"):
            hashes, ends = shingle_hashes(at.text_column(batch, "text"))
            own = [np.unique(hashes[a:b]).tobytes() for a, b in zip(ends, ends[1:])]
            yield pa.RecordBatch.from_arrays([batch.column("item_id"), pa.array(own, pa.binary())], names=["item_id", "shingles"])

    kind = items.schema["item_id"].dataType.simpleString()
    found = saved(items.select("item_id", "text").mapInArrow(run, f"item_id {kind}, shingles binary").where("length(shingles) > 0"), "items")
    total = found.agg(F.sum(F.length("shingles"))).first()[0] or 0
    blocks = -(-total // (8 * BLOCK_SHINGLES))
    for k in range(blocks):
        rows = found.where(F.pmod(F.xxhash64("shingles"), F.lit(blocks)) == k).collect()  # bounded by the block size
        if rows:
            yield _index(rows)


def find_leaks(docs: DataFrame, items: DataFrame) -> DataFrame:
    """One row per document and leaked item: doc_id, item_id and containment (0.8 to 1)."""
    schema = f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, item_id {items.schema['item_id'].dataType.simpleString()}, containment double"
    out = docs.sparkSession.createDataFrame([], schema)
    for index in item_blocks(items):
        shared = docs.sparkSession.sparkContext.broadcast(index)

        def run(batches: Iterator[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            for batch in at.steps(batches, "text"):
                found = shared.value.leaks(at.text_column(batch, "text"))
                ids = batch.column("doc_id").take(pa.array([t for t, _, _ in found], pa.int64()))
                named = pa.array([shared.value.ids[i] for _, i, _ in found])
                yield pa.RecordBatch.from_arrays([ids, named.cast(pa.int64()) if not found else named, pa.array([s for _, _, s in found], pa.float64())], names=["doc_id", "item_id", "containment"])

        out = out.union(docs.select("doc_id", "text").mapInArrow(run, schema))
    return out


def drop_leaks(docs: DataFrame, items: DataFrame) -> DataFrame:
    """The documents that hold no test item, with all their columns."""
    for index in item_blocks(items):
        shared = docs.sparkSession.sparkContext.broadcast(index)

        def run(batches: Iterator[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            for batch in at.steps(batches, "text"):
                clean = np.ones(batch.num_rows, dtype=bool)
                clean[[t for t, _, _ in shared.value.leaks(at.text_column(batch, "text"))]] = False
                yield batch.filter(pa.array(clean))

        docs = docs.mapInArrow(run, docs.schema)
    return docs
