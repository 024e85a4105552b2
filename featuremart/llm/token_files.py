"""Store the token ids of a corpus in compressed files that decode in parallel.

Ids are coded by range asymmetric numeral systems with one fixed table of
frequencies, counted over the whole corpus and shared by all files: an id that
makes up a share p of the corpus takes about -log2(p) bits.

Documents are written in ascending doc_id order as a row of *blocks*.  A block
holds whole documents, is coded on its own and interleaves ``LANES`` coders, so
that one step of the loop below codes an id of every lane of every block at
hand.  At each *checkpoint* inside a block the states of all lanes are stored;
a reader starts at all checkpoints of a file at once, which keeps very long
documents as parallel as short ones.  A checksum guards each block.

    folder/frequencies   id, frequency (Parquet)
    folder/blocks        part-*: blocks, each followed by a line feed

    block: head (see ``HEAD``), doc_ids (int64), whether each is NULL (uint8),
    ids of each document (uint32), words before each checkpoint (uint32),
    states (uint64, LANES for each checkpoint), coded words (uint32)

Ids are written once before they are ordered and coded, so a lost executor
repeats no tokenization of others.  Only ids are shuffled, by ranges of doc_id
and row, which also parts rows that share one doc_id.

Edge cases: a NULL or empty text has only the end token; a NULL doc_id comes
first and stays NULL; repeated rows are stored as often as they occur; other
columns are ignored; an empty table makes files without blocks.
"""

from __future__ import annotations

import os
import re
import struct
import zlib
from collections.abc import Iterator
from functools import lru_cache
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from featuremart.llm import arrow_text as at
from featuremart.llm.packing import WordTokenizer
from featuremart.llm.tables import saved

#: Mark, documents, ids, checkpoints, coded words, CRC-32 of the ids.
HEAD = "<4sIQIII"
MARK = b"RANS"
LANES = 32
#: Steps of all lanes between two checkpoints.
CHECKPOINT_STEPS = 512
#: A block is closed once it has so many ids.
BLOCK_IDS = 1 << 16
#: Ids that a task codes at once, in bytes.
_STEP_BYTES = 4 << 20
_BLOCKS_A_FILE = 400
#: A state lies between this and 2**32 times it.
_LOW = np.uint64(1 << 31)
_WORD = np.uint64(32)


class Frequencies:
    """Shares of all ids in 2**bits slots, each id with one slot at least."""

    def __init__(self, ids: np.ndarray, counts: np.ndarray):
        self.ids = ids.astype(np.uint32)
        self.bits = max(16, len(ids).bit_length() + 4)
        spare = (1 << self.bits) - len(ids)
        size = 1 + np.floor(counts * (spare / max(1, counts.sum()))).astype(np.int64)
        if len(ids):
            size[counts.argmax()] += (1 << self.bits) - size.sum()
        self.size = size

    @classmethod
    def stored(cls, ids: np.ndarray, size: np.ndarray) -> Frequencies:
        """The table as it was written."""
        table = cls(ids, size)
        table.size = size.astype(np.int64)
        return table

    def tables(self) -> tuple[np.ndarray, np.ndarray]:
        """Slots of each id, and those before them."""
        return self.size.astype(np.uint64), (np.cumsum(self.size) - self.size).astype(np.uint64)


def _by_length(steps: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Longest first, and for each step how many are that long."""
    order = np.argsort(-steps, kind="stable")
    return order, np.searchsorted(-steps[order], -np.arange(steps.max(initial=0)), side="left")


def encode_blocks(ids: np.ndarray, sizes: np.ndarray, table: Frequencies) -> list[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """For blocks of the given sizes: words before checkpoints, states at them, coded words.

    Coders run backwards, so that readers run forwards.
    """
    size, below = table.tables()
    steps = -(-sizes // LANES)
    base = np.concatenate([[0], np.cumsum(steps * LANES)])
    symbol = np.full(base[-1], table.size.argmax())  # fills up the last step of a block
    number = np.zeros(int(table.ids.max(initial=0)) + 1, dtype=np.int64)
    number[table.ids] = np.arange(len(table.ids))
    symbol[np.arange(len(ids)) + np.repeat(base[:-1] - np.cumsum(sizes) + sizes, sizes)] = number[ids]
    words, put = np.zeros(base[-1], dtype=np.uint32), np.zeros(base[-1], dtype=bool)
    order, alive = _by_length(steps)
    state, lanes, states = np.full((len(sizes), LANES), _LOW), np.arange(LANES), {}
    room, bits = np.uint64(63 - table.bits), np.uint64(table.bits)
    for step in reversed(range(len(alive))):
        k = alive[step]
        place = base[order[:k], None] + step * LANES + lanes
        own = symbol[place]
        slots, x = size[own], state[:k]
        full = x >= slots << room
        words[place], put[place] = x.astype(np.uint32), full
        x = np.where(full, x >> _WORD, x)
        whole = x // slots
        state[:k] = (whole << bits) + (x - whole * slots) + below[own]
        if step % CHECKPOINT_STEPS == 0:
            states[step // CHECKPOINT_STEPS] = state[:k].copy()
    rank = np.argsort(order)
    before = np.concatenate([[0], np.cumsum(put)])
    out = []
    for b in range(len(sizes)):
        marks = np.arange(0, steps[b], CHECKPOINT_STEPS)
        stream = slice(base[b], base[b + 1])
        out.append((before[base[b] + marks * LANES] - before[base[b]], np.array([states[c][rank[b]] for c in range(len(marks))]), words[stream][put[stream]]))
    return out


def decode_blocks(blocks: list[tuple[np.ndarray, np.ndarray, np.ndarray]], sizes: np.ndarray, table: Frequencies) -> np.ndarray:
    """The ids of all blocks in a row, read from all their checkpoints at once."""
    size, below = table.tables()
    slot_id = np.repeat(np.arange(len(table.size)), table.size)
    steps = -(-sizes // LANES)
    base = np.concatenate([[0], np.cumsum(steps * LANES)])
    first = np.concatenate([[0], np.cumsum([len(b[2]) for b in blocks])])
    marks = [np.arange(0, n, CHECKPOINT_STEPS) for n in steps]
    left = np.concatenate([np.minimum(CHECKPOINT_STEPS, n - m) for n, m in zip(steps, marks)])
    order, alive = _by_length(left)
    start = np.concatenate([b + m * LANES for b, m in zip(base, marks)])[order]
    after = np.concatenate([f + b[0].astype(np.int64) for f, b in zip(first, blocks)])[order]
    state = np.concatenate([b[1] for b in blocks])[order]
    words = np.concatenate([*(b[2] for b in blocks), [0]]).astype(np.uint64)
    out, lanes = np.zeros(base[-1], dtype=np.uint32), np.arange(LANES)
    bits, mask = np.uint64(table.bits), np.uint64((1 << table.bits) - 1)
    for step, k in enumerate(alive):
        x = state[:k]
        slot = x & mask
        own = slot_id[slot.astype(np.int64)]
        out[start[:k, None] + step * LANES + lanes] = table.ids[own]
        x = size[own] * (x >> bits) + slot - below[own]
        low = x < _LOW
        taken = np.cumsum(low, axis=1)
        state[:k] = np.where(low, x << _WORD | words[after[:k, None] + taken - 1], x)
        after[:k] += taken[:, -1]
    return out[np.arange(sizes.sum()) + np.repeat(base[:-1] - np.cumsum(sizes) + sizes, sizes)]


@lru_cache(maxsize=1)
def _tokenizer(definition: str) -> WordTokenizer:
    return WordTokenizer(definition)


def _width(definition: str, end_token: int) -> str:
    """The narrowest integers that hold every id."""
    return "<u2" if max(Tokenizer.from_str(definition).get_vocab_size(), end_token + 1) <= 1 << 16 else "<u4"


def _binaries(values: np.ndarray, edges: np.ndarray) -> pa.Array:
    """A binary column of the numbers between neighbouring edges."""
    ends = pa.py_buffer((edges * values.itemsize).astype(np.int64))
    return pa.Array.from_buffers(pa.large_binary(), len(edges) - 1, [None, ends, pa.py_buffer(values)]).cast(pa.binary())


def _ids(column: pa.Array, width: str) -> tuple[np.ndarray, np.ndarray]:
    """Ids of all rows in a row, and the number of each."""
    body, ends = at.raw_bytes(column)
    return np.frombuffer(body.tobytes(), dtype=width).astype(np.uint32), np.diff(ends) // np.dtype(width).itemsize


def tokenized(docs: DataFrame, definition: str, end_token: int, width: str = "<u4") -> DataFrame:
    """doc_id and token ids (as integers of the given width) of every document, with the end token."""
    shared = docs.sparkSession.sparkContext.broadcast(definition)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # a task has one core; more threads would only wait for each other
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        for batch in at.steps(batches, "text", 4 << 20):
            found = _tokenizer(shared.value).encode(at.text_column(batch, "text"))
            edges = np.concatenate([[0], np.cumsum([len(own) // 4 for own in found])])
            ids = np.frombuffer(b"".join(found), dtype="<u4").astype(width)
            ids[edges[1:] - 1] = end_token
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), _binaries(ids, edges)], names=["doc_id", "ids"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, "doc_id long, ids binary")


def _counted(tokens: DataFrame, width: str) -> Frequencies:
    """How often each id occurs; one row for each id of the vocabulary reaches the driver."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(0, dtype=np.int64)
        for batch in at.steps(batches, "ids", _STEP_BYTES):
            more = np.bincount(_ids(batch.column("ids"), width)[0], minlength=len(total))
            more[: len(total)] += total
            total = more
        seen = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(seen), pa.array(total[seen])], names=["id", "n"])

    counts = tokens.select("ids").mapInArrow(run, "id long, n long").groupBy("id").agg(F.sum("n").alias("n")).orderBy("id").toArrow()
    return Frequencies(counts["id"].to_numpy(), counts["n"].to_numpy())


def write(docs: DataFrame, definition: str, folder: str, end_token: int) -> None:
    """Write the token ids of docs (doc_id, text) to a new folder.

    ``definition`` is the tokenizer's JSON; ``end_token`` closes each document.
    """
    spark = docs.sparkSession
    width = _width(definition, end_token)
    tokens = saved(tokenized(docs, definition, end_token, width).withColumn("row", F.monotonically_increasing_id()), "token-ids")
    table = _counted(tokens, width)
    shares = pa.table({"id": pa.array(table.ids, pa.int64()), "frequency": pa.array(table.size, pa.int64())})
    spark.createDataFrame(shares).coalesce(1).write.parquet(f"{folder}/frequencies")
    shared = spark.sparkContext.broadcast(table)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in at.steps(batches, "ids", _STEP_BYTES):
            ids, counts = _ids(batch.column("ids"), width)
            before = np.cumsum(counts) - counts
            cuts = np.concatenate([[0], np.flatnonzero(np.diff(before // BLOCK_IDS)) + 1, [len(counts)]])
            sizes = np.add.reduceat(counts, cuts[:-1])
            out, start = [], 0
            owners = batch.column("doc_id")
            names, unnamed = np.asarray(owners.fill_null(0), dtype="<i8"), np.asarray(owners.is_null(), dtype=np.uint8)
            for a, b, n, (marks, states, words) in zip(cuts, cuts[1:], sizes.tolist(), encode_blocks(ids, sizes, shared.value)):
                head = struct.pack(HEAD, MARK, b - a, n, len(marks), len(words), zlib.crc32(ids[start : start + n]))
                parts = names[a:b], unnamed[a:b], counts[a:b].astype("<u4"), marks.astype("<u4"), states.astype("<u8"), words.astype("<u4")
                out.append(head + b"".join(p.tobytes() for p in parts))
                start += n
            yield pa.RecordBatch.from_arrays([pa.array(out, pa.binary())], names=["block"])

    ordered = tokens.repartitionByRange("doc_id", "row").sortWithinPartitions("doc_id", "row")
    blocks = ordered.select("doc_id", "ids").mapInArrow(run, "block binary")
    blocks.select(F.col("block").cast("string")).write.option("lineSep", "\n").option("maxRecordsPerFile", _BLOCKS_A_FILE).text(f"{folder}/blocks")


def _blocks(file: memoryview) -> Iterator[tuple]:
    """Ids, checksum, documents and coded parts of each block of a file, without decoding."""
    at_byte = 0

    def take(kind: str, n: int) -> np.ndarray:
        nonlocal at_byte
        at_byte += n * np.dtype(kind).itemsize
        return np.frombuffer(file, dtype=kind, count=n, offset=at_byte - n * np.dtype(kind).itemsize)

    while at_byte < len(file):
        mark, docs, ids, checkpoints, words, checksum = struct.unpack_from(HEAD, file, at_byte)
        if mark != MARK:
            raise ValueError("a block does not start where the one before it ends")
        at_byte += struct.calcsize(HEAD)
        owners = take("<i8", docs), take("u1", docs), take("<u4", docs)
        yield ids, checksum, owners, (take("<u4", checkpoints), take("<u8", checkpoints * LANES).reshape(-1, LANES), take("<u4", words))
        at_byte += 1  # the line feed


def _place(path: str) -> tuple[int, ...]:
    """Where a file stands among the others."""
    return tuple(map(int, re.search(r"part-(\d+)-.*-c(\d+)", path).groups()))


def read(spark: SparkSession, folder: str) -> DataFrame:
    """doc_id, start (ids of all documents before it), n_tokens and ids of every document.

    A first look at the blocks' heads tells how many ids each file has; these
    numbers, one for each file, pass through the driver.
    """
    files = spark.read.format("binaryFile").option("pathGlobFilter", "part-*").load(f"{folder}/blocks").select("path", "content")
    stored = spark.read.parquet(f"{folder}/frequencies").orderBy("id").toArrow()
    table = spark.sparkContext.broadcast(Frequencies.stored(stored["id"].to_numpy(), stored["frequency"].to_numpy()))

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = [sum(b[0] for b in _blocks(memoryview(x.as_buffer()))) for x in batch.column("content")]
            yield pa.RecordBatch.from_arrays([batch.column("path"), pa.array(ids, pa.int64())], names=["path", "ids"])

    starts, total = {}, 0
    for row in sorted(files.mapInArrow(measure, "path string, ids long").collect(), key=lambda r: _place(r.path)):
        starts[row.path], total = total, total + row.ids
    before = spark.sparkContext.broadcast(starts)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, content in zip(batch.column("path").to_pylist(), batch.column("content")):
                start = before.value[path]
                sized = ((n, block) for n, block in _numbered(_blocks(memoryview(content.as_buffer()))))
                for _, some in groupby(sized, key=lambda x: x[0]):
                    some = [block for _, block in some]
                    sizes = np.array([b[0] for b in some], dtype=np.int64)
                    ids, ends = decode_blocks([b[3] for b in some], sizes, table.value), np.cumsum(sizes)
                    if any(zlib.crc32(ids[e - b[0] : e]) != b[1] for b, e in zip(some, ends)):
                        raise ValueError(f"the checksum of a block in {path} is wrong")
                    names, unnamed, counts = (np.concatenate([b[2][k] for b in some]) for k in range(3))
                    edges = np.concatenate([[0], np.cumsum(counts, dtype=np.int64)])
                    columns = [pa.array(names, mask=unnamed.astype(bool)), pa.array(start + edges[:-1]), pa.array(counts.astype(np.int64)), _binaries(ids, edges)]
                    yield pa.RecordBatch.from_arrays(columns, names=["doc_id", "start", "n_tokens", "ids"])
                    start += int(ends[-1])

    return files.mapInArrow(run, "doc_id long, start long, n_tokens long, ids binary")


def _numbered(blocks: Iterator[tuple]) -> Iterator[tuple[int, tuple]]:
    """Blocks with the number of the step in which a task decodes them."""
    ids = 0
    for block in blocks:
        yield ids * 4 // _STEP_BYTES, block
        ids += block[0]
