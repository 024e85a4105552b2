"""Pack documents into fixed windows of tokens with a controlled mixture of sources.

Each source is a queue of tokens.  In a deficit round robin every queue earns
credit in proportion to its target share, a chunk is served once its queue has
the credit for it, and what is missing or left over is carried on.  Since credit
grows with the tokens packed so far, chunk ``j`` of a queue with weight ``w`` is
due at ``(j + 1) / w``: the schedule can be worked out for every chunk alone
from the queues' lengths.  So all partitions pack at the same time, and the
deficits are nevertheless carried exactly across windows and partitions.  All
windows but the last are full.

Queues of equal weight and length differ only in their turn, so the schedule
keeps one entry for all of them.  Weights are whole numbers with a fixed sum, and
lengths add up to the corpus: it stays small however many sources there are.

Token ids are written once, each document with its place in its queue; the only
shuffle is over one count for each task and source.

Edge cases: a NULL or empty text has only the end token; documents without a
source share the queue of the empty name; an empty table gives no pieces;
repeated rows are packed as often as they occur.
"""

from __future__ import annotations

import os
import re
import string
from array import array
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from featuremart.llm import arrow_text as at
from featuremart.llm.tables import saved

END_TOKEN = 1
#: Words whose ids a task remembers.
_REMEMBERED = 300_000
#: Texts or ids that a task works on at once; small, since words and ids are objects of their own.
_STEP_BYTES = 2 << 20
_WEIGHTS = 1 << 20
#: Marks that may close a word; not ">", which also closes a tokenizer's control tokens.
_MARKS = string.punctuation.replace(">", "")
_PLAIN_WORD = re.compile("[A-Za-zÀ-ÖØ-öø-ÿ]+").fullmatch


class WordTokenizer:
    """A tokenizer that drops white space, applied to each distinct word once."""

    def __init__(self, definition: str):
        self.tokenizer = Tokenizer.from_str(definition)
        self.model = self.tokenizer.model
        whole, a, b = (self._ids(t) for t in (f" ab\n\t {_MARKS} ", "ab", _MARKS))
        if whole != a + b or self._ids(f"ab{_MARKS}") != whole:
            raise ValueError("packing needs a tokenizer that drops white space and parts words from marks")
        self.known: dict[str, bytes] = {}
        self.parted: dict[str, bool] = {"": False}
        # how the model sees each letter; it gives the ids of plain words much faster than the whole tokenizer
        self.letters = {ord(c): self._seen(c) for c in map(chr, range(256)) if _PLAIN_WORD(c)}
        every = "".join(map(chr, self.letters))
        self.plain = all(self._ids(w) == self._plain_ids(w) for w in ("Wordly", "Émigrés", every))

    def _ids(self, text: str) -> list[int]:
        return self.tokenizer.encode(text, add_special_tokens=False).ids

    def _seen(self, letter: str) -> str:
        steps = self.tokenizer.normalizer, self.tokenizer.pre_tokenizer
        normal = steps[0].normalize_str(letter) if steps[0] else letter
        return "".join(part for part, _ in steps[1].pre_tokenize_str(normal)) if steps[1] else normal

    def _plain_ids(self, word: str) -> list[int]:
        return [token.id for token in self.model.tokenize(word.translate(self.letters))]

    def _parts(self, letter: str) -> bool:
        """Whether marks after this letter are tokens of their own.

        Normalisation can end a letter in a combining mark, which joins them.
        """
        if letter not in self.parted:
            normal = self.tokenizer.normalizer
            self.parted[letter] = letter.isalnum() and (normal.normalize_str(letter) if normal else letter)[-1:].isalnum()
        return self.parted[letter]

    def encode(self, texts: pa.Array) -> list[bytes]:
        """Ids of each text and the end token, as 32-bit integers."""
        words, ends = at.words(texts)
        coded = words.dictionary_encode()
        distinct = coded.dictionary.to_numpy(zero_copy_only=False).tolist()
        if len(self.known) > _REMEMBERED:
            self.known.clear()
        own = list(map(self.known.get, distinct))
        unseen = [i for i, ids in enumerate(own) if ids is None]
        rest = [distinct[i] for i in unseen]
        bare = [b if self._parts(b[-1:]) else w for b, w in zip([w.rstrip(_MARKS) for w in rest], rest)]
        marks = [w[len(b) :] for b, w in zip(bare, rest)]
        new = [w for w in {*bare, *marks} if w not in self.known]
        other = []
        for word in new:
            if self.plain and _PLAIN_WORD(word):
                self.known[word] = array("I", self._plain_ids(word)).tobytes()
            else:
                other.append(word)
        for k in range(0, len(other), 1000):
            some = other[k : k + 1000]
            for word, found in zip(some, self.tokenizer.encode_batch_fast(some, add_special_tokens=False)):
                self.known[word] = array("I", found.ids).tobytes()
        for i, word, mark in zip(unseen, bare, marks):
            own[i] = self.known[word] + self.known[mark]
        codes, end = coded.indices.to_numpy().tolist(), np.uint32(END_TOKEN).tobytes()
        return [b"".join(map(own.__getitem__, codes[a:b])) + end for a, b in zip(ends, ends[1:])]


@lru_cache(maxsize=1)
def _tokenizer(definition: str) -> WordTokenizer:
    return WordTokenizer(definition)


def _binaries(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """A binary column of the bytes between neighbouring offsets."""
    ends = (offsets * values.itemsize).astype(np.int64)
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, [None, pa.py_buffer(ends), pa.py_buffer(np.ascontiguousarray(values))]).cast(pa.binary())


def encoded(docs: DataFrame, definition: str) -> DataFrame:
    """Token ids (32-bit, little-endian) of every document and its place in its queue.

    ``lane`` is the task that read it, ``before`` the tokens of its queue that
    the task read earlier.
    """
    shared = docs.sparkSession.sparkContext.broadcast(definition)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # a task has one core; more threads would only wait for each other
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        lane, read = TaskContext.get().partitionId(), {}
        for batch in at.steps(batches, "text", _STEP_BYTES):
            ids = _tokenizer(shared.value).encode(at.text_column(batch, "text"))
            size = np.array([len(x) // 4 for x in ids], dtype=np.int64)
            before = []
            for queue, n in zip(batch.column("queue").to_pylist(), size.tolist()):
                before.append(read.get(queue, 0))
                read[queue] = before[-1] + n
            columns = [batch.column("doc_id"), batch.column("queue"), pa.array(np.full(len(size), lane)), pa.array(before, pa.int64()), pa.array(size), pa.array(ids, pa.binary())]
            yield pa.RecordBatch.from_arrays(columns, names=["doc_id", "queue", "lane", "before", "doc_tokens", "ids"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text", F.coalesce("source", F.lit("")).alias("queue")).mapInArrow(run, f"doc_id {kind}, queue string, lane long, before long, doc_tokens long, ids binary")


def queues(starts: DataFrame, shares: dict[str, float] | None) -> DataFrame:
    """Length, weight and turn of every queue; the turn counts queues of equal weight and length."""
    totals = starts.groupBy("queue").agg(F.sum("n").alias("total"))
    if shares:
        named = starts.sparkSession.createDataFrame([(q, float(x)) for q, x in shares.items()], "queue string, wanted double")
        totals = totals.join(F.broadcast(named), "queue", "left").fillna(0.0, ["wanted"])
    else:
        totals = totals.withColumn("wanted", F.col("total").cast("double"))
    every = totals.agg(F.greatest(F.sum("wanted"), F.lit(1e-300)).alias("every"))
    weight = F.greatest(F.lit(1), F.rint(F.col("wanted") / F.col("every") * _WEIGHTS).cast("long"))
    turn = F.row_number().over(Window.partitionBy("weight", "total").orderBy("queue")) - 1
    return totals.crossJoin(F.broadcast(every)).withColumn("weight", weight).select("queue", "total", "weight", turn.cast("long").alias("turn"))


class Schedule:
    """Where each chunk of each queue lies among all packed tokens.

    ``kinds`` has weight, length and number of the queues that are alike in both.
    """

    def __init__(self, kinds: list[tuple[int, int, int]], chunk: int):
        kinds = sorted(kinds)
        self.kinds = {(weight, tokens): k for k, (weight, tokens, _) in enumerate(kinds)}
        self.weights, self.tokens, self.count = np.array(kinds, dtype=np.int64).reshape(-1, 3).T
        self.chunk = chunk
        # queues and their tokens before each kind
        self.queues, self.sums = (np.concatenate([[0], np.cumsum(x)]) for x in (self.count, self.count * self.tokens))

    def _served(self, first: int, last: np.ndarray | int, chunks: np.ndarray) -> np.ndarray:
        """Tokens in the first ``chunks`` chunks of each queue of the kinds from ``first`` to ``last``, all of one weight."""
        end = first + np.searchsorted(self.tokens[first : np.max(last, initial=first)], chunks * self.chunk)
        end = np.minimum(end, last)  # queues before it are packed whole
        return self.sums[end] - self.sums[first] + (self.queues[last] - self.queues[end]) * chunks * self.chunk

    def positions(self, kind: np.ndarray, turn: np.ndarray, number: np.ndarray) -> np.ndarray:
        """Tokens packed before chunk ``number`` of a queue: what of every queue is due earlier.

        Of chunks due at once, those of lighter, then shorter queues come first.
        """
        own, tokens = self.weights[kind], self.tokens[kind]
        out = turn * np.minimum(self.chunk, np.maximum(0, tokens - number * self.chunk))
        weights, firsts = np.unique(self.weights, return_index=True)
        for weight, first, last in zip(weights.tolist(), firsts.tolist(), [*firsts[1:].tolist(), len(self.weights)]):
            credit = (number + 1) * weight
            due, before = credit // own, -(-credit // own) - 1
            turned = np.clip(kind, first, last)  # kinds before it have had their turn
            whole = self._served(first, last, before)
            out += whole + self._served(first, turned, due) - self._served(first, turned, before)
        return out

    def pieces(self, kind: np.ndarray, turn: np.ndarray, first: np.ndarray, size: np.ndarray, window: int) -> tuple[np.ndarray, ...]:
        """Cut documents, given by their place in their queue, at chunks and windows.

        Returns document, start in it, length and position of each piece;
        neighbours in one window stay one piece.
        """
        chunks = (first + size - 1) // self.chunk - first // self.chunk + 1
        doc = np.repeat(np.arange(len(size)), chunks)
        number = first[doc] // self.chunk + np.arange(len(doc)) - np.repeat(np.cumsum(chunks) - chunks, chunks)
        start = np.maximum(number * self.chunk, first[doc])
        end = np.minimum((number + 1) * self.chunk, (first + size)[doc])
        place = self.positions(kind[doc], turn[doc], number) + start - number * self.chunk
        start, length = start - first[doc], end - start
        rest = np.maximum(0, place % window + length - window)  # a chunk is no longer than a window
        over = np.flatnonzero(rest)
        at_over = over + 1
        doc, start, place, length = np.insert(doc, at_over, doc[over]), np.insert(start, at_over, (start + length - rest)[over]), np.insert(place, at_over, (place + length - rest)[over]), np.insert(length - rest, at_over, rest[over])
        new = np.ones(len(doc), dtype=bool)
        new[1:] = (doc[1:] != doc[:-1]) | (place[1:] != (place + length)[:-1]) | (place[1:] % window == 0)
        heads = np.flatnonzero(new)
        return doc[heads], start[heads], np.add.reduceat(length, heads) if len(heads) else length, place[heads]


def pack(docs: DataFrame, definition: str, window: int = 2048, chunk: int = 256, shares: dict[str, float] | None = None) -> DataFrame:
    """One row per piece: doc_id, start, length, ids, doc_tokens, sequence_id and offset.

    ``definition`` is the tokenizer's JSON; ``ids`` are 32-bit little-endian;
    ``shares`` are target proportions by source, by default the proportions of
    the corpus.  With other shares a source that runs dry early leaves its part
    to the rest.
    """
    if not 0 < chunk <= window:
        raise ValueError("a chunk has at least one token and fits the window")
    tokens = saved(encoded(docs, definition), "tokens")
    lanes = tokens.groupBy("queue", "lane").agg(F.sum("doc_tokens").alias("n"))
    earlier = Window.partitionBy("queue").orderBy("lane").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    starts = saved(lanes.select("queue", "lane", "n", (F.sum("n").over(earlier) - F.col("n")).alias("lane_start")), "lanes")
    own = saved(queues(starts, shares), "queues")
    kinds = own.groupBy("weight", "total").count().collect()  # few, see above
    schedule = Schedule([tuple(k) for k in kinds], chunk)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in at.steps(batches, "ids", _STEP_BYTES):
            kind = np.array([schedule.kinds[k] for k in zip(batch.column("weight").to_pylist(), batch.column("total").to_pylist())], dtype=np.int64)
            size = np.asarray(batch.column("doc_tokens"))
            doc, start, length, place = schedule.pieces(kind, np.asarray(batch.column("turn")), np.asarray(batch.column("first")), size, window)
            ids = np.frombuffer(b"".join(batch.column("ids").to_pylist()), dtype=np.uint32)
            columns = [batch.column("doc_id").take(pa.array(doc)), pa.array(start), pa.array(length), _binaries(ids, np.concatenate([[0], np.cumsum(length)])), pa.array(size[doc]), pa.array(place // window), pa.array(place % window)]
            yield pa.RecordBatch.from_arrays(columns, names=["doc_id", "start", "length", "ids", "doc_tokens", "sequence_id", "offset"])

    placed = tokens.join(starts.join(own, "queue"), ["queue", "lane"]).select("doc_id", "weight", "total", "turn", (F.col("lane_start") + F.col("before")).alias("first"), "doc_tokens", "ids")
    kind = docs.schema["doc_id"].dataType.simpleString()
    return placed.mapInArrow(run, f"doc_id {kind}, start long, length long, ids binary, doc_tokens long, sequence_id long, offset long")
