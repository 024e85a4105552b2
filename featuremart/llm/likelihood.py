"""Masked pseudo-likelihood of documents under a bidirectional window network.

Text is read as words and marks in lower case; the rarer words are spelled as
pieces of eight letters, whose hashes share some of the vocabulary.  The network
hides one token at a time and predicts it from the three tokens before and the
three after it.  A document's score is the sum of the log-probabilities of all
its tokens, so every token is judged from both sides.

The network embeds the neighbours, passes them through one hidden layer and
predicts first the class of the hidden token, then the token within its class.
Classes hold tokens of similar frequency.  The two steps make exact
probabilities over the whole vocabulary as cheap as two small ones.

Texts are read twice: once to count their words, which gives the vocabulary, and
once to write their tokens as numbers, from which training and scoring start.

Training reads every window of the corpus once.  Documents are divided over the
``SHARES`` of a few rounds by a hash of their text.  In each round every
partition continues from the shared parameters over its own documents, in numpy,
and Spark averages the results, weighted by tokens, in groups of bounded size.
The parameters have the same size for any corpus.

Edge cases: a NULL or empty text has no tokens and log-likelihood 0; a text
without any white space is spelled in pieces; an empty corpus leaves the network
untrained; repeated rows are learned and scored as often as they occur.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, StructField, StructType

from featuremart.llm import arrow_text as at
from featuremart.llm.tables import saved

CLASSES, MEMBERS = 32, 64
VOCABULARY = CLASSES * MEMBERS
#: Part of the vocabulary that the pieces of rarer words share.
PIECES = 8 * MEMBERS
_EDGE = VOCABULARY
SIDE = 3
#: Places of the neighbours in a window.
_NEAR = [k for k in range(2 * SIDE + 1) if k != SIDE]
EMBEDDING, HIDDEN = 16, 32
#: Sixteenths of the corpus that each round learns from; early rounds are short, as they change most.
SHARES = (1, 3, 12)
_BATCH, _RATE = 4096, 0.2
#: Longer words are always spelled, which bounds the size of the vocabulary.
_LONGEST = 40
#: A task passes its counts on when it holds more tokens than this.
_REMEMBERED = 300_000
#: Texts that a task works on at once; training mixes the windows of a step, so the network depends on it.
_STEP_BYTES = 8 << 20
_GROUP = 64
_SHAPES = {
    "embedding": (VOCABULARY + 1, EMBEDDING),
    "window": (len(_NEAR), EMBEDDING, HIDDEN),
    "hidden": (HIDDEN,),
    "classes": (HIDDEN, CLASSES),
    "class_bias": (CLASSES,),
    "members": (CLASSES, HIDDEN, MEMBERS),
    "member_bias": (CLASSES, MEMBERS),
}

_tokens = re.compile(r"\w+|[^\w\s]").findall
_tokens_and_ends = re.compile(r"\w+|\n|[^\w\s]").findall


@dataclass(frozen=True)
class LanguageModel:
    """Frequent tokens, most frequent first, and the network's parameters by name."""

    frequent: list[str]
    weights: dict[str, np.ndarray]


@dataclass(frozen=True)
class Corpus:
    """Stored documents as token numbers, the frequent tokens, and the expected count of every number."""

    rows: DataFrame
    frequent: list[str]
    counts: np.ndarray


def _lowered(words: pa.Array) -> list[str]:
    """Tokens of all words in lower case, with a line feed, which no word holds, after each word's."""
    together = pc.binary_join(pa.ListArray.from_arrays(pa.array([0, len(words)], pa.int32()), words), "\n")[0].as_py()
    return _tokens_and_ends(together.lower() + "\n" * bool(len(words)))


class Reader:
    """Turns texts into token numbers; each distinct word of a step is looked up once."""

    def __init__(self, frequent: list[str]):
        self.numbers = {token: k for k, token in enumerate(frequent)} | {"\n": -1}

    def _spelled(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Token numbers of all words in a row, and how many each word has."""
        out: list[int] = []
        tokens = _lowered(words)
        for token, number in zip(tokens, map(self.numbers.get, tokens)):
            if number is not None:
                out.append(number)
            elif len(token) <= 8:
                out.append(VOCABULARY - 1 - zlib.crc32(token.encode()) % PIECES)
            else:
                out += [VOCABULARY - 1 - zlib.crc32(token[i : i + 8].encode()) % PIECES for i in range(0, len(token), 8)]
        flat = np.array(out, dtype=np.int32)
        return flat[flat >= 0], np.diff(np.flatnonzero(flat < 0), prepend=-1) - 1

    def read(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Tokens of all texts in a row, and the n + 1 offsets of the texts."""
        words, ends = at.words(texts)
        coded = words.dictionary_encode()
        flat, size = self._spelled(coded.dictionary)
        first, codes = np.cumsum(size) - size, np.asarray(coded.indices)
        count = size[codes]
        offsets = np.concatenate([[0], np.cumsum(count)])
        place = np.repeat(first[codes] - offsets[:-1], count) + np.arange(offsets[-1])
        return flat[place], offsets[ends]


def _padded(tokens: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Tokens with the edge around and between texts, and the place of each token there."""
    padded = np.full(len(tokens) + SIDE * len(offsets), _EDGE, dtype=np.int32)
    place = np.arange(len(tokens)) + SIDE * (at.rows_of(offsets) + 1)
    padded[place] = tokens
    return padded, place


def _stretches(padded: np.ndarray, size: int) -> Iterator[np.ndarray]:
    """Stretches of ``size`` tokens to predict, each with its neighbours on both sides."""
    for k in range(0, len(padded) - 2 * SIDE, size):
        yield padded[k : k + size + 2 * SIDE]


def _exponentials(out: np.ndarray) -> np.ndarray:
    """Replace the outputs by their exponentials; they are cut at 60 to stay finite."""
    if out.max(initial=0) > 60:
        np.minimum(out, 60, out=out)
    return np.exp(out, out=out)


def _class_outputs(weights: dict[str, np.ndarray], hidden: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Exponentials for every class, and their sum in each row."""
    out = hidden @ weights["classes"]
    out += weights["class_bias"]
    return _exponentials(out), out @ np.ones(CLASSES, dtype=out.dtype)


def _member_outputs(weights: dict[str, np.ndarray], hidden: np.ndarray, groups: list[tuple[int, int, int]]) -> tuple[np.ndarray, np.ndarray]:
    """Exponentials for every token of the row's class, and their sum in each row."""
    out, total = np.empty((len(hidden), MEMBERS), dtype=hidden.dtype), np.empty(len(hidden), dtype=hidden.dtype)
    for c, a, b in groups:
        np.matmul(hidden[a:b], weights["members"][c], out=out[a:b])
        out[a:b] += weights["member_bias"][c]
    _exponentials(out)
    ones = np.ones(MEMBERS, dtype=out.dtype)
    for _, a, b in groups:
        np.matmul(out[a:b], ones, out=total[a:b])
    return out, total


def _by_class(target: np.ndarray) -> tuple[np.ndarray, list[tuple[int, int, int]]]:
    """Order of the targets by class without the edges, and (class, start, end) of each class in it."""
    group = (target // MEMBERS).astype(np.uint8)
    ends = np.cumsum(np.bincount(group, minlength=CLASSES + 1)[:CLASSES]).tolist()
    order = np.argsort(group, kind="stable")[: ends[-1]]
    return order, [(c, a, b) for c, (a, b) in enumerate(zip([0, *ends], ends)) if b > a]


def _hidden(weights: dict[str, np.ndarray], stretch: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Embedded tokens of a stretch, and the hidden layer for each token to predict."""
    seen, n = weights["embedding"].take(stretch, axis=0), len(stretch) - 2 * SIDE
    total = seen[:n] @ weights["window"][0]
    for k, w in zip(_NEAR[1:], weights["window"][1:]):
        total += seen[k : k + n] @ w
    total += weights["hidden"]
    return seen, np.tanh(total, out=total)


def log_probabilities(weights: dict[str, np.ndarray], stretch: np.ndarray) -> np.ndarray:
    """Log-probability of each token of a stretch between its neighbours; 0 for edges."""
    target = stretch[SIDE:-SIDE]
    order, groups = _by_class(target)
    hidden, target = _hidden(weights, stretch)[1].take(order, axis=0), target[order]
    rows, member = np.arange(len(target)), target % MEMBERS
    own, total = _class_outputs(weights, hidden)
    found = own[rows, target // MEMBERS] / total
    own, total = _member_outputs(weights, hidden, groups)
    found *= own[rows, member] / total
    out = np.zeros(len(stretch) - 2 * SIDE, dtype=np.float32)
    out[order] = np.log(np.maximum(found, np.finfo(np.float32).tiny))
    return out


def slopes(weights: dict[str, np.ndarray], stretch: np.ndarray) -> dict[str, np.ndarray]:
    """Slope of the stretch's negative log-probability in each parameter."""
    out = {name: np.zeros_like(weights[name]) for name in ("members", "member_bias", "window")}
    target = stretch[SIDE:-SIDE]
    order, groups = _by_class(target)
    seen, every = _hidden(weights, stretch)
    hidden, target = every.take(order, axis=0), target[order]
    rows, member = np.arange(len(target)), target % MEMBERS
    error, total = _class_outputs(weights, hidden)
    error /= total[:, None]
    error[rows, target // MEMBERS] -= 1
    own_back = error @ weights["classes"].T
    own, total = _member_outputs(weights, hidden, groups)
    own /= total[:, None]
    own[rows, member] -= 1
    for c, a, b in groups:
        np.matmul(hidden[a:b].T, own[a:b], out=out["members"][c])
        np.add.reduce(own[a:b], axis=0, out=out["member_bias"][c])
        own_back[a:b] += own[a:b] @ weights["members"][c].T
    back = np.zeros_like(every)
    back[order] = own_back * (1 - hidden * hidden)
    seen_back, n = np.zeros_like(seen), len(every)
    for k, w, slope in zip(_NEAR, weights["window"], out["window"]):
        np.matmul(seen[k : k + n].T, back, out=slope)
        seen_back[k : k + n] += back @ w.T
    by_token = [np.bincount(stretch, weights=column, minlength=VOCABULARY + 1) for column in seen_back.T]
    return out | {
        "embedding": np.stack(by_token, axis=1).astype(np.float32),
        "hidden": back.sum(axis=0),
        "classes": hidden.T @ error,
        "class_bias": error.sum(axis=0),
    }


class Learner:
    """Adagrad over windows, from shared parameters that stay as they are."""

    def __init__(self, weights: dict[str, np.ndarray], seed: int):
        self.weights = {name: w.copy() for name, w in weights.items()}
        self.squares = {name: np.full_like(w, 1.0) for name, w in weights.items()}
        self.random = np.random.default_rng(seed)
        self.tokens = 0

    def learn(self, tokens: np.ndarray, offsets: np.ndarray) -> None:
        """One pass over all windows of some texts, a stretch at a time in random order."""
        stretches = list(_stretches(_padded(tokens, offsets)[0], _BATCH))
        for k in self.random.permutation(len(stretches)):
            for name, slope in slopes(self.weights, stretches[k]).items():
                self.squares[name] += slope * slope
                slope /= np.sqrt(self.squares[name])
                slope *= _RATE
                self.weights[name] -= slope
        self.tokens += len(tokens)


def _one_thread_a_task(docs: DataFrame) -> None:
    """Keep numpy's matrix products in the one core that a task has; more threads only wait for each other."""
    docs.sparkSession.sparkContext.environment.setdefault("OPENBLAS_NUM_THREADS", "1")


def _frequent(docs: DataFrame) -> tuple[list[str], np.ndarray]:
    """The most frequent tokens of the corpus and the expected count of every number."""

    def rows(found: dict[str, int]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(found.keys(), pa.string()), pa.array(found.values(), pa.int64())], names=["token", "n"])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: dict[str, int] = {}
        for batch in at.steps(batches, "text", _STEP_BYTES):
            words, counts = pc.value_counts(at.words(at.text_column(batch, "text"))[0]).flatten()
            left = iter([*np.asarray(counts).tolist(), 0])
            n = next(left)
            for token in _lowered(words):
                if token == "\n":
                    n = next(left)
                else:
                    token = token if len(token) <= _LONGEST else ""
                    found[token] = found.get(token, 0) + n
            if len(found) > _REMEMBERED:
                yield rows(found)
                found = {}
        yield rows(found)

    counted = saved(docs.select("text").mapInArrow(count, "token string, n long").groupBy("token").agg(F.sum("n").alias("n")), "tokens")
    total = counted.agg(F.sum("n")).first()[0] or 0
    top = counted.where("token <> ''").orderBy(F.desc("n"), "token").limit(VOCABULARY - PIECES).collect()
    known = np.array([r.n for r in top], dtype=np.float64)
    rest = np.full(VOCABULARY - len(top), 0.0)
    rest[-PIECES:] = (total - known.sum()) / PIECES
    return [r.token for r in top], np.concatenate([known, rest]) + 0.1


def _start(counts: np.ndarray) -> dict[str, np.ndarray]:
    """Small random parameters; the biases state how frequent each token is."""
    random = np.random.default_rng(0)
    weights = {name: random.normal(0, 0.1, shape).astype(np.float32) for name, shape in _SHAPES.items()}
    grid = counts.reshape(CLASSES, MEMBERS)
    weights["class_bias"] = np.log(grid.sum(axis=1) / grid.sum()).astype(np.float32)
    weights["member_bias"] = np.log(grid / grid.sum(axis=1, keepdims=True)).astype(np.float32)
    weights["members"] *= 0.1
    weights["classes"] *= 0.1
    return weights


def _averaged(learned: DataFrame, learners: int) -> dict[str, np.ndarray]:
    """Mean of the learners' parameters by tokens read; no task adds up more than 64 of them."""

    def add(parts: pd.DataFrame) -> pd.DataFrame:
        total = sum(np.frombuffer(v, dtype=np.float32) * np.float64(n) for v, n in zip(parts["value"], parts["n"]))
        n = parts["n"].sum()
        return pd.DataFrame({"name": parts["name"][:1], "learner": parts["learner"][:1] // _GROUP, "n": [n], "value": [(total / n).astype(np.float32).tobytes()]})

    while True:
        group = F.floor(F.col("learner") / _GROUP)
        learned = learned.groupBy("name", group).applyInPandas(lambda key, parts: add(parts.sort_values("learner", ignore_index=True)), learned.schema)
        learners = -(-learners // _GROUP)
        if learners <= 1:
            return {r.name: np.frombuffer(r.value, dtype=np.float32).reshape(_SHAPES[r.name]) for r in learned.collect()}  # one row for each name


def _numbered(docs: DataFrame, frequent: list[str]) -> DataFrame:
    """The other columns of the documents, and ``tokens``: the token numbers of the text, 16 bits each."""
    shared, others = docs.sparkSession.sparkContext.broadcast(frequent), docs.drop("text").schema
    names = others.names

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        reader = Reader(shared.value)
        for batch in at.steps(batches, "text", _STEP_BYTES):
            tokens, offsets = reader.read(at.text_column(batch, "text"))
            ends = pa.py_buffer((2 * offsets).astype(np.int32))
            coded = pa.Array.from_buffers(pa.binary(), len(batch), [None, ends, pa.py_buffer(tokens.astype("<u2"))])
            yield pa.RecordBatch.from_arrays([*map(batch.column, names), coded], names=[*names, "tokens"])

    return docs.mapInArrow(run, StructType([*others.fields, StructField("tokens", BinaryType())]))


def _stored(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
    """Steps of numbered documents with all their tokens in a row, and the n + 1 offsets of the documents."""
    for batch in at.steps(batches, "tokens", _STEP_BYTES // 2):
        data, ends = at.raw_bytes(batch.column("tokens"))
        yield batch, data.view("<u2").astype(np.int32), ends // 2


def tokenized(docs: DataFrame) -> Corpus:
    """The documents as numbers of the corpus's own vocabulary, stored for training and scoring."""
    _one_thread_a_task(docs)
    frequent, counts = _frequent(docs)
    part = F.pmod(F.xxhash64("text"), F.lit(sum(SHARES))).alias("part")
    return Corpus(saved(_numbered(docs.select(*{"doc_id"} & {*docs.columns}, part, "text"), frequent), "numbered"), frequent, counts)


def train(docs: DataFrame | Corpus) -> LanguageModel:
    """Model learned from all windows of all documents."""
    corpus = docs if isinstance(docs, Corpus) else tokenized(docs)
    weights = _start(corpus.counts)
    context = corpus.rows.sparkSession.sparkContext
    for number, share in enumerate(SHARES):
        shared, first = context.broadcast(weights), sum(SHARES[:number])

        def learn(batches: Iterator[pa.RecordBatch], shared=shared, number=number) -> Iterator[pa.RecordBatch]:
            lane = TaskContext.get().partitionId()
            learner = Learner(shared.value, seed=lane * len(SHARES) + number)
            for _, tokens, offsets in _stored(batches):
                learner.learn(tokens, offsets)
            if learner.tokens:
                names = list(_SHAPES)
                values = pa.array([learner.weights[name].tobytes() for name in names], pa.binary())
                yield pa.RecordBatch.from_arrays([pa.array(names), pa.array([lane] * len(names), pa.int64()), pa.array([float(learner.tokens)] * len(names)), values], names=["name", "learner", "n", "value"])

        own = corpus.rows.where(F.col("part").between(first, first + share - 1)).select("tokens")
        learned = saved(own.mapInArrow(learn, "name string, learner long, n double, value binary"), "learned")
        learners = (learned.agg(F.max("learner")).first()[0] or 0) + 1
        weights = weights | _averaged(learned, learners)
    return LanguageModel(corpus.frequent, weights)


def score(docs: DataFrame | Corpus, model: LanguageModel) -> DataFrame:
    """One row per document: doc_id, n_tokens, log_likelihood and its mean per token (NULL for none).

    A stored corpus must be the one that the model was trained on, whose numbers it knows.
    """
    if isinstance(docs, Corpus) and docs.frequent != model.frequent:
        raise ValueError("the corpus has another vocabulary than the model")
    rows = docs.rows.select("doc_id", "tokens") if isinstance(docs, Corpus) else _numbered(docs.select("doc_id", "text"), model.frequent)
    _one_thread_a_task(rows)
    shared = rows.sparkSession.sparkContext.broadcast(model.weights)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, tokens, offsets in _stored(batches):
            padded, place = _padded(tokens, offsets)
            found = [log_probabilities(shared.value, s) for s in _stretches(padded, 4 * _BATCH)]
            found = np.concatenate(found)[place - SIDE].astype(np.float64) if found else np.zeros(0)
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(np.diff(offsets)), pa.array(at.sums(found, offsets))], names=["doc_id", "n_tokens", "log_likelihood"])

    kind = rows.schema["doc_id"].dataType.simpleString()
    scored = rows.mapInArrow(run, f"doc_id {kind}, n_tokens long, log_likelihood double")
    return scored.withColumn("mean_log_likelihood", F.col("log_likelihood") / F.nullif("n_tokens", F.lit(0)))
