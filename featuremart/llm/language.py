"""Language identification by cross-parsing.

For each language a suffix automaton is built from sample text with a known
language.  A document is cut greedily into the longest phrases that occur in
that sample; text of the same language needs few, long phrases.  The language
with the fewest phrases wins.

The automaton is stored as one transition table in which a missing transition
already leads to where the next phrase continues, so parsing is one table
lookup per character and language.  Whole texts are parsed in blocks of fixed
length side by side; each block opens one phrase, for every language alike.

Edge cases: texts that are NULL or have no letter get ``und`` and score 0; ties
go to the first language in alphabetical order; without any sample text every
document is ``und``; repeated rows are judged alike.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from featuremart.llm import arrow_text as at

UNKNOWN = "und"


@dataclass(frozen=True)
class LanguageSample:
    """Bounds of what is learned.

    docs: most sample documents of a language; symbols: most letters and gaps
    that one language's automaton holds; all_symbols: the same over all
    languages, which bounds the model when there are very many.
    """

    docs: int = 64
    symbols: int = 16_384
    all_symbols: int = 1 << 20


@dataclass(frozen=True)
class LanguageModel:
    """Languages, their alphabet, and one transition table for all automata.

    Symbol 0 is a gap between words, 1 a letter outside the alphabet, the last
    one padding.  An entry is twice the next state's row start, plus 1 where a
    new phrase begins.
    """

    languages: list[str]
    alphabet: str
    table: np.ndarray
    starts: np.ndarray


@lru_cache(maxsize=4)
def _symbol_of(alphabet: str) -> np.ndarray:
    """Symbol of each code point."""
    out = np.fromiter((chr(c).isalpha() for c in range(0x110000)), dtype=np.uint8, count=0x110000)
    for k, letter in enumerate(alphabet):
        for c in {letter, letter.upper(), letter.title()}:
            if len(c) == 1:
                out[ord(c)] = k + 2
    return out


def _symbols(texts: pa.Array, alphabet: str) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Symbols of all texts with each run of gaps as one, text offsets, letters per text."""
    body, ends = at.raw_bytes(texts)
    points = np.frombuffer(body.tobytes().decode("utf-8").encode("utf-32-le"), dtype=np.uint32)
    chars = np.concatenate([[0], np.cumsum(at.sums(body & 0xC0 != 0x80, ends))])
    found = _symbol_of(alphabet)[points]
    keep = np.ones(len(found), dtype=bool)
    keep[1:] = (found[1:] != 0) | (found[:-1] != 0)
    return found[keep], np.concatenate([[0], np.cumsum(at.sums(keep, chars))]), at.sums(found != 0, chars)


def _automaton(sample: list[int], width: int) -> np.ndarray:
    """Transitions [state, symbol] of the sample's suffix automaton; -1 for none."""
    size, link, moves = [0], [-1], [{}]
    last = 0
    for c in sample:
        new = len(size)
        size.append(size[last] + 1)
        link.append(0)
        moves.append({})
        p = last
        while p >= 0 and c not in moves[p]:
            moves[p][c] = new
            p = link[p]
        if p >= 0:
            q = moves[p][c]
            if size[p] + 1 == size[q]:
                link[new] = q
            else:
                copy = len(size)
                size.append(size[p] + 1)
                link.append(link[q])
                moves.append(dict(moves[q]))
                link[q] = link[new] = copy
                while p >= 0 and moves[p].get(c) == q:
                    moves[p][c] = copy
                    p = link[p]
        last = new
    out = np.full((len(size), width), -1, dtype=np.int64)
    for state, to in enumerate(moves):
        out[state, list(to)] = list(to.values())
    return out


def build_model(samples: dict[str, list[str]], bounds: LanguageSample = LanguageSample()) -> LanguageModel:
    """Automata of sample texts by language."""
    languages = sorted(samples)
    most = min(bounds.symbols, bounds.all_symbols // max(1, len(languages)))
    letters: dict[str, int] = {}
    for texts in samples.values():
        for c in "".join(texts).lower():
            if c.isalpha():
                letters[c] = letters.get(c, 0) + 1
    alphabet = "".join(sorted(sorted(letters, key=lambda c: (-letters[c], c))[:200]))
    width = len(alphabet) + 3
    tables, starts, base = [], [], 0
    for language in languages:
        found = _symbols(pa.array(["\n".join(samples[language])]), alphabet)[0][:most]
        moves = _automaton(found.tolist(), width)
        between = len(moves)  # state after a letter that the sample lacks, and before the first
        fresh = np.where(moves[0] >= 0, moves[0], between)
        moves = np.vstack([moves, np.full(width, -1)])
        to = (np.where(moves >= 0, moves, fresh) + base) * width * 2 + (moves < 0)
        to[:, -1] = (base + between) * width * 2
        tables.append(to.astype(np.int32 if bounds.all_symbols * 4 * width < 1 << 31 else np.int64).ravel())
        starts.append((base + between) * width)
        base += len(moves)
    return LanguageModel(languages, alphabet, np.concatenate(tables) if tables else np.zeros(0, np.int32), np.array(starts, dtype=np.int64))


def learn(labelled: DataFrame, bounds: LanguageSample = LanguageSample()) -> LanguageModel:
    """Model from rows with ``doc_id``, ``text`` and a known ``lang``.

    The sample of each language is its ``bounds.docs`` documents with the
    smallest hash of doc_id, each cut to what the automaton can hold.
    """
    first = Window.partitionBy("lang").orderBy(F.xxhash64("doc_id"), "doc_id")
    named = labelled.where("lang IS NOT NULL AND text IS NOT NULL").select("doc_id", "lang")
    chosen = named.withColumn("place", F.row_number().over(first)).where(F.col("place") <= bounds.docs)
    texts = labelled.select("doc_id", "lang", "text").join(F.broadcast(chosen), ["doc_id", "lang"])
    samples: dict[str, list[str]] = {}
    room: dict[str, int] = {}
    cut = F.substring("text", 1, bounds.symbols * 2).alias("text")
    found = texts.select("lang", "place", cut).collect()  # bounded by the sample
    for r in sorted(found, key=lambda r: (r.lang, r.place, r.text)):
        if room.setdefault(r.lang, bounds.symbols * 2) > 0:
            samples.setdefault(r.lang, []).append(r.text)
            room[r.lang] -= len(r.text)
    return build_model(samples, bounds)


_BLOCK = 256


def phrases(texts: pa.Array, model: LanguageModel) -> tuple[np.ndarray, np.ndarray]:
    """Phrases needed per text and language, and letters per text."""
    symbols, ends, letters = _symbols(texts, model.alphabet)
    blocks = -(-np.diff(ends) // _BLOCK)
    row = np.repeat(np.arange(len(texts)), blocks)
    first = np.concatenate([[0], np.cumsum(blocks)])[:-1]
    start = ends[:-1][row] + (np.arange(len(row)) - first[row]) * _BLOCK
    stop = np.minimum(start + _BLOCK, ends[1:][row])
    padded = np.append(symbols, len(model.alphabet) + 2).astype(np.int64)
    state = np.repeat(model.starts[:, None], len(row), axis=1).astype(model.table.dtype)
    count = np.zeros(state.shape, dtype=np.int32)
    for k in range(_BLOCK):
        at_k = start + k
        step = model.table[state + padded[np.where(at_k < stop, at_k, len(symbols))].astype(state.dtype)]
        count += step & 1
        state = step >> 1
    out = np.zeros((len(texts), len(model.languages)), dtype=np.int64)
    for k in range(len(model.languages)):
        out[:, k] = np.bincount(row, weights=count[k], minlength=len(texts))
    return out, letters


def predict(texts: pa.Array, model: LanguageModel) -> tuple[np.ndarray, np.ndarray]:
    """Language and score of each text.

    The score is how much fewer phrases the best language needs than the next
    one, from 0 (a tie) to 1.
    """
    if not model.languages:
        return np.full(len(texts), UNKNOWN, dtype=object), np.zeros(len(texts))
    counts, letters = phrases(texts, model)
    best = counts.argmin(axis=1)
    least = np.sort(counts, axis=1)
    score = 1 - least[:, 0] / np.maximum(1, least[:, 1]) if len(model.languages) > 1 else np.ones(len(texts))
    names = np.array(model.languages, dtype=object)[best]
    names[letters == 0] = UNKNOWN
    return names, np.where(letters == 0, 0.0, score)


def identify(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """One row per document: doc_id, lang_pred and score."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in at.steps(batches, "text"):
            names, score = predict(at.text_column(batch, "text"), shared.value)
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(names, pa.string()), pa.array(score)], names=["doc_id", "lang_pred", "score"])

    return docs.select("doc_id", "text").mapInArrow(run, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, lang_pred string, score double")


def keep_identified(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """The documents with a language, all columns kept and ``lang`` set to it."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in at.steps(batches, "text"):
            names, _ = predict(at.text_column(batch, "text"), shared.value)
            place = batch.schema.get_field_index("lang")
            found = batch.set_column(place, batch.schema.field(place), pa.array(names, batch.schema.field(place).type))
            yield found.filter(pa.array(names != UNKNOWN))

    return docs.mapInArrow(run, docs.schema)
