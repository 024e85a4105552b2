"""Quality rules: keep documents that read like trusted text.

Two multinomial distributions over hashed byte n-grams are compared: one of a
trusted target (documents labelled good and not toxic), one of the whole raw
corpus.  A document's score is its log-likelihood ratio between the two,
divided by its number of n-grams, so long and short documents share one
threshold.  An insult or two hardly move the mean of a long text, so the same
ratio is also taken over every short window of it, and the worst window must
reach a threshold of its own, learned from labelled documents that are no part
of the target.  Before that, plain rules reject very short and self-repeating
documents.

Counting reads every document once and sends one small vector per task to the
shuffle; the model is a fixed number of buckets, whatever the corpus size.

Edge cases: a NULL text is an empty one and fails the word minimum; without any
trusted document the two distributions are the same, every ratio is 0 and only
the plain rules decide; without a toxic or a clean labelled document there is no
threshold for windows; a text shorter than a window is one window; repeated rows are judged alike; other columns pass
through untouched.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from featuremart.llm import arrow_text as at


@dataclass(frozen=True)
class QualityRules:
    """Parameters of the rules.

    gram: bytes in an n-gram; buckets: size of the hashed distribution;
    trusted_docs: most labelled documents that make up the trusted target;
    prior: pseudo-counts that pull the target towards the raw corpus, as a
    share of the target's n-grams; rare: occurrences added to every bucket, so
    that rare n-grams tell little; threshold: least ratio per n-gram; window:
    n-grams in a window; window_threshold: least ratio per n-gram of every
    window, set by ``calibrated``; min_words and max_repeat_share: the plain rules.
    """

    gram: int = 4
    buckets: int = 1 << 16
    trusted_docs: int = 20_000
    prior: float = 0.05
    rare: float = 20.0
    threshold: float = -0.4
    window: int = 16
    window_threshold: float = -np.inf
    min_words: int = 10
    max_repeat_share: float = 0.2


STATS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
_WINDOW = 5
#: Thresholds for windows are multiples of this.
_STEP = 0.01
_STARTS_IN_WORD = np.array([b & 0xC0 != 0x80 and b not in b" \t\n\v\f\r" for b in range(256)])
_SYMBOL = np.array([b in b"#*$%&|<>" for b in range(256)])


def text_stats(texts: pa.Array) -> dict[str, np.ndarray]:
    """Counts of the plain rules for each text, by name as in STATS.

    word_chars: code points in words; n_symbols: characters of ``#*$%&|<>``;
    n_dup_lines: lines with a word that equal an earlier line; n_repeat_words:
    words inside a five-word window that the text holds at least twice.
    """
    body, ends = at.raw_bytes(texts)
    words, word_ends = at.words(texts)
    lines, line_ends = at.lines(texts)
    out = {"n_words": np.diff(word_ends), "word_chars": at.sums(_STARTS_IN_WORD[body], ends), "n_symbols": at.sums(_SYMBOL[body], ends)}

    codes = np.asarray(lines.dictionary_encode().indices, dtype=np.int64)
    distinct = np.unique(at.rows_of(line_ends) * (len(codes) + 1) + codes)
    out["n_dup_lines"] = np.diff(line_ends) - np.bincount(distinct // (len(codes) + 1), minlength=len(texts))

    codes = np.asarray(words.dictionary_encode().indices, dtype=np.uint64)
    row = at.rows_of(word_ends)
    repeated = np.zeros(len(codes), dtype=bool)
    windows = at.window_hashes(codes, _WINDOW)
    inside = np.flatnonzero(row[: len(windows)] == row[_WINDOW - 1 :][: len(windows)])
    keys = at.mixed(windows[inside] ^ at.mixed(row[inside]))
    order = np.argsort(keys)
    same = keys[order][1:] == keys[order][:-1]
    twice = np.zeros(len(keys), dtype=bool)
    twice[order[1:][same]] = True
    twice[order[:-1][same]] = True
    for k in range(_WINDOW):
        repeated[inside[twice] + k] = True
    out["n_repeat_words"] = at.sums(repeated, word_ends)
    return out


def _grams(texts: pa.Array, rules: QualityRules) -> tuple[np.ndarray, np.ndarray]:
    """Bucket of the n-gram at every byte, and the text offsets.

    The n-gram at a text's last bytes runs on into the next text's; it is one
    of many and only the buckets of whole batches depend on it, so those few
    are set to the bucket after the last, which has no weight.
    """
    body, ends = at.raw_bytes(texts)
    code = np.zeros(len(body), dtype=np.uint32)
    for k in range(min(rules.gram, len(body))):
        code[: len(body) - k] = code[: len(body) - k] * np.uint32(0x01000193) ^ body[k:]
    code = (code * np.uint32(0x9E3779B1)) >> np.uint32(32 - (rules.buckets.bit_length() - 1))
    for k in range(1, rules.gram):
        last = ends[1:] - k
        code[last[last >= ends[:-1]]] = rules.buckets
    return code, ends


def _held_out() -> Column:
    """A quarter of the documents, for the threshold of windows; the target has none of them."""
    return F.pmod(F.xxhash64("doc_id"), F.lit(4)) == 0


def fit(docs: DataFrame, labels: DataFrame, rules: QualityRules = QualityRules()) -> np.ndarray:
    """Log ratio of the trusted to the raw probability for each bucket.

    ``labels`` has doc_id, quality and toxic.  At most ``rules.trusted_docs``
    of its good rows that are not held out, those with the smallest hash of
    doc_id, form the target.
    """
    chosen = (
        labels.where("quality = 1 AND coalesce(toxic, 0) = 0 AND doc_id IS NOT NULL").where(~_held_out())
        .select("doc_id").distinct().orderBy(F.xxhash64("doc_id"), "doc_id").limit(rules.trusted_docs)
    )
    marked = docs.select("doc_id", "text").join(F.broadcast(chosen.withColumn("trusted", F.lit(True))), "doc_id", "left")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        raw, good = np.zeros(rules.buckets + 1), np.zeros(rules.buckets + 1)
        for batch in at.steps(batches, "text"):
            grams, ends = _grams(at.text_column(batch, "text"), rules)
            raw += np.bincount(grams, minlength=len(raw))
            trusted = np.asarray(batch.column("trusted").fill_null(False), dtype=bool)
            good += np.bincount(grams[np.repeat(trusted, np.diff(ends))], minlength=len(raw))
        seen = np.flatnonzero(raw[:-1])
        yield pa.RecordBatch.from_arrays([pa.array(seen), pa.array(raw[seen]), pa.array(good[seen])], names=["bucket", "raw", "good"])

    counts = marked.mapInArrow(count, "bucket long, raw double, good double").groupBy("bucket").agg(F.sum("raw").alias("raw"), F.sum("good").alias("good"))
    raw, good = np.ones(rules.buckets), np.zeros(rules.buckets)
    for r in counts.collect():  # at most one row a bucket
        raw[r.bucket] += r.raw
        good[r.bucket] += r.good
    good += rules.rare * good.sum() / raw.sum()
    raw += rules.rare
    share = raw / raw.sum()
    prior = max(1.0, rules.prior * good.sum())
    return np.log((good + prior * share) / (good.sum() + prior) / share)


def ratios(texts: pa.Array, weights: np.ndarray, rules: QualityRules) -> tuple[np.ndarray, np.ndarray]:
    """Log-likelihood ratio per n-gram of each text and of its worst window; 0 for texts without one."""
    grams, ends = _grams(texts, rules)
    total = np.zeros(len(grams) + 1)
    np.cumsum(np.append(weights, 0.0)[grams], out=total[1:])
    size = np.diff(ends)
    whole = (total[ends[1:]] - total[ends[:-1]]) / np.maximum(1, size - rules.gram + 1)
    windows = np.full(len(grams), np.inf)
    windows[: max(0, len(total) - rules.window)] = (total[rules.window :] - total[: -rules.window]) / rules.window
    for k in range(1, rules.window + rules.gram - 1):  # these would run on into the next text
        last = ends[1:] - k
        windows[last[last >= ends[:-1]]] = np.inf
    worst, filled = whole.copy(), size > 0
    if filled.any():
        worst[filled] = np.minimum.reduceat(windows, ends[:-1][filled])
    return whole, np.where(np.isinf(worst), whole, worst)


def verdicts(texts: pa.Array, weights: np.ndarray, rules: QualityRules) -> dict[str, np.ndarray]:
    """Statistics, ``base_failed``, ``score``, ``worst`` and ``kept`` of each text."""
    out = text_stats(texts)
    out["base_failed"] = (out["n_words"] < rules.min_words) | (out["n_repeat_words"] > rules.max_repeat_share * out["n_words"] + 1e-9)
    out["score"], out["worst"] = ratios(texts, weights, rules)
    out["kept"] = ~out["base_failed"] & (out["score"] >= rules.threshold) & (out["worst"] >= rules.window_threshold)
    return out


def calibrated(docs: DataFrame, labels: DataFrame, weights: np.ndarray, rules: QualityRules = QualityRules()) -> QualityRules:
    """The rules with the threshold for windows that best parts toxic from clean documents.

    It is learned from all labelled documents that are held out and pass the
    other rules: it misjudges the fewest of them.
    """
    model = docs.sparkSession.sparkContext.broadcast(weights)
    others = replace(rules, window_threshold=-np.inf)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in at.steps(batches, "text"):
            found = verdicts(at.text_column(batch, "text"), model.value, others)
            kept = pa.array(found["kept"])
            yield pa.RecordBatch.from_arrays([batch.column("doc_id").filter(kept), pa.array(np.floor(found["worst"] / _STEP).astype(np.int64)).filter(kept)], names=["doc_id", "step"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    steps = docs.select("doc_id", "text").where(_held_out()).mapInArrow(run, f"doc_id {kind}, step long")
    judged = labels.where(_held_out()).groupBy("doc_id").agg(F.max(F.coalesce("toxic", F.lit(0))).alias("toxic"), F.min("quality").alias("quality"))
    toxic, clean = F.col("toxic") == 1, (F.col("toxic") == 0) & (F.col("quality") == 1)
    rows = steps.join(judged, "doc_id").groupBy("step").agg(F.count_if(toxic).alias("toxic"), F.count_if(clean).alias("clean")).collect()  # a row for each step
    if not sum(r.toxic for r in rows) or not sum(r.clean for r in rows):
        return others
    first = min(r.step for r in rows)
    counts = np.zeros((2, max(r.step for r in rows) - first + 2))
    for r in rows:
        counts[:, r.step - first + 1] = r.toxic, r.clean
    gain = np.cumsum(counts[0] - counts[1])
    best = np.flatnonzero(gain == gain.max())
    return replace(rules, window_threshold=float((first + best[len(best) // 2]) * _STEP))


def score_documents(docs: DataFrame, weights: np.ndarray, rules: QualityRules = QualityRules()) -> DataFrame:
    """One row per document: doc_id, the rules' counts, base_failed, score and kept."""
    model = docs.sparkSession.sparkContext.broadcast(weights)
    fields = [*STATS, "base_failed", "score", "kept"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in at.steps(batches, "text"):
            found = verdicts(at.text_column(batch, "text"), model.value, rules)
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), *(pa.array(found[f]) for f in fields)], names=["doc_id", *fields])

    kind = docs.schema["doc_id"].dataType.simpleString()
    counts = ", ".join(f"{f} long" for f in STATS)
    return docs.select("doc_id", "text").mapInArrow(run, f"doc_id {kind}, {counts}, base_failed boolean, score double, kept boolean")


def keep_good(docs: DataFrame, weights: np.ndarray, rules: QualityRules = QualityRules()) -> DataFrame:
    """The documents that pass every rule, with all their columns."""
    model = docs.sparkSession.sparkContext.broadcast(weights)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in at.steps(batches, "text"):
            yield batch.filter(pa.array(verdicts(at.text_column(batch, "text"), model.value, rules)["kept"]))

    return docs.mapInArrow(run, docs.schema)
