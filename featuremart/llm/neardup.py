"""Near-duplicate documents by SimHash fingerprints and vantage points.

Every document gets a 64-bit fingerprint of its word shingles.  Fingerprints
that differ in few bits are linked, and linked documents form one group.

The search partitions distinct fingerprints by Hamming distance.  Its first
level measures distance on six blocks of bits: two fingerprints at most four
bits apart have distance 0 on at least two blocks, so they meet in the shard of
those two blocks.  A shard that is still large is divided by its members'
distance to a vantage point, in shells four bits wide; by the triangle
inequality linked fingerprints lie in the same or in neighbouring shells, so
every shard also takes the shell next to it.  Inside a shard the same bound
limits which shells are compared.  All links are found; members of a dense
group are reached from one another, so a group of n gives about n links and
never all its pairs.

Edge cases: texts without a word (or NULL) have fingerprint 0 and are linked
like any other; fewer words than a shingle count as one shingle; equal texts
share one fingerprint, which is searched once; documents without a doc_id are
grouped, but a group's id is its smallest non-NULL doc_id.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from featuremart.llm import arrow_text as at
from featuremart.llm.components import connected
from featuremart.llm.tables import saved

SEED = 42
MAX_BITS = 4
#: First bit and width of the blocks; MAX_BITS changed bits leave at least two untouched.
_BLOCKS = [(0, 11), (11, 11), (22, 11), (33, 11), (44, 10), (54, 10)]
#: Shards above this size are divided by a vantage point, so often at most.
_SHARD = 1 << 14
_DIVISIONS = 4
#: Groups up to this size inside a shard are compared pair by pair.
_SMALL = 16


def simhashes(texts: pa.Array, width: int) -> np.ndarray:
    """SimHash of each text: a bit is set if over half the shingle hashes have it.

    Shingles are ``width`` lower-cased (A-Z) words joined by single spaces.
    """
    words, ends = at.words(pc.ascii_lower(texts))
    n = np.diff(ends)
    size = np.asarray(pc.binary_length(words), dtype=np.int64)
    begin = np.concatenate([[0], np.cumsum(size + 1)])
    body = " ".join(words.to_pylist()).encode()
    shingles = np.where(n >= width, n - width + 1, np.minimum(n, 1))
    row = np.repeat(np.arange(len(texts)), shingles)
    start = np.concatenate([[0], np.cumsum(shingles)])
    first = ends[:-1][row] + np.arange(len(row)) - start[row]
    last = np.minimum(first + width, ends[1:][row])
    digest = xxhash.xxh64_intdigest
    hashes = np.fromiter((digest(body[a:b], SEED) for a, b in zip(begin[first].tolist(), (begin[last] - 1).tolist())), dtype=np.uint64, count=len(row))
    out = np.zeros(len(texts), dtype=np.uint64)
    filled = np.flatnonzero(shingles)
    if len(filled):
        for bit in range(64):
            ones = np.add.reduceat(((hashes >> np.uint64(bit)) & np.uint64(1)).astype(np.int32), start[filled])
            out[filled] |= (2 * ones > shingles[filled]).astype(np.uint64) << np.uint64(bit)
    return out


def fingerprints(docs: DataFrame, width: int = 4) -> DataFrame:
    """One row per document: its columns but the text, and its fingerprint ``print`` (as a signed long)."""
    others = [c for c in docs.columns if c != "text"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in at.steps(batches, "text"):
            yield pa.RecordBatch.from_arrays([*map(batch.column, others), pa.array(simhashes(at.text_column(batch, "text"), width).view(np.int64))], names=[*others, "print"])

    return docs.mapInArrow(run, docs.select(others).schema.add("print", "long"))


def _reached(prints: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Links (start, reached) that join every group of near fingerprints.

    Members are kept by their distance to a vantage point; only shells that the
    triangle inequality allows are compared, and each member is reached once.
    """
    shell_of = np.bitwise_count(prints ^ prints[0]).astype(np.int64)
    shells = {int(s): np.flatnonzero(shell_of == s) for s in np.unique(shell_of)}
    a, b = [], []
    for s in sorted(shells):
        while len(shells[s]):
            root, shells[s] = shells[s][0], shells[s][1:]
            waiting = [(s, np.array([root]))]
            while waiting:
                at_shell, front = waiting.pop()
                for near in range(at_shell - MAX_BITS, at_shell + MAX_BITS + 1):
                    rest = shells.get(near)
                    if rest is None or not len(rest):
                        continue
                    hit = np.zeros(len(rest), dtype=bool)
                    for k in range(0, len(front), 128):
                        hit |= (np.bitwise_count(prints[front[k : k + 128], None] ^ prints[rest]) <= MAX_BITS).any(axis=0)
                    if hit.any():
                        shells[near] = rest[~hit]
                        waiting.append((near, rest[hit]))
                        a.append(np.full(int(hit.sum()), root))
                        b.append(rest[hit])
    none = np.zeros(0, dtype=np.int64)
    return (np.concatenate(a), np.concatenate(b)) if a else (none, none)


def _shard_links(shards: np.ndarray, prints: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Links within each shard; rows are sorted by shard."""
    edge = np.flatnonzero(np.diff(shards)) + 1
    start, end = np.concatenate([[0], edge]), np.concatenate([edge, [len(shards)]])
    stop = np.repeat(end, end - start)
    small = np.repeat(end - start <= _SMALL, end - start)
    a, b = [], []
    for step in range(1, _SMALL):
        left = np.flatnonzero(small & (np.arange(len(shards)) + step < stop))
        if not len(left):
            break
        near = left[np.bitwise_count(prints[left] ^ prints[left + step]) <= MAX_BITS]
        a.append(near)
        b.append(near + step)
    for s, e in zip(start, end):
        if e - s > _SMALL:
            x, y = _reached(prints[s:e])
            a.append(x + s)
            b.append(y + s)
    none = np.zeros(0, dtype=np.int64)
    return (prints[np.concatenate(a)], prints[np.concatenate(b)]) if a else (none, none)


def _search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Links of whole shards; a shard may run over several batches."""

    def found(shards: np.ndarray, prints: np.ndarray) -> pa.RecordBatch:
        a, b = _shard_links(shards, prints)
        return pa.RecordBatch.from_arrays([pa.array(a.view(np.int64)), pa.array(b.view(np.int64))], names=["a", "b"])

    shards, prints = np.zeros(0, np.int64), np.zeros(0, np.uint64)
    for batch in batches:
        shards = np.concatenate([shards, np.asarray(batch.column("shard"))])
        prints = np.concatenate([prints, np.asarray(batch.column("print")).view(np.uint64)])
        cut = int(np.searchsorted(shards == shards[-1], True)) if len(shards) else 0
        if cut:
            yield found(shards[:cut], prints[:cut])
            shards, prints = shards[cut:], prints[cut:]
    if len(shards):
        yield found(shards, prints)


def near_links(prints: DataFrame) -> DataFrame:
    """Links (a, b) that join all distinct ``print`` values within MAX_BITS bits."""
    block = [F.shiftrightunsigned("print", start).bitwiseAND(F.lit((1 << width) - 1)) for start, width in _BLOCKS]
    keys = [F.xxhash64(F.lit(k), a, b) for k, (a, b) in enumerate(combinations(block, 2))]
    shards = prints.select("print", F.explode(F.array(*keys)).alias("shard"))
    for level in range(_DIVISIONS):
        sizes = shards.groupBy("shard").agg(F.count(F.lit(1)).alias("n"), F.min(F.struct(F.xxhash64("print", F.lit(level)), "print")).getField("print").alias("vantage"))
        large = saved(sizes.where(F.col("n") > _SHARD).select("shard", "vantage"), "large-shards")
        if large.isEmpty():
            break
        shell = F.floor(F.bit_count(F.col("print").bitwiseXOR(F.col("vantage"))) / MAX_BITS)
        places = F.when(F.col("vantage").isNull(), F.array("shard")).otherwise(F.array(F.xxhash64("shard", shell), F.xxhash64("shard", shell - 1)))
        shards = saved(shards.join(large, "shard", "left").select("print", F.explode(places).alias("shard")), "shards")
    parts = int(prints.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return shards.repartition(parts, "shard").sortWithinPartitions("shard").select("shard", "print").mapInArrow(_search, "a long, b long")


def _lowest(prints: DataFrame, key: Column) -> tuple[DataFrame, DataFrame]:
    """Each ``print`` with its group's ``root``, and each root with the group's smallest non-NULL ``key``."""
    distinct = saved(prints.groupBy("print").agg(F.min(key).alias("first")), "distinct-prints")
    roots = connected(near_links(distinct.select("print"))).withColumnRenamed("node", "print")
    groups = saved(distinct.join(roots, "print", "left").select("print", "first", F.coalesce("root", "print").alias("root")), "groups")
    lowest = saved(groups.groupBy("root").agg(F.min("first").alias("lowest")), "lowest")
    return groups.select("print", "root"), lowest


def near_duplicates(docs: DataFrame, width: int = 4) -> DataFrame:
    """One row per document: doc_id, fingerprint (16 hex digits) and component_id.

    component_id is the smallest doc_id that links lead to, the document's own
    included.
    """
    prints = saved(fingerprints(docs.select("doc_id", "text"), width), "fingerprints")
    groups, lowest = _lowest(prints, F.col("doc_id"))
    by_print = saved(groups.join(lowest, "root").select("print", F.col("lowest").alias("component_id")), "components")
    return prints.join(by_print, "print").select("doc_id", F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"), "component_id")


def keep_one_of_each(docs: DataFrame, width: int = 4) -> DataFrame:
    """One row of each group of near duplicates: that with the smallest doc_id.

    Rows count one by one, also those that share a doc_id or have none; a row
    without a doc_id stays only if its whole group has none.
    """
    row = "row_id"
    while row in map(str.lower, docs.columns):
        row += "_"
    # written, so that a row has the same number whenever it is read
    numbered = saved(docs.withColumn(row, F.monotonically_increasing_id()), "numbered")
    prints = saved(fingerprints(numbered.select("doc_id", F.col(row).alias("row"), "text"), width), "fingerprints")
    first = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "row")
    kept = _lowest(prints, first)[1].select("lowest.row")
    removed = saved(prints.select("row").join(kept, "row", "left_anti").withColumnRenamed("row", row), "removed")
    return numbered.join(removed, row, "left_anti").select(*docs.columns)
