"""Cluster vectors around centroids with exact integer arithmetic (Lloyd's method).

The vectors are stored by *columns*: each shard of neighbouring dimensions is a
column of its own in the written table, so a task that works for one shard reads
nothing else and needs only the shard's slice of the centroids.  In each round

* every column block gives the squared distances of its part of the vectors to
  the centroids' slices,
* the blocks of the same vectors are added up, which gives exact distances, and
  each vector takes the nearest centroid (the smaller number if equal),
* every shard adds up its own part of the vectors by cluster and replaces its
  slice of the centroids by the means, rounded down.

Vectors travel in chunks of bounded size, never by cluster, so a cluster or a
repeated vector that makes up most rows costs no task more than others.  Only
centroids pass through the driver.

Edge cases: vectors of another size, with a NULL or a component that is not
finite are left out; equal vectors get the same cluster; a centroid without
vectors stays where it is; with fewer vectors than centroids each vector is a
start; other columns are ignored; an empty table gives empty results.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from featuremart.llm.tables import saved

#: Vectors that travel together.
_CHUNK = 1024
#: Larger components count as this, so that squared distances fit 64 bits.
LARGEST = 1 << 27


def whole_vectors(vectors: DataFrame, dimensions: int, scale: float) -> DataFrame:
    """Vectors (id, vector) of the given size with components floor(scale * x)."""
    whole = (F.size("vector") == dimensions) & F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    scaled = lambda x: F.floor(F.greatest(F.lit(-float(LARGEST)), F.least(F.lit(float(LARGEST)), x.cast("double") * scale)))
    return vectors.where(whole).select("id", F.transform("vector", scaled).alias("vector"))


def first_by(vectors: DataFrame, order: Column, k: int) -> np.ndarray:
    """The k vectors that come first in an order, as starts."""
    rows = vectors.orderBy(order.asc_nulls_last(), "vector").limit(k).collect()
    return np.array([r.vector for r in rows], dtype=np.int64)


def _matrix(cell: pa.Scalar, columns: int, kind: str = "<i4") -> np.ndarray:
    return np.frombuffer(cell.as_buffer(), dtype=kind).reshape(-1, columns).astype(np.int64)


def _by_columns(vectors: DataFrame, edges: list[int]) -> DataFrame:
    """Chunks of vectors: their ids, and one binary column for each shard of dimensions."""
    names = [f"part_{s}" for s in range(len(edges) - 1)]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = batch.column("vector").flatten().to_numpy().reshape(-1, edges[-1]).astype("<i4")
            cuts = np.append(np.arange(0, len(batch), _CHUNK), len(batch)).astype(np.int32)
            ids = pa.ListArray.from_arrays(pa.array(cuts), batch.column("id"))
            parts = [pa.array([values[a:b, low:high].tobytes() for a, b in zip(cuts, cuts[1:])], pa.binary()) for low, high in zip(edges, edges[1:])]
            yield pa.RecordBatch.from_arrays([ids, *parts], names=["ids", *names])

    kind = vectors.schema["id"].dataType.simpleString()
    chunks = vectors.select("id", "vector").mapInArrow(run, f"ids array<{kind}>, {', '.join(f'{n} binary' for n in names)}")
    return saved(chunks.withColumn("chunk", F.monotonically_increasing_id()), "column-blocks")


def _assigned(blocks: DataFrame, centres: np.ndarray, edges: list[int]) -> DataFrame:
    """Nearest centroid and squared distance of each vector, by chunk."""
    k = len(centres)

    def distances(low: int, high: int):
        own = centres[:, low:high]

        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for chunk, part in zip(batch.column("chunk"), batch.column("part")):
                    x = _matrix(part, high - low)
                    far = (x * x).sum(axis=1)[:, None] - 2 * _product(x, own.T) + (own * own).sum(axis=1)
                    yield pa.RecordBatch.from_arrays([pa.array([chunk.as_py()]), pa.array([far.astype("<i8").tobytes()], pa.binary())], names=["chunk", "far"])

        return run

    def nearest(table: pa.Table) -> pa.Table:
        far = reduce(np.add, (_matrix(cell, k, "<i8") for cell in table.column("far")))
        cluster = far.argmin(axis=1)
        least = far[np.arange(len(far)), cluster]
        return pa.table({"chunk": table.column("chunk")[:1], "cluster": [cluster.astype("<i4").tobytes()], "distance": [least.tobytes()]})

    parts = [
        blocks.select("chunk", F.col(f"part_{s}").alias("part")).mapInArrow(distances(low, high), "chunk long, far binary")
        for s, (low, high) in enumerate(zip(edges, edges[1:]))
    ]
    return saved(reduce(DataFrame.union, parts).groupBy("chunk").applyInArrow(nearest, "chunk long, cluster binary, distance binary"), "clusters")


def _product(x: np.ndarray, y: np.ndarray) -> np.ndarray:
    """Exact matrix product; in floating point, which is faster, where that is exact too."""
    if np.abs(x).max(initial=0) * np.abs(y).max(initial=0) * x.shape[1] < 1 << 53:
        return (x.astype(float) @ y.astype(float)).astype(np.int64)
    return x @ y


def _moved(blocks: DataFrame, assigned: DataFrame, centres: np.ndarray, edges: list[int]) -> np.ndarray:
    """Centroids after every shard has replaced its slice by the means of its columns."""
    k = len(centres)

    def sums(low: int, high: int):
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            total, n = np.zeros((k, high - low), dtype=np.int64), np.zeros(k, dtype=np.int64)
            for batch in batches:
                for part, cluster in zip(batch.column("part"), batch.column("cluster")):
                    own = np.frombuffer(cluster.as_buffer(), dtype="<i4")
                    np.add.at(total, own, _matrix(part, high - low))
                    n += np.bincount(own, minlength=k)
            cluster, column = np.nonzero(np.broadcast_to(n[:, None] > 0, total.shape))
            yield pa.RecordBatch.from_arrays([pa.array(cluster), pa.array(column + low), pa.array(total[cluster, column]), pa.array(n[cluster])], names=["cluster", "column", "total", "n"])

        return run

    parts = [
        blocks.select("chunk", F.col(f"part_{s}").alias("part")).join(assigned.select("chunk", "cluster"), "chunk")
        .mapInArrow(sums(low, high), "cluster long, column long, total long, n long")
        for s, (low, high) in enumerate(zip(edges, edges[1:]))
    ]
    found = reduce(DataFrame.union, parts).groupBy("cluster", "column").agg(F.sum("total").alias("total"), F.sum("n").alias("n"))
    means = found.select("cluster", "column", F.expr("(total - pmod(total, n)) div n").alias("mean")).toArrow()
    moved = centres.copy()
    moved[means["cluster"].to_numpy(), means["column"].to_numpy()] = means["mean"].to_numpy()
    return moved


def cluster(vectors: DataFrame, starts: np.ndarray, rounds: int, shards: int = 4) -> tuple[DataFrame, DataFrame]:
    """Clusters of vectors (id, vector), whole numbers of one size, from given starts.

    Returns id, cluster and squared distance of each vector, and for each
    cluster its centre, the number of its vectors and their summed distance.
    """
    spark = vectors.sparkSession
    kind = vectors.schema["id"].dataType.simpleString()
    if not len(starts):
        return spark.createDataFrame([], f"id {kind}, cluster int, distance long"), spark.createDataFrame([], "cluster int, centre array<long>, vectors long, inertia long")
    edges = np.unique(np.linspace(0, starts.shape[1], shards + 1).astype(int)).tolist()
    blocks, centres = _by_columns(vectors, edges), starts
    for _ in range(rounds):
        centres = _moved(blocks, _assigned(blocks, centres, edges), centres, edges)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            columns = [np.frombuffer(b"".join(batch.column(c).to_pylist()), dtype=t) for c, t in (("cluster", "<i4"), ("distance", "<i8"))]
            yield pa.RecordBatch.from_arrays([batch.column("ids").flatten(), *map(pa.array, columns)], names=["id", "cluster", "distance"])

    last = blocks.select("chunk", "ids").join(_assigned(blocks, centres, edges), "chunk").select("ids", "cluster", "distance")
    found = saved(last.mapInArrow(run, f"id {kind}, cluster int, distance long"), "vectors")
    sizes = {r.cluster: r for r in found.groupBy("cluster").agg(F.count(F.lit(1)).alias("n"), F.sum("distance").alias("inertia")).collect()}
    rows = [(c, centre, sizes[c].n if c in sizes else 0, sizes[c].inertia if c in sizes else 0) for c, centre in enumerate(centres.tolist())]
    return found, spark.createDataFrame(rows, "cluster int, centre array<long>, vectors long, inertia long")
