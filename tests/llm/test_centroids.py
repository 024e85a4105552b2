"""Clusters compared with a plain loop over all vectors and centroids."""

from __future__ import annotations

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from featuremart.llm import centroids

VECTORS = "id long, vector array<double>, cluster string"


def plain_lloyd(vectors: list[tuple[int, list[int]]], centres: list[list[int]], rounds: int):
    """Python integers throughout."""
    near = lambda v: min((sum((a - b) ** 2 for a, b in zip(v, c)), k) for k, c in enumerate(centres))
    for _ in range(rounds):
        groups = {}
        for _, v in vectors:
            groups.setdefault(near(v)[1], []).append(v)
        centres = [[sum(x) // len(groups[k]) for x in zip(*groups[k])] if k in groups else c for k, c in enumerate(centres)]
    return sorted((i, near(v)[1], near(v)[0]) for i, v in vectors), centres


@pytest.mark.parametrize("shards,size", [(1, 6), (4, 6), (9, 6)])
def test_equals_a_plain_loop(spark, shards, size):
    rng = random.Random(shards)
    rows = [(i, [rng.gauss(i % 3, 1) for _ in range(size)], "x") for i in range(300)]
    rows += [(i, rows[7][1], None) for i in range(300, 2500)]  # one vector makes up most rows
    odd = [(9001, [1.0] * 5, None), (9002, None, None), (9003, [1.0] * 5 + [None], None), (9004, [float("nan")] + [0.0] * 5, None), (9005, [float("-inf")] + [0.0] * 5, None)]
    frame = spark.createDataFrame(rows + odd, VECTORS).repartition(3)
    whole = centroids.whole_vectors(frame, size, 16)
    starts = centroids.first_by(whole, F.col("id"), 7)
    found, centres = centroids.cluster(whole, starts, rounds=3, shards=shards)
    scaled = [(i, [int(16 * x // 1) for x in v]) for i, v, _ in rows]
    wanted, last = plain_lloyd(scaled, [v for _, v in scaled[:7]], 3)
    assert sorted(map(tuple, found.collect())) == wanted
    told = sorted(centres.collect(), key=lambda r: r.cluster)
    assert [r.centre for r in told] == last
    assert [(r.vectors, r.inertia) for r in told] == [(sum(w[1] == k for w in wanted), sum(w[2] for w in wanted if w[1] == k)) for k in range(7)]


def test_ties_repeated_rows_and_centres_without_vectors(spark):
    frame = spark.createDataFrame([(1, [0.0, 0.0], None), (1, [0.0, 0.0], None), (2, [2.0, 0.0], None), (3, [1.0, 0.0], None)], VECTORS)
    whole = centroids.whole_vectors(frame, 2, 1)
    found, centres = centroids.cluster(whole, np.array([[0, 0], [2, 0], [0, 0]]), rounds=0)
    assert sorted(map(tuple, found.collect())) == [(1, 0, 0), (1, 0, 0), (2, 1, 0), (3, 0, 1)]
    assert {r.cluster: r.vectors for r in centres.collect()} == {0: 3, 1: 1, 2: 0}


def test_large_components_stay_exact(spark):
    frame = spark.createDataFrame([(1, [1e30, 3.0], None), (2, [-1e30, 0.0], None), (3, [1e8, 1.0], None)], VECTORS)
    whole = centroids.whole_vectors(frame, 2, 1)
    found, _ = centroids.cluster(whole, centroids.first_by(whole, F.col("id"), 1), rounds=0)
    top = centroids.LARGEST
    assert sorted(map(tuple, found.collect())) == [(1, 0, 0), (2, 0, 4 * top**2 + 9), (3, 0, (top - 10**8) ** 2 + 4)]


def test_fewer_vectors_than_centres_and_empty_table(spark):
    frame = spark.createDataFrame([(5, [1.0, 2.0], None)], VECTORS)
    for some, n in ((frame, 1), (frame.where("false"), 0)):
        whole = centroids.whole_vectors(some, 2, 1)
        found, centres = centroids.cluster(whole, centroids.first_by(whole, F.col("id"), 40), rounds=2)
        assert (found.count(), centres.count()) == (n, n)
