"""Loan types held together, and calibrated default rates, against plain computations."""

from __future__ import annotations

import random
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from featuremart.plans import calibration, segments


def test_bundles_equal_counts_over_all_sets(spark):
    rng = random.Random(2)
    baskets = [sorted(rng.sample("abcdef", rng.choice([0, 1, 2, 3, 4]))) for _ in range(200)]
    share = 7 / 200  # a set held by exactly seven counts
    found = {(r.antecedent, r.consequent): r for r in segments.bundles(spark.createDataFrame([(b,) for b in baskets], "types array<string>"), share).collect()}
    having = lambda items: sum(set(items) <= set(b) for b in baskets)
    wanted = {(", ".join(a), c) for n in range(1, 6) for a in combinations("abcdef", n) for c in "abcdef"
              if c not in a and having([*a, c]) >= 7}
    assert found.keys() == wanted and any(r.customers == 7 for r in found.values())
    for (a, c), r in found.items():
        a = a.split(", ")
        assert r.customers == having([*a, c])
        assert (r.support, r.confidence) == (r.customers / 200, r.customers / having(a))
        assert r.lift == pytest.approx(r.confidence / (having([c]) / 200))


def test_latest_types_join_all_rows_of_a_date(spark):
    rows = [("A", "2024-01-01", "Old Loan"), ("A", "2024-02-01", "Auto Loan, and Home Loan"), (" A", "2024-02-01", "Auto Loan"),
            ("A", "2024-03-15", "Mid Month"), ("B", "2024-01-01", None), (None, "2024-01-01", "Auto Loan")]
    found = segments.latest_loan_types(spark.createDataFrame(rows, "Customer_ID string, snapshot_date string, Loan_Types string"))
    assert {r.Customer_ID: sorted(r.types) for r in found.collect()} == {"A": ["Auto Loan", "Home Loan"], "B": []}


def test_no_baskets(spark):
    assert segments.bundles(spark.createDataFrame([], "types array<string>"), 0.01).count() == 0


def pooled(points: list[tuple[float, float]]) -> dict[float, float]:
    """Isotonic regression by pooling neighbours that fall."""
    groups = []
    for score in sorted({s for s, _ in points}):
        labels = [y for s, y in points if s == score]
        groups.append(([score], sum(labels), len(labels)))
        while len(groups) > 1 and groups[-2][1] / groups[-2][2] >= groups[-1][1] / groups[-1][2]:
            b, a = groups.pop(), groups.pop()
            groups.append((a[0] + b[0], a[1] + b[1], a[2] + b[2]))
    return {s: total / n for scores, total, n in groups for s in scores}


def test_rates_equal_pooled_neighbours(spark):
    rng = random.Random(7)
    rows = [(s := round(rng.random(), 2), int(rng.random() < s * s), i % 3 > 0) for i in range(300)]
    rows += [(-1.0, 1, False), (2.0, 0, False), (0.5, None, True), (None, 1, True)]
    frame = spark.createDataFrame(rows, "score double, label int, early boolean")
    found = calibration.calibrated(frame, F.col("early")).collect()
    rates = pooled([(s, y) for s, y, early in rows if early and y is not None and s is not None])
    for r in found:
        if r.score is None:
            assert r.default_rate is None
        else:
            below = max((s for s in rates if s <= r.score), default=min(rates))
            assert r.default_rate == pytest.approx(rates[below])
    told = calibration.reliability(frame.where("score between 0 and 1").withColumn("default_rate", F.col("score"))).collect()
    assert sum(r.rows for r in told) == 300 and all(r.predicted_rate == pytest.approx(r.mean_score) for r in told)


def test_rates_without_or_with_one_kind_of_fitting_rows(spark):
    frame = spark.createDataFrame([(0.1, 0, True), (0.9, 0, True)], "score double, label int, early boolean")
    assert [r.default_rate for r in calibration.calibrated(frame, ~F.col("early")).collect()] == [None, None]
    assert [r.default_rate for r in calibration.calibrated(frame, F.col("early")).collect()] == [0.0, 0.0]
