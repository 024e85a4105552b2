"""The refreshed loan-book summary equals one built afresh, whatever the order of changes."""

from __future__ import annotations

import os
import random
import tempfile

import pytest
from pyspark.sql import functions as F

from featuremart.plans import portfolio, refresh

LOAN = ("loan_id string, Customer_ID string, loan_start_date string, tenure int, installment_num int, "
        "loan_amt double, due_amt double, paid_amt double, overdue_amt double, balance double, "
        "snapshot_date string, ingested_at timestamp")
CHANGE = LOAN + ", revision int, withdrawn boolean"


def loan_row(rng: random.Random, loan: int, number: int, overdue: float | None = 0.0) -> tuple:
    month = 1 + number % 4
    text = f"2024-{month:02d}-01" if rng.random() > 0.1 else f"2024-{month:02d}-15"
    return (f"L{loan}", f"C{loan % 5}", "2024-01-01", 10, number, 100.0, 10.0, 0.0, overdue,
            round(rng.random() * 99, 2), text, None)


def rebuilt(spark, rows: dict) -> list[tuple]:
    """The summary over the rows that are left, from the report on the raw extract."""
    frame = spark.createDataFrame([r[:12] for r in rows.values() if not r[13]], LOAN)
    summary = portfolio.monthly_summary(portfolio.loan_instalments(frame))
    return sorted((r[0], r[1], r[2], round(r[3], 2), None if r[4] is None else round(r[4], 2), r[5], r[6])
                  for r in summary.collect())


def current(spark, store: str) -> list[tuple]:
    return sorted(map(tuple, refresh.stored_summary(spark, store).collect()))


@pytest.mark.parametrize("seed", [1, 2])
def test_any_order_split_and_repetition_of_changes(spark, seed):
    rng = random.Random(seed)
    first = [(*loan_row(rng, loan, n, rng.choice([0.0, 10.0, None])), 0, False) for loan in range(12) for n in range(4)]
    changes = [(*loan_row(rng, loan, n, rng.choice([0.0, 25.0])), rng.randint(1, 3), rng.random() < 0.3)
               for loan in range(8, 16) for n in range(4) for _ in range(2)]
    changes += [(*loan_row(rng, 3, n), 4, True) for n in range(4)]
    last = {}
    rank = lambda r: (r[12], r[13])
    seen = set()
    changes = [c for c in changes if (c[0], c[4], *rank(c)) not in seen and not seen.add((c[0], c[4], *rank(c)))]
    for r in first + changes:
        if (r[0], r[4]) not in last or rank(r) > rank(last[r[0], r[4]]):
            last[r[0], r[4]] = r
    store = tempfile.mkdtemp(prefix="refresh-")
    refresh.refresh_summary(spark, spark.createDataFrame(first, CHANGE), store)
    rng.shuffle(changes)
    for part in (changes[:20], changes[20:], changes[5:30]):
        refresh.refresh_summary(spark, spark.createDataFrame(part, CHANGE), store)
    assert current(spark, store) == rebuilt(spark, last)


def test_only_changed_months_are_written_and_repeats_change_nothing(spark):
    rng = random.Random(3)
    row = lambda loan, n, month, revision, gone=False: (
        *loan_row(rng, loan, n)[:9], 50.0, f"2024-{month:02d}-01", None, revision, gone)
    store = tempfile.mkdtemp(prefix="refresh-")
    frame = lambda rows: spark.createDataFrame(rows, CHANGE)
    refresh.refresh_summary(spark, frame([row(1, 0, 1, 0), row(2, 0, 1, 0), row(1, 1, 2, 0), row(1, 2, 3, 0)]), store)
    before = {r[0].month: r for r in current(spark, store)}
    change = frame([row(1, 1, 2, 1, gone=True), row(3, 0, 1, 0)])
    assert [m.month for m in refresh.refresh_summary(spark, change, store)] == [1, 2]
    after = {r[0].month: r for r in current(spark, store)}
    assert after.keys() == {1, 3} and after[3] == before[3]  # February lost its only row
    assert (after[1][1], after[1][3]) == (3, 150.0)
    versions = sorted(os.listdir(os.path.join(store, "loan_book", "summary")))
    assert refresh.refresh_summary(spark, change, store) == []
    assert sorted(os.listdir(os.path.join(store, "loan_book", "summary"))) == versions


def test_a_refresh_that_stopped_is_not_seen(spark, monkeypatch):
    rng = random.Random(4)
    store = tempfile.mkdtemp(prefix="refresh-")
    rows = [(*loan_row(rng, loan, 0), 0, False) for loan in range(5)]
    refresh.refresh_summary(spark, spark.createDataFrame(rows[:3], CHANGE), store)
    before = current(spark, store)

    def stop(*_):
        raise RuntimeError("stopped")

    with monkeypatch.context() as m:
        m.setattr(refresh, "_summary_changes", stop)
        with pytest.raises(RuntimeError):
            refresh.refresh_summary(spark, spark.createDataFrame(rows, CHANGE), store)
    assert current(spark, store) == before
    refresh.refresh_summary(spark, spark.createDataFrame(rows, CHANGE), store)
    assert current(spark, store) == rebuilt(spark, {r[0]: r for r in rows})
    assert spark.read.parquet(os.path.join(store, "loan_book", "ledger")).agg(F.sum("sign")).first()[0] == 5
