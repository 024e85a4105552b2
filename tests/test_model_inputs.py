"""Panels, feature ranking, range reports and erasure against plain recomputations."""

from __future__ import annotations

import datetime as dt
import math
import os
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from featuremart.functions.text import silver_text
from featuremart.plans import backfill, erasure, history, reports, selection
from featuremart.sources import raw
from featuremart.sources.snapshots import read_snapshots


@pytest.fixture(scope="module")
def folder():
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.skip("TEST_DATA_DIR is not set")
    return os.path.join(root, "odd")


def test_panel_carries_the_latest_captures_forward(spark, folder):
    captures = defaultdict(lambda: defaultdict(dict))
    for source in history.CAPTURE_DATES:
        for r in history.monthly_captures(spark, folder, source).collect():
            captures[r.Customer_ID][source][r.snapshot_date] = r.asDict()
    months = [dt.date(2023, m, 1) for m in range(3, 7)]
    want = {}
    for customer, tables in captures.items():
        for month in months:
            latest = {s: max((d for d in dates if d <= month), default=None) for s, dates in tables.items()}
            if any(latest.values()):
                want[customer, month] = latest
    got = history.customer_month_panel(spark, folder, "2023-03-01", "2023-06-15").collect()
    assert len(got) == len(want)
    for r in got:
        latest = want[r.Customer_ID, r.snapshot_date]
        for source, name in history.CAPTURE_DATES.items():
            date = latest.get(source)
            assert r[name] == date
            for c, v in (captures[r.Customer_ID][source][date] if date else {}).items():
                assert c in ("Customer_ID", "snapshot_date") or r[c] == v or math.isnan(v)
    assert history.customer_month_panel(spark, folder, "2023-03-01", "2023-02-01").count() == 0


def test_information_value_matches_its_definition(spark):
    rows = [("a", i % 2, float(i * i % 37)) for i in range(300)] + [("b", int(i > 40), float(i // 7)) for i in range(90)]
    rows += [("tied", i % 2, 1.0) for i in range(9)] + [("one_label", 0, float(i)) for i in range(20)]
    got = {r.column_name: r for r in selection.information_values(
        spark.createDataFrame(rows, "column_name string, label int, value double")).collect()}
    want = {}
    for name in ("a", "b", "tied"):
        values = [(v, label) for n, label, v in rows if n == name]
        ordered = sorted(v for v, _ in values)
        cuts = [next(v for v in ordered if sum(o <= v for o in ordered) * 10 >= k * len(ordered)) for k in range(1, 10)]
        bins = defaultdict(lambda: [0, 0])
        for v, label in values:
            bins[sum(c < v for c in cuts)][label] += 1
        totals = [sum(b[i] for b in bins.values()) for i in (0, 1)]
        shares = [[max(b[i] / totals[i], 0.0001) for i in (0, 1)] for b in bins.values()]
        want[name] = sum((g - b) * math.log(g / b) for g, b in shares)
    assert set(got) == set(want)
    assert all(got[n].information_value == pytest.approx(v) for n, v in want.items())
    assert [n for n in sorted(got, key=lambda n: got[n]["rank"])] == sorted(want, key=lambda n: -want[n])


def test_range_report_holds_each_months_report(spark, folder):
    got = defaultdict(set)
    for r in reports.layer_report_range(spark, folder, "2022-12-01", "2023-02-01").collect():
        got[str(r.snapshot_date)].add(tuple(r)[1:])
    assert len(got) == 3
    for month, rows in got.items():
        assert rows == {tuple(r) for r in reports.layer_report(spark, folder, month).collect()}


def test_erasure_removes_only_the_given_customer(spark, folder, tmp_path):
    store = str(tmp_path / "store")
    backfill.monthly_backfill(spark, folder, "2023-01-01", "2023-03-01", store)
    given = "  _CUS_0x9f1_ "
    ours = F.coalesce(silver_text("Customer_ID") == "CUS_0x9f1", F.lit(False))
    before = {t: read_snapshots(spark, p).where(~ours).collect() for t, p in erasure.layer_paths(store).items()}
    held = sum(read_snapshots(spark, p).where(ours).count() for p in erasure.layer_paths(store).values())

    removed = erasure.customer_erasure(spark, folder, [given], store=store)
    assert removed.agg(F.sum("rows_removed")).first()[0] == held > 0
    for table, path in erasure.layer_paths(store).items():
        assert sorted(map(repr, read_snapshots(spark, path).collect())) == sorted(map(repr, before[table]))
    assert erasure.customer_erasure(spark, folder, [given], store=store).count() == 0
    assert raw.read_raw(spark, folder, raw.LOANS).where(ours).count() > 0
