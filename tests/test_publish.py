"""Months reach readers as a whole or not at all."""

from __future__ import annotations

import datetime as dt
import tempfile

import pytest
from pyspark.sql import functions as F

from featuremart.plans import publish
from featuremart.plans.silver import silver_feature_clickstream
from featuremart.sources import raw

JAN, FEB, MAR = (dt.date(2023, m, 1) for m in (1, 2, 3))


def test_findings_hold_a_month_back(spark):
    rows = [("a", JAN, "written", 100), ("a", FEB, "written", 74), ("a", MAR, "written", 75),
            ("b", JAN, "written", 5), ("b", FEB, "written", 9), ("b", MAR, "written", 0),
            ("gold", JAN, "skipped", None), ("gold", FEB, "written", 1), ("gold", MAR, "skipped", None)]
    found = publish.judged(spark.createDataFrame(rows, "table_name string, snapshot_date date, status string, rows_written bigint"), 0.25)
    assert {(r.table_name, r.snapshot_date.month): (r.rows_built, r.finding, r.status) for r in found.collect()} == {
        ("a", 1): (100, None, "published"), ("a", 2): (74, "row_drop", "held"), ("a", 3): (75, None, "held"),
        ("b", 1): (5, None, "published"), ("b", 2): (9, None, "held"), ("b", 3): (0, "empty", "held"),
        ("gold", 1): (None, None, "skipped"), ("gold", 2): (1, None, "held"), ("gold", 3): (None, None, "skipped")}


def test_readers_keep_the_old_month_until_a_good_one_comes(spark, sf_small, monkeypatch):
    store = tempfile.mkdtemp(prefix="published-")
    run = lambda folder, drop=1.0: publish.publish_checked_months(spark, folder, "2023-01-01", "2023-02-01", drop, store)
    seen = lambda: sorted(map(repr, publish.read_published(spark, store, "silver", raw.CLICKSTREAM).select("Customer_ID", "fe_1", "snapshot_date").collect()))
    assert publish.read_published(spark, store, "silver", raw.CLICKSTREAM) is None
    assert {r.status for r in run(sf_small).collect()} <= {"published", "skipped"}
    fresh = silver_feature_clickstream(spark, sf_small, "2023-01-01", "2023-02-01")
    first = seen()
    assert first == sorted(map(repr, fresh.select("Customer_ID", "fe_1", "snapshot_date").collect()))
    # The next delivery lacks the loans of February.
    bad = tempfile.mkdtemp(prefix="delivery-")
    for source in raw.ALL_SOURCES:
        table = raw.read_raw(spark, sf_small, source)
        if source == raw.LOANS:
            table = table.where(~F.coalesce(F.col("snapshot_date").rlike("^2023.0?2.0?1$|^0?2.0?1.2023$"), F.lit(False)))
        elif source == raw.CLICKSTREAM:
            table = table.withColumn("fe_1", F.lit("7"))
        table.write.parquet(raw.raw_path(bad, source))
    held = {r.snapshot_date for r in run(bad).collect() if r.status == "held"}
    assert held == {FEB}
    now = seen()
    of = lambda rows, month: [r for r in rows if repr(month) in r]
    assert of(now, FEB) == of(first, FEB) and of(now, JAN) != of(first, JAN) and len(now) == len(first)

    def stop(*_, **__):
        raise RuntimeError("stopped")

    monkeypatch.setattr(publish, "judged", stop)
    with pytest.raises(RuntimeError):
        run(sf_small)
    assert seen() == now
