"""Streaming jobs over extracts that land in two deliveries, with a restart between."""

from __future__ import annotations

import datetime as dt
import os
import tempfile
import time

import pytest
from pyspark.sql import functions as F

from featuremart.sources import raw
from featuremart.streaming import activity, ingest, silence
from tests.helpers import assert_same_rows, duck


@pytest.fixture
def deliveries(spark, sf_small):
    """Folders in which the first half of each table has landed, and a call that lands the rest."""
    landing = tempfile.mkdtemp(prefix="landing-")

    def land(source: str, later: bool) -> str:
        folder = os.path.join(landing, source)
        table = raw.read_raw(spark, sf_small, source)
        half = F.col("ingested_at") >= F.lit("2024-03-01T00:00:00Z").cast("timestamp")
        time.sleep(1.1 * later)  # files are read in the order of their age
        table.where(half if later else ~half).coalesce(1).write.mode("append").parquet(folder)
        return folder

    return land


def test_silence_is_noticed_once_across_a_restart(spark, sf_small, deliveries):
    schema = raw.read_raw(spark, sf_small, raw.LOANS).schema
    out = tempfile.mkdtemp(prefix="silence-")
    run = lambda folder: silence.loan_silence_alerts(spark, folder, out, os.path.join(out, "checkpoint"), schema)
    first = run(deliveries(raw.LOANS, later=False))
    early = {(r.loan_id, r.installment_num) for r in first.collect()}
    found = run(deliveries(raw.LOANS, later=True))
    assert_same_rows(found, duck(sf_small).execute(silence.LOAN_SILENCE_ALERTS_SQL).fetchall())
    assert early and early < {(r.loan_id, r.installment_num) for r in found.collect()}


def test_arrears_meet_activity_whichever_comes_first(spark, sf_small, deliveries):
    schemas = [raw.read_raw(spark, sf_small, s).schema for s in (raw.LOANS, raw.CLICKSTREAM)]
    out = tempfile.mkdtemp(prefix="pairs-")
    run = lambda loans, clicks: activity.click_to_arrears_stream(
        spark, loans, clicks, os.path.join(out, "table"), os.path.join(out, "checkpoint"), *schemas)
    # The later loans land first and the earlier clicks last.
    run(deliveries(raw.LOANS, later=True), deliveries(raw.CLICKSTREAM, later=True))
    found = run(deliveries(raw.LOANS, later=False), deliveries(raw.CLICKSTREAM, later=False))
    assert_same_rows(found, duck(sf_small).execute(activity.CLICK_TO_ARREARS_SQL).fetchall())
    assert found.where("active_month is null").count() > 0


def land(spark, rows: str, folder: str) -> None:
    spark.sql(rows).coalesce(1).write.mode("append").parquet(folder)


def test_alerts_follow_a_first_instalment_that_comes_late(spark):
    out = tempfile.mkdtemp(prefix="silence-")
    folder = os.path.join(out, "landing")
    # made-up loans: A's first row comes last and moves its start; B only moves the clock
    row = "SELECT '{}' AS loan_id, 'c' AS Customer_ID, '{}' AS loan_start_date, {} AS tenure, {} AS installment_num, timestamp'{}' AS ingested_at"
    land(spark, row.format("A", "2023-01-01", 3, 2, "2023-03-02 00:00:00") + " UNION ALL " + row.format("B", "2023-01-01", 0, 0, "2023-01-02 00:00:00"), folder)
    schema = spark.read.parquet(folder).schema
    run = lambda: silence.loan_silence_alerts(spark, folder, os.path.join(out, "table"), os.path.join(out, "checkpoint"), schema)
    assert {(r.loan_id, r.installment_num) for r in run().collect()} == {("A", 0), ("A", 1)}
    time.sleep(1.1)
    land(spark, row.format("A", "2023-02-01", 2, 0, "2023-05-20 00:00:00"), folder)
    found = {(r.installment_num, r.due_by.date(), r.arrived_at is None) for r in run().collect()}
    assert found == {(0, dt.date(2023, 2, 8), False), (1, dt.date(2023, 3, 8), True)}
    log = spark.read.parquet(os.path.join(out, "table", "silence_log"))
    assert log.count() == log.select("loan_id", "installment_num").distinct().count()


def test_streams_keep_no_state_per_key(spark, sf_small, deliveries):
    """What is kept between micro-batches lies in tables, so memory doesn't grow with the keys seen."""
    loans, clicks = deliveries(raw.LOANS, later=False), deliveries(raw.CLICKSTREAM, later=False)
    schemas = [raw.read_raw(spark, sf_small, s).schema for s in (raw.LOANS, raw.CLICKSTREAM)]
    out = tempfile.mkdtemp(prefix="stateless-")
    silence.loan_silence_alerts(spark, loans, f"{out}/silence", f"{out}/checkpoints/silence", schemas[0])
    activity.click_to_arrears_stream(spark, loans, clicks, f"{out}/pairs", f"{out}/checkpoints/pairs", *schemas)
    ingest.clickstream_stream_ingest(spark, clicks, f"{out}/clicks", f"{out}/checkpoints/clicks", schemas[1])
    ingest.loan_stream_ingest(spark, loans, f"{out}/loans", f"{out}/checkpoints/loans", schemas[0])
    assert not [d for d, folders, _ in os.walk(f"{out}/checkpoints") if "state" in folders]


def test_months_keep_their_day_or_the_last_one():
    start = dt.date(2023, 10, 31)
    assert [silence.month_after(start, n) for n in (0, 1, 2, 4, 16)] == [
        start, dt.date(2023, 11, 30), dt.date(2023, 12, 31), dt.date(2024, 2, 29), dt.date(2025, 2, 28)]
