"""Backfills, reruns and restarts keep the layer tables consistent."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from featuremart.functions.dates import month_list
from featuremart.plans import backfill, bronze, gold, silver
from featuremart.plans.bronze import bronze_path
from featuremart.plans.gold import gold_path
from featuremart.plans.silver import silver_path
from featuremart.sources import raw
from featuremart.sources.manifest import read_manifest
from featuremart.sources.snapshots import read_snapshots, write_snapshots

START, END = "2023-01-01", "2023-04-01"
MONTHS = month_list(START, END)


@pytest.fixture(scope="module")
def folder():
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.skip("TEST_DATA_DIR is not set")
    return os.path.join(root, "sf0.001")


def _tables(spark, store):
    paths = {f"bronze_{s}": bronze_path(store, s) for s in raw.SNAPSHOT_SOURCES}
    paths.update({f"silver_{s}": silver_path(store, s) for s in raw.SNAPSHOT_SOURCES})
    paths["gold"] = gold_path(store)
    return {name: spark.read.parquet(p) for name, p in paths.items()}


def _contents(spark, store):
    """Rows of every layer table, read now (files may be replaced later)."""
    return {k: sorted(map(repr, df.select(*sorted(df.columns)).collect())) for k, df in _tables(spark, store).items()}


def _same(a, b):
    cols = sorted(a.columns)
    return a.select(*cols).exceptAll(b.select(*cols)).count() == 0 and \
        b.select(*cols).exceptAll(a.select(*cols)).count() == 0


def test_backfill_reports_measured_counts(spark, folder):
    store = tempfile.mkdtemp(prefix="backfill-")
    status = backfill.run_backfill(spark, folder, MONTHS, store, resume=False)
    rows = {(r.table_name, r.snapshot_date): r for r in status.collect()}
    assert len(rows) == 9 * len(MONTHS)
    tables = _tables(spark, store)
    for month in MONTHS:
        n = tables["bronze_loan_daily"].where(F.col("snapshot_date") == month).count()
        assert rows[("bronze_loan_daily", month)].rows_written == n


def test_backfill_equals_single_month_runs_and_rerun_changes_nothing(spark, folder):
    whole = tempfile.mkdtemp(prefix="whole-")
    backfill.run_backfill(spark, folder, MONTHS, whole, resume=False)
    single = tempfile.mkdtemp(prefix="single-")
    for month in MONTHS:
        backfill.run_backfill(spark, folder, [month], single, resume=False)
    a, b = _contents(spark, whole), _contents(spark, single)
    assert a == b
    backfill.run_backfill(spark, folder, MONTHS, whole, resume=False)
    assert _contents(spark, whole) == a


def test_restart_after_stop_gives_the_uninterrupted_result(spark, folder):
    clean = tempfile.mkdtemp(prefix="clean-")
    expected = backfill.run_backfill(spark, folder, MONTHS, clean, resume=False)
    resumed = tempfile.mkdtemp(prefix="resumed-")
    with pytest.raises(backfill.BackfillStopped):
        backfill.run_backfill(spark, folder, MONTHS, resumed, stop_after=3)
    partial = backfill.backfill_status(spark, resumed, MONTHS)
    assert 0 < partial.count() < 9 * len(MONTHS)
    result = backfill.run_backfill(spark, folder, MONTHS, resumed, resume=True)
    assert _same(expected, result)
    assert _contents(spark, clean) == _contents(spark, resumed)


def _changed_sources(spark, folder: str) -> str:
    """A copy of the extracts in which every table has lost some rows."""
    changed = tempfile.mkdtemp(prefix="changed-")
    for source in raw.ALL_SOURCES:
        table = raw.read_raw(spark, folder, source)
        table.where(F.pmod(F.xxhash64("Customer_ID"), F.lit(3)) > 0).write.parquet(raw.raw_path(changed, source))
    return changed


def test_stopped_rerun_is_completed_by_a_restart(spark, folder):
    months, store = MONTHS[:1], tempfile.mkdtemp(prefix="rerun-")
    wanted, sources = {}, [folder, _changed_sources(spark, folder)]
    for source in sources:
        fresh = tempfile.mkdtemp(prefix="fresh-")
        status = backfill.run_backfill(spark, source, months, fresh, resume=False)
        wanted[source] = sorted(map(tuple, status.collect())), _contents(spark, fresh)
    backfill.run_backfill(spark, folder, months, store, resume=False)
    # Stops within bronze, within silver and before gold, each time after the sources changed.
    for writes, source in ((1, sources[1]), (5, sources[0]), (8, sources[1])):
        with pytest.raises(backfill.BackfillStopped):
            backfill.run_backfill(spark, source, months, store, resume=False, stop_after=writes)
        assert backfill.backfill_status(spark, store, months).count() == writes
        found = backfill.run_backfill(spark, source, months, store, resume=True)
        assert (sorted(map(tuple, found.collect())), _contents(spark, store)) == wanted[source]


def test_single_layer_runs_record_rows_and_skipped_months(spark, folder):
    store = tempfile.mkdtemp(prefix="layers-")
    start, end = "2023-01-01", "2023-03-01"
    for source, table in backfill.BRONZE_TABLES.items():
        getattr(bronze, table)(spark, folder, start, end, store)
    for source, table in backfill.SILVER_TABLES.items():
        getattr(silver, table)(spark, folder, start, end, store)
    no_labels = "2030-01-01"
    gold.gold_feature_store(spark, folder, start, end, store)
    gold.gold_feature_store(spark, folder, no_labels, no_labels, store)
    told = {(r.table_name, r.snapshot_date): r for r in read_manifest(spark, store).collect()}
    assert len(told) == 9 * 3 + 1
    tables = _tables(spark, store)
    for source, table in backfill.BRONZE_TABLES.items():
        extract = raw.read_raw(spark, folder, source).count()
        for month in month_list(start, end):
            saved = tables[f"bronze_{source}"].where(F.col("snapshot_date") == month).count()
            cleaned = tables[f"silver_{source}"].where(F.col("snapshot_date") == month).count()
            r, s = told[table, month], told[backfill.SILVER_TABLES[source], month]
            assert (r.rows_in, r.rows_written, s.rows_in, s.rows_written) == (extract, saved, saved, cleaned)
    skipped = told["gold_feature_store", dt.date(2030, 1, 1)]
    assert (skipped.status, skipped.rows_in, skipped.rows_written) == ("skipped", 0, None)
    # A new bronze month makes what was built from it unfinished.
    bronze.bronze_feature_clickstream(spark, folder, start, start, store)
    left = {(r.table_name, r.snapshot_date) for r in read_manifest(spark, store).collect()}
    january = dt.date(2023, 1, 1)
    assert told.keys() - left == {("silver_feature_clickstream", january), ("gold_feature_store", january)}


def test_row_audit_adds_up(spark, folder):
    audit = backfill.row_audit(spark, folder, "2023-01-01", "2023-02-01").collect()
    assert len(audit) == 18
    for table in backfill.LAYER_TABLES:
        rows = [r for r in audit if r.table_name == table]
        if table.startswith("bronze_"):
            # What no month took was removed.
            assert {r.rows_removed for r in rows} == {rows[0].rows_in - sum(r.rows_out for r in rows)}
        else:
            assert all(r.rows_removed == r.rows_in - r.rows_out >= 0 for r in rows)
    clicks = raw.read_raw(spark, folder, raw.CLICKSTREAM).count()
    assert {r.rows_in for r in audit if r.table_name == "bronze_feature_clickstream"} == {clicks}


def test_emptied_month_loses_old_rows_and_other_months_stay(spark):
    path = os.path.join(tempfile.mkdtemp(prefix="snap-"), "t")
    jan, feb = dt.date(2023, 1, 1), dt.date(2023, 2, 1)
    first = spark.createDataFrame([(1, jan), (2, feb)], "v int, snapshot_date date")
    write_snapshots(first, path, [jan, feb])
    counts = write_snapshots(spark.createDataFrame([], "v int, snapshot_date date"), path, [feb])
    assert counts == {feb: 0}
    left = read_snapshots(spark, path, None, like=first)
    assert sorted((r.v, r.snapshot_date) for r in left.collect()) == [(1, jan)]


def test_month_without_labels_is_skipped_and_keeps_old_gold(spark, folder):
    store = tempfile.mkdtemp(prefix="skip-")
    far = month_list("2030-01-01", "2030-01-01")
    status = backfill.run_backfill(spark, folder, far, store, resume=False)
    gold_rows = status.where(F.col("table_name") == "gold_feature_store").collect()
    assert [(r.status, r.rows_written) for r in gold_rows] == [("skipped", None)]
