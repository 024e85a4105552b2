"""Backfills, restarts and month reruns over all nine layer tables.

A backfill builds the four bronze tables, the four silver tables and the gold
store for a range of months.  Each table is one Spark job covering all of its
requested months (not one job per month), written with dynamic partition
overwrite so other months stay as they are.

Progress is kept in a manifest table inside the store: a table-month is
recorded only after the write that produced it has committed, and its older
record is voided before.  A restarted backfill skips recorded table-months and
redoes the rest with all that is built from them, so a run or rerun that stops
gives, once restarted, the same tables as one uninterrupted run.
"""

from __future__ import annotations

import datetime as _dt
import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from featuremart.functions.dates import month_list
from featuremart.operators.schema import SNAPSHOT
from featuremart.plans.bronze import BRONZE_SOURCES, DEFAULT_END, DEFAULT_START, bronze_frame, bronze_path, build_bronze
from featuremart.plans.gold import GOLD_TABLE, build_gold, coverage_frame, gold_records
from featuremart.plans.quality import require_sources
from featuremart.plans.silver import SILVER_TABLES, build_silver, silver_feature_frame, silver_path
from featuremart.sources import manifest, raw
from featuremart.sources.manifest import read_manifest
from featuremart.sources.snapshots import read_snapshots
from featuremart.sources.storage import new_store, table_path

BRONZE_TABLES = {source: spec.table for source, spec in BRONZE_SOURCES.items()}
LAYER_TABLES = [*BRONZE_TABLES.values(), *SILVER_TABLES.values(), GOLD_TABLE]

RESULT_COLUMNS = ["table_name", SNAPSHOT, "status", "rows_written"]


class BackfillStopped(RuntimeError):
    """Raised when a backfill is told to stop after a number of table writes."""


@dataclass
class _Run:
    spark: SparkSession
    store: str
    run_id: str
    stop_after: int | None
    writes: int = 0

    def record(self, rows: list[tuple]) -> None:
        """Record committed table-months: ``(table, month, status, rows_in, rows_written)``."""
        manifest.record(self.spark, self.store, rows, self.run_id)

    def wrote(self) -> None:
        self.writes += 1
        if self.stop_after is not None and self.writes >= self.stop_after:
            raise BackfillStopped(f"stopped after {self.writes} table writes")


def _pending(spark: SparkSession, store: str, months: list[_dt.date], resume: bool) -> dict[str, list[_dt.date]]:
    """Months that each table still needs; a table built from a pending one is pending too."""
    done = {(r.table_name, r[SNAPSHOT]) for r in read_manifest(spark, store).select("table_name", SNAPSHOT).collect()} if resume else set()
    open_ = {(t, m) for t in LAYER_TABLES for m in months if (t, m) not in done}
    stale = {(later, m) for t, m in open_ for later in manifest.built_from(t)}
    return {t: [m for m in months if (t, m) in stale] for t in LAYER_TABLES}


def run_backfill(spark: SparkSession, source_dir: str, months: list[_dt.date], store: str,
                 resume: bool = True, stop_after: int | None = None) -> DataFrame:
    """Build all nine layer tables for ``months`` into ``store``.

    With ``resume`` the table-months already recorded in the store's manifest
    are skipped.  ``stop_after`` ends the run with :class:`BackfillStopped`
    after that many table writes, to rehearse recovery.  Returns one row per
    table and month with its status and committed row count.
    """
    require_sources(spark, source_dir)
    run = _Run(spark, store, uuid.uuid4().hex, stop_after)
    pending = _pending(spark, store, months, resume)
    # Whatever is about to change is unfinished from now on, so a run that stops is always taken up again.
    manifest.void(spark, store, {(table, m) for table, todo in pending.items() for m in todo}, run.run_id)

    written: dict[str, dict[_dt.date, int]] = {}
    for source, table in BRONZE_TABLES.items():
        todo = pending[table]
        if not todo:
            continue
        raw_rows, counts = build_bronze(spark, source_dir, source, todo, store)
        written[table] = counts
        run.record([(table, m, manifest.WRITTEN, raw_rows, counts[m]) for m in todo])
        run.wrote()

    silver = {}
    for source, table in SILVER_TABLES.items():
        todo = pending[table]
        if not todo:
            continue
        like = bronze_frame(raw.read_raw(spark, source_dir, source), source, [])
        bronze = read_snapshots(spark, bronze_path(store, source), todo, like=like)
        bronze_counts = written.get(BRONZE_TABLES[source], {})
        if any(m not in bronze_counts for m in todo):
            bronze_counts = _month_counts_of(spark, store, BRONZE_TABLES[source], todo)
        _, counts = build_silver(spark, bronze, source, todo, store)
        run.record([(table, m, manifest.WRITTEN, bronze_counts.get(m), counts[m]) for m in todo])
        run.wrote()

    todo = pending[GOLD_TABLE]
    if todo:
        labels = raw.read_raw(spark, source_dir, raw.LABELS)
        for source in raw.FEATURE_SOURCES:
            like_src = bronze_frame(raw.read_raw(spark, source_dir, source), source, [])
            silver[source] = _silver_table(spark, store, source, like_src)
        _, counts, built = build_gold(spark, labels, silver, todo, store)
        run.record(gold_records(coverage_frame(spark, labels, todo).collect(), counts, built))
        run.wrote()

    return backfill_status(spark, store, months)


def _silver_table(spark: SparkSession, store: str, source: str, like_bronze: DataFrame) -> DataFrame:
    like = silver_feature_frame(like_bronze, source)
    return read_snapshots(spark, silver_path(store, source), None, like=like)


def _month_counts_of(spark: SparkSession, store: str, table: str, months: list[_dt.date]) -> dict:
    rows = read_manifest(spark, store).where(
        (F.col("table_name") == table) & F.col(SNAPSHOT).isin(months)).collect()
    return {r[SNAPSHOT]: r["rows_written"] for r in rows}


def backfill_status(spark: SparkSession, store: str, months: list[_dt.date]) -> DataFrame:
    """Status and committed row count of every table-month of ``months`` in a store."""
    records = read_manifest(spark, store)
    if not months:
        return records.where(F.lit(False)).select(*RESULT_COLUMNS)
    return records.where(F.col(SNAPSHOT).isin(months)).select(*RESULT_COLUMNS)


def monthly_backfill(spark: SparkSession, source_dir: str, start: str = DEFAULT_START,
                     end: str = DEFAULT_END, store: str | None = None) -> DataFrame:
    """Build bronze, silver and gold for every requested month in one run."""
    store = store or new_store(spark, "backfill")
    return run_backfill(spark, source_dir, month_list(start, end), store, resume=False)


def backfill_restart(spark: SparkSession, source_dir: str, start: str = DEFAULT_START,
                     end: str = DEFAULT_END, store: str | None = None, stop_after: int = 5) -> DataFrame:
    """Run a backfill that stops after ``stop_after`` table writes, then restart it to completion."""
    store = store or new_store(spark, "restart")
    months = month_list(start, end)
    try:
        run_backfill(spark, source_dir, months, store, resume=True, stop_after=stop_after)
    except BackfillStopped:
        pass
    return run_backfill(spark, source_dir, months, store, resume=True)


# Month rebuilt by a rerun when the caller names none.
DEFAULT_RERUN_MONTH = "2023-01-01"


def month_rerun(spark: SparkSession, source_dir: str, month: str = DEFAULT_RERUN_MONTH,
                store: str | None = None) -> DataFrame:
    """Rebuild one month in every layer table; other months keep their rows."""
    store = store or new_store(spark, "rerun")
    return run_backfill(spark, source_dir, month_list(month, month), store, resume=False)


def row_audit(spark: SparkSession, source_dir: str, start: str = DEFAULT_START, end: str = DEFAULT_END,
              store: str | None = None) -> DataFrame:
    """Rows loaded, saved and removed per table and month of a backfill run."""
    store = store or new_store(spark, "audit")
    months = month_list(start, end)
    run_backfill(spark, source_dir, months, store, resume=False)
    records = read_manifest(spark, store).where(
        F.col(SNAPSHOT).isin(months) if months else F.lit(False)).where(F.col("status") == manifest.WRITTEN)
    is_bronze = F.col("table_name").startswith("bronze_")
    taken = F.sum("rows_written").over(Window.partitionBy("table_name"))
    return records.select(
        "table_name", SNAPSHOT, "rows_in", F.col("rows_written").alias("rows_out"),
        F.when(is_bronze, F.col("rows_in") - taken).otherwise(F.col("rows_in") - F.col("rows_written"))
        .alias("rows_removed"),
    )
