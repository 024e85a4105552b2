"""What has been written into a store: one record per layer table and month.

A record is added only after the write that it tells of has committed.  It says
how many rows were read and written, or that the month was skipped.  Before a
month is written again its record is voided, so a run that stops half way never
leaves an older record standing for the new rows.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from featuremart.sources.storage import stored_table, table_path

MANIFEST_SCHEMA = ("table_name string, snapshot_date date, status string, rows_in bigint, "
                   "rows_written bigint, run_id string, committed_at timestamp")
WRITTEN, SKIPPED, VOID = "written", "skipped", "void"


def manifest_path(store: str) -> str:
    return table_path(store, "_manifest", "table_months")


def record(spark: SparkSession, store: str, rows: list[tuple], run_id: str | None = None) -> None:
    """Add records ``(table, month, status, rows_in, rows_written)``."""
    now = _dt.datetime.now(_dt.timezone.utc)
    data = [(*row, run_id, now) for row in rows]
    if data:
        spark.createDataFrame(data, MANIFEST_SCHEMA).coalesce(1).write.mode("append").parquet(manifest_path(store))


def built_from(table: str) -> list[str]:
    """A layer table and those that later layers build from it."""
    if table.startswith("bronze_"):
        return [table, *built_from(table.replace("bronze_", "silver_", 1))]
    return [table, "gold_feature_store"] if table.startswith("silver_feature_") else [table]


def void(spark: SparkSession, store: str, table_months: set[tuple[str, _dt.date]], run_id: str | None = None) -> None:
    """Declare table-months unfinished until they are recorded again."""
    known = read_manifest(spark, store).select("table_name", "snapshot_date").collect()
    record(spark, store, [(*r, VOID, None, None) for r in known if tuple(r) in table_months], run_id)


def void_from(spark: SparkSession, store: str, table: str, months: list[_dt.date]) -> None:
    """Declare months of a table, and of those built from it, unfinished."""
    void(spark, store, {(t, m) for t in built_from(table) for m in months})


def read_manifest(spark: SparkSession, store: str) -> DataFrame:
    """Latest record of each finished table-month; empty when nothing is recorded."""
    df = stored_table(spark, manifest_path(store), MANIFEST_SCHEMA)
    return df.groupBy("table_name", "snapshot_date").agg(
        F.max_by(F.struct("status", "rows_in", "rows_written", "run_id", "committed_at"),
                 "committed_at").alias("r")
    ).select("table_name", "snapshot_date", "r.*").where(F.col("status") != VOID)
