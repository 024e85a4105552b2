"""Erase customers from the stored layer tables.

Only months that hold rows of the given customers are rewritten.  The rows to
keep are staged in the store first, so a month is replaced from files that do
not depend on the table being rewritten; an interrupted erasure can be run again.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from featuremart.functions.dates import month_list
from featuremart.functions.text import silver_text
from featuremart.operators.schema import CUSTOMER_ID, SNAPSHOT
from featuremart.plans.backfill import BRONZE_TABLES, GOLD_TABLE, SILVER_TABLES, run_backfill
from featuremart.plans.bronze import DEFAULT_END, DEFAULT_START, bronze_path
from featuremart.plans.gold import built_months, gold_path
from featuremart.plans.silver import silver_path
from featuremart.sources import raw
from featuremart.sources.snapshots import read_snapshots, write_snapshots
from featuremart.sources.storage import new_store

RESULT_SCHEMA = "table_name string, snapshot_date date, rows_removed bigint"
DEFAULT_CUSTOMERS = ("CUS_0x9f1",)


def cleaned_ids(spark: SparkSession, customer_ids: Iterable[str]) -> list[str]:
    """The given IDs after the silver text rule; IDs with nothing left are dropped."""
    given = spark.createDataFrame([(c,) for c in customer_ids], "id string")
    return sorted({r.id for r in given.select(silver_text("id").alias("id")).collect() if r.id is not None})


def erase_rows(spark: SparkSession, path: str, belongs: Column) -> dict:
    """Remove the rows of one month-partitioned table for which ``belongs`` is true; count them by month."""
    table = read_snapshots(spark, path)
    found = {r[SNAPSHOT]: r["count"] for r in table.where(belongs).groupBy(SNAPSHOT).count().collect()}
    if found:
        months = sorted(found)
        staged = f"{new_store(spark, 'erasure')}/kept"
        read_snapshots(spark, path, months).where(~F.coalesce(belongs, F.lit(False))).write.parquet(staged)
        write_snapshots(spark.read.schema(table.schema).parquet(staged), path, months)
    return found


def erase_customers(spark: SparkSession, store: str, customer_ids: Iterable[str],
                    tables: dict[str, str] | None = None) -> DataFrame:
    """Remove customers from the layer tables of ``store``; rows removed per table and month.

    IDs are compared after the silver text rule.  Silver feature tables hold
    cleaned IDs already and are compared as they are.  ``tables`` maps table
    names to paths when only some are stored.
    """
    ids = cleaned_ids(spark, customer_ids)
    removed = []
    for name, path in (tables or layer_paths(store)).items():
        stored_clean = name in {SILVER_TABLES[s] for s in raw.FEATURE_SOURCES}
        key = F.col(CUSTOMER_ID) if stored_clean else silver_text(CUSTOMER_ID)
        removed += [(name, month, n) for month, n in erase_rows(spark, path, key.isin(ids)).items()]
    return spark.createDataFrame(removed, RESULT_SCHEMA)


def layer_paths(store: str) -> dict[str, str]:
    """Name and path of the nine layer tables of a store."""
    return ({t: bronze_path(store, s) for s, t in BRONZE_TABLES.items()}
            | {t: silver_path(store, s) for s, t in SILVER_TABLES.items()}
            | {GOLD_TABLE: gold_path(store)})


def customer_erasure(spark: SparkSession, source_dir: str, customer_ids: Iterable[str] = DEFAULT_CUSTOMERS,
                     start: str = DEFAULT_START, end: str = DEFAULT_END, store: str | None = None) -> DataFrame:
    """Erase customers from all layer tables; without a ``store``, from newly built ones."""
    if store is not None:
        return erase_customers(spark, store, customer_ids)
    store, months = new_store(spark, "erasure"), month_list(start, end)
    run_backfill(spark, source_dir, months, store, resume=False)
    tables = layer_paths(store)
    if not built_months(spark, raw.read_raw(spark, source_dir, raw.LABELS), months):
        del tables[GOLD_TABLE]
    return erase_customers(spark, store, customer_ids, tables)
