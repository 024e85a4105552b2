"""Bronze layer: raw extracts sliced into monthly snapshots.

One job per source covers every requested month: the extract is scanned once,
the customer key column is renamed to ``Customer_ID`` by the source's naming
rule, ``snapshot_date`` text is parsed with the ingest rule, and rows whose
date is one of the requested months are written to a table partitioned by
``snapshot_date``.  Values are not cleaned; mid-month, unparsed and
out-of-range rows are left out (see :mod:`featuremart.plans.quality` for the
account of rejected rows).  Rows read and saved per month are recorded in the
store's manifest.
"""

from __future__ import annotations

import datetime as _dt
import uuid
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from featuremart.functions.dates import BRONZE_DATE_SQL, bronze_date, month_list, months_filter
from featuremart.operators.schema import SNAPSHOT, canonical_id, loose_id_rule, strict_id_rule
from featuremart.sources import manifest, raw
from featuremart.sources.snapshots import observed, read_snapshots, write_snapshots
from featuremart.sources.storage import new_store, table_path

DEFAULT_START = "2023-01-01"
DEFAULT_END = "2023-12-01"


@dataclass(frozen=True)
class BronzeSource:
    """How one raw extract becomes a bronze table."""

    source: str
    table: str
    id_rule: Callable[[str], bool] | None


BRONZE_SOURCES = {
    raw.LOANS: BronzeSource(raw.LOANS, "bronze_loan_daily", None),
    raw.CLICKSTREAM: BronzeSource(raw.CLICKSTREAM, "bronze_feature_clickstream", loose_id_rule),
    raw.ATTRIBUTES: BronzeSource(raw.ATTRIBUTES, "bronze_feature_attributes", strict_id_rule),
    raw.FINANCIALS: BronzeSource(raw.FINANCIALS, "bronze_feature_financials", loose_id_rule),
}


def parse_snapshot(raw_df: DataFrame, source: str) -> DataFrame:
    """Rename the key by the source's rule and parse ``snapshot_date`` in place."""
    spec = BRONZE_SOURCES[source]
    df = canonical_id(raw_df, spec.id_rule)
    return df.withColumn(SNAPSHOT, bronze_date(SNAPSHOT))


def bronze_frame(raw_df: DataFrame, source: str, months: list[_dt.date]) -> DataFrame:
    """The bronze rows of ``months``: parsed, renamed, otherwise untouched."""
    return parse_snapshot(raw_df, source).where(months_filter(SNAPSHOT, months))


def build_bronze(spark: SparkSession, source_dir: str, source: str, months: list[_dt.date],
                 store: str) -> tuple[int, dict[_dt.date, int]]:
    """Write the bronze table of ``source`` for ``months``; return raw rows read and rows saved per month.

    The raw rows are counted as the write scans them; no second pass.
    """
    loaded = Observation(f"raw_{source}_{uuid.uuid4().hex}")
    extract = raw.read_raw(spark, source_dir, source)
    counts = write_snapshots(bronze_frame(extract.observe(loaded, F.count(F.lit(1)).alias("rows")), source, months),
                             bronze_path(store, source), months)
    metrics = observed(loaded) if months else {"rows": 0}
    return int(metrics["rows"] if metrics and metrics.get("rows") is not None else extract.count()), counts


def bronze_path(store: str, source: str) -> str:
    return table_path(store, "bronze", source)


def _run(spark, source_dir, source, start, end, store):
    months, table = month_list(start, end), BRONZE_SOURCES[source].table
    if store:
        manifest.void_from(spark, store, table, months)
    store = store or new_store(spark, "bronze")
    read, counts = build_bronze(spark, source_dir, source, months, store)
    manifest.record(spark, store, [(table, m, manifest.WRITTEN, read, counts[m]) for m in months])
    return read_snapshots(spark, bronze_path(store, source), months,
                          like=bronze_frame(raw.read_raw(spark, source_dir, source), source, months))


def bronze_loan_daily(spark: SparkSession, source_dir: str, start: str = DEFAULT_START,
                      end: str = DEFAULT_END, store: str | None = None) -> DataFrame:
    """Monthly bronze snapshots of the loan instalment extract."""
    return _run(spark, source_dir, raw.LOANS, start, end, store)


def bronze_feature_clickstream(spark: SparkSession, source_dir: str, start: str = DEFAULT_START,
                               end: str = DEFAULT_END, store: str | None = None) -> DataFrame:
    """Monthly bronze snapshots of the clickstream extract."""
    return _run(spark, source_dir, raw.CLICKSTREAM, start, end, store)


def bronze_feature_attributes(spark: SparkSession, source_dir: str, start: str = DEFAULT_START,
                              end: str = DEFAULT_END, store: str | None = None) -> DataFrame:
    """Monthly bronze snapshots of the customer attribute extract."""
    return _run(spark, source_dir, raw.ATTRIBUTES, start, end, store)


def bronze_feature_financials(spark: SparkSession, source_dir: str, start: str = DEFAULT_START,
                              end: str = DEFAULT_END, store: str | None = None) -> DataFrame:
    """Monthly bronze snapshots of the customer financial extract."""
    return _run(spark, source_dir, raw.FINANCIALS, start, end, store)


def _bronze_sql(table: str, columns: list[str]) -> str:
    snap = BRONZE_DATE_SQL.format(col="snapshot_date")
    cols = ", ".join(f"{snap} AS snapshot_date" if c == "snapshot_date" else c for c in columns)
    return (f"SELECT {cols} FROM {table} WHERE {snap} BETWEEN DATE '2023-01-01' AND DATE '2023-12-01' "
            f"AND day({snap}) = 1")


# Reference SQL (DuckDB, raw tables as views) of the bronze tables for the default months.
BRONZE_LOAN_DAILY_SQL = _bronze_sql("loan_daily", [
    "loan_id", "Customer_ID", "loan_start_date", "tenure", "installment_num", "loan_amt", "due_amt",
    "paid_amt", "overdue_amt", "balance", "snapshot_date", "ingested_at"])
BRONZE_FEATURE_CLICKSTREAM_SQL = _bronze_sql("feature_clickstream", [
    "Customer_ID", *[f"fe_{i}" for i in range(1, 21)], "snapshot_date", "ingested_at"])
BRONZE_FEATURE_ATTRIBUTES_SQL = _bronze_sql("feature_attributes", [
    "Customer_ID", "Name", "Age", "SSN", "Occupation", "Segment", "Language", "snapshot_date"])
BRONZE_FEATURE_FINANCIALS_SQL = _bronze_sql("feature_financials", [
    "Customer_ID", "Annual_Income", "Monthly_Balance", "Interest_Rate", "Num_Loans", "Loan_Types",
    "Outstanding_Debt", "Credit_Utilization_Ratio", "Delayed_Payment_Count", "Credit_Limit", "Credit_Mix",
    "Payment_Behaviour", "snapshot_date"])
