"""Silver layer: cleaned, typed tables.

Feature tables (clickstream, attributes, financials) get the silver string
rule on every text column, numeric coercion on the columns their naming rule
selects, and one row per cleaned ``(Customer_ID, snapshot_date)``.  The loan
table is typed and gets its delinquency measures; it keeps every row.

Everything is column expressions plus, for feature tables, one grouped
de-duplication on the key, which Spark pre-aggregates before the shuffle.  Rows
read and written per month, and so the duplicates removed, are recorded in the
store's manifest.
"""

from __future__ import annotations

import datetime as _dt
import uuid
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from featuremart.functions.dates import BRONZE_DATE_SQL, dash_date, month_list, silver_date
from featuremart.functions.delinquency import with_delinquency
from featuremart.operators.cleanse import clean_string_columns
from featuremart.operators.dedup import dedup_by_key
from featuremart.operators.schema import (
    ATTRIBUTE_NUMERIC_SUFFIXES,
    CLICKSTREAM_FEATURE_PREFIX,
    FINANCIAL_NUMERIC_SUFFIXES,
    CUSTOMER_ID,
    KEYS,
    SNAPSHOT,
    canonical_date_column,
    coerce_columns,
    numeric_columns,
    prefix_rule,
    string_columns,
    suffix_rule,
)
from featuremart.plans.bronze import DEFAULT_END, DEFAULT_START, bronze_frame
from featuremart.sources import manifest, raw
from featuremart.sources.snapshots import month_counts, observed, read_snapshots, write_snapshots
from featuremart.sources.storage import new_store, table_path


@dataclass(frozen=True)
class SilverFeature:
    source: str
    table: str
    numeric_rule: Callable[[str], bool]


SILVER_FEATURES = {
    raw.CLICKSTREAM: SilverFeature(raw.CLICKSTREAM, "silver_feature_clickstream",
                                   prefix_rule(CLICKSTREAM_FEATURE_PREFIX)),
    raw.ATTRIBUTES: SilverFeature(raw.ATTRIBUTES, "silver_feature_attributes",
                                  suffix_rule(ATTRIBUTE_NUMERIC_SUFFIXES)),
    raw.FINANCIALS: SilverFeature(raw.FINANCIALS, "silver_feature_financials",
                                  suffix_rule(FINANCIAL_NUMERIC_SUFFIXES)),
}

SILVER_TABLES = {raw.LOANS: "silver_loan_daily", **{s: f.table for s, f in SILVER_FEATURES.items()}}

# Types of the loan columns in the silver loan table; money is 32-bit float.
LOAN_TYPES = {
    "loan_id": "string",
    "Customer_ID": "string",
    "tenure": "int",
    "installment_num": "int",
    "loan_amt": "float",
    "due_amt": "float",
    "paid_amt": "float",
    "overdue_amt": "float",
    "balance": "float",
}


def clean_features(df: DataFrame, source: str, cleaned: tuple[str, ...] = ()) -> DataFrame:
    """Clean every text column, parse a text snapshot date, coerce numeric columns.

    Rows are not de-duplicated; this is the typed view the validation and
    drift jobs read as well.  Columns named in ``cleaned`` already went
    through the string rule and are left alone (the underscore rule is not
    idempotent, so it must not run twice).
    """
    spec = SILVER_FEATURES[source]
    texts = [c for c in string_columns(df) if c != SNAPSHOT and c not in cleaned]
    df = clean_string_columns(df, texts)
    if isinstance(df.schema[SNAPSHOT].dataType, StringType):
        df = df.withColumn(SNAPSHOT, silver_date(SNAPSHOT))
    return coerce_columns(df, numeric_columns(df, spec.numeric_rule))


def silver_feature_frame(bronze_df: DataFrame, source: str) -> DataFrame:
    """Cleaned, typed rows with one row per ``(Customer_ID, snapshot_date)``.

    Only the key is cleaned before de-duplication; the other columns are
    cleaned after it, on the surviving rows.  The survivor of a key is one of
    its raw rows either way, so the result is one of the key's cleaned rows,
    while the expensive text rules run once per key instead of once per raw
    row, spread over the shuffle partitions.
    """
    keyed = clean_string_columns(bronze_df, [CUSTOMER_ID])
    if isinstance(keyed.schema[SNAPSHOT].dataType, StringType):
        keyed = keyed.withColumn(SNAPSHOT, silver_date(SNAPSHOT))
    return clean_features(dedup_by_key(keyed, KEYS), source, cleaned=(CUSTOMER_ID,))


def silver_loan_frame(bronze_loans: DataFrame) -> DataFrame:
    """Typed loan rows with ``mob``, ``installments_missed``, ``first_missed_date``, ``dpd``."""
    exprs = {c: F.col(c).try_cast(t) for c, t in LOAN_TYPES.items() if c in bronze_loans.columns}
    if "loan_start_date" in bronze_loans.columns:
        exprs["loan_start_date"] = dash_date("loan_start_date")
    return with_delinquency(bronze_loans.withColumns(exprs))


def silver_path(store: str, source: str) -> str:
    return table_path(store, "silver", source)


def build_silver(spark: SparkSession, bronze_df: DataFrame, source: str, months: list[_dt.date],
                 store: str) -> tuple[DataFrame, dict[_dt.date, int]]:
    """Write the silver table of ``source`` from its bronze rows; return it and month counts."""
    frame = silver_loan_frame(bronze_df) if source == raw.LOANS else silver_feature_frame(bronze_df, source)
    path = silver_path(store, source)
    counts = write_snapshots(frame, path, months)
    return read_snapshots(spark, path, months, like=frame), counts


def _run(spark, source_dir, source, start, end, store):
    months, name = month_list(start, end), SILVER_TABLES[source]
    if store:
        manifest.void_from(spark, store, name, months)
    store = store or new_store(spark, "silver")
    extract = canonical_date_column(raw.read_raw(spark, source_dir, source))
    read = Observation(f"silver_{source}_{uuid.uuid4().hex}")
    bronze = bronze_frame(extract, source, months)
    per_month = [F.count_if(F.col(SNAPSHOT) == F.lit(m)).alias(str(m)) for m in months]
    table, counts = build_silver(spark, bronze.observe(read, F.count(F.lit(1)).alias("rows"), *per_month), source, months, store)
    metrics = observed(read) if months else {}
    rows_in = month_counts(bronze, months) if metrics is None else {m: metrics.get(str(m)) or 0 for m in months}
    manifest.record(spark, store, [(name, m, manifest.WRITTEN, rows_in[m], counts[m]) for m in months])
    return table


def silver_loan_daily(spark: SparkSession, source_dir: str, start: str = DEFAULT_START,
                      end: str = DEFAULT_END, store: str | None = None) -> DataFrame:
    """Typed loan instalments with delinquency measures for the requested months."""
    return _run(spark, source_dir, raw.LOANS, start, end, store)


def silver_feature_clickstream(spark: SparkSession, source_dir: str, start: str = DEFAULT_START,
                               end: str = DEFAULT_END, store: str | None = None) -> DataFrame:
    """Cleaned clickstream features, one row per customer and month."""
    return _run(spark, source_dir, raw.CLICKSTREAM, start, end, store)


def silver_feature_attributes(spark: SparkSession, source_dir: str, start: str = DEFAULT_START,
                              end: str = DEFAULT_END, store: str | None = None) -> DataFrame:
    """Cleaned customer attributes, one row per customer and month."""
    return _run(spark, source_dir, raw.ATTRIBUTES, start, end, store)


def silver_feature_financials(spark: SparkSession, source_dir: str, start: str = DEFAULT_START,
                              end: str = DEFAULT_END, store: str | None = None) -> DataFrame:
    """Cleaned customer financials, one row per customer and month."""
    return _run(spark, source_dir, raw.FINANCIALS, start, end, store)


# Reference SQL (DuckDB, raw tables as views) of the silver loan table for the
# default months: money as 32-bit float, delinquency divided in double.
SILVER_LOAN_DAILY_SQL = """
WITH b AS (
  SELECT * REPLACE ({snap} AS snapshot_date) FROM loan_daily
  WHERE {snap} BETWEEN DATE '2023-01-01' AND DATE '2023-12-01' AND day({snap}) = 1
), typed AS (
  SELECT loan_id, Customer_ID,
    CASE WHEN regexp_full_match(loan_start_date, '[0-9]{{4}}-[0-9]{{1,2}}-[0-9]{{1,2}}')
         THEN CAST(try_strptime(loan_start_date, '%Y-%m-%d') AS DATE) END AS loan_start_date,
    tenure, installment_num, CAST(loan_amt AS FLOAT) AS loan_amt, CAST(due_amt AS FLOAT) AS due_amt,
    CAST(paid_amt AS FLOAT) AS paid_amt, CAST(overdue_amt AS FLOAT) AS overdue_amt,
    CAST(balance AS FLOAT) AS balance, snapshot_date, ingested_at, installment_num AS mob,
    COALESCE(CASE WHEN CAST(due_amt AS FLOAT) > 0 THEN CAST(ceil(CAST(CAST(overdue_amt AS FLOAT) AS DOUBLE)
      / CAST(CAST(due_amt AS FLOAT) AS DOUBLE)) AS INTEGER) END, 0) AS installments_missed
  FROM b
), d AS (
  SELECT *, CASE WHEN installments_missed > 0
    THEN CAST(snapshot_date - to_months(installments_missed) AS DATE) END AS first_missed_date
  FROM typed
)
SELECT *, CAST(CASE WHEN overdue_amt > 0 THEN date_diff('day', first_missed_date, snapshot_date) ELSE 0 END
  AS INTEGER) AS dpd
FROM d
""".format(snap=BRONZE_DATE_SQL.format(col="snapshot_date"))
