"""Gold layer: the labelled feature store.

Each supplied label row is a labelled customer-month.  Labels are reduced to
one row per ``(Customer_ID, snapshot_date)`` *before* joining, so every join
below is one-to-one on the key: a customer with many labelled loans in a
month cannot skew the join, and the three left joins on the same key can share
one partitioning.  Features come from the same month only; nothing is carried
forward from earlier months.
"""

from __future__ import annotations

import datetime as _dt
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from featuremart.functions.dates import BRONZE_DATE_SQL, month_list, months_filter
from featuremart.functions.text import SILVER_TEXT_SQL
from featuremart.operators.dedup import dedup_by_key
from featuremart.operators.schema import (
    CLICKSTREAM_FEATURE_PREFIX,
    CUSTOMER_ID,
    KEYS,
    SNAPSHOT,
    shared_columns,
)
from featuremart.plans.bronze import DEFAULT_END, DEFAULT_START, bronze_frame
from featuremart.plans.silver import silver_feature_frame
from featuremart.sources import manifest, raw
from featuremart.sources.snapshots import read_snapshots, write_snapshots
from featuremart.sources.storage import new_store, table_path

GOLD = "feature_store"
GOLD_TABLE = "gold_feature_store"
LABEL_COLUMNS = [CUSTOMER_ID, SNAPSHOT, "label", "label_def"]


def label_rows(labels: DataFrame, months: list[_dt.date]) -> DataFrame:
    """Typed label rows of the requested months; IDs kept exactly as supplied."""
    typed = labels.select(
        F.col(CUSTOMER_ID).cast("string").alias(CUSTOMER_ID),
        F.col(SNAPSHOT).cast("date").alias(SNAPSHOT),
        F.col("label"),
        F.col("label_def"),
    )
    return typed.where(months_filter(SNAPSHOT, months))


def label_store_load(spark: SparkSession, source_dir: str, start: str = DEFAULT_START,
                     end: str = DEFAULT_END) -> DataFrame:
    """Label rows of the requested months, repeats and conflicts kept."""
    return label_rows(raw.read_raw(spark, source_dir, raw.LABELS), month_list(start, end))


def coverage_frame(spark: SparkSession, labels: DataFrame, months: list[_dt.date]) -> DataFrame:
    """Per requested month: label row count and whether the gold job builds it."""
    spine = spark.createDataFrame([(m,) for m in months], f"{SNAPSHOT} date")
    counts = label_rows(labels, months).groupBy(SNAPSHOT).agg(F.count(F.lit(1)).alias("label_rows"))
    # The spine has one row per requested month, a size fixed by the parameters.
    joined = F.broadcast(spine).join(counts, SNAPSHOT, "left")
    rows = F.coalesce(F.col("label_rows"), F.lit(0)).cast("long")
    return joined.select(
        SNAPSHOT,
        F.when(rows > 0, "built").otherwise("skipped").alias("status"),
        rows.alias("label_rows"),
    )


def label_coverage(spark: SparkSession, source_dir: str, start: str = DEFAULT_START,
                   end: str = DEFAULT_END) -> DataFrame:
    """Requested months split into built (has labels) and skipped (no labels)."""
    labels = raw.read_raw(spark, source_dir, raw.LABELS)
    return coverage_frame(spark, labels, month_list(start, end))


def click_sum(columns: list[str]) -> F.Column:
    """Left-to-right sum of the activity features; one NULL makes it NULL."""
    return reduce(lambda acc, c: acc + F.col(c), columns[1:], F.col(columns[0])).cast("double")


def income_per_click(income: F.Column, clicks: F.Column) -> F.Column:
    """Income divided by click activity; NULL when either is NULL or activity is 0."""
    return F.when(clicks != 0, F.try_divide(income, clicks))


def gold_frame(labels: DataFrame, clickstream: DataFrame, attributes: DataFrame,
               financials: DataFrame) -> DataFrame:
    """Labelled customer-months with same-month features and derived columns.

    ``labels`` are label rows (:func:`label_rows`); the feature inputs are silver
    tables, unique on the key.  Inputs sharing a non-key column are refused,
    since the joined table could not hold both.
    """
    features = {"clickstream": clickstream, "attributes": attributes, "financials": financials}
    clash = shared_columns({"labels": labels, **features})
    if clash:
        raise ValueError(f"inputs share non-key columns: {clash}")

    fe_cols = [c for c in clickstream.columns if c.startswith(CLICKSTREAM_FEATURE_PREFIX)]
    if fe_cols:
        clickstream = clickstream.withColumn("click_sum", click_sum(fe_cols))

    keyed = dedup_by_key(labels.select(*LABEL_COLUMNS), KEYS)
    joined = (
        keyed.join(clickstream, KEYS, "left")
        .join(attributes, KEYS, "left")
        .join(financials, KEYS, "left")
    )
    if "click_sum" in joined.columns and "Annual_Income" in joined.columns:
        income = F.col("Annual_Income").try_cast("double")
        joined = joined.withColumns({
            "Annual_Income": income,
            "income_per_click": income_per_click(income, F.col("click_sum")),
        })
    ordered = (
        LABEL_COLUMNS
        + [c for c in clickstream.columns if c not in KEYS]
        + [c for c in attributes.columns if c not in KEYS]
        + [c for c in financials.columns if c not in KEYS]
        + (["income_per_click"] if "income_per_click" in joined.columns else [])
    )
    return joined.select(*ordered)


def gold_path(store: str) -> str:
    return table_path(store, "gold", GOLD)


def built_months(spark: SparkSession, labels: DataFrame, months: list[_dt.date]) -> list[_dt.date]:
    """Requested months that have at least one label row (at most one row per month)."""
    rows = coverage_frame(spark, labels, months).where(F.col("status") == "built").collect()
    return sorted(r[SNAPSHOT] for r in rows)


def build_gold(spark: SparkSession, labels_raw: DataFrame, silver: dict[str, DataFrame],
               months: list[_dt.date], store: str) -> tuple[DataFrame, dict[_dt.date, int], list[_dt.date]]:
    """Write the gold months that have labels; months without labels keep old output."""
    built = built_months(spark, labels_raw, months)
    frame = gold_frame(
        label_rows(labels_raw, built),
        silver[raw.CLICKSTREAM].where(months_filter(SNAPSHOT, built)),
        silver[raw.ATTRIBUTES].where(months_filter(SNAPSHOT, built)),
        silver[raw.FINANCIALS].where(months_filter(SNAPSHOT, built)),
    )
    path = gold_path(store)
    counts = write_snapshots(frame, path, built) if built else {}
    return read_snapshots(spark, path, built, like=frame), counts, built


def silver_in_plan(spark: SparkSession, source_dir: str, months: list[_dt.date]) -> dict[str, DataFrame]:
    """Silver feature tables computed straight from the raw extracts (not written)."""
    return {
        s: silver_feature_frame(bronze_frame(raw.read_raw(spark, source_dir, s), s, months), s)
        for s in raw.FEATURE_SOURCES
    }


def gold_feature_store(spark: SparkSession, source_dir: str, start: str = DEFAULT_START,
                       end: str = DEFAULT_END, store: str | None = None) -> DataFrame:
    """Build and write the gold feature store for the requested months.

    The store's manifest tells which months were written and which were skipped
    for want of labels.
    """
    months = month_list(start, end)
    if store:
        manifest.void_from(spark, store, GOLD_TABLE, months)
    store = store or new_store(spark, "gold")
    labels = raw.read_raw(spark, source_dir, raw.LABELS)
    table, counts, built = build_gold(spark, labels, silver_in_plan(spark, source_dir, months), months, store)
    manifest.record(spark, store, gold_records(coverage_frame(spark, labels, months).collect(), counts, built))
    return table


def gold_records(coverage: list, counts: dict[_dt.date, int], built: list[_dt.date]) -> list[tuple]:
    """Manifest records of the gold months, from their label coverage."""
    return [(GOLD_TABLE, r[SNAPSHOT], manifest.WRITTEN, r["label_rows"], counts.get(r[SNAPSHOT], 0)) if r[SNAPSHOT] in built
            else (GOLD_TABLE, r[SNAPSHOT], manifest.SKIPPED, r["label_rows"], None) for r in coverage]


def coverage_by_feature(labels: DataFrame, silver: dict[str, DataFrame]) -> DataFrame:
    """Per month: distinct label keys and how many find a row in each silver table."""
    keys = labels.select(*KEYS).distinct()
    flags = {}
    for source, name in ((raw.CLICKSTREAM, "with_clickstream"), (raw.ATTRIBUTES, "with_attributes"),
                         (raw.FINANCIALS, "with_financials")):
        present = silver[source].select(*KEYS).distinct().withColumn(name, F.lit(1))
        keys = keys.join(present, KEYS, "left")
        flags[name] = F.col(name).isNotNull()
    every = flags["with_clickstream"] & flags["with_attributes"] & flags["with_financials"]
    return keys.groupBy(SNAPSHOT).agg(
        F.count(F.lit(1)).alias("label_keys"),
        *[F.count_if(cond).alias(name) for name, cond in flags.items()],
        F.count_if(every).alias("with_all"),
    )


def feature_coverage(spark: SparkSession, source_dir: str, start: str = DEFAULT_START,
                     end: str = DEFAULT_END) -> DataFrame:
    """How many labelled customer-months find a same-month row in each feature table."""
    months = month_list(start, end)
    labels = raw.read_raw(spark, source_dir, raw.LABELS)
    built = built_months(spark, labels, months)
    silver = silver_in_plan(spark, source_dir, built)
    return coverage_by_feature(label_rows(labels, built), silver)


# Reference SQL (DuckDB, raw tables as views) for the default months.
LABEL_STORE_LOAD_SQL = """
SELECT CAST(Customer_ID AS VARCHAR) AS Customer_ID, CAST(snapshot_date AS DATE) AS snapshot_date, label, label_def
FROM label_store WHERE snapshot_date BETWEEN DATE '2023-01-01' AND DATE '2023-12-01' AND day(snapshot_date) = 1
"""

LABEL_COVERAGE_SQL = """
WITH months AS (
  SELECT CAST(m AS DATE) AS snapshot_date
  FROM range(DATE '2023-01-01', DATE '2023-12-02', INTERVAL 1 MONTH) t(m)
), counts AS (SELECT snapshot_date, count(*) AS n FROM label_store GROUP BY snapshot_date)
SELECT m.snapshot_date, CASE WHEN COALESCE(n, 0) > 0 THEN 'built' ELSE 'skipped' END AS status,
       COALESCE(n, 0) AS label_rows
FROM months m LEFT JOIN counts USING (snapshot_date)
"""


def _silver_keys_sql(table: str) -> str:
    return (f"SELECT DISTINCT {SILVER_TEXT_SQL.format(col='Customer_ID')} AS Customer_ID, "
            f"{BRONZE_DATE_SQL.format(col='snapshot_date')} AS snapshot_date FROM {table}")


FEATURE_COVERAGE_SQL = f"""
WITH labels AS (
  SELECT DISTINCT Customer_ID, snapshot_date FROM label_store
  WHERE snapshot_date BETWEEN DATE '2023-01-01' AND DATE '2023-12-01' AND day(snapshot_date) = 1
), c AS ({_silver_keys_sql("feature_clickstream")}),
a AS ({_silver_keys_sql("feature_attributes")}),
f AS ({_silver_keys_sql("feature_financials")}),
flags AS (
  SELECT l.snapshot_date,
         EXISTS (SELECT 1 FROM c WHERE c.Customer_ID = l.Customer_ID AND c.snapshot_date = l.snapshot_date) AS hc,
         EXISTS (SELECT 1 FROM a WHERE a.Customer_ID = l.Customer_ID AND a.snapshot_date = l.snapshot_date) AS ha,
         EXISTS (SELECT 1 FROM f WHERE f.Customer_ID = l.Customer_ID AND f.snapshot_date = l.snapshot_date) AS hf
  FROM labels l
)
SELECT snapshot_date, count(*) AS label_keys, count(*) FILTER (WHERE hc) AS with_clickstream,
       count(*) FILTER (WHERE ha) AS with_attributes, count(*) FILTER (WHERE hf) AS with_financials,
       count(*) FILTER (WHERE hc AND ha AND hf) AS with_all
FROM flags GROUP BY snapshot_date
"""
