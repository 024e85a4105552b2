"""Incremental merges: current loan state, attribute history, feature store upserts.

Parquet has no row-level MERGE, so each merge writes a new version of the
state table (or, for the feature store, replaces only the month partitions
that hold affected keys).  Every version is read back from storage before the
next merge, which cuts the lineage and lets a lost executor recompute from the
last written version instead of from the start.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from featuremart.functions.dates import bronze_date, is_month_start, month_list, months_filter, utc_date, utc_instant
from featuremart.operators.dedup import dedup_by_key
from featuremart.operators.schema import CUSTOMER_ID, KEYS, SNAPSHOT, strict_id_rule, canonical_id
from featuremart.plans.bronze import DEFAULT_END, DEFAULT_START, bronze_frame
from featuremart.plans.gold import build_gold, gold_frame, gold_path, label_rows, built_months
from featuremart.plans.portfolio import loan_instalments
from featuremart.plans.silver import clean_features, silver_feature_frame
from featuremart.sources import raw
from featuremart.sources.snapshots import read_snapshots, write_snapshots
from featuremart.sources.storage import new_store, stored_table, table_path

CURRENT_COLUMNS = ["loan_id", CUSTOMER_ID, "installment_num", SNAPSHOT, "balance", "overdue_amt", "dpd",
                   "ingested_at"]


def arrival_month(ts: F.Column) -> F.Column:
    """The first day of the UTC month in which a row arrived; the first of all if unknown."""
    return F.coalesce(F.trunc(utc_date(ts), "month"), F.lit(_dt.date(1970, 1, 1)))


def merge_current(current: DataFrame | None, arriving: DataFrame) -> DataFrame:
    """Merge arriving instalments into the per-loan current state.

    New loans are inserted; a loan is updated only when the arriving row has a
    higher ``installment_num``, so a late row for an older instalment never
    replaces a newer one.  On equal instalments the earlier arrival is kept.
    """
    rows = arriving.select(*CURRENT_COLUMNS)
    if current is not None:
        rows = current.select(*CURRENT_COLUMNS).unionByName(rows)
    order = F.struct(F.col("installment_num"), F.unix_micros(F.col("ingested_at")) * -1)
    picked = rows.groupBy("loan_id").agg(
        F.max_by(F.struct(*[c for c in CURRENT_COLUMNS if c != "loan_id"]), order).alias("r"))
    return picked.select("loan_id", "r.*")


def current_loans(spark: SparkSession, source_dir: str, as_of: str | None = None,
                  store: str | None = None) -> DataFrame:
    """Build the current-state table by merging each arrival month's instalments in turn."""
    store = store or new_store(spark, "current")
    loans = raw.read_raw(spark, source_dir, raw.LOANS)
    if as_of is not None:
        loans = loans.where(F.col("ingested_at") <= utc_instant(as_of))
    # Written once by arrival month, so each merge reads only what arrives with it.
    arrivals = table_path(store, "loan_current", "arrivals")
    inst = loan_instalments(loans).select(*CURRENT_COLUMNS, arrival_month(F.col("ingested_at")).alias("__arrived"))
    inst.hint("rebalance", "__arrived").write.mode("overwrite").partitionBy("__arrived").parquet(arrivals)
    inst = stored_table(spark, arrivals, inst.schema)
    months = sorted(r["__arrived"] for r in inst.select("__arrived").distinct().collect())
    current = None
    for i, month in enumerate(months):
        merged = merge_current(current, inst.where(F.col("__arrived") == F.lit(month)))
        path = table_path(store, "loan_current", f"version={i}")
        merged.write.mode("overwrite").parquet(path)
        current = spark.read.parquet(path)
    if current is None:
        return spark.createDataFrame([], inst.select(*CURRENT_COLUMNS).schema)
    return current.select(*CURRENT_COLUMNS)


HISTORY_COLUMNS = [CUSTOMER_ID, "valid_from", "valid_to", "Occupation", "Segment", "is_current"]


def merge_history(history: DataFrame | None, captures: DataFrame) -> DataFrame:
    """Merge captures ``(Customer_ID, snapshot_date, Occupation, Segment)`` into a history.

    For each customer the open version and the new captures form one sequence
    ordered by date; a version starts wherever (Occupation, Segment) changes,
    NULL equal to NULL.  Closed versions are kept as they are.  Each customer's
    sequence holds at most one row per month, so the window never grows with
    the number of raw captures.
    """
    cap = dedup_by_key(captures.select(CUSTOMER_ID, SNAPSHOT, "Occupation", "Segment"), KEYS)
    if history is not None:
        closed = history.where(~F.col("is_current"))
        open_rows = history.where(F.col("is_current")).select(
            CUSTOMER_ID, F.col("valid_from").alias(SNAPSHOT), "Occupation", "Segment")
        # A month already holding the open version keeps it.
        cap = cap.join(open_rows.select(CUSTOMER_ID, SNAPSHOT), KEYS, "left_anti")
        seq = open_rows.unionByName(cap)
    else:
        closed, seq = None, cap
    w = Window.partitionBy(CUSTOMER_ID).orderBy(SNAPSHOT)
    same = (F.col("Occupation").eqNullSafe(F.lag("Occupation").over(w))
            & F.col("Segment").eqNullSafe(F.lag("Segment").over(w)))
    first = F.row_number().over(w) == 1
    starts = seq.withColumn("__start", first | ~same).where(F.col("__start"))
    versions = starts.select(
        CUSTOMER_ID,
        F.col(SNAPSHOT).alias("valid_from"),
        F.lead(SNAPSHOT).over(w).alias("valid_to"),
        "Occupation", "Segment",
    ).withColumn("is_current", F.col("valid_to").isNull())
    versions = versions.select(*HISTORY_COLUMNS)
    return versions if closed is None else closed.select(*HISTORY_COLUMNS).unionByName(versions)


def attribute_captures(spark: SparkSession, source_dir: str) -> DataFrame:
    """Cleaned attribute captures of every first-of-month snapshot (no month range)."""
    df = canonical_id(raw.read_raw(spark, source_dir, raw.ATTRIBUTES), strict_id_rule)
    df = df.withColumn(SNAPSHOT, bronze_date(SNAPSHOT)).where(is_month_start(SNAPSHOT))
    return clean_features(df, raw.ATTRIBUTES)


def attribute_history(spark: SparkSession, source_dir: str, store: str | None = None) -> DataFrame:
    """Versioned occupation and segment history, merged month by month."""
    store = store or new_store(spark, "history")
    raw_captures = attribute_captures(spark, source_dir).select(*KEYS, "Occupation", "Segment")
    path = table_path(store, "attribute_history", "captures")
    raw_captures.hint("rebalance", SNAPSHOT).write.mode("overwrite").partitionBy(SNAPSHOT).parquet(path)
    captures = stored_table(spark, path, raw_captures.schema)
    months = sorted(r[SNAPSHOT] for r in captures.select(SNAPSHOT).distinct().collect())
    history = None
    for i, month in enumerate(months):
        merged = merge_history(history, captures.where(F.col(SNAPSHOT) == F.lit(month)))
        path = table_path(store, "attribute_history", f"version={i}")
        merged.write.mode("overwrite").parquet(path)
        history = spark.read.parquet(path)
    if history is None:
        return spark.createDataFrame(
            [], "Customer_ID string, valid_from date, valid_to date, Occupation string, "
                "Segment string, is_current boolean")
    return history.select(*HISTORY_COLUMNS)


# Clickstream rows ingested after this instant are merged into an existing store.
DEFAULT_UPSERT_CUTOFF = "2024-01-01 00:00:00"


def feature_store_upsert(spark: SparkSession, source_dir: str, cutoff: str = DEFAULT_UPSERT_CUTOFF,
                         start: str = DEFAULT_START, end: str = DEFAULT_END,
                         store: str | None = None) -> DataFrame:
    """Merge clickstream rows ingested after ``cutoff`` into a gold store built before it.

    Returns the affected keys with ``updated`` (the key had clickstream
    features before) or ``filled`` (it had none).  Only month partitions
    holding affected keys are rewritten, and in them only affected rows change.
    """
    store = store or new_store(spark, "upsert")
    months = month_list(start, end)
    cut = utc_instant(cutoff)
    labels_raw = raw.read_raw(spark, source_dir, raw.LABELS)
    clicks_raw = raw.read_raw(spark, source_dir, raw.CLICKSTREAM)

    def silver_of(source: str, frame: DataFrame | None = None) -> DataFrame:
        src = frame if frame is not None else raw.read_raw(spark, source_dir, source)
        return silver_feature_frame(bronze_frame(src, source, months), source)

    attributes, financials = silver_of(raw.ATTRIBUTES), silver_of(raw.FINANCIALS)
    early = {raw.CLICKSTREAM: silver_of(raw.CLICKSTREAM, clicks_raw.where(F.col("ingested_at") <= cut)),
             raw.ATTRIBUTES: attributes, raw.FINANCIALS: financials}
    before, _, built = build_gold(spark, labels_raw, early, months, store)

    late = bronze_frame(clicks_raw.where(F.col("ingested_at") > cut), raw.CLICKSTREAM, built)
    late_keys = clean_features(late, raw.CLICKSTREAM).select(*KEYS).distinct()
    affected = (
        before.select(*KEYS, F.col("ingested_at").isNotNull().alias("__had"))
        .join(late_keys, KEYS, "left_semi")
    )
    changes = affected.select(*KEYS, F.when(F.col("__had"), "updated").otherwise("filled").alias("change"))
    path = table_path(store, "upsert", "changes")
    changes.write.mode("overwrite").parquet(path)
    changes = spark.read.parquet(path)

    touched = sorted(r[SNAPSHOT] for r in changes.select(SNAPSHOT).distinct().collect())
    if touched:
        fresh_clicks = silver_of(raw.CLICKSTREAM, clicks_raw).where(months_filter(SNAPSHOT, touched))
        keys = changes.select(*KEYS)
        redone = gold_frame(
            label_rows(labels_raw, touched).join(keys, KEYS, "left_semi"),
            fresh_clicks.join(keys, KEYS, "left_semi"),
            attributes.join(keys, KEYS, "left_semi"),
            financials.join(keys, KEYS, "left_semi"),
        )
        kept = read_snapshots(spark, gold_path(store), touched, like=before).join(keys, KEYS, "left_anti")
        staged_path = table_path(store, "upsert", "staged")
        kept.unionByName(redone).write.mode("overwrite").parquet(staged_path)
        write_snapshots(spark.read.parquet(staged_path).select(*before.columns), gold_path(store), touched)
    return changes.select(CUSTOMER_ID, SNAPSHOT, "change")
