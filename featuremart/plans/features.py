"""Feature views over time: as-of joins, drift and distribution sketches.

The as-of join attaches to each label the latest financial capture at or
before the label month.  It is written as one window over a per-customer
sequence of *months* (labels reduced to distinct label keys, captures to one
per customer-month), so a customer with very many labels still contributes at
most a few rows per calendar month to the window.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from featuremart.functions.dates import bronze_date, is_month_start, month_list, months_filter
from featuremart.functions.text import silver_text
from featuremart.operators.dedup import dedup_by_key
from featuremart.operators.schema import (
    CUSTOMER_ID, FINANCIAL_NUMERIC_SUFFIXES, KEYS, SNAPSHOT, canonical_id, loose_id_rule,
    numeric_columns, suffix_rule,
)
from featuremart.plans.bronze import DEFAULT_END, DEFAULT_START, parse_snapshot
from featuremart.plans.silver import clean_features
from featuremart.sources import raw


def cleaned_financials(spark: SparkSession, source_dir: str, months: list[_dt.date] | None = None) -> DataFrame:
    """Financial rows with a first-of-month date, cleaned and typed, not de-duplicated."""
    df = parse_snapshot(raw.read_raw(spark, source_dir, raw.FINANCIALS), raw.FINANCIALS)
    df = df.where(is_month_start(SNAPSHOT) if months is None else months_filter(SNAPSHOT, months))
    return clean_features(df, raw.FINANCIALS)


def financial_numeric_columns(df: DataFrame) -> list[str]:
    return numeric_columns(df, suffix_rule(FINANCIAL_NUMERIC_SUFFIXES))


def as_of_join(keys: DataFrame, captures: DataFrame, feature_cols: list[str],
               date_name: str = "features_date") -> DataFrame:
    """For each row of ``keys`` (Customer_ID, snapshot_date, ...) the latest capture at or before it.

    ``captures`` must be unique on ``(Customer_ID, snapshot_date)``.  Both sides
    are stacked into one date-ordered sequence per customer; captures sort
    before keys of the same date, and a running ``last`` skipping NULLs carries
    the latest capture forward.  A NULL customer has no captures.
    """
    extra = [c for c in keys.columns if c not in KEYS]
    cap = captures.where(F.col(CUSTOMER_ID).isNotNull()).select(
        CUSTOMER_ID, SNAPSHOT, F.lit(0).alias("__kind"),
        F.struct(F.col(SNAPSHOT).alias(date_name), *feature_cols).alias("__cap"),
        *[F.lit(None).cast(keys.schema[c].dataType).alias(c) for c in extra],
    )
    lab = keys.select(
        CUSTOMER_ID, SNAPSHOT, F.lit(1).alias("__kind"),
        F.lit(None).cast(cap.schema["__cap"].dataType).alias("__cap"), *extra,
    )
    w = (Window.partitionBy(CUSTOMER_ID).orderBy(SNAPSHOT, "__kind")
         .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    carried = cap.unionByName(lab).withColumn("__latest", F.last("__cap", ignorenulls=True).over(w))
    return carried.where(F.col("__kind") == 1).select(
        CUSTOMER_ID, SNAPSHOT, *extra, F.col(f"__latest.{date_name}").alias(date_name),
        *[F.col(f"__latest.{c}").alias(c) for c in feature_cols],
    )


def label_keys(spark: SparkSession, source_dir: str) -> DataFrame:
    """Distinct ``(Customer_ID, snapshot_date, label)`` of the label store, IDs as stored."""
    labels = raw.read_raw(spark, source_dir, raw.LABELS)
    return labels.select(
        F.col(CUSTOMER_ID).cast("string").alias(CUSTOMER_ID),
        F.col(SNAPSHOT).cast("date").alias(SNAPSHOT),
        "label",
    ).distinct()


def as_of_features(spark: SparkSession, source_dir: str, feature_cols: list[str] | None = None) -> DataFrame:
    """Label keys with the latest cleaned financial capture at or before the label month."""
    fin = cleaned_financials(spark, source_dir)
    cols = feature_cols if feature_cols is not None else financial_numeric_columns(fin)
    captures = dedup_by_key(fin.select(*KEYS, *cols), KEYS)
    return as_of_join(label_keys(spark, source_dir), captures, cols)


def as_of_feature_join(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each label with the customer's latest financial capture at or before its month."""
    return as_of_features(spark, source_dir, ["Annual_Income", "Credit_Utilization_Ratio"])


def _stack(df: DataFrame, cols: list[str]) -> DataFrame:
    """``(column_name, snapshot_date, value)`` rows of the non-NULL values of ``cols``."""
    stacked = df.select(SNAPSHOT, F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(c).cast("double").alias("value")) for c in cols
    ])).alias("v")).select("v.column_name", SNAPSHOT, "v.value")
    return stacked.where(F.col("value").isNotNull())


def approx_feature_quantiles(spark: SparkSession, source_dir: str, accuracy: int = 10_000) -> DataFrame:
    """Median, 90th and 99th percentile of each numeric financial column per month.

    ``percentile_approx`` keeps a mergeable sketch per group, so groups are
    pre-aggregated in every task; with ``accuracy`` 10 000 the rank error is at
    most n / 10 000, well inside one percent.
    """
    fin = cleaned_financials(spark, source_dir)
    values = _stack(fin, financial_numeric_columns(fin))
    q = F.percentile_approx("value", [0.5, 0.9, 0.99], accuracy)
    return values.groupBy("column_name", SNAPSHOT).agg(
        F.count(F.lit(1)).alias("n"), q.alias("q")
    ).select("column_name", SNAPSHOT, "n", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"),
             F.col("q")[2].alias("p99"))


def approx_distinct_customers(spark: SparkSession, source_dir: str, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct cleaned customer IDs per clickstream month (HyperLogLog++)."""
    df = raw.read_raw(spark, source_dir, raw.CLICKSTREAM)
    df = canonical_id(df, loose_id_rule)
    rows = df.select(silver_text(CUSTOMER_ID).alias(CUSTOMER_ID), bronze_date(SNAPSHOT).alias(SNAPSHOT)) \
        .where(is_month_start(SNAPSHOT) & F.col(CUSTOMER_ID).isNotNull())
    return rows.groupBy(SNAPSHOT).agg(
        F.approx_count_distinct(CUSTOMER_ID, rsd).cast("double").alias("customers_estimate"))


PSI_FLOOR = 0.0001
PSI_BINS = 10


def decile_cuts(values: DataFrame) -> DataFrame:
    """Per column and month, the 9 cut points c1..c9 of the month's values.

    c_k is the smallest value with at least k/10 of the month's values at or
    below it.  Values are first counted per distinct value (pre-aggregated),
    then a running count over each column-month's distinct values finds the
    cut points exactly.
    """
    per_value = values.groupBy("column_name", SNAPSHOT, "value").agg(F.count(F.lit(1)).alias("cnt"))
    w = Window.partitionBy("column_name", SNAPSHOT).orderBy("value")
    ranked = per_value.withColumns({
        "cum": F.sum("cnt").over(w.rowsBetween(Window.unboundedPreceding, Window.currentRow)),
        "n": F.sum("cnt").over(Window.partitionBy("column_name", SNAPSHOT)),
    })
    cuts = [
        F.min(F.when(F.col("cum") * PSI_BINS >= F.col("n") * k, F.col("value"))).alias(f"c{k}")
        for k in range(1, PSI_BINS)
    ]
    return ranked.groupBy("column_name", SNAPSHOT).agg(*cuts).select(
        "column_name", SNAPSHOT, F.array(*[f"c{k}" for k in range(1, PSI_BINS)]).alias("cuts"))


def bin_shares(values: DataFrame, cuts: DataFrame, cut_month: F.Column) -> DataFrame:
    """Share of each month's values per bin of the cut points chosen by ``cut_month``."""
    joined = values.withColumn("__cut_month", cut_month).join(
        cuts.withColumnRenamed(SNAPSHOT, "__cut_month"), ["column_name", "__cut_month"])
    binned = joined.withColumn("bin", F.size(F.filter("cuts", lambda c: F.col("value") > c)))
    counts = binned.groupBy("column_name", SNAPSHOT, "bin").agg(F.count(F.lit(1)).alias("cnt"))
    return counts.withColumn("share", F.col("cnt") / F.sum("cnt").over(Window.partitionBy("column_name", SNAPSHOT)))


def feature_drift_psi(spark: SparkSession, source_dir: str, start: str = DEFAULT_START,
                      end: str = DEFAULT_END) -> DataFrame:
    """Population stability index of each numeric financial column, month over month."""
    months = month_list(start, end)
    fin = cleaned_financials(spark, source_dir, months)
    values = _stack(fin, financial_numeric_columns(fin))
    cuts = decile_cuts(values)
    prev = F.add_months(F.col(SNAPSHOT), -1)
    # p: the earlier month against its own cuts; q: the later month against the earlier month's cuts.
    p = bin_shares(values, cuts, F.col(SNAPSHOT)).select(
        "column_name", F.add_months(F.col(SNAPSHOT), 1).alias(SNAPSHOT), "bin", F.col("share").alias("p"))
    q = bin_shares(values.where(F.col(SNAPSHOT) > F.lit(months[0]) if months else F.lit(False)),
                   cuts, prev).select("column_name", SNAPSHOT, "bin", F.col("share").alias("q"))
    pairs = q.select("column_name", SNAPSHOT).distinct().join(
        p.select("column_name", SNAPSHOT).distinct(), ["column_name", SNAPSHOT])
    grid = pairs.withColumn("bin", F.explode(F.sequence(F.lit(0), F.lit(PSI_BINS - 1))))
    full = grid.join(p, ["column_name", SNAPSHOT, "bin"], "left").join(q, ["column_name", SNAPSHOT, "bin"], "left")
    pf = F.greatest(F.coalesce("p", F.lit(0.0)), F.lit(PSI_FLOOR))
    qf = F.greatest(F.coalesce("q", F.lit(0.0)), F.lit(PSI_FLOOR))
    return full.groupBy("column_name", SNAPSHOT).agg(F.sum((qf - pf) * F.log(qf / pf)).alias("psi"))
