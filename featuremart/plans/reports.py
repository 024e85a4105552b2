"""Layer profiles: the data-quality report of one month and the silver loan summary.

The layer report profiles one snapshot month of the bronze loans, the silver
loans and the gold store as long-format metric rows
``(table_name, column_name, metric, value)``.  Every table costs one
aggregate for its shape, NULLs and duplicate keys; gold adds its class
balance.  A table that does not exist for the month (gold in a month without
labels) yields a single ``missing`` row instead of failing the report.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from featuremart.functions.dates import month_list, month_spine, months_filter
from featuremart.operators.profile import (
    duplicate_keys, label_shares, null_counts, numeric_summary as summarize, pct,
)
from featuremart.operators.schema import CLICKSTREAM_FEATURE_PREFIX, KEYS, SNAPSHOT
from featuremart.plans.bronze import DEFAULT_END, DEFAULT_START, bronze_frame
from featuremart.plans.gold import built_months, gold_frame, label_rows, silver_in_plan
from featuremart.plans.silver import silver_loan_frame
from featuremart.sources import raw

METRIC_SCHEMA = "table_name string, column_name string, metric string, value double"


def _metric(df: DataFrame, table: str, column: F.Column, metric: str, value: F.Column,
            *keep: str) -> DataFrame:
    return df.select(*keep, F.lit(table).alias("table_name"), column.cast("string").alias("column_name"),
                     F.lit(metric).alias("metric"), value.cast("double").alias("value"))


def table_metrics(spark: SparkSession, df: DataFrame, table: str) -> DataFrame:
    """Shape, per-column NULLs and duplicate keys of one table as metric rows."""
    keys = duplicate_keys(df, table)
    shape = keys.select(
        F.explode(F.array(
            F.struct(F.lit("rows").alias("metric"), F.col("rows").cast("double").alias("value")),
            F.struct(F.lit("columns").alias("metric"), F.lit(float(len(df.columns))).alias("value")),
            F.struct(F.lit("duplicate_keys").alias("metric"), F.col("duplicate_keys").cast("double").alias("value")),
        )).alias("m")
    ).select(F.lit(table).alias("table_name"), F.lit(None).cast("string").alias("column_name"), "m.metric", "m.value")
    nulls = null_counts(df, table)
    return reduce(DataFrame.unionByName, [
        shape,
        _metric(nulls, table, F.col("column_name"), "null_count", F.col("null_count")),
        _metric(nulls, table, F.col("column_name"), "null_pct", F.col("null_pct")),
    ])


def gold_columns(gold: DataFrame, table: str) -> list[tuple]:
    """Feature count and derived-column checks of the gold store, from its schema alone."""
    fe_count = float(len([c for c in gold.columns if c.startswith(CLICKSTREAM_FEATURE_PREFIX)]))
    return [(table, None, "fe_columns", fe_count),
            *[(table, c, "has_column", float(c in gold.columns)) for c in ("click_sum", "income_per_click")]]


def gold_metrics(spark: SparkSession, gold: DataFrame, table: str) -> DataFrame:
    """Class balance, feature count and derived-column checks of the gold store."""
    shares = label_shares(gold)
    label_text = F.coalesce(F.col("label").cast("string"), F.lit("NULL"))
    return reduce(DataFrame.unionByName, [
        _metric(shares, table, label_text, "label_count", F.col("rows")),
        _metric(shares, table, label_text, "label_pct", F.col("pct")),
        spark.createDataFrame(gold_columns(gold, table), METRIC_SCHEMA),
    ])


def layer_report(spark: SparkSession, source_dir: str, month: str = DEFAULT_START) -> DataFrame:
    """Profile one snapshot month of bronze loans, silver loans and the gold store."""
    months = month_list(month, month)
    bronze = bronze_frame(raw.read_raw(spark, source_dir, raw.LOANS), raw.LOANS, months)
    parts = [
        table_metrics(spark, bronze, "bronze_loan_daily"),
        table_metrics(spark, silver_loan_frame(bronze), "silver_loan_daily"),
    ]
    labels = raw.read_raw(spark, source_dir, raw.LABELS)
    built = built_months(spark, labels, months)
    if built:
        silver = silver_in_plan(spark, source_dir, built)
        gold = gold_frame(label_rows(labels, built), silver[raw.CLICKSTREAM], silver[raw.ATTRIBUTES],
                          silver[raw.FINANCIALS])
        parts += [table_metrics(spark, gold, "gold_feature_store"), gold_metrics(spark, gold, "gold_feature_store")]
    else:
        parts.append(spark.createDataFrame([("gold_feature_store", None, "missing", 1.0)], METRIC_SCHEMA))
    return reduce(DataFrame.unionByName, parts)


def monthly_metrics(df: DataFrame, table: str, months: DataFrame) -> DataFrame:
    """Shape, NULLs and duplicate keys of a table for each of ``months``, in one aggregate."""
    others = [c for c in df.columns if c != SNAPSHOT]
    counted = df.groupBy(SNAPSHOT).agg(
        F.count(F.lit(1)).alias("__rows"), F.count_distinct(F.struct(*KEYS)).alias("__keys"),
        *[F.count_if(F.col(c).isNull()).alias(f"__n{i}") for i, c in enumerate(others)],
    )

    def metric(column: str | None, name: str, value: F.Column) -> F.Column:
        return F.struct(F.lit(column).cast("string").alias("column_name"), F.lit(name).alias("metric"),
                        value.cast("double").alias("value"))

    rows = F.coalesce("__rows", F.lit(0))
    metrics = [metric(None, "rows", rows), metric(None, "columns", F.lit(len(df.columns))),
               metric(None, "duplicate_keys", rows - F.coalesce("__keys", F.lit(0)))]
    for i, c in enumerate(others):
        nulls = F.when(F.col(f"__n{i}") > 0, F.col(f"__n{i}"))
        metrics += [metric(c, "null_count", nulls), metric(c, "null_pct", pct(nulls, rows))]
    return months.join(counted, SNAPSHOT, "left").select(SNAPSHOT, F.explode(F.array(*metrics)).alias("m")) \
        .where(F.col("m.value").isNotNull()).select(SNAPSHOT, F.lit(table).alias("table_name"), "m.*")


def layer_report_range(spark: SparkSession, source_dir: str, start: str = DEFAULT_START,
                       end: str = DEFAULT_END) -> DataFrame:
    """The layer report of every requested month, from one pass per table instead of one per month."""
    months = month_list(start, end)
    bronze = bronze_frame(raw.read_raw(spark, source_dir, raw.LOANS), raw.LOANS, months)
    spine = month_spine(spark, start, end)
    parts = [monthly_metrics(bronze, "bronze_loan_daily", spine),
             monthly_metrics(silver_loan_frame(bronze), "silver_loan_daily", spine)]

    table = "gold_feature_store"
    labels = raw.read_raw(spark, source_dir, raw.LABELS)
    built = built_months(spark, labels, months)
    fixed = [(m, table, None, "missing", 1.0) for m in months if m not in built]
    if built:
        silver = silver_in_plan(spark, source_dir, built)
        gold = gold_frame(label_rows(labels, built), silver[raw.CLICKSTREAM], silver[raw.ATTRIBUTES],
                          silver[raw.FINANCIALS])
        fixed += [(m, *row) for m in built for row in gold_columns(gold, table)]
        shares = label_shares(gold, [SNAPSHOT])
        label = F.coalesce(F.col("label").cast("string"), F.lit("NULL"))
        parts += [monthly_metrics(gold, table, spine.where(months_filter(SNAPSHOT, built))),
                  _metric(shares, table, label, "label_count", F.col("rows"), SNAPSHOT),
                  _metric(shares, table, label, "label_pct", F.col("pct"), SNAPSHOT)]
    parts.append(spark.createDataFrame(fixed, f"{SNAPSHOT} date, {METRIC_SCHEMA}"))
    return reduce(DataFrame.unionByName, parts)


def numeric_summary(spark: SparkSession, source_dir: str, start: str = DEFAULT_START,
                    end: str = DEFAULT_END, limit: int = 5) -> DataFrame:
    """Count, mean, min and max of the first numeric columns of the silver loan table."""
    months = month_list(start, end)
    silver = silver_loan_frame(bronze_frame(raw.read_raw(spark, source_dir, raw.LOANS), raw.LOANS, months))
    return summarize(silver, limit)
