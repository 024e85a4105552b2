"""Profiling aggregates: shape, NULLs, duplicate keys, numeric summaries, class balance.

Every profile of a table is one aggregate over one scan.  Per-column measures
are computed side by side in a single ``agg`` and only then turned into one
row per column, so the table is read once however wide it is.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType, FloatType, DoubleType, IntegralType

from featuremart.operators.schema import KEYS


def pct(part: F.Column, whole: F.Column) -> F.Column:
    """``100 * part / whole`` rounded half up to two decimals; NULL when whole is 0."""
    return F.round(F.try_divide(part.cast("double") * 100.0, whole.cast("double")), 2)


def _rows_of(struct_exprs: list[F.Column], agg_row: DataFrame, alias: str = "m") -> DataFrame:
    """Turn one aggregate row into one row per struct (an explode of a short array)."""
    return agg_row.select(F.explode(F.array(*struct_exprs)).alias(alias)).select(f"{alias}.*")


def null_counts(df: DataFrame, table_name: str) -> DataFrame:
    """One row per column with at least one NULL: position, null_count, null_pct.

    Only NULL counts as missing; NaN and empty text do not.
    """
    cols = df.columns
    agg = df.agg(
        F.count(F.lit(1)).alias("__rows"),
        *[F.count_if(F.col(c).isNull()).alias(f"__n{i}") for i, c in enumerate(cols)],
    )
    per_column = _rows_of(
        [
            F.struct(
                F.lit(table_name).alias("table_name"),
                F.lit(c).alias("column_name"),
                F.lit(i + 1).alias("position"),
                F.col(f"__n{i}").cast("long").alias("null_count"),
                pct(F.col(f"__n{i}"), F.col("__rows")).alias("null_pct"),
            )
            for i, c in enumerate(cols)
        ],
        agg,
    )
    return per_column.where(F.col("null_count") > 0)


def duplicate_keys(df: DataFrame, table_name: str, keys: Iterable[str] = KEYS) -> DataFrame:
    """Rows, distinct key pairs (NULL is a value) and rows beyond the first per key."""
    keys = list(keys)
    return df.agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct(F.struct(*keys)).alias("distinct_keys"),
    ).select(
        F.lit(table_name).alias("table_name"),
        "rows",
        "distinct_keys",
        (F.col("rows") - F.col("distinct_keys")).alias("duplicate_keys"),
    )


def exact_duplicates(df: DataFrame, table_name: str) -> DataFrame:
    """Rows, distinct rows over all columns (NULL equal to NULL) and their difference.

    Copies are first counted per distinct row, which Spark pre-aggregates in
    every map task, so a row repeated millions of times costs one row per task.
    """
    per_row = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("__copies"))
    return per_row.agg(
        F.coalesce(F.sum("__copies"), F.lit(0)).cast("long").alias("rows"),
        F.count(F.lit(1)).alias("distinct_rows"),
    ).select(
        F.lit(table_name).alias("table_name"),
        "rows",
        "distinct_rows",
        (F.col("rows") - F.col("distinct_rows")).alias("duplicate_rows"),
    )


def is_summary_numeric(dtype) -> bool:
    """Integer, float and decimal types count as numeric for summaries."""
    return isinstance(dtype, (IntegralType, FloatType, DoubleType, DecimalType))


def numeric_summary(df: DataFrame, limit: int | None = 5) -> DataFrame:
    """Count, mean, min and max of the first ``limit`` numeric columns, as doubles."""
    cols = [f.name for f in df.schema.fields if is_summary_numeric(f.dataType)]
    if limit is not None:
        cols = cols[:limit]
    if not cols:
        return df.sparkSession.createDataFrame(
            [], "column_name string, n bigint, mean double, min_value double, max_value double")
    aggs = []
    for i, c in enumerate(cols):
        v = F.col(c).cast("double")
        aggs += [F.count(v).alias(f"__n{i}"), F.avg(v).alias(f"__a{i}"),
                 F.min(v).alias(f"__lo{i}"), F.max(v).alias(f"__hi{i}")]
    return _rows_of(
        [
            F.struct(
                F.lit(c).alias("column_name"),
                F.col(f"__n{i}").alias("n"),
                F.col(f"__a{i}").alias("mean"),
                F.col(f"__lo{i}").alias("min_value"),
                F.col(f"__hi{i}").alias("max_value"),
            )
            for i, c in enumerate(cols)
        ],
        df.agg(*aggs),
    )


def label_shares(df: DataFrame, by: Iterable[str] = ()) -> DataFrame:
    """Rows per label value (NULL is a value) and percentage within ``by`` groups.

    The share is taken over the grouped counts, which hold one row per label
    value and group, never over the input rows.
    """
    by = list(by)
    counts = df.groupBy(*by, "label").agg(F.count(F.lit(1)).alias("rows"))
    total = F.sum("rows").over(Window.partitionBy(*by)) if by else F.sum("rows").over(Window.partitionBy())
    return counts.select(*by, "label", "rows", pct(F.col("rows"), total).alias("pct"))
