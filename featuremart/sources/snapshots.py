"""Month-partitioned layer tables.

Every layer table is one Parquet dataset partitioned by ``snapshot_date``.
Writing replaces exactly the requested months: months with rows are replaced
through Spark's dynamic partition overwrite, and a requested month that now
has no rows is overwritten with an empty result, so stale rows never survive a
rerun.  Months that were not requested are never touched.
"""

from __future__ import annotations

import datetime as _dt
import uuid

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType
from pyspark.sql.utils import AnalysisException

from featuremart.functions.dates import months_filter

PARTITION = "snapshot_date"


def _partition_dir(path: str, month: _dt.date) -> str:
    return f"{path.rstrip('/')}/{PARTITION}={month.isoformat()}"


def month_counts(df: DataFrame, months: list[_dt.date]) -> dict[_dt.date, int]:
    """Row count per requested month (0 for months without rows).

    One aggregate job; the result has at most one row per requested month.
    """
    if not months:
        return {}
    rows = (
        df.where(months_filter(PARTITION, months))
        .groupBy(PARTITION).count()
        .collect()
    )
    found = {r[PARTITION]: r["count"] for r in rows}
    return {m: int(found.get(m, 0)) for m in months}


def observed(observation: Observation) -> dict | None:
    """The metrics of a completed observation, or None when Spark reported none.

    When the optimizer removes the observed part of a plan (for example
    because it can prove it empty), no metrics arrive; callers then count
    with a separate aggregate instead.
    """
    try:
        return observation.get
    except Exception:
        return None


def _metric_name(month: _dt.date) -> str:
    return f"rows_{month.isoformat().replace('-', '_')}"


def write_snapshots(df: DataFrame, path: str, months: list[_dt.date]) -> dict[_dt.date, int]:
    """Replace the requested months of a partitioned table with ``df``.

    ``df`` must hold a ``snapshot_date`` column and only rows of ``months``.
    Rows per month are counted while the data is written (an observation on
    the write itself, no second pass), and returned.  The rows are rebalanced
    on the month before writing, so each month is written as a few files of
    the adaptive target size rather than one small file per task and month.
    """
    spark = df.sparkSession
    if not months:
        return {}
    observation = Observation(f"snapshots_{uuid.uuid4().hex}")
    # Rebalancing on the month lets adaptive execution cut each month into
    # evenly sized files (splitting a heavy month, merging light ones) instead
    # of every task writing a small file for every month it holds.
    tracked = df.observe(
        observation,
        F.count(F.lit(1)).alias("rows"),
        *[F.count_if(F.col(PARTITION) == F.lit(m)).alias(_metric_name(m)) for m in months],
    ).hint("rebalance", PARTITION)
    (
        tracked.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(PARTITION)
        .parquet(path)
    )
    metrics = observed(observation)
    if metrics is None:
        counts = month_counts(df, months)
    else:
        counts = {m: int(metrics.get(_metric_name(m)) or 0) for m in months}
    data_schema = StructType([f for f in df.schema.fields if f.name != PARTITION])
    for month, n in counts.items():
        if n == 0:
            # Overwriting the month's folder with an empty result drops its old rows.
            spark.createDataFrame([], data_schema).write.mode("overwrite").parquet(
                _partition_dir(path, month)
            )
    return counts


def read_snapshots(spark: SparkSession, path: str, months: list[_dt.date] | None = None,
                   like: DataFrame | None = None) -> DataFrame:
    """Read a partitioned layer table, pruned to ``months`` when given.

    The filter is on the partition column, so only the folders of those months
    are listed and scanned.  Columns come back in the order of ``like`` when it
    is given (a partitioned read puts the partition column last).  A table not
    written yet reads as empty when ``like`` gives its schema.
    """
    try:
        df = spark.read.option("basePath", path).parquet(path)
    except AnalysisException:
        if like is None:
            raise
        df = spark.createDataFrame([], like.schema)
    if months is not None:
        df = df.where(months_filter(PARTITION, months))
    if like is not None:
        df = df.select(*[F.col(c).cast(like.schema[c].dataType) for c in like.columns])
    return df
