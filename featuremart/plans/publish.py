"""Publish months only when all their layer tables pass their checks.

Every run builds the requested months into a folder of its own, where readers
do not look.  Months without a finding are then published by one small file that
names their build; readers take each month from the build named last.  So the
nine tables of a month change together, a run that stops publishes nothing or
everything it meant to, and a month that is held back keeps its old rows.
"""

from __future__ import annotations

import uuid
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from featuremart.functions.dates import month_list, months_filter
from featuremart.operators.schema import SNAPSHOT
from featuremart.plans.backfill import run_backfill
from featuremart.plans.bronze import DEFAULT_END, DEFAULT_START
from featuremart.sources import manifest
from featuremart.sources.storage import new_store, stored_table, table_path

PUBLISHED_SCHEMA = "snapshot_date date, build string, published_at timestamp"
DEFAULT_MAX_DROP = 0.25


def judged(built: DataFrame, max_drop: float) -> DataFrame:
    """Findings and status of built table-months ``(table_name, snapshot_date, status, rows_written)``.

    A table is compared with its own month before, whether that was published
    or not.  One finding holds the whole month back.
    """
    rows, skipped = F.col("rows_written"), F.col("status") == manifest.SKIPPED
    # One row per table and requested month, a size fixed by the parameters.
    before = F.lag("rows_written").over(Window.partitionBy("table_name").orderBy(SNAPSHOT))
    finding = F.when(skipped, None).when(rows == 0, "empty").when(rows < (1 - max_drop) * before, "row_drop")
    found = built.withColumn("finding", finding)
    held = F.count("finding").over(Window.partitionBy(SNAPSHOT)) > 0
    return found.select("table_name", SNAPSHOT, F.when(~skipped, rows).alias("rows_built"), "finding",
                        F.when(skipped, manifest.SKIPPED).when(held, "held").otherwise("published").alias("status"))


def published_builds(spark: SparkSession, store: str) -> DataFrame:
    """The build that each published month is read from."""
    log = stored_table(spark, table_path(store, "published", "months"), PUBLISHED_SCHEMA)
    return log.groupBy(SNAPSHOT).agg(F.max_by("build", "published_at").alias("build"))


def read_published(spark: SparkSession, store: str, layer: str, name: str) -> DataFrame | None:
    """A layer table as readers see it; None before anything of it was published."""
    months = {}
    for r in published_builds(spark, store).collect():  # one row per month
        months.setdefault(r.build, []).append(r[SNAPSHOT])
    parts = []
    for build, own in sorted(months.items()):
        path = table_path(f"{store}/builds/{build}", layer, name)
        held = stored_table(spark, path, f"{SNAPSHOT} date").where(months_filter(SNAPSHOT, own))
        if not held.isEmpty():
            parts.append(spark.read.option("basePath", path).parquet(path).where(months_filter(SNAPSHOT, own)))
    return reduce(DataFrame.unionByName, parts) if parts else None


def publish_checked_months(spark: SparkSession, source_dir: str, start: str = DEFAULT_START, end: str = DEFAULT_END,
                           max_drop: float = DEFAULT_MAX_DROP, store: str | None = None) -> DataFrame:
    """Build the requested months aside, check them and publish those that pass."""
    store, build = store or new_store(spark, "published"), uuid.uuid4().hex
    months = month_list(start, end)
    built = run_backfill(spark, source_dir, months, f"{store}/builds/{build}", resume=False)
    result = judged(built, max_drop)
    passed = result.where("status = 'published'").select(SNAPSHOT).distinct()
    # A single file: all months of the run appear to readers at once.
    passed.select(SNAPSHOT, F.lit(build).alias("build"), F.current_timestamp().alias("published_at")).coalesce(1).write.mode(
        "append").parquet(table_path(store, "published", "months"))
    return result
