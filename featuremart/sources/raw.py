"""Raw extract tables.

The raw extracts are read as they are stored, one Parquet table per source.
Keeping the reading here means every job sees the same typed columns and a
caller can point the jobs at any folder of extracts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

LOANS = "loan_daily"
CLICKSTREAM = "feature_clickstream"
ATTRIBUTES = "feature_attributes"
FINANCIALS = "feature_financials"
LABELS = "label_store"

FEATURE_SOURCES = (CLICKSTREAM, ATTRIBUTES, FINANCIALS)
SNAPSHOT_SOURCES = (LOANS, CLICKSTREAM, ATTRIBUTES, FINANCIALS)
ALL_SOURCES = (LOANS, CLICKSTREAM, ATTRIBUTES, FINANCIALS, LABELS)


def raw_path(source_dir: str, name: str) -> str:
    return f"{source_dir.rstrip('/')}/{name}.parquet"


def read_raw(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """Read one raw extract from ``source_dir``."""
    return spark.read.parquet(raw_path(source_dir, name))
