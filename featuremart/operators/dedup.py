"""De-duplication that survives skewed keys.

Keeping one row per key is written as a grouped ``min`` over a struct of the
remaining columns.  Spark plans this as a partial aggregate before the shuffle,
so a key that holds a third of all rows is collapsed inside each map task and
only one row per key and task crosses the network.  The survivor is the
smallest row in column order, so reruns pick the same row.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_ROW = "__row"


def dedup_by_key(df: DataFrame, keys: Iterable[str]) -> DataFrame:
    """One row per distinct ``keys`` (NULL is a key value), columns in input order."""
    keys = list(keys)
    others = [c for c in df.columns if c not in keys]
    if not others:
        return df.select(*keys).distinct()
    picked = df.groupBy(*keys).agg(F.min(F.struct(*others)).alias(_ROW))
    return picked.select(*[F.col(c) if c in keys else F.col(f"{_ROW}.{c}").alias(c) for c in df.columns])


def distinct_rows(df: DataFrame) -> DataFrame:
    """Distinct rows over all columns, NULL equal to NULL."""
    return df.distinct()
