"""Where jobs keep the tables they write.

Layer tables, manifests, quarantine tables and streaming checkpoints live
under one *store* folder.  When a caller does not name one, a fresh folder is
taken inside the cluster's shared checkpoint folder (``spark.checkpoint.dir``),
so every executor can reach it.  Only a local-mode session without that
setting gets a private temporary folder, which is then also registered as its
checkpoint folder.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType
from pyspark.sql.utils import AnalysisException

CHECKPOINT_CONF = "spark.checkpoint.dir"


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of the session.

    Read from ``spark.checkpoint.dir`` or the context's checkpoint folder.  A
    local-mode session without either gets a new temporary folder; a cluster
    session without one is an error, because a machine-local folder is not
    visible to the executors.
    """
    root = spark.conf.get(CHECKPOINT_CONF, None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if root:
        return root.rstrip("/")
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError(
            f"set {CHECKPOINT_CONF} to a folder shared by the cluster before running jobs"
        )
    root = tempfile.mkdtemp(prefix="featuremart-")
    spark.sparkContext.setCheckpointDir(root)
    return root


def new_store(spark: SparkSession, label: str = "store") -> str:
    """A new, empty store folder under the checkpoint root."""
    return f"{checkpoint_root(spark)}/featuremart-{label}-{uuid.uuid4().hex[:12]}"


def table_path(store: str, layer: str, name: str) -> str:
    """Path of one layer table inside a store."""
    return os.path.join(store, layer, name) if "://" not in store else f"{store}/{layer}/{name}"


def stored_table(spark: SparkSession, path: str, schema: StructType | str) -> DataFrame:
    """A table as it was written, empty if no row or no file was written yet.

    The schema is given, because files without rows, or none at all, tell none.
    """
    try:
        return spark.read.schema(schema).option("basePath", path).parquet(path)
    except AnalysisException:
        return spark.createDataFrame([], schema)
