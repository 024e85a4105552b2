"""Intermediate tables in the session's shared folder."""

from __future__ import annotations

from pyspark.sql import DataFrame

from featuremart.sources.storage import new_store


def saved(frame: DataFrame, name: str) -> DataFrame:
    """Write a frame to a new table in the shared checkpoint folder and read it back.

    Later steps then start from files that survive lost executors, and Spark
    plans their joins with the table's true size.
    """
    spark = frame.sparkSession
    path = new_store(spark, name)
    frame.write.parquet(path)
    return spark.read.schema(frame.schema).parquet(path)
