"""Continuous ingest of clickstream and loan rows into silver tables.

Extract files land in a folder as they are produced; a Structured Streaming
query picks them up in arrival order, applies the same column rules as the
batch silver jobs and keeps one row per key.  A late row must still be accepted
however late it arrives, so every micro-batch is compared with the keys already
in the silver table; no state has to hold all keys in memory.  Each micro-batch
is written under its id and the checkpoint keeps the progress, so a restarted
query neither loses nor repeats rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from featuremart.functions.dates import is_month_start
from featuremart.operators.schema import KEYS, SNAPSHOT
from featuremart.plans.bronze import parse_snapshot
from featuremart.plans.portfolio import INSTALMENT_KEY
from featuremart.plans.silver import clean_features, silver_loan_frame
from featuremart.sources import raw
from featuremart.sources.storage import stored_table


def read_landing(spark: SparkSession, landing_dir: str, schema: StructType, files_per_batch: int = 1) -> DataFrame:
    """An unbounded stream over the Parquet files landing in ``landing_dir``, oldest first."""
    return (
        spark.readStream.schema(schema)
        .option("maxFilesPerTrigger", files_per_batch)
        .parquet(landing_dir)
    )


def write_batch(df: DataFrame, path: str, batch_id: int) -> None:
    """Write a micro-batch's rows under its id, in place of those of an earlier attempt."""
    (
        df.withColumn("batch_id", F.lit(batch_id).cast("long"))
        .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
        .partitionBy("batch_id").parquet(path)
    )


def add_new_keys(stream: DataFrame, keys: list[str], output_dir: str, checkpoint_dir: str) -> DataFrame:
    """Append the first row of every key for all files that have landed; return the table written so far."""
    spark = stream.sparkSession
    stored = lambda: stored_table(spark, output_dir, StructType([*stream.schema.fields, StructField("batch_id", LongType())]))

    def add(batch: DataFrame, batch_id: int) -> None:
        new = batch.dropDuplicates(keys).alias("new")
        known = stored().where(F.col("batch_id") < batch_id).select(*keys).alias("known")
        same = [F.col(f"new.{k}").eqNullSafe(F.col(f"known.{k}")) for k in keys]
        write_batch(new.join(known, same, "left_anti"), output_dir, batch_id)

    query = (
        stream.writeStream.option("checkpointLocation", checkpoint_dir)
        .foreachBatch(add).trigger(availableNow=True).start()
    )
    query.awaitTermination()
    return stored().select(*stream.columns)


def clickstream_silver_stream(stream: DataFrame) -> DataFrame:
    """Silver clickstream rows of a raw clickstream stream, with cleaned keys."""
    parsed = parse_snapshot(stream, raw.CLICKSTREAM).where(is_month_start(SNAPSHOT))
    return clean_features(parsed, raw.CLICKSTREAM)


def loan_silver_stream(stream: DataFrame) -> DataFrame:
    """Silver loan rows of a raw loan stream."""
    parsed = parse_snapshot(stream, raw.LOANS).where(is_month_start(SNAPSHOT))
    return silver_loan_frame(parsed)


def clickstream_stream_ingest(spark: SparkSession, landing_dir: str, output_dir: str, checkpoint_dir: str,
                              schema: StructType, files_per_batch: int = 1) -> DataFrame:
    """Ingest every clickstream file that has landed; return the silver table written so far."""
    stream = clickstream_silver_stream(read_landing(spark, landing_dir, schema, files_per_batch))
    return add_new_keys(stream, KEYS, output_dir, checkpoint_dir)


def loan_stream_ingest(spark: SparkSession, landing_dir: str, output_dir: str, checkpoint_dir: str,
                       schema: StructType, files_per_batch: int = 1) -> DataFrame:
    """Ingest every loan file that has landed; return the silver loan table written so far."""
    stream = loan_silver_stream(read_landing(spark, landing_dir, schema, files_per_batch))
    return add_new_keys(stream, INSTALMENT_KEY, output_dir, checkpoint_dir)
