"""Streaming days-past-due alerts and arrival-aware monthly counts.

``dpd_alert_stream`` keeps, per loan, the earliest instalment that reached 30
or more days past due.  It is a streaming aggregation (minimum by instalment
number) in update mode; every micro-batch appends the alerts it changed to an
alert log, tagged with the batch id, and readers take each loan's latest
entry.  A late-arriving earlier instalment lowers the minimum and so replaces
the alert.

``clickstream_watermark_counts`` accepts or drops each row by how far its
snapshot month lags the newest month among rows that arrived strictly
earlier.  Spark's own watermark only moves between micro-batches, so the rule
is evaluated exactly instead: the state is the first arrival time of every
snapshot month (one row per calendar month), kept in a table versioned by
batch id.  A month ``e`` is late for any row arriving after the first arrival
of some month more than ``delay_days`` after ``e``.

Both jobs write every micro-batch with dynamic partition overwrite on its
batch id, so a batch replayed after a failure replaces its own output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from featuremart.functions.dates import is_month_start
from featuremart.operators.schema import CUSTOMER_ID, SNAPSHOT
from featuremart.plans.bronze import parse_snapshot
from featuremart.plans.silver import silver_loan_frame
from featuremart.sources import raw
from featuremart.sources.storage import stored_table
from featuremart.streaming.ingest import read_landing, write_batch

ALERT_DPD = 30
ALERT_LOG_SCHEMA = ("loan_id string, installment_num int, snapshot_date date, dpd int, Customer_ID string, "
                    "batch_id bigint")
ARRIVAL_SCHEMA = "snapshot_date date, first_arrival timestamp, batch_id bigint"
COUNTS_SCHEMA = "snapshot_date date, accepted bigint, dropped bigint, batch_id bigint"


def alert_candidates(stream: DataFrame) -> DataFrame:
    """Per loan, the lowest instalment at or above the alert threshold seen so far."""
    parsed = parse_snapshot(stream, raw.LOANS).where(is_month_start(SNAPSHOT))
    loans = silver_loan_frame(parsed).where(F.col("dpd") >= ALERT_DPD)
    return loans.groupBy("loan_id").agg(
        F.min(F.struct("installment_num", SNAPSHOT, "dpd", CUSTOMER_ID)).alias("first_alert"))


def dpd_alert_stream(spark: SparkSession, landing_dir: str, output_dir: str, checkpoint_dir: str,
                     schema: StructType, files_per_batch: int = 1) -> DataFrame:
    """Raise one alert per loan the first time it is 30+ days past due; return the alerts."""
    log_path = f"{output_dir.rstrip('/')}/alert_log"

    def write_alerts(batch: DataFrame, batch_id: int) -> None:
        write_batch(batch.select("loan_id", "first_alert.*"), log_path, batch_id)

    query = (
        alert_candidates(read_landing(spark, landing_dir, schema, files_per_batch))
        .writeStream.outputMode("update")
        .option("checkpointLocation", checkpoint_dir)
        .foreachBatch(write_alerts)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return current_alerts(spark, log_path)


def current_alerts(spark: SparkSession, log_path: str) -> DataFrame:
    """Each loan's latest alert from the alert log."""
    log = stored_table(spark, log_path, ALERT_LOG_SCHEMA)
    latest = log.groupBy("loan_id").agg(
        F.max_by(F.struct(CUSTOMER_ID, SNAPSHOT, "dpd"), "batch_id").alias("a"))
    return latest.select("loan_id", F.col(f"a.{CUSTOMER_ID}").alias(CUSTOMER_ID),
                         F.col(f"a.{SNAPSHOT}").alias("alert_month"), F.col("a.dpd").alias("dpd"))


def late_thresholds(first_arrivals: DataFrame, delay_days: int) -> DataFrame:
    """Per snapshot month, the earliest arrival that makes the month late.

    ``first_arrivals`` holds one row per month; a window over it (a table
    bounded by the calendar) finds, for every month, the first arrival among
    months more than ``delay_days`` later.
    """
    w = Window.orderBy("__day").rangeBetween(delay_days + 1, Window.unboundedFollowing)
    return first_arrivals.withColumn("__day", F.unix_date(SNAPSHOT)).select(
        SNAPSHOT, F.min("first_arrival").over(w).alias("late_after"))


def clickstream_watermark_counts(spark: SparkSession, landing_dir: str, output_dir: str, checkpoint_dir: str,
                                 schema: StructType, delay_days: int = 31, files_per_batch: int = 1) -> DataFrame:
    """Count accepted and dropped clickstream rows per snapshot month as files arrive."""
    state_path = f"{output_dir.rstrip('/')}/first_arrivals"
    counts_path = f"{output_dir.rstrip('/')}/batch_counts"

    def previous_state(batch_id: int) -> DataFrame | None:
        # First arrivals only move earlier, so the minimum over all earlier
        # versions is the latest state, even when a batch wrote no version.
        if batch_id == 0:
            return None
        return stored_table(spark, state_path, ARRIVAL_SCHEMA).where(F.col("batch_id") < batch_id).drop("batch_id")

    def process(batch: DataFrame, batch_id: int) -> None:
        rows = batch.select(SNAPSHOT, "ingested_at")
        arrivals = rows.groupBy(SNAPSHOT).agg(F.min("ingested_at").alias("first_arrival"))
        prev = previous_state(batch_id)
        if prev is not None:
            arrivals = prev.unionByName(arrivals).groupBy(SNAPSHOT).agg(
                F.min("first_arrival").alias("first_arrival"))
        write_batch(arrivals, state_path, batch_id)
        state = stored_table(spark, state_path, ARRIVAL_SCHEMA).where(F.col("batch_id") == batch_id).drop("batch_id")
        # One threshold per calendar month: a small table joined to the batch.
        thresholds = F.broadcast(late_thresholds(state, delay_days))
        marked = rows.join(thresholds, SNAPSHOT, "left").withColumn(
            "__dropped", F.coalesce(F.col("late_after") < F.col("ingested_at"), F.lit(False)))
        counts = marked.groupBy(SNAPSHOT).agg(
            F.count_if(~F.col("__dropped")).alias("accepted"),
            F.count_if(F.col("__dropped")).alias("dropped"),
        )
        write_batch(counts, counts_path, batch_id)

    stream = parse_snapshot(read_landing(spark, landing_dir, schema, files_per_batch), raw.CLICKSTREAM)
    query = (
        stream.where(is_month_start(SNAPSHOT)).select(SNAPSHOT, "ingested_at")
        .writeStream.option("checkpointLocation", checkpoint_dir)
        .foreachBatch(process)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return stored_table(spark, counts_path, COUNTS_SCHEMA).groupBy(SNAPSHOT).agg(
        F.sum("accepted").cast("long").alias("accepted"),
        F.sum("dropped").cast("long").alias("dropped"),
    )
