"""Alerts for loans whose next instalment row does not arrive in time.

Each micro-batch appends its loan rows to a log, then looks at what fell due
since the batch before: the stream's clock is the latest arrival time read so
far, and an instalment is silent once its due time has passed without a row,
whether or not the loan ever sends another one.  Every step is a grouping or a
join over small rows, so it is spread over all tasks and needs no memory per
loan.  Both logs are written per micro-batch and the checkpoint keeps the
progress, so a restart neither loses nor repeats an alert.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from featuremart.functions.dates import BRONZE_DATE_SQL, bronze_date
from featuremart.operators.schema import CUSTOMER_ID
from featuremart.sources.storage import stored_table
from featuremart.streaming.ingest import read_landing, write_batch

DEFAULT_GRACE_DAYS = 7
ROW_SCHEMA = ("loan_id string, installment_num int, start date, tenure int, Customer_ID string, arrived timestamp, "
              "batch_id bigint")
ALERT_SCHEMA = "loan_id string, installment_num int, batch_id bigint"
_DAY = 86_400_000_000


def month_after(start: dt.date, months: int) -> dt.date:
    """The same day ``months`` later, or the last day of a shorter month."""
    year, month = divmod(start.year * 12 + start.month - 1 + months, 12)
    following = dt.date(year + month // 11, (month + 1) % 12 + 1, 1)
    return dt.date(year, month + 1, min(start.day, (following - dt.timedelta(days=1)).day))


def silent_instalments(rows: DataFrame, grace_days: int, batch_id: int | None = None) -> DataFrame:
    """Expected instalments without a row by their due time, of all loan rows in the log.

    With ``batch_id`` only those that this batch can decide: what fell due
    since the batch before, and everything of loans whose lowest instalment
    has only now arrived.
    """
    earlier = F.max(F.when(F.col("batch_id") < F.lit(batch_id), F.col("arrived")))
    book = rows.agg(F.max("arrived").alias("clock"), earlier.alias("earlier"),
                    F.max(F.add_months("start", F.col("installment_num"))).alias("reached"))
    lowest = F.min(F.struct("installment_num", "batch_id", "start", "tenure", CUSTOMER_ID))
    loans = rows.groupBy("loan_id").agg(lowest.alias("first")).where("first.tenure >= 0").select(
        "loan_id", f"first.{CUSTOMER_ID}", "first.start", F.col("first.batch_id").alias("since"),
        F.explode(F.sequence(F.lit(0), F.col("first.tenure"))).alias("installment_num"))
    due = F.add_months("start", F.col("installment_num"))
    due_by = F.timestamp_micros((F.unix_date("due").cast("long") + grace_days) * _DAY)
    expected = loans.withColumn("due", due).withColumn("due_by", due_by).join(F.broadcast(book), F.col("due_by") < F.col("clock"))
    if batch_id is not None:
        expected = expected.where((F.col("since") == batch_id) | F.col("earlier").isNull() | (F.col("due_by") >= F.col("earlier")))
    came = rows.groupBy("loan_id", "installment_num").agg(F.min("arrived").alias("arrived_at"))
    return expected.join(came, ["loan_id", "installment_num"], "left").where("arrived_at is null or arrived_at > due_by")


def loan_silence_alerts(spark: SparkSession, landing_dir: str, output_dir: str, checkpoint_dir: str, schema: StructType,
                        grace_days: int = DEFAULT_GRACE_DAYS, files_per_batch: int = 1) -> DataFrame:
    """Read every loan file that has landed; return all alerts raised so far.

    Files must land in the order of ``ingested_at``.  An instalment dated later
    than any row of the book is not missed yet.
    """
    rows_path, log_path = (f"{output_dir.rstrip('/')}/{name}" for name in ("loan_rows", "silence_log"))

    def raise_alerts(batch: DataFrame, batch_id: int) -> None:
        write_batch(batch, rows_path, batch_id)
        rows = stored_table(spark, rows_path, ROW_SCHEMA).where(F.col("batch_id") <= batch_id)
        raised = stored_table(spark, log_path, ALERT_SCHEMA).where(F.col("batch_id") < batch_id)
        keys = ["loan_id", "installment_num"]
        write_batch(silent_instalments(rows, grace_days, batch_id).select(*keys).join(raised, keys, "left_anti"), log_path, batch_id)

    stream = read_landing(spark, landing_dir, schema, files_per_batch).select(
        "loan_id", "installment_num", bronze_date("loan_start_date").alias("start"), "tenure", CUSTOMER_ID,
        F.col("ingested_at").alias("arrived"))
    query = (
        stream.writeStream.option("checkpointLocation", checkpoint_dir)
        .foreachBatch(raise_alerts).trigger(availableNow=True).start()
    )
    query.awaitTermination()
    return current_silence(spark, rows_path, log_path, grace_days)


def current_silence(spark: SparkSession, rows_path: str, log_path: str, grace_days: int) -> DataFrame:
    """Every alert of the log once, with the arrival that ended the silence.

    Alerts follow the lowest instalment known by now, which tells the loan's
    start, tenure and customer.
    """
    raised = stored_table(spark, log_path, ALERT_SCHEMA)
    silent = silent_instalments(stored_table(spark, rows_path, ROW_SCHEMA), grace_days).where("due <= reached")
    return silent.join(raised, ["loan_id", "installment_num"], "left_semi").select(
        "loan_id", "installment_num", CUSTOMER_ID, "due_by", "arrived_at")


# Reference SQL (DuckDB, raw tables as views) for seven days of grace.
LOAN_SILENCE_ALERTS_SQL = """
WITH rows AS (SELECT *, {started} AS started FROM loan_daily),
book AS (
  SELECT max(ingested_at) AS clock, max(CAST(started + to_months(installment_num) AS DATE)) AS reached FROM rows
), loans AS (
  SELECT loan_id, arg_min(tenure, installment_num) AS tenure, arg_min(started, installment_num) AS started,
         arg_min(Customer_ID, installment_num) AS Customer_ID
  FROM rows GROUP BY loan_id
), expected AS (
  SELECT *, CAST(unnest(range(0, tenure + 1)) AS INTEGER) AS installment_num FROM loans WHERE started IS NOT NULL
), due AS (
  SELECT *, CAST(started + to_months(installment_num) AS DATE) AS dated, dated + INTERVAL 7 DAY AS due_by FROM expected
), came AS (SELECT loan_id, installment_num, min(ingested_at) AS arrived_at FROM rows GROUP BY ALL)
SELECT d.loan_id, d.installment_num, Customer_ID, CAST(due_by AS TIMESTAMPTZ) AS due_by, arrived_at
FROM due d LEFT JOIN came USING (loan_id, installment_num), book
WHERE (arrived_at IS NULL OR arrived_at > due_by) AND due_by < clock AND dated <= reached
""".format(started=BRONZE_DATE_SQL.format(col="loan_start_date"))
