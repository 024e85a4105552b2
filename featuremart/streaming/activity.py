"""Pair borrowers' months in arrears with their recent site activity, as both arrive.

Each stream appends its customers' months to a table, then pairs the new ones
with what the other stream has stored so far.  Either side may come first and
however late: the later one finds the pair.  An arrears month is offered to
the months that may explain it, so Spark joins on equal keys, and a customer
with very many loans is spread over months.  Nothing is kept in memory between
micro-batches.

What is written only ever grows: the months in arrears with their days past
due, the active months, and the pairs.  Readers take the worst value, and show
a month without a pair as one of a silent borrower.  So no row has to be taken
back when activity arrives late.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from featuremart.functions.dates import BRONZE_DATE_SQL, bronze_date, is_month_start
from featuremart.functions.text import SILVER_TEXT_SQL, silver_text
from featuremart.operators.schema import CUSTOMER_ID, SNAPSHOT
from featuremart.plans.portfolio import LOAN_DELINQUENCY_SQL, with_loan_delinquency
from featuremart.sources.storage import stored_table
from featuremart.streaming.ingest import read_landing, write_batch

DEFAULT_WINDOW_MONTHS = 3
ARREARS_SCHEMA = "Customer_ID string, arrears_month date, dpd int, batch_id bigint"
ACTIVE_SCHEMA = "Customer_ID string, active_month date, batch_id bigint"
PAIR_SCHEMA = "Customer_ID string, arrears_month date, active_month date, batch_id bigint"


def _customer_months(stream: DataFrame) -> DataFrame:
    """Rows with a cleaned customer and a first-of-month date."""
    return stream.withColumns({CUSTOMER_ID: silver_text(CUSTOMER_ID), SNAPSHOT: bronze_date(SNAPSHOT)}).where(
        F.col(CUSTOMER_ID).isNotNull() & is_month_start(SNAPSHOT))


def arrears_months(loans: DataFrame) -> DataFrame:
    """Customers' months in arrears with the days past due of each loan row."""
    return with_loan_delinquency(_customer_months(loans)).where(F.col("dpd") > 0).select(
        CUSTOMER_ID, F.col(SNAPSHOT).alias("arrears_month"), "dpd")


def active_months(clicks: DataFrame) -> DataFrame:
    """Customers' months with site activity."""
    return _customer_months(clicks).select(CUSTOMER_ID, F.col(SNAPSHOT).alias("active_month"))


def pairs(arrears: DataFrame, active: DataFrame, window_months: int) -> DataFrame:
    """Months in arrears with each active month up to ``window_months`` earlier."""
    recent = F.explode(F.array(*[F.add_months("arrears_month", -n) for n in range(window_months + 1)]))
    wanted = arrears.select(CUSTOMER_ID, "arrears_month").distinct().withColumn("active_month", recent)
    return wanted.join(active.select(CUSTOMER_ID, "active_month").distinct(), [CUSTOMER_ID, "active_month"]).select(
        CUSTOMER_ID, "arrears_month", "active_month")


def click_to_arrears_stream(spark: SparkSession, loan_dir: str, click_dir: str, output_dir: str, checkpoint_dir: str,
                            loan_schema: StructType, click_schema: StructType,
                            window_months: int = DEFAULT_WINDOW_MONTHS, files_per_batch: int = 1) -> DataFrame:
    """Read all loan and clickstream files that have landed; return the pairs found so far."""
    arrears = lambda: stored_table(spark, f"{output_dir}/arrears", ARREARS_SCHEMA)
    active = lambda: stored_table(spark, f"{output_dir}/active", ACTIVE_SCHEMA)

    # Each stores its months before it looks at the other's, so no pair is missed if both run at once.
    def add_arrears(batch: DataFrame, batch_id: int) -> None:
        write_batch(batch.groupBy(CUSTOMER_ID, "arrears_month").agg(F.max("dpd").alias("dpd")), f"{output_dir}/arrears", batch_id)
        new = arrears().where(F.col("batch_id") == batch_id)
        write_batch(pairs(new, active(), window_months), f"{output_dir}/pairs_by_arrears", batch_id)

    def add_active(batch: DataFrame, batch_id: int) -> None:
        write_batch(batch.distinct(), f"{output_dir}/active", batch_id)
        new = active().where(F.col("batch_id") == batch_id)
        write_batch(pairs(arrears(), new, window_months), f"{output_dir}/pairs_by_activity", batch_id)

    loans = arrears_months(read_landing(spark, loan_dir, loan_schema, files_per_batch))
    clicks = active_months(read_landing(spark, click_dir, click_schema, files_per_batch))
    for stream, add, name in ((loans, add_arrears, "arrears"), (clicks, add_active, "active")):
        query = (
            stream.writeStream.option("checkpointLocation", f"{checkpoint_dir}/{name}")
            .foreachBatch(add).trigger(availableNow=True).start()
        )
        query.awaitTermination()
    return paired_months(spark, output_dir)


def paired_months(spark: SparkSession, output_dir: str) -> DataFrame:
    """Months in arrears with each recent active month; one row without for silent borrowers."""
    months = stored_table(spark, f"{output_dir}/arrears", ARREARS_SCHEMA).groupBy(CUSTOMER_ID, "arrears_month").agg(
        F.max("dpd").alias("worst_dpd"))
    by_arrears, by_activity = (stored_table(spark, f"{output_dir}/pairs_by_{side}", PAIR_SCHEMA) for side in ("arrears", "activity"))
    found = by_arrears.union(by_activity).drop("batch_id").distinct()
    return months.join(found, [CUSTOMER_ID, "arrears_month"], "left").select(
        CUSTOMER_ID, "arrears_month", "active_month", "worst_dpd")


# Reference SQL (DuckDB, raw tables as views) for a window of three months.
CLICK_TO_ARREARS_SQL = f"""
WITH arrears AS (
  SELECT {SILVER_TEXT_SQL.format(col="Customer_ID")} AS id, snapshot_date AS m, max(dpd) AS worst
  FROM ({LOAN_DELINQUENCY_SQL}) WHERE dpd > 0 GROUP BY ALL HAVING id IS NOT NULL
), active AS (
  SELECT DISTINCT {SILVER_TEXT_SQL.format(col="Customer_ID")} AS id, {BRONZE_DATE_SQL.format(col="snapshot_date")} AS a
  FROM feature_clickstream WHERE day({BRONZE_DATE_SQL.format(col="snapshot_date")}) = 1
)
SELECT r.id, m, a, worst FROM arrears r
LEFT JOIN active c ON c.id = r.id AND a <= m AND a >= m - INTERVAL 3 MONTH
"""
