"""Default labels derived from the loan history.

A loan's label is decided by its instalment six months after the start: 1 when
that instalment is 30 or more days past due, else 0.  The labels are written in
the layout of a supplied label store, so the gold job can read either.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from featuremart.functions.dates import BRONZE_DATE_SQL, bronze_date
from featuremart.operators.schema import CUSTOMER_ID, SNAPSHOT
from featuremart.plans.portfolio import LOAN_DELINQUENCY_SQL, loan_instalments
from featuremart.sources import raw
from featuremart.sources.storage import new_store

LABEL_INSTALMENT = 6
DEFAULT_DAYS = 30


def default_labels(loans: DataFrame, instalment: int = LABEL_INSTALMENT, days: int = DEFAULT_DAYS) -> DataFrame:
    """One label per loan that reached ``instalment``, dated at the loan's start month.

    Loans whose days past due or start date are unknown get no label.
    """
    reached = loan_instalments(loans.where(F.col("installment_num") == instalment))
    return reached.select(
        CUSTOMER_ID, "loan_id", bronze_date("loan_start_date").alias(SNAPSHOT),
        F.when(F.col("dpd") >= days, 1).when(F.col("dpd") < days, 0).alias("label"),
        F.lit(f"{days}dpd_{instalment}mob").alias("label_def"),
    ).where(F.col(SNAPSHOT).isNotNull() & F.col("label").isNotNull())


def label_store_build(spark: SparkSession, source_dir: str, store: str | None = None) -> DataFrame:
    """Derive the labels of all loans and write them, partitioned by month, as a label store.

    ``store`` must not hold a label store yet.
    """
    labels = default_labels(raw.read_raw(spark, source_dir, raw.LOANS))
    path = raw.raw_path(store or new_store(spark, "labels"), raw.LABELS)
    labels.hint("rebalance", SNAPSHOT).write.partitionBy(SNAPSHOT).parquet(path)
    return spark.read.schema(labels.schema).parquet(path).select(*labels.columns)


LABEL_STORE_BUILD_SQL = """
SELECT d.Customer_ID, d.loan_id, s.started AS snapshot_date, CAST(d.dpd >= 30 AS INTEGER) AS label,
       '30dpd_6mob' AS label_def
FROM ({delinquency}) d
JOIN (SELECT DISTINCT loan_id, {started} AS started FROM loan_daily WHERE installment_num = 6) s USING (loan_id)
WHERE d.installment_num = 6 AND d.dpd IS NOT NULL AND s.started IS NOT NULL
""".format(delinquency=LOAN_DELINQUENCY_SQL, started=BRONZE_DATE_SQL.format(col="loan_start_date"))
