"""Loan book analytics over the full instalment history.

All reports start from :func:`loan_instalments`: raw loan rows whose snapshot
date parses to a first of month, one row per ``(loan_id, installment_num)``
(copies of an instalment are identical apart from when they arrived), with the
silver delinquency measures.  Reports are grouped aggregates, which Spark
pre-aggregates in each map task, so a borrower holding a large share of the
book does not funnel into one task.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from featuremart.functions.dates import BRONZE_DATE_SQL, bronze_date, is_month_start
from featuremart.functions.delinquency import DPD_BUCKETS, dpd_bucket, with_delinquency
from featuremart.operators.schema import CUSTOMER_ID, SNAPSHOT
from featuremart.sources import raw

INSTALMENT_KEY = ["loan_id", "installment_num"]


def instalment_rows(loans: DataFrame) -> DataFrame:
    """One row per instalment among rows whose snapshot date parses to a first of month.

    ``ingested_at`` is the earliest arrival of the instalment; the other
    columns are equal across copies.
    """
    parsed = loans.withColumn(SNAPSHOT, bronze_date(SNAPSHOT)).where(is_month_start(SNAPSHOT))
    others = [c for c in parsed.columns if c not in INSTALMENT_KEY and c != "ingested_at"]
    aggs = [F.min(F.struct(*others)).alias("__row")]
    if "ingested_at" in parsed.columns:
        aggs.append(F.min("ingested_at").alias("ingested_at"))
    picked = parsed.groupBy(*INSTALMENT_KEY).agg(*aggs)
    return picked.select(
        *[F.col(c) if c in INSTALMENT_KEY or c == "ingested_at" else F.col(f"__row.{c}").alias(c)
          for c in parsed.columns]
    )


def with_loan_delinquency(rows: DataFrame) -> DataFrame:
    """Loan rows with delinquency measures; money taken as 32-bit float for ``dpd``."""
    typed = rows.withColumns({
        "__due": F.col("due_amt").try_cast("float"),
        "__overdue": F.col("overdue_amt").try_cast("float"),
    })
    return with_delinquency(typed, overdue="__overdue", due="__due").drop("__due", "__overdue")


def loan_instalments(loans: DataFrame) -> DataFrame:
    """One row per instalment with delinquency measures."""
    return with_loan_delinquency(instalment_rows(loans))


def read_instalments(spark: SparkSession, source_dir: str) -> DataFrame:
    return loan_instalments(raw.read_raw(spark, source_dir, raw.LOANS))


def loan_delinquency(spark: SparkSession, source_dir: str) -> DataFrame:
    """Instalments missed, first missed date and days past due for every instalment month."""
    return read_instalments(spark, source_dir).select(
        "loan_id", "installment_num", CUSTOMER_ID, SNAPSHOT, "mob", "installments_missed",
        "first_missed_date", "dpd",
    )


def monthly_summary(inst: DataFrame) -> DataFrame:
    """Summary of instalments with delinquency measures, per snapshot month."""
    summary = inst.groupBy(SNAPSHOT).agg(
        F.count_distinct("loan_id").alias("loans"),
        F.count_distinct(CUSTOMER_ID).alias("customers"),
        F.sum("balance").alias("total_balance"),
        F.sum("overdue_amt").alias("total_overdue"),
        F.count_distinct(F.when(F.col("dpd") > 0, F.col("loan_id"))).alias("loans_past_due"),
    )
    return summary.withColumn("past_due_rate", F.col("loans_past_due") / F.col("loans"))


def portfolio_monthly_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per snapshot month: loans, customers, balances, arrears and share past due."""
    return monthly_summary(read_instalments(spark, source_dir))


def dpd_bucket_distribution(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per snapshot month and days-past-due bucket: loans, balance and share of the month."""
    inst = read_instalments(spark, source_dir).withColumn("bucket", dpd_bucket("dpd"))
    counts = inst.groupBy(SNAPSHOT, "bucket").agg(
        F.count(F.lit(1)).alias("loans"),
        F.sum("balance").alias("balance"),
    )
    month_total = F.sum("loans").over(Window.partitionBy(SNAPSHOT))
    return counts.withColumn("share", F.col("loans") / month_total)


def vintage_delinquency_curve(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per start-month cohort and month on book: loans seen and the share 30+ days past due."""
    inst = read_instalments(spark, source_dir)
    cohorts = inst.withColumn("cohort", bronze_date("loan_start_date")).where(F.col("cohort").isNotNull())
    curve = cohorts.groupBy("cohort", "mob").agg(
        F.count(F.lit(1)).alias("loans"),
        F.count_if(F.coalesce(F.col("dpd") >= 30, F.lit(False))).alias("loans_30dpd"),
    )
    return curve.withColumn("rate", F.col("loans_30dpd") / F.col("loans"))


def balance_rollforward(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each month's change of the total balance: new lending, repayment and loans that ended.

    A row's month is the loan's start month plus the instalment number, so an
    unreadable snapshot date loses no balance.  Months without any loan between
    the first and the last are listed too.
    """
    loans = raw.read_raw(spark, source_dir, raw.LOANS)
    rows = loans.groupBy(*INSTALMENT_KEY).agg(F.min(F.struct("loan_start_date", "balance")).alias("r")).select(
        "loan_id", F.trunc(F.add_months(bronze_date("r.loan_start_date"), F.col("installment_num")), "month")
        .alias("month"), F.coalesce(F.col("r.balance").try_cast("decimal(24,6)"), F.lit(0)).alias("balance"),
    ).where(F.col("month").isNotNull())
    held = rows.groupBy("loan_id", "month").agg(F.sum("balance").alias("balance"))
    loan = Window.partitionBy("loan_id").orderBy("month")
    following = F.add_months("month", 1)
    steps = held.withColumns({
        "__before": F.when(F.lag("month").over(loan) == F.add_months("month", -1), F.lag("balance").over(loan)),
        "__stays": F.coalesce(F.lead("month").over(loan) == following, F.lit(False)),
    })
    none = F.lit(0).cast("decimal(34,6)")

    def entry(month, opening=none, lent=none, repaid=none, ended=none, closing=none):
        parts = {"opening_balance": opening, "lent": lent, "repaid": repaid, "ended": ended,
                 "closing_balance": closing}
        return F.struct(month.alias("month"), *[v.cast("decimal(34,6)").alias(k) for k, v in parts.items()])

    # Every balance closes its own month and opens the next one.
    balance, before = F.col("balance"), F.col("__before")
    entries = steps.select(F.explode(F.array(
        entry(F.col("month"), closing=balance, lent=F.when(before.isNull(), balance).otherwise(none),
              repaid=F.coalesce(before - balance, none)),
        entry(following, opening=balance, ended=F.when(F.col("__stays"), none).otherwise(balance)),
    )).alias("e")).select("e.*")
    amounts = entries.columns[1:]
    monthly = entries.groupBy("month").agg(*[F.sum(c).alias(c) for c in amounts])
    # One row per calendar month; the one after the last month only opens and is left out.
    until = F.lead("month").over(Window.orderBy("month"))
    spread = monthly.withColumn("__until", until).where(F.col("__until").isNotNull()).withColumn(
        "__month", F.explode(F.sequence("month", F.add_months("__until", -1), F.expr("INTERVAL 1 MONTH"))))
    own = F.col("__month") == F.col("month")
    return spread.select(F.col("__month").alias("month"), *[
        F.round(F.when(own, F.col(c)).otherwise(none), 2).cast("double").alias(c) for c in amounts])


def bucket_transitions(inst: DataFrame) -> DataFrame:
    """Pairs of a loan's rows at instalments n and n + 1, with both buckets.

    One window over each loan's instalments (a loan has a bounded number of
    them) gives the previous row; only consecutive instalments pair up.
    """
    w = Window.partitionBy("loan_id").orderBy("installment_num")
    return (
        inst.select("loan_id", "installment_num", SNAPSHOT, dpd_bucket("dpd").alias("to_bucket"))
        .withColumns({
            "__prev_num": F.lag("installment_num").over(w),
            "from_bucket": F.lag("to_bucket").over(w),
        })
        .where(F.col("__prev_num") == F.col("installment_num") - 1)
        .drop("__prev_num")
    )


def roll_rate_matrix(spark: SparkSession, source_dir: str) -> DataFrame:
    """Loans moving between days-past-due buckets from one instalment month to the next."""
    moves = bucket_transitions(read_instalments(spark, source_dir))
    counts = moves.groupBy(SNAPSHOT, "from_bucket", "to_bucket").agg(F.count(F.lit(1)).alias("loans"))
    from_total = F.sum("loans").over(Window.partitionBy(SNAPSHOT, "from_bucket"))
    return counts.withColumn("from_share", F.col("loans") / from_total)


def customer_worst_dpd_frame(inst: DataFrame) -> DataFrame:
    return inst.groupBy(CUSTOMER_ID).agg(
        F.count_distinct("loan_id").alias("loans"),
        F.max("dpd").cast("int").alias("worst_dpd"),
        F.count_distinct(F.when(F.col("dpd") > 0, F.col(SNAPSHOT))).alias("months_past_due"),
        F.max(SNAPSHOT).alias("last_snapshot"),
    )


def customer_worst_dpd(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per borrower: loans, worst days past due, months in arrears, latest month."""
    return customer_worst_dpd_frame(read_instalments(spark, source_dir))


def steady_state(matrix: dict[tuple[str, str], int], tol: float = 1e-12,
                 max_steps: int = 100_000) -> dict[str, float]:
    """Long-run bucket shares by power iteration on a pooled transition count matrix.

    The matrix has one entry per pair of buckets, a size fixed by the bucket
    list, so this runs on the driver over at most 7 x 7 numbers.
    """
    buckets = sorted({a for a, _ in matrix} | {b for _, b in matrix}, key=DPD_BUCKETS.index)
    if not buckets:
        return {}
    idx = {b: i for i, b in enumerate(buckets)}
    counts = np.zeros((len(buckets), len(buckets)))
    for (a, b), n in matrix.items():
        counts[idx[a], idx[b]] += n
    out = counts.sum(axis=1)
    p = np.where(out[:, None] > 0, counts / np.where(out > 0, out, 1)[:, None], 0.0)
    for i in range(len(buckets)):
        if out[i] == 0:
            p[i, i] = 1.0
    x = np.full(len(buckets), 1.0 / len(buckets))
    for _ in range(max_steps):
        nxt = x @ p
        done = np.max(np.abs(nxt - x)) <= tol
        x = nxt
        if done:
            break
    return {b: float(x[idx[b]]) for b in buckets}


def delinquency_steady_state(spark: SparkSession, source_dir: str) -> DataFrame:
    """Long-run share of loans per days-past-due bucket from pooled transitions."""
    moves = bucket_transitions(read_instalments(spark, source_dir))
    pooled = moves.groupBy("from_bucket", "to_bucket").agg(F.count(F.lit(1)).alias("n")).collect()
    shares = steady_state({(r["from_bucket"], r["to_bucket"]): r["n"] for r in pooled})
    return spark.createDataFrame(sorted(shares.items(), key=lambda kv: DPD_BUCKETS.index(kv[0])),
                                 "bucket string, share double")


def loan_current_state(inst: DataFrame) -> DataFrame:
    """Each loan's latest instalment (highest ``installment_num``)."""
    picked = inst.groupBy("loan_id").agg(
        F.max_by(
            F.struct(CUSTOMER_ID, "installment_num", SNAPSHOT, "balance", "overdue_amt", "dpd", "ingested_at"),
            F.col("installment_num"),
        ).alias("r")
    )
    return picked.select("loan_id", "r.*")


def loan_current_merge(spark: SparkSession, source_dir: str, as_of: str | None = None) -> DataFrame:
    """Current state of every loan from the instalments that had arrived by ``as_of``."""
    from featuremart.plans.merge import current_loans

    return current_loans(spark, source_dir, as_of=as_of)


# Reference SQL (DuckDB, raw tables as views) for the loan book reports.  The
# instalment table takes money as 32-bit floats, divides in double and
# truncates the ceiling to an integer, as the Spark jobs do.
_INSTALMENTS_SQL = """
WITH parsed AS (
  SELECT *, {snap} AS snap FROM loan_daily
), inst AS (
  SELECT DISTINCT loan_id, installment_num, Customer_ID, loan_start_date, tenure, loan_amt,
         due_amt, paid_amt, overdue_amt, balance, snap AS snapshot_date
  FROM parsed WHERE day(snap) = 1
), missed AS (
  SELECT *, COALESCE(CASE WHEN CAST(due_amt AS FLOAT) > 0
      THEN CAST(ceil(CAST(CAST(overdue_amt AS FLOAT) AS DOUBLE) / CAST(CAST(due_amt AS FLOAT) AS DOUBLE)) AS INTEGER)
    END, 0) AS installments_missed
  FROM inst
), delinquency AS (
  SELECT *, CASE WHEN installments_missed > 0
      THEN CAST(snapshot_date - to_months(installments_missed) AS DATE) END AS first_missed_date
  FROM missed
), instalments AS (
  SELECT *, installment_num AS mob,
    CAST(CASE WHEN CAST(overdue_amt AS FLOAT) > 0 THEN date_diff('day', first_missed_date, snapshot_date)
         ELSE 0 END AS INTEGER) AS dpd,
    CASE WHEN dpd IS NULL THEN 'unknown' WHEN dpd < 0 THEN 'negative' WHEN dpd = 0 THEN 'current'
         WHEN dpd < 30 THEN '1-29' WHEN dpd < 60 THEN '30-59' WHEN dpd < 90 THEN '60-89' ELSE '90+' END AS bucket
  FROM delinquency
)
""".replace("{snap}", BRONZE_DATE_SQL.format(col="snapshot_date"))

LOAN_DELINQUENCY_SQL = _INSTALMENTS_SQL + """
SELECT loan_id, installment_num, Customer_ID, snapshot_date, mob, installments_missed, first_missed_date, dpd
FROM instalments
"""

PORTFOLIO_MONTHLY_SUMMARY_SQL = _INSTALMENTS_SQL + """
SELECT snapshot_date, count(DISTINCT loan_id) AS loans, count(DISTINCT Customer_ID) AS customers,
       sum(balance) AS total_balance, sum(overdue_amt) AS total_overdue,
       count(DISTINCT CASE WHEN dpd > 0 THEN loan_id END) AS loans_past_due,
       count(DISTINCT CASE WHEN dpd > 0 THEN loan_id END) / count(DISTINCT loan_id) AS past_due_rate
FROM instalments GROUP BY snapshot_date
"""

DPD_BUCKET_DISTRIBUTION_SQL = _INSTALMENTS_SQL + """
SELECT snapshot_date, bucket, count(*) AS loans, sum(balance) AS balance,
       count(*) / sum(count(*)) OVER (PARTITION BY snapshot_date) AS share
FROM instalments GROUP BY snapshot_date, bucket
"""

VINTAGE_DELINQUENCY_CURVE_SQL = _INSTALMENTS_SQL.replace(
    "FROM delinquency\n)", "FROM delinquency\n), cohorts AS (SELECT *, {cohort} AS cohort FROM instalments)"
).replace("{cohort}", BRONZE_DATE_SQL.format(col="loan_start_date")) + """
SELECT cohort, mob, count(*) AS loans, count(*) FILTER (WHERE dpd >= 30) AS loans_30dpd,
       count(*) FILTER (WHERE dpd >= 30) / count(*) AS rate
FROM cohorts WHERE cohort IS NOT NULL GROUP BY cohort, mob
"""

ROLL_RATE_MATRIX_SQL = _INSTALMENTS_SQL + """
, moves AS (
  SELECT b.snapshot_date, a.bucket AS from_bucket, b.bucket AS to_bucket
  FROM instalments a JOIN instalments b
    ON a.loan_id = b.loan_id AND b.installment_num = a.installment_num + 1
)
SELECT snapshot_date, from_bucket, to_bucket, count(*) AS loans,
       count(*) / sum(count(*)) OVER (PARTITION BY snapshot_date, from_bucket) AS from_share
FROM moves GROUP BY snapshot_date, from_bucket, to_bucket
"""

CUSTOMER_WORST_DPD_SQL = _INSTALMENTS_SQL + """
SELECT Customer_ID, count(DISTINCT loan_id) AS loans, max(dpd) AS worst_dpd,
       count(DISTINCT CASE WHEN dpd > 0 THEN snapshot_date END) AS months_past_due,
       max(snapshot_date) AS last_snapshot
FROM instalments GROUP BY Customer_ID
"""

BALANCE_ROLLFORWARD_SQL = """
WITH rows AS (
  SELECT loan_id, installment_num, any_value({started}) AS started, coalesce(any_value(balance), 0) AS balance
  FROM loan_daily GROUP BY ALL
), held AS (
  SELECT loan_id, CAST(date_trunc('month', started + to_months(installment_num)) AS DATE) AS month,
         sum(balance) AS balance
  FROM rows WHERE started IS NOT NULL GROUP BY ALL
), months AS (
  SELECT CAST(unnest(generate_series(min(month), max(month), INTERVAL 1 MONTH)) AS DATE) AS month FROM held
), moves AS (
  SELECT coalesce(b.month, CAST(a.month + INTERVAL 1 MONTH AS DATE)) AS month,
         a.balance AS before, b.balance AS after, a.loan_id AS had, b.loan_id AS has
  FROM held a FULL JOIN held b ON a.loan_id = b.loan_id AND b.month = a.month + INTERVAL 1 MONTH
)
SELECT month, round(coalesce(sum(before), 0), 2) AS opening_balance,
       round(coalesce(sum(after) FILTER (WHERE had IS NULL), 0), 2) AS lent,
       round(coalesce(sum(before - after), 0), 2) AS repaid,
       round(coalesce(sum(before) FILTER (WHERE has IS NULL), 0), 2) AS ended,
       round(coalesce(sum(after), 0), 2) AS closing_balance
FROM months LEFT JOIN moves USING (month) GROUP BY month
""".format(started=BRONZE_DATE_SQL.format(col="loan_start_date"))
