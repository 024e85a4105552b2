"""What was known about a customer at a date: earlier loans and latest captures.

Both jobs first reduce their inputs to at most a few rows per customer and
calendar day, in grouped aggregates, and only then walk through each customer's
days in order.  A customer with a large share of all rows therefore still gives
a window of bounded length.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from featuremart.functions.dates import BRONZE_DATE_SQL, is_month_start, month_list, utc_date
from featuremart.operators.schema import CLICKSTREAM_FEATURE_PREFIX, CUSTOMER_ID, KEYS, SNAPSHOT
from featuremart.plans.bronze import DEFAULT_END, DEFAULT_START, parse_snapshot
from featuremart.plans.gold import click_sum, income_per_click
from featuremart.plans.portfolio import LOAN_DELINQUENCY_SQL, read_instalments
from featuremart.plans.silver import silver_feature_frame
from featuremart.sources import raw

MONEY = "decimal(24,6)"


def loan_changes(instalments: DataFrame) -> DataFrame:
    """How each customer's loan record changes on the days that rows become known.

    A row is known from the day after both its month and its arrival.  Returns
    per customer and day: loans first seen, change of the open balance, worst
    days past due and months first seen past due.
    """
    known = F.date_add(F.greatest(SNAPSHOT, utc_date("ingested_at")), 1)
    rows = instalments.where(F.col("ingested_at").isNotNull()).select(
        *KEYS, "loan_id", "installment_num", "dpd", known.alias("known_from"),
        F.coalesce(F.col("balance").try_cast(MONEY), F.lit(0).cast(MONEY)).alias("balance"))

    # A loan's balance is that of its highest instalment known so far.
    loan = Window.partitionBy(CUSTOMER_ID, "loan_id").orderBy("known_from", "installment_num")
    newest = F.max(F.struct("installment_num", "balance"))
    before = newest.over(loan.rowsBetween(Window.unboundedPreceding, -1))
    now = newest.over(loan.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    moved = rows.withColumns({"__before": before, "__now": now})
    daily = moved.groupBy(*KEYS, "known_from").agg(
        F.count_if(F.col("__before").isNull()).alias("loans"),
        F.sum(F.col("__now.balance") - F.coalesce("__before.balance", F.lit(0).cast(MONEY))).alias("balance"),
        F.max("dpd").alias("dpd"),
    )
    first_late = F.min(F.when(F.col("dpd") > 0, F.col("known_from"))).over(Window.partitionBy(*KEYS))
    return daily.withColumn("__first_late", first_late).groupBy(CUSTOMER_ID, "known_from").agg(
        F.sum("loans").alias("loans"), F.sum("balance").alias("balance"), F.max("dpd").alias("dpd"),
        F.count_if(F.col("known_from") == F.col("__first_late")).alias("late_months"),
    )


def loan_history_features(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each labelled customer-month with the borrower's loan record known before it."""
    labels = raw.read_raw(spark, source_dir, raw.LABELS).select(
        F.col(CUSTOMER_ID).cast("string").alias(CUSTOMER_ID), F.col(SNAPSHOT).cast("date").alias(SNAPSHOT),
    ).distinct().withColumn("__label", F.lit(True))
    loans = read_instalments(spark, source_dir).where(F.col(CUSTOMER_ID).isNotNull())
    changes = loan_changes(loans).withColumnRenamed("known_from", SNAPSHOT)
    # A range frame takes in all rows of the label's own day.
    past = (Window.partitionBy(CUSTOMER_ID).orderBy(SNAPSHOT)
            .rangeBetween(Window.unboundedPreceding, Window.currentRow))

    def total(name: str) -> Column:
        return F.coalesce(F.sum(name).over(past), F.lit(0))

    return changes.unionByName(labels, allowMissingColumns=True).select(
        *KEYS, "__label",
        total("loans").cast("long").alias("prior_loans"),
        F.max("dpd").over(past).alias("worst_dpd"),
        total("late_months").cast("long").alias("months_past_due"),
        F.round(total("balance"), 2).cast("double").alias("open_balance"),
    ).where("__label").drop("__label")


CAPTURE_DATES = {raw.CLICKSTREAM: "clickstream_date", raw.ATTRIBUTES: "attributes_date",
                 raw.FINANCIALS: "financials_date"}


def monthly_captures(spark: SparkSession, source_dir: str, source: str) -> DataFrame:
    """A feature table's cleaned rows of all months, one per customer and month."""
    parsed = parse_snapshot(raw.read_raw(spark, source_dir, source), source).where(is_month_start(SNAPSHOT))
    return silver_feature_frame(parsed, source).where(F.col(CUSTOMER_ID).isNotNull())


def customer_month_panel(spark: SparkSession, source_dir: str, start: str = DEFAULT_START,
                         end: str = DEFAULT_END) -> DataFrame:
    """One row per customer and requested month with the latest captures at or before it.

    A customer appears from the first capture in any table on.
    """
    months = month_list(start, end)
    packed, fields = [], {}
    for source, date_name in CAPTURE_DATES.items():
        df = monthly_captures(spark, source_dir, source).where(
            F.col(SNAPSHOT) <= F.lit(months[-1]) if months else F.lit(False))
        clicks = [c for c in df.columns if c.startswith(CLICKSTREAM_FEATURE_PREFIX)]
        if source == raw.CLICKSTREAM:
            df = df.withColumn("click_sum", click_sum(clicks))
        fields[source] = [date_name, *[c for c in df.columns if c not in KEYS]]
        packed.append(df.select(*KEYS, F.struct(F.col(SNAPSHOT).alias(date_name), *fields[source][1:]).alias(source)))
    captured = reduce(lambda left, right: left.join(right, KEYS, "full"), packed)

    customer = Window.partitionBy(CUSTOMER_ID).orderBy(SNAPSHOT)
    state = captured.select(
        *KEYS, F.lead(SNAPSHOT).over(customer).alias("__until"),
        *[F.last(s, ignorenulls=True).over(customer).alias(s) for s in CAPTURE_DATES])
    requested = F.array(*[F.lit(m) for m in months]).cast("array<date>")
    valid = F.filter(requested, lambda m: (m >= F.col(SNAPSHOT)) & (F.col("__until").isNull() | (m < F.col("__until"))))
    panel = state.withColumn(SNAPSHOT, F.explode(valid))
    return panel.select(
        *KEYS, *[F.col(f"{s}.{c}").alias(c) for s in CAPTURE_DATES for c in fields[s]],
        income_per_click(F.col(f"{raw.FINANCIALS}.Annual_Income"), F.col(f"{raw.CLICKSTREAM}.click_sum"))
        .alias("income_per_click"))


LOAN_HISTORY_FEATURES_SQL = """
WITH keys AS (
  SELECT DISTINCT Customer_ID, CAST(snapshot_date AS DATE) AS snapshot_date FROM label_store
), rows AS (
  SELECT d.*, r.balance, r.ingested_at
  FROM ({delinquency}) d
  JOIN (SELECT loan_id, installment_num, any_value(balance) AS balance, min(ingested_at) AS ingested_at
        FROM loan_daily WHERE day({month}) = 1 GROUP BY ALL) r USING (loan_id, installment_num)
), known AS (
  SELECT k.Customer_ID, k.snapshot_date, r.loan_id, r.installment_num, r.snapshot_date AS month, r.dpd, r.balance
  FROM keys k JOIN rows r ON r.Customer_ID = k.Customer_ID AND r.snapshot_date < k.snapshot_date
    AND r.ingested_at < k.snapshot_date
), loans AS (
  SELECT Customer_ID, snapshot_date, loan_id, arg_max(balance, installment_num) AS balance FROM known GROUP BY ALL
), balances AS (
  SELECT Customer_ID, snapshot_date, count(*) AS prior_loans, round(sum(balance), 2) AS open_balance
  FROM loans GROUP BY ALL
), arrears AS (
  SELECT Customer_ID, snapshot_date, max(dpd) AS worst_dpd,
         count(DISTINCT CASE WHEN dpd > 0 THEN month END) AS months_past_due
  FROM known GROUP BY ALL
)
SELECT Customer_ID, snapshot_date, coalesce(prior_loans, 0) AS prior_loans, worst_dpd,
       coalesce(months_past_due, 0) AS months_past_due, coalesce(open_balance, 0) AS open_balance
FROM keys LEFT JOIN balances USING (Customer_ID, snapshot_date) LEFT JOIN arrears USING (Customer_ID, snapshot_date)
""".format(delinquency=LOAN_DELINQUENCY_SQL, month=BRONZE_DATE_SQL.format(col="snapshot_date"))
