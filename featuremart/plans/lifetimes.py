"""How loans fare over their life: time to default, spells of arrears, silent borrowers.

Each report groups a loan's rows (bounded by its term) and then counts loans,
so a borrower who holds a large share of the book never meets in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from featuremart.functions.dates import BRONZE_DATE_SQL, bronze_date, is_month_start
from featuremart.functions.text import SILVER_TEXT_SQL, silver_text
from featuremart.operators.schema import CUSTOMER_ID, SNAPSHOT
from featuremart.plans.portfolio import INSTALMENT_KEY, LOAN_DELINQUENCY_SQL, read_instalments
from featuremart.sources import raw

DEFAULT_DPD = 30


def survival_curve(exits: DataFrame) -> DataFrame:
    """Kaplan-Meier estimate from one row ``(age, defaulted)`` per loan.

    A loan that leaves undefaulted counts as at risk up to and at that age.
    """
    ages = exits.groupBy("age").agg(
        F.count_if("defaulted").alias("defaults"), F.count_if(~F.col("defaulted")).alias("leavers"))
    # One row per age: the windows run over a table bounded by the longest term.
    later = Window.orderBy(F.desc("age"))
    at_risk = ages.withColumn("at_risk", F.sum(F.col("defaults") + F.col("leavers")).over(later))
    survived = F.product(1 - F.col("defaults") / F.col("at_risk")).over(Window.orderBy("age"))
    return at_risk.select("age", "at_risk", "defaults", "leavers", (1 - survived).alias("default_probability"))


def time_to_default_curve(spark: SparkSession, source_dir: str) -> DataFrame:
    """Chance that a loan has been 30 days past due by each age, loans still running counted properly."""
    loans = read_instalments(spark, source_dir).groupBy("loan_id").agg(
        F.min(F.when(F.col("dpd") >= DEFAULT_DPD, F.col("installment_num"))).alias("default_age"),
        F.max("installment_num").alias("last_age"))
    return survival_curve(loans.select(
        F.coalesce("default_age", "last_age").alias("age"), F.col("default_age").isNotNull().alias("defaulted")))


def arrears_episodes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every spell of arrears of every loan, its length and depth and how it ended."""
    columns = [CUSTOMER_ID, "loan_start_date", "overdue_amt"]
    rows = raw.read_raw(spark, source_dir, raw.LOANS).groupBy(*INSTALMENT_KEY).agg(
        F.min(F.struct(*columns)).alias("r")).select(*INSTALMENT_KEY, "r.*")
    loan = Window.partitionBy("loan_id").orderBy("installment_num")
    number = F.col("installment_num")
    marked = rows.withColumns({
        "late": F.coalesce(F.col("overdue_amt") > 0, F.lit(False)), "next": F.lead("installment_num").over(loan),
    })
    follows = F.coalesce(F.lag("late").over(loan) & (F.lag("installment_num").over(loan) == number - 1), F.lit(False))
    spells = marked.withColumn("starts", F.col("late") & ~follows).withColumn(
        "spell", F.sum(F.col("starts").cast("int")).over(loan)).where("late")
    found = spells.groupBy("loan_id", "spell").agg(
        F.min(F.struct("installment_num", *columns)).alias("first"), F.count(F.lit(1)).cast("int").alias("months"),
        F.max("overdue_amt").alias("peak_overdue"), F.max(F.struct("installment_num", "next")).alias("last"))
    outcome = F.when(F.col("last.next").isNull(), "open").when(
        F.col("last.next") == F.col("last.installment_num") + 1, "cured").otherwise("unknown")
    return found.select(
        "loan_id", F.col("first.installment_num").alias("first_installment"), F.col(f"first.{CUSTOMER_ID}").alias(CUSTOMER_ID),
        F.add_months(bronze_date("first.loan_start_date"), F.col("first.installment_num")).alias("start_month"),
        "months", "peak_overdue", outcome.alias("outcome"))


def inactive_periods(clicks: DataFrame) -> DataFrame:
    """Longest runs of months without activity between a customer's active months."""
    active = clicks.select(silver_text(CUSTOMER_ID).alias(CUSTOMER_ID), bronze_date(SNAPSHOT).alias(SNAPSHOT)).where(
        F.col(CUSTOMER_ID).isNotNull() & is_month_start(SNAPSHOT)).distinct()
    following = F.lead(SNAPSHOT).over(Window.partitionBy(CUSTOMER_ID).orderBy(SNAPSHOT))
    return active.select(CUSTOMER_ID, F.add_months(SNAPSHOT, 1).alias("inactive_from"),
                         F.add_months(following, -1).alias("inactive_to")).where("inactive_from <= inactive_to")


def loan_gap_overlap(spark: SparkSession, source_dir: str) -> DataFrame:
    """Loans that ran while their borrower was inactive on the site, with arrears meanwhile.

    A customer has few inactive periods (the calendar bounds them), so loans and
    periods meet on the customer and each pair is checked once.
    """
    periods = inactive_periods(raw.read_raw(spark, source_dir, raw.CLICKSTREAM))
    late = F.collect_set(F.when(F.col("dpd") > 0, F.col(SNAPSHOT)))
    loans = read_instalments(spark, source_dir).withColumn(CUSTOMER_ID, silver_text(CUSTOMER_ID)).where(
        F.col(CUSTOMER_ID).isNotNull()).groupBy("loan_id", CUSTOMER_ID).agg(
        F.min(SNAPSHOT).alias("first"), F.max(SNAPSHOT).alias("last"), late.alias("late"))
    start, end = F.greatest("first", "inactive_from"), F.least("last", "inactive_to")
    both = loans.join(periods, CUSTOMER_ID).where(start <= end)
    inside = F.filter("late", lambda m: m.between(start, end))
    return both.select("loan_id", CUSTOMER_ID, "inactive_from", "inactive_to",
                       (F.months_between(end, start).cast("long") + 1).alias("shared_months"),
                       F.size(inside).cast("long").alias("months_past_due"))


# Reference SQL (DuckDB, raw tables as views).
TIME_TO_DEFAULT_CURVE_SQL = f"""
WITH loans AS (
  SELECT loan_id, min(installment_num) FILTER (WHERE dpd >= 30) AS default_age, max(installment_num) AS last_age
  FROM ({LOAN_DELINQUENCY_SQL}) GROUP BY loan_id
), ages AS (
  SELECT coalesce(default_age, last_age) AS age, count(default_age) AS defaults, count(*) - count(default_age) AS leavers
  FROM loans GROUP BY 1
), risk AS (SELECT *, sum(defaults + leavers) OVER (ORDER BY age DESC) AS at_risk FROM ages)
SELECT a.age, a.at_risk, a.defaults, a.leavers, 1 - product(1 - b.defaults / b.at_risk) AS default_probability
FROM risk a JOIN risk b ON b.age <= a.age GROUP BY ALL
"""

ARREARS_EPISODES_SQL = """
WITH rows AS (
  SELECT DISTINCT loan_id, installment_num AS n, Customer_ID, {started} AS started, overdue_amt FROM loan_daily
), late AS (
  SELECT *, n - row_number() OVER (PARTITION BY loan_id ORDER BY n) AS island FROM rows WHERE overdue_amt > 0
), spells AS (
  SELECT loan_id, min(n) AS first_n, max(n) AS last_n, arg_min(Customer_ID, n) AS Customer_ID,
         arg_min(started, n) AS started, count(*) AS months, max(overdue_amt) AS peak
  FROM late GROUP BY loan_id, island
)
SELECT loan_id, first_n, Customer_ID, CAST(started + to_months(first_n) AS DATE), months, peak,
  CASE WHEN NOT EXISTS (SELECT 1 FROM rows r WHERE r.loan_id = s.loan_id AND r.n > s.last_n) THEN 'open'
       WHEN EXISTS (SELECT 1 FROM rows r WHERE r.loan_id = s.loan_id AND r.n = s.last_n + 1) THEN 'cured'
       ELSE 'unknown' END
FROM spells s
""".format(started=BRONZE_DATE_SQL.format(col="loan_start_date"))

LOAN_GAP_OVERLAP_SQL = f"""
WITH active AS (
  SELECT DISTINCT {SILVER_TEXT_SQL.format(col="Customer_ID")} AS Customer_ID,
         {BRONZE_DATE_SQL.format(col="snapshot_date")} AS m FROM feature_clickstream
), span AS (
  SELECT Customer_ID, CAST(unnest(generate_series(min(m), max(m), INTERVAL 1 MONTH)) AS DATE) AS m
  FROM active WHERE Customer_ID IS NOT NULL AND day(m) = 1 GROUP BY Customer_ID
), missing AS (
  SELECT *, date_diff('month', DATE '1970-01-01', m) - row_number() OVER (PARTITION BY Customer_ID ORDER BY m) AS island
  FROM span s WHERE NOT EXISTS (SELECT 1 FROM active a WHERE a.Customer_ID = s.Customer_ID AND a.m = s.m)
), periods AS (
  SELECT Customer_ID, min(m) AS inactive_from, max(m) AS inactive_to FROM missing GROUP BY Customer_ID, island
), inst AS (
  SELECT loan_id, {SILVER_TEXT_SQL.format(col="Customer_ID")} AS Customer_ID, snapshot_date, dpd
  FROM ({LOAN_DELINQUENCY_SQL})
), loans AS (
  SELECT loan_id, Customer_ID, min(snapshot_date) AS f, max(snapshot_date) AS t FROM inst
  WHERE Customer_ID IS NOT NULL GROUP BY ALL
)
SELECT l.loan_id, l.Customer_ID, inactive_from, inactive_to,
  date_diff('month', greatest(f, inactive_from), least(t, inactive_to)) + 1 AS shared_months,
  (SELECT count(DISTINCT snapshot_date) FROM inst i WHERE i.loan_id = l.loan_id AND i.Customer_ID = l.Customer_ID
   AND dpd > 0 AND snapshot_date BETWEEN inactive_from AND inactive_to) AS months_past_due
FROM loans l JOIN periods p ON p.Customer_ID = l.Customer_ID AND f <= inactive_to AND inactive_from <= t
"""
