"""The loan book cut by cohort, bucket and segment, and loan types held together."""

from __future__ import annotations

from itertools import combinations

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from featuremart.functions.dates import BRONZE_DATE_SQL, bronze_date, is_month_start
from featuremart.functions.delinquency import dpd_bucket
from featuremart.functions.text import SILVER_TEXT_SQL, silver_text
from featuremart.operators.schema import CUSTOMER_ID, SNAPSHOT, canonical_id, loose_id_rule, strict_id_rule
from featuremart.plans.customers import loan_type_items
from featuremart.plans.portfolio import _INSTALMENTS_SQL, read_instalments
from featuremart.sources import raw

CUBE = ["cohort", "bucket", "segment"]


def latest_segments(attributes: DataFrame) -> DataFrame:
    """Each customer's latest known segment; the first in binary order if a date has several."""
    known = canonical_id(attributes, strict_id_rule).select(
        silver_text(CUSTOMER_ID).alias(CUSTOMER_ID), bronze_date(SNAPSHOT).alias(SNAPSHOT),
        silver_text("Segment").alias("segment")).where(
        is_month_start(SNAPSHOT) & F.col(CUSTOMER_ID).isNotNull() & F.col("segment").isNotNull())
    newest = F.min(F.struct((-F.unix_date(SNAPSHOT)).alias("age"), F.col("segment")))
    return known.groupBy(CUSTOMER_ID).agg(newest.alias("s")).select(CUSTOMER_ID, "s.segment")


def portfolio_cube(spark: SparkSession, source_dir: str) -> DataFrame:
    """Loans, balance and arrears per month for every subset of cohort, bucket and segment.

    Rows are first summed up by all three, so the subtotals multiply a small
    table instead of the loan rows.
    """
    amount = lambda c: F.sum(F.coalesce(F.col(c).try_cast("decimal(24,6)"), F.lit(0)))
    loans = read_instalments(spark, source_dir).select(
        silver_text(CUSTOMER_ID).alias(CUSTOMER_ID), SNAPSHOT, bronze_date("loan_start_date").alias("cohort"),
        dpd_bucket("dpd").alias("bucket"), "balance", "overdue_amt")
    # One row per customer first: a borrower with many loans is one row of the join.
    held = loans.groupBy(CUSTOMER_ID, SNAPSHOT, "cohort", "bucket").agg(
        F.count(F.lit(1)).alias("loans"), amount("balance").alias("balance"), amount("overdue_amt").alias("overdue"))
    sums = ["loans", "balance", "overdue"]
    cells = held.join(latest_segments(raw.read_raw(spark, source_dir, raw.ATTRIBUTES)), CUSTOMER_ID, "left").withColumn(
        "segment", F.coalesce("segment", F.lit("unknown"))).groupBy(SNAPSHOT, *CUBE).agg(*[F.sum(c).alias(c) for c in sums])
    sets = [[F.col(SNAPSHOT), *map(F.col, some)] for n in range(4) for some in combinations(CUBE, n)]
    named = F.concat_ws(",", *[F.when(F.grouping(c) == 0, F.lit(c)) for c in CUBE])
    cube = cells.groupingSets(sets, SNAPSHOT, *CUBE).agg(named.alias("grouped_by"), *[F.sum(c).alias(c) for c in sums])
    return cube.select(SNAPSHOT, "grouped_by", *CUBE, "loans",
                       *[F.round(c, 2).cast("double").alias(c) for c in ("balance", "overdue")])


def latest_loan_types(financials: DataFrame) -> DataFrame:
    """The distinct loan types of each customer's latest capture date; may be none."""
    rows = canonical_id(financials, loose_id_rule).select(
        silver_text(CUSTOMER_ID).alias(CUSTOMER_ID), bronze_date(SNAPSHOT).alias(SNAPSHOT),
        F.explode_outer(loan_type_items(F.col("Loan_Types"))).alias("type")).where(
        F.col(CUSTOMER_ID).isNotNull() & is_month_start(SNAPSHOT))
    dated = rows.groupBy(CUSTOMER_ID, SNAPSHOT).agg(F.collect_set("type").alias("types"))
    return dated.groupBy(CUSTOMER_ID).agg(F.max_by("types", SNAPSHOT).alias("types"))


def bundles(baskets: DataFrame, min_support: float) -> DataFrame:
    """Rules ``antecedent -> consequent`` among the ``types`` that enough baskets hold together."""
    total = baskets.count()
    # The exact limit follows; this one only must not be above it.
    model = FPGrowth(itemsCol="types", minSupport=min_support * (1 - 1e-9), minConfidence=0.0).fit(baskets)
    sets = model.freqItemsets.select(F.array_sort("items").alias("items"), "freq").where(F.col("freq") / total >= min_support)
    rules = sets.where(F.size("items") > 1).select("freq", "items", F.explode("items").alias("consequent")).withColumn(
        "antecedent", F.array_remove("items", F.col("consequent")))
    having = lambda name: sets.select(F.col("items").alias(name), F.col("freq").alias(f"{name}_freq"))
    counted = rules.join(having("antecedent"), "antecedent").withColumn("one", F.array("consequent")).join(having("one"), "one")
    confidence = F.col("freq") / F.col("antecedent_freq")
    return counted.select(
        F.array_join("antecedent", ", ").alias("antecedent"), "consequent", F.col("freq").alias("customers"),
        (F.col("freq") / total).alias("support"), confidence.alias("confidence"),
        (confidence / (F.col("one_freq") / total)).alias("lift"))


def loan_type_bundles(spark: SparkSession, source_dir: str, min_support: float = 0.01) -> DataFrame:
    """Loan types that customers often hold together, with support, confidence and lift."""
    return bundles(latest_loan_types(raw.read_raw(spark, source_dir, raw.FINANCIALS)), min_support)


# Reference SQL (DuckDB, raw tables as views).
PORTFOLIO_CUBE_SQL = _INSTALMENTS_SQL + """
, known AS (
  SELECT {id} AS id, {snap} AS snap, {segment} AS segment FROM feature_attributes
), segments AS (
  SELECT id, arg_min(segment, (-epoch(snap), segment)) AS segment FROM known
  WHERE day(snap) = 1 AND segment IS NOT NULL AND id IS NOT NULL GROUP BY id
), rows AS (
  SELECT snapshot_date, {cohort} AS cohort, bucket, coalesce(segment, 'unknown') AS segment, balance, overdue_amt
  FROM instalments LEFT JOIN segments ON id = {id}
)
SELECT snapshot_date, concat_ws(',', CASE WHEN grouping(cohort) = 0 THEN 'cohort' END,
    CASE WHEN grouping(bucket) = 0 THEN 'bucket' END, CASE WHEN grouping(segment) = 0 THEN 'segment' END) AS grouped_by,
  cohort, bucket, segment, count(*) AS loans, round(sum(coalesce(balance, 0)), 2), round(sum(coalesce(overdue_amt, 0)), 2)
FROM rows GROUP BY snapshot_date, CUBE (cohort, bucket, segment)
""".format(id=SILVER_TEXT_SQL.format(col="Customer_ID"), segment=SILVER_TEXT_SQL.format(col="Segment"),
           snap=BRONZE_DATE_SQL.format(col="snapshot_date"), cohort=BRONZE_DATE_SQL.format(col="loan_start_date"))
