"""Customer-level views: current profile, shared SSNs, identity groups, loan types.

Identity resolution links customer IDs that carry the same well-formed SSN and
closes the links transitively.  It is computed by iterated min-label
propagation over the ID-SSN pairs (each round is two grouped minimums), never
by pairing IDs within an SSN, so a widely shared SSN costs one pre-aggregated
group rather than a quadratic number of pairs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from featuremart.functions.dates import BRONZE_DATE_SQL, bronze_date, is_month_start
from featuremart.functions.text import SILVER_TEXT_SQL, silver_text
from featuremart.operators.schema import CUSTOMER_ID, SNAPSHOT, canonical_id, loose_id_rule, strict_id_rule
from featuremart.plans.portfolio import CUSTOMER_WORST_DPD_SQL, customer_worst_dpd_frame, loan_instalments
from featuremart.sources import raw
from featuremart.sources.storage import new_store, table_path

SSN_PATTERN = r"^[0-9]{3}-[0-9]{2}-[0-9]{4}\z"


def _latest_capture(spark: SparkSession, source_dir: str, source: str, rule, name: str) -> DataFrame:
    df = canonical_id(raw.read_raw(spark, source_dir, source), rule)
    return (
        df.select(silver_text(CUSTOMER_ID).alias(CUSTOMER_ID), bronze_date(SNAPSHOT).alias(SNAPSHOT))
        .where(is_month_start(SNAPSHOT))
        .groupBy(CUSTOMER_ID).agg(F.max(SNAPSHOT).alias(name))
    )


def customer_profile_latest(spark: SparkSession, source_dir: str) -> DataFrame:
    """One current profile per borrower of the loan extract."""
    loans = raw.read_raw(spark, source_dir, raw.LOANS)
    labels = raw.read_raw(spark, source_dir, raw.LABELS)
    base = loans.groupBy(CUSTOMER_ID).agg(F.count_distinct("loan_id").alias("loans"))
    worst = customer_worst_dpd_frame(loan_instalments(loans)).select(CUSTOMER_ID, "worst_dpd")
    label_stats = labels.groupBy(CUSTOMER_ID).agg(
        F.count(F.lit(1)).alias("label_rows"),
        F.count_if(F.col("label") == 1).alias("bad_labels"),
    )
    attributes = _latest_capture(spark, source_dir, raw.ATTRIBUTES, strict_id_rule, "attributes_date")
    financials = _latest_capture(spark, source_dir, raw.FINANCIALS, loose_id_rule, "financials_date")
    joined = (
        base.join(attributes, CUSTOMER_ID, "left")
        .join(financials, CUSTOMER_ID, "left")
        .join(worst, CUSTOMER_ID, "left")
        .join(label_stats, CUSTOMER_ID, "left")
    )
    return joined.select(
        CUSTOMER_ID, "attributes_date", "financials_date", "loans", "worst_dpd",
        F.coalesce("label_rows", F.lit(0)).cast("long").alias("label_rows"),
        F.coalesce("bad_labels", F.lit(0)).cast("long").alias("bad_labels"),
    )


def id_ssn_pairs(spark: SparkSession, source_dir: str) -> DataFrame:
    """Cleaned ``(Customer_ID, SSN)`` of all attribute rows; SSN may be malformed or NULL."""
    df = canonical_id(raw.read_raw(spark, source_dir, raw.ATTRIBUTES), strict_id_rule)
    return df.select(silver_text(CUSTOMER_ID).alias(CUSTOMER_ID), silver_text("SSN").alias("SSN"))


def ssn_shared_customers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Well-formed SSNs held by two or more distinct cleaned customer IDs."""
    pairs = id_ssn_pairs(spark, source_dir).where(F.col("SSN").rlike(SSN_PATTERN))
    return (
        pairs.groupBy("SSN").agg(
            F.count_distinct(CUSTOMER_ID).alias("customers"),
            F.min(CUSTOMER_ID).alias("first_id"),
        ).where(F.col("customers") >= 2)
    )


def connected_ids(spark: SparkSession, links: DataFrame, store: str, max_rounds: int = 1000) -> DataFrame:
    """Smallest linked ID for every ID in ``links`` ``(Customer_ID, SSN)``.

    Each round gives every SSN the smallest label among its IDs and every ID
    the smallest label among its SSNs.  Rounds repeat until no label changes,
    which takes as many rounds as the longest chain of links.  Labels are
    written after every round so the lineage stays one round deep.
    """
    links = links.select(CUSTOMER_ID, "SSN").distinct()
    path = table_path(store, "identity", "links")
    links.write.mode("overwrite").parquet(path)
    links = spark.read.parquet(path)
    labels = links.groupBy(CUSTOMER_ID).agg(F.min(CUSTOMER_ID).alias("person_id"))
    for i in range(max_rounds):
        ssn_label = links.join(labels, CUSTOMER_ID).groupBy("SSN").agg(F.min("person_id").alias("ssn_label"))
        proposed = links.join(ssn_label, "SSN").groupBy(CUSTOMER_ID).agg(F.min("ssn_label").alias("proposed"))
        updated = labels.join(proposed, CUSTOMER_ID, "left").select(
            CUSTOMER_ID, F.least("person_id", F.coalesce("proposed", "person_id")).alias("person_id"),
            (F.col("proposed") < F.col("person_id")).alias("__changed"),
        )
        out = table_path(store, "identity", f"round={i}")
        updated.write.mode("overwrite").parquet(out)
        stored = spark.read.parquet(out)
        labels = stored.select(CUSTOMER_ID, "person_id")
        if stored.where(F.col("__changed")).limit(1).count() == 0:
            return labels
    raise RuntimeError(f"identity groups did not settle within {max_rounds} rounds")


def customer_identity_resolution(spark: SparkSession, source_dir: str, store: str | None = None) -> DataFrame:
    """Group customer IDs that share well-formed SSNs, transitively."""
    store = store or new_store(spark, "identity")
    pairs = id_ssn_pairs(spark, source_dir).where(F.col(CUSTOMER_ID).isNotNull())
    ids = pairs.select(CUSTOMER_ID).distinct()
    links = pairs.where(F.col("SSN").rlike(SSN_PATTERN))
    grouped = connected_ids(spark, links, store)
    person = ids.join(grouped, CUSTOMER_ID, "left").select(
        CUSTOMER_ID, F.coalesce("person_id", CUSTOMER_ID).alias("person_id"))
    sizes = person.groupBy("person_id").agg(F.count(F.lit(1)).alias("group_size"))
    return person.join(sizes, "person_id").select(CUSTOMER_ID, "person_id", "group_size")


def loan_type_items(loan_types: F.Column) -> F.Column:
    """Items of a loan-type list: ', and ' read as ', ', split at ', ', trimmed, empties dropped."""
    text = F.regexp_replace(loan_types, ", and ", ", ")
    items = F.transform(F.split(text, ", "), lambda x: F.trim(x))
    return F.filter(items, lambda x: F.length(x) > 0)


def loan_type_mentions(spark: SparkSession, source_dir: str) -> DataFrame:
    """How often each loan type is named across all financial captures."""
    df = canonical_id(raw.read_raw(spark, source_dir, raw.FINANCIALS), loose_id_rule)
    items = df.select(silver_text(CUSTOMER_ID).alias(CUSTOMER_ID),
                      F.coalesce(loan_type_items(F.col("Loan_Types")), F.array()).alias("items"))
    per_row = items.select(
        CUSTOMER_ID, "items", F.explode(F.array_distinct("items")).alias("loan_type"))
    per_row = per_row.withColumn(
        "times", F.size(F.filter("items", lambda x: x == F.col("loan_type"))))
    return per_row.groupBy("loan_type").agg(
        F.sum("times").cast("long").alias("mentions"),
        F.count(F.lit(1)).alias("captures"),
        F.count_distinct(CUSTOMER_ID).alias("customers"),
    )


# Reference SQL (DuckDB, raw tables as views) of the customer views.
SSN_SHARED_CUSTOMERS_SQL = f"""
WITH pairs AS (
  SELECT {SILVER_TEXT_SQL.format(col="Customer_ID")} AS Customer_ID, {SILVER_TEXT_SQL.format(col="SSN")} AS SSN
  FROM feature_attributes
)
SELECT SSN, count(DISTINCT Customer_ID) AS customers, min(Customer_ID) AS first_id
FROM pairs WHERE regexp_full_match(SSN, '[0-9]{{3}}-[0-9]{{2}}-[0-9]{{4}}')
GROUP BY SSN HAVING count(DISTINCT Customer_ID) >= 2
"""

LOAN_TYPE_MENTIONS_SQL = f"""
WITH rows AS (
  SELECT row_number() OVER () AS rid, {SILVER_TEXT_SQL.format(col="Customer_ID")} AS Customer_ID,
         string_split(replace(Loan_Types, ', and ', ', '), ', ') AS parts
  FROM feature_financials WHERE Loan_Types IS NOT NULL
), items AS (
  SELECT rid, Customer_ID, trim(unnest(parts)) AS loan_type FROM rows
)
SELECT loan_type, count(*) AS mentions, count(DISTINCT rid) AS captures, count(DISTINCT Customer_ID) AS customers
FROM items WHERE length(loan_type) > 0 GROUP BY loan_type
"""

CUSTOMER_PROFILE_LATEST_SQL = f"""
WITH inst AS (
  {CUSTOMER_WORST_DPD_SQL}
), attrs AS (
  SELECT {SILVER_TEXT_SQL.format(col="Customer_ID")} AS Customer_ID,
         max({BRONZE_DATE_SQL.format(col="snapshot_date")}) FILTER
           (WHERE day({BRONZE_DATE_SQL.format(col="snapshot_date")}) = 1) AS attributes_date
  FROM feature_attributes GROUP BY 1
), fins AS (
  SELECT {SILVER_TEXT_SQL.format(col="Customer_ID")} AS Customer_ID,
         max({BRONZE_DATE_SQL.format(col="snapshot_date")}) FILTER
           (WHERE day({BRONZE_DATE_SQL.format(col="snapshot_date")}) = 1) AS financials_date
  FROM feature_financials GROUP BY 1
), labels AS (
  SELECT Customer_ID, count(*) AS label_rows, count(*) FILTER (WHERE label = 1) AS bad_labels
  FROM label_store GROUP BY Customer_ID
), base AS (
  SELECT Customer_ID, count(DISTINCT loan_id) AS loans FROM loan_daily GROUP BY Customer_ID
)
SELECT b.Customer_ID, a.attributes_date, f.financials_date, b.loans, i.worst_dpd,
       COALESCE(l.label_rows, 0) AS label_rows, COALESCE(l.bad_labels, 0) AS bad_labels
FROM base b
LEFT JOIN attrs a ON a.Customer_ID = b.Customer_ID
LEFT JOIN fins f ON f.Customer_ID = b.Customer_ID
LEFT JOIN inst i ON i.Customer_ID = b.Customer_ID
LEFT JOIN labels l ON l.Customer_ID = b.Customer_ID
"""
