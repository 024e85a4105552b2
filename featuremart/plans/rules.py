"""Rule reports: what each cleansing rule makes of the raw values.

Each report lists the distinct raw texts of the relevant columns next to what
a rule makes of them, so data owners can review the rules against their data.
The rule is evaluated once per distinct text: the raw column is first reduced
to distinct values with occurrence counts (pre-aggregated in every map task),
and only then parsed or cleaned.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from featuremart.functions.dates import BRONZE_DATE_SQL, SILVER_DATE_SQL, bronze_date, silver_date
from featuremart.functions.numeric import COERCE_NUMERIC_SQL as COERCE_NUMERIC_RULE_SQL
from featuremart.functions.numeric import coerce_numeric
from featuremart.functions.text import CLEAN_TEXT_SQL as CLEAN_TEXT_RULE_SQL
from featuremart.functions.text import CLEAN_UNDERSCORES_SQL as CLEAN_UNDERSCORES_RULE_SQL
from featuremart.functions.text import clean_text as clean_text_rule
from featuremart.functions.text import clean_underscores as clean_underscores_rule
from featuremart.operators.schema import SNAPSHOT
from featuremart.sources import raw


def snapshot_texts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Distinct non-NULL raw ``snapshot_date`` texts of the four extracts with counts."""
    parts = [
        raw.read_raw(spark, source_dir, s).select(F.col(SNAPSHOT).cast("string").alias("raw_text"))
        for s in raw.SNAPSHOT_SOURCES
    ]
    union = reduce(DataFrame.unionByName, parts)
    return (
        union.where(F.col("raw_text").isNotNull())
        .groupBy("raw_text").agg(F.count(F.lit(1)).alias("rows"))
    )


def normalize_dates(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each distinct raw snapshot date text with the date the ingest rule gives it."""
    texts = snapshot_texts(spark, source_dir)
    return texts.select("raw_text", bronze_date("raw_text").alias("parsed"), "rows")


def coerce_dates(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each distinct raw snapshot date text with the date the strict rule gives it."""
    texts = snapshot_texts(spark, source_dir)
    return texts.select("raw_text", silver_date("raw_text").alias("parsed"), "rows")


def clean_text(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each distinct raw customer name with its cleaned text."""
    names = (
        raw.read_raw(spark, source_dir, raw.ATTRIBUTES)
        .select(F.col("Name").alias("raw_text"))
        .where(F.col("raw_text").isNotNull())
        .distinct()
    )
    return names.select("raw_text", clean_text_rule("raw_text").alias("cleaned"))


def _distinct_values(df: DataFrame, columns: list[str]) -> DataFrame:
    """Distinct non-NULL ``(column_name, raw_text)`` pairs of ``columns``."""
    stacked = df.select(
        F.explode(F.array(*[
            F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("raw_text"))
            for c in columns
        ])).alias("v")
    ).select("v.column_name", "v.raw_text")
    return stacked.where(F.col("raw_text").isNotNull()).distinct()


def clean_underscores(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each distinct raw occupation, segment and age text with the underscore rule's result."""
    values = _distinct_values(raw.read_raw(spark, source_dir, raw.ATTRIBUTES), ["Occupation", "Segment", "Age"])
    return values.select("column_name", "raw_text", clean_underscores_rule("raw_text").alias("cleaned"))


# Financial columns whose text the numeric coercion report covers.
COERCED_FINANCIAL_COLUMNS = ["Annual_Income", "Monthly_Balance", "Interest_Rate",
                             "Delayed_Payment_Count", "Credit_Limit"]


def coerce_numeric_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each distinct raw amount, rate and count text with the number coercion reads."""
    values = _distinct_values(raw.read_raw(spark, source_dir, raw.FINANCIALS), COERCED_FINANCIAL_COLUMNS)
    return values.select("column_name", "raw_text", coerce_numeric("raw_text").alias("value"))


_SNAPSHOT_TEXTS_SQL = """
WITH texts AS (
  SELECT snapshot_date AS raw_text FROM loan_daily
  UNION ALL SELECT snapshot_date FROM feature_clickstream
  UNION ALL SELECT snapshot_date FROM feature_attributes
  UNION ALL SELECT snapshot_date FROM feature_financials
)
"""

# Reference SQL (DuckDB, raw tables as views) of the rule reports.
NORMALIZE_DATES_SQL = _SNAPSHOT_TEXTS_SQL + f"""
SELECT raw_text, {BRONZE_DATE_SQL.format(col="raw_text")} AS parsed, count(*) AS rows
FROM texts WHERE raw_text IS NOT NULL GROUP BY raw_text
"""

COERCE_DATES_SQL = _SNAPSHOT_TEXTS_SQL + f"""
SELECT raw_text, {SILVER_DATE_SQL.format(col="raw_text")} AS parsed, count(*) AS rows
FROM texts WHERE raw_text IS NOT NULL GROUP BY raw_text
"""

CLEAN_TEXT_SQL = f"""
SELECT raw_text, {CLEAN_TEXT_RULE_SQL.format(col="raw_text")} AS cleaned
FROM (SELECT DISTINCT Name AS raw_text FROM feature_attributes WHERE Name IS NOT NULL)
"""

CLEAN_UNDERSCORES_SQL = f"""
WITH v AS (
  SELECT DISTINCT 'Occupation' AS column_name, Occupation AS raw_text FROM feature_attributes
  UNION SELECT DISTINCT 'Segment', Segment FROM feature_attributes
  UNION SELECT DISTINCT 'Age', Age FROM feature_attributes
)
SELECT column_name, raw_text, {CLEAN_UNDERSCORES_RULE_SQL.format(col="raw_text")} AS cleaned
FROM v WHERE raw_text IS NOT NULL
"""

COERCE_NUMERIC_SQL = "WITH v AS (\n" + "\n  UNION ".join(
    f"SELECT DISTINCT '{c}' AS column_name, {c} AS raw_text FROM feature_financials"
    for c in COERCED_FINANCIAL_COLUMNS
) + f"""
)
SELECT column_name, raw_text, {COERCE_NUMERIC_RULE_SQL.format(col="raw_text")} AS value
FROM v WHERE raw_text IS NOT NULL
"""
