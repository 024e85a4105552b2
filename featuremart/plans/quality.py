"""Data-quality reports on the raw extracts and the label store.

These jobs answer the questions a data team asks before trusting a run: which
columns have NULLs, how many keys and rows repeat, which rows no snapshot
takes and why, which rows arrived late, which loan and attribute rows break
the extract's own rules, and whether labels point at known loans.  Each report
is a handful of aggregates; none collects rows to the driver.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from featuremart.functions.dates import BRONZE_DATE_SQL, bronze_date, is_month_start, month_list, months_filter, utc_date
from featuremart.functions.numeric import COERCE_NUMERIC_SQL
from featuremart.functions.text import SILVER_TEXT_SQL, silver_text
from featuremart.operators.profile import duplicate_keys, exact_duplicates, label_shares, null_counts
from featuremart.operators.schema import CUSTOMER_ID, SNAPSHOT, canonical_id, find_column, strict_id_rule
from featuremart.plans.bronze import BRONZE_SOURCES, DEFAULT_END, DEFAULT_START, parse_snapshot
from featuremart.plans.silver import clean_features
from featuremart.sources import raw
from featuremart.sources.storage import new_store, stored_table, table_path

SSN_PATTERN = r"^[0-9]{3}-[0-9]{2}-[0-9]{4}\z"


def _union(frames: list[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, frames)


def null_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    """NULL count and share per column of each raw extract and the label store."""
    return _union([null_counts(raw.read_raw(spark, source_dir, s), s) for s in raw.ALL_SOURCES])


def duplicate_key_count(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rows beyond the first per raw ``(Customer_ID, snapshot_date)`` in each table."""
    return _union([duplicate_keys(raw.read_raw(spark, source_dir, s), s) for s in raw.ALL_SOURCES])


def exact_duplicate_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rows that repeat another row in every column, per raw table."""
    return _union([exact_duplicates(raw.read_raw(spark, source_dir, s), s) for s in raw.ALL_SOURCES])


def label_distribution(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rows and percentage per label value over the whole label store."""
    labels = raw.read_raw(spark, source_dir, raw.LABELS)
    return label_shares(labels).orderBy(F.col("label").asc_nulls_first())


def class_balance_by_month(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rows and percentage per label value within each label month."""
    labels = raw.read_raw(spark, source_dir, raw.LABELS)
    return label_shares(labels, [SNAPSHOT])


# Columns each source must carry for the layer jobs to run.
REQUIRED_COLUMNS = {
    raw.LOANS: [CUSTOMER_ID, SNAPSHOT, "installment_num", "due_amt", "overdue_amt"],
    raw.CLICKSTREAM: [CUSTOMER_ID, SNAPSHOT],
    raw.ATTRIBUTES: [CUSTOMER_ID, SNAPSHOT],
    raw.FINANCIALS: [CUSTOMER_ID, SNAPSHOT],
    raw.LABELS: [CUSTOMER_ID, SNAPSHOT, "label", "label_def"],
}


def schema_rows(spark: SparkSession, source_dir: str) -> list[tuple]:
    """``(table, column, present, type, ok)`` for every required column (schemas only)."""
    rows = []
    for source, required in REQUIRED_COLUMNS.items():
        schema = raw.read_raw(spark, source_dir, source).schema
        for name in required:
            found = find_column(schema.names, name)
            dtype = schema[found].dataType.simpleString().lower() if found else None
            rows.append((source, name, found is not None, dtype, found is not None))
    return rows


def schema_validation(spark: SparkSession, source_dir: str) -> DataFrame:
    """Whether each source has the columns the layer jobs need, with their types."""
    return spark.createDataFrame(
        schema_rows(spark, source_dir),
        "table_name string, column_name string, present boolean, data_type string, ok boolean",
    )


def require_sources(spark: SparkSession, source_dir: str) -> None:
    """Stop before any write when a source lacks a required column."""
    missing = [(t, c) for t, c, present, _, _ in schema_rows(spark, source_dir) if not present]
    if missing:
        raise ValueError(f"sources lack required columns: {missing}")


def rejected_rows(spark: SparkSession, source_dir: str, months) -> DataFrame:
    """Raw rows no requested month takes, with source, raw date text and reason."""
    frames = []
    for source in raw.SNAPSHOT_SOURCES:
        df = raw.read_raw(spark, source_dir, source)
        text = F.col(SNAPSHOT).cast("string")
        parsed = bronze_date(text)
        reason = (
            F.when(text.isNull(), "null_date")
            .when(parsed.isNull(), "unparsed")
            .when(~is_month_start(parsed), "not_first_of_month")
            .otherwise("outside_range")
        )
        kept = months_filter(parsed, months)
        frames.append(
            df.where(~F.coalesce(kept, F.lit(False))).select(
                F.lit(source).alias("source_table"),
                text.alias("raw_snapshot_date"),
                reason.alias("reason"),
                F.to_json(F.struct(*df.columns)).alias("raw_row"),
            )
        )
    return _union(frames)


def rejected_rows_quarantine(spark: SparkSession, source_dir: str, start: str = DEFAULT_START,
                             end: str = DEFAULT_END, store: str | None = None) -> DataFrame:
    """Write rejected raw rows to a quarantine table and count them by source, text and reason."""
    store = store or new_store(spark, "quarantine")
    rejected = rejected_rows(spark, source_dir, month_list(start, end))
    path = table_path(store, "quarantine", "rejected_rows")
    rejected.write.mode("overwrite").partitionBy("source_table").parquet(path)
    stored = stored_table(spark, path, rejected.schema)
    return stored.groupBy("source_table", "raw_snapshot_date", "reason").agg(
        F.count(F.lit(1)).alias("rows")
    ).select("source_table", "raw_snapshot_date", "reason", "rows")


def late_arrivals(spark: SparkSession, source_dir: str, lag_days: int = 7) -> DataFrame:
    """Per source and snapshot month: rows ingested more than ``lag_days`` after the month."""
    frames = []
    for source in (raw.LOANS, raw.CLICKSTREAM):
        df = raw.read_raw(spark, source_dir, source)
        month = bronze_date(SNAPSHOT)
        delay = F.datediff(utc_date(F.col("ingested_at")), month)
        frames.append(
            df.select(month.alias(SNAPSHOT), delay.alias("delay"), "ingested_at")
            .where(is_month_start(SNAPSHOT) & (F.col("delay") > lag_days))
            .groupBy(SNAPSHOT).agg(
                F.count(F.lit(1)).alias("late_rows"),
                F.max("delay").cast("int").alias("max_delay_days"),
                F.min("ingested_at").alias("first_late_at"),
            )
            .select(F.lit(source).alias("source_table"), SNAPSHOT, "late_rows", "max_delay_days",
                    "first_late_at")
        )
    return _union(frames)


def loan_rule_violations(loans: DataFrame) -> DataFrame:
    """Raw loan rows paired with each accounting rule they break (one row per pair)."""
    month = bronze_date(SNAPSHOT)
    start = bronze_date("loan_start_date")
    due, paid, overdue = F.col("due_amt"), F.col("paid_amt"), F.col("overdue_amt")
    rules = [
        ("null_amount", due.isNull() | paid.isNull() | overdue.isNull()),
        ("negative_overdue", overdue < 0),
        ("arrears_without_due", (overdue > 0) & (due.isNull() | (due <= 0))),
        ("beyond_tenure", F.col("installment_num") > F.col("tenure")),
        ("bad_snapshot_date", ~F.coalesce(is_month_start(month), F.lit(False))),
        ("month_mismatch", is_month_start(month)
         & (month != F.add_months(start, F.col("installment_num")))),
    ]
    broken = F.filter(
        F.array(*[F.when(F.coalesce(cond, F.lit(False)), F.lit(name)) for name, cond in rules]),
        lambda r: r.isNotNull(),
    )
    return loans.select("*", F.explode(broken).alias("rule"))


def loan_validation(spark: SparkSession, source_dir: str, store: str | None = None) -> DataFrame:
    """Write rule-breaking loan rows to a quarantine table and count them per rule."""
    store = store or new_store(spark, "quarantine")
    violations = loan_rule_violations(raw.read_raw(spark, source_dir, raw.LOANS))
    path = table_path(store, "quarantine", "loan_rule_violations")
    violations.write.mode("overwrite").partitionBy("rule").parquet(path)
    return stored_table(spark, path, violations.schema).groupBy("rule").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct("loan_id").alias("loans"),
    )


def cleaned_attributes(spark: SparkSession, source_dir: str) -> DataFrame:
    """All raw attribute rows, cleaned and typed as in silver, not de-duplicated."""
    df = canonical_id(raw.read_raw(spark, source_dir, raw.ATTRIBUTES), strict_id_rule)
    return clean_features(df, raw.ATTRIBUTES)


def attribute_validation(spark: SparkSession, source_dir: str) -> DataFrame:
    """Attribute captures with impossible or malformed cleaned values, per rule."""
    df = cleaned_attributes(spark, source_dir)
    age = F.col("Age")
    rules = [
        ("age_missing", age.isNull()),
        ("age_impossible", (age < 0) | (age > 120)),
        ("ssn_malformed", ~F.col("SSN").rlike(SSN_PATTERN)),
        ("occupation_missing", F.col("Occupation").isNull()),
        ("name_missing", F.col("Name").isNull()),
    ]
    broken = F.filter(
        F.array(*[F.when(F.coalesce(cond, F.lit(False)), F.lit(name)) for name, cond in rules]),
        lambda r: r.isNotNull(),
    )
    return (
        df.select(CUSTOMER_ID, F.explode(broken).alias("rule"))
        .groupBy("rule").agg(
            F.count(F.lit(1)).alias("rows"),
            F.count_distinct(CUSTOMER_ID).alias("customers"),
        )
    )


def label_loan_integrity(spark: SparkSession, source_dir: str) -> DataFrame:
    """Label rows whose loan is unknown, belongs to another borrower or started another month."""
    labels = raw.read_raw(spark, source_dir, raw.LABELS)
    loans = raw.read_raw(spark, source_dir, raw.LOANS)
    known = loans.select("loan_id").distinct().withColumn("__known", F.lit(True))
    owners = loans.select("loan_id", CUSTOMER_ID).distinct().withColumn("__owner", F.lit(True))
    starts = (
        loans.select("loan_id", bronze_date("loan_start_date").alias(SNAPSHOT))
        .where(F.col(SNAPSHOT).isNotNull()).distinct().withColumn("__start", F.lit(True))
    )
    checked = (
        labels.select("loan_id", CUSTOMER_ID, F.col(SNAPSHOT).cast("date").alias(SNAPSHOT))
        .join(known, "loan_id", "left")
        .join(owners, ["loan_id", CUSTOMER_ID], "left")
        .join(starts, ["loan_id", SNAPSHOT], "left")
    )
    exists = F.col("__known").isNotNull()
    rules = [
        ("unknown_loan", ~exists),
        ("customer_mismatch", exists & F.col("__owner").isNull()),
        ("start_mismatch", exists & F.col("__start").isNull()),
    ]
    broken = F.filter(F.array(*[F.when(cond, F.lit(name)) for name, cond in rules]),
                      lambda r: r.isNotNull())
    return checked.select(F.explode(broken).alias("rule")).groupBy("rule").agg(
        F.count(F.lit(1)).alias("rows"))


def cleaned_ids(spark: SparkSession, source_dir: str) -> DataFrame:
    """Raw customer ID texts of the three feature tables with row counts and cleaned value."""
    frames = [
        canonical_id(raw.read_raw(spark, source_dir, s), BRONZE_SOURCES[s].id_rule)
        .select(F.col(CUSTOMER_ID).alias("raw_id"))
        for s in raw.FEATURE_SOURCES
    ]
    counted = _union(frames).groupBy("raw_id").agg(F.count(F.lit(1)).alias("rows"))
    return counted.withColumn("cleaned_id", silver_text("raw_id"))


def id_collisions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Raw customer IDs that cleansing merges with differently written IDs."""
    ids = cleaned_ids(spark, source_dir).where(F.col("raw_id").isNotNull())
    spellings = F.count(F.lit(1)).over(Window.partitionBy("cleaned_id"))
    return (
        ids.withColumn("__spellings", spellings)
        .where(F.col("__spellings") > 1)
        .select("raw_id", "cleaned_id", "rows")
    )


def conflicting_duplicates(spark: SparkSession, source_dir: str, start: str = DEFAULT_START,
                           end: str = DEFAULT_END) -> DataFrame:
    """Customer-months where a feature table holds different cleaned rows."""
    months = month_list(start, end)
    frames = []
    for source in raw.FEATURE_SOURCES:
        bronze = parse_snapshot(raw.read_raw(spark, source_dir, source), source)
        cleaned = clean_features(bronze.where(months_filter(SNAPSHOT, months)), source)
        per_row = cleaned.groupBy(*cleaned.columns).agg(F.count(F.lit(1)).alias("__copies"))
        frames.append(
            per_row.groupBy(CUSTOMER_ID, SNAPSHOT).agg(
                F.sum("__copies").cast("long").alias("rows"),
                F.count(F.lit(1)).alias("distinct_rows"),
            ).where(F.col("distinct_rows") > 1)
            .select(F.lit(source).alias("table_name"), CUSTOMER_ID, SNAPSHOT, "rows", "distinct_rows")
        )
    return _union(frames)


def clickstream_gaps(spark: SparkSession, source_dir: str) -> DataFrame:
    """Customers whose clickstream skips months between their first and last snapshot."""
    df = raw.read_raw(spark, source_dir, raw.CLICKSTREAM)
    rows = df.select(
        silver_text(CUSTOMER_ID).alias(CUSTOMER_ID), bronze_date(SNAPSHOT).alias(SNAPSHOT)
    ).where(F.col(CUSTOMER_ID).isNotNull() & is_month_start(SNAPSHOT))
    per_customer = rows.groupBy(CUSTOMER_ID).agg(
        F.min(SNAPSHOT).alias("first_month"),
        F.max(SNAPSHOT).alias("last_month"),
        F.count_distinct(SNAPSHOT).alias("months_present"),
    )
    span = F.months_between("last_month", "first_month").cast("long") + 1
    return (
        per_customer.withColumn("missing_months", span - F.col("months_present"))
        .where(F.col("missing_months") > 0)
    )


# Reference SQL (DuckDB, raw tables as views) of the quality reports.
LABEL_DISTRIBUTION_SQL = """
SELECT label, count(*) AS rows, round(100.0 * count(*) / sum(count(*)) OVER (), 2) AS pct
FROM label_store GROUP BY label ORDER BY label NULLS FIRST
"""

CLASS_BALANCE_BY_MONTH_SQL = """
SELECT snapshot_date, label, count(*) AS rows,
       round(100.0 * count(*) / sum(count(*)) OVER (PARTITION BY snapshot_date), 2) AS pct
FROM label_store GROUP BY snapshot_date, label
"""

DUPLICATE_KEY_COUNT_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, count(*) AS rows, "
    f"(SELECT count(*) FROM (SELECT DISTINCT Customer_ID, snapshot_date FROM {t})) AS distinct_keys, "
    f"count(*) - (SELECT count(*) FROM (SELECT DISTINCT Customer_ID, snapshot_date FROM {t})) AS duplicate_keys "
    f"FROM {t}"
    for t in raw.ALL_SOURCES
)

EXACT_DUPLICATE_ROWS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, count(*) AS rows, "
    f"(SELECT count(*) FROM (SELECT DISTINCT * FROM {t})) AS distinct_rows, "
    f"count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM {t})) AS duplicate_rows FROM {t}"
    for t in raw.ALL_SOURCES
)

LATE_ARRIVALS_SQL = "\nUNION ALL\n".join(
    f"""SELECT '{t}' AS source_table, snap AS snapshot_date, count(*) AS late_rows,
       CAST(max(delay) AS INTEGER) AS max_delay_days, min(ingested_at) AS first_late_at
FROM (SELECT {BRONZE_DATE_SQL.format(col="snapshot_date")} AS snap, ingested_at,
             date_diff('day', {BRONZE_DATE_SQL.format(col="snapshot_date")},
                       DATE '1970-01-01' + CAST(floor(epoch(ingested_at) / 86400) AS INTEGER)) AS delay
      FROM {t})
WHERE day(snap) = 1 AND delay > 7 GROUP BY snap"""
    for t in (raw.LOANS, raw.CLICKSTREAM)
)

REJECTED_ROWS_QUARANTINE_SQL = "\nUNION ALL\n".join(
    f"""SELECT '{t}' AS source_table, snapshot_date AS raw_snapshot_date,
       CASE WHEN snapshot_date IS NULL THEN 'null_date' WHEN snap IS NULL THEN 'unparsed'
            WHEN day(snap) <> 1 THEN 'not_first_of_month' ELSE 'outside_range' END AS reason,
       count(*) AS rows
FROM (SELECT snapshot_date, {BRONZE_DATE_SQL.format(col="snapshot_date")} AS snap FROM {t})
WHERE snap IS NULL OR day(snap) <> 1 OR snap < DATE '2023-01-01' OR snap > DATE '2023-12-01'
GROUP BY ALL"""
    for t in raw.SNAPSHOT_SOURCES
)

LABEL_LOAN_INTEGRITY_SQL = f"""
WITH loans AS (SELECT DISTINCT loan_id FROM loan_daily),
owners AS (SELECT DISTINCT loan_id, Customer_ID FROM loan_daily),
starts AS (SELECT DISTINCT loan_id, {BRONZE_DATE_SQL.format(col="loan_start_date")} AS start FROM loan_daily),
checked AS (
  SELECT l.loan_id IN (SELECT loan_id FROM loans) AS known,
         EXISTS (SELECT 1 FROM owners o WHERE o.loan_id = l.loan_id AND o.Customer_ID = l.Customer_ID) AS owner,
         EXISTS (SELECT 1 FROM starts s WHERE s.loan_id = l.loan_id AND s.start = l.snapshot_date) AS started
  FROM label_store l
), rules AS (
  SELECT 'unknown_loan' AS rule FROM checked WHERE NOT known
  UNION ALL SELECT 'customer_mismatch' FROM checked WHERE known AND NOT owner
  UNION ALL SELECT 'start_mismatch' FROM checked WHERE known AND NOT started
)
SELECT rule, count(*) AS rows FROM rules GROUP BY rule
"""

CLICKSTREAM_GAPS_SQL = f"""
WITH rows AS (
  SELECT {SILVER_TEXT_SQL.format(col="Customer_ID")} AS Customer_ID,
         {BRONZE_DATE_SQL.format(col="snapshot_date")} AS snap
  FROM feature_clickstream
), per AS (
  SELECT Customer_ID, min(snap) AS first_month, max(snap) AS last_month, count(DISTINCT snap) AS months_present
  FROM rows WHERE Customer_ID IS NOT NULL AND day(snap) = 1 GROUP BY Customer_ID
)
SELECT *, date_diff('month', first_month, last_month) + 1 - months_present AS missing_months
FROM per WHERE date_diff('month', first_month, last_month) + 1 - months_present > 0
"""

SSN_PATTERN_SQL = "[0-9]{3}-[0-9]{2}-[0-9]{4}"

ID_COLLISIONS_SQL = f"""
WITH ids AS (
  SELECT Customer_ID AS raw_id FROM feature_clickstream
  UNION ALL SELECT Customer_ID FROM feature_attributes
  UNION ALL SELECT Customer_ID FROM feature_financials
), counted AS (
  SELECT raw_id, count(*) AS rows, {SILVER_TEXT_SQL.format(col="raw_id")} AS cleaned_id
  FROM ids WHERE raw_id IS NOT NULL GROUP BY raw_id
)
SELECT raw_id, cleaned_id, rows FROM counted
WHERE cleaned_id IS NOT DISTINCT FROM cleaned_id
  AND count(*) OVER (PARTITION BY cleaned_id) > 1
""".replace("WHERE cleaned_id IS NOT DISTINCT FROM cleaned_id\n  AND count(*) OVER (PARTITION BY cleaned_id) > 1",
            "QUALIFY count(*) OVER (PARTITION BY cleaned_id) > 1")

ATTRIBUTE_VALIDATION_SQL = f"""
WITH a AS (
  SELECT {SILVER_TEXT_SQL.format(col="Customer_ID")} AS Customer_ID,
         {COERCE_NUMERIC_SQL.format(col=SILVER_TEXT_SQL.format(col="Age"))} AS Age,
         {SILVER_TEXT_SQL.format(col="SSN")} AS SSN,
         {SILVER_TEXT_SQL.format(col="Occupation")} AS Occupation,
         {SILVER_TEXT_SQL.format(col="Name")} AS Name
  FROM feature_attributes
), rules AS (
  SELECT 'age_missing' AS rule, Customer_ID FROM a WHERE Age IS NULL
  UNION ALL SELECT 'age_impossible', Customer_ID FROM a WHERE Age < 0 OR Age > 120
  UNION ALL SELECT 'ssn_malformed', Customer_ID FROM a
    WHERE NOT regexp_full_match(SSN, '[0-9]{{3}}-[0-9]{{2}}-[0-9]{{4}}')
  UNION ALL SELECT 'occupation_missing', Customer_ID FROM a WHERE Occupation IS NULL
  UNION ALL SELECT 'name_missing', Customer_ID FROM a WHERE Name IS NULL
)
SELECT rule, count(*) AS rows, count(DISTINCT Customer_ID) AS customers FROM rules GROUP BY rule
"""

# Columns of the raw tables in schema order, for the NULL profile reference SQL.
RAW_COLUMNS = {
    raw.LOANS: ["loan_id", "Customer_ID", "loan_start_date", "tenure", "installment_num", "loan_amt", "due_amt",
                "paid_amt", "overdue_amt", "balance", "snapshot_date", "ingested_at"],
    raw.CLICKSTREAM: ["Customer_ID", *[f"fe_{i}" for i in range(1, 21)], "snapshot_date", "ingested_at"],
    raw.ATTRIBUTES: ["Customer_ID", "Name", "Age", "SSN", "Occupation", "Segment", "Language", "snapshot_date"],
    raw.FINANCIALS: ["Customer_ID", "Annual_Income", "Monthly_Balance", "Interest_Rate", "Num_Loans",
                     "Loan_Types", "Outstanding_Debt", "Credit_Utilization_Ratio", "Delayed_Payment_Count",
                     "Credit_Limit", "Credit_Mix", "Payment_Behaviour", "snapshot_date"],
    raw.LABELS: ["Customer_ID", "loan_id", "snapshot_date", "label", "label_def"],
}

NULL_PROFILE_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, '{c}' AS column_name, {i + 1} AS position, "
    f"count(*) FILTER (WHERE {c} IS NULL) AS null_count, "
    f"round(100.0 * count(*) FILTER (WHERE {c} IS NULL) / count(*), 2) AS null_pct "
    f"FROM {t} HAVING count(*) FILTER (WHERE {c} IS NULL) > 0"
    for t, cols in RAW_COLUMNS.items() for i, c in enumerate(cols)
)


def _cleaned_feature_sql(table: str, numeric: list[str], typed: list[str]) -> str:
    cols = []
    for c in RAW_COLUMNS[table]:
        if c == "snapshot_date":
            cols.append(f"{BRONZE_DATE_SQL.format(col=c)} AS {c}")
        elif c in numeric:
            cols.append(f"{COERCE_NUMERIC_SQL.format(col=SILVER_TEXT_SQL.format(col=c))} AS {c}")
        elif c in typed:
            cols.append(c)
        else:
            cols.append(f"{SILVER_TEXT_SQL.format(col=c)} AS {c}")
    return f"SELECT {', '.join(cols)} FROM {table}"


_CLEANED_FEATURES = {
    raw.CLICKSTREAM: _cleaned_feature_sql(raw.CLICKSTREAM, [f"fe_{i}" for i in range(1, 21)], ["ingested_at"]),
    raw.ATTRIBUTES: _cleaned_feature_sql(raw.ATTRIBUTES, ["Age", "Language"], []),
    raw.FINANCIALS: _cleaned_feature_sql(
        raw.FINANCIALS, ["Annual_Income", "Monthly_Balance", "Interest_Rate", "Delayed_Payment_Count", "Credit_Limit"],
        ["Credit_Utilization_Ratio"]),
}

CONFLICTING_DUPLICATES_SQL = "\nUNION ALL\n".join(
    f"""SELECT '{t}' AS table_name, Customer_ID, snapshot_date, sum(copies) AS rows, count(*) AS distinct_rows
FROM (SELECT *, count(*) AS copies FROM ({sql}) c
      WHERE snapshot_date BETWEEN DATE '2023-01-01' AND DATE '2023-12-01' AND day(snapshot_date) = 1
      GROUP BY ALL) d
GROUP BY Customer_ID, snapshot_date HAVING count(*) > 1"""
    for t, sql in _CLEANED_FEATURES.items()
)
