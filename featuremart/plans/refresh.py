"""Keep the monthly loan-book summary current from changed loan rows alone.

The store holds two small tables next to each other:

* a *ledger* with what each instalment adds to its month: a changed instalment
  takes its old entry back (sign -1) and adds the new one (sign +1), so sums
  over the ledger are always those of the current rows;
* the *summary*, one row per month and version; the latest version counts.

A refresh reads the changed rows, looks their instalments up in the ledger and
adds the differences to the summary.  Whether a loan or customer is new to a
month, or gone from it, is counted in the ledger for the moved ones only.  The
raw extract is never read again, and months without changes keep their rows.

Every change carries a revision.  An instalment keeps its highest one, and on
equal revisions a withdrawal, then the greater entry.  So neither order nor
repetition of changes nor their split into batches alters the result, and a
change may come before the row that it corrects.

A refresh is complete once its summary version is written.  One that stopped
earlier leaves ledger entries of an unpublished version, which nobody reads and
the next refresh replaces.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from featuremart.functions.dates import bronze_date, is_month_start, months_filter
from featuremart.operators.schema import CUSTOMER_ID, SNAPSHOT
from featuremart.plans.portfolio import INSTALMENT_KEY, with_loan_delinquency
from featuremart.sources.storage import stored_table, table_path

ENTRY = ["revision", "withdrawn", SNAPSHOT, CUSTOMER_ID, "balance", "overdue", "past_due"]
LEDGER_SCHEMA = (
    "loan_id string, installment_num int, sign int, revision int, withdrawn boolean, Customer_ID string, "
    "balance decimal(24,6), overdue decimal(24,6), past_due boolean, version int, snapshot_date date"
)
# What a month's rows add up to; "known" counts rows with an amount, since a sum over none is NULL.
TOTALS = ["rows", "loans", "customers", "loans_past_due", "balance_known", "overdue_known"]
AMOUNTS = ["balance", "overdue"]
SUMMARY_SCHEMA = (
    f"snapshot_date date, {', '.join(f'{c} bigint' for c in TOTALS)}, "
    f"{', '.join(f'{c} decimal(34,6)' for c in AMOUNTS)}, version int"
)


def _versions(spark: SparkSession, store: str, name: str, schema: str) -> DataFrame:
    """All versions of a table of the store; empty before the first one."""
    return stored_table(spark, table_path(store, "loan_book", name), schema)


def _entries(changes: DataFrame) -> DataFrame:
    """The winning entry of each changed instalment."""
    counted = ~F.col("withdrawn") & is_month_start(SNAPSHOT)
    rows = with_loan_delinquency(changes.withColumn(SNAPSHOT, bronze_date(SNAPSHOT)))
    only = lambda c: F.when(counted, c)
    entry = F.struct(
        F.col("revision").cast("int").alias("revision"), F.col("withdrawn").alias("withdrawn"),
        only(F.col(SNAPSHOT)).alias(SNAPSHOT), only(F.col(CUSTOMER_ID)).alias(CUSTOMER_ID),
        only(F.col("balance").try_cast("decimal(24,6)")).alias("balance"),
        only(F.col("overdue_amt").try_cast("decimal(24,6)")).alias("overdue"),
        only(F.coalesce(F.col("dpd") > 0, F.lit(False))).alias("past_due"),
    )
    return rows.groupBy(*INSTALMENT_KEY).agg(F.max(entry).alias("new"))


def _members(ledger: DataFrame) -> DataFrame:
    """Loans and customers of the entries, with how many rows each has in a month."""
    late = F.when(F.col("past_due"), F.col("sign")).otherwise(0)
    member = F.explode(F.array(
        F.struct(F.lit("loan").alias("kind"), F.col("loan_id").alias("id"), late.alias("late")),
        F.struct(F.lit("customer").alias("kind"), F.col(CUSTOMER_ID).alias("id"), F.lit(0).alias("late")),
    ))
    return ledger.where(F.col(SNAPSHOT).isNotNull()).select(SNAPSHOT, "sign", member.alias("m")).where(
        F.col("m.id").isNotNull()).groupBy(SNAPSHOT, "m.kind", "m.id").agg(
        F.sum("sign").alias("rows"), F.sum("m.late").alias("late"))


def _summary_changes(moves: DataFrame, before: DataFrame) -> DataFrame:
    """By how much each month's totals change; ``before`` is the ledger without the moves."""
    moved = _members(moves)
    held = _members(before).select(SNAPSHOT, "kind", "id", F.col("rows").alias("had"), F.col("late").alias("had_late"))
    both = moved.join(held, [SNAPSHOT, "kind", "id"], "left").na.fill(0, ["had", "had_late"])
    step = lambda had, more: (F.col(had) + F.col(more) > 0).cast("int") - (F.col(had) > 0).cast("int")
    of = lambda kind, value: F.sum(F.when(F.col("kind") == kind, value).otherwise(0)).alias(
        {"loan": "loans", "customer": "customers"}[kind])
    ids = both.groupBy(SNAPSHOT).agg(
        of("loan", step("had", "rows")), of("customer", step("had", "rows")),
        F.sum(step("had_late", "late")).alias("loans_past_due"))
    signed = lambda c: F.sum(F.when(F.col("sign") > 0, F.col(c)).otherwise(-F.col(c)))
    amounts = moves.where(F.col(SNAPSHOT).isNotNull()).groupBy(SNAPSHOT).agg(
        F.sum("sign").alias("rows"),
        *[F.sum(F.when(F.col(c).isNotNull(), F.col("sign")).otherwise(0)).alias(f"{c}_known") for c in AMOUNTS],
        *[F.coalesce(signed(c), F.lit(0)).alias(c) for c in AMOUNTS])
    return amounts.join(ids, SNAPSHOT)


def _latest(summary: DataFrame) -> DataFrame:
    """Each month's row of the latest version."""
    columns = [*TOTALS, *AMOUNTS]
    return summary.groupBy(SNAPSHOT).agg(F.max_by(F.struct(*columns), "version").alias("r")).select(SNAPSHOT, "r.*")


def refresh_summary(spark: SparkSession, changes: DataFrame, store: str) -> list:
    """Apply changed loan rows to the summary in ``store``; return the months that changed.

    ``changes`` has the columns of the loan extract, the row as it is after the
    change, ``revision`` and ``withdrawn``.  The first refresh of a store builds
    the summary: give it all rows.
    """
    summary = _versions(spark, store, "summary", SUMMARY_SCHEMA)
    published = summary.agg(F.max("version")).first()[0]
    version = 0 if published is None else published + 1
    ledger = _versions(spark, store, "ledger", LEDGER_SCHEMA).where(F.col("version") < version)

    new = _entries(changes)
    held = ledger.where(F.col("sign") > 0).join(new.select(*INSTALMENT_KEY), INSTALMENT_KEY, "left_semi").groupBy(
        *INSTALMENT_KEY).agg(F.max(F.struct(*ENTRY)).alias("old"))
    changed = new.join(held, INSTALMENT_KEY, "left").where(F.col("old").isNull() | (F.col("new") > F.col("old")))
    signed = F.explode(F.array(F.struct(F.lit(-1).alias("sign"), F.col("old").alias("e")),
                               F.struct(F.lit(1).alias("sign"), F.col("new").alias("e"))))
    moves = changed.select(*INSTALMENT_KEY, signed.alias("s")).where(F.col("s.e").isNotNull()).select(
        *INSTALMENT_KEY, "s.sign", "s.e.*")
    path = table_path(store, "loan_book", "ledger")
    moves.hint("rebalance", SNAPSHOT).write.mode("overwrite").partitionBy(SNAPSHOT).parquet(f"{path}/version={version}")

    written = _versions(spark, store, "ledger", LEDGER_SCHEMA).where(F.col("version") == version)
    months = sorted(r[SNAPSHOT] for r in written.select(SNAPSHOT).distinct().collect() if r[SNAPSHOT])
    if not months and written.isEmpty():
        return []
    steps = _summary_changes(written, ledger.where(months_filter(SNAPSHOT, months)))
    columns = [SNAPSHOT, *TOTALS, *AMOUNTS]
    current = _latest(summary.where(months_filter(SNAPSHOT, months)))
    totals = current.select(*columns).unionByName(steps.select(*columns)).groupBy(SNAPSHOT).agg(
        *[F.sum(c).cast("bigint").alias(c) for c in TOTALS], *[F.sum(c).cast("decimal(34,6)").alias(c) for c in AMOUNTS])
    totals.coalesce(1).write.mode("overwrite").parquet(f"{table_path(store, 'loan_book', 'summary')}/version={version}")
    return months


def stored_summary(spark: SparkSession, store: str) -> DataFrame:
    """The current summary: loans, customers, balances and arrears of every month with rows."""
    latest = _latest(_versions(spark, store, "summary", SUMMARY_SCHEMA)).where(F.col("rows") > 0)
    total = lambda c: F.when(F.col(f"{c}_known") > 0, F.round(c, 2).cast("double")).alias(f"total_{c}")
    return latest.select(SNAPSHOT, "loans", "customers", *[total(c) for c in AMOUNTS], "loans_past_due",
                         F.try_divide("loans_past_due", "loans").alias("past_due_rate"))
