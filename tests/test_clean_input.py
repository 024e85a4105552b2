"""Jobs on extracts with nothing to report, or with a single NULL or absurd value."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from featuremart.functions.dates import utc_instant
from featuremart.operators.schema import canonical_date_column
from featuremart.plans import features, merge, portfolio, quality, reports, silver
from featuremart.sources import raw
from featuremart.sources.delimited import read_csv_extract, write_csv_extract
from featuremart.streaming import alerts

LOAN = ("LN1", "C1", "2023-01-01", 10, 1, 100.0, 10.0, 10.0, 0.0, 90.0, "2023-02-01", dt.datetime(2023, 2, 2))


@pytest.fixture
def loans(spark, sf_small):
    schema = raw.read_raw(spark, sf_small, raw.LOANS).schema
    names = ["loan_id", "Customer_ID", "loan_start_date", "tenure", "installment_num", "loan_amt", "due_amt", "paid_amt",
             "overdue_amt", "balance", "snapshot_date", "ingested_at"]

    def make(*changes: dict):
        rows = [dict(zip(names, LOAN)) | change for change in changes]
        folder = tempfile.mkdtemp(prefix="loans-")
        spark.createDataFrame([tuple(r[c] for c in schema.names) for r in rows], schema).write.parquet(raw.raw_path(folder, raw.LOANS))
        return folder

    return make


def test_nothing_broken_gives_no_rows(spark, loans, sf_small):
    folder = loans({})
    assert quality.loan_validation(spark, folder).count() == 0
    for source in raw.FEATURE_SOURCES:
        raw.read_raw(spark, sf_small, source).where("false").write.parquet(raw.raw_path(folder, source))
    assert quality.rejected_rows_quarantine(spark, folder, "2023-01-01", "2023-03-01").count() == 0
    out = tempfile.mkdtemp(prefix="alerts-")
    schema = raw.read_raw(spark, folder, raw.LOANS).schema
    found = alerts.dpd_alert_stream(spark, raw.raw_path(folder, raw.LOANS), out, os.path.join(out, "checkpoint"), schema)
    assert found.count() == 0


def test_absurd_arrears_have_no_first_missed_date(spark, loans):
    found = portfolio.loan_delinquency(spark, loans({"overdue_amt": 3e6, "due_amt": 0.01})).first()
    assert (found.first_missed_date, found.dpd) == (None, None) and found.installments_missed > 10**8


def test_unknown_arrival_comes_first(spark, loans):
    folder = loans({"ingested_at": None}, {"installment_num": 2, "snapshot_date": "2023-03-01"})
    assert merge.current_loans(spark, folder).first().installment_num == 2


def test_missing_balance_counts_as_nothing(spark, loans):
    folder = loans({}, {"installment_num": 2, "balance": None}, {"installment_num": 3, "balance": 70.0})
    months = portfolio.balance_rollforward(spark, folder).orderBy("month").collect()
    assert [(r.opening_balance, r.lent, r.repaid, r.ended, r.closing_balance) for r in months] == [
        (0, 90, 0, 0, 90), (90, 0, 90, 0, 0), (0, 0, -70, 0, 70)]


def test_no_customer_has_no_captures(spark):
    keys = spark.createDataFrame([(None, dt.date(2023, 2, 1)), ("A", dt.date(2023, 2, 1))], "Customer_ID string, snapshot_date date")
    captures = spark.createDataFrame([(None, dt.date(2023, 1, 1), 1), ("A", dt.date(2023, 1, 1), 2)], "Customer_ID string, snapshot_date date, v int")
    found = {r.Customer_ID: r.v for r in features.as_of_join(keys, captures, ["v"]).collect()}
    assert found == {None: None, "A": 2}


def test_instants_are_utc_in_any_session(spark):
    zone = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/New_York")
        row = spark.range(1).select(F.unix_seconds(utc_instant("2024-01-01 00:00:00")), F.unix_seconds(utc_instant("2024-01-01T01:00:00+01:00"))).first()
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    assert row[0] == row[1] == 1704067200


@pytest.mark.parametrize("line_breaks", [True, False])
def test_csv_keeps_white_space_and_empty_text(spark, line_breaks):
    rows = [(" a ", 1), ("", 2), (None, 3), ('say "x", y', 4), ("\t", 5), ("007", None)] + [("two\nlines", 6)] * line_breaks
    frame = spark.createDataFrame(rows, "t string, n int")
    path = tempfile.mkdtemp(prefix="csv-")
    write_csv_extract(frame, path)
    found = read_csv_extract(spark, path, frame.schema, line_breaks)
    assert sorted(map(tuple, found.collect()), key=repr) == sorted(rows, key=repr)


def test_silver_takes_other_date_column_names(spark, sf_small):
    folder = tempfile.mkdtemp(prefix="dates-")
    clicks = raw.read_raw(spark, sf_small, raw.CLICKSTREAM)
    clicks.withColumnRenamed("snapshot_date", "Date").write.parquet(raw.raw_path(folder, raw.CLICKSTREAM))
    job = lambda f: silver.silver_feature_clickstream(spark, f, "2023-01-01", "2023-02-01")
    assert canonical_date_column(raw.read_raw(spark, folder, raw.CLICKSTREAM)).columns == clicks.columns
    assert job(folder).exceptAll(job(sf_small)).count() == 0 < job(folder).count()


def test_numeric_summary_and_layer_report_against_plain_counts(spark, sf_small):
    loans = [r.asDict() for r in silver.silver_loan_daily(spark, sf_small).collect()]
    for r in reports.numeric_summary(spark, sf_small).collect():
        values = [x[r.column_name] for x in loans if x[r.column_name] is not None]
        assert r.n == len(values)
        assert (r.min_value, r.max_value) == pytest.approx((min(values), max(values)))
        assert r.mean == pytest.approx(sum(values) / len(values))
    month = dt.date(2023, 1, 1)
    january = [x for x in loans if x["snapshot_date"] == month]
    told = {(r.column_name, r.metric): r.value for r in reports.layer_report(spark, sf_small).collect() if r.table_name == "silver_loan_daily"}
    assert told[None, "rows"] == len(january)
    assert told[None, "duplicate_keys"] == len(january) - len({x["Customer_ID"] for x in january})
    for column in january[0]:
        nulls = sum(x[column] is None for x in january)
        assert told.get((column, "null_count"), 0) == nulls
