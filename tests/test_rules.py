"""Column rules on hand-made values, including awkward ones."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from featuremart.functions.dates import bronze_date, month_list, silver_date
from featuremart.functions.delinquency import dpd_bucket, with_delinquency
from featuremart.functions.numeric import coerce_numeric
from featuremart.functions.text import clean_text, clean_underscores, silver_text

D = dt.date

DATE_CASES = [
    ("2023-01-05", D(2023, 1, 5), D(2023, 1, 5)),
    ("2023-1-5", D(2023, 1, 5), D(2023, 1, 5)),
    ("2023/1/5", D(2023, 1, 5), D(2023, 1, 5)),
    ("2023.01.05", D(2023, 1, 5), None),
    ("1/2/2023", D(2023, 1, 2), None),
    ("13/1/2023", None, None),
    ("2023/01.05", None, None),
    ("2023-02-30", None, None),
    ("1/5/23", None, None),
    ("2023-01-05 00:00:00", None, None),
    (" 2023-01-05", None, None),
    ("2023-01-05\n", None, None),
    ("2024-02-29", D(2024, 2, 29), D(2024, 2, 29)),
    (None, None, None),
]


def _apply(spark, values, expr, dtype="string"):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], f"i int, v {dtype}")
    return [r[0] for r in df.orderBy("i").select(expr(F.col("v"))).collect()]


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_date_rules(spark, ansi):
    spark.conf.set("spark.sql.ansi.enabled", ansi)
    try:
        texts = [c[0] for c in DATE_CASES]
        assert _apply(spark, texts, bronze_date) == [c[1] for c in DATE_CASES]
        assert _apply(spark, texts, silver_date) == [c[2] for c in DATE_CASES]
    finally:
        spark.conf.unset("spark.sql.ansi.enabled")


TEXT_CASES = [
    ("  a   b ", "a b"),
    ("a\tb", "ab"),
    ("\ufeffa\u200bb", "ab"),
    ("a\u00a0b", "a b"),
    ("a\u00c3\u201ab", "a b"),
    ("a\u2003b", "a\u2003b"),
    (" \u200b ", None),
    ("", None),
    (None, None),
]

UNDERSCORE_CASES = [
    ("__a___b__", "a_b"),
    ("_______", None),
    ("x_p_", "x"),
    ("x_p_p", "x_p"),
    ("_p", "p"),
    ("x_P", "x_P"),
    ("_ a", " a"),
    ("x_p\n", "x_p\n"),
]

NUMBER_CASES = [
    ("$1,234.50", 1234.5),
    ("12 %", 12.0),
    ("-500", -500.0),
    ("1.234,56", 1.23456),
    ("(5)", None),
    ("28_", None),
    ("$", None),
    ("12d", None),
    ("NaN", None),
    ("1e3", 1000.0),
    ("7\n", 7.0),
    (None, None),
]


def test_clean_text(spark):
    assert _apply(spark, [c[0] for c in TEXT_CASES], clean_text) == [c[1] for c in TEXT_CASES]


def test_clean_text_is_idempotent(spark):
    once = _apply(spark, [c[0] for c in TEXT_CASES], clean_text)
    assert _apply(spark, once, clean_text) == once


def test_clean_underscores(spark):
    assert _apply(spark, [c[0] for c in UNDERSCORE_CASES], clean_underscores) == [c[1] for c in UNDERSCORE_CASES]


def test_silver_text_is_text_then_underscores(spark):
    values = [c[0] for c in TEXT_CASES + UNDERSCORE_CASES] + ["__ x_p __", "\t_y_\t"]
    both = _apply(spark, values, silver_text)
    stepwise = _apply(spark, _apply(spark, values, clean_text), clean_underscores)
    assert both == stepwise


def test_coerce_numeric(spark):
    assert _apply(spark, [c[0] for c in NUMBER_CASES], coerce_numeric) == [c[1] for c in NUMBER_CASES]


def test_trailing_underscore_number_after_silver_rule(spark):
    assert _apply(spark, ["28_"], lambda c: coerce_numeric(silver_text(c))) == [28.0]


DELINQUENCY_CASES = [
    # snapshot, due, overdue, missed, first missed, dpd
    (D(2023, 3, 1), 100.0, 0.0, 0, None, 0),
    (D(2023, 3, 1), 100.0, 100.0, 1, D(2023, 2, 1), 28),
    (D(2023, 3, 1), 100.0, 150.0, 2, D(2023, 1, 1), 59),
    (D(2023, 3, 1), 100.0, 300.0, 3, D(2022, 12, 1), 90),
    (D(2023, 3, 1), 0.0, 50.0, 0, None, None),
    (D(2023, 3, 1), None, 50.0, 0, None, None),
    (D(2023, 3, 1), 100.0, None, 0, None, 0),
    (D(2023, 3, 1), 100.0, -150.0, -1, None, 0),
    (D(2023, 3, 1), 0.1, 0.3, 4, D(2022, 11, 1), 120),
    (D(2023, 3, 31), 100.0, 100.0, 1, D(2023, 2, 28), 31),
    (D(2024, 3, 1), 100.0, 100.0, 1, D(2024, 2, 1), 29),
]


def test_delinquency_measures(spark):
    df = spark.createDataFrame(
        [(i, c[0], c[1], c[2], 3) for i, c in enumerate(DELINQUENCY_CASES)],
        "i int, snapshot_date date, due_amt float, overdue_amt float, installment_num int",
    )
    rows = with_delinquency(df).orderBy("i").collect()
    got = [(r.installments_missed, r.first_missed_date, r.dpd) for r in rows]
    assert got == [(c[3], c[4], c[5]) for c in DELINQUENCY_CASES]
    assert all(r.mob == 3 for r in rows)


def test_dpd_buckets(spark):
    values = [None, -3, 0, 1, 29, 30, 59, 60, 89, 90, 400]
    want = ["unknown", "negative", "current", "1-29", "1-29", "30-59", "30-59", "60-89", "60-89", "90+", "90+"]
    assert _apply(spark, values, dpd_bucket, "int") == want


def test_month_list():
    assert month_list("2023-01-15", "2023-03-15") == [D(2023, 1, 1), D(2023, 2, 1), D(2023, 3, 1)]
    assert month_list("2023-01-01", "2022-12-01") == []
    assert month_list("2023-11-01", "2024-02-01") == [D(2023, 11, 1), D(2023, 12, 1), D(2024, 1, 1), D(2024, 2, 1)]


def test_key_helpers(spark):
    from featuremart.operators.schema import (
        canonical_date_column, canonical_id, drop_undated, fill_nulls, standardize_keys, strict_id_rule,
    )

    df = spark.createDataFrame([(7, "2023-01-01", None), (8, "bad", 2)], "customer_id int, Date string, n int")
    out = standardize_keys(canonical_date_column(canonical_id(df, strict_id_rule)))
    assert out.columns == ["Customer_ID", "snapshot_date", "n"]
    assert [r.Customer_ID for r in out.collect()] == ["7", "8"]
    assert drop_undated(out).count() == 1
    assert [r.n for r in fill_nulls(out, {"n": 0, "absent": 1}).collect()] == [0, 2]
    both = spark.createDataFrame([(1, 2)], "customerid int, CUSTOMER_ID int")
    with pytest.raises(ValueError):
        canonical_id(both)


def test_clean_value_shortcut_matches_full_rule(spark):
    from hypothesis import given, settings
    from hypothesis import strategies as st

    from featuremart.functions.text import silver_text_fast, strip_text, strip_underscores

    alphabet = st.sampled_from(list("ab9 _-.\t\n") + [" ", "Ã", "‚", "​", "﻿", " ", "p"])
    samples = []

    @settings(max_examples=600, database=None)
    @given(st.text(alphabet=alphabet, max_size=12))
    def collect(text):
        samples.append(text)

    collect()
    samples += ["Journalist", "Media Manager", "Small_Business", "__Retail__", " a", "a ", "a  b", "123", "-7",
                "CUS_0x1a2b", "x_p", "x_pp", "a_b_p", "a _b", "a_ b", "p_", "_p", "ab_p_q"]
    fast = _apply(spark, samples, silver_text_fast)
    full = _apply(spark, samples, lambda c: strip_underscores(strip_text(c)))
    assert fast == full
