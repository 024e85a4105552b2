"""Invariants of the silver feature tables and the gold store on the test tables."""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from featuremart.functions.dates import month_list
from featuremart.operators.schema import KEYS
from featuremart.plans import bronze, gold, merge, silver
from featuremart.plans.gold import gold_path
from featuremart.plans.silver import clean_features
from featuremart.sources import raw
from featuremart.sources.snapshots import read_snapshots

MONTHS = month_list("2023-01-01", "2023-12-01")


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def folder(request):
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.skip("TEST_DATA_DIR is not set")
    return os.path.join(root, request.param)


@pytest.mark.parametrize("source", list(raw.FEATURE_SOURCES))
def test_silver_keeps_one_cleaned_row_per_key(spark, folder, source):
    job = {raw.CLICKSTREAM: silver.silver_feature_clickstream, raw.ATTRIBUTES: silver.silver_feature_attributes,
           raw.FINANCIALS: silver.silver_feature_financials}[source]
    result = job(spark, folder)
    candidates = clean_features(bronze.bronze_frame(raw.read_raw(spark, folder, source), source, MONTHS), source)
    # Every key appears once, every input key is kept, and each row is one of its key's cleaned rows.
    assert result.count() == result.select(*KEYS).distinct().count()
    assert result.select(*KEYS).distinct().exceptAll(candidates.select(*KEYS).distinct()).count() == 0
    assert candidates.select(*KEYS).distinct().exceptAll(result.select(*KEYS).distinct()).count() == 0
    assert result.exceptAll(candidates.select(*result.columns)).count() == 0


def test_gold_has_one_row_per_label_key(spark, folder):
    result = gold.gold_feature_store(spark, folder)
    labels = gold.label_store_load(spark, folder)
    assert result.count() == labels.select(*KEYS).distinct().count()
    assert result.select(*KEYS).exceptAll(labels.select(*KEYS).distinct()).count() == 0
    # Each gold row carries one of the label values supplied for its key.
    assert result.select(*KEYS, "label", "label_def").exceptAll(labels).count() == 0


def test_gold_features_come_from_same_month_silver(spark, folder):
    result = gold.gold_feature_store(spark, folder)
    clicks = silver.silver_feature_clickstream(spark, folder)
    joined = result.join(clicks.select(*KEYS, F.col("fe_1").alias("s_fe_1"), F.col("ingested_at").alias("s_at")),
                         KEYS, "left")
    mismatched = joined.where(~F.col("fe_1").eqNullSafe(F.col("s_fe_1"))
                              | ~F.col("ingested_at").eqNullSafe(F.col("s_at")))
    assert mismatched.count() == 0


def test_gold_derived_columns(spark, folder):
    result = gold.gold_feature_store(spark, folder)
    fe = [f"fe_{i}" for i in range(1, 21)]
    total = sum((F.col(c) for c in fe[1:]), F.col(fe[0]))
    bad_sum = result.where(~F.col("click_sum").eqNullSafe(total))
    assert bad_sum.count() == 0
    expected = F.when(F.col("click_sum") != 0, F.col("Annual_Income") / F.col("click_sum"))
    bad_ratio = result.where(~F.col("income_per_click").eqNullSafe(expected))
    assert bad_ratio.count() == 0


def test_gold_refuses_shared_columns(spark):
    labels = spark.createDataFrame([("C1", None, 1, "d")], "Customer_ID string, snapshot_date date, label int, label_def string")
    clicks = spark.createDataFrame([("C1", None, 1.0, 5)], "Customer_ID string, snapshot_date date, fe_1 double, x int")
    attrs = spark.createDataFrame([("C1", None, 7)], "Customer_ID string, snapshot_date date, x int")
    fins = spark.createDataFrame([("C1", None, 1.0)], "Customer_ID string, snapshot_date date, Annual_Income double")
    with pytest.raises(ValueError):
        gold.gold_frame(labels, clicks, attrs, fins)


def test_gold_feature_store_cases(spark):
    d1, d0 = "2023-02-01", "2023-01-01"
    labels = spark.createDataFrame(
        [("A", d1, 1, "x"), ("B", d1, 0, "x"), ("C", d1, 0, "x"), ("D", d1, 1, "x"), ("E", d1, 0, "x"),
         ("F", d1, 1, "x"), ("F", d1, 0, "x"), ("G", d1, 0, "x")],
        "Customer_ID string, snapshot_date string, label int, label_def string",
    ).withColumn("snapshot_date", F.to_date("snapshot_date"))
    clicks = spark.createDataFrame(
        [("A", d1, 2.0, 3.0), ("B", d1, 2.0, -2.0), ("C", d1, 1.0, -5.0), ("D", d1, 2.0, None),
         ("E", d1, 2.0, 3.0), ("G", d0, 2.0, 3.0)],
        "Customer_ID string, snapshot_date string, fe_1 double, fe_2 double",
    ).withColumn("snapshot_date", F.to_date("snapshot_date"))
    attrs = spark.createDataFrame([], "Customer_ID string, snapshot_date date, Name string")
    fins = spark.createDataFrame(
        [("A", d1, 1000.0), ("B", d1, 1000.0), ("C", d1, 1000.0), ("D", d1, 1000.0), ("G", d0, 1000.0)],
        "Customer_ID string, snapshot_date string, Annual_Income double",
    ).withColumn("snapshot_date", F.to_date("snapshot_date"))
    rows = {r.Customer_ID: r for r in gold.gold_frame(labels, clicks, attrs, fins).collect()}
    assert set(rows) == {"A", "B", "C", "D", "E", "F", "G"}
    assert (rows["A"].click_sum, rows["A"].income_per_click) == (5.0, 200.0)
    assert (rows["B"].click_sum, rows["B"].income_per_click) == (0.0, None)
    assert (rows["C"].click_sum, rows["C"].income_per_click) == (-4.0, -250.0)
    assert (rows["D"].click_sum, rows["D"].income_per_click) == (None, None)
    assert (rows["E"].click_sum, rows["E"].income_per_click) == (5.0, None)
    assert (rows["G"].click_sum, rows["G"].Annual_Income) == (None, None)
    assert rows["F"].label in (0, 1)


def test_upsert_equals_fresh_build(spark, folder):
    store = tempfile.mkdtemp(prefix="upsert-")
    cutoff = "2023-06-15 00:00:00"
    changes = merge.feature_store_upsert(spark, folder, cutoff=cutoff, store=store)
    fresh = gold.gold_feature_store(spark, folder)
    merged = read_snapshots(spark, gold_path(store), MONTHS, like=fresh)
    assert merged.exceptAll(fresh).count() == 0 and fresh.exceptAll(merged).count() == 0
    assert changes.count() == changes.select(*KEYS).distinct().count()
    assert set(r.change for r in changes.collect()) <= {"updated", "filled"}
