"""Held-out quality of the default scorer and shape of the segment model."""

from __future__ import annotations

import os

import pytest
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import functions as F

from featuremart.plans import models


@pytest.fixture(scope="module")
def medium():
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.skip("TEST_DATA_DIR is not set")
    return os.path.join(root, "sf0.01")


def test_out_of_time_scores_rank_defaults(spark, medium):
    scores = models.default_model_scores(spark, medium)
    rows = scores.where(F.col("snapshot_date") < F.lit("2024-01-01")).count()
    assert rows == 0
    assert scores.where((F.col("score") < 0) | (F.col("score") > 1)).count() == 0
    auc = BinaryClassificationEvaluator(labelCol="label", rawPredictionCol="score").evaluate(
        scores.withColumn("label", F.col("label").cast("double")))
    assert auc >= 0.62


def test_segments_cover_every_customer_once(spark, medium):
    segments = models.customer_segments(spark, medium)
    assert segments.count() == segments.select("Customer_ID").distinct().count()
    assert {r.segment for r in segments.select("segment").distinct().collect()} <= set(range(4))


def test_segments_clean_the_raw_rows_once(spark, medium):
    assert all("customer_features" in file for file in models.customer_segments(spark, medium).inputFiles())
