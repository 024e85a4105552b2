"""Turn default scores into default rates that match what was observed.

An isotonic regression on earlier months maps scores to rates: among all rising
step functions it is the one nearest to the labels.  Later months show whether
the rates hold.
"""

from __future__ import annotations

from pyspark.ml.feature import Bucketizer
from pyspark.ml.regression import IsotonicRegression
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from featuremart.operators.schema import CUSTOMER_ID, SNAPSHOT
from featuremart.plans.models import DEFAULT_SPLIT_MONTH, default_model_scores
from featuremart.sources.storage import new_store, table_path

# Labels from this month on test the calibration; earlier ones fit it.
DEFAULT_TEST_MONTH = "2024-04-01"
BANDS = 10


def isotonic_steps(fit: DataFrame) -> tuple[list[float], list[float]]:
    """Lowest score and rate of each step fitted to ``(label, score)``; steps, not rows, reach the driver.

    Equal scores are first joined to one weighted point, so they share a rate.
    """
    points = fit.groupBy("score").agg(F.avg("label").alias("label"), F.count(F.lit(1)).cast("double").alias("weight"))
    model = IsotonicRegression(featuresCol="score", labelCol="label", weightCol="weight").fit(points)
    starts, rates = [], []
    for score, rate in zip(model.boundaries.toArray().tolist(), model.predictions.toArray().tolist()):
        if not rates or rate != rates[-1]:
            starts.append(score)
            rates.append(rate)
    return starts, rates


def calibrated(scored: DataFrame, fit: F.Column) -> DataFrame:
    """``scored`` with ``default_rate``: the rate of the highest fitted score at or below the own one.

    Scores below all fitted ones take the lowest rate.  Without fitting rows the
    rate is NULL.
    """
    known = scored.where(fit & F.col("label").isNotNull() & F.col("score").isNotNull())
    if known.isEmpty():
        return scored.withColumn("default_rate", F.lit(None).cast("double"))
    starts, rates = isotonic_steps(known.select(F.col("label").cast("double").alias("label"), "score"))
    if len(rates) == 1:
        return scored.withColumn("default_rate", F.when(F.col("score").isNotNull(), F.lit(rates[0])))
    steps = Bucketizer(splits=[-float("inf"), *starts[1:], float("inf")], inputCol="score", outputCol="__step",
                       handleInvalid="keep")
    rate = F.element_at(F.lit(rates), F.col("__step").cast("int") + 1)
    return steps.transform(scored).withColumn("default_rate", F.when(F.col("score").isNotNull(), rate)).drop("__step")


def reliability(rated: DataFrame, bands: int = BANDS) -> DataFrame:
    """Predicted against observed default rate, by score band of equal width."""
    band = F.least(F.floor(F.col("score") * bands), F.lit(bands - 1)).cast("int")
    return rated.where(F.col("label").isNotNull()).groupBy(band.alias("band")).agg(
        F.count(F.lit(1)).alias("rows"), F.avg("score").alias("mean_score"),
        F.avg("default_rate").alias("predicted_rate"), F.avg("label").alias("observed_rate"))


def default_score_calibration(spark: SparkSession, source_dir: str, split_month: str = DEFAULT_SPLIT_MONTH,
                              test_month: str = DEFAULT_TEST_MONTH, store: str | None = None) -> DataFrame:
    """Default rates of all scored rows, fitted before ``test_month``.

    The reliability of the test rows is written to ``calibration/reliability``
    in the store.
    """
    store = store or new_store(spark, "calibration")
    path = table_path(store, "calibration", "scores")
    default_model_scores(spark, source_dir, split_month, store).write.mode("overwrite").parquet(path)
    scored = spark.read.parquet(path)
    fit = F.col(SNAPSHOT) < F.lit(test_month).cast("date")
    rated = calibrated(scored, fit).withColumn("part", F.when(fit, "fit").otherwise("test"))
    reliability(rated.where("part = 'test'")).coalesce(1).write.mode("overwrite").parquet(
        table_path(store, "calibration", "reliability"))
    return rated.select(CUSTOMER_ID, SNAPSHOT, "label", "score", "part", "default_rate")
