"""Choose model inputs: how well each feature alone separates defaulted loans."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from featuremart.operators.schema import KEYS
from featuremart.plans.features import as_of_join, cleaned_financials, financial_numeric_columns, label_keys
from featuremart.sources.storage import new_store

BINS = 10
SHARE_FLOOR = 0.0001
SLICES = 256


def labelled_values(spark: SparkSession, source_dir: str) -> DataFrame:
    """``(column_name, label, value)`` of each label's latest financial capture, missing values left out."""
    fin = cleaned_financials(spark, source_dir)
    cols = financial_numeric_columns(fin)
    # NaN would win a maximum, so it becomes NULL first.
    captures = fin.groupBy(*KEYS).agg(*[F.max(F.nanvl(c, F.lit(None).cast("double"))).alias(c) for c in cols])
    rows = as_of_join(label_keys(spark, source_dir), captures, cols)
    pairs = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("value")) for c in cols])
    return rows.select("label", F.explode(pairs).alias("v")).select("v.column_name", "label", "v.value") \
        .where(F.col("value").isNotNull())


def value_cuts(counts: DataFrame, bins: int = BINS) -> DataFrame:
    """Per column the smallest values with at least 1/bins, 2/bins, ... of its rows at or below them.

    ``counts`` holds ``column_name, value, cnt``.  Each column's values are split
    into slices at approximate quantiles; running counts are exact, as the rows
    of earlier slices are added to those within a slice, and no task has to hold
    all values of a column.
    """
    marks = [i / SLICES for i in range(1, SLICES)]
    edges = counts.groupBy("column_name").agg(F.percentile_approx("value", marks).alias("edges"))
    sliced = counts.join(edges, "column_name").select(
        "column_name", "value", "cnt", F.size(F.filter("edges", lambda e: e < F.col("value"))).alias("slice"))
    column = Window.partitionBy("column_name")
    before = sliced.groupBy("column_name", "slice").agg(F.sum("cnt").alias("own")).select(
        "column_name", "slice", F.sum("own").over(column).alias("n"),
        (F.sum("own").over(column.orderBy("slice")) - F.col("own")).alias("earlier"))
    within = F.sum("cnt").over(Window.partitionBy("column_name", "slice").orderBy("value"))
    ranked = sliced.withColumn("within", within).join(before, ["column_name", "slice"])
    reached = (F.col("earlier") + F.col("within")) * bins
    return ranked.groupBy("column_name").agg(F.array(*[
        F.min(F.when(reached >= F.col("n") * k, F.col("value"))) for k in range(1, bins)]).alias("cuts"))


def information_values(values: DataFrame) -> DataFrame:
    """Information value and rank of each column that has values under both labels."""
    counts = values.groupBy("column_name", "value").agg(
        F.count(F.lit(1)).alias("cnt"), F.count_if(F.col("label") == 0).alias("good"),
        F.count_if(F.col("label") == 1).alias("bad"))
    binned = counts.join(value_cuts(counts), "column_name").groupBy(
        "column_name", F.size(F.filter("cuts", lambda c: c < F.col("value"))).alias("bin"),
    ).agg(*[F.sum(c).alias(c) for c in ("cnt", "good", "bad")])
    column = Window.partitionBy("column_name")

    def share(name: str) -> F.Column:
        return F.greatest(F.try_divide(F.col(name), F.sum(name).over(column)), F.lit(SHARE_FLOOR))

    shares = binned.select("column_name", "cnt", "good", "bad", share("good").alias("g"), share("bad").alias("b"))
    scored = shares.groupBy("column_name").agg(
        F.sum("cnt").alias("rows"), F.sum((F.col("g") - F.col("b")) * F.log(F.col("g") / F.col("b")))
        .alias("information_value"), F.sum("good").alias("good"), F.sum("bad").alias("bad"),
    ).where((F.col("good") > 0) & (F.col("bad") > 0))
    # One row per feature column is left, so a single ordering is small.
    order = Window.orderBy(F.desc("information_value"), "column_name")
    return scored.select("column_name", "rows", "information_value", F.row_number().over(order).alias("rank"))


def feature_information_value(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rank the numeric financial features by their information value for the default label."""
    values = labelled_values(spark, source_dir)
    path = f"{new_store(spark, 'selection')}/values"
    values.write.parquet(path)
    return information_values(spark.read.schema(values.schema).parquet(path))
