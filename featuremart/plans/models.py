"""Default-risk models and behavioural segments with Spark ML.

Training tables are built with the same Spark jobs as the feature store, and
models are Spark ML pipelines, so fitting and scoring run on the executors
over the whole table.  Missing features are imputed with the training median
and flagged, because a missing capture is itself informative.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.clustering import KMeans
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import Imputer, OneHotEncoder, StandardScaler, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from featuremart.functions.dates import is_month_start
from featuremart.functions.text import silver_text
from featuremart.operators.dedup import dedup_by_key
from featuremart.operators.schema import CUSTOMER_ID, KEYS, SNAPSHOT, canonical_id, loose_id_rule
from featuremart.plans.bronze import DEFAULT_END, DEFAULT_START, parse_snapshot
from featuremart.plans.features import as_of_join, cleaned_financials, financial_numeric_columns, label_keys
from featuremart.plans.gold import gold_feature_store
from featuremart.plans.silver import clean_features
from featuremart.sources import raw
from featuremart.sources.storage import new_store, table_path

# Labels from this month on are scored; earlier ones train the model.
DEFAULT_SPLIT_MONTH = "2024-01-01"


def risk_pipeline(numeric: list[str], categorical: list[str], label: str = "label") -> Pipeline:
    """Median imputation with missing flags, one-hot categories, standardised logistic regression.

    A regularised linear model generalises to later months better than tree
    ensembles on these weak, partly missing features.
    """
    flagged = [f"{c}__missing" for c in numeric]
    imputed = [f"{c}__imputed" for c in numeric]
    stages = [Imputer(inputCols=numeric, outputCols=imputed, strategy="median")] if numeric else []
    indexed = [f"{c}__index" for c in categorical]
    encoded = [f"{c}__onehot" for c in categorical]
    if categorical:
        stages += [
            StringIndexer(inputCols=categorical, outputCols=indexed, handleInvalid="keep"),
            OneHotEncoder(inputCols=indexed, outputCols=encoded, handleInvalid="keep"),
        ]
    stages += [
        VectorAssembler(inputCols=imputed + flagged + encoded, outputCol="assembled", handleInvalid="keep"),
        StandardScaler(inputCol="assembled", outputCol="features", withMean=True, withStd=True),
        LogisticRegression(labelCol=label, featuresCol="features", regParam=0.01),
    ]
    return Pipeline(stages=stages)


def observed_columns(df: DataFrame, cols: list[str]) -> list[str]:
    """The columns of ``cols`` holding at least one value (one aggregate row)."""
    if not cols:
        return []
    counts = df.agg(*[F.count(c).alias(c) for c in cols]).first()
    return [c for c in cols if counts[c] > 0]


def with_missing_flags(df: DataFrame, numeric: list[str]) -> DataFrame:
    exprs = {f"{c}__missing": F.col(c).isNull().cast("double") for c in numeric}
    exprs.update({c: F.col(c).cast("double") for c in numeric})
    return df.withColumns(exprs)


def probability_of_default(scored: DataFrame) -> F.Column:
    return vector_to_array(F.col("probability"))[1]


def default_model_scores(spark: SparkSession, source_dir: str, split_month: str = DEFAULT_SPLIT_MONTH,
                         store: str | None = None) -> DataFrame:
    """Out-of-time default scores: train before ``split_month``, score from it on.

    The labelled rows with their as-of features are written to the store and
    read back before fitting, so the model's passes over the data start from
    that table rather than from the raw extracts.
    """
    store = store or new_store(spark, "scores")
    fin = cleaned_financials(spark, source_dir)
    numeric = financial_numeric_columns(fin)
    captures = dedup_by_key(fin.select(*KEYS, *numeric, "Credit_Mix"), KEYS)
    rows = with_missing_flags(as_of_join(label_keys(spark, source_dir), captures, [*numeric, "Credit_Mix"]),
                              numeric)
    rows = rows.withColumn("Credit_Mix", F.coalesce("Credit_Mix", F.lit("unknown")))
    path = table_path(store, "models", "scoring_rows")
    rows.write.mode("overwrite").parquet(path)
    rows = spark.read.parquet(path)
    split = F.to_date(F.lit(split_month))
    train = rows.where((F.col(SNAPSHOT) < split) & F.col("label").isNotNull()).withColumn("label", F.col("label").cast("double"))
    fitted = risk_pipeline(observed_columns(train, numeric), ["Credit_Mix"]).fit(train)
    # Scoring uses the saved model, which carries no training summary (and so
    # no reference to the session) into the scoring tasks.
    model_path = table_path(store, "models", "default_scorer")
    fitted.write().overwrite().save(model_path)
    model = PipelineModel.load(model_path)
    scored = model.transform(rows.where(F.col(SNAPSHOT) >= split))
    return scored.select(CUSTOMER_ID, SNAPSHOT, "label", probability_of_default(scored).alias("score"))


def default_model_train(spark: SparkSession, source_dir: str, start: str = DEFAULT_START,
                        end: str = DEFAULT_END, store: str | None = None) -> DataFrame:
    """Fit a default-risk model on the gold store's labelled rows and save it to the store.

    Returns one row of training facts: rows, defaults, in-sample area under
    the ROC curve and the saved model's path.
    """
    store = store or new_store(spark, "model")
    gold = gold_feature_store(spark, source_dir, start, end, store)
    numeric = [f.name for f in gold.schema.fields
               if f.dataType.typeName() in ("double", "float", "integer", "long") and f.name != "label"]
    rows = with_missing_flags(gold.where(F.col("label").isNotNull()), numeric)
    numeric = observed_columns(rows, numeric)
    rows = rows.withColumn("label", F.col("label").cast("double"))
    categorical = [c for c in ("Credit_Mix", "Occupation", "Segment") if c in gold.columns]
    rows = rows.fillna("unknown", subset=categorical)
    model = risk_pipeline(numeric, categorical).fit(rows)
    path = table_path(store, "models", "default_risk")
    model.write().overwrite().save(path)
    scored = PipelineModel.load(path).transform(rows)
    auc = BinaryClassificationEvaluator(labelCol="label", rawPredictionCol="rawPrediction").evaluate(scored)
    facts = rows.agg(F.count(F.lit(1)).alias("rows"), F.sum("label").cast("long").alias("defaults"))
    return facts.select("rows", "defaults", F.lit(float(auc)).alias("train_auc"), F.lit(path).alias("model_path"))


def customer_features(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per customer: latest cleaned financial capture and mean monthly click activity."""
    fin = cleaned_financials(spark, source_dir)
    numeric = financial_numeric_columns(fin)
    latest = fin.groupBy(CUSTOMER_ID).agg(
        F.max_by(F.struct(*numeric), F.col(SNAPSHOT)).alias("f")).select(CUSTOMER_ID, "f.*")
    clicks = parse_snapshot(raw.read_raw(spark, source_dir, raw.CLICKSTREAM), raw.CLICKSTREAM)
    clicks = clean_features(clicks.where(is_month_start(SNAPSHOT)), raw.CLICKSTREAM)
    fe = [c for c in clicks.columns if c.startswith("fe_")]
    activity = clicks.select(CUSTOMER_ID, sum((F.coalesce(F.col(c), F.lit(0.0)) for c in fe), F.lit(0.0))
                             .alias("clicks"), SNAPSHOT).groupBy(CUSTOMER_ID).agg(
        F.avg("clicks").alias("mean_clicks"), F.count_distinct(SNAPSHOT).alias("active_months"))
    return latest.join(activity, CUSTOMER_ID, "full").where(F.col(CUSTOMER_ID).isNotNull())


def customer_segments(spark: SparkSession, source_dir: str, k: int = 4, seed: int = 7) -> DataFrame:
    """K-means segments of customers on standardised financial and activity features."""
    feats = customer_features(spark, source_dir)
    numeric = [c for c in feats.columns if c != CUSTOMER_ID]
    # Every step of the fit reads all customers; the raw rows are cleaned only once.
    path = table_path(new_store(spark, "segments"), "models", "customer_features")
    feats.withColumns({c: F.col(c).cast("double") for c in numeric}).write.parquet(path)
    feats = spark.read.parquet(path)
    known = observed_columns(feats, numeric)
    imputed = [f"{c}__imputed" for c in known]
    pipeline = Pipeline(stages=[
        Imputer(inputCols=known, outputCols=imputed, strategy="median"),
        VectorAssembler(inputCols=imputed, outputCol="raw_features"),
        StandardScaler(inputCol="raw_features", outputCol="features", withMean=True, withStd=True),
        KMeans(k=k, seed=seed, featuresCol="features", predictionCol="segment"),
    ])
    model = pipeline.fit(feats)
    return model.transform(feats).select(CUSTOMER_ID, "segment", *numeric)
