"""Prepare a corpus for training: filter, de-duplicate, decontaminate and pack.

``STAGES`` lists the steps in order.  Each takes (spark, docs, folder), where
``folder`` holds the tables it learns from, works on all documents that the
step before it kept, and returns the documents it keeps; the last returns the
pieces of the packed sequences.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from featuremart.llm import decontaminate, jobs, language, neardup, packing, quality
from featuremart.llm.tables import saved


def good_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep the documents that pass the quality rules."""
    labels = spark.read.parquet(f"{folder}/labels.parquet")
    weights = quality.fit(docs, labels)
    return quality.keep_good(docs, weights, quality.calibrated(docs, labels, weights))


def identified_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep the documents whose language is known and set ``lang`` to it."""
    return language.keep_identified(docs, language.learn(docs))


def distinct_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return neardup.keep_one_of_each(docs, width=4)


def uncontaminated_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep the documents that hold no benchmark item."""
    return decontaminate.drop_leaks(docs, spark.read.parquet(f"{folder}/benchmark.parquet"))


def packed_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Pack all documents into training sequences with the sources' proportions."""
    return packing.pack(docs, jobs.word_tokenizer())


STAGES = [
    ("quality rules", good_documents),
    ("language identification", identified_documents),
    ("near-duplicate removal", distinct_documents),
    ("benchmark decontamination", uncontaminated_documents),
    ("packing", packed_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents of a folder, each to the last one's written result."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in STAGES[:-1]:
        docs = saved(stage(spark, docs, folder), name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, folder)
