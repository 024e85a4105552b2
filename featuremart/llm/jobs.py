"""The corpus operators applied to the tables of a folder.

Each job takes the session and the folder that holds ``documents.parquet``,
``labels.parquet``, ``pages.parquet``, ``benchmark.parquet`` or
``conversations.parquet``, and returns one row per item it decided about.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from featuremart.llm import centroids, decontaminate, language, licences, likelihood, neardup, packing, quality, sharding, token_files, warc
from featuremart.llm.tables import new_store


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Rule counts and verdict of every document."""
    docs, labels = _table(spark, folder, "documents"), _table(spark, folder, "labels")
    weights = quality.fit(docs, labels)
    return quality.score_documents(docs, weights, quality.calibrated(docs, labels, weights)).drop("score")


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Language of every document, learned from three quarters of the labelled ones."""
    docs = _table(spark, folder, "documents")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2, F.lit(False))
    model = language.learn(docs.where(~held_out))
    return language.identify(docs, model).select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    return neardup.near_duplicates(_table(spark, folder, "documents"), width=4)


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Every document that holds a benchmark item, with the item."""
    return decontaminate.find_leaks(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"))


def word_tokenizer(path: str | None = None) -> str:
    """Definition of the word-end BPE tokenizer, by default that in TOKENIZER_DIR."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as file:
        return file.read()


def packed_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """Place of every piece of every document in training sequences of 2048 tokens."""
    pieces = packing.pack(_table(spark, folder, "documents"), word_tokenizer(), window=2048)
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Shard and slot of every document among 24 shards, and its shard among 25."""
    tree = sharding.even_tree(regions=3, racks=2, shards=4)
    placed = sharding.place(_table(spark, folder, "documents"), tree, sharding.grown(tree))
    return placed.select("doc_id", "size", "text_crc32", F.lit("key").alias("law"), "shard", "slot", F.col("next_shard").alias("grown_shard"))


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Every page as read back from deduplicated WARC archives."""
    archives = new_store(spark, "warc")
    warc.write_archives(_table(spark, folder, "pages"), archives)
    return warc.read_archives(spark, archives).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def document_likelihoods(spark: SparkSession, folder: str) -> DataFrame:
    """Pseudo-log-likelihood of every document under a network trained on all of them."""
    docs = likelihood.tokenized(_table(spark, folder, "documents"))
    return likelihood.score(docs, likelihood.train(docs))


def licence_notices(spark: SparkSession, folder: str) -> DataFrame:
    """Every licence notice in the documents."""
    docs = _table(spark, folder, "documents")
    return licences.find_notices(docs, licences.fit(docs))


def run_summary(runs: DataFrame) -> DataFrame:
    """Number of runs, the longest one, and digests of all runs and of the collapsed text.

    The longest run with the smallest start, then period, is shown; its
    ``exponent_milli`` is its length in thousandths of its period.
    """
    longest = F.array_min(F.transform("runs", lambda r: F.struct((-r["length"]).alias("n"), r["start"].alias("start"), r["period"].alias("period"))))
    lines = F.transform("runs", lambda r: F.concat_ws(",", r["start"], r["length"], r["period"]))
    shown = runs.select("doc_id", F.size("runs").cast("long").alias("n_runs"), longest.alias("top"), F.concat_ws("", F.transform(lines, lambda x: F.concat(x, F.lit("\n")))).alias("all"), "collapsed")
    length = -F.col("top.n")
    return shown.select(
        "doc_id", "n_runs", F.col("top.start").alias("start"), length.alias("length"), F.col("top.period").alias("period"),
        F.floor(1000 * length / F.col("top.period")).alias("exponent_milli"),
        F.sha2(F.col("all").cast("binary"), 256).alias("runs_sha256"), F.sha2(F.col("collapsed").cast("binary"), 256).alias("collapsed_sha256"),
    )


def stored_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Place and checksum of every document's token ids, read back from compressed token files."""
    files = new_store(spark, "token-files")
    token_files.write(_table(spark, folder, "documents"), word_tokenizer(), files, end_token=2)
    found = token_files.read(spark, files)
    return found.select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def embedding_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster of every 64-dimensional embedding after five rounds from 40 hashed starts."""
    vectors = centroids.whole_vectors(_table(spark, folder, "embeddings").select(F.col("vec_id").alias("id"), F.col("embedding").alias("vector")), dimensions=64, scale=256)
    order = F.sha2(F.concat(F.lit("2:"), F.col("id").cast("string")).cast("binary"), 256)
    found, centres = centroids.cluster(vectors, centroids.first_by(vectors, order, 40), rounds=5)
    digest = F.sha2(F.array_join(F.col("centre").cast("array<string>"), ",").cast("binary"), 256)
    everything = Window.partitionBy(F.lit(1))  # one row for each centroid
    shown = centres.select("cluster", F.col("inertia").alias("cluster_inertia"), F.sum("inertia").over(everything).alias("inertia"), digest.alias("centroid_sha256"))
    return found.join(F.broadcast(shown), "cluster").select(F.col("id").alias("vec_id"), "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256")
