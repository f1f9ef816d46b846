"""The text jobs as queries over a data folder, each a function (spark, data_dir) -> DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorlens.llm import (archive, byte_bpe, contamination, lines, minhash, neighbours, passages, privacy, quality,
                            ranked_search, secrets, url_rules, whitening)
from sensorlens.session import scratch_path
from sensorlens.sources.tables import read_table

#: Rules of the crawl: what is blocked and what is allowed all the same.
CRAWL_RULES = [("net/", "block"), ("example.net/en/", "allow"), ("example.com/de/", "block"), ("org/fr/", "allow")]


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to a new content-addressed archive and list what it holds."""
    folder = scratch_path(spark, "archive")
    archive.write_archive(read_table(spark, data_dir, "pages"), folder)
    return archive.read_index(spark, folder)


def repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every line of the documents with its repeats and near repeats, and whether it stays."""
    return lines.repeated_lines(read_table(spark, data_dir, "documents"))


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth vector."""
    vectors = read_table(spark, data_dir, "embeddings")
    return neighbours.nearest_vectors(vectors, vectors["vec_id"] % 20 == 0)


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents whose sets of two-word shingles are 80 % alike."""
    return minhash.near_duplicates(read_table(spark, data_dir, "documents"), width=2)


def judged_urls(spark: SparkSession, data_dir: str) -> DataFrame:
    """The verdict of the crawl rules on every page."""
    return url_rules.judge_urls(read_table(spark, data_dir, "pages"), spark.createDataFrame(CRAWL_RULES, "rule string, verdict string"))


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal data in every document, and the terms that disclose it."""
    return privacy.personal_data_report(read_table(spark, data_dir, "documents"))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality of every document by its text and by where it comes from."""
    docs = read_table(spark, data_dir, "documents")
    return quality.judged(docs, quality.train_classifier(docs, read_table(spark, data_dir, "labels")))


def secrets_found(spark: SparkSession, data_dir: str) -> DataFrame:
    """Credentials in every document."""
    return secrets.secret_report(read_table(spark, data_dir, "documents"))


def benchmark_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents that hold passages of benchmark items."""
    return contamination.shared_passages(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))


def token_digests(spark: SparkSession, data_dir: str, vocabulary: str | None = None) -> DataFrame:
    """Token ids of every document and the text they decode to, as counts and digests."""
    ranks = byte_bpe.read_ranks(vocabulary or byte_bpe.default_vocabulary())
    return byte_bpe.token_digests(read_table(spark, data_dir, "documents"), ranks)


def ranked_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 documents that rank best for the terms of each benchmark item."""
    return ranked_search.ranked_documents(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))


def whitened_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every embedding on the first 16 whitened components, one row for each."""
    rows = whitening.whiten(read_table(spark, data_dir, "embeddings"), components=16)
    return rows.select("*", F.posexplode("whitened").alias("at", "value")).select(
        "vec_id", (F.col("at") + 1).alias("component"), "n", "deviation", F.col("value").alias("whitened"),
        F.get("explained", "at").alias("explained"), "identity_error")


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of every document without the passages of 35 words or more that stand elsewhere too."""
    left = passages.without_repeats(read_table(spark, data_dir, "documents"), width=35)
    removed = F.aggregate("removed", F.lit(0).cast("long"), lambda total, span: total + span["end"] - span["start"])
    return left.select("doc_id", "n_words", removed.alias("n_removed"), F.sha2("kept", 256).alias("kept_sha256"))
