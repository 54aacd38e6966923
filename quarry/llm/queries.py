"""Ready-made jobs over a folder of tables, each (spark, folder) -> DataFrame.

The folder holds `documents.parquet` (doc_id, text, lang, source), and for
some jobs `pages.parquet` (page_id, url, html), `labels.parquet` (doc_id,
toxic, quality) or `benchmark.parquet` (item_id, text).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm import bpe, goodness, html, licenses, mixing, near_dup, quality, search, toxicity, warc
from quarry.session import run_dir


def documents(spark: SparkSession, d: str) -> DataFrame:
    return spark.read.parquet(f"{d}/documents.parquet")


def quality_verdicts(spark: SparkSession, d: str) -> DataFrame:
    """Which documents pass the quality rules of their language and source."""
    return quality.quality_report(documents(spark, d))


def source_mixture(spark: SparkSession, d: str) -> DataFrame:
    """How many words of each document a mix with the standard weights takes."""
    return mixing.mixture(documents(spark, d))


def token_digests(spark: SparkSession, d: str) -> DataFrame:
    """Token count of each document, with digests of its ids and of the text
    they decode to, to compare a corpus's encoding between runs and libraries."""
    tokenizer = bpe.default_tokenizer()
    ids = documents(spark, d).select("doc_id", bpe.encode(F.col("text"), tokenizer).alias("ids"))
    return ids.select("doc_id", "ids", bpe.decode(F.col("ids"), tokenizer).alias("decoded")).select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ",").cast("binary"), 256).alias("ids_sha256"),
        F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"),
    )


def archived_pages(spark: SparkSession, d: str) -> DataFrame:
    """Archive every page as WARC, read the archives back, and list what they
    hold: an end-to-end test of an archive before the pages are deleted."""
    path = f"{run_dir(spark, 'warc')}/pages"
    warc.write_warc(spark.read.parquet(f"{d}/pages.parquet"), path)
    found = warc.read_warc(spark, path)
    return found.where(~warc.gaps(found)).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def page_texts(spark: SparkSession, d: str) -> DataFrame:
    """The main text of every web page, without menus, adverts and the like."""
    pages = spark.read.parquet(f"{d}/pages.parquet")
    return pages.select("page_id", "url", html.extract(F.col("html")).alias("text")).withColumn("n_chars", F.length("text").cast("long"))


def toxicity_model(spark: SparkSession, d: str) -> toxicity.Model:
    """Classifiers learned from the labelled documents outside the held-out quarter."""
    labels = spark.read.parquet(f"{d}/labels.parquet")
    return toxicity.train(documents(spark, d), labels, ~toxicity.held_out(F.col("doc_id")))


def toxicity_scores(spark: SparkSession, d: str) -> DataFrame:
    """A toxicity score for every document, with the verdict at the usual cutoff."""
    scored = documents(spark, d).select("doc_id", toxicity.score(F.col("text"), toxicity_model(spark, d)).alias("score"))
    predicted = (F.col("score") >= toxicity.CUTOFF).cast("int").alias("predicted")
    return scored.select("doc_id", toxicity.held_out(F.col("doc_id")).alias("held_out"), "score", predicted)


def near_duplicate_classes(spark: SparkSession, d: str) -> DataFrame:
    """The class of near-duplicates that each document belongs to."""
    return near_dup.near_duplicates(documents(spark, d))


def document_licenses(spark: SparkSession, d: str) -> DataFrame:
    """The licence that each document states, with every statement found."""
    return licenses.license_scan(documents(spark, d), licenses.train(spark))


def benchmark_matches(spark: SparkSession, d: str) -> DataFrame:
    """The 50 documents most like each benchmark item, to see what a model may
    have read of its own examination."""
    return search.ranked_documents(documents(spark, d), spark.read.parquet(f"{d}/benchmark.parquet"))


def quality_scores(spark: SparkSession, d: str) -> DataFrame:
    """A quality score for every document, learned from the labelled documents
    outside the held-out quarter, with the verdict at the usual cutoff."""
    labels = spark.read.parquet(f"{d}/labels.parquet")
    model = goodness.train(documents(spark, d), labels, ~toxicity.held_out(F.col("doc_id")))
    scored = documents(spark, d).select("doc_id", toxicity.held_out(F.col("doc_id")).alias("held_out"), goodness.score(F.col("text"), model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= goodness.CUTOFF).cast("int"))
