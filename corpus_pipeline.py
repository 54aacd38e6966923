"""From raw documents to token ids: the stages of a training corpus, in order.

Every stage takes (spark, docs, folder), where the folder holds the corpus's
tables, and returns a DataFrame. `run` writes each result as Parquet in the
shared folder and reads it back for the next stage, so a lost executor or a
stopped run costs one stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm import bpe, mixing, near_dup, quality, queries, toxicity
from quarry.session import run_dir


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that score below the toxicity cutoff; NULL texts count as empty ones."""
    return toxicity.without_toxic(docs, queries.toxicity_model(spark, folder))


def keep_quality(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that pass the quality rules of their language and source;
    NULL and empty texts don't."""
    return quality.keep_good_documents(docs)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One row of each class of near-duplicates, also where rows or ids repeat."""
    return near_dup.one_per_class(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents as often as the mix of sources takes them; those without words are
    not taken."""
    return mixing.mixed_documents(docs)


def encode(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents with their token ids, ready for training. A column that is named
    token_ids already keeps its values, and the new one gets a longer name."""
    name = "token_ids"
    while name in docs.columns:
        name = f"new_{name}"
    return docs.withColumn(name, bpe.encode(F.col("text"), bpe.default_tokenizer()))


STAGES = [
    ("toxicity", drop_toxic),
    ("quality rules", keep_quality),
    ("near-duplicates", drop_near_duplicates),
    ("source mixture", mix_sources),
    ("BPE encoding", encode),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the folder's documents."""
    docs, root = queries.documents(spark, folder), run_dir(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES, 1):
        stage(spark, docs, folder).write.parquet(f"{root}/stage-{number}")
        docs = spark.read.parquet(f"{root}/stage-{number}")
    return docs
