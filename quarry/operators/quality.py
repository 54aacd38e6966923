"""Data-quality reports on the dump: dangling entity references, literal
languages and competing titles."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.functions import terms as T
from quarry.operators import names as N


def dangling_references(triples: DataFrame, namespace: str = T.NAMESPACE) -> DataFrame:
    """(entity_id, references): namespace entities used as objects that never
    appear as a subject, with the number of triples pointing at each.

    References are counted per id first (partial aggregation, so a very
    popular entity costs one row per task); only then are the ids, one row
    each, anti-joined with the distinct subject ids.
    """
    referenced = (
        triples.select(T.namespace_id(F.col("o"), namespace).alias("entity_id"))
        .where(F.col("entity_id").isNotNull())
        .groupBy("entity_id")
        .agg(F.count(F.lit(1)).cast("bigint").alias("references"))
    )
    subjects = (
        triples.select(T.namespace_id(F.col("s"), namespace).alias("entity_id"))
        .where(F.col("entity_id").isNotNull())
        .distinct()
    )
    return referenced.join(subjects, "entity_id", "left_anti")


def language_tag_profile(triples: DataFrame) -> DataFrame:
    """(lang, literals): closed literals per language tag, exactly as
    written (NULL for untagged and typed literals). It shows what the
    English-only switch of the domain tables keeps and drops."""
    o = F.col("o")
    return (
        triples.where(T.is_closed_literal(o))
        .groupBy(T.literal_lang(o).alias("lang"))
        .agg(F.count(F.lit(1)).cast("bigint").alias("literals"))
    )


def title_conflicts(triples: DataFrame, namespace: str = T.NAMESPACE, title_predicate: str = T.TITLE_PREDICATE) -> DataFrame:
    """(id, first_title, titles, distinct_titles): ids with more than one
    distinct valid raw title. first_title is the one the dictionary uses
    (smallest pos); titles counts the valid title lines."""
    valid = N.title_lines(triples, namespace, title_predicate).where("valid").select(
        "id", "pos", T.literal_text(F.col("o")).alias("title")
    )
    return (
        valid.groupBy("id")
        .agg(
            F.min_by("title", "pos").alias("first_title"),
            F.count(F.lit(1)).cast("bigint").alias("titles"),
            F.count_distinct("title").cast("bigint").alias("distinct_titles"),
        )
        .where(F.col("distinct_titles") > 1)
    )
