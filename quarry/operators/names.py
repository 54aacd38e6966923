"""The names dictionary: one readable English title per namespace id."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.functions import terms as T
from quarry.operators.joins import MAX_BROADCAST_ROWS, skew_safe_lookup


def title_lines(triples: DataFrame, namespace: str = T.NAMESPACE, title_predicate: str = T.TITLE_PREDICATE) -> DataFrame:
    """Title facts about namespace subjects: (pos, id, o, valid)."""
    s = F.col("s")
    return triples.where((F.col("p") == title_predicate) & s.startswith(T.ns_open(namespace))).select(
        "pos",
        T.namespace_id(s, namespace).alias("id"),
        "o",
        T.is_closed_literal(F.col("o")).alias("valid"),
    )


def first_titles(triples: DataFrame, namespace: str = T.NAMESPACE, title_predicate: str = T.TITLE_PREDICATE) -> DataFrame:
    """The first valid title line per id, in pos order: (id, pos, title).

    title is the raw text between the quotes, undecoded. Invalid title lines
    never win and never block a later one. The aggregation is partial on the
    map side, so an id with many title lines costs one row per task.
    """
    valid = title_lines(triples, namespace, title_predicate).where("valid")
    return (
        valid.groupBy("id")
        .agg(F.min_by(F.struct("pos", "o"), F.col("pos")).alias("_first"))
        .select("id", F.col("_first.pos").alias("pos"), T.literal_text(F.col("_first.o")).alias("title"))
    )


def decode_titles(triples: DataFrame, namespace: str = T.NAMESPACE, title_predicate: str = T.TITLE_PREDICATE) -> DataFrame:
    """Every valid title line decoded to readable text: (pos, id, name)."""
    raw = title_lines(triples, namespace, title_predicate).where("valid").select(
        "pos", "id", T.literal_text(F.col("o")).alias("raw")
    )
    return T.decode_title_column(raw, "raw", "name").select("pos", "id", "name")


def build_names(triples: DataFrame, namespace: str = T.NAMESPACE, title_predicate: str = T.TITLE_PREDICATE) -> DataFrame:
    """The dictionary (id, name): the first valid title per id, decoded.

    Decoding runs after the aggregation, once per id. An empty first title
    still wins and becomes a NULL name.
    """
    decoded = T.decode_title_column(first_titles(triples, namespace, title_predicate), "title", "_decoded")
    return decoded.select("id", T.empty_to_null(F.col("_decoded")).alias("name"))


def attach_name(
    df: DataFrame, key: str, names: DataFrame, out: str, hot: DataFrame | None = None,
    broadcast_rows: int = MAX_BROADCAST_ROWS,
) -> DataFrame:
    """Add `out`, the name of the id in column `key` (NULL when the id has no
    name or the key is NULL); the row count never changes. `hot` may hold
    hot keys found earlier by `hot_keys`; see `skew_safe_lookup`."""
    return skew_safe_lookup(
        df, key, names.withColumnRenamed("name", out), "id", [out], hot=hot, broadcast_rows=broadcast_rows
    )


def join_subject_names(triples: DataFrame, names: DataFrame, namespace: str = T.NAMESPACE) -> DataFrame:
    """(pos, subject, subject_name) for every triple, subject compacted."""
    keyed = triples.select("pos", T.compact(F.col("s"), namespace).alias("subject"))
    return attach_name(keyed, "subject", names, "subject_name")


def join_object_names(triples: DataFrame, names: DataFrame, namespace: str = T.NAMESPACE) -> DataFrame:
    """(pos, entity_id, object_name) for every triple: objects that are
    namespace entities get their name, all others NULL. A literal that
    spells an id is not an entity."""
    keyed = triples.select("pos", T.namespace_id(F.col("o"), namespace).alias("entity_id"))
    return attach_name(keyed, "entity_id", names, "object_name")
