"""Domain tables (people, locations): facts chosen by predicate prefix, with
cleaned objects and names for both ends."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.functions import terms as T
from quarry.operators.filters import any_prefix, language_dropped
from quarry.operators.joins import MAX_BROADCAST_ROWS, broadcast_lookup, fits_broadcast, hot_keys
from quarry.operators.names import attach_name
from quarry.session import shuffle_partitions

DOMAIN_COLUMNS = ["subject", "predicate", "object", "subject_name", "object_name"]


def classify_objects(triples: DataFrame, namespace: str = T.NAMESPACE) -> DataFrame:
    """Split each object by its first character: (pos, kind, value, entity_id, lang).

    'entity' for namespace IRIs (value is the id), 'iri' for other IRIs
    (value is the inner text), 'literal' for closed quoted literals (value is
    the raw text up to the last quote, lang the tag after it), 'other' for
    the rest (value unchanged). Literals with no closing quote are dropped.
    """
    o = F.col("o")
    entity = T.namespace_id(o, namespace)
    closed = T.is_closed_literal(o)
    kind = (
        F.when(entity.isNotNull(), F.lit("entity"))
        .when(o.startswith("<"), F.lit("iri"))
        .when(closed, F.lit("literal"))
        .otherwise(F.lit("other"))
    )
    value = (
        F.when(entity.isNotNull(), entity)
        .when(o.startswith("<"), T.compact(o, namespace))
        .when(closed, T.literal_text(o))
        .otherwise(o)
    )
    return triples.where(~T.is_open_literal(o)).select(
        "pos", kind.alias("kind"), value.alias("value"), entity.alias("entity_id"), T.literal_lang(o).alias("lang")
    )


def domain_facts(
    triples: DataFrame,
    prefixes: Sequence[str],
    *,
    english_only: bool = True,
    max_chars: int = T.MAX_CHARS,
    namespace: str = T.NAMESPACE,
    keep: Sequence[str] = (),
) -> DataFrame:
    """Facts whose predicate starts with a prefix, objects cleaned, no names:
    (pos, subject, predicate, object, entity_id, cut), plus the `keep`
    columns of `triples`.

    Objects: a namespace IRI gives its id, another IRI its inner text, a
    closed literal its unescaped, newline-normalised text capped at
    `max_chars` code points (cut says whether it was capped), anything else
    stays. Unclosed literals are dropped, and so are literals tagged with a
    language other than exactly 'en' when `english_only` is set.
    """
    o = F.col("o")
    chosen = triples.where(any_prefix(F.col("p"), prefixes) & ~T.is_open_literal(o))
    if english_only:
        chosen = chosen.where(~language_dropped(o))
    parts = chosen.select(
        "pos",
        T.compact(F.col("s"), namespace).alias("subject"),
        T.compact(F.col("p"), namespace).alias("predicate"),
        "o",
        T.namespace_id(o, namespace).alias("entity_id"),
        F.when(T.is_closed_literal(o), T.literal_text(o)).alias("_raw"),
        *keep,
    )
    cleaned = T.clean_literal_columns(parts, "_raw", "_text", "_cut", max_chars)
    obj = (
        F.when(F.col("entity_id").isNotNull(), F.col("entity_id"))
        .when(o.startswith("<"), T.compact(o, namespace))
        .when(F.col("_raw").isNotNull(), F.col("_text"))
        .otherwise(o)
    )
    return cleaned.select(
        "pos", "subject", "predicate", obj.alias("object"), "entity_id",
        F.coalesce(F.col("_cut"), F.lit(False)).alias("cut"), *keep,
    )


def attach_names(facts: DataFrame, names: DataFrame, broadcast_rows: int = MAX_BROADCAST_ROWS) -> DataFrame:
    """Add subject_name and object_name to domain facts.

    A dictionary within the broadcast bound is broadcast to both lookups;
    a larger one is joined with salting, the hot subjects and objects of
    both lookups coming from one aggregation.
    """
    if fits_broadcast(names, broadcast_rows):
        named = broadcast_lookup(facts, "subject", names.withColumnRenamed("name", "subject_name"), "id", ["subject_name"])
        return broadcast_lookup(named, "entity_id", names.withColumnRenamed("name", "object_name"), "id", ["object_name"])
    hot = hot_keys(facts, ["subject", "entity_id"], max(shuffle_partitions(facts.sparkSession), 2))
    named = attach_name(facts, "subject", names, "subject_name", hot, broadcast_rows=0)
    return attach_name(named, "entity_id", names, "object_name", hot, broadcast_rows=0)


def name_facts(
    facts: DataFrame, names: DataFrame, *, keep_empty: bool = False, broadcast_rows: int = MAX_BROADCAST_ROWS
) -> DataFrame:
    """Attach subject and object names to domain facts and store empty values
    as NULL: (subject, predicate, object, subject_name, object_name)."""
    named = attach_names(facts, names, broadcast_rows)
    if keep_empty:
        return named.select(*DOMAIN_COLUMNS)
    return named.select(*[T.empty_to_null(F.col(c)).alias(c) for c in DOMAIN_COLUMNS])


def build_domain(
    triples: DataFrame,
    names: DataFrame,
    prefixes: Sequence[str],
    *,
    english_only: bool = True,
    max_chars: int = T.MAX_CHARS,
    namespace: str = T.NAMESPACE,
) -> DataFrame:
    """A domain table from triples, names and a prefix list."""
    facts = domain_facts(triples, prefixes, english_only=english_only, max_chars=max_chars, namespace=namespace)
    return name_facts(facts, names)


def build_domains(
    triples: DataFrame,
    names: DataFrame | None,
    tables: dict[str, Sequence[str]],
    *,
    english_only: bool = True,
    max_chars: int = T.MAX_CHARS,
    namespace: str = T.NAMESPACE,
) -> DataFrame:
    """Several domain tables from one pass: (table, subject, predicate,
    object, subject_name, object_name), `tables` mapping each table name to
    its prefix list.

    The triples are read, cleaned and named once for all the lists together;
    each fact carries the names of the tables whose prefixes its predicate
    matches, and only at the end is it repeated once per such table (lists
    may overlap). `where(table == name)` gives the same rows as
    `build_domain` with that list. Without `names` the facts stay unnamed:
    (table, subject, predicate, object).
    """
    every = list(dict.fromkeys(x for prefixes in tables.values() for x in prefixes))
    tagged = triples.withColumn(
        "_tables",
        F.array_compact(F.array(*[F.when(any_prefix(F.col("p"), ps), F.lit(name)) for name, ps in tables.items()])),
    )
    facts = domain_facts(
        tagged, every, english_only=english_only, max_chars=max_chars, namespace=namespace, keep=["_tables"]
    )
    named = facts if names is None else attach_names(facts, names)
    columns = [c for c in DOMAIN_COLUMNS if c in named.columns]
    return named.select(F.explode("_tables").alias("table"), *[T.empty_to_null(F.col(c)).alias(c) for c in columns])
