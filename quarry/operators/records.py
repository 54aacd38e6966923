"""Readable records and catalogues made from the dump's facts: one row per
person, per compound node's statement, per dated event and per property."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarry.functions import terms as T
from quarry.operators.domain import domain_facts
from quarry.operators.filters import any_prefix, in_list
from quarry.operators.names import attach_name

# Profile column -> the predicate whose values it lists.
PROFILE_PREDICATES = {
    "born": "people.person.date_of_birth",
    "died": "people.deceased_person.date_of_death",
    "birthplace": "people.person.place_of_birth",
    "gender": "people.person.gender",
    "nationality": "people.person.nationality",
    "profession": "people.person.profession",
}
COMPOUND_PREFIX = "g."
_DATE = r"(?s)^(-?[0-9]{4})(?:-([0-9]{2})(?:-([0-9]{2})(?:T.*)?)?)?\z"


def person_profiles(people: DataFrame) -> DataFrame:
    """One row per subject of the people table: its name, the distinct values
    of each profile predicate in order, and its number of facts."""
    value = F.coalesce("object_name", "object")
    lists = [F.array_sort(F.collect_set(F.when(F.col("predicate") == p, value))).alias(c) for c, p in PROFILE_PREDICATES.items()]
    grouped = people.where(F.col("subject").isNotNull()).groupBy("subject")
    found = grouped.agg(F.max("subject_name").alias("name"), *lists, F.count(F.lit(1)).cast("bigint").alias("facts"))
    return found.select("subject", "name", *PROFILE_PREDICATES, "facts")


def expand_compound_facts(
    triples: DataFrame, kept: DataFrame, names: DataFrame, prefixes: Sequence[str], namespace: str = T.NAMESPACE
) -> DataFrame:
    """What compound nodes say about the subjects that point at them:
    (subject, predicate, node, detail, value, subject_name, value_name).

    A film role, for example, is a node of its own without a name. `triples`
    give the facts selected by `prefixes`, `kept` (triples left by the
    exclusion list) the nodes' own lines. Repeated lines change nothing, and a
    value that is itself a node is not expanded.
    """
    is_node = lambda c: F.coalesce(T.namespace_id(F.col(c), namespace).startswith(COMPOUND_PREFIX), F.lit(False))
    pointing = domain_facts(triples.where(is_node("o")), prefixes, namespace=namespace).select("subject", "predicate", F.col("entity_id").alias("node")).distinct()
    said = domain_facts(kept.where(is_node("s")), [""], namespace=namespace).select(
        F.col("subject").alias("node"), F.col("predicate").alias("detail"), F.col("object").alias("value"), "entity_id"
    )
    found = pointing.join(said.distinct(), "node")
    named = attach_name(attach_name(found, "subject", names, "subject_name"), "entity_id", names, "value_name")
    columns = ["subject", "predicate", "node", "detail", "value", "subject_name", "value_name"]
    return named.select(*[T.empty_to_null(F.col(c)).alias(c) for c in columns]).distinct()


def date_parts(date: Column) -> Column:
    """struct(year, month, day) of a date text such as "-0044-03-15T12:00";
    NULL where the text is no date. Days must exist in their month, with leap
    years by the year's number."""
    part = lambda i: F.nullif(F.regexp_extract(date, _DATE, i), F.lit("")).cast("int")
    year, month, day = part(1), part(2), part(3)
    leap = (year % 4 == 0) & ((year % 100 != 0) | (year % 400 == 0))
    last = F.when(month == 2, F.when(leap, 29).otherwise(28)).when(month.isin(4, 6, 9, 11), 30).otherwise(31)
    valid = date.rlike(_DATE) & F.coalesce(month.between(1, 12), F.lit(True)) & F.coalesce((day >= 1) & (day <= last), F.lit(True))
    return F.when(valid, F.struct(year.alias("year"), month.alias("month"), day.alias("day")))


def typed_events(events: DataFrame) -> DataFrame:
    """Events with `parts`, their date as numbers; NULL where it is no date."""
    return events.withColumn("parts", date_parts(F.col("date")))


def property_catalog(triples: DataFrame, lists: dict[str, Sequence[str]], namespace: str = T.NAMESPACE) -> DataFrame:
    """One row per property: lines, distinct subjects, how many objects are
    entities, literals and dates, and the predicate lists that select it.
    `lists` has the clean entries of people, locations, dates and exclude."""
    o, p = F.col("o"), F.col("predicate")
    literal = T.is_closed_literal(o)
    counts = triples.groupBy(F.col("p").alias("predicate")).agg(
        F.count(F.lit(1)).cast("bigint").alias("lines"),
        F.count_distinct("s").alias("subjects"),
        F.count_if(o.startswith(T.ns_open(namespace))).alias("entities"),
        F.count_if(literal).alias("literals"),
        F.count_if(literal & date_parts(T.literal_text(o)).isNotNull()).alias("dates"),
    )
    selects = {
        "dates": in_list(p, [f"<{e}>" for e in lists.get("dates", [])]),
        "exclude": in_list(p, lists.get("exclude", [])),
        "locations": any_prefix(p, lists.get("locations", [])),
        "people": any_prefix(p, lists.get("people", [])),
    }
    return counts.withColumn("lists", F.array_compact(F.array(*[F.when(test, F.lit(name)) for name, test in selects.items()])))
