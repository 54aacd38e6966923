"""Counts over places that lie in other places."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.functions import terms as T
from quarry.operators.names import attach_name
from quarry.session import shared_dir

CONTAINED_BY = "location.location.containedby"
BORN_IN = "people.person.place_of_birth"


def places_around(places: DataFrame, inside: DataFrame) -> DataFrame:
    """(place, around, steps) for every place in `places` (place): itself and
    every place that holds it, at any depth, with the fewest steps up to it;
    `inside` has (place, outer).

    Each round goes one level up from the pairs that the last round found new,
    so places that contain each other in a circle end it too. Rounds are saved
    in the shared checkpoint folder.
    """
    shared_dir(places.sparkSession)
    steps = inside.distinct().checkpoint()
    found = new = places.distinct().select("place", F.col("place").alias("around"), F.lit(0).cast("bigint").alias("steps")).checkpoint()
    number = 0
    while not new.isEmpty():
        number += 1
        up = new.join(steps.select(F.col("place").alias("around"), "outer"), "around").select("place", F.col("outer").alias("around")).distinct()
        new = up.join(found, ["place", "around"], "left_anti").withColumn("steps", F.lit(number).cast("bigint")).checkpoint()
        found = found.unionByName(new)
    return found


def _linked(triples: DataFrame, namespace: str) -> DataFrame:
    """(s, p, o) as ids, for the facts whose three terms are all namespace IRIs."""
    about = F.col("p").contains(CONTAINED_BY) | F.col("p").contains(BORN_IN)
    return triples.where(about).select(*[T.entity_id(F.col(c), namespace).alias(c) for c in ("s", "p", "o")]).where("s IS NOT NULL AND o IS NOT NULL")


def place_hierarchy(triples: DataFrame, names: DataFrame, namespace: str = T.NAMESPACE) -> DataFrame:
    """(place, holder, place_name, holder_name, steps, depth): each place with
    itself and every place that holds it. `steps` is the shortest way up, and
    `depth` the place's longest one. Joined on `place`, it rolls any count per
    place up to all levels."""
    inside = _linked(triples, namespace).where(F.col("p") == CONTAINED_BY).select(F.col("s").alias("place"), F.col("o").alias("outer"))
    around = places_around(inside.select(F.explode(F.array("place", "outer")).alias("place")), inside).withColumnRenamed("around", "holder")
    depths = around.groupBy("place").agg(F.max("steps").alias("depth"))
    named = attach_name(attach_name(around.join(depths, "place"), "place", names, "place_name"), "holder", names, "holder_name")
    return named.select("place", "holder", "place_name", "holder_name", "steps", "depth")


def births_per_place(triples: DataFrame, names: DataFrame, namespace: str = T.NAMESPACE) -> DataFrame:
    """(place, name, people): how many distinct people were born in each place
    or in any place within it.

    Most people have one birthplace. They are counted per place first, and these
    counts are added up for the places around; only people with several
    birthplaces are followed one by one.
    """
    shared_dir(triples.sparkSession)
    facts = _linked(triples, namespace)
    births = facts.where(F.col("p") == BORN_IN).groupBy(F.col("s").alias("person")).agg(F.collect_set("o").alias("places")).checkpoint()
    inside = facts.where(F.col("p") == CONTAINED_BY).select(F.col("s").alias("place"), F.col("o").alias("outer"))
    around = places_around(births.select(F.explode("places").alias("place")), inside)
    once = births.where(F.size("places") == 1).groupBy(F.col("places")[0].alias("place")).agg(F.count(F.lit(1)).alias("n"))
    single = once.join(around, "place").select("around", "n")
    several = births.where(F.size("places") > 1).select("person", F.explode("places").alias("place")).join(around, "place").select("person", "around").distinct()
    counted = single.unionByName(several.select("around", F.lit(1).cast("bigint").alias("n"))).groupBy(F.col("around").alias("place")).agg(F.sum("n").alias("people"))
    return attach_name(counted, "place", names, "name").select("place", "name", "people")
