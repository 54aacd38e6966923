"""Reports on a finished build, from its stored tables alone.

Each job takes the build's root folder. The dump, the lists and all checkpoints
may be gone. Filters reach the Parquet files: a date range reads only the row
groups that hold it, because the events are stored in date order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.operators import events as E
from quarry.operators import profile as P
from quarry.plans.build import EVENTS, LOCATIONS, PEOPLE
from quarry.sources import storage
from quarry.sources.tables import DOMAIN_SCHEMA, EVENTS_SCHEMA, read_table

TABLES = {PEOPLE: DOMAIN_SCHEMA, LOCATIONS: DOMAIN_SCHEMA, EVENTS: EVENTS_SCHEMA}
MARCH_1986 = ("1986-03", "1986-04")


def stored_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """One of a build's tables; a missing one is an error."""
    found = storage.current(spark, f"{root.rstrip('/')}/{name}")
    if found is None:
        raise FileNotFoundError(f"{name!r} is missing or unfinished in {root}")
    return read_table(spark, found.folder, TABLES[name])


def build_report(spark: SparkSession, root: str) -> DataFrame:
    """One row per table: (file, rows, predicates, subjects, pct_subject_named,
    pct_object_named, top_predicates).

    The number of subjects is approximate, all else exact. Every table is read
    once: its rows are counted per predicate, with a sketch of the subjects, and
    both the totals and the commonest predicates follow from these counts.
    """
    columns = ["subject", "predicate", "subject_name", "object_name"]
    rows = None
    for name in TABLES:
        table = stored_table(spark, root, name).select(F.lit(name).alias("file"), *[F.col(c) if c in TABLES[name] else F.lit(None).cast("string").alias(c) for c in columns])
        rows = table if rows is None else rows.unionByName(table)
    groups = rows.groupBy("file", "predicate").agg(
        F.count(F.lit(1)).alias("n"), F.count("subject_name").alias("sn"), F.count("object_name").alias("on"), F.hll_sketch_agg("subject", P.SKETCH_LG_K).alias("h")
    )
    order = [F.col("n").desc(), F.col("predicate").asc_nulls_first()]
    place = F.row_number().over(Window.partitionBy("file").orderBy(*order))
    common = groups.select("file", "predicate", "n", place.alias("place")).where(F.col("place") <= P.TOP_N)
    listed = F.transform(F.array_sort(F.collect_list(F.struct("place", "predicate", "n"))), lambda x: F.struct(x["predicate"].alias("predicate"), x["n"].alias("n")))
    totals = groups.groupBy("file").agg(
        F.sum("n").alias("rows"), F.count("predicate").alias("predicates"), F.hll_sketch_estimate(F.hll_union_agg("h")).alias("subjects"), F.sum("sn").alias("sn"), F.sum("on").alias("on")
    )
    files = spark.range(1).select(F.explode(F.array(*map(F.lit, TABLES))).alias("file"))
    found = files.join(totals, "file", "left").join(common.groupBy("file").agg(listed.alias("top")), "file", "left")
    count = lambda c: F.coalesce(c, F.lit(0)).cast("bigint").alias(c)
    return found.select(
        "file", count("rows"), count("predicates"), count("subjects"),
        P.named_share(F.col("sn"), F.col("rows")).alias("pct_subject_named"),
        F.when(F.col("file") != EVENTS, P.named_share(F.col("on"), F.col("rows"))).alias("pct_object_named"),
        F.coalesce("top", F.array().cast("array<struct<predicate:string,n:bigint>>")).alias("top_predicates"),
    )


def subject_facts(spark: SparkSession, root: str, subject: str, table: str = PEOPLE) -> DataFrame:
    """Up to 15 stored facts of one subject, objects cut to 60 characters."""
    return P.spot_check(stored_table(spark, root, table), subject)


def events_in_range(spark: SparkSession, root: str, lo: str = MARCH_1986[0], hi: str = MARCH_1986[1], named_only: bool = False) -> DataFrame:
    """The stored events with lo <= date < hi, compared as text."""
    return E.events_in_range(stored_table(spark, root, EVENTS), lo, hi, named_only)


def events_in_windows(spark: SparkSession, root: str, windows: DataFrame) -> DataFrame:
    """The stored events of many windows (window_id, lo, hi, named_only). Only the
    dates between the first and the last bound are read."""
    lo, hi = windows.where("lo < hi").agg(F.min("lo"), F.max("hi")).first()
    return E.events_between(events_in_range(spark, root, lo or "", hi or ""), windows)
