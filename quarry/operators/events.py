"""The events timeline: one row per date fact, kept as text and sorted as text."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.functions import terms as T
from quarry.operators.filters import in_list
from quarry.operators.joins import broadcast_in_chunks, fits_broadcast
from quarry.operators.names import attach_name

EVENT_COLUMNS = ["date", "subject", "predicate", "subject_name"]
PREFIX_CHARS = 4


def extract_dates(triples: DataFrame, date_predicates: Sequence[str]) -> DataFrame:
    """(pos, s, p, date) for date facts with a closed literal object.

    date is the raw text between the opening and the last quote: not
    unescaped, validated or cut. Entity objects and unclosed literals give no
    row.
    """
    o = F.col("o")
    return triples.where(in_list(F.col("p"), date_predicates) & T.is_closed_literal(o)).select(
        "pos", "s", "p", T.literal_text(o).alias("date")
    )


def build_events(
    triples: DataFrame, names: DataFrame, date_predicates: Sequence[str], namespace: str = T.NAMESPACE
) -> DataFrame:
    """The unsorted events table (date, subject, predicate, subject_name)."""
    dated = extract_dates(triples, date_predicates).select(
        "pos",
        T.empty_to_null(F.col("date")).alias("date"),
        T.compact(F.col("s"), namespace).alias("subject"),
        T.compact(F.col("p"), namespace).alias("predicate"),
    )
    named = attach_name(dated, "subject", names, "subject_name")
    return named.select(*[T.empty_to_null(F.col(c)).alias(c) for c in EVENT_COLUMNS])


def event_order():
    """Date text ascending by code point with NULLs last, then subject and
    predicate as tie-breakers."""
    return [F.col("date").asc_nulls_last(), F.col("subject").asc_nulls_first(), F.col("predicate").asc_nulls_first()]


def events_in_range(events: DataFrame, lo: str, hi: str, named_only: bool = False) -> DataFrame:
    """Events with lo <= date < hi, compared as text; NULL dates never match."""
    chosen = events.where((F.col("date") >= F.lit(lo)) & (F.col("date") < F.lit(hi)))
    if named_only:
        chosen = chosen.where(F.col("subject_name").isNotNull())
    return chosen


def events_between(events: DataFrame, windows: DataFrame, max_rows: int = 10_000) -> DataFrame:
    """(window_id, date, subject, predicate, subject_name) for every event in
    every window [lo, hi), named events only where named_only is set.

    A short list of windows is broadcast and each event tested in place. A
    range has no equality key, so a long list is first matched with the
    beginnings (four characters, usually the year) that the events' dates
    have. There are few of those, and each window takes the ones between its
    bounds' own beginnings. Events and windows then meet by an equality join,
    and the exact bounds are tested last.
    """
    w = windows.select(
        F.col("window_id").cast("bigint").alias("window_id"),
        F.col("lo").alias("_lo"),
        F.col("hi").alias("_hi"),
        F.col("named_only").alias("_named_only"),
    )
    inside = (
        (F.col("date") >= F.col("_lo"))
        & (F.col("date") < F.col("_hi"))
        & (~F.col("_named_only") | F.col("subject_name").isNotNull())
    )
    if fits_broadcast(w, max_rows):
        return events.join(F.broadcast(w), inside).select("window_id", *EVENT_COLUMNS)
    start = lambda c: F.substring(c, 1, PREFIX_CHARS)
    starts = events.where(F.col("date").isNotNull()).select(start("date").alias("_start")).distinct()
    between = (F.col("_start") >= start("_lo")) & (F.col("_start") <= start("_hi"))
    spread = broadcast_in_chunks(starts, lambda side: w.join(side, between), key="_start")
    return events.withColumn("_start", start("date")).join(spread, "_start").where(inside).select("window_id", *EVENT_COLUMNS)


def window_event_counts(events: DataFrame, windows: DataFrame) -> DataFrame:
    """(window_id, events, named) for every window, 0 where nothing matches."""
    matched = events_between(events, windows).groupBy("window_id").agg(
        F.count(F.lit(1)).alias("events"), F.count("subject_name").alias("named")
    )
    return (
        windows.select(F.col("window_id").cast("bigint").alias("window_id"))
        .join(matched, "window_id", "left")
        .select(
            "window_id",
            F.coalesce(F.col("events"), F.lit(0)).cast("bigint").alias("events"),
            F.coalesce(F.col("named"), F.lit(0)).cast("bigint").alias("named"),
        )
    )
