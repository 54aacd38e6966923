"""Profiles of the dump and of the built tables."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quarry.functions import terms as T
from quarry.operators.filters import any_prefix, in_list, language_dropped
from quarry.operators.joins import broadcast_if_small

TOP_N = 15
SPOT_CHECK_ROWS = 15
SPOT_CHECK_CHARS = 60


def count_lines(lines: DataFrame) -> DataFrame:
    """(lines): every line counted, blank, comment and repeated ones too."""
    return lines.select(F.count(F.lit(1)).cast("bigint").alias("lines"))


def predicate_histogram(lines: DataFrame) -> DataFrame:
    """(predicate, n): lines per second white-space-separated field; lines
    with fewer than two fields count under ''. Partial aggregation on the map
    side keeps the dominant predicates from overloading one task."""
    return (
        lines.groupBy(T.second_word(F.col("value")).alias("predicate"))
        .agg(F.count(F.lit(1)).cast("bigint").alias("n"))
    )


def top_counts(df: DataFrame, group: Column, n: int = TOP_N, label: str = "predicate") -> DataFrame:
    """(rank, label, n): the `n` largest groups, ties by label ascending
    (NULL first). The group counts are aggregated in parallel; only the top
    `n` of them are kept in one place."""
    counts = df.groupBy(group.alias(label)).agg(F.count(F.lit(1)).cast("bigint").alias("n"))
    top = counts.orderBy(F.col("n").desc(), F.col(label).asc_nulls_first()).limit(n)
    return top.select(
        F.row_number().over(Window.orderBy(F.col("n").desc(), F.col(label).asc_nulls_first())).cast("bigint").alias("rank"),
        label,
        "n",
    )


def named_share(named: Column, rows: Column) -> Column:
    """100 × named ÷ rows, rounded half away from zero to one decimal; NULL
    when there are no rows."""
    return F.round(F.try_divide(named.cast("double") * F.lit(100.0), F.nullif(rows, F.lit(0))), 1)


# Subjects are counted with a HyperLogLog sketch of 2^14 buckets: about 0.8%
# relative error, exact for small counts.
SKETCH_LG_K = 14


def _shapes(tables: DataFrame, with_names: bool) -> DataFrame:
    """One row per `table` of a frame that holds several: rows, exact distinct
    predicates, approximate distinct subjects (and named-row counts when
    `with_names`).

    Rows are first grouped by predicate (partial aggregation, one subject
    sketch per group), then the groups are summed and their sketches merged,
    so neither distinct count needs the rows expanded or gathered.
    """
    extra = [F.count("subject_name").alias("_sn"), F.count("object_name").alias("_on")] if with_names else []
    groups = tables.groupBy("table", "predicate").agg(
        F.count(F.lit(1)).alias("_n"), F.hll_sketch_agg("subject", SKETCH_LG_K).alias("_h"), *extra
    )
    return groups.groupBy("table").agg(
        F.sum("_n").alias("rows"),
        F.count("predicate").alias("predicates"),
        F.hll_sketch_estimate(F.hll_union_agg("_h")).alias("subjects"),
        *([F.sum("_sn").alias("_sn"), F.sum("_on").alias("_on")] if with_names else []),
    )


def _each(names: Sequence[str], found: DataFrame) -> DataFrame:
    """A row for each name, with zero counts where `found` has no such table."""
    listed = found.sparkSession.range(1).select(F.explode(F.array(*[F.lit(n) for n in names])).alias("table"))
    return listed.join(found, "table", "left").select("table", *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) for c in found.columns if c != "table"])


def sanity_checks(table: DataFrame) -> DataFrame:
    """(rows, predicates, subjects, pct_subject_named, pct_object_named).

    subjects is approximate (see SKETCH_LG_K); the rest are exact.
    """
    shape = _each(["all"], _shapes(table.withColumn("table", F.lit("all")), with_names=True))
    return shape.select(
        "rows", "predicates", "subjects",
        named_share(F.col("_sn"), F.col("rows")).alias("pct_subject_named"),
        named_share(F.col("_on"), F.col("rows")).alias("pct_object_named"),
    )


def table_shape(tables: DataFrame, names: Sequence[str]) -> DataFrame:
    """(table, rows, predicates, subjects) for each name, from one frame whose
    column `table` tells the tables apart."""
    return _each(names, _shapes(tables, with_names=False))


def name_coverage(tables: DataFrame, names: Sequence[str]) -> DataFrame:
    """(table, pct_subject_named, pct_object_named) for each name, from one
    frame whose column `table` tells the tables apart."""
    counts = tables.groupBy("table").agg(F.count(F.lit(1)).alias("_n"), F.count("subject_name").alias("_sn"), F.count("object_name").alias("_on"))
    return _each(names, counts).select(
        "table",
        named_share(F.col("_sn"), F.col("_n")).alias("pct_subject_named"),
        named_share(F.col("_on"), F.col("_n")).alias("pct_object_named"),
    )


def spot_check(table: DataFrame, subject: str, n: int = SPOT_CHECK_ROWS, chars: int = SPOT_CHECK_CHARS) -> DataFrame:
    """(rank, predicate, object, subject_name, object_name): up to `n` facts of
    one subject, objects cut to `chars` code points, ordered by predicate,
    cut object and object name (NULL first)."""
    facts = table.where(F.col("subject") == subject).select(
        "predicate", F.substring("object", 1, chars).alias("object"), "subject_name", "object_name"
    )
    order = [F.col(c).asc_nulls_first() for c in ("predicate", "object", "object_name", "subject_name")]
    top = facts.orderBy(*order).limit(n)
    return top.select(
        F.row_number().over(Window.orderBy(*order)).cast("bigint").alias("rank"),
        "predicate", "object", "subject_name", "object_name",
    )


def spot_check_many(table: DataFrame, subjects: DataFrame, n: int = SPOT_CHECK_ROWS, chars: int = SPOT_CHECK_CHARS) -> DataFrame:
    """(term_id, rank, predicate, object, subject_name, object_name): up to
    `n` facts per looked-up subject (`subjects` holds term_id and id).

    A lookup list within the broadcast bound is broadcast, so the table is not
    shuffled for the match; a longer one is hash-joined. The rank filter lets Spark keep only the top `n` rows per term
    inside every task before the shuffle, so a subject holding a large share
    of the table never gathers all its facts in one place.
    """
    order = [F.col(c).asc_nulls_first() for c in ("predicate", "object", "object_name", "subject_name")]
    wanted = broadcast_if_small(subjects.select("term_id", F.col("id").alias("subject")))
    facts = table.join(wanted, "subject").select(
        "term_id", "predicate", F.substring("object", 1, chars).alias("object"), "subject_name", "object_name"
    )
    ranked = facts.withColumn("rank", F.row_number().over(Window.partitionBy("term_id").orderBy(*order)))
    return ranked.where(F.col("rank") <= n).select(
        "term_id", F.col("rank").cast("bigint").alias("rank"), "predicate", "object", "subject_name", "object_name"
    )


def pass_metrics(
    triples: DataFrame,
    people_prefixes: Sequence[str],
    location_prefixes: Sequence[str],
    date_predicates: Sequence[str],
    *,
    namespace: str = T.NAMESPACE,
    title_predicate: str = T.TITLE_PREDICATE,
    english_only: bool = True,
    max_chars: int = T.MAX_CHARS,
) -> DataFrame:
    """(pass, candidates, kept, truncated) for the names, people, locations
    and events passes, from one scan of the triples.

    Candidates are the triples each pass looks at (title lines of namespace
    subjects; triples with a list prefix; triples with a date predicate).
    Kept are the rows each pass writes: distinct ids with a valid title, and
    the domain and event rows, whose conditions are counted directly.
    Truncated counts the domain objects cut to `max_chars` code points.
    """
    o, p = F.col("o"), F.col("p")
    closed = T.is_closed_literal(o)
    usable = ~T.is_open_literal(o)
    if english_only:
        usable = usable & ~language_dropped(o)
    is_title = (p == title_predicate) & F.col("s").startswith(T.ns_open(namespace))
    flags = triples.select(
        is_title.alias("title"),
        (is_title & closed).alias("valid_title"),
        F.when(is_title & closed, T.namespace_id(F.col("s"), namespace)).alias("titled_id"),
        any_prefix(p, people_prefixes).alias("people"),
        any_prefix(p, location_prefixes).alias("locations"),
        in_list(p, date_predicates).alias("dated"),
        usable.alias("usable"),
        closed.alias("closed"),
        # Decoding never lengthens a text, so only these can exceed the cap.
        F.when(closed & (F.length(o) > max_chars) & any_prefix(p, [*people_prefixes, *location_prefixes]), T.literal_text(o)).alias("_raw"),
    )
    long_flags = T.clean_literal_columns(flags, "_raw", "_text", "long", max_chars)
    cut = F.col("usable") & F.col("closed") & F.coalesce(F.col("long"), F.lit(False))
    totals = long_flags.agg(
        F.count_if("title").alias("names_candidates"),
        F.count_distinct("titled_id").alias("names_kept"),
        F.count_if("people").alias("people_candidates"),
        F.count_if(F.col("people") & F.col("usable")).alias("people_kept"),
        F.count_if(F.col("people") & cut).alias("people_truncated"),
        F.count_if("locations").alias("locations_candidates"),
        F.count_if(F.col("locations") & F.col("usable")).alias("locations_kept"),
        F.count_if(F.col("locations") & cut).alias("locations_truncated"),
        F.count_if("dated").alias("events_candidates"),
        F.count_if(F.col("dated") & F.col("closed")).alias("events_kept"),
    )
    rows = [
        F.struct(F.lit(name).alias("pass"), F.col(f"{name}_candidates").alias("candidates"),
                 F.col(f"{name}_kept").alias("kept"),
                 (F.col(f"{name}_truncated") if name in ("people", "locations") else F.lit(0)).alias("truncated"))
        for name in ("names", "people", "locations", "events")
    ]
    return totals.select(F.explode(F.array(*rows)).alias("r")).select(
        "r.pass",
        F.col("r.candidates").cast("bigint").alias("candidates"),
        F.col("r.kept").cast("bigint").alias("kept"),
        F.col("r.truncated").cast("bigint").alias("truncated"),
    )


def denied_line_counts(lines: DataFrame, deny: Sequence[str]) -> DataFrame:
    """(predicate, lines): lines per denied predicate that occurs, plus one
    row with a NULL predicate counting every other line.

    One partial aggregation over the raw lines, testing each line in place;
    the result has at most one row per list entry plus one, so the totals
    (all lines, kept lines) follow from it without another scan.
    """
    value = F.col("value")
    field = T.predicate_field(value)
    denied = F.when(T.has_three_fields(value) & in_list(field, deny), field)
    return lines.groupBy(denied.alias("predicate")).agg(F.count(F.lit(1)).cast("bigint").alias("lines"))
