"""Ready-made jobs over a folder of input tables.

Each function takes a SparkSession and the folder that holds the input tables
(`dump_lines`, `predicate_lists`, `lookup_terms`, `date_windows`, each a
Parquet table named `<table>.parquet`) and returns a DataFrame. Jobs that
write outputs put them in a new folder under the session's shared folder
(`quarry.session.run_dir`) and return what they read back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.functions import terms as T
from quarry.operators import domain as D
from quarry.operators import events as E
from quarry.operators import filters as FL
from quarry.operators import lookup as LK
from quarry.operators import names as N
from quarry.operators import order as O
from quarry.operators import places as PL
from quarry.operators import profile as P
from quarry.operators import quality as QA
from quarry.operators import records as RE
from quarry.operators import topics as TO
from quarry.operators.joins import broadcast_if_small
from quarry.plans import build as B
from quarry.plans import reports as R
from quarry.session import run_dir, shared_dir
from quarry.sources import dump as DU
from quarry.sources import lists as L
from quarry.sources import tables as TB

# The lookups of the skim tool: a person's birth date, the English title
# and an author's website, as full IRIs.
SKIM_PROPERTIES = [
    "http://kb.example.org/ns/people.person.date_of_birth",
    "http://kb.example.org/key/wiki.en_title",
    "http://kb.example.org/ns/book.author.website",
]

SPOT_CHECK_PERSON = "m.0yq0"
SPOT_CHECK_COUNTRY = "m.0y9j"
PEEK_START = 1000
MARCH_1986 = ("1986-03", "1986-04")


# ---------------------------------------------------------------- inputs

def lines(spark: SparkSession, d: str) -> DataFrame:
    return DU.read_lines(spark, f"{d}/dump_lines.parquet")


def raw_lists(spark: SparkSession, d: str) -> DataFrame:
    return L.read_lists(spark, f"{d}/predicate_lists.parquet")


def lookup_terms(spark: SparkSession, d: str, kind: str) -> DataFrame:
    terms = spark.read.parquet(f"{d}/lookup_terms.parquet")
    return terms.where(F.col("kind") == kind).select(F.col("term_id").cast("bigint"), "term")


def date_windows(spark: SparkSession, d: str) -> DataFrame:
    return spark.read.parquet(f"{d}/date_windows.parquet")


def triples(spark: SparkSession, d: str) -> DataFrame:
    return DU.parse_triples(lines(spark, d))


def entries(spark: SparkSession, d: str, name: str) -> list[str]:
    return L.list_entries(raw_lists(spark, d), name)


def date_predicates(spark: SparkSession, d: str) -> list[str]:
    return L.bracketed(entries(spark, d, L.DATES))


def names(spark: SparkSession, d: str) -> DataFrame:
    """The names dictionary, checkpointed in the shared folder: every table
    job looks names up at least twice (and checks the dictionary's size
    first), so it is computed once and read back."""
    shared_dir(spark)
    return N.build_names(triples(spark, d)).checkpoint()


def domain_table(
    spark: SparkSession, d: str, list_name: str, english_only: bool = True, nm: DataFrame | None = None
) -> DataFrame:
    nm = names(spark, d) if nm is None else nm
    return D.build_domain(triples(spark, d), nm, entries(spark, d, list_name), english_only=english_only)


def people(spark: SparkSession, d: str, nm: DataFrame | None = None) -> DataFrame:
    return domain_table(spark, d, L.PEOPLE, nm=nm)


def locations(spark: SparkSession, d: str, nm: DataFrame | None = None) -> DataFrame:
    return domain_table(spark, d, L.LOCATIONS, nm=nm)


def events(spark: SparkSession, d: str, nm: DataFrame | None = None) -> DataFrame:
    nm = names(spark, d) if nm is None else nm
    return E.build_events(triples(spark, d), nm, date_predicates(spark, d))


def _config(spark: SparkSession, d: str, label: str) -> B.BuildConfig:
    return B.BuildConfig(dump=f"{d}/dump_lines.parquet", lists=f"{d}/predicate_lists.parquet", root=run_dir(spark, label))


def _subject_ids(spark: SparkSession, d: str) -> DataFrame:
    term = F.col("term")
    return lookup_terms(spark, d, "subject").select(
        "term_id",
        F.when(term.startswith(T.NAMESPACE), term.substr(F.lit(len(T.NAMESPACE) + 1), F.length(term))).otherwise(term).alias("id"),
    )


# ---------------------------------------------------------------- sources and parsing

def parse_triples(spark: SparkSession, d: str) -> DataFrame:
    """Lines → (pos, s, p, o); lines with fewer than three TAB fields dropped."""
    return triples(spark, d)


def malformed_lines(spark: SparkSession, d: str) -> DataFrame:
    """Non-blank, non-comment lines that do not parse into three fields."""
    return FL.malformed_lines(lines(spark, d))


def read_predicate_lists(spark: SparkSession, d: str) -> DataFrame:
    """The list table with entries trimmed and blank lines skipped."""
    return L.clean_lists(raw_lists(spark, d))


def count_lines(spark: SparkSession, d: str) -> DataFrame:
    return P.count_lines(lines(spark, d))


# ---------------------------------------------------------------- term cleaning

def compact_ids(spark: SparkSession, d: str) -> DataFrame:
    """Namespace IRIs → bare ids, other IRIs → inner text, in all three terms."""
    return triples(spark, d).select(
        "pos", *[T.compact(F.col(c)).alias(n) for c, n in (("s", "subject"), ("p", "predicate"), ("o", "object"))]
    )


def classify_objects(spark: SparkSession, d: str) -> DataFrame:
    return D.classify_objects(triples(spark, d))


def _literals(spark: SparkSession, d: str) -> DataFrame:
    return FL.filter_literal_objects(triples(spark, d)).select("pos", T.literal_text(F.col("o")).alias("raw"))


def unescape_literals(spark: SparkSession, d: str) -> DataFrame:
    return _literals(spark, d).select("pos", T.unescape(F.col("raw")).alias("value"))


def normalize_newlines(spark: SparkSession, d: str) -> DataFrame:
    return T.clean_literal_columns(_literals(spark, d), "raw", "value", max_chars=None).select("pos", "value")


def truncate_literals(spark: SparkSession, d: str, max_chars: int = T.MAX_CHARS) -> DataFrame:
    cleaned = T.clean_literal_columns(_literals(spark, d), "raw", "value", "truncated", max_chars)
    return cleaned.select("pos", "value", "truncated")


def decode_titles(spark: SparkSession, d: str) -> DataFrame:
    return N.decode_titles(triples(spark, d))


def extract_dates(spark: SparkSession, d: str) -> DataFrame:
    return E.extract_dates(triples(spark, d), date_predicates(spark, d)).select("pos", "date")


def empty_to_null(spark: SparkSession, d: str) -> DataFrame:
    """The people table before NULL conversion, then empty values → NULL."""
    facts = D.domain_facts(triples(spark, d), entries(spark, d, L.PEOPLE))
    raw = D.name_facts(facts, names(spark, d), keep_empty=True)
    return raw.select(*[T.empty_to_null(F.col(c)).alias(c) for c in D.DOMAIN_COLUMNS])


# ---------------------------------------------------------------- filters

def exclude_predicates(spark: SparkSession, d: str) -> DataFrame:
    return FL.exclude_predicates(triples(spark, d), entries(spark, d, L.EXCLUDE))


def include_predicates(spark: SparkSession, d: str) -> DataFrame:
    return FL.include_predicates(triples(spark, d), date_predicates(spark, d))


def filter_predicate_prefix(spark: SparkSession, d: str) -> DataFrame:
    return FL.filter_predicate_prefix(triples(spark, d), entries(spark, d, L.PEOPLE))


def filter_language(spark: SparkSession, d: str) -> DataFrame:
    return FL.filter_language(triples(spark, d))


def filter_literal_objects(spark: SparkSession, d: str) -> DataFrame:
    return FL.filter_literal_objects(triples(spark, d))


def skim_properties(spark: SparkSession, d: str) -> DataFrame:
    return FL.skim_properties(lines(spark, d), SKIM_PROPERTIES)


# ---------------------------------------------------------------- line lookups

def facts_about_topic(spark: SparkSession, d: str) -> DataFrame:
    return LK.facts_about_topic(lines(spark, d), lookup_terms(spark, d, "topic"))


def facts_of_subject(spark: SparkSession, d: str) -> DataFrame:
    return LK.facts_of_subject(lines(spark, d), lookup_terms(spark, d, "subject"))


def facts_with_property(spark: SparkSession, d: str) -> DataFrame:
    return LK.facts_with_property(lines(spark, d), lookup_terms(spark, d, "property"))


def strip_namespace(spark: SparkSession, d: str) -> DataFrame:
    return LK.strip_namespace(lines(spark, d))


def property_lines_stripped(spark: SparkSession, d: str) -> DataFrame:
    return LK.property_lines_stripped(lines(spark, d), lookup_terms(spark, d, "property"))


def _exported_properties(spark: SparkSession, d: str) -> tuple[DataFrame, DataFrame]:
    """The property terms, and every line of their text exports as written:
    (term_id, file). Each term's lines are in a folder of its own, in pos order."""
    terms = lookup_terms(spark, d, "property")
    matches = LK.facts_with_property(lines(spark, d), terms)
    out = run_dir(spark, "export_property")
    (
        matches.repartitionByRange("term_id", "pos")
        .sortWithinPartitions("term_id", "pos")
        .select("term_id", "value")
        .write.partitionBy("term_id")
        .option("lineSep", "\n")
        .text(out)
    )
    file = F.col("_metadata.file_path")
    term = F.regexp_extract(file, "/term_id=([^/]*)/[^/]*$", 1).cast(terms.schema["term_id"].dataType)
    return terms.select("term_id"), spark.read.option("lineSep", "\n").text(out).select(term.alias("term_id"), file.alias("file"))


def lookup_facts(spark: SparkSession, d: str) -> DataFrame:
    """The facts that each lookup selects, with names instead of raw terms."""
    terms = spark.read.parquet(f"{d}/lookup_terms.parquet").select(F.col("term_id").cast("bigint"), "kind", "term")
    return LK.named_facts(triples(spark, d), terms)


def export_property(spark: SparkSession, d: str) -> DataFrame:
    """Each property's matching lines written as text, then (term_id, lines)
    counted from what was written, 0 for terms that match nothing."""
    terms, written = _exported_properties(spark, d)
    counts = written.groupBy("term_id").agg(F.count(F.lit(1)).alias("_n"))
    return terms.join(counts, "term_id", "left").select("term_id", F.coalesce(F.col("_n"), F.lit(0)).cast("bigint").alias("lines"))


def property_export_files(spark: SparkSession, d: str) -> DataFrame:
    """The files of each property's text export, in the order in which they
    continue each other, with the lines of each."""
    terms, written = _exported_properties(spark, d)
    files = written.groupBy("term_id", DU.file_order(F.col("file")).alias("place"), "file").agg(F.count(F.lit(1)).cast("bigint").alias("n"))
    listed = files.groupBy("term_id").agg(F.sum("n").alias("lines"), F.array_sort(F.collect_list(F.struct("place", "file", "n"))).alias("files"))
    named = F.transform("files", lambda f: F.struct(f["file"].alias("file"), f["n"].alias("lines")))
    return terms.join(listed, "term_id", "left").select(
        "term_id", F.coalesce("lines", F.lit(0)).cast("bigint").alias("lines"),
        F.coalesce(named, F.array().cast("array<struct<file:string,lines:bigint>>")).alias("files"),
    )


# ---------------------------------------------------------------- names

def first_title_per_entity(spark: SparkSession, d: str) -> DataFrame:
    return N.first_titles(triples(spark, d))


def build_names(spark: SparkSession, d: str) -> DataFrame:
    return N.build_names(triples(spark, d))


def join_subject_names(spark: SparkSession, d: str) -> DataFrame:
    return N.join_subject_names(triples(spark, d), names(spark, d))


def join_object_names(spark: SparkSession, d: str) -> DataFrame:
    return N.join_object_names(triples(spark, d), names(spark, d))


def names_checkpoint(spark: SparkSession, d: str) -> DataFrame:
    """The dictionary written as JSON Lines and read back."""
    path = f"{run_dir(spark, 'names_checkpoint')}/names"
    TB.write_names(N.build_names(triples(spark, d)), path)
    return TB.read_names(spark, path)


# ---------------------------------------------------------------- domain tables

def build_people(spark: SparkSession, d: str) -> DataFrame:
    """The people table, written as ZSTD Parquet and read back."""
    cfg = _config(spark, d, "build_people")
    for step in (B.FILTERED, B.NAMES, B.PEOPLE):
        B.run_step(spark, cfg, step)
    return TB.read_table(spark, B.output_path(spark, cfg, B.PEOPLE), TB.DOMAIN_SCHEMA)


def build_locations(spark: SparkSession, d: str) -> DataFrame:
    """The locations table, written as ZSTD Parquet and read back."""
    cfg = _config(spark, d, "build_locations")
    for step in (B.FILTERED, B.NAMES, B.LOCATIONS):
        B.run_step(spark, cfg, step)
    return TB.read_table(spark, B.output_path(spark, cfg, B.LOCATIONS), TB.DOMAIN_SCHEMA)


def build_people_all_languages(spark: SparkSession, d: str) -> DataFrame:
    return domain_table(spark, d, L.PEOPLE, english_only=False)


def write_table(spark: SparkSession, d: str) -> DataFrame:
    path = f"{run_dir(spark, 'write_table')}/people"
    TB.write_table(people(spark, d), path)
    return TB.read_table(spark, path, TB.DOMAIN_SCHEMA)


def scan_table(spark: SparkSession, d: str) -> DataFrame:
    path = f"{run_dir(spark, 'scan_table')}/locations"
    TB.write_table(locations(spark, d), path)
    return TB.read_table(spark, path, TB.DOMAIN_SCHEMA)


# ---------------------------------------------------------------- events

def build_events(spark: SparkSession, d: str) -> DataFrame:
    """The unsorted events table, written as ZSTD Parquet and read back."""
    cfg = _config(spark, d, "build_events")
    for step in (B.FILTERED, B.NAMES, B.EVENTS_UNSORTED):
        B.run_step(spark, cfg, step)
    return TB.read_table(spark, B.output_path(spark, cfg, B.EVENTS_UNSORTED), TB.EVENTS_SCHEMA)


def sort_events(spark: SparkSession, d: str) -> DataFrame:
    """Events written in date order and read back with their position."""
    cfg = _config(spark, d, "sort_events")
    for step in (B.FILTERED, B.NAMES, B.EVENTS_UNSORTED, B.EVENTS):
        B.run_step(spark, cfg, step)
    return TB.read_in_file_order(spark, B.output_path(spark, cfg, B.EVENTS), TB.EVENTS_SCHEMA).select("seq", *E.EVENT_COLUMNS)


def write_sorted_table(spark: SparkSession, d: str) -> DataFrame:
    path = f"{run_dir(spark, 'write_sorted_table')}/events"
    TB.write_sorted_table(events(spark, d), path, E.event_order())
    return TB.read_in_file_order(spark, path, TB.EVENTS_SCHEMA).select("seq", *E.EVENT_COLUMNS)


def events_in_march_1986(spark: SparkSession, d: str) -> DataFrame:
    """What happened in March 1986, and to whom."""
    return E.events_in_range(events(spark, d), *MARCH_1986)


def events_between(spark: SparkSession, d: str) -> DataFrame:
    return E.events_between(events(spark, d), date_windows(spark, d))


def window_event_counts(spark: SparkSession, d: str) -> DataFrame:
    return E.window_event_counts(events(spark, d), date_windows(spark, d))


# ---------------------------------------------------------------- profiles

def predicate_histogram(spark: SparkSession, d: str) -> DataFrame:
    return P.predicate_histogram(lines(spark, d))


def top_predicates(spark: SparkSession, d: str) -> DataFrame:
    return P.top_counts(triples(spark, d), F.col("p"))


def top_people_predicates(spark: SparkSession, d: str) -> DataFrame:
    return P.top_counts(people(spark, d), F.col("predicate"))


def top_location_predicates(spark: SparkSession, d: str) -> DataFrame:
    return P.top_counts(locations(spark, d), F.col("predicate"))


def people_sanity_checks(spark: SparkSession, d: str) -> DataFrame:
    return P.sanity_checks(people(spark, d))


def location_sanity_checks(spark: SparkSession, d: str) -> DataFrame:
    return P.sanity_checks(locations(spark, d))


def _both_domains(spark: SparkSession, d: str, nm: DataFrame | None) -> DataFrame:
    """People and locations from one pass over the dump, told apart by `table`."""
    lists = L.all_entries(raw_lists(spark, d))
    return D.build_domains(triples(spark, d), nm, {"people": lists.get(L.PEOPLE, []), "locations": lists.get(L.LOCATIONS, [])})


def table_shape(spark: SparkSession, d: str) -> DataFrame:
    dated = E.extract_dates(triples(spark, d), date_predicates(spark, d)).select(
        F.lit("events").alias("table"), *[T.empty_to_null(T.compact(F.col(c))).alias(n) for c, n in (("s", "subject"), ("p", "predicate"))]
    )
    both = _both_domains(spark, d, None).select("table", "subject", "predicate")
    return P.table_shape(both.unionByName(dated), ["people", "locations", "events"])


def name_coverage(spark: SparkSession, d: str) -> DataFrame:
    return P.name_coverage(_both_domains(spark, d, names(spark, d)), ["people", "locations"])


def _facts_of(spark: SparkSession, d: str, list_name: str, subjects: DataFrame) -> DataFrame:
    """The domain table's rows for a few subjects (subject). Their facts are
    picked first, and titles are then read only for the ids that these facts
    hold, so neither the table nor the names of the whole dump are built."""
    shared_dir(spark)
    dump = triples(spark, d)
    facts = D.domain_facts(dump, entries(spark, d, list_name)).join(broadcast_if_small(subjects), "subject", "left_semi").checkpoint()
    ids = facts.select(F.explode(F.array("subject", "entity_id")).alias("id")).where("id IS NOT NULL").distinct()
    titles = dump.where(F.col("p") == T.TITLE_PREDICATE).join(broadcast_if_small(ids), T.namespace_id(F.col("s")) == F.col("id"), "left_semi")
    return D.name_facts(facts, N.build_names(titles))


def _subject(spark: SparkSession, subject: str) -> DataFrame:
    return spark.range(1).select(F.lit(subject).alias("subject"))


def spot_check_person(spark: SparkSession, d: str) -> DataFrame:
    return P.spot_check(_facts_of(spark, d, L.PEOPLE, _subject(spark, SPOT_CHECK_PERSON)), SPOT_CHECK_PERSON)


def spot_check_location(spark: SparkSession, d: str) -> DataFrame:
    return P.spot_check(_facts_of(spark, d, L.LOCATIONS, _subject(spark, SPOT_CHECK_COUNTRY)), SPOT_CHECK_COUNTRY)


def entity_spot_check(spark: SparkSession, d: str) -> DataFrame:
    """Up to 15 people facts per looked-up subject."""
    ids = _subject_ids(spark, d)
    return P.spot_check_many(_facts_of(spark, d, L.PEOPLE, ids.select(F.col("id").alias("subject")).distinct()), ids)


def pass_metrics(spark: SparkSession, d: str) -> DataFrame:
    """(pass, candidates, kept, truncated) for the names, people, locations
    and events passes."""
    lists = L.all_entries(raw_lists(spark, d))
    return P.pass_metrics(
        triples(spark, d), lists.get(L.PEOPLE, []), lists.get(L.LOCATIONS, []), L.bracketed(lists.get(L.DATES, []))
    )


def _exclude_list(spark: SparkSession, d: str) -> DataFrame:
    return (
        L.clean_lists(raw_lists(spark, d))
        .where(F.col("list_name") == L.EXCLUDE)
        .select(F.col("entry").alias("predicate"))
        .distinct()
    )


def _denied_counts(spark: SparkSession, d: str) -> tuple[DataFrame, DataFrame]:
    groups = P.denied_line_counts(lines(spark, d), entries(spark, d, L.EXCLUDE))
    per_predicate = _exclude_list(spark, d).join(groups.where(F.col("predicate").isNotNull()), "predicate", "left").select(
        "predicate", F.coalesce(F.col("lines"), F.lit(0)).cast("bigint").alias("lines")
    )
    return groups, per_predicate


def bulky_predicate_share(spark: SparkSession, d: str) -> DataFrame:
    """(predicate, lines, pct) for each excluded predicate: its lines and their
    share of all dump lines."""
    groups, per_predicate = _denied_counts(spark, d)
    total = groups.select(F.sum("lines")).scalar()
    return per_predicate.select("predicate", "lines", (F.col("lines") * F.lit(100.0) / total).alias("pct"))


def exclusion_report(spark: SparkSession, d: str) -> DataFrame:
    """Lines read, kept and dropped by the exclusion step, and dropped lines
    per denied predicate."""
    groups, per_predicate = _denied_counts(spark, d)
    rows = per_predicate.select(
        "predicate",
        F.lit(None).cast("bigint").alias("lines_in"),
        F.lit(None).cast("bigint").alias("kept"),
        F.col("lines").alias("dropped"),
    )
    total = groups.agg(
        F.coalesce(F.sum("lines"), F.lit(0)).cast("bigint").alias("lines_in"),
        F.coalesce(F.sum(F.when(F.col("predicate").isNull(), F.col("lines"))), F.lit(0)).cast("bigint").alias("kept"),
    ).select(
        F.lit(None).cast("string").alias("predicate"), "lines_in", "kept",
        (F.col("lines_in") - F.col("kept")).cast("bigint").alias("dropped"),
    )
    return rows.unionByName(total)


# ---------------------------------------------------------------- topics

def type_schema(spark: SparkSession, d: str) -> DataFrame:
    """Each type's properties, how many topics have them, and what they point at."""
    return TO.type_schema(triples(spark, d))


def topic_pagerank(spark: SparkSession, d: str) -> DataFrame:
    """Topics with their PageRank, so that well-known ones can be shown first."""
    return TO.topic_pagerank(triples(spark, d), names(spark, d))


def topic_search_index(spark: SparkSession, d: str) -> DataFrame:
    """From each word of a topic's names to the topic."""
    return TO.topic_search_index(triples(spark, d), names(spark, d))


# ---------------------------------------------------------------- data quality

def dangling_references(spark: SparkSession, d: str) -> DataFrame:
    """Entities pointed at as objects that have no facts of their own."""
    return QA.dangling_references(triples(spark, d))


def language_tag_profile(spark: SparkSession, d: str) -> DataFrame:
    """Closed literals per language tag."""
    return QA.language_tag_profile(triples(spark, d))


def title_conflicts(spark: SparkSession, d: str) -> DataFrame:
    """Ids with more than one distinct valid title."""
    return QA.title_conflicts(triples(spark, d))


# ---------------------------------------------------------------- ordered lines

def check_subject_blocks(spark: SparkSession, d: str) -> DataFrame:
    return O.check_subject_blocks(lines(spark, d))


def peek_lines(spark: SparkSession, d: str, start: int = PEEK_START) -> DataFrame:
    return O.peek_lines(lines(spark, d), start)


# ---------------------------------------------------------------- build steps

def exclude_pass(spark: SparkSession, d: str) -> DataFrame:
    """Step 1: the filtered checkpoint (and its gzip text export), read back
    as (pos, value)."""
    cfg = _config(spark, d, "exclude_pass")
    B.run_single_step(spark, cfg, 1)
    return DU.join_lines(TB.read_table(spark, B.output_path(spark, cfg, B.FILTERED), B.FILTERED_SCHEMA))


def write_filtered_dump(spark: SparkSession, d: str) -> DataFrame:
    """The lines that survive exclusion as gzip text, read back as
    (line_no, value) in file order."""
    kept = FL.exclude_raw_lines(lines(spark, d), entries(spark, d, L.EXCLUDE))
    path = f"{run_dir(spark, 'write_filtered_dump')}/filtered_text"
    DU.write_text(kept, path)
    return read_dump_text(spark, path)


def read_dump_text(spark: SparkSession, path: str) -> DataFrame:
    """A dump stored as (gzip) text files → (line_no, value), LF-split."""
    return O.number_rows(DU.read_text_lines(spark, path), "order").select("line_no", "value")


def build_all(spark: SparkSession, d: str) -> DataFrame:
    return B.build_all(spark, _config(spark, d, "build_all"))


def row_count_report(spark: SparkSession, d: str) -> DataFrame:
    cfg = _config(spark, d, "row_count_report")
    B.build_all_steps(spark, cfg)
    return B.row_count_report(spark, cfg)


def run_single_step(spark: SparkSession, d: str, step: int | None = None) -> DataFrame:
    return B.run_single_step(spark, _config(spark, d, "run_single_step"), step)


def report_on_build(spark: SparkSession, d: str) -> DataFrame:
    """A full build, and a report on the tables that it left."""
    cfg = _config(spark, d, "report_on_build")
    B.build_all_steps(spark, cfg)
    return R.build_report(spark, cfg.root)


# ---------------------------------------------------------------- records

def person_profiles(spark: SparkSession, d: str) -> DataFrame:
    """One readable record per person of the people table."""
    return RE.person_profiles(people(spark, d))


def expand_compound_facts(spark: SparkSession, d: str) -> DataFrame:
    """People facts that point at an unnamed node, with what the node says."""
    kept = DU.parse_triples(FL.exclude_raw_lines(lines(spark, d), entries(spark, d, L.EXCLUDE)))
    return RE.expand_compound_facts(triples(spark, d), kept, names(spark, d), entries(spark, d, L.PEOPLE))


def births_per_place(spark: SparkSession, d: str) -> DataFrame:
    """People born in each place and in the places within it."""
    return PL.births_per_place(triples(spark, d), names(spark, d))


def place_hierarchy(spark: SparkSession, d: str) -> DataFrame:
    """Each place with all places that hold it."""
    return PL.place_hierarchy(triples(spark, d), names(spark, d))


def typed_events(spark: SparkSession, d: str) -> DataFrame:
    """Events with year, month and day as numbers; events whose text is no date
    are written to a quarantine table in the shared folder."""
    typed = RE.typed_events(events(spark, d)).checkpoint()
    TB.write_table(typed.where("parts IS NULL").drop("parts"), f"{run_dir(spark, 'typed_events')}/quarantine")
    return typed.where("parts IS NOT NULL").select(*E.EVENT_COLUMNS, "parts.*")


def property_catalog(spark: SparkSession, d: str) -> DataFrame:
    """Every property of the dump with its size, content and lists."""
    return RE.property_catalog(triples(spark, d), L.all_entries(raw_lists(spark, d)))
