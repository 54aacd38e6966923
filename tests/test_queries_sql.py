"""Every job equals its DuckDB statement, on the small tables and on the
copy with shuffled and repeated rows."""

import math
from collections import Counter

import duckdb
import pytest
from pyspark.sql import functions as F

from quarry import expected_sql as X
from quarry import queries as Q

TABLES = ["dump_lines", "predicate_lists", "lookup_terms", "date_windows"]

CASES = [
    ("parse_triples", X.PARSED_TRIPLES_SQL),
    ("malformed_lines", X.MALFORMED_LINES_SQL),
    ("read_predicate_lists", X.CLEAN_LISTS_SQL),
    ("count_lines", X.LINE_COUNT_SQL),
    ("compact_ids", X.COMPACTED_TERMS_SQL),
    ("classify_objects", X.CLASSIFIED_OBJECTS_SQL),
    ("unescape_literals", X.UNESCAPED_LITERALS_SQL),
    ("normalize_newlines", X.NORMALIZED_LITERALS_SQL),
    ("truncate_literals", X.TRUNCATED_LITERALS_SQL),
    ("decode_titles", X.DECODED_TITLES_SQL),
    ("extract_dates", X.DATES_SQL),
    ("exclude_predicates", X.NOT_DENIED_TRIPLES_SQL),
    ("include_predicates", X.DATE_PREDICATE_TRIPLES_SQL),
    ("filter_predicate_prefix", X.PEOPLE_PREFIX_TRIPLES_SQL),
    ("filter_language", X.ENGLISH_OR_UNTAGGED_TRIPLES_SQL),
    ("filter_literal_objects", X.LITERAL_TRIPLES_SQL),
    ("skim_properties", X.SKIMMED_LINES_SQL),
    ("facts_about_topic", X.TOPIC_LINES_SQL),
    ("facts_of_subject", X.SUBJECT_LINES_SQL),
    ("facts_with_property", X.PROPERTY_LINES_SQL),
    ("strip_namespace", X.STRIPPED_LINES_SQL),
    ("property_lines_stripped", X.STRIPPED_PROPERTY_LINES_SQL),
    ("export_property", X.PROPERTY_LINE_COUNTS_SQL),
    ("first_title_per_entity", X.FIRST_TITLES_SQL),
    ("build_names", X.NAMES_SQL),
    ("names_checkpoint", X.NAMES_SQL),
    ("join_subject_names", X.SUBJECT_NAMES_SQL),
    ("join_object_names", X.OBJECT_NAMES_SQL),
    ("build_people", X.PEOPLE_SQL),
    ("empty_to_null", X.PEOPLE_SQL),
    ("write_table", X.PEOPLE_SQL),
    ("build_locations", X.LOCATIONS_SQL),
    ("scan_table", X.LOCATIONS_SQL),
    ("build_people_all_languages", X.PEOPLE_ALL_LANGUAGES_SQL),
    ("build_events", X.EVENTS_SQL),
    ("sort_events", X.SORTED_EVENTS_SQL),
    ("write_sorted_table", X.SORTED_EVENTS_SQL),
    ("events_in_march_1986", X.MARCH_1986_EVENTS_SQL),
    ("events_between", X.WINDOW_EVENTS_SQL),
    ("window_event_counts", X.WINDOW_EVENT_COUNTS_SQL),
    ("predicate_histogram", X.LINE_FIELD_HISTOGRAM_SQL),
    ("top_predicates", X.TOP_TRIPLE_PREDICATES_SQL),
    ("top_people_predicates", X.TOP_PEOPLE_PREDICATES_SQL),
    ("top_location_predicates", X.TOP_LOCATION_PREDICATES_SQL),
    ("name_coverage", X.NAME_COVERAGE_SQL),
    ("spot_check_person", X.PERSON_SPOT_CHECK_SQL),
    ("spot_check_location", X.COUNTRY_SPOT_CHECK_SQL),
    ("entity_spot_check", X.SUBJECTS_SPOT_CHECK_SQL),
    ("peek_lines", X.PEEKED_LINES_SQL),
    ("check_subject_blocks", X.SUBJECT_BLOCKS_SQL),
    ("bulky_predicate_share", X.DENIED_PREDICATE_SHARE_SQL),
    ("exclusion_report", X.EXCLUSION_REPORT_SQL),
    ("exclude_pass", X.KEPT_LINES_SQL),
    ("write_filtered_dump", X.KEPT_LINES_NUMBERED_SQL),
    ("pass_metrics", X.PASS_COUNTS_SQL),
    ("build_all", X.BUILT_TABLE_ROWS_SQL),
    ("row_count_report", X.BUILT_TABLE_ROWS_SQL),
    ("run_single_step", X.STEP_OUTPUT_ROWS_SQL),
    ("dangling_references", X.DANGLING_REFERENCES_SQL),
    ("language_tag_profile", X.LANGUAGE_TAGS_SQL),
    ("title_conflicts", X.TITLE_CONFLICTS_SQL),
]

ODD_CASES = {"build_people", "build_locations", "sort_events", "check_subject_blocks", "peek_lines", "build_all",
             "events_between", "entity_spot_check", "exclusion_report", "write_filtered_dump"}


def bag(rows):
    def norm(v):
        if isinstance(v, float):
            return None if math.isnan(v) else round(v, 6)
        return v

    return Counter(tuple(norm(v) for v in r) for r in rows)


def duck(folder):
    con = duckdb.connect()
    for t in TABLES:
        con.sql(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con


@pytest.fixture(scope="module")
def small_con(small_dir):
    return duck(small_dir)


@pytest.fixture(scope="module")
def odd_con(odd_dir):
    return duck(odd_dir)


@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_sql_small(spark, small_dir, small_con, name, sql):
    got = getattr(Q, name)(spark, small_dir).collect()
    want = small_con.sql(sql).fetchall()
    assert bag(got) == bag(want)


@pytest.mark.parametrize("name,sql", [c for c in CASES if c[0] in ODD_CASES], ids=sorted(ODD_CASES, key=[c[0] for c in CASES].index))
def test_matches_sql_odd(spark, odd_dir, odd_con, name, sql):
    got = getattr(Q, name)(spark, odd_dir).collect()
    want = odd_con.sql(sql).fetchall()
    assert bag(got) == bag(want)


def test_approximate_shapes(spark, small_dir, small_con):
    people = small_con.sql(X.PEOPLE_SQL).df()
    shape = Q.people_sanity_checks(spark, small_dir).first()
    assert shape.rows == len(people)
    assert shape.predicates == people.predicate.nunique()
    exact = people.subject.nunique()
    assert abs(shape.subjects - exact) <= 0.05 * exact
    by_table = {r.table: r for r in Q.table_shape(spark, small_dir).collect()}
    assert by_table["people"].rows == len(people)
    assert set(by_table) == {"people", "locations", "events"}


def test_shapes_on_empty_table(spark):
    from quarry.operators import profile as P

    empty = spark.createDataFrame([], "subject STRING, predicate STRING, object STRING, subject_name STRING, object_name STRING")
    row = P.sanity_checks(empty).first()
    assert (row.rows, row.predicates, row.subjects, row.pct_subject_named, row.pct_object_named) == (0, 0, 0, None, None)
    cov = P.name_coverage(empty.withColumn("table", F.lit("people")), ["people"]).first()
    assert (cov.pct_subject_named, cov.pct_object_named) == (None, None)
