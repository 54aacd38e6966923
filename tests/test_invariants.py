"""Invariants: unique names, joins that keep every row, results that do not
depend on how the data is partitioned."""

from collections import Counter

from pyspark.sql import functions as F

from quarry import queries as Q


def test_names_unique(spark, small_dir):
    names = Q.build_names(spark, small_dir)
    assert names.count() == names.select("id").distinct().count()


def test_name_joins_keep_every_triple(spark, small_dir):
    triples = Q.parse_triples(spark, small_dir).count()
    assert Q.join_subject_names(spark, small_dir).count() == triples
    assert Q.join_object_names(spark, small_dir).count() == triples


def test_all_languages_contains_english_only(spark, small_dir):
    english = Counter(Q.build_people(spark, small_dir).collect())
    every = Counter(Q.build_people_all_languages(spark, small_dir).collect())
    assert not english - every


def test_results_do_not_depend_on_partitions(spark, odd_dir):
    before = spark.conf.get("spark.sql.shuffle.partitions")
    results = []
    try:
        for n in ("1", "13"):
            spark.conf.set("spark.sql.shuffle.partitions", n)
            results.append((
                Counter(Q.people(spark, odd_dir).collect()),
                Q.check_subject_blocks(spark, odd_dir).collect(),
                Counter(Q.sort_events(spark, odd_dir).select("seq", "date", "subject", "predicate").collect()),
            ))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert results[0] == results[1]


def test_no_empty_strings_in_tables(spark, small_dir):
    people = Q.build_people(spark, small_dir)
    assert people.where(F.greatest(*[F.col(c) == "" for c in people.columns])).count() == 0
