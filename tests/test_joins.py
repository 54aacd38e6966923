"""Skew-safe lookups give the same rows as a plain left join."""

from collections import Counter

from pyspark.sql import functions as F

from quarry.operators.joins import broadcast_in_chunks, fits_broadcast, hot_keys, skew_safe_lookup


def facts_and_names(spark):
    # One key holds about a third of the rows, many rows have no key.
    facts = spark.range(0, 6000).select(
        F.col("id").alias("pos"),
        F.when(F.col("id") % 3 == 0, F.lit("hot"))
        .when(F.col("id") % 3 == 1, F.lit(None).cast("string"))
        .otherwise(F.concat(F.lit("k"), (F.col("id") % 50).cast("string")))
        .alias("key"),
    )
    names = spark.createDataFrame(
        [("hot", "Hot name")] + [(f"k{i}", f"name {i}") for i in range(0, 50, 2)], "id STRING, name STRING"
    )
    return facts, names


def test_salted_lookup_equals_plain_join(spark):
    facts, names = facts_and_names(spark)
    want = Counter(facts.join(names, facts.key == names.id, "left").select("pos", "key", "name").collect())
    got_df = skew_safe_lookup(facts, "key", names, "id", ["name"], broadcast_rows=0, partitions=16)
    got = Counter(got_df.select("pos", "key", "name").collect())
    assert got == want
    assert got_df.count() == facts.count()


def test_salted_lookup_spreads_hot_and_null_keys(spark):
    facts, names = facts_and_names(spark)
    # Keep the shuffle join and its partitions as planned, as on a large input.
    settings = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.enabled": "false"}
    before = {k: spark.conf.get(k) for k in settings}
    try:
        for k, v in settings.items():
            spark.conf.set(k, v)
        out = skew_safe_lookup(facts, "key", names, "id", ["name"], broadcast_rows=0, partitions=16)
        sizes = [r[0] for r in out.groupBy(F.spark_partition_id()).count().select("count").collect()]
    finally:
        for k, v in before.items():
            spark.conf.set(k, v)
    assert len(sizes) > 4
    assert max(sizes) < 0.25 * facts.count()


def test_hot_keys_are_bounded(spark):
    facts, _ = facts_and_names(spark)
    hot = {(r._hot_col, r._hot_key, r._hot_salts) for r in hot_keys(facts, ["key"], 16).collect()}
    # "hot" holds a third of the rows: sixteen partitions' worth / 3, rounded up.
    assert hot == {("key", "hot", 6)}


def test_joins_do_not_search_for_hot_keys_again(spark):
    facts, _ = facts_and_names(spark)
    hot = hot_keys(facts, ["pos", "key"], 16)
    assert "Range" not in hot._jdf.queryExecution().executedPlan().toString()
    assert hot_keys(facts.limit(0), ["key"], 16).collect() == []


def test_broadcast_check(spark):
    df = spark.range(0, 100).select(F.col("id").cast("string").alias("v"))
    assert fits_broadcast(df, 100)
    assert not fits_broadcast(df, 99)
    assert not fits_broadcast(df, 1000, max_bytes=10)


def test_chunked_broadcast_is_exact(spark):
    terms = spark.createDataFrame([(i, f"w{i}") for i in range(40)], "term_id BIGINT, term STRING")
    lines = spark.createDataFrame([(i, f"x w{i % 45} y") for i in range(200)], "pos BIGINT, value STRING")

    def match(side):
        return lines.join(side, F.col("value").contains(F.col("term"))).select("term_id", "pos")

    whole = Counter(match(terms).collect())
    pieces = Counter(broadcast_in_chunks(terms, match, max_rows=7, key="term_id").collect())
    assert pieces == whole


def test_salted_names_equal_broadcast_names(spark, small_dir):
    from quarry import queries as Q
    from quarry.operators import domain as D

    facts = D.domain_facts(Q.triples(spark, small_dir), Q.entries(spark, small_dir, "people"))
    names = Q.names(spark, small_dir)
    broadcast = Counter(D.name_facts(facts, names).collect())
    salted = Counter(D.name_facts(facts, names, broadcast_rows=0).collect())
    assert salted == broadcast
