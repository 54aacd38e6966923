"""Line numbering, the subject-block check and line windows, on lines made up
for the test."""

from collections import Counter

import pytest
from pyspark.sql import functions as F

from quarry.operators import order
from quarry.operators.order import check_subject_blocks, number_rows, peek_lines


def verdict(make_lines, values):
    r = check_subject_blocks(make_lines(values)).first()
    return (r.status, r.triples, r.line_no, r.subject)


def test_contiguous_blocks(make_lines):
    assert verdict(make_lines, ["b\tp\to", "b\tp\to", "", "b\tq\to", "a\tp\to"]) == ("sorted", 4, None, None)


def test_reappearing_subject(make_lines):
    assert verdict(make_lines, ["a\tp\to", "# note", "b\tp\to", "a\tp\to"]) == ("not_sorted", 2, 4, "a")


def test_first_of_several_reappearances(make_lines):
    values = ["a x", "b x", "  \t", "c x", "b y", "a y"]
    assert verdict(make_lines, values) == ("not_sorted", 3, 5, "b")


def test_no_data(make_lines):
    assert verdict(make_lines, ["", "# only comments", " \t\r"]) == ("no_data", 0, None, None)


def test_numbering_does_not_depend_on_partitioning(spark):
    df = spark.range(0, 5000).select((F.col("id") * 7 + 3).alias("pos"))
    one = {r.pos: r.line_no for r in number_rows(df.coalesce(1), "pos").collect()}
    many = {r.pos: r.line_no for r in number_rows(df.repartition(13), "pos").collect()}
    assert one == many
    assert sorted(one.values()) == list(range(1, 5001))
    assert one[3] == 1 and one[7 * 4999 + 3] == 5000


def test_peek_window(make_lines):
    lines = make_lines([f"line {i}" for i in range(1, 41)])
    got = [(r.line_no, r.value) for r in peek_lines(lines, 10).orderBy("line_no").collect()]
    assert got == [(i, f"line {i}") for i in range(10, 36)]
    assert peek_lines(lines, 30).count() == 11
    assert peek_lines(lines, 41).count() == 0


def test_random_start_is_repeatable_and_in_range():
    from quarry.operators.order import random_start

    draws = [random_start(seed) for seed in range(200)]
    assert all(1 <= s < 1_000_000 for s in draws)
    assert random_start(5) == random_start(5)
    assert len(set(draws)) > 150


def test_peek_with_uneven_positions(spark):
    # Positions crowd at both ends of their range, so value buckets hold
    # very different numbers of lines.
    pos = list(range(0, 300)) + [10**9 + i for i in range(5)] + [2 * 10**9 + i * 7 for i in range(400)]
    lines = spark.createDataFrame([(p, f"v{p}") for p in pos], "pos BIGINT, value STRING")
    for start in (1, 290, 298, 305, 700, 705, 706):
        want = [(i + 1, f"v{p}") for i, p in enumerate(pos)][start - 1:start + 25]
        got = [(r.line_no, r.value) for r in peek_lines(lines, start, buckets=7).orderBy("line_no").collect()]
        assert got == want, start


@pytest.mark.parametrize("coalesce", ["true", "false"])
def test_numbering_wide_rows_over_several_partitions(spark, coalesce):
    # Made-up rows that fill several shuffle partitions and have a column that
    # the per-partition counts don't need.
    df = spark.range(0, 40_000, 1, 5).select(
        ((F.col("id") * 7919) % 40_000 * 3).alias("pos"), F.concat(F.repeat(F.sha2(F.col("id").cast("string"), 256), 8), F.col("id")).alias("value")
    )
    settings = {"spark.sql.adaptive.coalescePartitions.enabled": coalesce, "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1m"}
    before = {k: spark.conf.get(k) for k in settings}
    for k, v in settings.items():
        spark.conf.set(k, v)
    try:
        numbered = number_rows(df, "pos")
        wrong = numbered.where(F.col("line_no").isNull() | (F.col("line_no") != F.col("pos") / 3 + 1))
        assert (numbered.count(), wrong.count()) == (40_000, 0)
    finally:
        for k, v in before.items():
            spark.conf.set(k, v)


def test_blocks_across_pos_ranges(spark):
    # Made-up lines in pos ranges of their own, with gaps between them.
    far = (64 << 20) * 3
    subjects = ["a", "a", "b", "b", "c", "a"]
    lines = spark.createDataFrame([(i * far, f"{s}\tp\to") for i, s in enumerate(subjects)], "pos BIGINT, value STRING")
    r = check_subject_blocks(lines).first()
    assert (r.status, r.triples, r.line_no, r.subject) == ("not_sorted", 5, 6, "a")
    assert check_subject_blocks(lines.where(F.col("pos") < 5 * far)).first().status == "sorted"


def test_ranges_hold_a_bounded_number_of_lines(spark, monkeypatch):
    monkeypatch.setattr(order, "RANGE_LINES", 50)
    # Line numbers, byte offsets, and dense lines with one far away.
    for places in (range(1, 2001), range(0, 200_000, 97), [*range(1000), 10**12], [7], []):
        lines = spark.createDataFrame([(p, f"<s{i // 3}>\t<p>\t<o>\t.") for i, p in enumerate(places)], "pos BIGINT, value STRING")
        width = order.range_width(lines)
        assert all(n <= 50 for n in Counter(p // width for p in places).values())
        verdict = check_subject_blocks(lines).first()
        assert (verdict.status, verdict.triples) == ("sorted" if len(places) else "no_data", len(places))
