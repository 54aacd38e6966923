"""Term-level rules on hand-written values, including malformed ones; every
value here is made up for the test."""

import pytest
from pyspark.sql import functions as F

from quarry.functions import terms as T

UNESCAPE_CASES = [
    ("a\\\\nb", "a\\nb"),  # escaped backslash then n: backslash and n
    ("\\b\\f", "bf"),
    ("\\u00E9", "é"),
    ("\\uD83D\\uDE00", "\U0001F600"),
    ("\\U0001F600", "\U0001F600"),
    ("\\uZZ", "�ZZ"),
    ("\\U00110000", "�"),
    ("\\uD800x", "�x"),
    ("\\uDE00", "�"),
    ("x\\", "x\\"),
    ("\\\"q\\\"", '"q"'),
    ("\\n\\t\\r", "\n\t\r"),
    ("\\U0000FEFF", "﻿"),
    ("plain text", "plain text"),
    ("", ""),
    ("café \\\"x\\\"\\r\\nend", 'café "x"\r\nend'),
]


def one_column(spark, values):
    return spark.createDataFrame([(v,) for v in values], "t STRING")


def test_unescape(spark):
    df = one_column(spark, [c for c, _ in UNESCAPE_CASES])
    got = dict(df.select("t", T.unescape(F.col("t")).alias("u")).collect())
    for raw, want in UNESCAPE_CASES:
        assert got[raw] == want, raw


@pytest.mark.parametrize(
    "raw,want",
    [
        ("A$005FB_C", "A B C"),
        ("$00240041", "$0041"),
        ("Name_$0028note$0029", "Name (note)"),
        ("$D83D$DE00", "\U0001F600"),
        ("$D83Dx", "�x"),
        ("$00", "$00"),
        ("a$", "a$"),
        ("", ""),
    ],
)
def test_decode_title(spark, raw, want):
    df = T.decode_title_column(one_column(spark, [raw]), "t", "name")
    assert df.first().name == want


def test_compact_and_namespace_id(spark):
    cases = {
        "<http://kb.example.org/ns/m.x>": ("m.x", "m.x"),
        "<http://kb.example.org/ns/m.x>  ": ("m.x> ", "m.x> "),
        "<http://other/x>": ("http://other/x", None),
        "<": ("", None),
        '"lit"': ('"lit"', None),
        "123": ("123", None),
    }
    df = one_column(spark, list(cases))
    for r in df.select("t", T.compact(F.col("t")).alias("c"), T.namespace_id(F.col("t")).alias("e")).collect():
        assert (r.c, r.e) == cases[r.t]


def test_literal_parts(spark):
    cases = {
        '"a"@en': (True, "a", "en"),
        '"a@b"': (True, "a@b", None),
        '"x"@en-GB': (True, "x", "en-GB"),
        '""': (True, "", None),
        '"open': (False, None, None),
        '"a"^^<t>': (True, "a", None),
        '"a"b"@fr': (True, 'a"b', "fr"),
    }
    df = one_column(spark, list(cases))
    rows = df.select(
        "t",
        T.is_closed_literal(F.col("t")).alias("closed"),
        F.when(T.is_closed_literal(F.col("t")), T.literal_text(F.col("t"))).alias("text"),
        T.literal_lang(F.col("t")).alias("lang"),
    ).collect()
    for r in rows:
        assert (r.closed, r.text, r.lang) == cases[r.t]


def test_normalize_and_truncate(spark):
    long_text = "x" * 65537
    exact = "y" * 65536
    df = spark.createDataFrame([(1, "a\r\nb\rc\u0001d"), (2, long_text), (3, exact)], "k INT, raw STRING")
    out = {r.k: r for r in T.clean_literal_columns(df, "raw", "v", "cut").collect()}
    assert out[1].v == "a\nb\ncd" and not out[1].cut
    assert len(out[2].v) == 65536 and out[2].cut
    assert out[3].v == exact and not out[3].cut


def test_truncate_counts_code_points(spark):
    text = "\U0001F600" * 5
    df = spark.createDataFrame([(text,)], "raw STRING")
    out = T.clean_literal_columns(df, "raw", "v", "cut", max_chars=3).first()
    assert out.v == "\U0001F600" * 3 and out.cut


def test_empty_to_null_keeps_white_space(spark):
    df = one_column(spark, ["", " ", "a"])
    got = [r.v for r in df.select(T.empty_to_null(F.col("t")).alias("v")).collect()]
    assert got == [None, " ", "a"]


def test_words(spark):
    df = one_column(spark, ["  a\tb  c", "single", "", "x \r y", "\t\t"])
    got = [(r.f, r.s) for r in df.select(T.first_word(F.col("t")).alias("f"), T.second_word(F.col("t")).alias("s")).collect()]
    assert got == [("a", "b"), ("single", ""), ("", ""), ("x", "\r"), ("", "")]
