"""Paragraph fingerprints: order, insertion, deletion and likeness."""

from pyspark.sql import functions as F

from quarry.llm import fingerprints as FP


def prints(spark, texts):
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, text string")
    return [r.f for r in df.select("i", FP.fingerprint(F.col("text")).alias("f")).orderBy("i").collect()]


def test_order_and_repeats(spark):
    a, b, repeated, other, none, empty = prints(spark, ["one two\nthree\nfour five", "four five\none two\nthree", "one two\none two\nthree\nfour five", "one two\nthree four\nfive", None, ""])
    assert a == b and none == empty
    assert len({str(x) for x in (a, repeated, other, none)}) == 4


def test_insert_and_delete_paragraphs(spark):
    df = spark.createDataFrame([("a b c\nd e", "f g\n\nh", "f g\n\nh\na b c\nd e")], "x string, y string, both string")
    x, y, both = (FP.fingerprint(F.col(c)) for c in df.columns)
    r = df.select((FP.with_paragraphs(x, y) == both).alias("added"), (FP.without_paragraphs(both, y) == x).alias("removed")).first()
    assert r.added and r.removed


def test_likeness_follows_the_shared_part(spark):
    # Made-up texts of 600 words that share 0 to 100 percent of them.
    words = lambda seed, n: " ".join(f"{seed}{(k * k * 7 + k) % 5003}" for k in range(n))
    rows = [(s, words("a", 600), words("a", 6 * s) + "\n" + words("b", 600 - 6 * s)) for s in (0, 30, 60, 90)] + [(100, "same", "same")]
    df = spark.createDataFrame(rows, "share int, x string, y string")
    got = {r.share: r.v for r in df.select("share", FP.likeness(FP.fingerprint(F.col("x")), FP.fingerprint(F.col("y"))).alias("v")).collect()}
    assert got[100] == 1.0
    assert all(abs(got[s] - s / 100) < 0.35 for s in got)
    assert got[0] < got[60] < got[100] and got[30] < got[90]


def test_text_form(spark):
    r = spark.range(1).select(FP.as_text(FP.fingerprint(F.lit("a b\nc"))).alias("t")).first()
    assert len(r.t) == 4 * (FP.HASH_LANES + FP.COUNT_LANES) and int(r.t, 16) > 0
