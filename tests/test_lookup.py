"""Term and window lookups with long lists and odd terms, on made-up lines."""

from collections import Counter

import pytest
from pyspark.sql import functions as F

from quarry.operators import filters as FL
from quarry.operators import joins
from quarry.operators import lookup as LK
from quarry.operators.events import events_between
from quarry.sources import lists as L

LINES = ["<a>\t<p>\t<b>\t.", "<a>\t<p>\t<a>\t.", "<b>\t<q>\t\"x <a> y\"\t.", "<a> b>\t<p>\t<c>\t.", "no terms", "<>\t<p>\t<a>\t."]
TERMS = ["a", "b", "zz", "a> b", "<a", "", "a"]


@pytest.mark.parametrize("bound", [joins.MAX_BROADCAST_ROWS, 0])
def test_terms_match_like_plain_text(spark, make_lines, monkeypatch, bound):
    monkeypatch.setattr(joins.fits_broadcast, "__defaults__", (bound, joins.MAX_BROADCAST_BYTES))
    lines, terms = make_lines(LINES), spark.createDataFrame(list(enumerate(TERMS)), "term_id BIGINT, term STRING")
    for job, test in ((LK.facts_of_subject, str.startswith), (LK.facts_about_topic, str.__contains__)):
        got = Counter((r.term_id, r.value) for r in job(lines, terms).collect())
        assert got == Counter((i, v) for i, t in enumerate(TERMS) for v in LINES if test(v, f"<{t}>"))


def test_few_but_very_long_terms(spark, make_lines):
    long = "x" * 40_000
    lines = make_lines([f"<{long}{i}>\t<p>\t<o>\t." for i in range(8)])
    terms = spark.createDataFrame([(i, f"{long}{i}") for i in range(0, 16, 2)], "term_id BIGINT, term STRING")
    pieces = []

    def match(side):
        pieces.append(side.count())
        return lines.join(side, lines.value.contains(side.term)).select("term_id", "pos")

    found = joins.broadcast_in_chunks(terms, match, key="term_id", max_bytes=80_000)
    assert sorted(map(tuple, found.collect())) == [(i, 10 * i) for i in range(0, 8, 2)]
    assert len(pieces) >= 8 and sum(pieces) == 8


def test_long_window_list(spark):
    dates = ["1986-03-14", "1986", "1986-04", "-0044", "soon", "19", "", None, "1987-01-01", "1986-03-14"]
    events = spark.createDataFrame([(d, f"s{i}", "p", "n" if i % 2 else None) for i, d in enumerate(dates)], "date STRING, subject STRING, predicate STRING, subject_name STRING")
    bounds = ["", "-0044", "19", "1986", "1986-03", "1986-04", "1987", "t"]
    windows = [(i * 10 + j, lo, hi, (i + j) % 2 == 0) for i, lo in enumerate(bounds) for j, hi in enumerate(bounds)]
    table = spark.createDataFrame(windows, "window_id INT, lo STRING, hi STRING, named_only BOOLEAN")
    want = Counter((w, f"s{i}") for w, lo, hi, named in windows for i, d in enumerate(dates) if d is not None and lo <= d < hi and (i % 2 or not named))
    for bound in (1000, 5):
        assert Counter((r.window_id, r.subject) for r in events_between(events, table, max_rows=bound).collect()) == want


def test_long_predicate_lists(spark):
    # Made-up lists: far more entries than people write, still exact.
    many = 120_000
    rows = [("people", i, f"<p{i}.") for i in range(many)] + [("exclude", i, f"<p{i}>") for i in range(0, many, 3)]
    entries = L.all_entries(spark.createDataFrame(rows, "list_name STRING, line_no INT, entry STRING"))
    assert {k: len(v) for k, v in entries.items()} == {"people": many, "exclude": many // 3}
    few = 3000
    values = ["<p7.x>", f"<p{few}.x>", "<p9>", "<p10>", "<p", "", None, f"<p{few - 1}."]
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "i INT, p STRING")
    got = {r.i for r in df.where(FL.any_prefix(df.p, entries["people"][:few])).collect()}
    assert got == {0, 7}
    assert {r.i for r in df.where(FL.in_list(df.p, entries["exclude"][:few])).collect()} == {2}


@pytest.mark.parametrize("bound", [joins.MAX_BROADCAST_ROWS, 0])
def test_many_property_terms(spark, make_lines, monkeypatch, bound):
    if not bound:
        monkeypatch.setattr(LK, "fits_broadcast", lambda df: False)
    # 100,000 made-up properties, some of which begin others, and odd terms.
    terms = [f"http://kb.example.org/ns/{'film.person.place.'[: i % 3 * 6]}kind{i}.made_{i * 7919 % 100_003}" for i in range(100_000)]
    values = [f"<http://kb.example.org/ns/m.{i}>\t<{terms[i * 37]}{'x' * (i % 2)}>\t\"{'é😀 text' * (i % 4)}\"\t." for i in range(400)]
    odd = ["made_1", "", "xt\"\t.", "é😀 texté😀 te", "nowhere to be found"]
    listed = spark.createDataFrame(list(enumerate(terms + odd)), "term_id BIGINT, term STRING")
    found = LK.facts_with_property(make_lines(values), listed)
    got = Counter((r.term_id, r.pos // 10) for r in found.collect())
    by_start = {t: i for i, t in enumerate(terms)}
    want = Counter()
    for n, v in enumerate(values):
        inside = v.split("\t")[1][1:-1]
        want.update((by_start[inside[:k]], n) for k in range(len(inside) + 1) if inside[:k] in by_start)
        want.update((len(terms) + i, n) for i, t in enumerate(odd) if t in v)
    assert len(want) > 800 and got == want
    indexed = LK.facts_with_property(make_lines(values), listed.where(F.size(LK._pieces(F.col("term"))) > 0))
    assert "NestedLoop" not in indexed._jdf.queryExecution().executedPlan().toString()
