"""Records and catalogues against plain Python over the whole small dump, and
on made-up values."""

import re
from collections import Counter, defaultdict

import duckdb
import pytest
from pyspark.sql import functions as F

from quarry import expected_sql as X
from quarry import queries as Q
from quarry.functions import terms as T
from quarry.operators import records as R
from quarry.operators.places import births_per_place, place_hierarchy


@pytest.fixture(scope="module")
def sql(small_dir):
    con = duckdb.connect()
    for t in ("dump_lines", "predicate_lists", "lookup_terms"):
        con.sql(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{small_dir}/{t}.parquet')")
    return lambda text: con.sql(text).fetchall()


def triple_rows(spark, facts):
    term = lambda i: f"{T.ns_open()}{i}>"
    return spark.createDataFrame([(n, *map(term, f)) for n, f in enumerate(facts)], "pos BIGINT, s STRING, p STRING, o STRING")


def parsed(text):
    """(year, month, day) of a date text, or None."""
    m = re.fullmatch(r"(-?)([0-9]{4})(?:-([0-9]{2})(?:-([0-9]{2})(?:T.*)?)?)?", text or "", re.DOTALL)
    if not m:
        return None
    year, month, day = int(m[1] + m[2]), m[3] and int(m[3]), m[4] and int(m[4])
    leap = year % 4 == 0 and (year % 100 != 0 or year % 400 == 0)
    if month is not None and not 1 <= month <= 12:
        return None
    if day is not None and not 1 <= day <= [31, 29 if leap else 28, 31, 30, 31, 30, 31, 31, 30, 31, 30, 31][month - 1]:
        return None
    return year, month, day


def test_date_texts(spark):
    texts = ["1986", "-0044-03-15", "2000-02-29", "1900-02-29", "1904-02-29", "-0004-02-29", "1986-13", "1986-00", "1986-04-31", "1986-04-30T25:99\nx",
             "1986-04T10", " 1986", "1986 ", "1986\n", "198", "19860", "", None, "1986-4", "٢٠٠٠", "0000-02-29", "+1986"]
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i INT, t STRING")
    got = {r.i: r.d and tuple(r.d) for r in df.select("i", R.date_parts(F.col("t")).alias("d")).collect()}
    assert got == {i: parsed(t) for i, t in enumerate(texts)}


def test_typed_events(spark, small_dir, sql):
    want = Counter((*e, *parsed(e[0])) for e in sql(X.EVENTS_SQL) if parsed(e[0]))
    assert Counter(map(tuple, Q.typed_events(spark, small_dir).collect())) == want


def test_person_profiles(spark, small_dir, sql):
    facts = defaultdict(list)
    for subject, *rest in sql(X.PEOPLE_SQL):
        facts[subject].append(rest)
    facts.pop(None, None)
    got = Q.person_profiles(spark, small_dir).collect()
    assert len(got) == len(facts)
    for r in got:
        own = facts[r.subject]
        assert (r.facts, r.name) == (len(own), own[0][2])
        for column, predicate in R.PROFILE_PREDICATES.items():
            assert r[column] == sorted({name if name is not None else obj for p, obj, _, name in own if p == predicate} - {None})


def test_property_catalog(spark, small_dir, sql):
    lists, lines = defaultdict(list), defaultdict(list)
    for name, entry in sql("SELECT list_name, entry FROM predicate_lists"):
        if entry.strip():
            lists[name].append(entry.strip())
    for s, p, o in sql(f"SELECT s, p, o FROM ({X.PARSED_TRIPLES_SQL})"):
        lines[p].append((s, o))
    got = {r.predicate: tuple(r)[1:] for r in Q.property_catalog(spark, small_dir).collect()}
    assert set(got) == set(lines)
    for p, own in lines.items():
        literals = [o for _, o in own if o.startswith('"') and '"' in o[1:]]
        selected = {n for n in ("people", "locations") if any(p.startswith(e) for e in lists[n])}
        selected |= {n for n, entries in (("dates", [f"<{e}>" for e in lists["dates"]]), ("exclude", lists["exclude"])) if p in entries}
        entities = sum(o.startswith(T.ns_open()) for _, o in own)
        dates = sum(parsed(o[1 : o.rindex('"')]) is not None for o in literals)
        assert got[p] == (len(own), len({s for s, _ in own}), entities, len(literals), dates, sorted(selected)), p


def test_births_in_nested_places(spark):
    # Made-up places: a town in a region in a country, and two that lie in each other.
    inside, born = "location.location.containedby", "people.person.place_of_birth"
    facts = [("town", inside, "region"), ("region", inside, "land"), ("x", inside, "y"), ("y", inside, "x"), ("p1", born, "town"), ("p1", born, "region"),
             ("p2", born, "land"), ("p3", born, "x"), ("p3", born, "x"), ("p4", born, "y"), ("town", inside, "land")]
    names = spark.createDataFrame([("land", "The Land")], "id STRING, name STRING")
    got = births_per_place(triple_rows(spark, facts), names).collect()
    assert sorted((r.place, r.name, r.people) for r in got) == [("land", "The Land", 2), ("region", None, 1), ("town", None, 1), ("x", None, 2), ("y", None, 2)]


def test_compound_facts(spark):
    # Made-up film role: a node without a name between a person and a film.
    facts = [("m.1", "people.role", "g.1"), ("g.1", "role.film", "m.2"), ("g.1", "role.film", "m.2"), ("g.1", "role.next", "g.2"), ("g.2", "role.film", "m.3"), ("m.1", "other", "g.2")]
    triples = triple_rows(spark, facts)
    names = spark.createDataFrame([("m.1", "Ann"), ("m.2", "Film")], "id STRING, name STRING")
    got = R.expand_compound_facts(triples, triples, names, ["<http://kb.example.org/ns/people."]).collect()
    assert sorted(map(tuple, got), key=str) == [
        ("m.1", "people.role", "g.1", "role.film", "m.2", "Ann", "Film"), ("m.1", "people.role", "g.1", "role.next", "g.2", "Ann", None)
    ]


def test_export_files_add_up(spark, small_dir, sql):
    got = Q.property_export_files(spark, small_dir).collect()
    assert {r.term_id: r.lines for r in got} == dict(sql(X.PROPERTY_LINE_COUNTS_SQL))
    files = [f.file for r in got for f in r.files]
    assert len(files) == len(set(files)) and all(sum(f.lines for f in r.files) == r.lines for r in got)


def test_export_without_any_match(spark, small_dir, tmp_path):
    spark.read.parquet(f"{small_dir}/dump_lines.parquet").limit(50).write.parquet(str(tmp_path / "dump_lines.parquet"))
    terms = spark.createDataFrame([(1, "property", "no such term"), (2, "property", "nor this")], "term_id BIGINT, kind STRING, term STRING")
    terms.write.parquet(str(tmp_path / "lookup_terms.parquet"))
    assert sorted(map(tuple, Q.export_property(spark, str(tmp_path)).collect())) == [(1, 0), (2, 0)]
    assert all(r.files == [] and r.lines == 0 for r in Q.property_export_files(spark, str(tmp_path)).collect())


def test_place_hierarchy(spark):
    # Made-up places: two ways up of different length, and two that lie in each other.
    facts = [(a, "location.location.containedby", b) for a, b in [("town", "region"), ("region", "land"), ("town", "land"), ("x", "y"), ("y", "x"), ("town", "region")]]
    names = spark.createDataFrame([("town", "Town"), ("land", "Land")], "id STRING, name STRING")
    got = {(r.place, r.holder): (r.place_name, r.holder_name, r.steps, r.depth) for r in place_hierarchy(triple_rows(spark, facts), names).collect()}
    assert got == {
        ("town", "town"): ("Town", "Town", 0, 1), ("town", "region"): ("Town", None, 1, 1), ("town", "land"): ("Town", "Land", 1, 1),
        ("region", "region"): (None, None, 0, 1), ("region", "land"): (None, "Land", 1, 1), ("land", "land"): ("Land", "Land", 0, 0),
        ("x", "x"): (None, None, 0, 1), ("x", "y"): (None, None, 1, 1), ("y", "y"): (None, None, 0, 1), ("y", "x"): (None, None, 1, 1),
    }
