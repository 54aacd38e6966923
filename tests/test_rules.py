"""Table rules on small dumps written for the test (all content made up)."""

from collections import Counter

from pyspark.sql import functions as F

from conftest import TITLE, iri, line
from quarry.operators import domain as D
from quarry.operators import events as E
from quarry.operators import filters as FL
from quarry.operators import names as N
from quarry.sources.dump import join_lines, parse_triples, split_lines

PEOPLE = ["<http://kb.example.org/ns/people."]
DATES = ["<http://kb.example.org/ns/people.person.date_of_birth>"]


def test_parse_drops_short_lines_and_keeps_fields(make_lines):
    lines = make_lines([
        "a\tb",
        "a\tb\tc",
        "a\tb\tc\t.\textra",
        "# comment\twith\ttabs",
        "a b c .",
        "",
        "<s>\t<p>\t<o>  \t.\r",
    ])
    got = [(r.s, r.p, r.o) for r in parse_triples(lines).orderBy("pos").collect()]
    assert got == [("a", "b", "c"), ("a", "b", "c"), ("# comment", "with", "tabs"), ("<s>", "<p>", "<o>  ")]


def test_split_lines_round_trip(make_lines):
    values = ["", "a\tb", "a\tb\tc", "a\tb\tc\t", "a\tb\tc\t.\tmore\tstuff", "  \t ", "x"]
    lines = make_lines(values)
    back = [r.value for r in join_lines(split_lines(lines)).orderBy("pos").collect()]
    assert back == values


def test_first_valid_title_wins(make_lines):
    x, y, z = iri("m.x"), iri("m.y"), iri("m.z")
    lines = make_lines([
        line(x, TITLE, iri("m.other")),  # an IRI title is not valid
        line(x, TITLE, '"B"'),
        line(x, TITLE, '"A"'),
        line(y, TITLE, '""'),  # an empty first title wins and names nothing
        line(y, TITLE, '"Later"'),
        line(z, TITLE, '"open'),  # unclosed: never blocks a later title
        line(z, TITLE, '"Zed_$0028Z$0029"'),
        line("<http://other/q>", TITLE, '"Outside"'),
    ])
    names = dict(N.build_names(parse_triples(lines)).collect())
    assert names == {"m.x": "B", "m.y": None, "m.z": "Zed (Z)"}


def test_people_rules(make_lines):
    p = iri("people.person.nickname")
    n1, a = iri("m.n1"), iri("m.a")
    lines = make_lines([
        line(n1, TITLE, '"Named"'),
        line(a, p, '"m.n1"'),  # a literal that spells an id is not an entity
        line(a, p, '"open'),  # dropped
        line(a, p, '"a@b"'),
        line(a, p, '""@en'),  # kept, object NULL
        line(a, p, '"x"@en-GB'),  # dropped
        line(a, p, '"x"@EN'),  # dropped
        line(a, p, '"fr"@fr'),  # dropped
        line(a, p, n1),
        line(a, p, n1),  # the same fact twice gives two rows
        line(a, iri("people.person.height"), "150"),
        line(a, iri("type.object.type"), n1),  # not a people predicate
    ])
    triples = parse_triples(lines)
    names = N.build_names(triples)
    rows = D.build_domain(triples, names, PEOPLE).collect()
    got = Counter((r.predicate, r.object, r.subject_name, r.object_name) for r in rows if r.object is not None)
    assert got == Counter([
        ("people.person.nickname", "m.n1", None, None),
        ("people.person.nickname", "a@b", None, None),
        ("people.person.nickname", "m.n1", None, "Named"),
        ("people.person.nickname", "m.n1", None, "Named"),
        ("people.person.height", "150", None, None),
    ])
    assert len(rows) == 6
    all_languages = D.build_domain(triples, names, PEOPLE, english_only=False).count()
    assert all_languages == 9


def test_overlapping_prefixes_keep_each_triple_once(make_lines):
    lines = make_lines([line(iri("m.a"), iri("people.person.x"), '"v"')])
    prefixes = ["<http://kb.example.org/ns/people.", "<http://kb.example.org/ns/people.person.", "<http://kb.example.org/ns/people."]
    assert FL.filter_predicate_prefix(parse_triples(lines), prefixes).count() == 1


def test_denied_object_is_kept(make_lines):
    denied = iri("type.object.type")
    lines = make_lines([line(iri("m.a"), iri("p.q"), denied), line(iri("m.a"), denied, iri("m.b")), "bad line"])
    split = split_lines(lines)
    kept = FL.exclude_lines(split, [denied])
    assert [r.value for r in join_lines(kept).orderBy("pos").collect()] == [line(iri("m.a"), iri("p.q"), denied), "bad line"]
    assert FL.exclude_lines(split, []).count() == 3


def test_event_rules_and_order(make_lines):
    dob = DATES[0]
    a, b = iri("m.a"), iri("m.b")
    lines = make_lines([
        line(a, TITLE, '"Ay"'),
        line(a, dob, '"soon"@fr'),
        line(a, dob, iri("m.c")),  # entity objects give no event
        line(b, dob, '"1986"^^<t>'),
        line(b, dob, '"-0500"'),
        line(b, dob, '"-0044"'),
        line(b, dob, '""'),
        line(b, dob, '"1986-03-31T23:00:00"'),
    ])
    triples = parse_triples(lines)
    events = E.build_events(triples, N.build_names(triples), DATES)
    ordered = [r.date for r in events.orderBy(*E.event_order()).collect()]
    assert ordered == ["-0044", "-0500", "1986", "1986-03-31T23:00:00", "soon", None]
    march = E.events_in_range(events, "1986-03", "1986-04").collect()
    assert [r.date for r in march] == ["1986-03-31T23:00:00"]
    named = events.where(F.col("subject_name").isNotNull()).collect()
    assert [(r.subject, r.subject_name) for r in named] == [("m.a", "Ay")]


def test_domains_from_one_pass_equal_single_builds(spark, small_dir):
    from quarry import queries as Q

    nm = Q.names(spark, small_dir)
    t = Q.triples(spark, small_dir)
    people = Q.entries(spark, small_dir, "people")
    # An overlapping extra list: every people fact lands in both tables.
    lists = {"people": people, "locations": Q.entries(spark, small_dir, "locations"), "again": people[:2]}
    both = D.build_domains(t, nm, lists)
    for name, prefixes in lists.items():
        single = Counter(D.build_domain(t, nm, prefixes).collect())
        assert Counter(both.where(F.col("table") == name).drop("table").collect()) == single, name
