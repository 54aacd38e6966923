"""Type schemas, PageRank and the name index against plain Python."""

import re
from collections import defaultdict

import pytest

from quarry import queries as Q
from quarry.functions import terms as T
from quarry.operators import topics as TO

NS = T.NAMESPACE


def facts_of(spark, folder):
    return {tuple(x.strip() for x in (r.s, r.p, r.o)) for r in Q.triples(spark, folder).collect()}


def plain_id(term):
    return term[len(NS) + 1 : -1] if term.startswith("<" + NS) and term.endswith(">") else None


def test_type_schema(spark, small_dir):
    facts = facts_of(spark, small_dir)
    types, values, topics = defaultdict(set), defaultdict(set), defaultdict(set)
    for s, p, o in facts:
        values[s, p].add(o)
        if plain_id(p) == "type.object.type" and plain_id(o) is not None:
            types[s].add(plain_id(o))
            topics[plain_id(o)].add(s)
    expected = defaultdict(lambda: [0, 0, set()])
    for (s, p), found in values.items():
        for t in types.get(s, ()):
            row = expected[t, p]
            row[0] += 1
            row[1] += len(found) > 1
            row[2].update(*(types.get(o, ()) for o in found))
    got = {tuple(r[:5]) + (tuple(r.targets),) for r in Q.type_schema(spark, small_dir).collect()}
    assert expected and got == {(t, p, len(topics[t]), n, m, tuple(sorted(to))) for (t, p), (n, m, to) in expected.items()}


def exact_ranks(links):
    topics = sorted({x for link in links for x in link})
    out = defaultdict(list)
    for a, b in links:
        out[a].append(b)
    score = dict.fromkeys(topics, 1 / len(topics))
    for _ in range(300):
        lost = sum(score[t] for t in topics if t not in out)
        new = dict.fromkeys(topics, (0.15 + 0.85 * lost) / len(topics))
        for a, to in out.items():
            for b in to:
                new[b] += 0.85 * score[a] / len(to)
        score = new
    return score


def check_ranks(rows, links):
    expected = exact_ranks(links)
    assert {r.topic for r in rows} == set(expected)
    assert all(r.score == pytest.approx(expected[r.topic], rel=1e-3) for r in rows)
    assert sum(r.score for r in rows) == pytest.approx(1)


def test_pagerank_of_the_dump(spark, small_dir):
    ids = {(plain_id(s), plain_id(o)) for s, _, o in facts_of(spark, small_dir)}
    links = {(a, b) for a, b in ids if a and b and a != b and re.match(r"[mg]\.", a) and re.match(r"[mg]\.", b)}
    check_ranks(Q.topic_pagerank(spark, small_dir).collect(), links)


def test_pagerank_with_circles(spark):
    links = {("m.a", "m.b"), ("m.b", "m.a"), ("m.c", "m.a"), ("m.a", "g.d")} | {(f"m.{i}", "m.b") for i in range(50)}
    rows = [(i, f"<{NS}{a}>", f"<{NS}p>", f" <{NS}{b}> ") for i, (a, b) in enumerate([*links, *links, ("m.a", "m.a"), ("x.a", "m.a")])]
    triples = spark.createDataFrame(rows, "pos long, s string, p string, o string")
    names = spark.createDataFrame([("m.a", "A")], "id string, name string")
    found = TO.topic_pagerank(triples, names).collect()
    check_ranks(found, links)
    assert {r.topic: r.name for r in found if r.name} == {"m.a": "A"}
    assert TO.topic_pagerank(triples.limit(0), names).count() == 0


def test_search_index(spark):
    label = f"<{NS}type.object.name>"
    # Made-up labels, among them one without a closing quote.
    rows = [
        (1, f"<{NS}m.1>", label, '"Saint-Étienne"@fr'),
        (2, f"<{NS}m.1>", label, '"Saint-Étienne"@fr'),
        (3, f"<{NS}m.1>", label, '"the SAINT \\u0041"@en'),
        (4, f"<{NS}m.2>", label, '"open'),
        (5, f"<{NS}m.2>", f"<{NS}type.object.name2>", '"other"'),
        (6, f"<{NS}m.3>", label, '"--"'),
    ]
    names = spark.createDataFrame([("m.1", "St Étienne"), ("m.4", "Title only"), ("m.5", None)], "id string, name string")
    found = TO.topic_search_index(spark.createDataFrame(rows, "pos long, s string, p string, o string"), names).collect()
    got = {(r.word, r.topic): (r.name, r.matches) for r in found}
    st = "St Étienne"
    assert got == {
        ("saint", "m.1"): (st, ["Saint-Étienne", "the SAINT A"]),
        ("étienne", "m.1"): (st, ["Saint-Étienne", st]),
        ("the", "m.1"): (st, ["the SAINT A"]),
        ("a", "m.1"): (st, ["the SAINT A"]),
        ("st", "m.1"): (st, [st]),
        ("title", "m.4"): ("Title only", ["Title only"]),
        ("only", "m.4"): ("Title only", ["Title only"]),
    }
