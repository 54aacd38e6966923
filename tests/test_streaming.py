"""Streaming jobs resume across deliveries and end equal to the batch jobs.

The dump here is made up for the test: a title that arrives after the facts
that need it, repeated lines, and a denied predicate.
"""

from collections import Counter

from conftest import TITLE, iri, line
from quarry.operators import domain as D
from quarry.operators import events as E
from quarry.operators import names as N
from quarry.operators import profile as P
from quarry.sources.dump import parse_triples
from quarry.streaming import dump_stream as S

PEOPLE = ["<http://kb.example.org/ns/people."]
DATES = ["<http://kb.example.org/ns/people.person.date_of_birth>"]
DENY = ["<http://kb.example.org/ns/type.object.type>"]

EARLY = [
    line(iri("m.a"), iri("people.person.date_of_birth"), '"1986-03-14"'),
    line(iri("m.a"), iri("people.person.nationality"), iri("m.c")),
    line(iri("m.a"), iri("type.object.type"), iri("people.person")),
    line(iri("m.a"), TITLE, '"open'),
    "# a comment",
]
LATE = [
    line(iri("m.a"), TITLE, '"Late_Title"'),
    line(iri("m.c"), TITLE, '"Country"'),
    line(iri("m.a"), iri("people.person.nationality"), iri("m.c")),
    line(iri("m.a"), TITLE, '"Too late"'),
]


def test_streams_resume_and_match_batch(spark, tmp_path):
    landing = str(tmp_path / "landing")
    rows = [(i * 10, v) for i, v in enumerate(EARLY + LATE)]
    early = spark.createDataFrame(rows[: len(EARLY)], "pos BIGINT, value STRING")
    late = spark.createDataFrame(rows[len(EARLY):], "pos BIGINT, value STRING")
    all_lines = early.unionByName(late)

    def run():
        S.land_triples(spark, landing, DENY, f"{tmp_path}/triples", f"{tmp_path}/c1", 1)
        S.track_first_titles(spark, landing, f"{tmp_path}/titles", f"{tmp_path}/c2", 1)
        S.track_predicate_histogram(spark, landing, f"{tmp_path}/hist", f"{tmp_path}/c3", 1)
        S.land_domain_facts(spark, landing, PEOPLE, f"{tmp_path}/people", f"{tmp_path}/c4", 1)
        S.land_event_facts(spark, landing, DATES, f"{tmp_path}/events", f"{tmp_path}/c5", 1)

    early.repartition(2).write.parquet(landing)
    run()
    late.repartition(2).write.mode("append").parquet(landing)
    run()
    run()  # a run with nothing new changes nothing

    triples = parse_triples(all_lines)
    batch_names = N.build_names(triples)
    names = S.read_stream_names(spark, f"{tmp_path}/titles")
    assert Counter(names.collect()) == Counter(batch_names.collect())
    assert dict(names.collect()) == {"m.a": "Late Title", "m.c": "Country"}

    landed = S.read_landed_triples(spark, f"{tmp_path}/triples")
    assert Counter(landed.collect()) == Counter(triples.where(~triples.p.isin(DENY)).collect())

    hist = S.read_stream_histogram(spark, f"{tmp_path}/hist")
    assert Counter(hist.collect()) == Counter(P.predicate_histogram(all_lines).collect())

    people = S.read_stream_domain(spark, f"{tmp_path}/people", names)
    assert Counter(people.collect()) == Counter(D.build_domain(triples, batch_names, PEOPLE).collect())
    assert {r.subject_name for r in people.collect()} == {"Late Title"}

    events = S.read_stream_events(spark, f"{tmp_path}/events", names)
    assert Counter(events.collect()) == Counter(E.build_events(triples, batch_names, DATES).collect())

    S.publish_domain_table(spark, f"{tmp_path}/people", f"{tmp_path}/titles", f"{tmp_path}/people_table")
    assert Counter(spark.read.parquet(f"{tmp_path}/people_table").collect()) == Counter(people.collect())
    S.publish_events_table(spark, f"{tmp_path}/events", f"{tmp_path}/titles", f"{tmp_path}/events_table")
    assert Counter(spark.read.parquet(f"{tmp_path}/events_table").collect()) == Counter(events.collect())
