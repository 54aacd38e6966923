"""Finished builds: markers that a stop left unfinished, reports from the stored
tables, clean-up, and lookups with names."""

import os
from collections import Counter

import pytest
from pyspark.sql import functions as F

from quarry import queries as Q
from quarry.operators.events import event_order
from quarry.operators.lookup import named_facts
from quarry.plans import build as B
from quarry.plans import reports as R
from quarry.sources import tables

from conftest import NS, TITLE, iri, line


@pytest.fixture(scope="module")
def built(spark, small_dir, tmp_path_factory):
    cfg = B.BuildConfig(dump=f"{small_dir}/dump_lines.parquet", lists=f"{small_dir}/predicate_lists.parquet", root=str(tmp_path_factory.mktemp("built")))
    B.build_all_steps(spark, cfg)
    return cfg


def content(spark, cfg):
    return Counter(map(tuple, B.built_tables(spark, cfg).collect()))


def plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_report_equals_counts_of_the_tables(spark, built):
    report = R.build_report(spark, built.root)
    assert "dump_lines" not in plan(report)
    tables_ = {}
    for r in B.built_tables(spark, built).collect():
        tables_.setdefault(r.file, []).append(r)
    rows = {r.file: r for r in report.collect()}
    assert set(rows) == set(tables_) == {"people", "locations", "events"}
    for name, r in rows.items():
        facts = tables_[name]
        share = lambda c: round(100 * sum(f[c] is not None for f in facts) / len(facts) + 1e-9, 1)
        counts = Counter(f.predicate for f in facts)
        subjects = len({f.subject for f in facts})
        assert (r.rows, r.predicates) == (len(facts), len(counts)) and abs(r.subjects - subjects) <= 0.05 * subjects
        assert r.pct_subject_named == share("subject_name") and r.pct_object_named == (None if name == "events" else share("object_name"))
        assert [tuple(t) for t in r.top_predicates] == sorted(counts.items(), key=lambda x: (-x[1], x[0]))[:15]
    with pytest.raises(FileNotFoundError):
        R.build_report(spark, f"{built.root}/nothing")


def test_lookups_show_names(spark, make_lines):
    values = [
        line(iri("m.1"), TITLE, '"Ann_Lee"'), line(iri("m.2"), TITLE, '"Oslo"'), line(f" {iri('m.1')} ", iri("born.in"), iri("m.2")),
        line(iri("m.1"), iri("born.in"), '"hvor"@no'), line(iri("m.1"), iri("born.in"), '"open'), line(iri("m.2"), iri("twin"), iri("m.2")),
        line(iri("m.2"), iri("born.in.year"), '""'), line(iri("m.3"), iri("knows"), '"m.2"'), "# no fact",
    ]
    terms = [(1, "subject", f"{NS}m.1"), (2, "topic", f"{NS}m.2"), (3, "property", f"{NS}born.in"), (4, "subject", f"{NS}none")]
    found = named_facts(Q.DU.parse_triples(make_lines(values)), spark.createDataFrame(terms, "term_id BIGINT, kind STRING, term STRING"))
    got = {}
    for r in found.collect():
        got.setdefault(r.term_id, []).append((r.pos // 10, r.object, r.subject_name, r.object_name))
    assert {k: sorted(v)[-2:] for k, v in got.items()} == {
        1: [(2, "m.2", "Ann Lee", "Oslo"), (3, "hvor", "Ann Lee", None)],
        2: [(5, "m.2", "Oslo", "Oslo"), (6, None, "Oslo", None)],
        3: [(2, "m.2", "Ann Lee", "Oslo"), (3, "hvor", "Ann Lee", None)],
    }
    assert {k: len(v) for k, v in got.items()} == {1: 3, 2: 4, 3: 2}
    assert found.where(F.col("subject").isNull()).count() == 0
