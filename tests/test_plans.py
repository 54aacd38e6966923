"""Physical plans: no Python in the row path, filters reach the scan."""

from quarry import queries as Q
from quarry.plans import build as B
from quarry.operators import domain as D


def plan_text(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_no_python_udfs(spark, small_dir):
    for name in ("build_people", "build_events", "decode_titles", "unescape_literals", "check_subject_blocks"):
        text = plan_text(getattr(Q, name)(spark, small_dir))
        assert "PythonUDF" not in text and "EvalPython" not in text, name


def test_prefix_filter_reaches_checkpoint_scan(spark, small_dir, tmp_path):
    cfg = B.BuildConfig(dump=f"{small_dir}/dump_lines.parquet", lists=f"{small_dir}/predicate_lists.parquet", root=str(tmp_path))
    B.run_step(spark, cfg, B.FILTERED)
    facts = D.domain_facts(B.filtered_triples(spark, cfg), cfg.entries(spark, "people"))
    text = plan_text(facts)
    assert "StringStartsWith(p,<http://kb.example.org/ns/people.)" in text
    assert "tail" not in text.split("ReadSchema")[1].split("\n")[0]
