"""The command line: a full build prints one line per output; a failing step
exits with status 1."""

import os
import subprocess
import sys

import pyarrow.parquet as pq

REPO = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))


def run(args, tmp_path):
    # A local session with the web page off, as in the other tests.
    env = {
        **os.environ,
        "PYTHONPATH": REPO,
        "PYSPARK_SUBMIT_ARGS": "--master local[2] --conf spark.ui.enabled=false pyspark-shell",
    }
    return subprocess.run(
        [sys.executable, "-m", "quarry", *args], capture_output=True, text=True, env=env, cwd=tmp_path, timeout=600
    )


def test_full_build_and_failing_step(small_dir, tmp_path):
    common = ["--dump", f"{small_dir}/dump_lines.parquet", "--lists", f"{small_dir}/predicate_lists.parquet"]
    done = run([*common, "--root", str(tmp_path / "build")], tmp_path)
    assert done.returncode == 0, done.stderr[-2000:]
    outputs = dict(line.split("\t") for line in done.stdout.strip().splitlines())
    assert set(outputs) == {"filtered", "names", "people", "locations", "events_unsorted", "events"}
    assert outputs["events"] == outputs["events_unsorted"]
    failed = run([*common, "--root", str(tmp_path / "other"), "--step", "7"], tmp_path)
    assert failed.returncode == 1


def test_own_namespace_and_text_lists(tmp_path):
    # A made-up dump in a namespace of its own, with lists as text files.
    ns, title = "https://graph.example/id/", "<https://graph.example/label>"
    facts = [("a", title, '"Ann"'), ("a", f"<{ns}people.job>", f'"{"x" * 50}"'), ("a", f"<{ns}people.knows>", f"<{ns}a>"), ("a", f"<{ns}born>", '"1986"')]
    (tmp_path / "dump.txt").write_text("".join(f"<{ns}{s}>\t{p}\t{o}\t.\n" for s, p, o in facts))
    lists = {"people": f"<{ns}people.", "locations": f"<{ns}place.", "dates": f"{ns}born", "exclude": "<none>"}
    (tmp_path / "lists").mkdir()
    for name, entry in lists.items():
        (tmp_path / "lists" / f"{name}.txt").write_text(f"{entry}\n\n")
    done = run(
        ["--dump", str(tmp_path / "dump.txt"), "--text", "--lists", str(tmp_path / "lists"), "--text-lists", "--root", str(tmp_path / "build"),
         "--namespace", ns, "--title-predicate", title, "--max-chars", "10"], tmp_path)
    assert done.returncode == 0, done.stderr[-2000:]
    (people,) = {f.parent for f in (tmp_path / "build" / "people").glob("data-*/*.parquet")}
    rows = pq.read_table(people).to_pylist()
    assert sorted((r["subject"], r["predicate"], r["object"], r["subject_name"], r["object_name"]) for r in rows) == [
        ("a", "people.job", "x" * 10, "Ann", None), ("a", "people.knows", "a", "Ann", "Ann")
    ]
