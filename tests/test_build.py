"""The restartable build: written formats, order, resume and errors."""

import glob
import os

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from quarry import queries as Q
from quarry.operators.events import EVENT_COLUMNS
from quarry.plans import build as B
from quarry.sources.tables import EVENTS_SCHEMA, read_in_file_order, read_names, write_table


@pytest.fixture
def cfg(tmp_path, small_dir):
    return B.BuildConfig(
        dump=f"{small_dir}/dump_lines.parquet", lists=f"{small_dir}/predicate_lists.parquet", root=str(tmp_path / "build")
    )


def parquet_files(path):
    return sorted(glob.glob(f"{path}/*.parquet"))


def test_single_steps_and_errors(spark, cfg):
    with pytest.raises(ValueError):
        B.run_single_step(spark, cfg, 7)
    with pytest.raises(FileNotFoundError):
        B.run_single_step(spark, cfg, 3)
    assert not os.path.exists(cfg.path(B.PEOPLE))
    with pytest.raises(FileNotFoundError):
        B.output_path(spark, cfg, B.NAMES)
    first = {r.output: r.rows for r in B.run_single_step(spark, cfg, 1).collect()}
    assert list(first) == ["filtered"]
    B.run_single_step(spark, cfg, 2)
    assert read_names(spark, B.output_path(spark, cfg, B.NAMES)).count() > 0  # a single step keeps the names
    again = {r.output: r.rows for r in B.run_single_step(spark, cfg, 1).collect()}
    assert again == first  # a step that is asked for runs again
    assert B.run_step(spark, cfg, B.FILTERED) is False  # a build skips it


def test_step_on_an_older_checkpoint_is_not_current(spark, cfg, tmp_path):
    for step in (1, 2):
        B.run_single_step(spark, cfg, step)
    spark.read.parquet(cfg.lists).where("list_name <> 'exclude'").write.parquet(str(tmp_path / "lists"))
    changed = B.BuildConfig(dump=cfg.dump, lists=str(tmp_path / "lists"), root=cfg.root)
    B.run_single_step(spark, changed, 3)  # reads the dump as filtered with the old list
    assert not B.is_current(spark, changed, B.PEOPLE)
    assert B.is_current(spark, cfg, B.PEOPLE)


def test_names_checkpoint_round_trip(spark, small_dir):
    back = Q.names_checkpoint(spark, small_dir)
    original = Q.build_names(spark, small_dir)
    assert back.exceptAll(original).count() == 0 and original.exceptAll(back).count() == 0
    assert back.where(F.col("name").isNull()).count() == original.where(F.col("name").isNull()).count()


def test_sorted_table_columns(spark, small_dir):
    df = Q.sort_events(spark, small_dir)
    assert df.columns == ["seq", *EVENT_COLUMNS]


def test_land_text_dump_round_trip(spark, tmp_path):
    from quarry.sources.dump import land_text_dump, write_text

    # Made-up lines with an empty line, a CR inside a line and a repeat.
    values = ["# header", "<a>\t<b>\t<c>\t.", "", "<a>\t<b>\t\"x\r\"\t.", "<a>\t<b>\t<c>\t.", "last"]
    lines = spark.createDataFrame([(i * 100, v) for i, v in enumerate(values)], "pos BIGINT, value STRING")
    write_text(lines.repartition(3), str(tmp_path / "text"))
    land_text_dump(spark, str(tmp_path / "text"), str(tmp_path / "landed"))
    back = spark.read.parquet(str(tmp_path / "landed")).orderBy("pos").collect()
    assert [r.value for r in back] == values
    assert [r.pos for r in back] == list(range(1, len(values) + 1))


def test_cluster_conf_sizes_partitions():
    from quarry.session import cluster_conf

    conf = cluster_conf(100 << 40, executor_cores=8000)
    partitions = int(conf["spark.sql.shuffle.partitions"])
    assert 16_000 <= partitions <= 50_000
    assert int(conf["spark.sql.adaptive.advisoryPartitionSizeInBytes"]) * partitions >= 100 << 40
    assert int(cluster_conf(1 << 20, executor_cores=64)["spark.sql.shuffle.partitions"]) == 128
    assert int(cluster_conf(1 << 40, executor_cores=64)["spark.sql.shuffle.partitions"]) == (1 << 40) // (256 << 20)


def test_file_order_sorts_part_files_by_task(spark):
    from quarry.sources.dump import file_order

    names = ["part-100000-x-c000.txt.gz", "part-99999-x-c001.txt.gz", "part-99999-x-c000.txt.gz", "shard-b.gz", "shard-a.gz", "b/shard-a.gz", "a/shard-b.gz"]
    df = spark.createDataFrame([(n,) for n in names], "f STRING")
    ordered = [r.f for r in df.orderBy(file_order(F.col("f"))).collect()]
    assert ordered == ["shard-a.gz", "shard-b.gz", "part-99999-x-c000.txt.gz", "part-99999-x-c001.txt.gz", "part-100000-x-c000.txt.gz", "a/shard-b.gz", "b/shard-a.gz"]


def test_changed_list_replaces_only_its_table(spark, cfg, tmp_path):
    B.build_all(spark, cfg)
    before = {t: B.output_path(spark, cfg, t) for t in (B.PEOPLE, B.LOCATIONS, B.EVENTS)}
    lists = spark.read.parquet(cfg.lists)
    fewer = lists.where((F.col("list_name") != "people") | F.col("entry").contains("/ns/film."))
    fewer.write.parquet(str(tmp_path / "lists"))
    changed = B.BuildConfig(dump=cfg.dump, lists=str(tmp_path / "lists"), root=cfg.root)
    assert set(B.build_all_steps(spark, changed)) == {B.NAMES, B.PEOPLE}
    after = {t: B.output_path(spark, cfg, t) for t in before}
    assert {t for t in before if before[t] != after[t]} == {B.PEOPLE}
    people = spark.read.parquet(after[B.PEOPLE])
    assert people.count() > 0 and people.where(~F.col("predicate").startswith("film.")).count() == 0


def test_build_from_text_files_equals_parquet_build(spark, cfg, tmp_path):
    from quarry.sources.dump import read_lines

    lines = read_lines(spark, cfg.dump)
    lines.repartitionByRange(5, "pos").sortWithinPartitions("pos").select("value").write.option("compression", "gzip").text(str(tmp_path / "text"))
    (tmp_path / "lists").mkdir()
    for name, entries in spark.read.parquet(cfg.lists).orderBy("line_no").toPandas().groupby("list_name", sort=False).entry:
        (tmp_path / "lists" / f"{name}.txt").write_text("\n".join(entries) + "\n")
    text = B.BuildConfig(
        dump=str(tmp_path / "text"), lists=str(tmp_path / "lists"), root=str(tmp_path / "from_text"), dump_format="text", lists_format="text"
    )
    assert B.build_all(spark, text).collect() == B.build_all(spark, cfg).collect()
    for table in (B.PEOPLE, B.LOCATIONS, B.EVENTS):
        a, b = (spark.read.parquet(B.output_path(spark, c, table)) for c in (text, cfg))
        assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0
