"""Reading and writing the dump: line tables, gzip text and parsed triples."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.functions import terms as T

LINES_SCHEMA = "pos BIGINT, value STRING"


def read_lines(spark: SparkSession, path: str, min_partitions: int | None = None) -> DataFrame:
    """A dump stored as a Parquet table of lines: (pos, value).

    Parsing and cleaning are CPU-bound and run before the first shuffle, so
    they get as many tasks as the scan has splits. When the table has fewer
    splits than `min_partitions` (default: the session's parallelism), as a
    single large file with one row group does, the lines are spread by a hash
    of pos first; a large multi-file dump is read as it is.
    """
    lines = spark.read.parquet(path).select(F.col("pos").cast("bigint"), F.col("value").cast("string"))
    try:
        target = min_partitions or spark.sparkContext.defaultParallelism
        splits = lines.rdd.getNumPartitions()
    except Exception:  # sessions without RDD access keep the scan as it is
        return lines
    return lines.repartition(target, "pos") if splits < target else lines


def parse_triples(lines: DataFrame) -> DataFrame:
    """Lines → triples (pos, s, p, o).

    Fields are the TAB-separated parts of a line; lines with fewer than three
    are dropped. Subject, predicate and object are the first three fields,
    verbatim; the rest of the line (normally the final '.') is ignored.
    """
    return (
        lines.where(T.has_three_fields(F.col("value")))
        .select("pos", T.split_fields(F.col("value")).alias("_f"))
        .select("pos", F.get("_f", 0).alias("s"), F.get("_f", 1).alias("p"), F.get("_f", 2).alias("o"))
    )


def split_lines(lines: DataFrame) -> DataFrame:
    """Lines → (pos, s, p, o, tail), a lossless split of every line.

    Lines with three or more fields get s, p, o and tail, the text after the
    third TAB (NULL when there is no third TAB). Other lines keep their whole
    value in tail with NULL s, p and o. `join_lines` reverses it exactly.
    """
    parts = lines.select("pos", "value", T.split_fields(F.col("value")).alias("_f"))
    is_triple = F.size("_f") >= 3
    return parts.select(
        "pos",
        F.when(is_triple, F.get("_f", 0)).alias("s"),
        F.when(is_triple, F.get("_f", 1)).alias("p"),
        F.when(is_triple, F.get("_f", 2)).alias("o"),
        F.when(is_triple, F.get("_f", 3)).otherwise(F.col("value")).alias("tail"),
    )


def join_lines(split: DataFrame) -> DataFrame:
    """(pos, s, p, o, tail) → (pos, value), the inverse of `split_lines`."""
    triple_line = F.concat(
        F.col("s"), F.lit("\t"), F.col("p"), F.lit("\t"), F.col("o"),
        F.coalesce(F.concat(F.lit("\t"), F.col("tail")), F.lit("")),
    )
    return split.select("pos", F.when(F.col("s").isNull(), F.col("tail")).otherwise(triple_line).alias("value"))


def write_text(lines: DataFrame, path: str, compression: str = "gzip") -> None:
    """Write lines' values, in pos order, as text files with LF endings.

    Rows are range-partitioned on pos and sorted within each partition, so the
    part files, taken in name order, hold the lines in pos order. No single
    task sees more than its own range.
    """
    (
        lines.repartitionByRange("pos")
        .sortWithinPartitions("pos")
        .select("value")
        .write.mode("errorifexists")
        .option("compression", compression)
        .option("lineSep", "\n")
        .text(path)
    )


def file_order(file: Column) -> Column:
    """A sort key that puts files, named by path, in write order: folder by
    folder, in each Spark part files (part-<task>-<id>-c<counter>) by task
    number and counter, then any file by name."""
    name = F.substring_index(file, "/", -1)
    task = F.regexp_extract(name, r"^part-(\d+)", 1)
    counter = F.regexp_extract(name, r"-c(\d+)(\.|$)", 1)
    return F.struct(
        F.regexp_extract(file, r"^(.*/)", 1).alias("folder"),
        F.when(task != "", task.cast("long")).otherwise(F.lit(-1)).alias("task"),
        F.when(counter != "", counter.cast("long")).otherwise(F.lit(-1)).alias("counter"),
        name.alias("name"),
    )


def read_text_lines(spark: SparkSession, path: str) -> DataFrame:
    """Text files → (order, value), splitting on LF only.

    CR stays in the value and empty lines are kept. `order` sorts the lines
    in dump order: file (see `file_order`), then position in the file, so a
    directory of shards written in order reads back in order, whether or not the files are
    compressed or split into several tasks.
    """
    df = spark.read.option("lineSep", "\n").text(path)
    return df.select(
        F.struct(
            file_order(F.col("_metadata.file_path")).alias("file"),
            F.col("_metadata.file_block_start").alias("block"),
            F.monotonically_increasing_id().alias("row"),
        ).alias("order"),
        F.col("value"),
    )


def land_text_dump(spark: SparkSession, text_path: str, out: str) -> None:
    """Land a dump stored as text (one or many files, gzip or plain) as the
    Parquet lines table (pos, value) that the build reads.

    pos is the 1-based line number in dump order (files by name, lines in
    file order), so it is unique and increasing. A gzip file cannot be
    split, so each one is read by a single task; everything after the read
    (numbering, writing, and every later step) runs in parallel.
    """
    from quarry.operators.order import number_rows

    numbered = number_rows(read_text_lines(spark, text_path), "order", "pos")
    numbered.select("pos", "value").write.mode("errorifexists").option("compression", "zstd").parquet(out)
