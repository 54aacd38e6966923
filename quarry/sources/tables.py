"""Writing and reading the output tables and the names checkpoint."""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F

from quarry.operators.joins import lookup_bounded
from quarry.sources.dump import file_order

ROW_GROUP_BYTES = 64 << 20
SORTED_ROW_GROUP_ROWS = 122_880

DOMAIN_SCHEMA = "subject STRING, predicate STRING, object STRING, subject_name STRING, object_name STRING"
EVENTS_SCHEMA = "date STRING, subject STRING, predicate STRING, subject_name STRING"
NAMES_SCHEMA = "id STRING, name STRING"


def write_table(df: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """ZSTD Parquet with 64 MB row groups, one writer per task."""
    (
        df.write.mode(mode)
        .option("compression", "zstd")
        .option("parquet.block.size", ROW_GROUP_BYTES)
        .parquet(path)
    )


def write_sorted_table(
    df: DataFrame, path: str, order, mode: str = "errorifexists", observation: Observation | None = None
) -> None:
    """ZSTD Parquet in `order`, 122,880 rows per row group.

    The global sort range-partitions the rows, so part files taken in write
    order hold the rows in order, and readers filtering on the leading sort
    column skip row groups by their min/max statistics. An `observation`
    gets the written row count as "rows"; it sits above the sort, so the
    sort's sampling pass does not count rows twice.
    """
    ordered = df.orderBy(*order)
    if observation is not None:
        ordered = ordered.observe(observation, F.count(F.lit(1)).alias("rows"))
    (
        ordered
        .write.mode(mode)
        .option("compression", "zstd")
        .option("parquet.block.size", ROW_GROUP_BYTES)
        .option("parquet.block.row.count.limit", SORTED_ROW_GROUP_ROWS)
        .parquet(path)
    )


def read_table(spark: SparkSession, path: str, schema: str | None = None) -> DataFrame:
    """An output table read back; a missing table is an error."""
    reader = spark.read
    if schema:
        reader = reader.schema(schema)
    return reader.parquet(path)


def read_in_file_order(spark: SparkSession, path: str, schema: str, out: str = "seq") -> DataFrame:
    """A table written in order, read back with `out`: each row's 1-based
    position in file order (part files in write order, see `file_order`;
    rows by their index in the file).

    Each row's position is its index within its file plus the number of rows
    in the files before it; the per-file counts (one row per file) are the
    only data gathered in one place.
    """
    df = spark.read.schema(schema).parquet(path).select(
        "*", file_order(F.col("_metadata.file_path")).alias("_file"), F.col("_metadata.row_index").alias("_row")
    )
    files = df.groupBy("_file").agg(F.count(F.lit(1)).alias("_n"))
    offsets = files.select(
        "_file",
        (F.sum("_n").over(Window.orderBy("_file").rowsBetween(Window.unboundedPreceding, Window.currentRow)) - F.col("_n")).alias("_offset"),
    )
    return (
        lookup_bounded(df, offsets, "_file")
        .withColumn(out, (F.col("_offset") + F.col("_row") + 1).cast("bigint"))
        .drop("_file", "_row", "_offset")
    )


def write_names(names: DataFrame, path: str) -> None:
    """The names dictionary as JSON Lines (id, name; null names written)."""
    names.select("id", "name").write.mode("errorifexists").option("ignoreNullFields", "false").json(path)


def read_names(spark: SparkSession, path: str) -> DataFrame:
    """The names dictionary from its JSON Lines checkpoint; a missing
    checkpoint is an error, never an empty dictionary."""
    return spark.read.schema(NAMES_SCHEMA).json(path)
