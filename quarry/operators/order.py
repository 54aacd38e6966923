"""Order-dependent jobs: dense line numbers, subject-block check, line windows."""

from __future__ import annotations

import random

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quarry.functions import terms as T
from quarry.operators.joins import lookup_bounded
from quarry.session import run_dir, shared_dir, shuffle_partitions

# Most lines in one of the pos ranges in which neighbouring lines are compared.
RANGE_LINES = 1 << 18

_INDEX_SHIFT = 33  # monotonically_increasing_id keeps the row index in the low 33 bits


def number_rows(df: DataFrame, order_col: str, out: str = "line_no") -> DataFrame:
    """Add `out`, the 1-based position of each row in `order_col` order.

    `order_col` must be unique and orderable (a number or a struct). The rows
    are range-partitioned, sorted and written to the shared folder together
    with their partition and their place in it; a row's number is that place
    plus the rows of all partitions before. Both come from the same written
    rows: computing them in two plans would let Spark draw other ranges for
    each. Only one count per partition meets in one place.
    """
    spark = df.sparkSession
    path = f"{run_dir(spark, 'numbered')}/rows"
    (
        df.repartitionByRange(order_col)
        .sortWithinPartitions(order_col)
        .withColumn("_part", F.spark_partition_id())
        .withColumn("_local", F.monotonically_increasing_id() - F.shiftleft(F.spark_partition_id().cast("long"), _INDEX_SHIFT))
        .write.parquet(path)
    )
    written = spark.read.schema(f"{_ddl(df)}, _part INT, _local BIGINT").parquet(path)
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = written.groupBy("_part").agg(F.count(F.lit(1)).alias("_n")).select("_part", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"))
    return lookup_bounded(written, offsets, "_part").withColumn(out, F.col("_offset") + F.col("_local") + 1).drop("_part", "_local", "_offset")


def _ddl(df: DataFrame) -> str:
    return ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in df.schema)


def random_start(seed: int | None = None, below: int = 1_000_000) -> int:
    """A line number drawn uniformly from 1 to `below` - 1, as a quick look
    at an arbitrary place in a dump; a seed makes the draw repeatable."""
    return random.Random(seed).randrange(1, below)


def peek_lines(lines: DataFrame, start: int, size: int = 26, buckets: int | None = None) -> DataFrame:
    """Lines numbered `start` to `start + size - 1` in pos order: (line_no, value).

    Numbering a whole dump to show a few lines would shuffle every line.
    Instead pos is cut into `buckets` value ranges (default: four per
    shuffle partition) and the lines of each range are counted, a partial
    aggregation with one row per range. Only the ranges that hold the
    wanted line numbers are numbered, offset by the lines before them. Past
    the end of the dump the window is shorter or empty.
    """
    n_buckets = buckets or max(4 * shuffle_partitions(lines.sparkSession), 16)
    lo, hi = lines.agg(F.min("pos"), F.max("pos")).first()
    if lo is None:
        return lines.select(F.lit(None).cast("bigint").alias("line_no"), "value").limit(0)
    bucket = F.width_bucket(F.col("pos"), F.lit(lo), F.lit(hi + 1), F.lit(n_buckets))
    counts = sorted((r[0], r[1]) for r in lines.groupBy(bucket).count().collect())
    first_line, last_line = start, start + size - 1
    seen, offset, wanted = 0, None, []
    for b, n in counts:
        if seen + n >= first_line and seen < last_line:
            if offset is None:
                offset = seen
            wanted.append(b)
        seen += n
    if not wanted:
        return lines.select(F.lit(None).cast("bigint").alias("line_no"), "value").limit(0)
    inside = lines.where(bucket.between(wanted[0], wanted[-1]))
    numbered = number_rows(inside, "pos").withColumn("line_no", F.col("line_no") + F.lit(offset))
    return numbered.where(F.col("line_no").between(first_line, last_line)).select("line_no", "value")


def is_data_line(value):
    """Lines that carry data: not empty or white space only (space, TAB, CR)
    and not starting with '#'."""
    return ~value.startswith("#") & ~value.rlike(r"^[ \t\r]*\z")


def range_width(lines: DataFrame) -> int:
    """A width for ranges of pos that hold at most RANGE_LINES lines each,
    whether pos counts bytes or lines and however uneven its steps are.

    The width follows from the average step. If the fullest range is still too
    full, it shrinks accordingly. Only pos is read, and one count per range meets."""
    n, lo, hi = lines.agg(F.count(F.lit(1)), F.min("pos"), F.max("pos")).first()
    if n <= RANGE_LINES:
        return max(hi or 0, 0) + 1
    width = max(1, (hi - lo + 1) * RANGE_LINES // (2 * n))
    while width > 1:
        fullest = lines.groupBy(F.floor(F.col("pos") / width)).count().agg(F.max("count")).first()[0]
        if fullest <= RANGE_LINES:
            break
        width = max(1, width * RANGE_LINES // (2 * fullest))
    return width


def check_subject_blocks(lines: DataFrame) -> DataFrame:
    """Check that each subject's lines form one contiguous block.

    Blank, white-space-only and '#' lines are skipped without ending a block,
    but keep their line numbers. One row (status, triples, line_no, subject):
    'not_sorted' at the first line whose subject was closed by another
    subject before it, with the count of data lines before it; else 'sorted'
    with the data line count; else 'no_data'.

    Plan: pos is cut into ranges that hold a bounded number of lines (see
    `range_width`). Each data line is compared
    with the one before it in its range, and the first of a range with the
    last of the ranges before, which are one row each. That leaves the lines
    that start a block. The earliest one that is not its subject's first is
    the violation, and the lines up to it are counted.
    """
    data = lines.where(is_data_line(F.col("value"))).select("pos", T.first_word(F.col("value")).alias("subject"))
    in_range = Window.partitionBy("range").orderBy("pos")
    ranged = data.withColumn("range", F.floor(F.col("pos") / range_width(lines)))
    ends = ranged.groupBy("range").agg(F.max_by("subject", "pos").alias("last"))
    earlier = ends.select("range", F.lag("last").over(Window.orderBy("range")).alias("_before"))
    shared_dir(lines.sparkSession)
    starts = (
        ranged.withColumn("_prev", F.lag("subject").over(in_range))
        .where(F.col("_prev").isNull() | (F.col("_prev") != F.col("subject")))
        .join(earlier, "range")
        .where(F.col("_prev").isNotNull() | F.col("_before").isNull() | (F.col("_before") != F.col("subject")))
        .select("pos", "subject")
        .checkpoint()
    )
    first_blocks = starts.groupBy("subject").agg(F.min("pos").alias("pos"))
    found = starts.join(first_blocks, ["subject", "pos"], "left_anti").agg(F.min(F.struct("pos", "subject")).alias("v")).first().v
    is_data = is_data_line(F.col("value"))
    if found is None:
        counts = lines.agg(F.count_if(is_data).alias("triples"))
        status = F.when(F.col("triples") > 0, "sorted").otherwise("no_data")
        return counts.select(status.alias("status"), "triples", F.lit(None).cast("bigint").alias("line_no"), F.lit(None).cast("string").alias("subject"))
    upto = F.col("pos") <= found.pos
    return lines.agg((F.count_if(is_data & upto) - 1).alias("triples"), F.count_if(upto).alias("line_no")).select(
        F.lit("not_sorted").alias("status"), "triples", "line_no", F.lit(found.subject).alias("subject")
    )


__all__ = ["number_rows", "peek_lines", "check_subject_blocks", "is_data_line"]
