"""Lookup joins that stay balanced on skewed keys.

Knowledge-graph facts are heavily skewed: one country can be the object of
several percent of all lines, literals have no entity key at all, and one
subject may carry a large share of the facts. A plain shuffle join sends all
rows of one key to one task. `skew_safe_lookup` finds the hot keys (those
that alone hold more rows than an average shuffle partition) with one
partial aggregation, spreads each hot key's rows over as many salted
sub-keys as it has partitions' worth of rows, and copies only the matching
lookup rows once per salt; keys missing on the fact side (NULL) are spread
over all partitions. There are at most as many hot keys as partitions, and
the copied lookup rows stay below twice the partition count, which is what
makes broadcasting the hot-key table safe.
"""

from __future__ import annotations

from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from quarry.session import shuffle_partitions

# Largest side broadcast to every task without further splitting: a row
# bound and a bound on the total text length of its columns.
MAX_BROADCAST_ROWS = 200_000
MAX_BROADCAST_BYTES = 32 << 20
_HOT_SCHEMA = pa.schema([("_hot_col", pa.string()), ("_hot_key", pa.string()), ("_hot_salts", pa.int32())])


def fits_broadcast(df: DataFrame, max_rows: int = MAX_BROADCAST_ROWS, max_bytes: int = MAX_BROADCAST_BYTES) -> bool:
    """True when `df` has at most `max_rows` rows whose columns, as text,
    total at most `max_bytes` characters. Both are partial aggregations."""
    if max_rows <= 0:
        return False
    rows, chars = _extent(df)
    return rows <= max_rows and chars <= max_bytes


def _extent(df: DataFrame) -> tuple[int, int]:
    """Rows, and characters of all columns as text."""
    size = sum((F.coalesce(F.length(F.col(c).cast("string")), F.lit(0)) for c in df.columns), F.lit(0))
    return tuple(df.agg(F.count(F.lit(1)), F.coalesce(F.sum(size), F.lit(0))).first())


def lookup_bounded(df: DataFrame, small: DataFrame, key: str, how: str = "left") -> DataFrame:
    """Join with a side whose row count is bounded by construction (one row
    per partition, per list entry, per hot key), broadcast so the large side
    is never shuffled."""
    return df.join(F.broadcast(small), key, how)


def hot_keys(df: DataFrame, keys: Sequence[str], partitions: int) -> DataFrame:
    """(_hot_col, _hot_key, _hot_salts): for each column in `keys`, the values
    that alone hold more than 1 / `partitions` of the rows of `df`, with the
    number of salted sub-keys each needs (its rows in average partitions,
    rounded up).

    One pass over `df` covers all the key columns and happens in this call, so
    the joins that use the result don't repeat it. The result has at most
    len(keys) × partitions rows whatever the data size.
    """
    seen = Observation()
    stacked = df.select(*[F.col(k).cast("string").alias(k) for k in keys]).observe(seen, F.count(F.lit(1)).alias("rows")).select(
        F.explode(F.array(*[F.struct(F.lit(k).alias("c"), F.col(k).alias("v")) for k in keys])).alias("_e")
    ).where(F.col("_e.v").isNotNull())
    counts = stacked.groupBy(F.col("_e.c"), F.col("_e.v")).agg(F.count(F.lit(1)).alias("n"))
    most = counts.orderBy(F.desc("n")).limit(len(keys) * partitions).collect()
    total = seen.get["rows"] if most else 0  # nothing is observed where Spark skips an empty input
    hot = [{"_hot_col": c, "_hot_key": v, "_hot_salts": -(-n * partitions // total)} for c, v, n in most if n * partitions > total]
    return df.sparkSession.createDataFrame(pa.Table.from_pylist(hot, _HOT_SCHEMA))


def broadcast_lookup(df: DataFrame, key: str, lookup: DataFrame, lookup_key: str, values: Sequence[str]) -> DataFrame:
    """Left-join `df` on `key` with a lookup side already known to fit the
    broadcast bound (see `fits_broadcast`)."""
    picked = lookup.select(F.col(lookup_key).alias("_lk"), *values)
    return df.join(F.broadcast(picked), F.col(key) == F.col("_lk"), "left").drop("_lk")


def skew_safe_lookup(
    df: DataFrame,
    key: str,
    lookup: DataFrame,
    lookup_key: str,
    values: Sequence[str],
    *,
    hot: DataFrame | None = None,
    partitions: int | None = None,
    broadcast_rows: int = MAX_BROADCAST_ROWS,
) -> DataFrame:
    """Left-join `df` on `key` with `lookup` (unique on `lookup_key`), adding
    the `values` columns; every row of `df` is kept exactly once.

    A lookup side that passes `fits_broadcast(lookup, broadcast_rows)` is
    broadcast: a broadcast join never moves the rows of `df`, so it cannot be
    skewed. Otherwise both sides are shuffled on (key, salt). Rows of a hot
    key get a salt below its `_hot_salts`, rows with a NULL key a salt below
    `partitions` (default: the session's shuffle partitions), both from a
    hash of the whole row, so a retried task sends every row where it went
    before. The lookup rows of hot keys are copied once per salt. `hot` may
    carry hot keys from an earlier `hot_keys` call over the same rows.
    """
    spark = df.sparkSession
    n = partitions or max(shuffle_partitions(spark), 2)
    k = F.col(key)
    picked = lookup.select(F.col(lookup_key).alias("_lk"), *values)
    if fits_broadcast(picked, broadcast_rows):
        return broadcast_lookup(df, key, lookup, lookup_key, values)
    if hot is None:
        hot = hot_keys(df, [key], n)
    hot_set = hot.where(F.col("_hot_col") == key).select("_hot_key", "_hot_salts")
    row_hash = F.xxhash64(*[F.col(c) for c in df.columns])
    tagged = (
        df.join(F.broadcast(hot_set), k.cast("string") == F.col("_hot_key"), "left")
        .withColumn(
            "_salt",
            F.when(k.isNull(), F.pmod(row_hash, F.lit(n)))
            .when(F.col("_hot_salts").isNotNull(), F.pmod(row_hash, F.col("_hot_salts")))
            .otherwise(F.lit(0))
            .cast("int"),
        )
        .drop("_hot_key", "_hot_salts")
    )
    is_hot_key = F.col("_lk").cast("string") == F.col("_hot_key")
    cold = picked.join(F.broadcast(hot_set), is_hot_key, "left_anti").withColumn("_lsalt", F.lit(0))
    hot_rows = (
        picked.join(F.broadcast(hot_set), is_hot_key, "inner")
        .withColumn("_lsalt", F.explode(F.sequence(F.lit(0), F.col("_hot_salts") - 1)))
        .drop("_hot_key", "_hot_salts")
    )
    salted = cold.unionByName(hot_rows)
    return (
        tagged.join(salted, (k == F.col("_lk")) & (F.col("_salt") == F.col("_lsalt")), "left")
        .drop("_salt", "_lk", "_lsalt")
    )


def broadcast_if_small(df: DataFrame, max_rows: int = MAX_BROADCAST_ROWS) -> DataFrame:
    """`df` marked for broadcast when it passes `fits_broadcast`; otherwise
    unmarked, so the join shuffles both sides (and adaptive execution splits
    skewed partitions)."""
    return F.broadcast(df) if fits_broadcast(df, max_rows) else df


def broadcast_in_chunks(
    small: DataFrame, join_chunk, max_rows: int = MAX_BROADCAST_ROWS, key: str | None = None, max_bytes: int = MAX_BROADCAST_BYTES
) -> DataFrame:
    """Apply `join_chunk(broadcast_side)` to `small` split into pieces that
    each hold about half the rows and characters of the broadcast bound, and
    union the results.

    For joins that have no equality key (substring or range conditions), the
    small side must be broadcast; a larger list is still handled exactly, one
    bounded broadcast per piece (each piece reads the large side once more).
    Pieces are chosen by a hash of `key` (or of every column), so each row of
    `small` lands in exactly one piece.
    """
    rows, chars = _extent(small)
    if rows <= max_rows and chars <= max_bytes:
        return join_chunk(F.broadcast(small))
    pieces = max(-(-rows * 2 // max_rows), -(-chars * 2 // max_bytes), 2)
    h = F.xxhash64(F.col(key)) if key else F.xxhash64(*[F.col(c) for c in small.columns])
    tagged = small.withColumn("_piece", F.pmod(h, F.lit(pieces)))
    out = None
    for i in range(pieces):
        part = join_chunk(F.broadcast(tagged.where(F.col("_piece") == i).drop("_piece")))
        out = part if out is None else out.unionByName(part)
    return out
