"""Connected components of a graph that is too large for one machine."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.llm import text as T

# Rounds whose moves are applied to the vertices in one go.
STEPS_PER_TABLE = 4
# A graph with so many edges at most is finished by one task, in about 100 MB.
ONE_TASK_EDGES = 300_000


def _connected(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(id, class_id) for all edges (a, b) of the batches together."""
    parent: dict[int, int] = {}

    def top(x: int) -> int:
        while parent.setdefault(x, x) != x:
            parent[x] = x = parent[parent[x]]
        return x

    for batch in batches:
        for a, b in zip(*(c.to_pylist() for c in batch.columns), strict=True):
            a, b = top(a), top(b)
            parent[max(a, b)] = min(a, b)
    ids = list(parent)
    yield pa.record_batch([pa.array(ids, pa.int64()), pa.array(map(top, ids), pa.int64())], ["id", "class_id"])


def components(edges: DataFrame) -> DataFrame:
    """(id, class_id) for every id in `edges` (a, b), whole numbers: the
    smallest id that it is connected to.

    Each round contracts the graph: every vertex moves to the one among itself
    and its neighbours that comes first in a fixed pseudo-random order, and the
    edges follow. That ends stars after two rounds and shortens chains by a
    constant factor per round. Once the remaining edges are counted and few,
    one task joins them. Rounds are saved, so a lost executor costs one step. A
    vertex with very many edges is only ever met by partial aggregation and by
    joins that can split it.
    """
    order = lambda c: F.struct(F.xxhash64(c).alias("h"), F.col(c).alias("v"))
    place = lambda df, c, moves: df.join(moves.select(F.col("a").alias(c), F.col("to").alias(f"{c}_to")), c, "left").withColumn(c, F.coalesce(f"{c}_to", c)).drop(f"{c}_to")
    edges = T.written(edges.select(F.col("a").cast("long"), F.col("b").cast("long")).where("a <> b").distinct())
    places, steps = edges.select(F.explode(F.array("a", "b")).alias("id")).distinct().withColumn("at", F.col("id")), 0
    while edges.count() > ONE_TASK_EDGES:
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        moves = both.groupBy("a").agg(F.least(F.min(order("b")), F.min(order("a")))["v"].alias("to"))
        places, steps = place(places, "at", moves), steps + 1
        if steps % STEPS_PER_TABLE == 0:
            places = T.written(places)
        edges = T.written(place(place(edges, "a", moves), "b", moves).select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).where("a <> b").distinct())
    rest = edges.coalesce(1).mapInArrow(_connected, "id long, class_id long")
    if not steps:
        return rest
    places = T.written(place(places, "at", rest.select(F.col("id").alias("a"), F.col("class_id").alias("to"))))
    firsts = places.groupBy("at").agg(F.min("id").alias("class_id"))
    return places.join(firsts, "at").select("id", "class_id")
