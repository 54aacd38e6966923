"""Mine hard negatives for training an embedding model.

For an anchor and one of its positives (a near vector with the same label), a
hard negative is a vector with another label that is nearly as close to the
anchor as the positive, but not closer.

Anchors are clustered by direction. A cluster's members share one list of
candidates, sorted once by an upper bound on their inner product with any
member: the angle between a candidate and the cluster's centre, less the
cluster's radius, can't be undercut (as in the MAXIMUS index). Each member
walks the list from the top and stops as soon as the bound shows that nothing
further down can enter its result. The result is therefore exact.

Every task does this for the candidates it reads. It keeps each anchor's best
from batch to batch, so later walks end sooner, and returns only those.
Anchors reach the tasks in groups of bounded size, one pass each.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quarry.llm import text as T

# Anchors sent to the tasks in one pass.
ANCHORS_PER_PASS = 8000
ANCHORS_PER_CLUSTER = 128
# Candidates that a walk compares before it looks at the bound again.
STRIDE = 1024
# Quantised components are held within this range, so that sums stay exact.
MAX_COMPONENT = 1 << 24
_NONE = np.iinfo(np.int64).min


@dataclass(frozen=True)
class Walkers:
    """Searches that run over the same candidates. Each wants the `top` highest
    scores between `low` and `high` with vectors of its own label, or of others."""

    ids: np.ndarray
    labels: np.ndarray
    vectors: np.ndarray
    low: np.ndarray
    high: np.ndarray
    same_label: bool
    top: int
    cluster: np.ndarray
    centres: np.ndarray
    radius: np.ndarray


def _directions(vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Unit vectors and lengths; the null vector has no direction and stays null."""
    x = vectors.astype(np.float64)
    length = np.sqrt((x * x).sum(axis=1))
    return x / np.where(length > 0, length, 1)[:, None], length


def cluster_directions(vectors: np.ndarray, rounds: int = 6) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Spherical k-means: each vector's cluster, the centres, and each cluster's
    largest angle between its centre and a member."""
    if not len(vectors):
        return np.zeros(0, np.int64), np.zeros((1, vectors.shape[1])), np.zeros(1)
    units, length = _directions(vectors)
    k = max(1, -(-len(units) // ANCHORS_PER_CLUSTER))
    centres = units[np.random.default_rng(7).permutation(len(units))[:k]]
    for _ in range(rounds):
        member = np.argmax(units @ centres.T, axis=1)
        sums = np.zeros_like(centres)
        np.add.at(sums, member, units)
        moved, size = _directions(sums)
        centres = np.where(size[:, None] > 0, moved, centres)
    member = np.argmax(units @ centres.T, axis=1)
    angle = np.where(length > 0, np.arccos(np.clip((units * centres[member]).sum(axis=1), -1, 1)), 0)
    radius = np.zeros(k)
    np.maximum.at(radius, member, angle)
    return member, centres, radius


class _Best:
    """The best candidates that each walker has met so far, best first."""

    def __init__(self, w: Walkers):
        self.w = w
        self.least = w.low.copy()  # a candidate below this can't enter
        self.ids = np.zeros((len(w.ids), w.top), np.int64)
        self.scores = np.full((len(w.ids), w.top), _NONE)

    def add(self, walker: np.ndarray, ids: np.ndarray, scores: np.ndarray) -> None:
        """Merge new candidates, given as rows; the smaller id wins a tie."""
        touched = np.unique(walker)
        kept = self.scores[touched] > _NONE
        walker = np.concatenate([np.repeat(touched, kept.sum(axis=1)), walker])
        ids = np.concatenate([self.ids[touched][kept], ids])
        scores = np.concatenate([self.scores[touched][kept], scores])
        order = np.lexsort((ids, -scores, walker))
        ranked = walker[order]
        rank = np.arange(len(order)) - np.searchsorted(ranked, ranked)
        order, rank = order[rank < self.w.top], rank[rank < self.w.top]
        self.ids[walker[order], rank], self.scores[walker[order], rank] = ids[order], scores[order]
        self.least[touched] = np.maximum(self.w.low[touched], self.scores[touched, -1])


def walk(best: _Best, ids: np.ndarray, labels: np.ndarray, vectors: np.ndarray) -> None:
    """Offer a batch of candidates to all walkers."""
    w = best.w
    units, length = _directions(vectors)
    reach = np.sqrt((w.vectors.astype(np.float64) ** 2).sum(axis=1))
    # Inner products of whole numbers are exact in floating point up to 2^53.
    kind = np.float64 if length.max(initial=0) * reach.max(initial=0) < 2**52 else np.int64
    own, theirs = w.vectors.astype(kind), vectors.astype(kind)
    apart = np.arccos(np.clip(units @ w.centres.T, -1, 1))
    for c in range(len(w.centres)):
        # A little is added to the bound to cover rounding.
        bound = length * (np.cos(np.maximum(apart[:, c] - w.radius[c], 0)) + 1e-6)
        order = np.argsort(-bound, kind="stable")
        cluster = np.flatnonzero(w.cluster == c)
        for first in range(0, len(cluster), STRIDE):
            members = cluster[first : first + STRIDE]
            for at in range(0, len(order), STRIDE):
                members = members[reach[members] * bound[order[at]] + 1e-3 >= best.least[members]]
                if not len(members):
                    break
                here = order[at : at + STRIDE]
                _compare(best, members, own[members] @ theirs[here].T, ids[here], labels[here])


def _compare(best: _Best, members: np.ndarray, scores: np.ndarray, ids: np.ndarray, labels: np.ndarray) -> None:
    w = best.w
    fits = (labels[None, :] == w.labels[members][:, None]) == w.same_label
    fits &= (scores >= best.least[members][:, None]) & (scores <= w.high[members][:, None])
    if w.same_label:
        fits &= ids[None, :] != w.ids[members][:, None]
    busy = np.flatnonzero(fits.sum(axis=1) > w.top)
    if len(busy):
        # Of many that fit, only those that reach the top among themselves can enter.
        inside = np.where(fits[busy], scores[busy], _NONE)
        fits[busy] &= scores[busy] >= np.partition(inside, -w.top, axis=1)[:, [-w.top]]
    m, j = np.nonzero(fits)
    if len(m):
        best.add(members[m], ids[j], scores[m, j].astype(np.int64))


def _matrix(column: pa.Array, dims: int) -> np.ndarray:
    """Vectors of whole numbers as a matrix; shorter ones are filled up with zeros."""
    sizes = column.value_lengths().to_numpy(zero_copy_only=False)
    out = np.zeros((len(column), dims), np.int64)
    out[np.arange(dims)[None, :] < sizes[:, None]] = column.flatten().to_numpy()
    return out


def _search(vectors: DataFrame, walkers: Walkers) -> DataFrame:
    """(walker, other_id, score): every walker's best among all vectors."""
    sent = vectors.sparkSession.sparkContext.broadcast(walkers)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = _Best(sent.value)
        for b in batches:
            walk(best, b["id"].to_numpy(), b["label"].to_numpy(), _matrix(b["vector"], sent.value.vectors.shape[1]))
        walker, place = np.nonzero(best.scores > _NONE)
        yield pa.record_batch({"walker": walker, "other_id": best.ids[walker, place], "score": best.scores[walker, place]})

    found = vectors.mapInArrow(run, "walker long, other_id long, score long")
    ranked = found.withColumn("rank", F.row_number().over(Window.partitionBy("walker").orderBy(F.col("score").desc(), "other_id")))
    return ranked.where(F.col("rank") <= walkers.top)


def quantised(vectors: DataFrame, scale: int, id_col: str, vector_col: str, label_col: str) -> DataFrame:
    """(id, label, vector) with components as whole numbers, floor(scale * x)."""
    whole = lambda x: F.greatest(F.least(F.floor(x.cast("double") * scale), F.lit(MAX_COMPONENT)), F.lit(-MAX_COMPONENT)).cast("long")
    unusable = lambda x: x.isNull() | F.isnan(x) | (F.abs(x.cast("double")) == float("inf"))
    rows = vectors.select(F.col(id_col).cast("long").alias("id"), F.col(label_col).cast("long").alias("label"), F.col(vector_col).alias("v"))
    good = rows.where("id IS NOT NULL AND label IS NOT NULL AND v IS NOT NULL").where(~F.exists("v", unusable))
    one = good.select("id", F.struct("label", F.transform("v", whole).alias("vector")).alias("row")).groupBy("id").agg(F.min("row").alias("row"))
    return one.select("id", "row.label", "row.vector")


def hard_negatives(
    vectors: DataFrame, anchors: Column, *, positives: int = 5, negatives: int = 5, least_percent: int = 80, scale: int = 256,
    id_col: str = "vec_id", vector_col: str = "embedding", label_col: str = "label",
) -> DataFrame:
    """(anchor_id, positive_id, rank, negative_id, positive_score, negative_score).

    `anchors` is a condition on the column `id` that says which vectors are
    anchors. An anchor's positives are the vectors of its label with the highest
    inner products. For each, the result holds the `negatives` best vectors of
    other labels whose score is at most the positive's and at least
    `least_percent` of it, ranked from 1; ties go to the smaller id. An anchor
    or positive without any has no row.

    Vectors count with whole-numbered components, floor(scale * x), held within
    2^24 either way. Rows with a NULL id, label, vector or component, or one
    that is not finite, take no part. Of rows that repeat an id, the first by
    label and vector counts. Short vectors are filled up with zeros. Ids and
    labels are whole numbers; other columns are ignored.
    """
    all_ = T.saved(quantised(vectors, scale, id_col, vector_col, label_col))
    chosen = all_.where(anchors)
    n, dims = chosen.count(), all_.agg(F.max(F.size("vector"))).first()[0]
    passes = max(1, -(-n // ANCHORS_PER_PASS))
    # Hashed groups differ a little in size; the bound holds up to chance.
    group = F.pmod(F.xxhash64("id"), F.lit(passes))
    done = [T.saved(_mine(all_, chosen.where(group == i), dims or 0, positives, negatives, least_percent)) for i in range(passes)]
    out = done[0]
    for more in done[1:]:
        out = out.unionByName(more)
    return out


def _mine(vectors: DataFrame, anchors: DataFrame, dims: int, positives: int, negatives: int, least_percent: int) -> DataFrame:
    table = anchors.orderBy("id").toArrow()
    ids, labels, own = table["id"].to_numpy(), table["label"].to_numpy(), _matrix(pa.chunked_array(table["vector"].chunks, table["vector"].type).combine_chunks(), dims)
    cluster, centres, radius = cluster_directions(own)
    every = np.full(len(ids), _NONE)
    near = Walkers(ids, labels, own, every, -(every + 1), True, positives, cluster, centres, radius)
    found = T.saved(_search(vectors, near).select(F.col("walker").alias("anchor"), F.col("other_id").alias("positive_id"), F.col("score").alias("positive_score")))

    # Positives with equal scores have the same negatives; below 0 there are none.
    limits = np.array([tuple(r) for r in found.where("positive_score >= 0").select("anchor", "positive_score").distinct().orderBy("anchor", "positive_score").collect()], np.int64).reshape(-1, 2)
    of, high = limits[:, 0], limits[:, 1]
    low = high // 100 * least_percent - (-(high % 100) * least_percent // 100)
    hard = Walkers(ids[of], labels[of], own[of], low, high, False, negatives, cluster[of], centres, radius)
    spark = vectors.sparkSession
    searches = spark.createDataFrame(pa.table({"walker": np.arange(len(of)), "anchor": of, "anchor_id": ids[of], "positive_score": high}))
    return (
        _search(vectors, hard)
        .join(F.broadcast(searches), "walker")
        .join(F.broadcast(found), ["anchor", "positive_score"])
        .select("anchor_id", "positive_id", "rank", F.col("other_id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score"))
    )
