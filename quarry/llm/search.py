"""Rank documents for text queries by the words that they share.

The score is a whole-numbered BM25: a term counts more the fewer documents
hold it, and more often in a short text than in a long one. All arithmetic is
exact, so results don't depend on how the documents are spread over tasks.

First each batch of documents becomes one row of an index: for every term of
the queries, the batch's documents that hold it. The search then reads these
rows in two ways (hybrid of term-at-a-time and document-at-a-time). A query's
short lists are summed term by term into accumulators. The accumulators count
as one more list, with its highest sum as its bound, beside the query's long
lists, whose highest entries bound them too. Only documents from lists that
could lift a total to the current 50th place are looked up, and each is
dropped from the remaining lists once their bounds can't lift it there. No
document that belongs in the result is skipped.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quarry.llm import text as T

# Characters of query text, and queries, that one pass over the documents answers.
QUERY_CHARS_PER_PASS = 8 << 20
QUERIES_PER_PASS = 10_000
# A list is short if at most this share of a batch's documents is on it.
SHORT_SHARE = 1 / 16
SCALE = 1_000_000_000
_NO_ID = np.iinfo(np.int64).max
# Bytes of UTF-8 text -> lower-case letters, digits and bytes above ASCII; all others part terms.
_TERM_BYTES = bytes(c + 32 if 65 <= c <= 90 else c if 48 <= c <= 57 or 97 <= c <= 122 or c > 127 else 32 for c in range(256))

INDEX = "ids array<long>, lengths array<int>, terms array<int>, sizes array<int>, places array<int>, counts array<int>"


def terms_of(text: bytes) -> list[bytes]:
    """A UTF-8 text's terms in order: runs of letters and digits. Only A to Z
    change case; every character beyond ASCII belongs to a term."""
    return text.translate(_TERM_BYTES).split()


def index(docs: DataFrame, terms: dict[bytes, int], id_col: str, text_col: str) -> DataFrame:
    """One row for each batch of documents: their ids and lengths in terms, and
    for each of `terms` that occurs the places (in `ids`) of the documents that
    hold it and how often they do. Documents without any term are left out."""
    sent = docs.sparkSession.sparkContext.broadcast(terms)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = sent.value.get
        for b in batches:
            lengths, found = np.zeros(len(b), np.int32), []
            for i, t in enumerate(b["text"]):
                words = terms_of(t.as_py() or b"")
                lengths[i] = len(words)
                known = np.fromiter(map(number, words, repeat(-1)), np.int64, len(words))
                found.append(known[known >= 0] * len(b) + i)
            used = np.flatnonzero(lengths)
            if not len(used):
                continue
            keys, counts = np.unique(np.concatenate(found), return_counts=True)
            present, sizes = np.unique(keys // len(b), return_counts=True)
            place = np.cumsum(lengths > 0) - 1
            row = [b["id"].fill_null(_NO_ID).to_numpy()[used], lengths[used], present, sizes, place[keys % len(b)], counts]
            types = [pa.int64()] + [pa.int32()] * 5
            yield pa.RecordBatch.from_arrays(
                [pa.ListArray.from_arrays(pa.array([0, len(x)], pa.int32()), pa.array(x, t)) for x, t in zip(row, types, strict=True)],
                ["ids", "lengths", "terms", "sizes", "places", "counts"],
            )

    return docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).cast("string").cast("binary").alias("text")).mapInArrow(run, INDEX)


@dataclass(frozen=True)
class Collection:
    """What a score needs to know of all documents: how many have a term, how
    many terms they have in all, and the weight of each query term."""

    documents: int
    length: int
    weights: np.ndarray


def weight(documents: int, holding: int) -> int:
    """A term's weight, from the number of documents that hold it."""
    return math.floor(1000 * math.log((2 * documents + 2) / (2 * holding + 1)))


def _top(ids: np.ndarray, scores: np.ndarray, top: int) -> np.ndarray:
    """Places of the `top` highest scores above 0; the smaller id wins a tie."""
    good = np.flatnonzero(scores > 0)
    if len(good) > top:
        good = good[scores[good] >= np.partition(scores[good], -top)[-top]]
    return good[np.lexsort((ids[good], -scores[good]))][:top]


class _Batch:
    """The lists of one index row, with each entry's part of a score."""

    def __init__(self, row: dict[str, np.ndarray], all_: Collection):
        self.ids = row["ids"]
        self.ends = np.append(0, np.cumsum(row["sizes"]))
        self.at = {t: i for i, t in enumerate(row["terms"].tolist())}
        self.places = row["places"]
        length = 50 + 50 * row["lengths"].astype(np.int64) * all_.documents // all_.length
        count = row["counts"].astype(np.int64)
        self.parts = np.repeat(all_.weights[row["terms"]], row["sizes"]) * (SCALE * count // (1000 * count + 20 * length[self.places]))
        self.bounds = np.maximum.reduceat(self.parts, self.ends[:-1]) if len(self.parts) else self.parts
        self.short = len(self.ids) * SHORT_SHARE
        self._spread: dict[int, np.ndarray] = {}

    def spread(self, i: int) -> np.ndarray:
        """A long list as one value for each document, to look documents up in."""
        if i not in self._spread:
            self._spread[i] = values = np.zeros(len(self.ids), np.int64)
            values[self.places[self.ends[i] : self.ends[i + 1]]] = self.parts[self.ends[i] : self.ends[i + 1]]
        return self._spread[i]

    def search(self, terms: list[int], least: int, top: int) -> tuple[np.ndarray, np.ndarray]:
        """Ids and scores of the documents that may be among the query's `top`,
        given that a total below `least` can't be."""
        lists = [self.at[t] for t in terms if t in self.at]
        size = np.diff(self.ends)
        sums = np.zeros(len(self.ids), np.int64)
        short = [i for i in lists if size[i] <= self.short]
        for i in short:
            sums[self.places[self.ends[i] : self.ends[i + 1]]] += self.parts[self.ends[i] : self.ends[i + 1]]
        if np.count_nonzero(sums) >= top:
            least = max(least, int(np.partition(sums, -top)[-top]))
        # The accumulators (-1) and the long lists, lowest bound first.
        bounded = sorted([(int(sums.max()), -1), *((int(self.bounds[i]), i) for i in lists if size[i] > self.short)])
        below = np.cumsum([0, *(b for b, _ in bounded)])
        # Lists whose bounds together stay below `least` bring no document on their own.
        first = int(np.searchsorted(below[1:], max(least, 1)))
        if first == len(bounded):
            return self.ids[:0], sums[:0]
        scores = np.zeros(len(self.ids), np.int64)
        for _, i in bounded[first:]:
            scores += sums if i < 0 else self.spread(i)
        near = np.flatnonzero(scores)
        scores = scores[near]
        for n in range(first, 0, -1):
            if len(near) > top:
                least = max(least, int(np.partition(scores, -top)[-top]))
            stays = scores + below[n] >= least
            near, scores, i = near[stays], scores[stays], bounded[n - 1][1]
            scores = scores + (sums if i < 0 else self.spread(i))[near]
        best = _top(self.ids[near], scores, top)
        return self.ids[near[best]], scores[best]


def _search(rows: DataFrame, queries: list[list[int]], all_: Collection, top: int) -> DataFrame:
    """(query, id, score): for each query, the best documents that each task met."""
    sent = rows.sparkSession.sparkContext.broadcast((queries, all_))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        queries, all_ = sent.value
        none = np.zeros(0, np.int64)
        best = [(none, none)] * len(queries)
        for b in batches:
            for i in range(len(b)):
                batch = _Batch({name: b[name][i].values.to_numpy() for name in b.schema.names}, all_)
                for q, terms in enumerate(queries):
                    ids, scores = best[q]
                    more, theirs = batch.search(terms, int(scores[-1]) if len(scores) == top else 0, top)
                    if len(more):
                        ids, scores = np.append(ids, more), np.append(scores, theirs)
                        order = _top(ids, scores, top)
                        best[q] = ids[order], scores[order]
        yield pa.record_batch({
            "query": np.repeat(np.arange(len(queries)), [len(ids) for ids, _ in best]),
            "id": np.concatenate([none, *(ids for ids, _ in best)]),
            "score": np.concatenate([none, *(scores for _, scores in best)]),
        })

    return rows.mapInArrow(run, "query long, id long, score long")


def ranked_documents(
    docs: DataFrame, queries: DataFrame, *, top: int = 50, id_col: str = "doc_id", text_col: str = "text", query_id_col: str = "item_id", query_text_col: str = "text"
) -> DataFrame:
    """(item_id, rank, doc_id, score): the `top` highest-scoring documents of
    every query, ranked from 1; equal scores go by ascending id.

    A query's terms count once each. NULL and empty texts have no terms:
    such a query has no result, and such a document is not counted. Queries
    that repeat an id are joined into one, and those with a NULL id are left
    out. Documents that repeat an id are ranked each on its own; a NULL id is
    kept and ranks last among equals. Ids of documents are whole numbers.
    Other columns are ignored.
    """
    spark = docs.sparkSession
    asked = queries.where(F.col(query_id_col).isNotNull() & F.col(query_text_col).isNotNull()).select(
        F.col(query_id_col).alias("item_id"), F.col(query_text_col).cast("string").alias("text"))
    n, chars = asked.agg(F.count(F.lit(1)), F.coalesce(F.sum(F.length("text")), F.lit(0))).first()
    passes = max(1, -(-n // QUERIES_PER_PASS), -(-chars // QUERY_CHARS_PER_PASS))
    out = None
    for i in range(passes):
        found = _answer(docs, asked.where(F.pmod(F.xxhash64("item_id"), F.lit(passes)) == i), top, id_col, text_col)
        out = found if out is None else out.unionByName(found)
    return out


def _answer(docs: DataFrame, asked: DataFrame, top: int, id_col: str, text_col: str) -> DataFrame:
    words: dict = {}
    for r in asked.toLocalIterator():
        words.setdefault(r.item_id, set()).update(terms_of(r.text.encode("utf-8", "replace")))
    terms = {t: i for i, t in enumerate(sorted(set().union(*words.values())))}
    rows = T.saved(index(docs, terms, id_col, text_col))

    documents, length = rows.agg(F.coalesce(F.sum(F.size("ids")), F.lit(0)), F.coalesce(F.sum(F.aggregate("lengths", F.lit(0).cast("long"), lambda a, x: a + x)), F.lit(0))).first()
    weights = np.full(len(terms), weight(documents, 0), np.int64)
    held = rows.select(F.explode(F.arrays_zip("terms", "sizes")).alias("t")).groupBy("t.terms").agg(F.sum("t.sizes").alias("n"))
    for t, holding in held.collect():  # one row for each query term
        weights[t] = weight(documents, holding)

    found = _search(rows, [sorted(terms[t] for t in w) for w in words.values()], Collection(documents, length, weights), top)
    ranked = found.withColumn("rank", F.row_number().over(Window.partitionBy("query").orderBy(F.col("score").desc(), "id"))).where(F.col("rank") <= top)
    names = asked.sparkSession.createDataFrame(list(enumerate(words)), f"query long, item_id {asked.schema['item_id'].dataType.simpleString()}")
    return T.saved(ranked.join(F.broadcast(names), "query").select("item_id", "rank", F.nullif("id", F.lit(_NO_ID)).alias("doc_id"), "score"))
