"""Score texts for toxicity with classifiers learned from toxic examples and
unlabelled text.

Confirmed toxic texts are at hand, but text that no one has labelled is not
thereby clean. Non-negative positive-unlabelled learning takes this into
account: the share of toxic text (the class prior) corrects the loss that the
unlabelled texts contribute, and that part of the loss may not turn negative,
which keeps the model from overfitting to the examples.

A text is described by which words and word beginnings occur in it, so
inflected forms of one insult support each other. Only features that are
clearly more frequent in toxic examples enter the model, so long ordinary
texts don't collect a score from chance.
"""

from __future__ import annotations

import re
import zlib
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarry.llm import text as T

# At most so many toxic and unlabelled texts are used for training.
MAX_POSITIVE = 3000
MAX_UNLABELLED = 9000
MAX_FEATURES = 4000
# A text counts as toxic from this score on.
CUTOFF = 0.3
MODELS = 3
_PREFIXES = (4, 5, 6)
_WORD = re.compile(r"[^\W\d_]+")
_MAX_REMEMBERED = 200_000


def word_features(word: str) -> list[int]:
    """32-bit hashes of a word and of its beginnings."""
    parts = [f"{word}$", *(word[:n] for n in _PREFIXES if len(word) > n)]
    return [zlib.crc32(p.encode("utf-8", "replace")) for p in parts]


def _features(texts: pa.Array) -> pa.Array:
    found = []
    for t in texts:
        ids = {i for w in set(_WORD.findall((t.as_py() or "").lower())) for i in word_features(w)}
        found.append(np.fromiter(ids, np.int64, len(ids)))
    ends = np.cumsum([0, *map(len, found)]).astype(np.int32)
    return pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate([np.zeros(0, np.int64), *found])))


@dataclass(frozen=True)
class Model:
    """Feature hashes, in order, with a column of weights and a bias per classifier."""

    features: np.ndarray
    weights: np.ndarray
    bias: np.ndarray

    def score(self, rows: list[int]) -> float:
        """The mean probability over the classifiers for a text with these features."""
        return float(np.mean(_sigmoid(self.weights[rows].sum(axis=0) + self.bias)))


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def _select(positive: list[np.ndarray], unlabelled: list[np.ndarray], prior: float) -> np.ndarray:
    """The features that, by the class prior, occur mostly in toxic texts, beyond
    chance; the clearest ones if there are many."""
    ids, n = np.unique(np.concatenate(positive), return_counts=True)
    others, m = np.unique(np.concatenate([np.zeros(0, np.int64), *unlabelled]), return_counts=True)
    found = np.isin(ids, others, assume_unique=True)
    background = np.zeros(len(ids))
    background[found] = m[np.searchsorted(others, ids[found])]
    p, q = n / len(positive), (background + 0.5) / (len(unlabelled) + 1)
    pooled = (n + background + 0.5) / (len(positive) + len(unlabelled) + 1)
    z = (p - q) / np.sqrt(pooled * (1 - np.minimum(pooled, 0.999)) * (1 / len(positive) + 1 / (len(unlabelled) + 1)))
    good = np.flatnonzero((n >= 2) & (prior * p >= 0.6 * q) & (z >= 3))
    return np.sort(ids[good[np.argsort(-z[good], kind="stable")[:MAX_FEATURES]]])


def _matrix(texts: list[np.ndarray], features: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(text number, feature number) of every selected feature that occurs."""
    if not len(features) or not texts:
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    rows = np.repeat(np.arange(len(texts)), [len(t) for t in texts])
    ids = np.concatenate(texts)
    place = np.minimum(np.searchsorted(features, ids), len(features) - 1)
    hit = features[place] == ids
    return rows[hit], place[hit]


def fit_nnpu(
    positive: list[np.ndarray], unlabelled: list[np.ndarray], prior: float, *, models: int = MODELS, steps: int = 400, rate: float = 0.05, decay: float = 1e-4
) -> Model:
    """Train logistic classifiers with the non-negative positive-unlabelled
    risk. Each sees all toxic texts and its own share of the unlabelled ones.
    Without toxic texts every score is 0, without unlabelled ones it follows
    the toxic texts alone."""
    if not positive or prior <= 0:
        return Model(np.zeros(0, np.int64), np.zeros((0, 1)), np.full(1, -30.0))
    features = _select(positive, unlabelled, prior)
    p_rows, p_cols = _matrix(positive, features)
    weights, biases = [], []
    for k in range(models):
        own = unlabelled[k::models] or unlabelled
        u_rows, u_cols = _matrix(own, features)
        w, b = np.zeros(len(features)), float(np.log(prior / (1 - prior)))
        moment, square = np.zeros(len(w) + 1), np.zeros(len(w) + 1)
        for step in range(1, steps + 1):
            p = _sigmoid(np.bincount(p_rows, w[p_cols], len(positive)) + b)
            u = _sigmoid(np.bincount(u_rows, w[u_cols], len(own)) + b) if own else np.zeros(0)
            clean_risk = (u.mean() if own else 0.0) - prior * p.mean()
            # Slopes of the sigmoid loss by each text's logit.
            from_u, from_p = u * (1 - u) / max(len(own), 1), -prior * p * (1 - p) / len(positive)
            if clean_risk < 0:
                from_u, from_p = -from_u, -from_p
            else:
                from_p = 2 * from_p
            slope = np.bincount(p_cols, from_p[p_rows], len(w)) + np.bincount(u_cols, from_u[u_rows], len(w)) + decay * w
            slope = np.append(slope, from_p.sum() + from_u.sum())
            moment, square = 0.9 * moment + 0.1 * slope, 0.999 * square + 0.001 * slope**2
            move = rate * (moment / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.999**step)) + 1e-8)
            w, b = w - move[:-1], b - move[-1]
        weights.append(w)
        biases.append(b)
    return Model(features, np.stack(weights, axis=1), np.array(biases))


def train(
    docs: DataFrame, labels: DataFrame, usable: Column | None = None, *, id_col: str = "doc_id", text_col: str = "text", label_col: str = "toxic"
) -> Model:
    """Learn from `labels` (id, 1 for toxic) and the texts of `docs`.

    `usable`, a condition on the id column, limits which rows may be learned
    from. The class prior is the toxic share among all usable labels. Of toxic
    texts at most MAX_POSITIVE are used and of all texts at most
    MAX_UNLABELLED, drawn by a hash of the id; the draw reads ids alone. Rows
    with a NULL id or label are not used, and NULL texts are empty.
    """
    usable = F.lit(True) if usable is None else usable
    known = F.col(id_col).isNotNull() & usable
    told = labels.where(known & F.col(label_col).isNotNull()).select(F.col(id_col).alias("id"), F.col(label_col).alias("label"))
    texts = docs.where(known).select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    prior = told.agg(F.avg((F.col("label") > 0).cast("double"))).first()[0] or 0.0
    draw = lambda df, n, seed: df.select("id").distinct().orderBy(F.xxhash64(F.lit(seed), "id"), "id").limit(n)
    chosen = draw(told.where("label > 0"), MAX_POSITIVE, 1).withColumn("toxic", F.lit(True)).union(draw(texts, MAX_UNLABELLED, 2).withColumn("toxic", F.lit(False)))
    described = texts.join(F.broadcast(chosen), "id").select("id", "toxic", F.arrow_udf(_features, "array<long>")("text").alias("f"))
    rows = sorted(((r.toxic, r.id, np.array(r.f, np.int64)) for r in described.toLocalIterator()), key=lambda r: r[:2])
    return fit_nnpu([f for toxic, _, f in rows if toxic], [f for toxic, _, f in rows if not toxic], min(float(prior), 0.99))


def score(text: Column, model: Model) -> Column:
    """The toxicity (0 to 1) of a text column; NULL scores like an empty text."""
    place = {f: i for i, f in enumerate(model.features.tolist())}
    key = "toxicity", hash((model.features.tobytes(), model.weights.tobytes()))

    def scored(texts: pa.Array) -> pa.Array:
        out = []
        for t in texts:
            words = set(_WORD.findall((t.as_py() or "").lower()))
            known = T.remembered(key, dict, _MAX_REMEMBERED)
            for w in words.difference(known):
                known[w] = tuple(place[f] for f in word_features(w) if f in place)
            out.append(model.score(sorted(set().union(*map(known.__getitem__, words)))))
        return pa.array(out, pa.float64())

    return F.arrow_udf(scored, "double")(text)


def held_out(doc_id: Column) -> Column:
    """A fixed quarter of all ids, kept from training to measure a model."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 4 == 2, F.lit(False))


def without_toxic(docs: DataFrame, model: Model, *, text_col: str = "text", cutoff: float = CUTOFF) -> DataFrame:
    """The rows of `docs`, with their columns, that score below `cutoff`."""
    row = F.struct(*[F.col(f"`{c}`") for c in docs.columns])
    return docs.select(row.alias("row"), score(F.col(text_col), model).alias("score")).where(F.col("score") < cutoff).select("row.*")
