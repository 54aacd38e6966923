"""Score the quality of texts with a kernel classifier over their statistics.

A text is described by a few figures: its length, how words repeat, and the
shares of capitals, digits and other kinds of characters. Random Fourier
features turn these into a vector whose inner products follow a Gaussian
kernel, so a linear fit can tell any shape of region apart, such as too few
*or* too many capitals. Ridge regression needs only sums over the examples
(the normal equations), which every partition adds up for itself. Isotonic
regression then turns fitted values into probabilities that never fall as the
value rises. It learns from examples that the fit behind their value did not see.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import islice
from operator import eq

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarry.llm import text as T

# At most so many labelled texts are learned from, drawn by a hash of their ids.
MAX_EXAMPLES = 40_000
FEATURES = 384
KERNEL_WIDTH = 3.0
RIDGE = 1e-3
FOLDS = 4
# A text counts as good from this score on.
CUTOFF = 0.7
_BYTES = {"capitals": b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", "digits": b"0123456789", "symbols": T.SYMBOLS.encode(), "marks": b"!?", "stops": b".,;:", "brackets": b"()[]{}/\\\"'`~^_+=@-"}
_KINDS = np.array([[byte in kind for kind in _BYTES.values()] for byte in range(256)], float)
STATISTICS = ["length", "word length", "variety", "repeated next", "capital words", "repeated lines", "words per line", *_BYTES]


def statistics(text: str) -> list[float]:
    """The figures that describe a text, in the order of STATISTICS; all are 0
    for a text without words."""
    words = text.split()
    n = len(words)
    if not n:
        return [0.0] * len(STATISTICS)
    data = np.frombuffer(text.encode("utf-8", "replace"), np.uint8)
    lines = [line for line in text.split("\n") if line and not line.isspace()]
    return [
        math.log1p(n),
        math.log(sum(map(len, words)) / n),
        math.log1p(len(set(words))) / math.log1p(n),
        sum(map(eq, words, islice(words, 1, None))) / n,
        sum(map(str.isupper, words)) / n,
        1 - len(set(lines)) / len(lines),
        math.log(n / len(lines)),
        *np.sqrt(np.bincount(data, minlength=256) @ _KINDS / len(data)).tolist(),
    ]


@dataclass(frozen=True)
class Kernel:
    """A map from statistics to random Fourier features."""

    mean: np.ndarray
    spread: np.ndarray
    waves: np.ndarray
    shift: np.ndarray

    def features(self, stats: np.ndarray) -> np.ndarray:
        x = np.clip((stats - self.mean) / self.spread, -6, 6)
        waves = np.cos(x @ self.waves + self.shift) * math.sqrt(2 / len(self.shift))
        return np.concatenate([waves, np.ones((len(x), 1))], axis=1)


@dataclass(frozen=True)
class Model:
    """The fit, and the steps that turn a fitted value into a probability."""

    kernel: Kernel
    weights: np.ndarray
    values: np.ndarray
    chances: np.ndarray

    def score(self, stats: np.ndarray) -> np.ndarray:
        return np.interp(self.kernel.features(stats) @ self.weights, self.values, self.chances)


def random_kernel(mean: np.ndarray, spread: np.ndarray) -> Kernel:
    rnd = np.random.default_rng(11)
    waves = rnd.normal(size=(len(mean), FEATURES)) / KERNEL_WIDTH
    return Kernel(mean, np.where(spread > 1e-9, spread, 1.0), waves, rnd.uniform(0, 2 * math.pi, FEATURES))


def isotonic(values: np.ndarray, labels: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The rising steps closest to `labels` (0 or 1), as the value at which each
    begins and ends, with its level."""
    order = np.lexsort((-labels, values))
    steps: list[tuple[float, float, float, int]] = []
    for v, y in zip(values[order].tolist(), labels[order].tolist(), strict=True):
        begin, n = v, 1
        while steps and steps[-1][2] * n >= y * steps[-1][3]:
            begin, _, below, m = steps.pop()
            y, n = y + below, n + m
        steps.append((begin, v, y, n))
    begin, end, y, n = np.array(steps).T
    return np.column_stack([begin, end]).ravel(), np.repeat(y / n, 2)


def _normal_equations(examples: DataFrame, kernel: Kernel) -> tuple[np.ndarray, np.ndarray]:
    """Sums of the features' products with each other, and with the labels, for
    each fold. Every partition adds up its own examples."""
    sent = examples.sparkSession.sparkContext.broadcast(kernel)
    size = FEATURES + 1

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((FOLDS, size, size + 1))
        for b in batches:
            x = sent.value.features(np.array(b["stats"].to_pylist()))
            y, fold = b["label"].to_numpy(), b["fold"].to_numpy()
            for k in range(FOLDS):
                own = x[fold == k]
                sums[k] += own.T @ np.column_stack([own, y[fold == k]])
        yield pa.record_batch({"sums": [sums.tobytes()]})

    total = np.zeros((FOLDS, size, size + 1))
    for row in examples.mapInArrow(run, "sums binary").toLocalIterator():
        total += np.frombuffer(row.sums).reshape(total.shape)
    return total[:, :, :-1], total[:, :, -1]


def _ridge(products: np.ndarray, targets: np.ndarray) -> np.ndarray:
    n = max(products[-1, -1], 1)
    return np.linalg.solve(products + RIDGE * n * np.eye(len(targets)) / FEATURES, targets)


def _statistics(texts: pa.Array) -> pa.Array:
    return pa.array((statistics(t.as_py() or "") for t in texts), pa.list_(pa.float64()))


def train(
    docs: DataFrame, labels: DataFrame, usable: Column | None = None, *, id_col: str = "doc_id", text_col: str = "text", label_col: str = "quality"
) -> Model:
    """Learn from `labels` (id, 1 for a good text) and the texts of `docs`.

    `usable`, a condition on the id column, limits which rows may be learned
    from. At most MAX_EXAMPLES labelled ids are used, drawn by a hash. Rows with a
    NULL id or label are not used, NULL texts are empty, and if an id has
    several labels, the lowest counts. Without labels every score is 0.5.
    """
    usable = F.lit(True) if usable is None else usable
    told = labels.where(F.col(id_col).isNotNull() & F.col(label_col).isNotNull() & usable).groupBy(F.col(id_col).alias("id")).agg(F.min((F.col(label_col) > 0).cast("int")).alias("label"))
    chosen = told.orderBy(F.xxhash64("id"), "id").limit(MAX_EXAMPLES)
    texts = docs.where(usable).select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))
    stats = F.arrow_udf(_statistics, "array<double>")("text")
    # Folds go by a hash of the text, so copies of one text share a fold.
    fold = F.pmod(F.xxhash64(F.coalesce("text", F.lit(""))), F.lit(FOLDS)).cast("int")
    examples = T.saved(texts.join(F.broadcast(chosen), "id").select("label", fold.alias("fold"), stats.alias("stats"))).coalesce(16)

    columns = range(len(STATISTICS))
    moments = examples.agg(*[F.avg(F.col("stats")[i]) for i in columns], *[F.stddev_pop(F.col("stats")[i]) for i in columns]).first()
    if moments[0] is None:
        kernel = random_kernel(np.zeros(len(STATISTICS)), np.ones(len(STATISTICS)))
        return Model(kernel, np.zeros(FEATURES + 1), np.zeros(1), np.full(1, 0.5))
    kernel = random_kernel(np.array(moments[: len(columns)]), np.array(moments[len(columns) :]))
    products, targets = _normal_equations(examples, kernel)
    others = np.stack([_ridge(products.sum(axis=0) - products[k], targets.sum(axis=0) - targets[k]) for k in range(FOLDS)])

    def unseen(stats: pa.Array, folds: pa.Array) -> pa.Array:
        x = kernel.features(np.array(stats.to_pylist()))
        return pa.array((x * others[folds.to_numpy()]).sum(axis=1))

    # Two numbers for each example, so their count is bounded as well.
    fitted = examples.select("label", F.arrow_udf(unseen, "double")("stats", "fold").alias("value")).toArrow()
    values, chances = isotonic(fitted["value"].to_numpy(), fitted["label"].to_numpy().astype(float))
    return Model(kernel, _ridge(products.sum(axis=0), targets.sum(axis=0)), values, chances)


def score(text: Column, model: Model) -> Column:
    """The chance (0 to 1) that a text is good; NULL scores like an empty text."""

    def scored(texts: pa.Array) -> pa.Array:
        stats = np.array([statistics(t.as_py() or "") for t in texts]).reshape(-1, len(STATISTICS))
        return pa.array(np.clip(model.score(stats), 0, 1))

    return F.arrow_udf(scored, "double")(text)
