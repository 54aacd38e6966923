"""Quality scores: held-out accuracy on made-up texts, and the parts of the fit."""

import random

import numpy as np
from pyspark.sql import functions as F

from quarry.llm import goodness as G
from quarry.llm import toxicity


def made_up(rnd, good):
    """Plain sentences, or one of three kinds of junk: shouting, stuttering and
    text without any punctuation or capitals. The last two break limits on
    opposite sides, which a single weight per figure can't express."""
    words = ["".join(rnd.choice("bdfglmnrst") + rnd.choice("aeiou") for _ in range(rnd.randrange(1, 5))) for _ in range(rnd.randrange(20, 300))]
    kind = None if good else rnd.randrange(3)
    if kind == 0:
        return "!! ".join(words).upper()
    if kind == 1:
        return " ".join(w for w in words[: len(words) // 4 + 2] for _ in range(4))
    if kind == 2:
        return " ".join(words)
    return " ".join(w.capitalize() + ("." if i % 9 == 8 else "") if i % 9 in (0, 8) else w for i, w in enumerate(words))


def test_held_out_accuracy(spark):
    rnd = random.Random(6)
    rows = [(i, made_up(rnd, i % 4 > 0), int(i % 4 > 0), "clash") for i in range(2400)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, quality int, score string")
    model = G.train(docs, docs.select("doc_id", "quality"), ~toxicity.held_out(F.col("doc_id")))
    got = docs.where(toxicity.held_out(F.col("doc_id"))).select("quality", G.score(F.col("text"), model).alias("s")).collect()
    assert len(got) > 400 and all(0 <= r.s <= 1 for r in got)
    assert sum((r.s >= G.CUTOFF) == bool(r.quality) for r in got) / len(got) > 0.97


def test_partition_sums_give_the_same_fit(spark):
    rnd = np.random.default_rng(3)
    stats = rnd.normal(size=(500, len(G.STATISTICS)))
    label = (stats[:, 0] ** 2 > 1).astype(int)
    rows = [(s.tolist(), int(y), i % G.FOLDS) for i, (s, y) in enumerate(zip(stats, label, strict=True))]
    kernel = G.random_kernel(np.zeros(stats.shape[1]), np.ones(stats.shape[1]))
    products, targets = G._normal_equations(spark.createDataFrame(rows, "stats array<double>, label int, fold int").repartition(7), kernel)
    x = kernel.features(stats)
    assert np.allclose(products.sum(axis=0), x.T @ x) and np.allclose(targets.sum(axis=0), x.T @ label)
    # Inner products of the features follow the Gaussian kernel.
    near = np.exp(-((stats[:60, None] - stats[None, :60]) ** 2).sum(axis=2) / (2 * G.KERNEL_WIDTH**2))
    assert np.abs(x[:60, :-1] @ x[:60, :-1].T - near).mean() < 0.06


def test_isotonic_steps():
    values, chances = G.isotonic(np.array([3.0, 1, 2, 2, 4, 5]), np.array([0.0, 0, 1, 0, 1, 1]))
    assert values.tolist() == [1, 1, 2, 3, 4, 5] and np.allclose(chances, [0, 0, 1 / 3, 1 / 3, 1, 1])
    rnd = np.random.default_rng(1)
    v = rnd.normal(size=3000)
    values, chances = G.isotonic(v, (rnd.random(3000) < 1 / (1 + np.exp(-2 * v))).astype(float))
    assert (np.diff(values) >= 0).all() and (np.diff(chances) >= 0).all()
    assert abs(np.interp(0.0, values, chances) - 0.5) < 0.1 and np.interp(2.0, values, chances) > 0.9


def test_odd_inputs(spark):
    docs = spark.createDataFrame([(1, None), (2, ""), (None, "x"), (3, "y z"), (3, "y z"), (4, "a B\n" * 200_000)], "doc_id long, text string")
    for labels in ([], [(1, None), (None, 1)], [(3, 1)], [(3, 1), (3, 0), (1, 1)]):
        model = G.train(docs, spark.createDataFrame(labels, "doc_id long, quality int"))
        scores = [r.s for r in docs.select(G.score(F.col("text"), model).alias("s")).collect()]
        assert len(scores) == 6 and all(0 <= s <= 1 for s in scores) and scores[0] == scores[1] and scores[3] == scores[4]
    assert docs.limit(0).select(G.score(F.col("text"), model)).count() == 0
