"""Source mixtures: targets against repeated rounds, budgets to the word."""

import pytest
from pyspark.sql import functions as F

from quarry.llm import mixing


def shared_in_rounds(sizes, weights, cap=3):
    """Share the total by weight, cap, and share the excess again."""
    left, target, open_ = float(sum(sizes)), [0.0] * len(sizes), set(range(len(sizes)))
    while open_ and left > 1e-9:
        total = sum(weights[i] for i in open_)
        over = {i for i in open_ if target[i] + left * weights[i] / total >= cap * sizes[i]}
        if not over:
            for i in open_:
                target[i] += left * weights[i] / total
            break
        for i in over:
            left -= cap * sizes[i] - target[i]
            target[i] = cap * sizes[i]
        open_ -= over
    return target


@pytest.mark.parametrize("sizes", [[100, 100, 100], [1, 1000, 1000, 5], [0, 10, 300, 7, 20000], [5], [0, 0]])
def test_targets(spark, sizes):
    names = [f"s{i}" for i in range(len(sizes) - 1)] + [None]
    table = spark.createDataFrame(list(zip(names, sizes)), "source string, source_size long")
    got = {r.source: r.target for r in mixing.source_targets(table).collect()}
    want = shared_in_rounds(sizes, [i % 3 + 1 for i in range(len(sizes))])
    assert [got[n] for n in names] == pytest.approx(want)


def corpus(spark):
    # Made-up documents: a large source, a tiny one, one without a name, odd texts.
    rows = [(i, "w " * (i % 90 + 1), "big") for i in range(900)] + [(2000 + i, "a b #c", "tiny") for i in range(4)]
    rows += [(3000 + i, "x y z", None) for i in range(50)] + [(4000, None, "big"), (4001, "", "void"), (7, "w " * 8, "big")]
    return spark.createDataFrame([(*r, "clash") for r in rows], "doc_id long, text string, source string, size string")


def test_mixture_meets_targets(spark):
    mix = mixing.mixture(corpus(spark))
    assert mix.count() == corpus(spark).count()
    assert mix.where("taken < 0 OR taken > 3 * size").count() == 0
    for r in mix.groupBy("source").agg(F.sum("taken").alias("taken"), F.max("target").alias("target"), F.max("source_size").alias("size"), F.sum("size").alias("own")).collect():
        assert abs(r.taken - r.target) <= 1.5 and r.size == r.own
    assert sorted(map(str, mix.collect())) == sorted(map(str, mixing.mixture(corpus(spark).repartition(7)).collect()))


def test_better_documents_come_first(spark):
    rows = [(i, "plain words only here", "a") for i in range(2000)] + [(9000 + i, "## $$ %% &&", "a") for i in range(2000)]
    rows += [(20000 + i, "w w w w", "b") for i in range(4000)]
    mix = mixing.mixture(spark.createDataFrame(rows, "doc_id long, text string, source string"))
    taken = {r[0]: r[1] for r in mix.where("source = 'a'").groupBy(F.col("doc_id") < 9000).agg(F.sum("taken")).collect()}
    assert taken[True] > 2 * taken[False]


def test_mixed_documents_repeat_rows(spark):
    docs = corpus(spark)
    mixed = mixing.mixed_documents(docs)
    assert mixed.columns == docs.columns
    assert mixed.where("source = 'tiny'").count() == 12  # three epochs of four
    assert mixing.mixed_documents(docs.limit(0)).count() == 0
