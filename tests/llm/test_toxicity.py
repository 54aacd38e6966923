"""Toxicity: accuracy on held-out rows of made-up texts."""

import random

from pyspark.sql import functions as F

from quarry.llm import toxicity

# Made-up insults: two stems with many endings, so that whole words seldom repeat.
STEMS, ENDINGS = ["grobnal", "vexutri"], [a + b for a in "aeiou" for b in "klmnrst"]


def corpus(spark, n=1200):
    rnd = random.Random(4)
    rows = []
    for i in range(n):
        words = [f"{rnd.choice('bcdfg')}{rnd.choice('aeiou')}{rnd.choice('lmnr')}{rnd.choice('aeiou')}{rnd.choice('pqst')}" for _ in range(rnd.randrange(20, 200))]
        toxic = i % 8 == 0
        if toxic:
            for _ in range(4):
                words[rnd.randrange(len(words))] = rnd.choice(STEMS) + rnd.choice(ENDINGS)
        rows.append((i, " ".join(words), int(toxic), "clash"))
    return spark.createDataFrame(rows, "doc_id long, text string, toxic int, score string")


def test_held_out_accuracy(spark):
    docs = corpus(spark)
    told = docs.where(F.col("doc_id") < 700).select("doc_id", "toxic")
    model = toxicity.train(docs, told, ~toxicity.held_out(F.col("doc_id")))
    scored = docs.where(toxicity.held_out(F.col("doc_id"))).select("toxic", toxicity.score(F.col("text"), model).alias("s")).collect()
    right = sum((r.s >= toxicity.CUTOFF) == bool(r.toxic) for r in scored)
    assert len(scored) > 200 and right / len(scored) > 0.97 and all(0 <= r.s <= 1 for r in scored)
    kept = toxicity.without_toxic(docs, model)
    assert kept.columns == docs.columns and kept.where("toxic = 1").count() < 10 and kept.where("toxic = 0").count() > 1040


def test_odd_inputs(spark):
    docs = spark.createDataFrame([(1, None), (2, ""), (None, "x"), (3, "y z"), (3, "y z")], "doc_id long, text string")
    for labels in ([], [(1, None), (None, 1)], [(3, 1)]):
        model = toxicity.train(docs, spark.createDataFrame(labels, "doc_id long, toxic int"))
        scores = [r.s for r in docs.select(toxicity.score(F.col("text"), model).alias("s")).collect()]
        assert len(scores) == 5 and all(0 <= s <= 1 for s in scores) and scores[0] == scores[1] and scores[3] == scores[4]
