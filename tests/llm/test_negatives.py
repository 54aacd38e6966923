"""Hard negatives against a comparison of every anchor with every vector."""

import math
import random

from pyspark.sql import functions as F

from quarry.llm import negatives as H

COLUMNS = "vec_id long, embedding array<float>, label int, rank string"


def mined(rows, every, positives=5, negatives=5):
    """All pairs in plain Python, exact in whole numbers."""
    usable = {}
    for i, v, label, _ in rows:
        if i is None or label is None or v is None or any(x is None or not math.isfinite(x) for x in v):
            continue
        row = (label, [math.floor(256 * x) for x in v])
        usable[i] = min(usable.get(i, row), row)
    found = set()
    for a, (label, v) in usable.items():
        if a % every:
            continue
        score = {i: sum(x * y for x, y in zip(v, w, strict=False)) for i, (_, w) in usable.items() if i != a}
        ranked = sorted(score, key=lambda i: (-score[i], i))
        for p in [i for i in ranked if usable[i][0] == label][:positives]:
            hard = [i for i in ranked if usable[i][0] != label and 80 * score[p] <= 100 * score[i] <= 100 * score[p]]
            found |= {(a, p, rank, i, score[p], score[i]) for rank, i in enumerate(hard[:negatives], 1)}
    return found


def single(x):
    """The nearest value that a 32-bit column can hold."""
    return math.ldexp(round(math.ldexp(x, 20)), -20)


def test_equals_all_pairs(spark, monkeypatch):
    # Made-up vectors: loose clusters, one vector that a third of the rows share,
    # some long ones, and odd rows.
    monkeypatch.setattr(H, "STRIDE", 64)
    monkeypatch.setattr(H, "ANCHORS_PER_CLUSTER", 8)
    monkeypatch.setattr(H, "ANCHORS_PER_PASS", 60)
    rnd = random.Random(5)
    draw = lambda centre, spread: [single(c + rnd.gauss(0, spread)) for c in centre]
    centres = [draw([0] * 8, 0.4) for _ in range(6)]
    rows = []
    for i in range(900):
        kind = i % 6
        v = centres[0] if i % 3 == 0 else draw(centres[kind], 0.15 * (1 + i % 4))
        rows.append((i, [single(x * 9) for x in v] if i % 50 == 7 else v, rnd.choice([kind, kind, rnd.randrange(6)]), "clash"))
    rows += [(1000, None, 1, "x"), (1001, [1.0, None] * 4, 1, "x"), (1002, [math.nan] * 8, 1, "x"), (1010, [math.inf] * 8, 1, "x"), (1003, [0.5] * 8, None, "x")]
    rows += [(1020, [0.0] * 8, 2, "x"), (1030, [], 2, "x"), (1040, [0.5, 0.25], 3, "x"), (None, [0.5] * 8, 1, "x"), (10, rows[10][1], rows[10][2], "x"), (20, [0.125] * 8, 0, "x")]
    rows += [(1050, [0.5] * 8, 77, "x"), (1060, [-0.5] * 8, 78, "x"), (1061, [0.25] * 8, 78, "x")]
    got = H.hard_negatives(spark.createDataFrame(rows, COLUMNS).repartition(5), F.col("id") % 10 == 0)
    found = [tuple(r) for r in got.select("anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score").collect()]
    want = mined(rows, 10)
    assert len(want) > 500 and len(found) == len(want) and set(found) == want


def test_empty_tables(spark):
    docs = spark.createDataFrame([(1, [1.0, 2.0], 1, "x"), (2, None, 1, "x")], COLUMNS)
    assert H.hard_negatives(docs.limit(0), F.col("id") % 10 == 0).count() == 0
    assert H.hard_negatives(docs, F.col("id") % 10 == 0).count() == 0
    assert H.hard_negatives(docs, F.col("id") > 0).count() == 0
