"""Ranked search against a plain score of every document for every query."""

import math
import random
import re
from collections import Counter

import pytest

from quarry.llm import search as S

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def terms(text):
    return TERM.findall(re.sub("[A-Z]+", lambda m: m[0].lower(), text or ""))


def ranked(docs, queries, top):
    """(item, rank, document, score) in plain Python, in whole numbers."""
    counts = [(i, Counter(terms(t))) for i, t in docs]
    counts = [(i, c, sum(c.values())) for i, c in counts if c]
    number, length = len(counts), sum(n for _, _, n in counts)
    held = Counter(t for _, c, _ in counts for t in c)
    pooled = {}
    for q, text in queries:
        pooled.setdefault(q, set()).update(terms(text))
    out = []
    for q, words in pooled.items():
        scores = []
        for i, c, n in counts:
            m = 100 - 50 + (50 * n * number) // length
            score = sum(math.floor(1000 * math.log((2 * number + 2) / (2 * held[t] + 1))) * (1000000000 * c[t] // (1000 * c[t] + 20 * m)) for t in words if t in c)
            if score > 0:
                scores.append((-score, math.inf if i is None else i, i))
        out += [(q, rank, i, -s) for rank, (s, _, i) in enumerate(sorted(scores, key=lambda x: x[:2])[:top], 1)]
    return out


@pytest.mark.parametrize(("short", "top"), [(1 / 16, 50), (0.3, 5), (0, 7), (1, 50)])
def test_equals_plain_scores(spark, monkeypatch, short, top):
    # Made-up texts with words of very different frequency, copies, one very long text and odd rows.
    monkeypatch.setattr(S, "SHORT_SHARE", short)
    monkeypatch.setattr(S, "QUERIES_PER_PASS", 15)
    rnd = random.Random(8)
    words = [f"{'Wé日'[i % 3]}{i}" for i in range(400)]
    weights = [1 / (i + 1) for i in range(400)]
    text = lambda n: "".join(w + rnd.choice([" ", ", ", "-", "\n", "\x7f"]) for w in rnd.choices(words, weights, k=n))
    docs = [(i, text(rnd.randrange(1, 120))) for i in range(1500)]
    docs += [(2000 + i, docs[i % 3][1]) for i in range(300)]
    docs += [(3000, text(60_000)), (3001, None), (3002, ""), (3003, "?! --"), (5, docs[5][1]), (5, "W0 W0"), (None, docs[1][1]), (None, "W0")]
    queries = [(i, text(rnd.randrange(1, 40))) for i in range(25)]
    queries += [(100, None), (101, ""), (102, "unheard of"), (103, "w0 W0 w0"), (3, "W7 W8"), (104, words[-1])]
    table = spark.createDataFrame([(i, t, 1) for i, t in docs], "doc_id long, text string, score int").repartition(3)
    got = S.ranked_documents(table, spark.createDataFrame(queries, "item_id int, text string"), top=top)
    assert got.columns == ["item_id", "rank", "doc_id", "score"]
    want = ranked(docs, queries, top)
    assert len(want) > 100 and sorted(map(str, map(tuple, got.collect()))) == sorted(map(str, want))


def test_empty_tables(spark):
    docs = spark.createDataFrame([(1, "a b")], "doc_id long, text string")
    queries = spark.createDataFrame([(1, "a"), (None, "b")], "item_id long, text string")
    assert S.ranked_documents(docs, queries).count() == 1
    assert S.ranked_documents(docs.limit(0), queries).count() == 0
    assert S.ranked_documents(docs, queries.limit(0)).count() == 0
