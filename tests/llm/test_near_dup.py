"""Near-duplicates against a comparison of all pairs, and connected components."""

import random

from quarry.llm import near_dup as N
from quarry.llm.components import components

WORDS = [f"word{i}" for i in range(900)]


def edited(rnd, words, edits):
    words = list(words)
    for _ in range(edits):
        i = rnd.randrange(len(words))
        words[i : i + 1] = rnd.choice([[], [rnd.choice(WORDS)], [words[i], rnd.choice(WORDS)]])
    return words


def test_components_of_random_graphs(spark):
    rnd = random.Random(1)
    edges = [(i, i + 1) for i in range(100, 160)] + [(500, i) for i in range(501, 560)] + [(rnd.randrange(1000, 1100), rnd.randrange(1000, 1100)) for _ in range(60)]
    parent = {v: v for e in edges for v in e if e[0] != e[1]}

    def root(v):
        while parent[v] != v:
            v = parent[v]
        return v

    for a, b in edges:
        if a != b:
            a, b = sorted((root(a), root(b)))
            parent[b] = a
    got = {r.id: r.class_id for r in components(spark.createDataFrame(edges, "a long, b long")).collect()}
    assert got == {v: root(v) for v in parent}
    assert components(spark.createDataFrame(edges, "a long, b long").limit(0)).count() == 0


def test_every_link_is_found(spark):
    # Made-up families of edited copies, one of them large, texts that share a
    # long passage, and odd rows.
    rnd = random.Random(2)
    texts = {}
    for family, size in enumerate([150, 20, 5, 5, 2, 2, 2]):
        base = rnd.choices(WORDS, k=160)
        for k in range(size):
            texts[len(texts)] = " ".join(edited(rnd, base, rnd.randrange(7) if k else 0))
    passage = " ".join(rnd.choices(WORDS, k=60))
    for _ in range(60):
        texts[len(texts)] = passage + " " + " ".join(rnd.choices(WORDS, k=60))
    first = texts[0]
    extra = [(9000, first.upper().replace(" ", ",  ")), (9001, None), (9002, ""), (9003, "!!"), (9004, "two words"), (9005, "Two words."), (9006, "two"), (None, first), (0, first)]
    docs = spark.createDataFrame([(i, t, "clash") for i, t in [*texts.items(), *extra]], "doc_id long, text string, class_id string")
    rows = [(r.doc_id, r.class_id) for r in N.near_duplicates(docs).collect()]
    got = dict(rows)
    assert len(rows) == docs.count()
    assert got[9000] == got[0] == got[None] == 0 and got[9001] == got[9002] == got[9003] == 9001 and got[9004] == got[9005] == 9004 != got[9006]

    found = {i: N.word_hashes(t) for i, t in texts.items()}
    links = [(i, j) for i in found for j in found if i < j and N.similar(found[i], found[j])]
    missed = [(i, j) for i, j in links if got[i] != got[j]]
    assert len(links) > 1000 and not missed
    sharing = range(len(texts) - 60, len(texts))
    assert all(got[i] == i for i in sharing)

    kept = N.one_per_class(docs)
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect()) == sorted(set(got.values()))
    assert N.near_duplicates(docs.limit(0)).count() == N.one_per_class(docs.limit(0)).count() == 0


def test_one_row_of_each_class_stays(spark):
    # Ids that stand for two made-up texts, and rows that repeat.
    rnd = random.Random(5)
    one, two, three = (" ".join(rnd.choices(WORDS, k=80)) for _ in range(3))
    rows = [(1, one, 0), (1, one, 0), (1, one, 0), (2, one, 0), (2, two, 0), (3, two + " end", 0), (None, three, 0), (None, None, 0), (4, "", 0), (4, None, 0)]
    kept = N.one_per_class(spark.createDataFrame(rows, "doc_id long, text string, id int"))
    found = sorted((r.doc_id or 0, (r.text or "")[:20]) for r in kept.collect())
    assert found == sorted([(1, one[:20]), (2, two[:20]), (0, three[:20]), (4, "")])


def test_chains_of_copies_stay_whole(spark):
    # Made-up texts copied from copy to copy: each resembles only its neighbours,
    # so most differ from the leaders of their groups but have a link elsewhere.
    rnd = random.Random(4)
    texts = []
    for _ in range(4):
        words = rnd.choices(WORDS, k=160)
        for _ in range(20):
            texts.append(" ".join(words))
            words = list(words)
            for i in rnd.sample(range(5, 155), 6):
                words[i] = rnd.choice(WORDS)
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r.doc_id: r.class_id for r in N.near_duplicates(docs).collect()}
    found = [N.word_hashes(t) for t in texts]
    assert all(N.similar(found[i], found[i + 1]) for i in range(len(texts) - 1) if (i + 1) % 20)
    assert got == {i: i - i % 20 for i in range(len(texts))}


def test_links_in_large_groups_are_found(spark, monkeypatch):
    # Made-up pairs of copies that all share a long passage: most of their groups
    # hold every text, and a few leaders resemble none of the others.
    rnd = random.Random(6)
    passage, texts = rnd.choices(WORDS, k=100), []
    for _ in range(150):
        own = rnd.choices(WORDS, k=36)
        texts += [" ".join(passage + own), " ".join(passage + edited(rnd, own, 5))]
    found = [N.word_hashes(t) for t in texts]
    alike = [i for i in range(0, len(texts), 2) if N.similar(found[i], found[i + 1])]
    assert len(alike) > 100
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    monkeypatch.setattr(N, "BLOCK_TEXTS", 70)
    got = {r.doc_id: r.class_id for r in N.near_duplicates(docs).collect()}
    assert all(got[i + 1] == i for i in alike)


def test_links_without_a_common_sketch_are_found(spark):
    # Made-up pairs of similar texts that agree in some smallest k-mers but in no sketch.
    rnd = random.Random(7)
    texts = []
    while len(texts) < 40:
        base = rnd.choices(WORDS, k=80)
        pair = [" ".join(base), " ".join(edited(rnd, base, 9))]
        (x, y), ((a, first_a), (b, first_b)) = map(N.word_hashes, pair), (N.sketches(N.labelled(N.kmers(N.word_hashes(t)))) for t in pair)
        if N.similar(x, y) and not set(a) & set(b) and (first_a.astype("uint32") == first_b.astype("uint32")).sum() >= N.MIN_SHARED_FIRSTS:
            texts += pair
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r.doc_id: r.class_id for r in N.near_duplicates(docs).collect()}
    assert got == {i: i - i % 2 for i in range(len(texts))}


def matches(a, b):
    """The longest common subsequence, cell by cell."""
    row = [0] * (len(b) + 1)
    for x in a:
        before = row
        row = [0]
        for j, y in enumerate(b):
            row.append(before[j] + 1 if x == y else max(before[j + 1], row[j]))
    return row[-1]


def test_alignment_equals_plain_alignment():
    rnd = random.Random(3)
    hashes = lambda words: N.word_hashes(" ".join(words))
    for _ in range(150):
        # Few different words, so that most of them repeat.
        a = rnd.choices(WORDS[: rnd.choice([3, 30, 900])], k=rnd.randrange(1, 260))
        b = edited(rnd, a, rnd.randrange(1 + len(a) // 6))
        x, y = hashes(a), hashes(b)
        share = matches(a, b) / (len(a) + len(b) - matches(a, b)) if b else 0
        assert N.aligned(x.tolist(), y.tolist(), max(len(x), len(y))) == matches(a, b)
        assert N.similar(x, y) == N.similar(y, x) == (share >= N.MIN_SIMILARITY)
    words = rnd.choices(WORDS, k=300)
    assert not N.similar(hashes(words), hashes(words[150:] + words[:150]))
    # 3% of the words changed, and a very long text with edits all over.
    changed = [w if i % 33 else "new" for i, w in enumerate(words)]
    assert N.similar(hashes(words), hashes(changed))
    long = rnd.choices(WORDS, k=200_000)
    assert N.similar(hashes(long), hashes(edited(rnd, long, 3000)))
