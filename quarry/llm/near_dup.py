"""Find near-duplicate documents with order-sensitive MinHash.

Texts are near-duplicates if an alignment matches 80% of their words in order.
For sketches, a text's k-mers are its windows of five words, each labelled with
how often it occurred before, so repeats count. A sketch takes the few k-mers
that come first under a hash function and keeps them in text order; two texts
share it with a probability that follows their edit similarity. Texts are
candidates if enough of their smallest k-mers agree, and an alignment of their
words within the band that a sufficient match can't leave decides.

Groups of copies may hold a large part of a corpus, so pairs within a group
are never listed. Equal texts are merged first. Every group has a few leaders:
the text that has most in common with the group at large (in a family of copies,
the original), one drawn by a hash, and one of a drawn class. Links join texts
into classes, and only texts outside the class of a group's first leader are
compared with its leaders. So a family that has found together costs no more
comparisons. Two rounds, first by a few sketches and then by all, join most of a
family cheaply. Then all candidates that are still in different classes are
compared, in blocks of bounded size, so no link between candidates is lost.
"""

from __future__ import annotations

import re
from collections import defaultdict

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarry.llm import text as T
from quarry.llm.components import components
from quarry.operators.joins import fits_broadcast

KMER_WORDS = 5
MIN_SIMILARITY = 0.8
SKETCHES = 16
KMERS_PER_SKETCH = 2
# Texts are compared only if so many of their SKETCHES smallest k-mers agree.
# Similar texts share about half of them.
MIN_SHARED_FIRSTS = 2
# Sketches whose groups the first round compares; the second takes all of them.
FIRST_SKETCHES = 4
LEADER_ROUNDS = 2
# A group is searched in blocks of about so many texts and bytes of word hashes.
BLOCK_TEXTS = 4096
BLOCK_BYTES = 32 << 20
_BINS = 256
_WORD = re.compile(r"\w+")
_MAX_REMEMBERED = 200_000
_U = np.uint64


class _Hashes(dict):
    """Word -> 64-bit hash, computed on first use."""

    def __missing__(self, word: str) -> int:
        self[word] = value = xxhash.xxh64_intdigest(word.encode("utf-8", "replace"))
        return value


def _mix(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> _U(32))) * _U(0xD6E8FEB86659FD93)
    return x ^ (x >> _U(32))


def word_hashes(text: str) -> np.ndarray:
    """One hash per word, without regard to case and punctuation."""
    hashes = T.remembered("near-duplicates", _Hashes, _MAX_REMEMBERED)
    words = _WORD.findall(text.lower())
    return np.fromiter(map(hashes.__getitem__, words), _U, len(words))


def kmers(words: np.ndarray) -> np.ndarray:
    """The hashes of a text's k-mers, in text order. A text with fewer words
    than a k-mer is one k-mer; one without words has none."""
    if not len(words):
        return words
    size = min(KMER_WORDS, len(words))
    found = np.zeros(len(words) - size + 1, _U)
    for i in range(size):
        found = _mix(found * _U(31) + words[i : i + len(found)])
    return found


def labelled(found: np.ndarray) -> np.ndarray:
    """K-mers told apart by how often each occurred before."""
    order = np.argsort(found, kind="stable")
    ranked = found[order]
    first = np.append(True, ranked[1:] != ranked[:-1])
    if not first.all():
        start = np.maximum.accumulate(np.where(first, np.arange(len(ranked)), 0))
        label = np.empty(len(found), _U)
        label[order] = np.arange(len(ranked)) - start
        found = np.where(label > 0, _mix(found + label * _U(0x9E3779B97F4A7C15)), found)
    return found


def sketches(found: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each hash function, the text's sketch and its smallest k-mer."""
    if not len(found):
        return found, found
    seeds = _mix(np.arange(1, SKETCHES + 1, dtype=_U) * _U(0x9E3779B97F4A7C15))
    drawn = _mix(found[None, :] ^ seeds[:, None])
    if len(found) > KMERS_PER_SKETCH:
        least = np.argpartition(drawn, KMERS_PER_SKETCH - 1, axis=1)[:, :KMERS_PER_SKETCH]
    else:
        least = np.tile(np.arange(len(found)), (SKETCHES, 1))
    ordered = found[np.sort(least, axis=1)]
    sketch = seeds.copy()
    for i in range(ordered.shape[1]):
        sketch = _mix(sketch * _U(31) + ordered[:, i])
    return sketch, drawn.min(axis=1)


def matches_needed(words: np.ndarray | int, least: float = MIN_SIMILARITY) -> np.ndarray:
    """The matches that two texts of so many words together need to be similar."""
    return np.ceil(least / (1 + least) * words - 1e-9).astype(int)


def similar(a: np.ndarray, b: np.ndarray, least: float = MIN_SIMILARITY) -> bool:
    """Whether an alignment matches at least `least` of all words of two texts."""
    needed = int(matches_needed(len(a) + len(b), least))
    if min(len(a), len(b)) < needed:
        return False
    short = min(len(a), len(b))
    differ = np.flatnonzero(a[:short] != b[:short])
    if not len(differ):
        return short >= needed
    head = differ[0]
    a, b, needed, short = a[head:], b[head:], needed - head, short - head
    differ = np.flatnonzero(a[::-1][:short] != b[::-1][:short])
    tail = differ[0] if len(differ) else short
    a, b, needed = a[: len(a) - tail], b[: len(b) - tail], needed - tail
    if needed <= 0:
        return True
    words, in_a = np.unique(a, return_counts=True)
    others, in_b = np.unique(b, return_counts=True)
    _, i, j = np.intersect1d(words, others, assume_unique=True, return_indices=True)
    if np.minimum(in_a[i], in_b[j]).sum() < needed:
        return False
    # An alignment with enough matches can't shift a word by more than the words
    # it leaves out. Copies seldom need much of that band, so narrow ones come first.
    widest, band = int(max(len(a), len(b)) - needed), 16
    while band < widest:
        if aligned(a.tolist(), b.tolist(), band) >= needed:
            return True
        band *= 8
    return aligned(a.tolist(), b.tolist(), widest) >= needed


def aligned(a: list[int], b: list[int], band: int) -> int:
    """The most words that can be matched in order, none shifted by more than
    `band`. One row of the alignment is one integer, a bit per word of `a`
    (Crochemore and others, 2001), of which only the bits near the band are kept."""
    matched, row, low, high, stride = 0, 0, 0, 0, 2 * band + 64
    for start in range(0, len(b), stride):
        # The words of `a` that this stretch of `b` can reach; those before it are settled.
        begin, end = min(max(low, start - band), len(a)), min(len(a), start + stride + band)
        settled = begin - low
        matched += settled - (row & ((1 << settled) - 1)).bit_count()
        row = row >> settled | ((1 << (end - high)) - 1) << (high - begin)
        low, high = begin, end
        places: dict[int, int] = defaultdict(int)
        for i, x in enumerate(a[low:high]):
            places[x] |= 1 << i
        every, window = (1 << (high - low)) - 1, (1 << (2 * band + 1)) - 1
        for j, x in enumerate(b[start : start + stride], start - band - low):
            if x in places:
                match = row & places[x] & (window << j if j > 0 else window >> -j)
                row = ((row + match) | (row - match)) & every
    return matched + (high - low) - row.bit_count()


def _prints(texts: pa.Array) -> pa.Array:
    ids, found, firsts = [], [], []
    for t in texts:
        words = word_hashes(t.as_py() or "")
        ids.append(xxhash.xxh3_64_intdigest(words.tobytes()))
        sketch, first = sketches(labelled(kmers(words)))
        found.append(sketch.view(np.int64))
        firsts.append(first.astype(np.uint32).view(np.int32))
    ends = pa.array(np.cumsum([0, *map(len, found)]).astype(np.int32))
    flat = lambda parts, kind: pa.ListArray.from_arrays(ends, pa.array(np.concatenate([np.zeros(0, kind), *parts])))
    return pa.StructArray.from_arrays([pa.array(np.array(ids, _U).view(np.int64)), flat(found, np.int64), flat(firsts, np.int32)], ["v", "sketches", "firsts"])


def _words_of(texts: pa.Array) -> pa.Array:
    return pa.array((word_hashes(t.as_py() or "").astype(np.uint32).tobytes() for t in texts), pa.binary())


def _similar(a: pa.Array, b: pa.Array) -> pa.Array:
    read = lambda x: np.frombuffer(x.as_py(), np.uint32)
    return pa.array((similar(read(x), read(y)) for x, y in zip(a, b, strict=True)), pa.bool_())


def links(pairs: DataFrame, words: DataFrame) -> DataFrame:
    """The (a, b) of `pairs` that are similar; `words` has those of all texts (v, words)."""
    side = lambda name: words.select(F.col("v").alias(name), F.col("words").alias(f"{name}_words"))
    alike = F.arrow_udf(_similar, "boolean")("a_words", "b_words")
    return pairs.join(side("a"), "a").join(side("b"), "b").where(alike).select("a", "b")


def group_keys(number: int) -> Column:
    """The groups that a text belongs to in round `number`."""
    if number == 0:
        # A few sketches find most copies, so later rounds have less to compare.
        return F.slice("sketches", 1, FIRST_SKETCHES)
    # Similar texts share about a quarter of all pairs of smallest k-mers.
    other = lambda i: F.get("firsts", F.pmod(i + number, F.size("firsts")))
    return F.concat("sketches", F.transform("firsts", lambda x, i: F.xxhash64(i, x, other(i))))


def grouped(met: DataFrame, number: int) -> DataFrame:
    """(v, c, central, key): the groups of each text in round `number`."""
    return met.select("v", "c", "central", F.explode(group_keys(number)).alias("key"))


def partners(rows: DataFrame, firsts: DataFrame, number: int) -> DataFrame:
    """(a, b): the pairs to compare among the groups `rows` of round `number`.
    `firsts` has each text's smallest k-mers."""
    drawn = lambda by: F.min(F.struct(F.xxhash64(F.lit(number), by).alias("h"), "v", "c"))
    leaders = rows.groupBy("key").agg(
        F.min("c").alias("least"), F.max("c").alias("most"), F.max(F.struct("central", "v", "c")).alias("m"), drawn("v").alias("d"), drawn("c").alias("e")
    ).where("least < most").select("key", F.col("m.c").alias("main"), F.array_distinct(F.array(*[F.struct(f"{x}.v", f"{x}.c") for x in "mde"])).alias("leaders"))
    outside = rows.join(leaders.withColumnRenamed("key", "led"), (F.col("key") == F.col("led")) & (F.col("c") != F.col("main")))
    pairs = outside.select("v", "c", F.explode("leaders").alias("l")).where("c <> l.c").select(F.least("v", "l.v").alias("a"), F.greatest("v", "l.v").alias("b")).distinct()
    side = lambda name: firsts.select(F.col("v").alias(name), F.col("firsts").alias(f"{name}_firsts"))
    agree = F.aggregate(F.zip_with("a_firsts", "b_firsts", lambda x, y: (x == y).cast("int")), F.lit(0), lambda n, x: n + x)
    return pairs.join(side("a"), "a").join(side("b"), "b").where(agree >= MIN_SHARED_FIRSTS).select("a", "b")


def _links_in_block(block: pa.Table) -> pa.Table:
    """Links (a, b) that join all classes of a block with similar texts."""
    at, v, c, part = block["at"][0].as_py(), *(np.array(block[name].to_pylist()) for name in ["v", "c", "part"])
    firsts = np.array(block["firsts"].to_pylist(), np.int32)
    words = [np.frombuffer(w.as_py(), np.uint32) for w in block["words"]]
    sizes = np.array(list(map(len, words)))
    bins = np.stack([np.bincount(w % _BINS, minlength=_BINS) for w in words])
    across = block["low"][0].as_py() != block["high"][0].as_py()
    a, b = [], []
    for i in range(len(v) - 1):
        j = i + 1 + np.flatnonzero(c[i + 1 :] != c[i])
        j = j[part[j] != part[i]] if across else j
        needed = matches_needed(sizes[j] + sizes[i])
        keep = np.minimum(sizes[j], sizes[i]) >= needed
        j, needed = j[keep], needed[keep]
        if not len(j):
            continue
        # Texts that share several groups are compared in the first of them.
        agree = firsts[j] == firsts[i]
        keep = (agree.sum(axis=1) >= MIN_SHARED_FIRSTS) & (agree.argmax(axis=1) == at)
        j, needed = j[keep], needed[keep]
        # Texts can't match more words than their bins have in common.
        for other in j[np.minimum(bins[j], bins[i]).sum(axis=1) >= needed]:
            if c[other] != c[i] and similar(words[i], words[other]):
                c[c == c[other]] = c[i]
                a.append(v[i])
                b.append(v[other])
    return pa.table({"a": pa.array(a, pa.int64()), "b": pa.array(b, pa.int64())})


def shared_firsts(texts: DataFrame, several: Column) -> DataFrame:
    """(v, central, groups) for the texts that can have a candidate: those with enough
    smallest k-mers (at, kmer) whose group is `several`, a condition on its texts.
    `central` adds up the sizes of these groups."""
    rows = texts.select("v", "c", F.posexplode("firsts").alias("at", "kmer"))
    shared = rows.groupBy("at", "kmer").agg(F.count(F.lit(1)).alias("n"), several.alias("several")).where("several").drop("several")
    found = rows.join(shared, ["at", "kmer"]).groupBy("v").agg(F.sum("n").alias("central"), F.collect_list(F.struct("at", "kmer")).alias("groups"))
    return found.where(F.size("groups") >= MIN_SHARED_FIRSTS)


def remaining_links(met: DataFrame, words: DataFrame) -> DataFrame:
    """(a, b): links that join all classes of `met` (v, c, firsts) with similar
    texts among the candidates. Candidates meet in the groups of the k-mers in which
    they agree. A large group is cut into parts, and each block compares two of
    them, so tasks stay small however large a group is."""
    mixed = shared_firsts(met, F.min("c") < F.max("c")).select("v", "groups")
    texts = T.written(met.select("v", "c", "firsts").join(mixed, "v").join(words, "v"))
    rows = texts.select("v", F.octet_length("words").alias("bytes"), F.inline("groups"))
    parts = F.greatest(F.ceil(F.count(F.lit(1)) / BLOCK_TEXTS), F.ceil(F.sum("bytes") / BLOCK_BYTES)).cast("int")
    placed = rows.join(rows.groupBy("at", "kmer").agg(parts.alias("parts")), ["at", "kmer"])
    placed = placed.select("v", "at", "kmer", F.pmod(F.xxhash64("v"), "parts").cast("int").alias("part"), F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("other"))
    blocks = placed.select("v", "at", "kmer", "part", F.least("part", "other").alias("low"), F.greatest("part", "other").alias("high"))
    return blocks.join(texts.drop("groups"), "v").groupBy("at", "kmer", "low", "high").applyInArrow(_links_in_block, "a long, b long")


def merged(classes: DataFrame, found: DataFrame) -> DataFrame:
    """`classes` (v, c) after the links `found` (a, b) have joined some of them."""
    side = lambda name: classes.select(F.col("v").alias(name), F.col("c").alias(f"{name}_class"))
    joined = components(found.join(side("a"), "a").join(side("b"), "b").select(F.col("a_class").alias("a"), F.col("b_class").alias("b")))
    moved = joined.select(F.col("id").alias("c"), F.col("class_id").alias("to"))
    return T.written(classes.join(moved, "c", "left").select("v", F.coalesce("to", "c").alias("c")))


def near_duplicate_texts(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """(id, same, c, class_id) for every row of `docs`: a hash of its exact text,
    its class, and the smallest id of the class."""
    named = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).cast("string").alias("text"))
    print_ = F.arrow_udf(_prints, "v long, sketches array<long>, firsts array<int>")("text")
    prints = T.written(named.select("id", F.xxhash64("text").alias("same"), print_.alias("p")).select("id", "same", "p.*"))
    one = F.min(F.struct("id", "same")).alias("one")
    distinct = T.written(prints.groupBy("v").agg(F.any_value("sketches").alias("sketches"), F.any_value("firsts").alias("firsts"), one))

    # Only texts that can have a candidate go on.
    central = shared_firsts(distinct.withColumn("c", F.col("v")), F.count(F.lit(1)) > 1).select("v", "central")
    met = T.written(distinct.join(central, "v"))
    chosen = met.select("v", "one.id", "one.same")
    chosen = F.broadcast(chosen) if fits_broadcast(chosen) else chosen
    texts = named.withColumn("same", F.xxhash64("text"))
    text = texts.join(chosen, texts["id"].eqNullSafe(chosen["id"]) & (texts["same"] == chosen["same"])).select("v", "text").dropDuplicates(["v"])
    words = T.written(text.select("v", F.arrow_udf(_words_of, "binary")("text").alias("words")))

    classes, compared = met.select("v", F.col("v").alias("c")), None
    for number in range(LEADER_ROUNDS):
        pairs = partners(grouped(met.join(classes, "v"), number), met.select("v", "firsts"), number)
        if compared is not None:
            pairs = pairs.join(compared, ["a", "b"], "left_anti")
        pairs = T.written(pairs)
        compared = pairs if compared is None else compared.unionByName(pairs)
        found = T.written(links(pairs, words))
        if not found.isEmpty():
            classes = merged(classes, found)
    found = T.written(remaining_links(met.join(classes, "v"), words))
    if not found.isEmpty():
        classes = merged(classes, found)

    placed = prints.select("id", "same", "v").join(classes, "v", "left").withColumn("c", F.coalesce("c", "v"))
    firsts = placed.groupBy("c").agg(F.min("id").alias("class_id"))
    return placed.join(firsts, "c").select("id", "same", "c", "class_id")


def near_duplicates(docs: DataFrame, *, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(doc_id, class_id) for every row of `docs`: documents in one class are
    near-duplicates of each other, directly or over others; `class_id` is the
    smallest id of the class.

    Case, punctuation and white space don't count. NULL and empty texts, and
    others without words, form one class. Rows that repeat an id get one class
    each by their own text; a NULL id is kept, with the class of its text.
    Ids are whole numbers. Other columns are ignored.
    """
    return near_duplicate_texts(docs, id_col, text_col).select(F.col("id").alias("doc_id"), "class_id")


def one_per_class(docs: DataFrame, *, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row of `docs`, with its columns, for each class of near-duplicates.

    That is the row with the smallest id; among rows that repeat this id, one of
    the class's texts is chosen by a hash, and among equal rows any one. If an id
    stands for several texts, each is judged by its own class. Texts without
    words, NULL among them, form one class.
    """
    texts = T.written(near_duplicate_texts(docs, id_col, text_col).groupBy("c", "id", "same").agg(F.count(F.lit(1)).alias("n")))
    order = F.struct(F.col("id").isNull(), "id", "same")
    first = texts.groupBy("c").agg(F.min(order).alias("first")).select("c", F.col("first.id").alias("first_id"), F.col("first.same").alias("first_same"))
    is_first = F.col("id").eqNullSafe(F.col("first_id")) & (F.col("same") == F.col("first_same"))
    judged = T.written(texts.join(first, "c").where(~is_first | (F.col("n") > 1)).select("id", "same", is_first.alias("is_first")))

    rows = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"), F.col(id_col).cast("long").alias("id"), F.xxhash64(F.col(text_col).cast("string")).alias("same"))

    def matching(found: DataFrame, how: str) -> DataFrame:
        found = F.broadcast(found) if fits_broadcast(found) else found
        return rows.join(found, rows["id"].eqNullSafe(found["id"]) & (rows["same"] == found["same"]), how)

    kept = matching(judged.select("id", "same"), "left_anti").select("row.*")
    repeated = judged.where("is_first").select("id", "same")
    if repeated.isEmpty():
        return kept
    return kept.unionByName(matching(repeated, "left_semi").dropDuplicates(["id", "same"]).select("row.*"))
