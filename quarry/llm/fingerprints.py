"""Fingerprints of documents as sums over their paragraphs.

Every paragraph (line) is hashed to a vector of lanes, and a document's
fingerprint is the sum of its paragraphs' vectors, each lane modulo 2^16. So
the order of paragraphs doesn't matter, and a paragraph that is inserted or
deleted is added to or taken from the fingerprint without reading the rest.

The first lanes are hashes of whole paragraphs; they tell whether two texts
have the same paragraphs. The other lanes count the paragraphs' word pairs,
each pair in the lane that its hash names. Texts that
share many pairs have high and low counts in the same lanes, so the
correlation of their counts gives their likeness.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from quarry.llm import text as T

MODULUS = 1 << 16
HASH_LANES = 16
COUNT_LANES = 64
# Lanes are named by the characters from "0" on while their pairs are counted.
_FIRST = 48


def _hash_lanes(text: Column) -> Column:
    """Four lanes from each of several 64-bit hashes of every paragraph."""

    def summed(hashes: Column, shift: int) -> Column:
        lane = lambda h: F.shiftrightunsigned(h, shift).bitwiseAND(MODULUS - 1)
        return F.aggregate(hashes, F.lit(0).cast("long"), lambda a, h: (a + lane(h)).bitwiseAND(MODULUS - 1))

    def hashed(paragraphs: Column, seed: int) -> Column:
        return F.transform(paragraphs, lambda p: F.xxhash64(F.lit(seed), p))

    def lanes(paragraphs: Column) -> Column:
        hashes = [hashed(paragraphs, k) for k in range(HASH_LANES // 4)]
        return F.concat(*[T.let(h, lambda hs: F.array(*[summed(hs, s) for s in (0, 16, 32, 48)])) for h in hashes])

    return T.let(F.split(text, "\n"), lanes)


def _count_lanes(text: Column) -> Column:
    """How many word pairs fall in each lane. A paragraph's last word pairs
    with its end, so no pair spans two paragraphs."""
    tokens = F.array_remove(F.split(F.replace(text, F.lit("\n"), F.lit(" \n ")), r"[\x20\x09\x0B-\x0D]+"), "")

    def named(ws: Column) -> Column:
        def lane(word: Column, i: Column) -> Column:
            pair = F.xxhash64(word, F.coalesce(F.get(ws, i + 1), F.lit("\n")))
            return F.when(word == "\n", F.lit("")).otherwise(F.char(F.pmod(pair, F.lit(COUNT_LANES)) + _FIRST))

        return F.array_join(F.transform(ws, lane), "")

    def counts(names: Column) -> Column:
        others = [F.length(F.replace(names, F.lit(chr(_FIRST + k)), F.lit(""))) for k in range(COUNT_LANES)]
        return F.array(*[(F.length(names) - n).cast("long").bitwiseAND(MODULUS - 1) for n in others])

    return T.let(T.let(tokens, named), counts)


def fingerprint(text: Column) -> Column:
    """The fingerprint (array<long>) of a text column; NULL counts as an empty
    text, which is one empty paragraph. Equal texts have equal fingerprints."""
    return T.let(T.text_or_empty(text), lambda t: F.concat(_hash_lanes(t), _count_lanes(t)))


def with_paragraphs(fingerprints: Column, added: Column) -> Column:
    """The fingerprint after the paragraphs behind `added` are inserted."""
    return F.zip_with(fingerprints, added, lambda a, b: (a + b).bitwiseAND(MODULUS - 1))


def without_paragraphs(fingerprints: Column, removed: Column) -> Column:
    """The fingerprint after the paragraphs behind `removed` are deleted."""
    return F.zip_with(fingerprints, removed, lambda a, b: (a - b).bitwiseAND(MODULUS - 1))


def likeness(a: Column, b: Column) -> Column:
    """From 0 (nothing in common) to 1 (the same paragraphs): the correlation
    of two fingerprints' counts, about the share of word pairs in common."""

    def centred(f: Column) -> Column:
        counts = F.slice(f, HASH_LANES + 1, COUNT_LANES)
        mean = F.aggregate(counts, F.lit(0.0), lambda s, x: s + x) / COUNT_LANES
        return T.let(mean, lambda m: F.transform(counts, lambda x: x - m))

    def correlation(xs: Column, ys: Column) -> Column:
        product = lambda p, q: F.aggregate(F.zip_with(p, q, lambda x, y: x * y), F.lit(0.0), lambda s, x: s + x)
        return F.coalesce(F.try_divide(product(xs, ys), F.sqrt(product(xs, xs) * product(ys, ys))), F.lit(0.0))

    share = T.let(F.struct(centred(a).alias("a"), centred(b).alias("b")), lambda c: correlation(c["a"], c["b"]))
    return F.when(a == b, F.lit(1.0)).otherwise(F.greatest(F.lit(0.0), F.least(F.lit(1.0), share)))


def as_text(fingerprints: Column) -> Column:
    """A fingerprint as a string of four hexadecimal digits per lane."""
    return F.array_join(F.transform(fingerprints, lambda x: F.lpad(F.hex(x), 4, "0")), "")
