"""BPE coding against the tokenizers library."""

import hashlib
import random

import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from quarry.llm import bpe

# Made-up pieces that split and merge in odd ways.
PIECES = ["a", "th", "ing", " ", "  ", "\n", "\t", "é", "中文", "😀", "\x85", "\xa0", " ", "'s", "'", "1", "½", "<|endoftext|>", "<|", "\x00", "�", "!!", "\r\n", "_", "tion"]


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(bpe.default_tokenizer())


@pytest.fixture(scope="module")
def coder():
    with open(bpe.default_tokenizer()) as f:
        return bpe.BytePairCoder(f.read())


def test_random_texts_match_the_library(coder, library):
    rnd = random.Random(3)
    texts = ["".join(rnd.choices(PIECES, k=rnd.randrange(50))) for _ in range(3000)]
    want = [e.ids for e in library.encode_batch(texts, add_special_tokens=False)]
    assert [ids.tolist() for ids in coder.encode(texts)] == want
    assert [coder.decode(ids) for ids in want] == [library.decode(ids, skip_special_tokens=False) for ids in want]


def test_kinds_of_characters_split_words_as_the_library(coder, library):
    # Made-up runs of white space, quotes, digits and letters, next to special tokens.
    rnd = random.Random(5)
    parts = [" ", " ", "\n", "\u3000", "'", "'ll", "'S", "x", "ñ", "中", "٣", "²", "-", "😀", "<|endoftext|>"]
    texts = ["".join(rnd.choices(parts, k=rnd.randrange(12))) for _ in range(20_000)]
    assert [ids.tolist() for ids in coder.encode(texts)] == [e.ids for e in library.encode_batch(texts, add_special_tokens=False)]


def test_a_distinct_word_is_looked_at_once(coder, library, monkeypatch):
    seen = []
    learn = coder._learn
    monkeypatch.setattr(coder, "_learn", lambda words: seen.extend(words) or learn(words))
    monkeypatch.setattr(coder, "words", None)  # plain words need no pattern
    coder.remembered.clear()
    text = "one two, three  two\n" * 1000
    assert coder.encode([text, "two"])[0].tolist() == library.encode(text).ids
    assert sorted(seen) == sorted({" two", ",", " three", " ", "\n", "one", "two"})


def test_blocks_of_ids_decode_like_single_lists(coder, library):
    ids = [library.encode("naïve 😀").ids, [], None, library.encode("😀").ids[:1], [coder.special["<|endoftext|>"]]]
    whole, cut = pa.array(ids[:3], pa.list_(pa.int32())), pa.array(ids, pa.list_(pa.int32()))
    for lists in (whole, cut, cut.slice(3), cut.slice(0, 0)):
        assert coder.decode_lists(lists).to_pylist() == [library.decode(x or [], skip_special_tokens=False) for x in lists.to_pylist()]


def test_long_words_match_the_library(coder, library):
    texts = ["a" * 5000, " " * 3000, "abc" * 2000, "", "thing" * 9]
    assert [ids.tolist() for ids in coder.encode(texts)] == [library.encode(t).ids for t in texts]


def test_results_do_not_depend_on_what_is_remembered(coder, library, monkeypatch):
    monkeypatch.setattr(bpe, "MAX_REMEMBERED", 3)
    for text in ["one two three four five", "six two seven", "one two three four five"]:
        assert coder.encode([text])[0].tolist() == library.encode(text).ids


def test_columns(spark, library):
    docs = spark.createDataFrame([(1, "Some text, twice."), (2, None), (3, ""), (1, "Some text, twice.")], "doc_id long, text string")
    path = bpe.default_tokenizer()
    rows = docs.withColumn("ids", bpe.encode(F.col("text"), path)).withColumn("back", bpe.decode(F.col("ids"), path)).collect()
    assert [(r.ids, r.back) for r in rows] == [(library.encode(r.text or "").ids, r.text or "") for r in rows]
    assert docs.limit(0).select(bpe.encode(F.col("text"), path)).collect() == []


def test_digests_of_whole_documents(spark, small_dir, library):
    from quarry.llm import queries

    texts = {r.doc_id: r.text or "" for r in queries.documents(spark, small_dir).collect()}
    for r in queries.token_digests(spark, small_dir).collect():
        ids = library.encode(texts[r.doc_id]).ids
        assert (r.n_tokens, r.ids_sha256) == (len(ids), hashlib.sha256(",".join(map(str, ids)).encode()).hexdigest())
        assert r.decoded_sha256 == hashlib.sha256(texts[r.doc_id].encode()).hexdigest()
