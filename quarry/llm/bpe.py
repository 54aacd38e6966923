"""Byte-level BPE encoding and decoding by speculating and verifying.

Merging pairs in rank order is exact but slow. Here each word is first cut
greedily into the longest tokens that match. A cut is the true encoding
exactly when every pair of neighbours encodes to itself, so all pairs of a
block of words are tested at once against the verdicts known so far, and only
words with a failing pair are merged in rank order, all of them step by step
together.

A block of texts is cut into words by the kinds of its characters, all at once,
and each distinct word is looked at once.

The tokenizer file (JSON, as the `tokenizers` library writes it) is read once
by the driver and travels with the functions, so executors need no copy.
"""

from __future__ import annotations

import functools
import heapq
import itertools
import json
import os
import zlib
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import Column
from pyspark.sql import functions as F

from quarry.llm import text as T

# How byte-level BPE of this family splits text into words.
WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
# Characters whose words are held in memory at a time, texts decoded at a time,
# and words remembered.
BLOCK_CHARS = 1 << 21
BLOCK_LISTS = 500
MAX_REMEMBERED = 800_000
# Words up to this many bytes are merged together, one merge of each at a time.
SHORT_WORD = 40
_NEVER = 1 << 62
# Kinds of characters in the word pattern; all others are kind 0.
_KINDS = {1: r"\p{L}+", 2: r"\p{N}+", 3: r"\s+"}
_WHITE = 3


def _byte_alphabet() -> dict[str, int]:
    """The printable character that stands for each byte in token strings:
    itself if printable, else the next free one from U+0100."""
    printable = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    others = (b for b in range(256) if b not in printable)
    return {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}


@functools.cache
def _kinds() -> np.ndarray:
    """The kind of every code point."""
    every, kinds = "".join(map(chr, range(0x110000))), np.zeros(0x110000, np.uint8)
    for kind, pattern in _KINDS.items():
        for run in regex.finditer(pattern, every):
            kinds[run.start() : run.end()] = kind
    return kinds


class BytePairCoder:
    """Encodes and decodes texts with one vocabulary."""

    def __init__(self, tokenizer_json: str):
        spec = json.loads(tokenizer_json)
        alphabet = _byte_alphabet()
        raw = lambda token: bytes(alphabet[c] for c in token)
        vocab = spec["model"]["vocab"]
        self.ids = {raw(token): i for token, i in vocab.items()}
        self.special = {t["content"]: t["id"] for t in spec.get("added_tokens", [])}
        self.tokens = {i: token for token, i in self.ids.items()} | {i: t.encode() for t, i in self.special.items()}
        self.spelled = pa.array(map(self.tokens.get, range(max(self.tokens) + 1)), pa.large_binary())
        self.merges = {}
        for rank, pair in enumerate(spec["model"]["merges"]):
            left, right = pair.split(" ") if isinstance(pair, str) else pair
            self.merges[vocab[left], vocab[right]] = (rank, vocab[left + right])
        self.bytes = np.array([self.ids[bytes([b])] for b in range(256)])
        self.pairs = np.array(sorted(left << 32 | right for left, right in self.merges))
        self.ranks, self.merged = np.array([self.merges[pair >> 32, pair & 0xFFFFFFFF] for pair in self.pairs.tolist()]).T.copy()
        self.longest = max(map(len, self.ids))
        self.words = regex.compile(WORD_PATTERN)
        self.specials = regex.compile("|".join(map(regex.escape, sorted(self.special, key=len, reverse=True)))) if self.special else None
        self.remembered: dict[str, bytes] = {}
        self.verdicts: dict[int, bool] = {}

    def merge(self, words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """The exact encodings, one after the other, and the tokens of each: in
        every word, merge the neighbours of lowest rank, leftmost first, until
        none can merge."""
        bytes_ = np.fromiter(map(len, words), np.int64, len(words))
        long = np.flatnonzero(bytes_ > SHORT_WORD).tolist()
        merged_long = [self._merge_long(words[i]) for i in long]
        found = [np.array(ids, np.int64) for ids in merged_long]
        owners = [np.full(len(ids), i) for i, ids in zip(long, merged_long)]
        word = np.repeat(np.arange(len(words)), np.where(bytes_ > SHORT_WORD, 0, bytes_))
        ids = self.bytes[np.frombuffer(b"".join(w for w in words if len(w) <= SHORT_WORD), np.uint8)]
        ranks, merged = self._mergeable(ids, np.append(ids[1:], 0), word != np.append(word[1:], -1))
        while len(ids):
            starts = np.flatnonzero(word != np.append(-1, word[:-1]))
            sizes = np.diff(starts, append=len(ids))
            lowest = np.repeat(np.minimum.reduceat(ranks, starts), sizes)
            done = lowest == _NEVER
            found.append(ids[done])
            owners.append(word[done])
            at = np.flatnonzero((ranks == lowest) & ~done)
            at = at[word[at] != np.append(-1, word[at[:-1]])]
            ids[at] = merged[at]
            left = ~done
            left[at + 1] = False
            at = np.cumsum(left)[at] - 1
            ids, word, ranks, merged = ids[left], word[left], ranks[left], merged[left]
            changed = np.concatenate([at, at[at > 0] - 1])
            after = np.minimum(changed + 1, len(ids) - 1)
            ranks[changed], merged[changed] = self._mergeable(ids[changed], ids[after], (word[changed] != word[after]) | (changed == after))
        owner = np.concatenate([*owners, word])
        return np.concatenate([*found, ids])[np.argsort(owner, kind="stable")], np.bincount(owner, minlength=len(words))

    def _mergeable(self, left: np.ndarray, right: np.ndarray, apart: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The rank of each pair's merge and the token it makes; pairs that
        don't merge, or stand `apart` in two words, never have their turn."""
        pairs = left << 32 | right
        place = np.minimum(np.searchsorted(self.pairs, pairs), len(self.pairs) - 1)
        return np.where((self.pairs[place] == pairs) & ~apart, self.ranks[place], _NEVER), self.merged[place]

    def _merge_long(self, word: bytes) -> list[int]:
        """`merge` for one word with a heap, which keeps very long words fast."""
        ids = self.bytes[np.frombuffer(word, np.uint8)].tolist()
        after, before = list(range(1, len(ids) + 1)), list(range(-1, len(ids) - 1))
        merges, end = self.merges, len(ids)
        heap = [(merges[p][0], i, *p) for i, p in enumerate(zip(ids, ids[1:])) if p in merges]
        heapq.heapify(heap)
        while heap:
            _, i, left, right = heapq.heappop(heap)
            j = after[i] if ids[i] == left else end
            if j == end or ids[j] != right:
                continue  # one of the two has merged meanwhile
            ids[i], ids[j] = merges[left, right][1], -1
            after[i] = k = after[j]
            if k < end:
                before[k] = i
                if (ids[i], ids[k]) in merges:
                    heapq.heappush(heap, (merges[ids[i], ids[k]][0], i, ids[i], ids[k]))
            h = before[i]
            if h >= 0 and (ids[h], ids[i]) in merges:
                heapq.heappush(heap, (merges[ids[h], ids[i]][0], h, ids[h], ids[i]))
        return [t for t in ids if t >= 0]

    def propose(self, words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Like `merge`, but the longest token that matches, again and again."""
        out, ends, ids, longest = [], [0], self.ids, self.longest
        for word in words:
            start, size = 0, len(word)
            while start < size:
                end = size if size - start < longest else start + longest
                while (token := ids.get(word[start:end])) is None:
                    end -= 1
                out.append(token)
                start = end
            ends.append(len(out))
        return np.array(out, np.int64), np.diff(ends)

    def _agree(self, pairs: np.ndarray) -> np.ndarray:
        """Which pairs (left << 32 | right + 1; right + 1 is 0 for a word of
        one token) encode to themselves."""
        wanted, place = np.unique(pairs, return_inverse=True)
        known = self.verdicts
        if new := [pair for pair in wanted.tolist() if pair not in known]:
            left, right = np.array(new) >> 32, (np.array(new) & 0xFFFFFFFF) - 1
            ids, sizes = self.merge([self.tokens[i] + (self.tokens[j] if j >= 0 else b"") for i, j in zip(left.tolist(), right.tolist())])
            starts = np.cumsum(sizes) - sizes
            last = ids[starts + sizes - 1]
            known.update(zip(new, ((sizes == 1 + (right >= 0)) & (ids[starts] == left) & ((right < 0) | (last == right))).tolist()))
        return np.fromiter(map(known.__getitem__, wanted.tolist()), bool, len(wanted))[place]

    def _learn(self, words: list[str]) -> None:
        """Encode words not seen before."""
        if len(self.verdicts) > MAX_REMEMBERED:
            self.verdicts.clear()
        raw = [w.encode("utf-8", "replace") for w in words]
        flat, sizes = self.propose(raw)
        starts = np.cumsum(sizes) - sizes
        rights = np.append(flat[1:], 0) + 1
        last = starts + sizes - 1
        rights[last] = 0
        tested = np.ones(len(flat), bool)
        tested[last] = sizes == 1
        good = np.ones(len(flat), bool)
        good[tested] = self._agree(flat[tested] << 32 | rights[tested])
        right = np.logical_and.reduceat(good, starts)
        self._remember(itertools.compress(words, right), flat[np.repeat(right, sizes)], sizes[right])
        self._remember(itertools.compress(words, ~right), *self.merge(list(itertools.compress(raw, ~right))))

    def _remember(self, words: Iterable[str], ids: np.ndarray, sizes: np.ndarray) -> None:
        packed, ends = ids.astype(np.int32).tobytes(), (4 * np.cumsum(sizes)).tolist()
        self.remembered.update((word, packed[i:j]) for word, i, j in zip(words, [0, *ends], ends))

    def _pieces(self, text: str) -> list[str]:
        """The words of a text; special tokens come as they are."""
        pieces, start = [], 0
        for m in self.specials.finditer(text) if self.specials else ():
            pieces += self.words.findall(text[start : m.start()])
            pieces.append(m[0])
            start = m.end()
        return pieces + self.words.findall(text[start:])

    def encode(self, texts: Iterable[str]) -> list[np.ndarray]:
        """Token ids of each text of a block."""
        if len(self.remembered) > MAX_REMEMBERED:
            self.remembered.clear()
        self.remembered |= {token: np.array([i], np.int32).tobytes() for token, i in self.special.items()}
        spans, starts = self._spans(list(texts))
        distinct = spans.dictionary.to_numpy(zero_copy_only=False).tolist()
        several = functools.reduce(pc.or_, [pc.match_substring(spans.dictionary, mark) for mark in ("'", *self.special)])
        pieces = {i: self._pieces(distinct[i]) for i in np.flatnonzero(several.to_numpy(zero_copy_only=False)).tolist()}
        words = set(distinct).difference(distinct[i] for i in pieces).union(*pieces.values())
        if new := list(words.difference(self.remembered)):
            self._learn(new)
        ids = [self.remembered.get(span) for span in distinct]
        for i, parts in pieces.items():
            ids[i] = b"".join(map(self.remembered.__getitem__, parts))
        found = pa.array(ids, pa.large_binary()).take(spans.indices)
        ends = np.frombuffer(found.buffers()[1], np.int64)[starts] // 4
        flat = np.frombuffer(found.buffers()[2] or b"", np.int32)
        return [flat[i:j] for i, j in ends.tolist()]

    def _spans(self, texts: list[str]) -> tuple[pa.DictionaryArray, np.ndarray]:
        """The texts cut where one word must end and another begin, and for each
        text its first span and the one after its last.

        A span is one word, unless it holds an apostrophe, which may begin a word
        of its own, or a special token; a text with special tokens stays whole.
        """
        data = "".join(t + "\n" for t in texts).encode("utf-8", "replace")
        chars = np.frombuffer(data.decode().encode("utf-32-le"), np.uint32)
        ends = np.cumsum([0, *(len(t) + 1 for t in texts)])
        kinds = _kinds()[chars]
        white = kinds == _WHITE
        cut = np.ones(len(chars) + 1, bool)
        # A space belongs to the word after it, and an apostrophe may.
        cut[1:-1] = (kinds[1:] != kinds[:-1]) & (chars[:-1] != 0x20) & (chars[:-1] != 0x27)
        # The last white space before a word stands apart from the rest.
        cut[1:-2] |= white[:-2] & white[1:-1] & ~white[2:]
        for i, text in enumerate(texts):
            if any(token in text for token in self.special):
                cut[ends[i] : ends[i + 1]] = False
        cut[ends] = cut[ends[1:] - 1] = True
        at = np.flatnonzero(cut)
        width = 1 + (chars >= 0x80).astype(np.int8) + (chars >= 0x800) + (chars >= 0x10000)
        offsets = np.append(0, np.cumsum(width, dtype=np.int64))[at]
        spans = pa.Array.from_buffers(pa.large_string(), len(at) - 1, [None, pa.py_buffer(offsets), pa.py_buffer(data)])
        return spans.dictionary_encode(), np.searchsorted(at, np.stack([ends[:-1], ends[1:] - 1], axis=1))

    def decode(self, ids: Iterable[int]) -> str:
        """The text of some token ids; bytes that are no UTF-8 become U+FFFD."""
        return b"".join(map(self.tokens.__getitem__, ids)).decode("utf-8", "replace")

    def decode_lists(self, lists: pa.ListArray) -> pa.Array:
        """`decode` for a block of texts: their tokens are joined all at once, and
        one by one only if the block holds bytes that are no UTF-8."""
        spelled = self.spelled.take(lists.flatten())
        ends = np.cumsum([0, *lists.value_lengths().fill_null(0).to_pylist()])
        offsets = np.frombuffer(spelled.buffers()[1], np.int64)[ends]
        texts = pa.Array.from_buffers(pa.large_binary(), len(lists), [None, pa.py_buffer(offsets), spelled.buffers()[2]])
        try:
            if not spelled.null_count:
                return texts.cast(pa.string())
        except pa.ArrowInvalid:
            pass
        return pa.array([self.decode(ids or []) for ids in lists.to_pylist()], pa.string())


def _coder(packed: bytes) -> BytePairCoder:
    """One coder per worker process and vocabulary."""
    kept = T.remembered(("tokenizer", hash(packed)), dict, 1)
    if not kept:
        kept["coder"] = BytePairCoder(zlib.decompress(packed).decode())
    return kept["coder"]


def _packed(path: str) -> bytes:
    with open(path, "rb") as f:
        return zlib.compress(f.read())


def default_tokenizer() -> str:
    """The byte-level tokenizer in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def blocks(texts: list[str]) -> Iterator[list[str]]:
    block, chars = [], 0
    for text in texts:
        block.append(text)
        chars += len(text)
        if chars >= BLOCK_CHARS:
            yield block
            block, chars = [], 0
    yield block


def encode(text: Column, tokenizer: str) -> Column:
    """Token ids (array<int>) of a text column, as the tokenizer's own library
    gives them without truncation, padding or added special tokens. Special
    tokens that are spelled out in a text get their ids. NULL is encoded like
    an empty text, as an empty array."""
    packed = _packed(tokenizer)

    @F.arrow_udf("array<int>")
    def encoded(texts: pa.Array) -> pa.Array:
        coder = _coder(packed)
        ids = [x for block in blocks([t or "" for t in texts.to_pylist()]) for x in coder.encode(block)]
        ends = np.cumsum([0, *map(len, ids)]).astype(np.int32)
        return pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate([np.zeros(0, np.int32), *ids])))

    return encoded(text)


def decode(ids: Column, tokenizer: str) -> Column:
    """The text of an array<int> column of token ids, special tokens included;
    NULL gives an empty text."""
    packed = _packed(tokenizer)

    @F.arrow_udf("string")
    def decoded(lists: pa.Array) -> pa.Array:
        coder = _coder(packed)
        return pa.concat_arrays([coder.decode_lists(lists.slice(i, BLOCK_LISTS)) for i in range(0, max(len(lists), 1), BLOCK_LISTS)])

    return decoded(ids)
