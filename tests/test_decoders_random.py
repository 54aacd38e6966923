"""The Spark decoders against a plain left-to-right decoder written here,
on random strings built from escape-heavy alphabets."""

import random

from quarry.functions import terms as T

BAD = "�"
HEX = set("0123456789abcdefABCDEF")


def hex_at(s, i, n):
    part = s[i:i + n]
    return int(part, 16) if len(part) == n and set(part) <= HEX else None


def py_unescape(s):
    out, i = [], 0
    while i < len(s):
        c = s[i]
        if c != "\\":
            out.append(c)
            i += 1
            continue
        if i + 1 == len(s):
            out.append("\\")
            break
        nxt = s[i + 1]
        if nxt == "u" and hex_at(s, i + 2, 4) is not None:
            hi = hex_at(s, i + 2, 4)
            lo = hex_at(s, i + 8, 4) if s[i + 6:i + 8] == "\\u" else None
            if 0xD800 <= hi <= 0xDBFF and lo is not None and 0xDC00 <= lo <= 0xDFFF:
                out.append(chr(0x10000 + ((hi - 0xD800) << 10) + (lo - 0xDC00)))
                i += 12
            else:
                out.append(BAD if 0xD800 <= hi <= 0xDFFF else chr(hi))
                i += 6
        elif nxt == "U" and hex_at(s, i + 2, 8) is not None:
            cp = hex_at(s, i + 2, 8)
            out.append(BAD if cp > 0x10FFFF or 0xD800 <= cp <= 0xDFFF else chr(cp))
            i += 10
        elif nxt in "uU":
            out.append(BAD)
            i += 2
        else:
            out.append({"n": "\n", "t": "\t", "r": "\r"}.get(nxt, nxt))
            i += 2
    return "".join(out)


def py_decode_units(s):
    out, i = [], 0
    while i < len(s):
        unit = hex_at(s, i + 1, 4) if s[i] == "$" else None
        if unit is None:
            out.append(s[i])
            i += 1
            continue
        lo = hex_at(s, i + 6, 4) if s[i + 5:i + 6] == "$" else None
        if 0xD800 <= unit <= 0xDBFF and lo is not None and 0xDC00 <= lo <= 0xDFFF:
            out.append(chr(0x10000 + ((unit - 0xD800) << 10) + (lo - 0xDC00)))
            i += 10
        else:
            out.append(BAD if 0xD800 <= unit <= 0xDFFF else chr(unit))
            i += 5
    return "".join(out)


def random_strings(alphabet, n, seed):
    rng = random.Random(seed)
    return [
        "".join(rng.choice(alphabet) for _ in range(rng.randrange(0, 24)))
        for _ in range(n)
    ]


def test_unescape_matches_plain_decoder(spark):
    alphabet = ["\\", "\\", "u", "U", "D", "8", "3", "d", "E", "0", "0", "0", "1", "F", "a", "n", "t", "r", "x", "é", "😀", '"', "\\uD83D", "\\uDE00", "\\U0001F600"]
    values = random_strings(alphabet, 2000, 7)
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "i INT, t STRING")
    got = {r.i: r.u for r in df.select("i", T.unescape(df.t).alias("u")).collect()}
    for i, v in enumerate(values):
        assert got[i] == py_unescape(v), repr(v)


def test_key_units_match_plain_decoder(spark):
    alphabet = ["$", "$", "0", "0", "2", "8", "D", "8", "3", "d", "E", "F", "a", "_", "x", "$D83D", "$DE00", "$0041"]
    values = random_strings(alphabet, 2000, 11)
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "i INT, t STRING")
    got = {r.i: r.u for r in df.select("i", T.decode_key_units(df.t).alias("u")).collect()}
    for i, v in enumerate(values):
        assert got[i] == py_decode_units(v), repr(v)
