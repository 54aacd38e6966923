"""Quality rules: counts against plain Python, thresholds on made-up groups."""

import math
import random
import re
from collections import Counter

from quarry.llm import quality

SCHEMA = "doc_id long, text string, lang string, source string, n_words string"


def plain_counts(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    windows = Counter(zip(words, words[1:], words[2:]))
    covered = {i + k for i, w in enumerate(zip(words, words[1:], words[2:])) if windows[w] > 1 for k in range(3)}
    lines = [line for line in (text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    symbols = sum(c in "#*$%&|<>" for c in text or "")
    return len(words), sum(map(len, words)), symbols, len(lines) - len(set(lines)), len(covered)


def test_counts_match_plain_python(spark, small_dir):
    from quarry.llm import queries

    # Made-up texts with overlapping repeats, odd white space and symbols.
    odd = ["a b c a b c a b c", "x x x x", "one\n\none\n \n", "", None, "  a\x0bb", "p q r s p q r\np q r", "#|# <b>", "a b c", "a\r\na\r\n"]
    docs = spark.createDataFrame([(i, t, "en", "s", "clash") for i, t in enumerate(odd)], SCHEMA)
    real = queries.documents(spark, small_dir)
    for table in (docs, real):
        texts = {r.doc_id: r.text for r in table.collect()}
        for r in quality.quality_report(table).collect():
            n = (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words)
            assert n == plain_counts(texts[r.doc_id]), texts[r.doc_id]
            assert r.base_failed == (n[0] < 50 or 100 * n[4] > 50 * n[0])
            assert not (r.kept and r.base_failed)


def prose(i, n=80):
    return " ".join(f"w{(i * 31 + k * k) % 997}x{k}" for k in range(n))


def test_thresholds_follow_the_group(spark):
    # In the made-up source "code" one word in two has a symbol; elsewhere that is junk.
    rows = [(i, prose(i), "en", "news") for i in range(300)]
    rows += [(1000 + i, prose(i).replace("x", "$ ", 40), "en", "code") for i in range(300)]
    rows += [(5000, prose(7).replace("x", "$ ", 40), "en", "news"), (5001, prose(9), None, None), (5001, prose(9), None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")
    kept = Counter(r.doc_id for r in quality.quality_report(docs).where("kept").collect())
    assert set(kept) == {i for i, *_ in rows} - {5000}
    assert kept[5001] == 2
    assert quality.keep_good_documents(docs).columns == docs.columns
    assert quality.keep_good_documents(docs).count() == len(rows) - 1
    assert quality.quality_report(docs.limit(0)).count() == 0


def plain_limits(rows, name):
    """A measure's limit for each (lang, source), from all values in plain Python."""

    def limit(values):
        values = sorted(values)
        # A sketch knows a value by the upper end of its bucket.
        upper = [quality.BUCKET_GROWTH ** math.ceil(math.log(v) / math.log(quality.BUCKET_GROWTH)) if v > 0 else 0 for v in values]
        quartile = lambda q: upper[math.ceil(q * len(values)) - 1]
        return len(values), quartile(0.75) + quality.SPREADS * (quartile(0.75) - quartile(0.25)) + quality.MEASURES[name]

    def blend(found, prior):
        n, own = found
        return (n * own + quality.PRIOR_DOCS * prior) / (n + quality.PRIOR_DOCS)

    groups, langs = {}, {}
    for lang, source, value in rows:
        groups.setdefault((lang, source), []).append(value)
        langs.setdefault(lang, []).append(value)
    overall = limit([v for *_, v in rows])[1]
    return {g: blend(limit(values), blend(limit(langs[g[0]]), overall)) for g, values in groups.items()}


def test_limits_match_plain_python(spark):
    # Made-up texts: each source has its own habit of using symbols and long words.
    rnd = random.Random(2)
    rows = []
    for i in range(900):
        lang, source = rnd.choice([("en", "a"), ("en", "b"), ("en", None), ("de", "a")])
        habit = {"a": 0.02, "b": 0.5, None: 0.1}[source]
        words = [f"{'x' * rnd.randrange(1, 9 if lang == 'en' else 14)}{k}" + ("$" if rnd.random() < habit else "") for k in range(rnd.randrange(40, 90))]
        rows.append((i, " ".join(words), lang, source))
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")
    got = {(r.lang, r.source): r for r in quality.thresholds(quality.counted(docs, "doc_id", "text", "lang", "source")).collect()}
    counts = [(lang, source, *plain_counts(text)) for _, text, lang, source in rows]
    good = [c for c in counts if c[2] >= 50 and 100 * c[6] <= 50 * c[2]]
    for name, value in (("symbols_per_word", lambda c: c[4] / c[2]), ("chars_per_word", lambda c: c[3] / c[2])):
        want = plain_limits([(c[0], c[1], value(c)) for c in good], name)
        assert len(want) == 4 and all(abs(got[g][f"max_{name}"] - limit) < 1e-6 for g, limit in want.items())
    assert got["en", "b"].max_symbols_per_word > 2 * got["en", "a"].max_symbols_per_word
