"""Quality rules whose thresholds adapt to each language and source.

Fixed cutoffs fit one language and one crawl. Here every measure of a text is
summarised per (language, source) in a quantile sketch: counts in buckets of
a logarithmic scale, which have a bounded relative error and merge by adding
up. A document fails a measure when it lies well above the middle half of its
group, so ordinary documents pass however unusual the group as a whole is, and
the same document may pass in one source and fail in another.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quarry.llm import text as T

# Relative width of a sketch bucket, by which quantiles may be too high.
BUCKET_GROWTH = 1.04
# A group's limit is averaged with that of its language, which counts as so many
# documents, and the language's with that of all documents.
PRIOR_DOCS = 20
# A value may lie so many quartile distances above the group's upper quartile,
SPREADS = 3.0
# and by so much more. Within one source, good texts differ this much in how they
# repeat themselves, even where most of them don't at all.
MEASURES = {
    "symbols_per_word": 0.05,
    "duplicate_line_share": 0.35,
    "repeated_word_share": 0.45,
    "chars_per_word": 1.0,
}


def repeated_window_words(words: Column, width: int = 3) -> Column:
    """How many words lie in a window of `width` words that occurs twice or
    more. Windows are compared by 64-bit hash, sorted once with their places."""

    def places(windows: Column) -> Column:
        def repeated(w: Column, i: Column) -> Column:
            before, after = F.get(windows, i - 1), F.get(windows, i + 1)
            return F.coalesce(before["h"] == w["h"], F.lit(False)) | F.coalesce(after["h"] == w["h"], F.lit(False))

        return F.sort_array(F.transform(F.filter(windows, repeated), lambda w: w["i"]))

    def windows_of(ws: Column) -> Column:
        hashed = lambda i: F.struct(F.xxhash64(*[F.get(ws, i + k) for k in range(width)]).alias("h"), i.alias("i"))
        return F.sort_array(F.transform(F.sequence(F.lit(0), F.size(ws) - width), hashed))

    start = F.struct(F.lit(0).alias("n"), F.lit(0).alias("end"))
    cover = lambda acc, p: F.struct((acc["n"] + p + width - F.greatest(acc["end"], p)).alias("n"), (p + width).alias("end"))
    count = lambda ws: F.aggregate(T.let(windows_of(ws), places), start, cover, lambda acc: acc["n"])
    return T.let(words, lambda ws: F.when(F.size(ws) > width, count(ws)).otherwise(0)).cast("long")


def counted(docs: DataFrame, id_col: str, text_col: str, lang_col: str, source_col: str) -> DataFrame:
    """(row, doc_id, lang, source, n_words, word_chars, n_symbols, n_dup_lines,
    n_repeat_words, n_lines): every row packed as it came, with its counts."""
    prepared = docs.select(
        F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"),
        F.col(id_col).alias("doc_id"),
        F.col(lang_col).alias("lang"),
        F.col(source_col).alias("source"),
        T.text_or_empty(F.col(text_col)).alias("text"),
    )
    text = F.col("text")
    lines = F.filter(F.split(text, "\n"), lambda line: F.length(F.translate(line, T.SPACE_CHARS, "")) > 0)
    by_words = T.let(T.words_of(text), lambda ws: F.struct(F.size(ws).cast("long").alias("n"), repeated_window_words(ws).alias("repeated")))
    by_lines = T.let(lines, lambda ls: F.struct(F.size(ls).cast("long").alias("n"), F.size(F.array_distinct(ls)).cast("long").alias("distinct")))
    return prepared.select(
        "row", "doc_id", "lang", "source",
        by_words.alias("w"),
        by_lines.alias("l"),
        F.length(F.translate(text, T.SPACE_CHARS, "")).cast("long").alias("word_chars"),
        T.count_chars(text, T.SYMBOLS).cast("long").alias("n_symbols"),
    ).select(
        "row", "doc_id", "lang", "source",
        F.col("w.n").alias("n_words"), "word_chars", "n_symbols",
        (F.col("l.n") - F.col("l.distinct")).alias("n_dup_lines"),
        F.col("w.repeated").alias("n_repeat_words"),
        F.col("l.n").alias("n_lines"),
    )


def _measures() -> dict[str, Column]:
    words, lines = F.greatest("n_words", F.lit(1)), F.greatest("n_lines", F.lit(1))
    return {
        "symbols_per_word": F.col("n_symbols") / words,
        "duplicate_line_share": F.col("n_dup_lines") / lines,
        "repeated_word_share": F.col("n_repeat_words") / words,
        "chars_per_word": F.col("word_chars") / words,
    }


def _base_failed() -> Column:
    return (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))


def quantile_sketches(counts: DataFrame) -> DataFrame:
    """(lang, source, measure, bucket, n): the sketch of each measure per
    group. Sketches merge by adding `n`. Documents that fail the base rules
    stay out, so that junk doesn't widen the thresholds."""
    values = F.explode(F.array(*[F.struct(F.lit(k).alias("measure"), v.alias("value")) for k, v in _measures().items()]))
    bucket = F.when(F.col("v.value") > 0, F.ceil(F.log(F.col("v.value")) / math.log(BUCKET_GROWTH))).otherwise(-(1 << 30))
    return (
        counts.where(~_base_failed())
        .select("lang", "source", values.alias("v"))
        .groupBy("lang", "source", F.col("v.measure").alias("measure"), bucket.cast("int").alias("bucket"))
        .agg(F.count(F.lit(1)).alias("n"))
    )


def _limits(sketches: DataFrame, keys: list[str]) -> DataFrame:
    """(keys, measure, docs, limit) from sketches merged over all other keys."""
    group = [*keys, "measure"]
    merged = sketches.groupBy(*group, "bucket").agg(F.sum("n").alias("n"))
    upto = Window.partitionBy(*group).orderBy("bucket").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    ranked = merged.withColumn("sum", F.sum("n").over(upto)).withColumn("docs", F.sum("n").over(Window.partitionBy(*group)))
    # The upper end of a bucket, so that a limit never cuts through one.
    value = F.when(F.col("bucket") > -(1 << 30), F.pow(F.lit(BUCKET_GROWTH), F.col("bucket")) * (1 + 1e-9)).otherwise(0.0)
    quartile = lambda q: F.min(F.when(F.col("sum") >= q * F.col("docs"), value))
    spread = quartile(0.75) - quartile(0.25)
    margin = F.element_at(F.create_map(*[F.lit(x) for kv in MEASURES.items() for x in kv]), F.col("measure"))
    found = ranked.groupBy(*group).agg(F.max("docs").alias("docs"), (quartile(0.75) + SPREADS * spread).alias("limit"))
    return found.withColumn("limit", F.col("limit") + margin)


def thresholds(counts: DataFrame) -> DataFrame:
    """(lang, source, <one column per measure>): the highest value that a
    document of the group may have. The fewer documents a group has, the closer
    its limits are to those of its language."""
    sketches = T.saved(quantile_sketches(counts))
    own = _limits(sketches, ["lang", "source"])
    by_lang = T.saved(_limits(sketches, ["lang"]).select("lang", "measure", F.col("docs").alias("lang_docs"), F.col("limit").alias("lang_limit")))
    overall = T.saved(_limits(sketches, []).select("measure", F.col("limit").alias("overall")))
    joined = T.join_groups(T.join_groups(own, by_lang, ["lang", "measure"]), overall, ["measure"])
    blend = lambda limit, docs, prior: (F.col(limit) * F.col(docs) + prior * PRIOR_DOCS) / (F.col(docs) + PRIOR_DOCS)
    limit = blend("limit", "docs", blend("lang_limit", "lang_docs", F.col("overall")))
    return T.saved(joined.groupBy("lang", "source").agg(*[F.max(F.when(F.col("measure") == m, limit)).alias(f"max_{m}") for m in MEASURES]))


def _judged(counts: DataFrame, limits: DataFrame) -> DataFrame:
    within = F.lit(True)
    for name, value in _measures().items():
        within = within & F.coalesce(value <= F.col(f"max_{name}"), F.lit(True))
    return (
        T.join_groups(counts, limits, ["lang", "source"])
        .withColumn("base_failed", _base_failed())
        .withColumn("kept", ~F.col("base_failed") & within)
    )


def quality_report(
    docs: DataFrame, *, id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang", source_col: str = "source"
) -> DataFrame:
    """One row per document: (doc_id, n_words, word_chars, n_symbols,
    n_dup_lines, n_repeat_words, base_failed, kept, lang, source).

    A NULL or empty text has no words, fails the base rules and is not kept.
    NULL languages and sources form groups of their own. Repeated rows are
    judged one by one. Other columns of `docs` are ignored.
    """
    counts = T.saved(counted(docs, id_col, text_col, lang_col, source_col).drop("row"))
    return _judged(counts, thresholds(counts)).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "lang", "source"
    )


def keep_good_documents(
    docs: DataFrame, *, id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang", source_col: str = "source"
) -> DataFrame:
    """The rows of `docs`, with their columns, that pass the rules of
    `quality_report`; repeated rows pass or fail together, and rows with a NULL
    or empty text fail. The counts are saved with the rows, as counting costs
    far more than writing."""
    counts = T.saved(counted(docs, id_col, text_col, lang_col, source_col))
    return _judged(counts, thresholds(counts.drop("row"))).where("kept").select("row.*")
