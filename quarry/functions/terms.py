"""Column expressions over N-Triples terms.

Every function here takes and returns `pyspark.sql.Column` objects built from
built-in Spark SQL functions, so they run on the executors in the JVM; no
Python runs per row. Several of them refer to their input more than once, so
jobs in `quarry.operators` apply them to plain column references, one
projection per step (`decode_title_column`, `clean_literal_columns`), which keeps each decoding step
evaluated once per row.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The knowledge-graph namespace and the predicate that carries English titles.
NAMESPACE = "http://kb.example.org/ns/"
TITLE_PREDICATE = "<http://kb.example.org/key/wiki.en_title>"

# Longest literal kept in a domain table, in code points.
MAX_CHARS = 65536

REPLACEMENT_CHAR = "�"

# One token of an N-Triples escaped string: a surrogate pair written as two
# \u escapes, a \U escape, a \u escape, a backslash with any next character,
# a final lone backslash, or a run of plain characters.
_ESCAPE_TOKEN = (
    r"(?s)\\u[dD][89abAB][0-9a-fA-F]{2}\\u[dD][c-fC-F][0-9a-fA-F]{2}"
    r"|\\U[0-9a-fA-F]{8}"
    r"|\\u[0-9a-fA-F]{4}"
    r"|\\."
    r"|\\\z"
    r"|[^\\]+"
)

# One token of a title key: a surrogate pair written as two $XXXX units, one
# $XXXX unit, a run of plain characters, or a dollar sign not starting a unit.
_KEY_TOKEN = (
    r"(?s)\$[dD][89abAB][0-9a-fA-F]{2}\$[dD][c-fC-F][0-9a-fA-F]{2}"
    r"|\$[0-9a-fA-F]{4}"
    r"|[^$]+"
    r"|\$"
)


def ns_open(namespace: str = NAMESPACE) -> str:
    """The text that opens a namespace IRI term: '<' plus the namespace."""
    return "<" + namespace


def split_fields(value: Column) -> Column:
    """Split a dump line on TAB into at most four parts.

    The first three parts are subject, predicate and object verbatim; the
    fourth, when present, holds the rest of the line after the third TAB.
    """
    return F.split(value, "\t", 4)


def has_three_fields(value: Column) -> Column:
    """True when the line has at least two TABs, that is three fields. Plain
    position searches, so it is cheap enough to filter lines before they
    are split."""
    return F.length(F.substring_index(value, "\t", 2)) < F.length(value)


def predicate_field(value: Column) -> Column:
    """The text between a line's first and second TAB (meaningful when
    `has_three_fields` holds)."""
    return F.substring_index(F.substring_index(value, "\t", 2), "\t", -1)


def compact(term: Column, namespace: str = NAMESPACE) -> Column:
    """Reduce '<NS…>' to the text after '<NS' minus the last character, any
    other term opening with '<' to the text between its first and last
    character, and leave every other term unchanged."""
    opener = ns_open(namespace)
    n = len(opener)
    return (
        F.when(term.startswith(opener), term.substr(F.lit(n + 1), F.length(term) - n - 1))
        .when(term.startswith("<"), term.substr(F.lit(2), F.length(term) - 2))
        .otherwise(term)
    )


def namespace_id(term: Column, namespace: str = NAMESPACE) -> Column:
    """The bare id of a '<NS…>' term, NULL for any other term."""
    opener = ns_open(namespace)
    n = len(opener)
    return F.when(term.startswith(opener), term.substr(F.lit(n + 1), F.length(term) - n - 1))


def trimmed(term: Column) -> Column:
    """The term without white space around it."""
    return F.regexp_replace(term, r"^\s+|\s+\z", "")


def entity_id(term: Column, namespace: str = NAMESPACE) -> Column:
    """The id of a complete '<NS…>' term, with white space around it ignored;
    NULL for any other term."""
    inner = trimmed(term)
    return F.when(inner.endswith(">"), namespace_id(inner, namespace))


def is_closed_literal(term: Column) -> Column:
    """True when the term opens with a quote and has another quote later."""
    return term.startswith('"') & (F.locate('"', term, 2) > 0)


def is_open_literal(term: Column) -> Column:
    """True for a term that opens with a quote but never closes it."""
    return term.startswith('"') & (F.locate('"', term, 2) == 0)


def literal_text(term: Column) -> Column:
    """Raw text between the opening quote and the last quote of a literal."""
    return F.regexp_extract(term, r'(?s)^"(.*)"', 1)


def literal_suffix(term: Column) -> Column:
    """Everything after the last quote of a literal (a tag, a datatype or '')."""
    return F.regexp_extract(term, r'(?s)^".*"(.*)\z', 1)


def literal_lang(term: Column) -> Column:
    """The language tag of a closed literal: the text after an '@' that
    directly follows the last quote; NULL when there is none."""
    suffix = literal_suffix(term)
    return F.when(is_closed_literal(term) & suffix.startswith("@"), suffix.substr(F.lit(2), F.length(suffix)))


def _hex_value(hex_digits: Column) -> Column:
    return F.conv(hex_digits, 16, 10).cast("long")


def _bmp_char(hex4: Column) -> Column:
    """The character of a four-digit hex UTF-16 unit outside the surrogates."""
    return F.decode(F.unhex(hex4), "UTF-16BE")


def _code_point_char(hex8: Column) -> Column:
    """The character of an eight-digit hex code point; U+FFFD for surrogates
    and values above U+10FFFF."""
    cp = _hex_value(hex8)
    return (
        F.when((cp > 0x10FFFF) | cp.between(0xD800, 0xDFFF), F.lit(REPLACEMENT_CHAR))
        .when(cp <= 0xFFFF, _bmp_char(hex8.substr(5, 4)))
        .otherwise(F.decode(F.unhex(hex8), "UTF-32"))
    )


def _unit_char(hex4: Column) -> Column:
    """The character of one UTF-16 unit; U+FFFD for a lone surrogate."""
    return F.when(_hex_value(hex4).between(0xD800, 0xDFFF), F.lit(REPLACEMENT_CHAR)).otherwise(_bmp_char(hex4))


def _escape_token(t: Column) -> Column:
    lead = t.substr(1, 2)
    return (
        F.when(~t.startswith("\\"), t)
        .when((F.length(t) == 12) & (lead == "\\u"), F.decode(F.unhex(F.concat(t.substr(3, 4), t.substr(9, 4))), "UTF-16BE"))
        .when((F.length(t) == 10) & (lead == "\\U"), _code_point_char(t.substr(3, 8)))
        .when((F.length(t) == 6) & (lead == "\\u"), _unit_char(t.substr(3, 4)))
        .when(t == "\\n", F.lit("\n"))
        .when(t == "\\t", F.lit("\t"))
        .when(t == "\\r", F.lit("\r"))
        .when((t == "\\u") | (t == "\\U"), F.lit(REPLACEMENT_CHAR))
        .when(t == "\\", t)
        .otherwise(t.substr(F.lit(2), F.length(t)))
    )


def unescape(text: Column) -> Column:
    """Decode N-Triples backslash escapes in one left-to-right pass.

    \\n, \\t and \\r become LF, TAB and CR; \\uXXXX and \\UXXXXXXXX give their
    code point, and two \\u escapes forming a surrogate pair give one
    character. A lone surrogate, a value above U+10FFFF, or \\u / \\U without
    enough hex digits gives U+FFFD, keeping the characters after it. Any
    other escaped character loses its backslash; a final lone backslash
    stays. Text without a backslash is returned as it is.
    """
    tokens = F.regexp_extract_all(text, F.lit(_ESCAPE_TOKEN), 0)
    decoded = F.array_join(F.transform(tokens, _escape_token), "")
    return F.when(text.contains("\\"), decoded).otherwise(text)


def _key_token(t: Column) -> Column:
    return (
        F.when(~t.startswith("$") | (t == "$"), t)
        .when(F.length(t) == 10, F.decode(F.unhex(F.concat(t.substr(2, 4), t.substr(7, 4))), "UTF-16BE"))
        .otherwise(_unit_char(t.substr(2, 4)))
    )


def decode_key_units(text: Column) -> Column:
    """Replace each '$' plus four hex digits by that UTF-16 unit, in one pass.

    Two units forming a surrogate pair join into one character; a lone
    surrogate becomes U+FFFD. The result is not scanned again, so '$00240041'
    gives '$0041'.
    """
    tokens = F.regexp_extract_all(text, F.lit(_KEY_TOKEN), 0)
    decoded = F.array_join(F.transform(tokens, _key_token), "")
    return F.when(text.contains("$"), decoded).otherwise(text)


def underscores_to_spaces(text: Column) -> Column:
    return F.translate(text, "_", " ")


def normalize_newlines(text: Column) -> Column:
    """Delete U+0001, then turn CR LF and each remaining CR into LF."""
    return F.regexp_replace(F.replace(text, F.lit("\u0001"), F.lit("")), "\r\n?", "\n")


def truncate(text: Column, max_chars: int = MAX_CHARS) -> Column:
    """The first `max_chars` code points of the text."""
    return F.substring(text, 1, max_chars)


def is_truncated(text: Column, max_chars: int = MAX_CHARS) -> Column:
    """True when the text is longer than `max_chars` code points."""
    return F.length(text) > max_chars


def empty_to_null(c: Column) -> Column:
    """NULL for the empty string; every other value, white space included,
    unchanged."""
    return F.nullif(c, F.lit(""))


def first_word(value: Column) -> Column:
    """The first run of characters other than space and TAB."""
    return F.regexp_extract(value, r"^[ \t]*([^ \t]+)", 1)


def second_word(value: Column) -> Column:
    """The second field when the line, with leading and trailing spaces and
    TABs ignored, is split on runs of spaces and TABs; '' when there is none."""
    return F.regexp_extract(value, r"^[ \t]*[^ \t]+[ \t]+([^ \t]+)", 1)


def decode_title_column(df, source: str, out: str):
    """Add `out`, the readable title of the raw key in column `source`:
    unescape, then decode $XXXX units, then '_' becomes a space."""
    return (
        df.withColumn("_unescaped", unescape(F.col(source)))
        .withColumn("_units", decode_key_units(F.col("_unescaped")))
        .withColumn(out, underscores_to_spaces(F.col("_units")))
        .drop("_unescaped", "_units")
    )


def clean_literal_columns(df, source: str, out: str, cut: str | None = None, max_chars: int | None = MAX_CHARS):
    """Add `out`, the unescaped and newline-normalised text of the raw
    literal text in `source`, capped at `max_chars` code points when
    `max_chars` is set; `cut`, when named, says whether it was capped."""
    df = df.withColumn("_unescaped", unescape(F.col(source))).withColumn(
        "_normalized", normalize_newlines(F.col("_unescaped"))
    )
    if cut:
        df = df.withColumn(cut, is_truncated(F.col("_normalized"), max_chars))
    text = truncate(F.col("_normalized"), max_chars) if max_chars else F.col("_normalized")
    return df.withColumn(out, text).drop("_unescaped", "_normalized")
