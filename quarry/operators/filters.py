"""Row filters over lines and triples.

List-driven filters become built-in predicates (`isin`, `startswith`) so that
Catalyst can push them into a Parquet scan of parsed triples and skip row
groups whose predicate range cannot match.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarry.functions import terms as T

MAX_PREFIX_TESTS = 200


def any_prefix(c: Column, prefixes: Sequence[str]) -> Column:
    """True when `c` starts with at least one prefix (each row counts once,
    however many prefixes match).

    A few prefixes become tests that a Parquet scan can use to skip data. A
    long list is compared by hash instead: for each length among the prefixes,
    the beginning of that length must be one of them.
    """
    if not prefixes:
        return F.lit(False)
    distinct = list(dict.fromkeys(prefixes))
    if len(distinct) <= MAX_PREFIX_TESTS:
        tests = [c.startswith(p) for p in distinct]
    else:
        by_length = defaultdict(list)
        for p in distinct:
            by_length[len(p)].append(p)
        tests = [F.substring(c, 1, n).isin(ps) for n, ps in by_length.items()]
    return reduce(lambda a, b: a | b, tests)


def in_list(c: Column, entries: Sequence[str]) -> Column:
    """True when `c` equals one of the entries."""
    if not entries:
        return F.lit(False)
    return c.isin(list(dict.fromkeys(entries)))


def exclude_predicates(triples: DataFrame, deny: Sequence[str]) -> DataFrame:
    """Drop triples whose predicate is on the deny list, compared verbatim;
    an empty list drops nothing."""
    return triples.where(~in_list(F.col("p"), deny))


def exclude_lines(split: DataFrame, deny: Sequence[str]) -> DataFrame:
    """Drop split lines (see `split_lines`) whose predicate field equals a
    deny-list entry; blank, comment and malformed lines always pass."""
    return split.where(F.col("p").isNull() | ~in_list(F.col("p"), deny))


def exclude_raw_lines(lines: DataFrame, deny: Sequence[str]) -> DataFrame:
    """Drop lines (pos, value) whose predicate field equals a deny-list
    entry; lines with fewer than three fields always pass. The test reads
    the line in place, without splitting it."""
    value = F.col("value")
    return lines.where(~(T.has_three_fields(value) & in_list(T.predicate_field(value), deny)))


def include_predicates(triples: DataFrame, allow: Sequence[str]) -> DataFrame:
    """Keep triples whose predicate equals an allowed predicate exactly."""
    return triples.where(in_list(F.col("p"), allow))


def filter_predicate_prefix(triples: DataFrame, prefixes: Sequence[str]) -> DataFrame:
    """Keep triples whose predicate starts with any prefix, each once."""
    return triples.where(any_prefix(F.col("p"), prefixes))


def language_dropped(o: Column) -> Column:
    """True for a closed literal tagged with a language other than exactly 'en'."""
    suffix = T.literal_suffix(o)
    return T.is_closed_literal(o) & suffix.startswith("@") & (suffix != "@en")


def filter_language(triples: DataFrame) -> DataFrame:
    """Drop literals tagged with any language but exactly 'en'; untagged,
    typed and non-literal objects stay."""
    return triples.where(~language_dropped(F.col("o")))


def filter_literal_objects(triples: DataFrame) -> DataFrame:
    """Keep triples whose object is a quoted literal with a closing quote."""
    return triples.where(T.is_closed_literal(F.col("o")))


def malformed_lines(lines: DataFrame) -> DataFrame:
    """Non-blank, non-comment lines with fewer than three TAB-separated fields."""
    value = F.col("value")
    return lines.where(
        ~value.startswith("#") & ~value.rlike(r"^[ \t]*\z") & ~T.has_three_fields(value)
    ).select("pos", "value")


def skim_properties(lines: DataFrame, properties: Sequence[str]) -> DataFrame:
    """Lines whose predicate field (between the first and second TAB) equals
    one of the properties, written with or without angle brackets."""
    wanted = [p if p.startswith("<") and p.endswith(">") else f"<{p}>" for p in properties]
    value = F.col("value")
    return lines.where(T.has_three_fields(value) & in_list(T.predicate_field(value), wanted)).select("pos", "value")
