"""Searching the raw dump lines for terms: a subject's lines, every line that
mentions a topic, and unanchored property matches."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarry.functions import terms as T
from quarry.operators.domain import DOMAIN_COLUMNS, attach_names, domain_facts
from quarry.operators.joins import broadcast_if_small, broadcast_in_chunks, fits_broadcast
from quarry.operators.names import build_names
from quarry.session import shared_dir

# An IRI term in a line: '<', then no angle bracket, then '>'. IRIs cannot
# contain angle brackets, so every occurrence of '<' + iri + '>' in a line is
# exactly one of these tokens.
_IRI_TOKEN = r"<[^<>]*>"


def _by_token(lines: DataFrame, terms: DataFrame, tokens: Column, test: Callable[[Column, Column], Column]) -> DataFrame:
    """(term_id, pos, value) for lines in which '<' + term + '>' is among the
    line's `tokens`, an array of IRI tokens.

    IRIs are matched by a hash join. A short term list is broadcast; for a
    long one only pos and the tokens are shuffled, and the matching lines are
    fetched by pos. Terms with an angle bracket are no IRIs; they are compared
    as text with `test`.
    """
    named = terms.select("term_id", F.concat(F.lit("<"), F.col("term"), F.lit(">")).alias("_iri"))
    is_iri = F.col("_iri").rlike(rf"^{_IRI_TOKEN}\z")
    keyed, others = named.where(is_iri), named.where(~is_iri)
    if fits_broadcast(keyed):
        exploded = lines.select("pos", "value", F.explode(tokens).alias("_iri"))
        found = exploded.join(F.broadcast(keyed), "_iri").select("term_id", "pos", "value")
    else:
        matches = lines.select("pos", F.explode(tokens).alias("_iri")).join(keyed, "_iri").select("term_id", "pos")
        found = matches.join(lines, "pos").select("term_id", "pos", "value")
    if others.isEmpty():
        return found
    match = lambda side: lines.join(side, test(F.col("value"), F.col("_iri"))).select("term_id", "pos", "value")
    return found.unionByName(broadcast_in_chunks(others, match, key="term_id"))


def facts_of_subject(lines: DataFrame, terms: DataFrame) -> DataFrame:
    """(term_id, pos, value): lines that start with '<' + term + '>'."""
    first = F.regexp_extract("value", r"^(<[^<>]*>)", 1)
    return _by_token(lines, terms, F.array(first), lambda value, text: value.startswith(text))


def facts_about_topic(lines: DataFrame, terms: DataFrame) -> DataFrame:
    """(term_id, pos, value): lines containing '<' + term + '>' anywhere. A
    line that names a topic twice still gives one row."""
    tokens = F.array_distinct(F.regexp_extract_all("value", F.lit(_IRI_TOKEN), 0))
    return _by_token(lines, terms, tokens, lambda value, text: value.contains(text))


# A list of at most so many terms is tested term by term. That is cheaper than
# cutting every line into pieces.
MAX_TESTED_TERMS = 200
PIECE_CHARS = 8
# One piece in so many, chosen by its hash, is looked up.
PIECE_SAMPLE = 8


def _pieces(text: Column) -> Column:
    """Hashes of the chosen pieces of a text, among all its runs of PIECE_CHARS
    characters. Whether a piece is chosen depends on the piece alone, so a text
    has all the chosen pieces of every text inside it."""
    runs = F.regexp_extract_all(text, F.lit(rf"(?s)(?=(.{{{PIECE_CHARS}}}))"), 1)
    return F.array_distinct(F.filter(F.transform(runs, lambda r: F.xxhash64(r)), lambda h: F.pmod(h, F.lit(PIECE_SAMPLE)) == 0))


def facts_with_property(lines: DataFrame, terms: DataFrame) -> DataFrame:
    """(term_id, pos, value): lines containing the term as a plain substring,
    so longer property names and any position match too.

    A substring test has no equality key. A short term list is broadcast and each
    line tested in place. For a long one, each term is indexed under one of its
    pieces, the one that the fewest terms share. Lines are cut into pieces once
    and meet the terms by equality, and only then is the whole term tested. The
    few terms without a chosen piece, mostly very short ones, are tested in place.
    """
    picked = terms.select("term_id", F.col("term").alias("_term"))
    contains = F.col("value").contains(F.col("_term"))
    in_place = lambda few: broadcast_in_chunks(few, lambda side: lines.join(side, contains).select("term_id", "pos", "value"), key="term_id")
    if picked.limit(MAX_TESTED_TERMS + 1).count() <= MAX_TESTED_TERMS:
        return in_place(picked)
    shared_dir(terms.sparkSession)
    pieces = picked.select("term_id", "_term", F.explode_outer(_pieces(F.col("_term"))).alias("_piece"))
    common = pieces.groupBy("_piece").agg(F.count(F.lit(1)).alias("_n"))
    index = pieces.join(common, "_piece", "left").groupBy("term_id", "_term").agg(F.min_by("_piece", F.struct("_n", "_piece")).alias("_piece")).checkpoint()
    keyed, others = index.where("_piece IS NOT NULL"), index.where("_piece IS NULL").drop("_piece")
    cut = lambda *columns: lines.select(*columns, F.explode(_pieces(F.col("value"))).alias("_piece"))
    if fits_broadcast(keyed):
        found = cut("pos", "value").join(F.broadcast(keyed), "_piece").where(contains)
    else:
        found = cut("pos").join(keyed, "_piece").drop("_piece").join(lines, "pos").where(contains)
    found = found.select("term_id", "pos", "value")
    return found if others.isEmpty() else found.unionByName(in_place(others))


def named_facts(triples: DataFrame, terms: DataFrame, namespace: str = T.NAMESPACE, title_predicate: str = T.TITLE_PREDICATE) -> DataFrame:
    """(term_id, pos, subject, predicate, object, subject_name, object_name): the
    facts that each lookup in `terms` (term_id, kind, term) selects, readable.

    The term is an IRI without brackets. Kind 'subject' selects the facts that
    begin with it, 'property' those whose predicate it is, and 'topic' those
    that have it at either end, once each. White space around a term of the dump
    doesn't count. Literals of every language stay; unclosed ones give no row.

    One scan finds the facts of all lookups. Names are then built for the ids in
    these facts only, from a second scan of the title lines.
    """
    trimmed = triples.select("pos", *[F.regexp_replace(c, r"^\s+|\s+\z", "").alias(c) for c in ("s", "p", "o")])
    role = lambda kind, c: F.struct(F.lit(kind).alias("kind"), F.col(c).alias("_iri"))
    roles = F.array_distinct(F.array(role("subject", "s"), role("property", "p"), role("topic", "s"), role("topic", "o")))
    wanted = broadcast_if_small(terms.select("term_id", "kind", F.concat(F.lit("<"), F.col("term"), F.lit(">")).alias("_iri")))
    shared_dir(triples.sparkSession)
    found = trimmed.withColumn("_role", F.explode(roles)).select("pos", "s", "p", "o", "_role.*").join(wanted, ["kind", "_iri"]).select("term_id", "pos", "s", "p", "o").checkpoint()

    facts = domain_facts(found, [""], english_only=False, namespace=namespace, keep=["term_id"])
    ids = broadcast_if_small(found.select(F.explode(F.array("s", "o")).alias("s")).distinct())
    titles = triples.where(F.col("p") == title_predicate).join(ids, "s", "left_semi")
    named = attach_names(facts, build_names(titles, namespace, title_predicate))
    return named.select("term_id", "pos", *[T.empty_to_null(F.col(c)).alias(c) for c in DOMAIN_COLUMNS])


def stripped_line(value, namespace: str = T.NAMESPACE):
    """The line with every occurrence of the namespace (without its final
    slash) removed, then a final '.' dropped together with the spaces, TABs
    and CRs around it; lines without such an ending keep their end."""
    without_ns = F.replace(value, F.lit(namespace.rstrip("/")), F.lit(""))
    return F.regexp_replace(without_ns, r"[ \t\r]*\.[ \t\r]*\z", "")


def strip_namespace(lines: DataFrame, namespace: str = T.NAMESPACE) -> DataFrame:
    """(pos, value) for every line, shortened by `stripped_line`."""
    return lines.select("pos", stripped_line(F.col("value"), namespace).alias("value"))


def property_lines_stripped(lines: DataFrame, terms: DataFrame, namespace: str = T.NAMESPACE) -> DataFrame:
    """(term_id, pos, value): `facts_with_property` matches, shortened."""
    return facts_with_property(lines, terms).select(
        "term_id", "pos", stripped_line(F.col("value"), namespace).alias("value")
    )
