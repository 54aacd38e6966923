"""Predicate list files: people and location prefixes, date predicates and
the exclusion list, stored as a table of raw file lines."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.sources import storage

PEOPLE = "people"
LOCATIONS = "locations"
DATES = "dates"
EXCLUDE = "exclude"

# Leading and trailing white space: Unicode white space plus the ASCII
# controls TAB, LF, VT, FF and CR.
_TRIM = r"^[\s\p{Z}]+|[\s\p{Z}]+\z"


def read_lists(spark: SparkSession, path: str) -> DataFrame:
    """The list table: (list_name, line_no, entry), one row per file line."""
    return spark.read.parquet(path).select("list_name", F.col("line_no").cast("int"), "entry")


def read_list_files(spark: SparkSession, path: str) -> DataFrame:
    """Lists kept as plain text, an entry per line, in one folder: the list
    table. A list's file (or folder with its file) is named after the list,
    with any ending, such as people.txt. Two files for one list are an error, as
    it would be unclear which one counts."""

    def read(name: str) -> DataFrame:
        found = storage.matching(spark, f"{path}/{{{name},{name}.*}}")
        if len(found) != 1:
            raise FileNotFoundError(f"list {name!r} needs one file in {path}, found {found or 'none'}")
        text = spark.read.text(found[0], wholetext=True)
        return text.select(F.lit(name).alias("list_name"), F.posexplode(F.split("value", "\n")).alias("line_no", "entry"))

    lists = [read(name) for name in (PEOPLE, LOCATIONS, DATES, EXCLUDE)]
    return reduce(DataFrame.unionByName, lists).withColumn("line_no", F.col("line_no") + 1)


def clean_lists(raw: DataFrame) -> DataFrame:
    """Trim each entry at both ends and skip the ones left empty.

    Inner text and case are kept; a repeated entry stays a separate row.
    """
    trimmed = F.regexp_replace(F.col("entry"), r"(?U)" + _TRIM, "")
    return raw.select("list_name", "line_no", trimmed.alias("entry")).where(F.col("entry") != "")


def all_entries(lists: DataFrame) -> dict[str, list[str]]:
    """The distinct clean entries of every list, in file order, read in one
    job.

    Lists are configuration written by people; they are read on the driver so
    that they can become filter expressions Spark pushes into the scan.
    """
    rows = clean_lists(lists).groupBy("list_name", "entry").agg(F.min("line_no").alias("line_no")).orderBy("list_name", "line_no")
    out: dict[str, list[str]] = {}
    for r in rows.toLocalIterator():
        out.setdefault(r.list_name, []).append(r.entry)
    return out


def list_entries(lists: DataFrame, name: str) -> list[str]:
    """The distinct clean entries of one list, in file order."""
    return all_entries(lists.where(F.col("list_name") == name)).get(name, [])


def bracketed(entries: list[str]) -> list[str]:
    """Entries as full predicate terms: wrap an entry in angle brackets
    unless it already has both."""
    return [e if e.startswith("<") and e.endswith(">") else f"<{e}>" for e in entries]
