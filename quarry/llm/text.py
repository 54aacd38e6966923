"""Column expressions on text that several corpus operations share."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarry.operators.joins import fits_broadcast
from quarry.session import run_dir, shared_dir

# White space between words: space, and TAB to carriage return.
SPACES = r"[\x20\x09-\x0D]+"
SPACE_CHARS = " \t\n\x0b\x0c\r"
SYMBOLS = "#*$%&|<>"


_remembered: dict[object, dict] = {}


def remembered(owner: object, make: Callable[[], dict], most: int) -> dict:
    """What the operation `owner` remembers of words in this Python worker.

    Workers serve one task after another. A new owner's first call drops what
    others remembered, and more than `most` entries are dropped as well, so the
    memory of a worker stays bounded over all the operations of a job.
    """
    if owner not in _remembered:
        _remembered.clear()
        _remembered[owner] = make()
    found = _remembered[owner]
    if len(found) > most:
        found.clear()
    return found


def text_or_empty(text: Column) -> Column:
    return F.coalesce(text.cast("string"), F.lit(""))


def words_of(text: Column) -> Column:
    """The words of a text: its longest runs without white space; none for NULL."""
    return F.array_remove(F.split(text_or_empty(text), SPACES), "")


def count_chars(text: Column, chars: str) -> Column:
    """How many characters of `text` are among `chars`."""
    return F.length(text) - F.length(F.translate(text, chars, ""))


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """`body(value)` with `value` computed once, however often `body` uses it."""
    return F.transform(F.array(value), body)[0]


def saved(df: DataFrame) -> DataFrame:
    """`df` computed once and read back from the shared checkpoint folder, so
    later steps neither repeat its work nor depend on the executors that did it."""
    shared_dir(df.sparkSession)
    return df.checkpoint()


def written(df: DataFrame) -> DataFrame:
    """Like `saved`, for tables that are made anew from themselves in rounds.

    A checkpoint keeps what the optimiser knows of its rows, and that knowledge
    doubles from round to round. A Parquet table starts afresh.
    """
    path = f"{run_dir(df.sparkSession, 'step')}/rows"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def join_groups(df: DataFrame, groups: DataFrame, keys: list[str], how: str = "left") -> DataFrame:
    """Join with a saved table of one row per group; NULL keys match NULL keys.

    The table is broadcast after a check of its size, so a group that holds a
    large share of the rows costs nothing extra. A table above the bound is
    joined by shuffling both sides, with skewed partitions split at run time.
    """
    renamed = groups.select(*[F.col(k).alias(f"_key_{k}") for k in keys], *[c for c in groups.columns if c not in keys])
    small = F.broadcast(renamed) if fits_broadcast(renamed) else renamed
    same = F.lit(True)
    for k in keys:
        same = same & df[k].eqNullSafe(F.col(f"_key_{k}"))
    return df.join(small, same, how).drop(*[f"_key_{k}" for k in keys])
