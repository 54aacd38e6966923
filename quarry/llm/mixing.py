"""Mix the sources of a corpus to target weights by weighted random sampling.

Every document draws an exponential key, scaled by its quality weight, so
that better documents tend to come first (Efraimidis-Spirakis sampling). In
each source the documents are taken in key order until the source's word
budget is spent. A budget above the source's size first takes whole epochs
of it, then the fraction that is left.

No task ever sorts a whole source. The keys are counted in narrow cells on a
logarithmic scale; a running total over the cells finds the one in which the
budget ends, and only that cell's keys are put in order. Each document is
then compared with its source's cut.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quarry.llm import text as T

MAX_EPOCHS = 3
CELLS_PER_OCTAVE = 4096
_DRAWS = 1 << 52


def _quality(text: Column, size: Column) -> Column:
    """1 for plain prose, falling to 0.1 as symbols outnumber words."""
    return F.greatest(F.lit(0.1), 1 - T.count_chars(text, T.SYMBOLS) / F.greatest(size, F.lit(1)))


def _draw(doc_id: Column, text: Column, size: Column, seed: int) -> Column:
    uniform = (F.pmod(F.xxhash64(F.lit(seed), doc_id, text), F.lit(_DRAWS)) + 0.5) / _DRAWS
    return -F.log(uniform) / _quality(text, size)


def drawn(docs: DataFrame, seed: int, id_col: str, text_col: str, source_col: str) -> DataFrame:
    """(row, doc_id, source, size, draw): every row packed as it came, with its
    word count and its key."""
    text = T.text_or_empty(F.col(text_col))
    sized = docs.select(
        F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"),
        F.col(id_col).alias("doc_id"),
        F.col(source_col).alias("source"),
        text.alias("text"),
        F.size(T.words_of(F.col(text_col))).cast("long").alias("size"),
    )
    return sized.select("row", "doc_id", "source", "size", _draw(F.col("doc_id"), F.col("text"), F.col("size"), seed).alias("draw"))


def source_targets(sizes: DataFrame, weights: Sequence[float] = (1, 2, 3), max_epochs: int = MAX_EPOCHS) -> DataFrame:
    """Add `target` to (source, source_size): the words each source should give.

    Sources in code-point order, NULL last, take the weights in turn. They
    share the total size by weight; no target exceeds `max_epochs` times its
    source's size, and what is above is shared again by weight. With the
    sources in order of cap per weight, running totals give the level at
    which the shares add up to the total, without repeated rounds.
    """
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), (place % len(weights) + 1).cast("int"))
    capped = sizes.withColumn("weight", weight).withColumn("cap", F.col("source_size") * F.lit(float(max_epochs)))
    by_level = Window.orderBy("level", F.col("source").asc_nulls_last()).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    everything = Window.partitionBy()
    levels = (
        capped.withColumn("level", F.col("cap") / F.col("weight"))
        .withColumn("caps", F.sum("cap").over(by_level))
        .withColumn("rest", F.sum("weight").over(everything) - F.sum("weight").over(by_level))
        .withColumn("total", F.sum("source_size").over(everything).cast("double"))
    )
    reached = F.col("caps") + F.col("level") * F.col("rest") >= F.col("total") * (1 - 1e-12)
    exact = (F.col("total") - F.col("caps") + F.col("cap")) / (F.col("rest") + F.col("weight"))
    level = F.min_by(F.when(reached, exact), F.when(reached, F.col("level"))).over(everything)
    return levels.withColumn("share", level).select(
        "source", "source_size", F.least(F.col("cap"), F.col("share") * F.col("weight")).alias("target")
    )


def source_cuts(keys: DataFrame, weights: Sequence[float] = (1, 2, 3), max_epochs: int = MAX_EPOCHS) -> DataFrame:
    """One row per source: its size and target, the whole epochs to take, and
    the key (`cut`) at which the last, partial epoch ends, with the share of
    the words at that very key that still fits. `keys` has source, size, draw."""
    sizes = keys.groupBy("source").agg(F.sum("size").alias("source_size"))
    epochs = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size") + 1e-9)).otherwise(0)
    targets = T.saved(
        source_targets(sizes, weights, max_epochs)
        .withColumn("epochs", epochs.cast("long"))
        .withColumn("budget", F.greatest(F.lit(0.0), F.col("target") - F.col("epochs") * F.col("source_size")))
    )
    celled = keys.where("size > 0").withColumn("cell", F.floor(F.log2("draw") * CELLS_PER_OCTAVE))
    upto = Window.partitionBy("source").orderBy("cell").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    cells = celled.groupBy("source", "cell").agg(F.sum("size").alias("words")).withColumn("sum", F.sum("words").over(upto))
    last_cell = T.saved(
        T.join_groups(cells, targets.select("source", "budget"), ["source"], "inner")
        .where((F.col("budget") > 0) & (F.col("sum") >= F.col("budget")))
        .groupBy("source")
        .agg(F.min_by(F.struct("cell", (F.col("budget") - F.col("sum") + F.col("words")).alias("left")), "cell").alias("c"))
        .select("source", F.col("c.cell").alias("cell"), F.col("c.left").alias("left"))
    )
    upto_key = Window.partitionBy("source").orderBy("draw").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    cuts = T.saved(
        T.join_groups(celled, last_cell, ["source", "cell"], "inner")
        .groupBy("source", "draw", "left")
        .agg(F.sum("size").alias("words"))
        .withColumn("before", F.sum("words").over(upto_key) - F.col("words"))
        .where(F.col("before") < F.col("left"))
        .groupBy("source")
        .agg(F.max_by(F.struct(F.col("draw").alias("cut"), F.least(F.lit(1.0), (F.col("left") - F.col("before")) / F.col("words")).alias("cut_share")), "draw").alias("c"))
        .select("source", "c.cut", "c.cut_share")
    )
    return T.saved(T.join_groups(targets.drop("budget"), cuts, ["source"]))


def _taken(whole: bool) -> Column:
    share = F.round("cut_share") if whole else F.col("cut_share")
    part = F.when(F.col("draw") < F.col("cut"), F.col("size")).when(F.col("draw") == F.col("cut"), F.round(F.col("size") * share)).otherwise(0)
    return (F.col("epochs") * F.col("size") + F.coalesce(part, F.lit(0))).cast("long")


def mixture(
    docs: DataFrame, *, weights: Sequence[float] = (1, 2, 3), max_epochs: int = MAX_EPOCHS, seed: int = 17,
    id_col: str = "doc_id", text_col: str = "text", source_col: str = "source",
) -> DataFrame:
    """How much of each document a mix takes: (doc_id, size, source_size,
    target, taken, source), sizes in words, repeats counted in `taken`.

    The document at which a source's budget ends is taken in part, so each
    source gives its target to the word. A NULL or empty text has size 0 and
    gives nothing; a NULL source is a source of its own. Rows equal in id and
    text draw the same key and are taken alike. Reruns give the same mix.
    Other columns of `docs` are ignored.
    """
    keys = T.saved(drawn(docs, seed, id_col, text_col, source_col).drop("row"))
    return T.join_groups(keys, source_cuts(keys, weights, max_epochs), ["source"]).select(
        "doc_id", "size", "source_size", "target", _taken(whole=False).alias("taken"), "source"
    )


def mixed_documents(
    docs: DataFrame, *, weights: Sequence[float] = (1, 2, 3), max_epochs: int = MAX_EPOCHS, seed: int = 17,
    id_col: str = "doc_id", text_col: str = "text", source_col: str = "source",
) -> DataFrame:
    """The mix itself: the rows of `docs`, with their columns, each as often as
    the mix takes it. Documents stay whole: the one at which a budget ends is
    taken if at least half of it fits. Nulls, ties and repeats are treated as
    in `mixture`."""
    rows = drawn(docs, seed, id_col, text_col, source_col)
    cuts = source_cuts(T.saved(rows.drop("row")), weights, max_epochs)
    times = F.when(F.col("size") > 0, F.col("taken") / F.col("size")).otherwise(0).cast("int")
    return (
        T.join_groups(rows, cuts, ["source"])
        .withColumn("taken", _taken(whole=True))
        .select("row", F.explode(F.array_repeat(F.lit(0), times)).alias("time"))
        .select("row.*")
    )
