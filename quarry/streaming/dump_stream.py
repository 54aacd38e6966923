"""Building the tables while the dump arrives as a stream.

The dump lands as Parquet files of lines (pos, value) in a landing folder,
in batches of any size. Each job here is a Structured Streaming query with
its own checkpoint folder, so it can stop at any point and resume where its
last committed batch ended:

* Triples and domain/event facts go to the Parquet file sink, whose commit
  log makes every batch land exactly once.
* The names dictionary and the predicate histogram are streaming
  aggregations kept in the state store; each batch appends the groups it
  changed to an update log. Reading takes, per group, the smallest-pos title
  or the latest count, so a batch replayed after a stop changes nothing.
* Names are attached when the facts are read, from the dictionary as it
  stands then, so a title that arrives after the facts naming it is never
  missed; `publish_domain_table` and `publish_events_table` write the named
  table as a finished table whenever a current copy is wanted.

Every query runs with the available-now trigger: it processes what has
landed, in bounded batches, and stops; running it again picks up new files.
With `wait=False` a job returns its running query, so several jobs over the
same landing folder run side by side (`wait_all` joins them).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from quarry.functions import terms as T
from quarry.operators import domain as D
from quarry.operators import events as E
from quarry.operators import filters as FL
from quarry.operators import names as N
from quarry.operators import profile as P
from quarry.session import shared_dir
from quarry.sources.dump import LINES_SCHEMA, parse_triples
from quarry.sources.tables import write_table

TRIPLES_SCHEMA = "pos BIGINT, s STRING, p STRING, o STRING"


def dump_stream(spark: SparkSession, landing: str, files_per_batch: int | None = None) -> DataFrame:
    """The landing folder as a stream of lines (pos, value)."""
    reader = spark.readStream.schema(LINES_SCHEMA)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(landing)


def wait_all(*queries: StreamingQuery) -> None:
    """Wait until every query has processed what had landed when it
    started; raise the first failure."""
    for query in queries:
        query.awaitTermination()
    for query in queries:
        if query.exception() is not None:
            raise query.exception()


def _run(query: StreamingQuery, wait: bool) -> StreamingQuery:
    if wait:
        wait_all(query)
    return query


def _to_files(df: DataFrame, out: str, checkpoint: str, name: str, wait: bool) -> StreamingQuery:
    return _run(
        df.writeStream.format("parquet")
        .option("checkpointLocation", checkpoint)
        .option("compression", "zstd")
        .queryName(name)
        .outputMode("append")
        .trigger(availableNow=True)
        .start(out),
        wait,
    )


def _append_updates(df: DataFrame, out: str, checkpoint: str, name: str, wait: bool) -> StreamingQuery:
    def write_batch(batch: DataFrame, batch_id: int) -> None:
        batch.withColumn("batch_id", F.lit(batch_id).cast("bigint")).write.mode("append").parquet(out)

    return _run(
        df.writeStream.foreachBatch(write_batch)
        .option("checkpointLocation", checkpoint)
        .queryName(name)
        .outputMode("update")
        .trigger(availableNow=True)
        .start(),
        wait,
    )


# ---------------------------------------------------------------- triples checkpoint

def land_triples(
    spark: SparkSession, landing: str, deny: Sequence[str], out: str, checkpoint: str, files_per_batch: int | None = None,
    wait: bool = True,
) -> StreamingQuery:
    """Parse the streamed lines, drop denied predicates, and append the
    triples (pos, s, p, o) to a Parquet checkpoint."""
    triples = FL.exclude_predicates(parse_triples(dump_stream(spark, landing, files_per_batch)), deny)
    return _to_files(triples, out, checkpoint, "land_triples", wait)


def read_landed_triples(spark: SparkSession, out: str) -> DataFrame:
    return spark.read.schema(TRIPLES_SCHEMA).parquet(out)


# ---------------------------------------------------------------- names dictionary

def track_first_titles(
    spark: SparkSession, landing: str, out: str, checkpoint: str, files_per_batch: int | None = None,
    namespace: str = T.NAMESPACE, title_predicate: str = T.TITLE_PREDICATE, wait: bool = True,
) -> StreamingQuery:
    """Keep the first valid title per id in the state store; append each
    batch's changed ids (id, pos, title) to an update log."""
    triples = parse_triples(dump_stream(spark, landing, files_per_batch))
    valid = N.title_lines(triples, namespace, title_predicate).where("valid")
    first = valid.groupBy("id").agg(F.min_by(F.struct("pos", "o"), F.col("pos")).alias("_first")).select(
        "id", F.col("_first.pos").alias("pos"), T.literal_text(F.col("_first.o")).alias("title")
    )
    return _append_updates(first, out, checkpoint, "track_first_titles", wait)


def read_stream_names(spark: SparkSession, out: str) -> DataFrame:
    """The dictionary (id, name) from the update log: per id the title with
    the smallest pos, decoded."""
    log = spark.read.schema("id STRING, pos BIGINT, title STRING, batch_id BIGINT").parquet(out)
    first = log.groupBy("id").agg(F.min_by("title", "pos").alias("title"))
    decoded = T.decode_title_column(first, "title", "_decoded")
    return decoded.select("id", T.empty_to_null(F.col("_decoded")).alias("name"))


# ---------------------------------------------------------------- predicate histogram

def track_predicate_histogram(
    spark: SparkSession, landing: str, out: str, checkpoint: str, files_per_batch: int | None = None,
    wait: bool = True,
) -> StreamingQuery:
    """Running line counts per second white-space field, kept in the state
    store; each batch appends the counts it changed."""
    counts = P.predicate_histogram(dump_stream(spark, landing, files_per_batch))
    return _append_updates(counts, out, checkpoint, "track_predicate_histogram", wait)


def read_stream_histogram(spark: SparkSession, out: str) -> DataFrame:
    """(predicate, n): the latest count of each predicate."""
    log = spark.read.schema("predicate STRING, n BIGINT, batch_id BIGINT").parquet(out)
    return log.groupBy("predicate").agg(F.max_by("n", "batch_id").alias("n"))


# ---------------------------------------------------------------- facts with late names

def land_domain_facts(
    spark: SparkSession, landing: str, prefixes: Sequence[str], out: str, checkpoint: str,
    files_per_batch: int | None = None, english_only: bool = True, max_chars: int = T.MAX_CHARS,
    wait: bool = True,
) -> StreamingQuery:
    """Append cleaned domain facts (pos, subject, predicate, object,
    entity_id, cut) to a Parquet table."""
    triples = parse_triples(dump_stream(spark, landing, files_per_batch))
    facts = D.domain_facts(triples, prefixes, english_only=english_only, max_chars=max_chars)
    return _to_files(facts, out, checkpoint, "land_domain_facts", wait)


def read_stream_domain(spark: SparkSession, facts_out: str, names: DataFrame) -> DataFrame:
    """The domain table from the landed facts, named with `names` as it
    stands now."""
    facts = spark.read.schema(
        "pos BIGINT, subject STRING, predicate STRING, object STRING, entity_id STRING, cut BOOLEAN"
    ).parquet(facts_out)
    return D.name_facts(facts, names)


def land_event_facts(
    spark: SparkSession, landing: str, date_predicates: Sequence[str], out: str, checkpoint: str,
    files_per_batch: int | None = None, namespace: str = T.NAMESPACE, wait: bool = True,
) -> StreamingQuery:
    """Append date facts (pos, date, subject, predicate) to a Parquet table."""
    triples = parse_triples(dump_stream(spark, landing, files_per_batch))
    dated = E.extract_dates(triples, date_predicates).select(
        "pos",
        T.empty_to_null(F.col("date")).alias("date"),
        T.compact(F.col("s"), namespace).alias("subject"),
        T.compact(F.col("p"), namespace).alias("predicate"),
    )
    return _to_files(dated, out, checkpoint, "land_event_facts", wait)


def read_stream_events(spark: SparkSession, facts_out: str, names: DataFrame) -> DataFrame:
    """The events table from the landed date facts, named with `names`."""
    dated = spark.read.schema("pos BIGINT, date STRING, subject STRING, predicate STRING").parquet(facts_out)
    named = N.attach_name(dated, "subject", names, "subject_name")
    return named.select(*[T.empty_to_null(F.col(c)).alias(c) for c in E.EVENT_COLUMNS])


def _saved_names(spark: SparkSession, titles_out: str) -> DataFrame:
    """The dictionary as it stands, computed once for its size check and joins."""
    shared_dir(spark)
    return read_stream_names(spark, titles_out).checkpoint()


def publish_domain_table(spark: SparkSession, facts_out: str, titles_out: str, out: str) -> None:
    """Write the domain table, named with the dictionary as it stands, as a
    finished ZSTD Parquet table in the new folder `out`."""
    write_table(read_stream_domain(spark, facts_out, _saved_names(spark, titles_out)), out)


def publish_events_table(spark: SparkSession, facts_out: str, titles_out: str, out: str) -> None:
    """Write the events table, named with the dictionary as it stands, as a
    finished ZSTD Parquet table in the new folder `out`."""
    write_table(read_stream_events(spark, facts_out, _saved_names(spark, titles_out)), out)
