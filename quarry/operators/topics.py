"""What the whole graph says about its topics: the schema of each type, how
well known a topic is, and an index of the words in topic names."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.functions import terms as T
from quarry.operators.joins import skew_safe_lookup
from quarry.operators.names import attach_name
from quarry.session import shared_dir

TYPE_OF = "type.object.type"
LABEL = "type.object.name"
ENTITY = r"^[mg]\."
DAMPING = 0.85
# The largest relative error of a PageRank before scores are scaled to sum 1.
RANK_ERROR = 0.0004
# Rounds of PageRank whose results are saved in one go.
ROUNDS_PER_SAVE = 3
# Every ASCII character that is neither a letter nor a digit ends a word.
_BETWEEN_WORDS = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"


def _facts(triples: DataFrame) -> DataFrame:
    return triples.select(*[T.trimmed(F.col(c)).alias(c) for c in ("s", "p", "o")])


def type_schema(triples: DataFrame, namespace: str = T.NAMESPACE) -> DataFrame:
    """(type, predicate, topics, having, several, targets): for each type and
    each property of its topics, the number of topics, how many have the
    property, how many have more than one value for it, and the types of the
    values. Repeated lines don't count.

    Values are counted per subject and property before types are attached, so
    a value that very many lines share meets a lookup made for hot keys.
    """
    shared_dir(triples.sparkSession)
    facts = _facts(triples)
    is_type = (T.entity_id(F.col("p"), namespace) == TYPE_OF) & T.entity_id(F.col("o"), namespace).isNotNull()
    typed = facts.where(is_type).groupBy("s").agg(F.collect_set(T.entity_id(F.col("o"), namespace)).alias("types")).checkpoint()

    values = facts.distinct().withColumn("value", F.when(~F.col("o").startswith('"'), F.col("o")))
    values = skew_safe_lookup(values, "value", typed.select(F.col("s").alias("id"), F.col("types").alias("targets")), "id", ["targets"])
    had = values.groupBy("s", "p").agg((F.count(F.lit(1)) > 1).alias("several"), F.array_distinct(F.flatten(F.collect_set("targets"))).alias("targets"))
    # One row without a target counts the topic, the others carry the targets.
    each = had.join(typed, "s").select(F.explode("types").alias("type"), "p", "several", "targets")
    each = each.select("type", "p", "several", F.explode(F.concat(F.array(F.lit(None).cast("string")), "targets")).alias("target"))
    counts = each.groupBy("type", "p", "target").agg(F.count(F.lit(1)).alias("n"), F.count_if("several").alias("m"))
    all_topics = F.col("target").isNull()
    schema = counts.groupBy("type", "p").agg(
        F.max(F.when(all_topics, F.col("n"))).alias("having"),
        F.max(F.when(all_topics, F.col("m"))).alias("several"),
        F.array_sort(F.collect_set("target")).alias("targets"),
    )
    topics = typed.select(F.explode("types").alias("type")).groupBy("type").agg(F.count(F.lit(1)).alias("topics"))
    return schema.join(topics, "type").select("type", F.col("p").alias("predicate"), "topics", "having", "several", "targets")


def topic_links(triples: DataFrame, namespace: str = T.NAMESPACE) -> DataFrame:
    """(a, b) for each pair of different entities of which the first points at the second."""
    found = triples.select(T.entity_id(F.col("s"), namespace).alias("a"), T.entity_id(F.col("o"), namespace).alias("b"))
    return found.where(F.col("a").rlike(ENTITY) & F.col("b").rlike(ENTITY) & (F.col("a") != F.col("b"))).distinct()


def topic_pagerank(triples: DataFrame, names: DataFrame, namespace: str = T.NAMESPACE) -> DataFrame:
    """(topic, name, score): the PageRank of every entity with a link. Scores sum to 1.

    Topics without outgoing links spread their score evenly, which only scales
    all scores. So every topic starts with 1, each round passes on what the
    last one brought, and the sums are scaled at the end. What a round brings
    goes to zero; once no topic gets more than RANK_ERROR in one, every sum is
    known to be that close to its limit, relative to its size.
    """
    shared_dir(triples.sparkSession)
    links = topic_links(triples, namespace).checkpoint()
    degrees = links.groupBy("a").agg((F.lit(DAMPING) / F.count(F.lit(1))).alias("share"))
    links = links.join(degrees, "a").checkpoint()
    gained = links.select(F.explode(F.array("a", "b")).alias("topic")).distinct().withColumn("gain", F.lit(1.0)).checkpoint()
    scores, most = gained, 1.0
    while most > RANK_ERROR:
        gains = []
        for _ in range(ROUNDS_PER_SAVE):
            gained = links.join(gained.withColumnRenamed("topic", "a"), "a").groupBy(F.col("b").alias("topic")).agg(F.sum(F.col("gain") * F.col("share")).alias("gain"))
            gains.append(gained.withColumn("round", F.lit(len(gains))))
        last = F.col("round") == ROUNDS_PER_SAVE - 1
        brought = gains[0]
        for more in gains[1:]:
            brought = brought.unionByName(more)
        brought = brought.groupBy("topic").agg(F.sum("gain").alias("gain"), F.sum(F.when(last, F.col("gain"))).alias("last")).checkpoint()
        scores = scores.unionByName(brought.select("topic", "gain")).groupBy("topic").agg(F.sum("gain").alias("gain")).checkpoint()
        gained = brought.where("last > 0").select("topic", F.col("last").alias("gain"))
        most = gained.agg(F.max("gain")).first()[0] or 0.0
    total = scores.agg(F.sum("gain")).first()[0]
    return attach_name(scores, "topic", names, "name").select("topic", "name", (F.col("gain") / F.lit(total)).alias("score"))


def topic_search_index(triples: DataFrame, names: DataFrame, namespace: str = T.NAMESPACE) -> DataFrame:
    """(word, topic, name, matches): for each word in a topic's title or labels,
    of any language, the names that hold it. Words are in lower case and end at
    ASCII punctuation and white space. Repeated lines change nothing."""
    labels = triples.where(F.col("p").contains(LABEL)).select(
        T.entity_id(F.col("s"), namespace).alias("topic"), T.entity_id(F.col("p"), namespace).alias("p"), T.trimmed(F.col("o")).alias("o")
    )
    labels = labels.where((F.col("p") == LABEL) & F.col("topic").isNotNull() & T.is_closed_literal(F.col("o")))
    labels = labels.select("topic", T.literal_text(F.col("o")).alias("raw")).distinct()
    labels = T.clean_literal_columns(labels, "raw", "text").select("topic", "text")
    titles = names.where("name IS NOT NULL").select(F.col("id").alias("topic"), F.col("name").alias("text"), "name")
    texts = attach_name(labels, "topic", names, "name").unionByName(titles)
    words = F.array_distinct(F.transform(F.split("text", _BETWEEN_WORDS), F.lower))
    found = texts.select("topic", "name", "text", F.explode(words).alias("word")).where("word <> ''")
    return found.groupBy("word", "topic").agg(F.max("name").alias("name"), F.array_sort(F.collect_set("text")).alias("matches"))
