"""Rebuild conversations from messages that quote each other.

Mail and forum replies carry the text they answer behind ">" marks. The marks
are parsed into quote levels, the quoted passages are normalised and hashed,
and the hashes are joined to the latest earlier messages that said them. That gives
each reply its parent, and the parents give each message its thread and its
depth. The quotes themselves are dropped, since their originals are there.
"""

from __future__ import annotations

import re
from collections import defaultdict

import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quarry.llm import text as T

_QUOTED = re.compile(r"((?:[ \t]?>)*)[ \t]?(.*)", re.DOTALL)
# "On Monday, X wrote:" and the like, the line that announces a quote.
_ANNOUNCES = re.compile(r"\b(wrote|writes|schrieb|a écrit|escribió)\b.*:\s*$", re.IGNORECASE)
# Shorter lines say too little to find their original by.
MIN_LINE_CHARS = 20
# Ranges of ids in which originals are searched.
BLOCKS = 64

_KEYS = "array<struct<kind int, hash long>>"
_PARSED = f"struct<own string, said {_KEYS}, quoted {_KEYS}>"
_KEY_TYPE = pa.list_(pa.struct([("kind", pa.int32()), ("hash", pa.int64())]))


def quote_levels(text: str) -> dict[int, list[str]]:
    """The lines of a message by quote level; level 0 is its own text. A line
    that only announces a deeper quote is left out."""
    lines = [(m[1].count(">"), m[2].rstrip()) for m in map(_QUOTED.fullmatch, text.split("\n"))]
    levels: dict[int, list[str]] = defaultdict(list)
    for i, (level, line) in enumerate(lines):
        following = next((deeper for deeper, other in lines[i + 1 : i + 3] if other), level)
        if not (following > level and _ANNOUNCES.search(line)):
            levels[level].append(line)
    return levels


def _hash(*passages: str) -> int:
    normal = "\0".join(" ".join(p.lower().split()) for p in passages)
    return xxhash.xxh64_intdigest(normal.encode("utf-8", "replace")) - (1 << 63)


def _keys(lines: list[str], context: list[str]) -> list[dict]:
    """How a passage can be recognised, surest first: with what it quoted
    itself, as a whole, by single lines."""
    whole, behind = "\n".join(lines).strip(), "\n".join(context).strip()
    if not whole:
        return []
    single = {_hash(line) for line in lines if len(line) >= MIN_LINE_CHARS}
    return [{"kind": 0, "hash": _hash(whole, behind)}, {"kind": 1, "hash": _hash(whole)}, *({"kind": 2, "hash": h} for h in sorted(single))]


def _parse(texts: pa.Array) -> pa.Array:
    own, said, quoted = [], [], []
    for t in texts:
        levels = quote_levels(t.as_py() or "")
        own.append("\n".join(levels[0]).strip())
        said.append(_keys(levels[0], levels[1]))
        quoted.append(_keys(levels[1], levels[2]))
    return pa.StructArray.from_arrays([pa.array(own, pa.string()), pa.array(said, _KEY_TYPE), pa.array(quoted, _KEY_TYPE)], ["own", "said", "quoted"])


def parents(parsed: DataFrame) -> DataFrame:
    """(id, parent_id) for messages whose quote is found in an earlier message
    of their scope. Of several that say the same, the latest before the reply
    counts. A frequent passage is searched in blocks of ids, so no task holds
    all messages that say it."""
    bounds = parsed.approxQuantile("id", [i / BLOCKS for i in range(1, BLOCKS)], 0.002)
    limits = F.array(*[F.lit(int(b)) for b in sorted(set(bounds))]).cast("array<long>")
    placed = parsed.where("scope IS NOT NULL").withColumn("block", F.size(F.filter(limits, lambda b: b <= F.col("id"))))
    passages = lambda c, said: placed.select("id", "scope", "block", said.alias("said"), F.explode(f"p.{c}").alias("k")).select("id", "scope", "block", "said", "k.kind", "k.hash")
    rows = passages("said", F.col("id")).unionByName(passages("quoted", F.lit(None).cast("long")))
    key = ["scope", "kind", "hash"]
    before = lambda by, order: Window.partitionBy(*by).orderBy(order).rangeBetween(Window.unboundedPreceding, -1)
    blocks = rows.groupBy(*key, "block").agg(F.max("said").alias("last"))
    earlier = blocks.select(*key, "block", F.max("last").over(before(key, "block")).alias("earlier")).where("earlier IS NOT NULL")
    near = rows.withColumn("near", F.max("said").over(before([*key, "block"], "id"))).where("said IS NULL")
    found = near.join(earlier, [*key, "block"], "left").select("id", "kind", F.coalesce("near", "earlier").alias("parent")).where("parent IS NOT NULL")
    return found.groupBy("id").agg((-F.min(F.struct("kind", (-F.col("parent")).alias("p")))["p"]).alias("parent_id"))


def roots(links: DataFrame) -> DataFrame:
    """(id, thread_id, depth) from (id, parent_id), parent_id NULL at the
    start of a thread. Every round doubles how far each message looks up."""
    at = T.saved(links.select("id", F.coalesce("parent_id", "id").alias("top"), F.col("parent_id").isNotNull().cast("int").alias("depth"), F.col("parent_id").isNull().alias("done")))
    while not at.where("NOT done").isEmpty():
        above = at.select(F.col("id").alias("top"), F.col("top").alias("next"), F.col("depth").alias("more"), F.col("done").alias("ended"))
        moved = at.where("NOT done").join(above, "top").select("id", F.col("next").alias("top"), (F.col("depth") + F.col("more")).alias("depth"), F.col("ended").alias("done"))
        at = T.saved(at.where("done").unionByName(moved))
    return at.select("id", F.col("top").alias("thread_id"), "depth")


def conversations(messages: DataFrame, *, id_col: str = "msg_id", text_col: str = "text", scope: Column | None = None) -> DataFrame:
    """(msg_id, parent_id, thread_id, depth, text): every message without its
    quotes, with the message it answers and its place in the thread. Sorted by
    thread_id, depth and msg_id, the rows read in reply order.

    Ids are whole numbers in order of time. `scope` names the mailbox or
    channel within which originals are looked for (default: everywhere); NULL
    finds none. A message that quotes nothing known starts a thread. NULL texts
    are empty; rows without an id are dropped, since nothing can refer to them,
    and of rows that repeat an id one counts. Other columns are ignored.
    """
    named = messages.where(F.col(id_col).isNotNull()).select(
        F.col(id_col).cast("long").alias("id"), (F.lit(0) if scope is None else scope).alias("scope"), F.col(text_col).cast("string").alias("text")
    )
    one_each = named.groupBy("id").agg(F.min(F.struct("text", "scope")).alias("m")).select("id", "m.text", "m.scope")
    parsed = T.saved(one_each.select("id", "scope", F.arrow_udf(_parse, _PARSED)("text").alias("p")))
    links = T.saved(parsed.select("id").join(parents(parsed), "id", "left"))
    own = parsed.select("id", F.col("p.own").alias("text"))
    return own.join(links, "id").join(roots(links), "id").select(F.col("id").alias("msg_id"), "parent_id", "thread_id", "depth", "text")
