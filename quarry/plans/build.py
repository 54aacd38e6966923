"""The full build: dump → filtered checkpoint → names → people, locations and
events tables, as six restartable steps.

Each step writes into a fresh folder and publishes it when Spark has
committed the write (see `quarry.sources.storage`). A full build skips the
steps whose current output was made from the same inputs and settings, and
what a stopped run left unpublished is never read, so a build stopped at any
point and started again produces the same tables as one uninterrupted run. A
single step always runs and replaces its output.
"""

from __future__ import annotations

import hashlib
import json
import logging
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, field
from functools import reduce

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from quarry.functions import terms as T
from quarry.operators.domain import DOMAIN_COLUMNS, attach_names, domain_facts
from quarry.operators.events import EVENT_COLUMNS, build_events, event_order
from quarry.operators.filters import exclude_raw_lines
from quarry.operators.names import build_names
from quarry.sources import lists as L
from quarry.sources import storage
from quarry.operators.order import number_rows
from quarry.sources.dump import join_lines, read_lines, read_text_lines, split_lines, write_text
from quarry.sources.tables import (
    EVENTS_SCHEMA,
    NAMES_SCHEMA,
    read_names,
    read_table,
    write_names,
    write_sorted_table,
    write_table,
)

log = logging.getLogger("quarry.build")

FILTERED = "filtered"
FILTERED_TEXT = "filtered_text"
NAMES = "names"
PEOPLE = "people"
LOCATIONS = "locations"
EVENTS_UNSORTED = "events_unsorted"
EVENTS = "events"

STEPS = {1: FILTERED, 2: NAMES, 3: PEOPLE, 4: LOCATIONS, 5: EVENTS_UNSORTED, 6: EVENTS}
_NEEDS = {
    FILTERED: [],
    FILTERED_TEXT: [FILTERED],
    NAMES: [FILTERED],
    PEOPLE: [FILTERED, NAMES],
    LOCATIONS: [FILTERED, NAMES],
    EVENTS_UNSORTED: [FILTERED, NAMES],
    EVENTS: [EVENTS_UNSORTED],
}

FILTERED_SCHEMA = "pos BIGINT, s STRING, p STRING, o STRING, tail STRING"


@dataclass
class BuildConfig:
    """Inputs and settings of a build.

    `dump` is a Parquet table of lines (pos, value), or text files (gzip or
    plain) when `dump_format` is "text"; `lists` the predicate list table, or
    a folder of text files `people`, `locations`, `dates` and `exclude` (with
    any extension) when `lists_format` is "text"; `root` the folder that
    receives every output.
    """

    dump: str
    lists: str
    root: str
    namespace: str = T.NAMESPACE
    title_predicate: str = T.TITLE_PREDICATE
    english_only: bool = True
    max_chars: int = T.MAX_CHARS
    dump_format: str = "parquet"
    lists_format: str = "parquet"
    metrics: dict = field(default_factory=dict)
    _entries: dict = field(default_factory=dict)
    _dump_state: list = field(default_factory=list)

    def path(self, output: str) -> str:
        """The place of an output, which holds its versions."""
        return f"{self.root.rstrip('/')}/{output}"

    def dump_state(self, spark: SparkSession) -> str:
        """What the dump's files look like, listed once per build."""
        if not self._dump_state:
            self._dump_state.append(storage.fingerprint(spark, self.dump))
        return self._dump_state[0]

    def entries(self, spark: SparkSession, list_name: str) -> list[str]:
        """The clean entries of one predicate list, read once per build."""
        if not self._entries:
            read = L.read_list_files if self.lists_format == "text" else L.read_lists
            self._entries.update(L.all_entries(read(spark, self.lists)))
            self._entries.setdefault("", [])
        return self._entries.get(list_name, [])


def output_path(spark: SparkSession, cfg: BuildConfig, output: str) -> str:
    """The folder of an output's current version; a missing output is an error."""
    found = storage.current(spark, cfg.path(output))
    if found is None:
        raise FileNotFoundError(f"{output!r} is missing or unfinished in {cfg.root}")
    return found.folder


def made_from(spark: SparkSession, cfg: BuildConfig, output: str, as_stored: bool = False) -> str:
    """A digest of the inputs and settings that decide an output's content.

    The steps before count as they would be made now or, with `as_stored`, as
    their current versions were made; a single step may read an older one.
    """
    lists = {PEOPLE: L.PEOPLE, LOCATIONS: L.LOCATIONS, EVENTS_UNSORTED: L.DATES, FILTERED: L.EXCLUDE}
    parts: list = [output, cfg.entries(spark, lists[output]) if output in lists else None]
    if output == FILTERED:
        parts += [cfg.dump_format, cfg.dump_state(spark)]
    elif output == NAMES:
        parts += [cfg.namespace, cfg.title_predicate]
    elif output in (PEOPLE, LOCATIONS, EVENTS_UNSORTED):
        parts += [cfg.namespace, *([cfg.english_only, cfg.max_chars] if output != EVENTS_UNSORTED else [])]
    for needed in _NEEDS[output]:
        parts.append(storage.current(spark, cfg.path(needed)).made_from if as_stored else made_from(spark, cfg, needed))
    return hashlib.sha256(json.dumps(parts).encode()).hexdigest()


def is_current(spark: SparkSession, cfg: BuildConfig, output: str) -> bool:
    """Whether an output is finished and made from the present inputs and settings."""
    found = storage.current(spark, cfg.path(output))
    return found is not None and found.made_from == made_from(spark, cfg, output)


def filtered_triples(spark: SparkSession, cfg: BuildConfig) -> DataFrame:
    """Triples (pos, s, p, o) from the filtered checkpoint."""
    return read_table(spark, output_path(spark, cfg, FILTERED), FILTERED_SCHEMA).where(F.col("s").isNotNull()).select("pos", "s", "p", "o")


def _write_filtered(spark: SparkSession, cfg: BuildConfig, target: str) -> None:
    deny = cfg.entries(spark, L.EXCLUDE)
    if cfg.dump_format == "text":
        lines = number_rows(read_text_lines(spark, cfg.dump), "order", "pos").select("pos", "value")
    else:
        lines = read_lines(spark, cfg.dump)
    kept, obs = _counted(split_lines(exclude_raw_lines(lines, deny)), FILTERED)
    # Sorting each task's rows by predicate keeps row-group statistics on p
    # tight, so the later steps' predicate filters skip most row groups; no
    # shuffle is involved, so a dominant predicate cannot skew a task.
    write_table(kept.sortWithinPartitions("p", "pos"), target)
    cfg.metrics[FILTERED] = obs.get


def _write_domain(spark: SparkSession, cfg: BuildConfig, output: str, target: str) -> None:
    prefixes = cfg.entries(spark, L.PEOPLE if output == PEOPLE else L.LOCATIONS)
    names = read_names(spark, output_path(spark, cfg, NAMES))
    facts = domain_facts(
        filtered_triples(spark, cfg), prefixes,
        english_only=cfg.english_only, max_chars=cfg.max_chars, namespace=cfg.namespace,
    )
    named = attach_names(facts, names)
    obs = Observation(f"{output}_metrics")
    out = named.observe(obs, F.count(F.lit(1)).alias("rows"), F.count_if("cut").alias("truncated")).select(
        *[T.empty_to_null(F.col(c)).alias(c) for c in DOMAIN_COLUMNS]
    )
    write_table(out, target)
    metrics = obs.get
    cfg.metrics[output] = metrics
    log.info("%s: %d rows, %d objects cut to %d characters", output, metrics["rows"], metrics["truncated"], cfg.max_chars)


def _write_events_unsorted(spark: SparkSession, cfg: BuildConfig, target: str) -> None:
    dates = L.bracketed(cfg.entries(spark, L.DATES))
    names = read_names(spark, output_path(spark, cfg, NAMES))
    events, obs = _counted(build_events(filtered_triples(spark, cfg), names, dates, cfg.namespace), EVENTS_UNSORTED)
    write_table(events, target)
    cfg.metrics[EVENTS_UNSORTED] = obs.get


def _write_events_sorted(spark: SparkSession, cfg: BuildConfig, target: str) -> None:
    unsorted = read_table(spark, output_path(spark, cfg, EVENTS_UNSORTED), EVENTS_SCHEMA).select(*EVENT_COLUMNS)
    obs = Observation(f"{EVENTS}_metrics")
    write_sorted_table(unsorted, target, event_order(), observation=obs)
    cfg.metrics[EVENTS] = obs.get


def _write_names(spark: SparkSession, cfg: BuildConfig, target: str) -> None:
    names, obs = _counted(build_names(filtered_triples(spark, cfg), cfg.namespace, cfg.title_predicate), NAMES)
    write_names(names, target)
    cfg.metrics[NAMES] = obs.get


def _counted(df: DataFrame, output: str) -> tuple[DataFrame, Observation]:
    """`df` with a row counter that the write fills in, so a step's row
    count needs no second pass over its output."""
    obs = Observation(f"{output}_metrics")
    return df.observe(obs, F.count(F.lit(1)).alias("rows")), obs


def export_filtered_text(spark: SparkSession, cfg: BuildConfig, target: str) -> None:
    """The filtered dump's lines, unchanged and in pos order, as gzip text."""
    write_text(join_lines(read_table(spark, output_path(spark, cfg, FILTERED), FILTERED_SCHEMA)), target)


_WRITERS = {
    FILTERED: _write_filtered,
    FILTERED_TEXT: export_filtered_text,
    NAMES: _write_names,
    PEOPLE: lambda spark, cfg, target: _write_domain(spark, cfg, PEOPLE, target),
    LOCATIONS: lambda spark, cfg, target: _write_domain(spark, cfg, LOCATIONS, target),
    EVENTS_UNSORTED: _write_events_unsorted,
    EVENTS: _write_events_sorted,
}


def run_step(spark: SparkSession, cfg: BuildConfig, output: str, rerun: bool = False) -> bool:
    """Write one output, unless it is current already and `rerun` is not set.

    Returns True when it was written in this call; it then replaces the version
    before. Missing inputs are an error raised before anything is written.
    """
    if not rerun and is_current(spark, cfg, output):
        log.info("%s: complete, skipped", output)
        return False
    for needed in _NEEDS[output]:
        output_path(spark, cfg, needed)
    origin = made_from(spark, cfg, output, as_stored=True)
    target = storage.new_folder(cfg.path(output))
    _WRITERS[output](spark, cfg, target)
    storage.publish(spark, cfg.path(output), target, origin)
    return True


def output_rows(spark: SparkSession, cfg: BuildConfig, output: str) -> int:
    """Rows of a written output: counted during its write in this run, else
    read back."""
    if output in cfg.metrics:
        return int(cfg.metrics[output]["rows"])
    path = output_path(spark, cfg, output)
    if output == NAMES:
        return read_names(spark, path).count()
    return spark.read.parquet(path).count()


def run_single_step(spark: SparkSession, cfg: BuildConfig, step: int | None) -> DataFrame:
    """Run one numbered step (1 to 6), or build everything when `step` is None,
    and report (output, rows) for each table this run wrote.

    A single step runs even if it has run before; its output replaces the old
    one and the other outputs stay as they are. Step 1 also exports the
    filtered dump as text. A single step keeps the names checkpoint, a full
    build retires it at the end.
    """
    if step is None:
        wrote = build_all_steps(spark, cfg)
    else:
        if step not in STEPS:
            raise ValueError(f"unknown step {step!r}; steps are 1 to 6")
        output = STEPS[step]
        run_step(spark, cfg, output, rerun=True)
        if output == FILTERED:
            run_step(spark, cfg, FILTERED_TEXT, rerun=True)
        wrote = {output: output_rows(spark, cfg, output)}
    return spark.createDataFrame(list(wrote.items()), "output STRING, rows BIGINT")


def build_all_steps(spark: SparkSession, cfg: BuildConfig, parallel: bool = True, rerun: bool = False) -> dict[str, int]:
    """Run the six steps and the text export, skipping what is current unless
    `rerun` is set; returns the row count of each table written by this run.
    The names checkpoint is retired at the end, whichever run made it; its
    files are deleted if this run made them.

    The text export and steps 3, 4 and 5 need only the filtered checkpoint and
    the names, so with `parallel` they run as concurrent Spark jobs. Each
    still publishes its own output, so stopping in the middle leaves the same
    restart points.
    """
    wrote: dict[str, int] = {}

    def step(output: str) -> None:
        if run_step(spark, cfg, output, rerun) and output != FILTERED_TEXT:
            wrote[output] = output_rows(spark, cfg, output)

    cfg.entries(spark, L.PEOPLE)  # read the lists once before the threads share them
    step(FILTERED)
    # The unsorted events are only needed to sort them.
    events = EVENTS_UNSORTED if rerun or not is_current(spark, cfg, EVENTS) else EVENTS
    middle = [o for o in (PEOPLE, LOCATIONS, events, FILTERED_TEXT) if rerun or not is_current(spark, cfg, o)]
    if set(middle) - {FILTERED_TEXT}:
        step(NAMES)
    with ThreadPoolExecutor(max_workers=4 if parallel else 1) as pool:
        for future in [pool.submit(step, o) for o in middle]:
            future.result()
    if events == EVENTS_UNSORTED:
        step(EVENTS)
    names = storage.current(spark, cfg.path(NAMES))
    storage.retire(spark, cfg.path(NAMES))
    if names:
        storage.remove_own(spark, names.folder)
    return {o: wrote[o] for o in STEPS.values() if o in wrote}


OUTPUTS = [FILTERED, FILTERED_TEXT, NAMES, PEOPLE, LOCATIONS, EVENTS_UNSORTED, EVENTS]


def clean_up(spark: SparkSession, cfg: BuildConfig) -> list[str]:
    """Free the space of what the outputs no longer need: replaced versions,
    unfinished writes, and the unsorted events once the sorted table exists.

    Every current table stays as it is, and so do files that no build wrote. Only
    folders that this process made are deleted. Returns the others, made by
    earlier runs, which their owner can delete. Don't clean up while another
    build writes to the same root.
    """
    if storage.current(spark, cfg.path(EVENTS)):
        storage.retire(spark, cfg.path(EVENTS_UNSORTED))
    found = [folder for output in OUTPUTS for folder in storage.leftovers(spark, cfg.path(output))]
    return [folder for folder in found if not storage.remove_own(spark, folder)]


def storage_report(spark: SparkSession, cfg: BuildConfig) -> DataFrame:
    """(output, rows, stored) for each table in the build's folder: the rows that
    a reader gets, and those in all its versions, finished or not. Where `stored`
    is larger, a clean-up would free space."""
    parts = []
    for output in (FILTERED, NAMES, PEOPLE, LOCATIONS, EVENTS):
        if storage.current(spark, cfg.path(output)):
            now = output_path(spark, cfg, output)
            every = [now, *storage.leftovers(spark, cfg.path(output))]
            table = spark.read.schema(NAMES_SCHEMA).json(every) if output == NAMES else spark.read.schema(spark.read.parquet(now).schema).parquet(*every)
            rows = table.agg(
                F.count_if(F.col("_metadata.file_path").contains(f"/{now.rsplit('/', 1)[1]}/")).alias("rows"), F.count(F.lit(1)).alias("stored")
            )
            parts.append(rows.select(F.lit(output).alias("output"), "rows", "stored"))
    if not parts:
        return spark.createDataFrame([], "output STRING, rows BIGINT, stored BIGINT")
    return reduce(DataFrame.unionByName, parts)


def row_count_report(spark: SparkSession, cfg: BuildConfig) -> DataFrame:
    """(file, rows) for the people, locations and sorted events tables, read
    back from where they were written."""
    parts = [
        read_table(spark, output_path(spark, cfg, name))
        .agg(F.count(F.lit(1)).cast("bigint").alias("rows"))
        .select(F.lit(name).alias("file"), "rows")
        for name in (PEOPLE, LOCATIONS, EVENTS)
    ]
    return parts[0].unionByName(parts[1]).unionByName(parts[2])


def build_all(spark: SparkSession, cfg: BuildConfig) -> DataFrame:
    """Run (or resume) the whole build and return the row-count report."""
    build_all_steps(spark, cfg)
    return row_count_report(spark, cfg)


def built_tables(spark: SparkSession, cfg: BuildConfig) -> DataFrame:
    """The rows of the three written tables in one frame: (file, date, subject,
    predicate, object, subject_name, object_name), NULL where a table lacks a
    column."""
    columns = ["date", *DOMAIN_COLUMNS]
    tables = [read_table(spark, output_path(spark, cfg, name)).withColumn("file", F.lit(name)) for name in (PEOPLE, LOCATIONS, EVENTS)]
    people, locations, events = (
        t.select("file", *[F.col(c) if c in t.columns else F.lit(None).cast("string").alias(c) for c in columns]) for t in tables
    )
    return people.unionByName(locations).unionByName(events)


def refresh(spark: SparkSession, cfg: BuildConfig) -> DataFrame:
    """Bring a finished build up to date with its present dump and lists, and
    return every table row that came or went: the columns of `built_tables` and
    `change`, the row's copies now minus its copies before.

    Readers see each old table until the new one is complete. The changes are
    read from both versions, so use them before a clean-up. If nothing changed,
    no table is written again and there are no rows.
    """
    before = built_tables(spark, cfg)
    if not build_all_steps(spark, cfg):
        return before.withColumn("change", F.lit(0).cast("bigint")).limit(0)
    both = built_tables(spark, cfg).withColumn("copies", F.lit(1)).unionByName(before.withColumn("copies", F.lit(-1)))
    return both.groupBy(*before.columns).agg(F.sum("copies").alias("change")).where("change <> 0")
