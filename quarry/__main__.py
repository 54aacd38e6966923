"""Command line, for spark-submit: build the tables, report on them, and look
things up in the dump.

    spark-submit -m quarry --dump D --lists L --root R [options]   build (see --help)
    spark-submit -m quarry report --root R                         shape of each table
    spark-submit -m quarry facts --root R --subject m.0yq0         stored facts of one subject
    spark-submit -m quarry events --root R [--from 1986-03 --to 1986-04]
    spark-submit -m quarry leftovers --root R                      versions that no reader gets
    spark-submit -m quarry subject|topic|property --dump D IRI     facts in the dump, with names
    spark-submit -m quarry peek --dump D [--start N]               26 lines of the dump

Tables are printed as JSON, a row per line. The exit status is 1 when something fails.
"""

from __future__ import annotations

import argparse
import json
import logging
import sys

from pyspark.sql import DataFrame, SparkSession

from quarry.functions import terms as T
from quarry.operators.lookup import named_facts
from quarry.operators.order import number_rows, peek_lines, random_start
from quarry.plans import reports
from quarry.plans.build import OUTPUTS, BuildConfig, build_all_steps, run_single_step
from quarry.sources import storage
from quarry.sources.dump import parse_triples, read_lines, read_text_lines

LOOKUPS = ("subject", "topic", "property")


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="quarry", description="Build people, locations and events tables from a dump.")
    parser.add_argument("--dump", required=True, help="Parquet lines table (pos, value), or text files with --text")
    parser.add_argument("--lists", required=True, help="predicate list table (list_name, line_no, entry), or a folder of text files with --text-lists")
    parser.add_argument("--root", required=True, help="folder that receives every output")
    parser.add_argument("--step", type=int, default=None, help="run only this step (1 to 6), also if it has run before")
    parser.add_argument("--rerun", action="store_true", help="build everything anew, also what is up to date")
    parser.add_argument("--text", action="store_true", help="the dump is text (gzip or plain), one line per row")
    parser.add_argument("--text-lists", action="store_true", help="the lists are text files people, locations, dates and exclude")
    parser.add_argument("--namespace", default=T.NAMESPACE, help="start of the IRIs that become bare ids")
    parser.add_argument("--title-predicate", default=T.TITLE_PREDICATE, help="predicate of titles, with angle brackets")
    parser.add_argument("--max-chars", type=int, default=T.MAX_CHARS, help="longest literal, in characters")
    parser.add_argument("--all-languages", action="store_true", help="keep literals in every language")
    return parser


def _query_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="quarry")
    commands = parser.add_subparsers(dest="command", required=True)
    for name, text in (("report", "shape, name coverage and commonest predicates of each table"), ("facts", "stored facts of one subject"),
                       ("events", "stored events of a date range"), ("leftovers", "replaced and unfinished versions, to delete by hand")):
        command = commands.add_parser(name, help=text)
        command.add_argument("--root", required=True, help="folder of a finished build")
        if name == "facts":
            command.add_argument("--subject", required=True, help="an id, such as m.0yq0")
            command.add_argument("--table", default="people", choices=["people", "locations"])
        if name == "events":
            command.add_argument("--from", dest="lo", default=reports.MARCH_1986[0], help="first date, as text")
            command.add_argument("--to", dest="hi", default=reports.MARCH_1986[1], help="date after the last one")
            command.add_argument("--named-only", action="store_true", help="only events whose subject has a name")
    for name in (*LOOKUPS, "peek"):
        command = commands.add_parser(name, help="26 lines of the dump" if name == "peek" else f"facts of the dump by {name}")
        command.add_argument("--dump", required=True, help="Parquet lines table (pos, value), or text files with --text")
        command.add_argument("--text", action="store_true", help="the dump is text (gzip or plain)")
        if name == "peek":
            command.add_argument("--start", type=int, default=None, help="first line; drawn below 1,000,000 if not given")
        else:
            command.add_argument("iri", help="a full IRI without brackets")
            command.add_argument("--namespace", default=T.NAMESPACE, help="start of the IRIs that become bare ids")
            command.add_argument("--title-predicate", default=T.TITLE_PREDICATE, help="predicate of titles, with angle brackets")
    return parser


def _answer(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    if args.command == "report":
        return reports.build_report(spark, args.root)
    if args.command == "facts":
        return reports.subject_facts(spark, args.root, args.subject, args.table)
    if args.command == "events":
        return reports.events_in_range(spark, args.root, args.lo, args.hi, args.named_only)
    if args.command == "leftovers":
        found = [(folder,) for output in OUTPUTS for folder in storage.leftovers(spark, f"{args.root.rstrip('/')}/{output}")]
        return spark.createDataFrame(found, "folder STRING")
    lines = number_rows(read_text_lines(spark, args.dump), "order", "pos").select("pos", "value") if args.text else read_lines(spark, args.dump)
    if args.command == "peek":
        return peek_lines(lines, args.start or random_start()).orderBy("line_no")
    terms = spark.createDataFrame([(1, args.command, args.iri)], "term_id BIGINT, kind STRING, term STRING")
    return named_facts(parse_triples(lines), terms, args.namespace, args.title_predicate).drop("term_id").orderBy("pos")


def _build(spark: SparkSession, args: argparse.Namespace) -> None:
    cfg = BuildConfig(
        dump=args.dump, lists=args.lists, root=args.root,
        english_only=not args.all_languages, dump_format="text" if args.text else "parquet",
        lists_format="text" if args.text_lists else "parquet",
        namespace=args.namespace, title_predicate=args.title_predicate, max_chars=args.max_chars,
    )
    if args.rerun and args.step is None:
        wrote = build_all_steps(spark, cfg, rerun=True)
    else:
        wrote = dict(map(tuple, run_single_step(spark, cfg, args.step).collect()))
    for output, rows in wrote.items():
        print(f"{output}\t{rows}")


def main(argv: list[str] | None = None) -> int:
    argv = sys.argv[1:] if argv is None else argv
    asks = bool(argv) and not argv[0].startswith("-")
    args = (_query_parser() if asks else _build_parser()).parse_args(argv)
    logging.basicConfig(level=logging.INFO, format="%(asctime)s %(name)s %(message)s")
    spark = SparkSession.builder.appName("quarry").getOrCreate()
    try:
        if asks:
            for row in _answer(spark, args).toLocalIterator():
                print(json.dumps(row.asDict(recursive=True), ensure_ascii=False))
        else:
            _build(spark, args)
    except Exception:
        logging.getLogger("quarry").exception("%s failed", args.command if asks else "build")
        return 1
    finally:
        spark.stop()
    return 0


if __name__ == "__main__":
    sys.exit(main())
