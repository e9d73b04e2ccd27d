"""Search-keyword revenue attribution for web hit logs. Paths may be local, or on HDFS, S3 or GCS."""

import logging
import sys
from argparse import ArgumentParser, ArgumentTypeError, Namespace
from collections.abc import Callable, Sequence
from datetime import UTC, date, datetime

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from keytrail.catalog import date_parameters, discover_queries
from keytrail.operators.domains import SuffixRules
from keytrail.operators.engines import DEFAULT_ENGINES, ReferrerParser
from keytrail.operators.repairs import REPAIRS
from keytrail.plans import (
    backfill,
    hit_history,
    keyword_totals,
    notified_runs,
    restatement,
    retention,
)
from keytrail.plans.intake import DropFolder, load_drop_folder
from keytrail.plans.report_job import MalformedProductError, run_report
from keytrail.session import build_session, many_files, materialize
from keytrail.sinks.tab_files import REPORT_NAME
from keytrail.sources.hit_files import BadHeaderError
from keytrail.sources.suffix_list import read_suffix_list
from keytrail.sources.tables import Tables
from keytrail.streaming import purchases, traffic
from keytrail.streaming.arrivals import watch_drop_folder
from keytrail.streaming.base import SearchStream

STREAMS = {
    "last-touch": purchases.LastTouchStream,
    "distinct-orders": purchases.DistinctOrdersStream,
    "abandoned-carts": purchases.AbandonedCartsStream,
    "hourly-traffic": traffic.HourlyTrafficStream,
    "keyword-leaders": traffic.TopKeywordsStream,
    "keyword-spikes": traffic.KeywordSpikesStream,
    "search-visits": traffic.SearchVisitsStream,
}


def main(argv: Sequence[str] | None = None) -> int:
    """Run a command and return the process exit code."""
    options = _build_argument_parser().parse_args(argv)
    if options.command is _list_queries:
        return _list_queries()
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("keytrail").setLevel(logging.INFO)
    try:
        options.command(SparkSession.getActiveSession() or build_session(), options)
    except (
        AnalysisException,
        BadHeaderError,
        FileExistsError,
        FileNotFoundError,
        MalformedProductError,
    ) as error:
        print(f"keytrail: {error}", file=sys.stderr)
        return 1
    return 0


def _run_report(spark: SparkSession, options: Namespace) -> None:
    """Publish a dated keyword report from a tab-separated hit log."""
    result = run_report(
        spark,
        _build_referrer_parser(spark, options),
        options.input,
        options.output,
        options.run_date,
        strict=options.strict,
        multiline=options.multiline,
        repairs=options.repair or (),
        name=options.name,
        parts=options.parts,
    )
    print(f"Report: {result.path}")
    if result.quarantine:
        print(f"Malformed products: {result.quarantine}")


def _run_watch(spark: SparkSession, options: Namespace) -> None:
    """Publish one report for each new hit file in a drop folder."""
    parser = _build_referrer_parser(spark, options)
    drop_folder = DropFolder(spark, options.drop)
    kwargs = {
        "every": options.every,
        "strict": options.strict,
        "reruns": options.reruns,
    }
    with many_files(spark):
        watch_drop_folder(
            spark, parser, drop_folder, options.output, options.progress, **kwargs
        ).awaitTermination()


def _run_load(spark: SparkSession, options: Namespace) -> None:
    """Load the hit files from a drop folder into one Parquet table."""
    load_drop_folder(DropFolder(spark, options.drop), options.output)


def _run_stream(spark: SparkSession, options: Namespace) -> None:
    """Run a streaming job on a folder of incoming Parquet hit files."""
    stream_cls = STREAMS[options.job]
    lookups = (
        [_build_referrer_parser(spark, options)]
        if issubclass(stream_cls, SearchStream)
        else []
    )
    job = stream_cls(spark, options.output, *lookups)
    job.run(options.source, options.every)
    job.result().show()


def _run_notified(spark: SparkSession, options: Namespace) -> None:
    """Run the strict report on each bucket object with an arrival notification, and record the runs in a ledger."""
    notices = Tables(spark, options.tables).arrival_notices
    parser = _build_referrer_parser(spark, options)
    ledger = notified_runs.run_notified_files(
        notices, _read_bucket_objects(spark, options), parser, options.output
    )
    ledger.groupBy("status").count().show()


def _run_backfill(spark: SparkSession, options: Namespace) -> None:
    """Backfill the report for each loaded file."""
    backfill.backfill_reports(
        Tables(spark, options.tables).hits,
        _build_referrer_parser(spark, options),
        options.output,
    )


def _run_totals(spark: SparkSession, options: Namespace) -> None:
    """Add the bucket objects to the running keyword totals."""
    parser = _build_referrer_parser(spark, options)
    print(
        "Days applied:",
        *keyword_totals.apply_files(
            _read_bucket_objects(spark, options), parser, options.output
        ),
    )


def _run_merge(spark: SparkSession, options: Namespace) -> None:
    """Merge the bucket objects into the hit history, which is initialized from the loaded hits."""
    tables = Tables(spark, options.tables)
    hit_history.init_history(tables.hits, options.output)
    hit_history.merge_files(
        _read_bucket_objects(spark, options), options.output
    ).orderBy("hit_date", ascending=False).show()


def _run_expire(spark: SparkSession, options: Namespace) -> None:
    """Roll up expired hit history into keyword totals, and list the folders that can then be deleted."""
    for folder in retention.expire_history(
        spark, _build_referrer_parser(spark, options), options.history, options.before
    ):
        print(folder)


def _run_restate(spark: SparkSession, options: Namespace) -> None:
    """Restate the all-history report, initialized from the loaded hits, to include the bucket objects."""
    parser = _build_referrer_parser(spark, options)
    restatement.init_report(Tables(spark, options.tables).hits, parser, options.output)
    restatement.restate(
        _read_bucket_objects(spark, options), parser, options.output
    ).groupBy("movement").count().show()


def _run_query(spark: SparkSession, options: Namespace) -> None:
    """Run a query on the stored tables, and show the result or write it as a new Parquet table."""
    query = discover_queries()[options.name]
    date_kwargs = (
        dict.fromkeys(date_parameters(query), options.date) if options.date else {}
    )
    result = query(spark, options.tables, **date_kwargs)
    if options.output:
        result.write.parquet(options.output)
    else:
        result.show(truncate=60)


def _list_queries() -> int:
    """Print the name and summary of every query."""
    for name, query in discover_queries().items():
        print(f"{name:32} {query.__doc__.splitlines()[0]}")
    return 0


def _read_bucket_objects(spark: SparkSession, options: Namespace) -> DataFrame:
    if options.files:
        return materialize(DropFolder(spark, options.files).objects(), "listing")
    return Tables(spark, options.tables).hit_files


def _build_referrer_parser(spark: SparkSession, options: Namespace) -> ReferrerParser:
    """Build the parser, resolving each lookup from its CLI option, then the stored tables, then the default."""
    tables = Tables(spark, options.tables) if "tables" in options else None
    engines = dict(options.engine or DEFAULT_ENGINES)
    if not options.engine and tables and tables.has("search_engines"):
        engines = tables.engines.params
    if not options.suffix_list and tables and tables.has("suffix_rules"):
        return ReferrerParser(engines, tables.suffixes)
    return ReferrerParser(
        engines, SuffixRules(read_suffix_list(spark, options.suffix_list))
    )


def _engine(text: str) -> tuple[str, str]:
    domain, _, param = text.partition("=")
    if not domain or not param:
        raise ArgumentTypeError(f"expected DOMAIN=PARAM, got {text!r}")
    return domain, param


def _build_argument_parser() -> ArgumentParser:
    options = {
        "--input": {
            "required": True,
            "help": "a hit file, or a folder or glob of them",
        },
        "--drop": {
            "required": True,
            "help": "the folder under whose input/ the .tsv files arrive",
        },
        "--source": {
            "required": True,
            "help": "the folder that receives Parquet files of hits",
        },
        "--tables": {"required": True, "help": "the folder of the stored tables"},
        "--files": {
            "metavar": "DROP",
            "help": "take the objects from this drop folder, not from the hit_files table",
        },
        "--output": {"required": True, "help": "the folder for the results"},
        "--history": {
            "required": True,
            "help": "the folder in which 'merge' keeps the hit history",
        },
        "--before": {
            "required": True,
            "type": date.fromisoformat,
            "help": "the first day to keep, UTC",
        },
        "--progress": {
            "required": True,
            "help": "the folder in which the job notes how far it has come",
        },
        "--run-date": {
            "type": date.fromisoformat,
            "default": datetime.now(UTC).date(),
            "help": "default: today, UTC",
        },
        "--name": {
            "default": REPORT_NAME,
            "help": "what follows the date in the report's file name",
        },
        "--parts": {
            "action": "store_true",
            "help": "publish a folder of sorted parts instead of one file",
        },
        "--reruns": {
            "action": "store_true",
            "help": "run a file again when it is uploaded again",
        },
        "--multiline": {
            "action": "store_true",
            "help": "quoted fields may hold line breaks",
        },
        "--repair": {
            "choices": REPAIRS,
            "action": "append",
            "help": "repair this in the log first; repeatable",
        },
        "--strict": {
            "action": "store_true",
            "help": "publish no report in which a credited product is malformed",
        },
        "--every": {
            "metavar": "INTERVAL",
            "help": "keep running, such as '1 minute'; default: stop when caught up",
        },
        "--engine": {
            "type": _engine,
            "action": "append",
            "metavar": "DOMAIN=PARAM",
            "help": "one engine; repeatable",
        },
        "--suffix-list": {
            "help": "a public suffix list file; default: the copy that ships with Spark"
        },
    }
    lookup_flags = ("--engine", "--suffix-list")
    parser = ArgumentParser(prog="keytrail", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")

    def add_command(
        name: str, command: Callable[[SparkSession, Namespace], None], *flags: str
    ) -> ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=command.__doc__, description=command.__doc__
        )
        subparser.set_defaults(command=command)
        for flag in flags:
            subparser.add_argument(flag, **options[flag])
        return subparser

    input_flags = ("--input", "--multiline", "--repair")
    add_command(
        "report",
        _run_report,
        *input_flags,
        "--output",
        "--run-date",
        "--name",
        "--parts",
        "--strict",
        *lookup_flags,
    )
    add_command(
        "watch",
        _run_watch,
        "--drop",
        "--output",
        "--progress",
        "--every",
        "--strict",
        "--reruns",
        *lookup_flags,
    )
    add_command("load", _run_load, "--drop", "--output")
    add_command(
        "stream", _run_stream, "--source", "--output", "--every", *lookup_flags
    ).add_argument("job", choices=STREAMS)
    add_command(
        "notified", _run_notified, "--tables", "--files", "--output", *lookup_flags
    )
    add_command("backfill", _run_backfill, "--tables", "--output", *lookup_flags)
    add_command("totals", _run_totals, "--tables", "--files", "--output", *lookup_flags)
    add_command("merge", _run_merge, "--tables", "--files", "--output")
    add_command("expire", _run_expire, "--history", "--before", *lookup_flags)
    add_command(
        "restate", _run_restate, "--tables", "--files", "--output", *lookup_flags
    )
    query_parser = add_command("query", _run_query, "--tables")
    query_parser.add_argument(
        "name",
        choices=discover_queries(),
        metavar="NAME",
        help="see 'keytrail queries'",
    )
    query_parser.add_argument(
        "--output", help="write the result here instead of showing its first rows"
    )
    query_parser.add_argument(
        "--date",
        type=date.fromisoformat,
        help="the run date, or the cut-off for learning or expiry",
    )
    subparsers.add_parser("queries", help=_list_queries.__doc__).set_defaults(
        command=_list_queries
    )
    return parser
