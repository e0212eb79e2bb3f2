"""Run the jobs over raw message files, and the named queries, from the command line."""

import argparse
import logging
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from plimsoll.jobs import archive, draught, enrichment, inspection, loading, sorting
from plimsoll.jobs.outcome import Outcome
from plimsoll.operators.messages import DRAUGHT_KEYS
from plimsoll.plans import named_queries
from plimsoll.session import build_session
from plimsoll.sources import files
from plimsoll.sources.catalog import Source
from plimsoll.streaming.draught import stream_draught

Command = Callable[[SparkSession, argparse.Namespace], DataFrame | Outcome | None]

_SOURCE_HELP = "a folder of message files, or the files themselves"
_LEDGER_HELP = "folder that records the files taken, so that each is taken once"
_DRAIN_HELP = "with --ledger, take the newest files too"


def main(argv: Sequence[str] | None = None) -> None:
    """Run one command and show the first rows of its result."""
    options = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(levelname)s %(message)s")
    logging.getLogger("plimsoll").setLevel(logging.INFO)
    result = options.command(
        SparkSession.getActiveSession() or build_session(), options
    )
    if result is None:
        print("Nothing is due.")
    else:
        (result.rows if isinstance(result, Outcome) else result).show(
            options.show, truncate=False
        )


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="plimsoll", description=__doc__)
    parser.add_argument(
        "--show",
        type=int,
        default=20,
        metavar="ROWS",
        help="how many result rows to show",
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")

    def add_command(
        name: str, command: Command, output_help: str | None = None
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=command.__doc__, description=command.__doc__
        )
        subparser.set_defaults(command=command)
        if output_help:
            subparser.add_argument("source", nargs="+", help=_SOURCE_HELP)
            subparser.add_argument("--output", required=True, help=output_help)
        return subparser

    extract_parser = add_command(
        "extract-draught", _extract_draught, "folder of the draught table"
    )
    extract_parser.add_argument("--audit", help="path of the audit CSV")
    extract_parser.add_argument("--run-date", help="YYYY-MM-DD; today by default")

    ingest_parser = add_command(
        "ingest-draught", _ingest_draught, "folder of the draught table"
    )
    progress_group = ingest_parser.add_mutually_exclusive_group(required=True)
    progress_group.add_argument(
        "--mark", help="path of the CSV that holds the modification-time mark"
    )
    progress_group.add_argument("--ledger", help=_LEDGER_HELP)
    ingest_parser.add_argument("--drain", action="store_true", help=_DRAIN_HELP)
    ingest_parser.add_argument(
        "--audit", help="with --mark, path of the audit CSV; beside the mark by default"
    )
    ingest_parser.add_argument("--run-date", help="YYYY-MM-DD; today by default")

    stream_parser = add_command("stream-draught", _stream_draught)
    stream_parser.add_argument(
        "folder", help="folder in which finished message files appear"
    )
    stream_parser.add_argument(
        "--output", required=True, help="folder of the draught table"
    )

    enrich_parser = add_command("enrich", _enrich, "folder for the enriched files")
    enrich_parser.add_argument(
        "--weather", required=True, help="Parquet table of forecasts"
    )
    enrich_parser.add_argument("--ledger", help=_LEDGER_HELP)
    enrich_parser.add_argument("--drain", action="store_true", help=_DRAIN_HELP)

    filter_parser = add_command("filter", _filter, "folder for the filtered files")
    filter_parser.add_argument(
        "--keys",
        nargs="+",
        default=DRAUGHT_KEYS,
        help="the keys that a message must carry",
    )

    add_command("copy", _copy, "path pattern, with %%s for the file number")
    add_command("group", _group, "folder of the grouped table")
    for rewrite_parser in (
        add_command("compact", _compact, "path pattern, with %%s for the file number"),
        add_command("sort", _sort, "folder for the sorted files"),
    ):
        rewrite_parser.add_argument(
            "--records-per-file", type=int, default=archive.RECORDS_PER_FILE
        )

    add_command("verify", _verify).add_argument("source", nargs="+", help=_SOURCE_HELP)

    query_parser = add_command("query", _query)
    query_parser.formatter_class = argparse.RawDescriptionHelpFormatter
    query_parser.epilog = "\n".join(
        f"{name:28}{fn.__doc__.splitlines()[0]}" for name, fn in named_queries().items()
    )
    query_parser.add_argument(
        "name",
        choices=named_queries(),
        metavar="NAME",
        help="one of the queries listed below",
    )
    query_parser.add_argument("data_dir", help="folder that holds the Parquet tables")
    query_parser.add_argument(
        "--output", help="new folder to which the whole result is written as Parquet"
    )
    return parser


def _get_source(options: argparse.Namespace) -> Source:
    return options.source[0] if len(options.source) == 1 else options.source


def _extract_draught(spark: SparkSession, options: argparse.Namespace) -> Outcome:
    """Extract the draught reports of the given files."""
    return draught.extract_draught(
        spark, _get_source(options), options.output, options.audit, options.run_date
    )


def _ingest_draught(spark: SparkSession, options: argparse.Namespace) -> Outcome | None:
    """Extract the draught reports of the files that are new since the last run."""
    source = _get_source(options)
    table = options.output
    if options.ledger:
        return draught.ingest_new_files(
            spark, source, table, options.ledger, not options.drain, options.run_date
        )
    audit_path = options.audit or f"{options.mark}.audit.csv"
    return draught.ingest_since_watermark(
        spark, source, table, options.mark, audit_path, options.run_date
    )


def _stream_draught(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Extract the draught reports of the finished files that have appeared since the last start."""
    return stream_draught(spark, options.folder, options.output)


def _enrich(spark: SparkSession, options: argparse.Namespace) -> Outcome:
    """Add weather to the messages that have a position and a time."""
    source = _get_source(options)
    weather = spark.read.parquet(files.qualify_path(options.weather))
    if options.ledger:
        return enrichment.enrich_new_files(
            spark, source, weather, options.output, options.ledger, not options.drain
        )
    return enrichment.enrich_archive(spark, source, weather, options.output)


def _filter(spark: SparkSession, options: argparse.Namespace) -> Outcome:
    """Keep the messages that carry certain keys, by default a draught."""
    return archive.filter_archive(
        spark, _get_source(options), options.output, options.keys
    )


def _copy(spark: SparkSession, options: argparse.Namespace) -> Outcome:
    """Copy files to numbered names."""
    return archive.copy_archive(spark, _get_source(options), options.output)


def _compact(spark: SparkSession, options: argparse.Namespace) -> Outcome:
    """Rewrite uneven files as files of equal record count, in the order of the feed."""
    return archive.compact_archive(
        spark, _get_source(options), options.output, options.records_per_file
    )


def _sort(spark: SparkSession, options: argparse.Namespace) -> Outcome:
    """Rewrite the messages in order of vessel and time."""
    return sorting.sort_archive_by_vessel(
        spark, _get_source(options), options.output, options.records_per_file
    )


def _group(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Store the messages grouped by vessel."""
    return loading.summarize_groups(
        loading.bucket_by_vessel(spark, _get_source(options), options.output).rows
    )


def _verify(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """List the faulty files, with how much of each can be read."""
    return inspection.verify_files(spark, _get_source(options)).filter(
        "fault IS NOT NULL"
    )


def _query(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Run a named query over a data folder."""
    result = named_queries()[options.name](spark, options.data_dir)
    if not options.output:
        return result
    result.write.parquet(files.qualify_path(options.output))
    return spark.read.parquet(files.escape_glob(options.output))
