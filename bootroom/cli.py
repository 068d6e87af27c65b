"""Clean, load and report on scraped football player statistics."""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence

from pyspark.sql import SparkSession

from bootroom.catalog import discover_queries
from bootroom.plans.cleaning.csv_job import clean_csv
from bootroom.plans.cleaning.deliveries import clean_delivered_files
from bootroom.plans.quality import gates
from bootroom.plans.warehouse import consolidation, loading
from bootroom.session import build_session
from bootroom.sources.delivered_files import load_folder
from bootroom.sources.published import PublishedTable
from bootroom.sources.scratch import write_table
from bootroom.sources.tables import read_player_rows, read_table, stream_table
from bootroom.streaming import ingest, monitoring

_STREAMS = ("players", "updates", "latest", "quality", "alerts")


def _clean_csv(spark: SparkSession, args: argparse.Namespace) -> None:
    """Clean a raw CSV export and write it to a new CSV directory."""
    clean_csv(spark, args.input, args.output, args.single_file)


def _clean_files(spark: SparkSession, args: argparse.Namespace) -> None:
    """Clean a directory of CSV files with differing headers and write one new Parquet table."""
    clean_delivered_files(load_folder(spark, args.input), args.output)


def _quarantine(spark: SparkSession, args: argparse.Namespace) -> None:
    """Split the raw player table into accepted and quarantined rows."""
    gates.write_accepted_and_quarantined(
        read_player_rows(spark, args.data_dir), args.output, args.max_rejected
    )


def _replay(spark: SparkSession, args: argparse.Namespace) -> None:
    """Move quarantined rows with a recoverable id and version to the accepted table."""
    gates.release_recoverable_rows(spark, args.table, args.max_rejected)


def _consolidate(spark: SparkSession, args: argparse.Namespace) -> None:
    """Merge the update feed, the player table and the delivered files cell by cell into a new table."""
    sources = (
        read_table(spark, args.data_dir, name)
        for name in ("player_updates", "player_rows", "player_files")
    )
    write_table(consolidation.consolidate(*sources), args.output)


def _run_quality_gate(spark: SparkSession, args: argparse.Namespace) -> None:
    """Write the deliveries that pass the quality gate and print the result for every delivery."""
    results_df = gates.publish_passing_deliveries(
        read_player_rows(spark, args.data_dir), args.output, args.max_percent
    )
    for result in results_df.orderBy("load_date").toJSON().toLocalIterator():
        print(result)


def _load(spark: SparkSession, args: argparse.Namespace) -> None:
    """Incrementally load the deliveries that are not yet fully loaded into a table."""
    loading.load_new_deliveries(
        read_player_rows(spark, args.data_dir),
        PublishedTable(spark, args.table, "load_date"),
    )


def _publish(spark: SparkSession, args: argparse.Namespace) -> None:
    """Publish one row per player and version, overwriting any republished versions."""
    loading.publish_snapshots(
        read_player_rows(spark, args.data_dir), args.table, args.version
    )


def _merge(spark: SparkSession, args: argparse.Namespace) -> None:
    """Merge the update feed into the table of latest records, creating the table if it does not exist."""
    table = PublishedTable(spark, args.table)
    if not table.exists():
        loading.publish_current_players(
            read_player_rows(spark, args.data_dir), args.table
        )
    loading.merge_updates(table, read_table(spark, args.data_dir, "player_updates"))


def _stream(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run a streaming job on the Parquet files that arrive in a landing directory."""
    raw_df = stream_table(
        spark,
        args.landing_dir,
        "player_rows" if args.job == "players" else "player_updates",
    )
    if args.job == "players":
        query = ingest.clean_stream(raw_df, args.table, args.checkpoint, args.every)
    elif args.job == "updates":
        query = ingest.store_deduplicated_updates(
            raw_df, args.table, args.checkpoint, args.every
        )
    elif args.job == "latest":
        query = ingest.LivePlayers(spark, args.table, args.max_writes).follow(
            raw_df, args.checkpoint, args.every
        )
    elif args.job == "quality":
        query = monitoring.count_daily_quality(
            raw_df, PublishedTable(spark, args.table), args.checkpoint, args.every
        )
    else:
        ratings_df = monitoring.stored_ratings(read_player_rows(spark, args.data_dir))
        query = monitoring.raise_rating_alerts(
            raw_df, ratings_df, args.table, args.checkpoint, every=args.every
        )
    query.awaitTermination()


def _run_query(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run a ready-made query and write its result as a new Parquet table."""
    write_table(discover_queries()[args.query](spark, args.data_dir), args.output)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="bootroom", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True)
    subparsers.add_parser("list", help="List the ready-made queries.")

    def add_command(
        name: str, action: Callable, *positional_args: str
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=action.__doc__, description=action.__doc__
        )
        subparser.set_defaults(action=action)
        for argument in positional_args:
            subparser.add_argument(
                argument, choices=_STREAMS if argument == "job" else None
            )
        return subparser

    add_command("clean-csv", _clean_csv, "input", "output").add_argument(
        "--single-file",
        action="store_true",
        help="write one file, with the records in their input order",
    )
    add_command("clean-files", _clean_files, "input", "output")
    for cmd in (
        add_command("quarantine", _quarantine, "data_dir", "output"),
        add_command("replay", _replay, "table"),
    ):
        cmd.add_argument(
            "--max-rejected",
            type=int,
            default=8,
            help="the most rejected cells of an accepted row",
        )
    add_command("consolidate", _consolidate, "data_dir", "output")
    add_command("gate", _run_quality_gate, "data_dir", "output").add_argument(
        "--max-percent",
        type=int,
        default=20,
        help="the largest share of one column that a delivery may lose",
    )
    add_command("load", _load, "data_dir", "table")
    add_command("publish", _publish, "data_dir", "table").add_argument(
        "--version", help="publish only this version"
    )
    add_command("merge", _merge, "data_dir", "table")
    stream = add_command("stream", _stream, "job", "landing_dir", "table", "checkpoint")
    stream.add_argument(
        "--every",
        help="keep running at this interval, such as '1 minute'; else stop when caught up",
    )
    stream.add_argument(
        "--max-writes",
        type=int,
        default=32,
        help="for 'latest': the batches between compactions",
    )
    stream.add_argument(
        "--data-dir", help="for 'alerts': the folder with the player table"
    )
    add_command("run", _run_query, "query", "data_dir", "output")
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run the command in ``argv``, which defaults to the command-line arguments."""
    parser = _build_parser()
    args = parser.parse_args(argv)
    if args.command == "list":
        print(
            "\n".join(
                f"{name:30}{inspect.getdoc(query).splitlines()[0]}"
                for name, query in discover_queries().items()
            )
        )
    elif args.command == "run" and args.query not in discover_queries():
        parser.error(f"there is no query {args.query!r}; see 'bootroom list'")
    elif args.command == "stream" and args.job == "alerts" and not args.data_dir:
        parser.error("the alerts job needs --data-dir")
    else:
        logging.basicConfig(format="%(levelname)s %(message)s")
        logging.getLogger("bootroom").setLevel(logging.INFO)
        args.action(build_session(f"bootroom {args.command}"), args)
