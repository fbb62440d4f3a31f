"""The command line: run a batch job, a streaming job or a ready-made query."""

import argparse
import inspect
import logging
from collections.abc import Sequence

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from skyledger.operators.validation import ValidationError
from skyledger.plans import etl
from skyledger.plans.reconciliation import reconcile_sources
from skyledger.plans.station_etl import run_per_station
from skyledger.queries.catalog import all_queries
from skyledger.schema import RECORD_SCHEMA
from skyledger.session import build_session
from skyledger.sources.csv_export import write_export
from skyledger.sources.datasets import read_readings, read_stations
from skyledger.sources.deliveries import infer_delivery_schema
from skyledger.sources.tables import FolderTable
from skyledger.storage import staging
from skyledger.streaming import ingest, rollups, watch
from skyledger.streaming.running import catch_up, run_continuously, read_feed

log = logging.getLogger(__name__)

STREAM_NAMES = (
    "archives",
    "clean",
    "distinct",
    "daily",
    "monthly",
    "conditions",
    "gales",
    "quality",
)


def main(argv: Sequence[str] | None = None) -> int:
    """Run a CLI command. Return exit code 1 if a strict job rejects its input."""
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("skyledger").setLevel(logging.INFO)
    parser = _build_parser()
    options = parser.parse_args(argv)
    if (
        options.command == "stream"
        and options.name in ("clean", "quality")
        and not options.data
    ):
        parser.error(f"the {options.name} stream needs --data")
    try:
        options.run(options)
    except (etl.NoDeliveriesError, etl.InvalidTimestampError, ValidationError) as exc:
        log.error("%s", exc)
        return 1
    return 0


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="skyledger", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True)

    def add_command(name: str, handler, summary: str) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(name, help=summary, description=summary)
        subparser.set_defaults(run=handler)
        return subparser

    append_parser = add_command(
        "append", _run_append, "check strictly, then append both tables with ids"
    )
    replace_parser = add_command(
        "replace", _run_replace, "replace both tables unless the check fails"
    )
    export_parser = add_command(
        "export", _run_export, "drop duplicates and write CSV exports only"
    )
    stream_parser = add_command(
        "stream", _run_stream, "run a streaming job over the files that land"
    )
    reconcile_parser = add_command(
        "reconcile", _run_reconcile, "combine the feed's history with the deliveries"
    )
    for job_parser in (
        append_parser,
        replace_parser,
        export_parser,
        stream_parser,
        reconcile_parser,
    ):
        job_parser.add_argument(
            "--source", required=True, help="folder in which the input lands"
        )
        job_parser.add_argument(
            "--target", required=True, help="folder for exports, tables and progress"
        )
    for job_parser in (append_parser, replace_parser, export_parser):
        job_parser.add_argument(
            "--all-columns", action="store_true", help="also keep unknown columns"
        )
        job_parser.add_argument(
            "--database", help="keep the tables in this database of the catalog"
        )
        job_parser.add_argument(
            "--time-format",
            action="append",
            default=[],
            help="a pattern such as 'dd/MM/yyyy HH:mm', in place of the usual form; repeatable",
        )
        job_parser.add_argument(
            "--strict-times", action="store_true", help="stop at a bad time"
        )
    append_parser.add_argument(
        "--plain", action="store_true", help="read plain CSV files, not archives"
    )
    append_parser.add_argument(
        "--run-name", help="use the same name again to resume a stopped run"
    )
    append_parser.add_argument(
        "--stop-after", choices=etl.APPEND_STAGES, default=etl.APPEND_STAGES[-1]
    )
    stream_parser.add_argument("name", choices=STREAM_NAMES)
    stream_parser.add_argument(
        "--data", help="data folder with the history and the station register"
    )
    stream_parser.add_argument(
        "--every", help="keep running at this interval, such as '5 minutes'"
    )
    reconcile_parser.add_argument(
        "--data", required=True, help="folder of the raw Parquet tables"
    )

    stations_parser = add_command(
        "stations", _run_stations, "run the full job for each station on its own"
    )
    stations_parser.add_argument(
        "--data", required=True, help="folder of the raw Parquet tables"
    )
    stations_parser.add_argument(
        "--target", required=True, help="folder for the tables"
    )

    query_parser = add_command(
        "query", _run_query, "run a ready-made query over a data folder"
    )
    query_parser.add_argument("name", choices=sorted(all_queries()), metavar="NAME")
    query_parser.add_argument(
        "--data", required=True, help="folder of the raw Parquet tables"
    )
    query_parser.add_argument(
        "--output", help="folder for the result; without it, show the first rows"
    )
    query_parser.add_argument("--format", choices=("parquet", "csv"), default="parquet")
    add_command("list", _list_queries, "list the ready-made queries")
    return parser


def _run_append(options: argparse.Namespace) -> None:
    stage_args = {"run_name": options.run_name, "stop_after": options.stop_after}
    etl.run_append(**_build_job_args(options), **stage_args, plain=options.plain)


def _run_replace(options: argparse.Namespace) -> None:
    print(etl.run_replace(**_build_job_args(options)).status)


def _run_export(options: argparse.Namespace) -> None:
    etl.run_export(**_build_job_args(options))


def _build_job_args(options: argparse.Namespace) -> dict:
    """Build the keyword arguments shared by the append, replace and export jobs."""
    spark = build_session()
    return {
        "source": options.source,
        "target": etl.Target(spark, options.target, options.database),
        "schema": (
            infer_delivery_schema(spark, options.source)
            if options.all_columns
            else RECORD_SCHEMA
        ),
        "times": etl.TimestampOptions(tuple(options.time_format), options.strict_times),
    }


def _run_reconcile(options: argparse.Namespace) -> None:
    spark = build_session()
    target = etl.Target(spark, options.target)
    reconcile_sources(read_readings(spark, options.data), options.source, target)


def _run_stations(options: argparse.Namespace) -> None:
    spark = build_session()
    run_per_station(
        read_readings(spark, options.data), etl.Target(spark, options.target)
    )


def _run_stream(options: argparse.Namespace) -> None:
    spark = build_session()
    checkpoint_dir = f"{options.target}/progress/{options.name}"
    writer = _build_stream_writer(spark, options, checkpoint_dir)
    if options.every:
        run_continuously(
            spark, writer, checkpoint_dir, options.every
        ).awaitTermination()
    else:
        catch_up(spark, writer, checkpoint_dir)


def _build_stream_writer(
    spark: SparkSession, options: argparse.Namespace, progress: str
) -> DataStreamWriter:
    def get_table(name: str, partition_by: Column | None = None) -> FolderTable:
        return FolderTable(spark, f"{options.target}/tables/{name}", partition_by)

    if options.name == "archives":
        unreadable_table = get_table("unreadable_deliveries")
        return ingest.ingest_archives(
            options.source, get_table("records"), unreadable_table
        )

    feed_df = read_feed(spark, options.source)
    match options.name:
        case "clean":
            fill_values = ingest.get_or_create_fill_values(
                read_readings(spark, options.data), progress
            )
            return ingest.clean_feed(
                feed_df, fill_values, get_table("cleaned"), get_table("untimed")
            )
        case "distinct":
            return ingest.deduplicate_feed(feed_df, get_table("distinct"))
        case "daily":
            daily_table = get_table("daily", partition_by=F.col("day").cast("string"))
            return rollups.maintain_daily(feed_df, daily_table, get_table("late"))
        case "monthly":
            return rollups.maintain_monthly(feed_df, get_table("monthly"))
        case "conditions":
            return watch.track_conditions(feed_df, get_table("conditions"))
        case "gales":
            return watch.track_gales(
                feed_df, watch.episode_table(spark, get_table("gales").folder)
            )
        case _:
            return watch.monitor_quality(
                feed_df, read_stations(spark, options.data), get_table("quality")
            )


def _run_query(options: argparse.Namespace) -> None:
    spark = build_session()
    with staging(spark):
        result_df = all_queries()[options.name](spark, options.data)
        if options.output is None:
            result_df.show()
        elif options.format == "csv":
            write_export(result_df, options.output)
        else:
            result_df.write.parquet(options.output)


def _list_queries(_: argparse.Namespace) -> None:
    queries = sorted(all_queries().items())
    print("\n".join(f"{name}: {inspect.getdoc(query)}" for name, query in queries))
