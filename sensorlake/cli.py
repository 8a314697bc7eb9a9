"""Command-line interface.

Run `python -m sensorlake COMMAND`, or `spark-submit sensorlake/__main__.py COMMAND` on a cluster.
"""

from __future__ import annotations

import argparse
import inspect
import json
import logging
import os
from argparse import Namespace
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from sensorlake.model import RAW_READING_SCHEMA, TABLES, to_ddl
from sensorlake.plans import (
    exports,
    extraction,
    loading,
    maintenance,
    publishing,
    reclaiming,
    star_load,
    transformation,
)
from sensorlake.queries import catalog
from sensorlake.runtime import start_session
from sensorlake.sources.archive import Archive, WebArchive
from sensorlake.sources.boundaries import read_boundaries
from sensorlake.sources.database import Database
from sensorlake.sources.files import read_text_files
from sensorlake.sources.lake import Lake
from sensorlake.sources.snapshot import Snapshot, open_star_schema
from sensorlake.sources.warehouse import TablesExistError
from sensorlake.streaming import episodes, feed, readings, windows
from sensorlake.streaming.base import ReadingJob
from sensorlake.streaming.ingest import FileIngest

log = logging.getLogger(__name__)

Command = Callable[[SparkSession, Namespace], DataFrame | None]

_STREAMING_VIEWS: dict[str, Callable[[Lake, str], ReadingJob]] = {
    "hourly-means": lambda lake, path: readings.HourlyMeans(lake.spark, path),
    "distinct-readings": lambda lake, path: readings.DistinctReadings(lake.spark, path),
    "current-values": lambda lake, path: readings.CurrentValues(lake.spark, path),
    "city-means": lambda lake, path: windows.CitySlidingMeans(
        lake.spark, path, lake.warehouse.star()
    ),
    "pairs": lambda lake, path: windows.ParticleClimatePairs(lake.spark, path),
    "sessions": lambda lake, path: episodes.SensorSessions(lake.spark, path),
    "alerts": lambda lake, path: episodes.ParticleAlerts(lake.spark, path),
}

_ARGUMENTS = {
    "--lake": {"required": True, "help": "root folder of the lake"},
    "--data": {
        "required": True,
        "help": "a snapshot, or a lake if only the warehouse is read",
    },
    "--archive": {
        "required": True,
        "help": "http, https or file url of the archive, or a snapshot that recorded it",
    },
    "--boundaries": {
        "required": True,
        "help": "Parquet table or .geojsonl file of address areas and time zones",
    },
    "--start-date": {"required": True, "help": "first day, YYYY-MM-DD"},
    "--end-date": {"required": True, "help": "last day, YYYY-MM-DD"},
    "--bundle": {
        "action": "store_true",
        "help": "stage many files per object, as suits a backfill",
    },
    "--replace": {"action": "store_true", "help": "drop the tables if they exist"},
    "--database": {
        "default": "default",
        "help": "the database of Spark's catalog that names the tables",
    },
    "--every": {
        "help": "keep running at an interval such as '1 minute'; otherwise stop when caught up"
    },
    "--days": {"nargs": "+", "help": "only these days, YYYY-MM-DD"},
    "--set": {
        "action": "append",
        "default": [],
        "metavar": "NAME=VALUE",
        "help": "a parameter of the query",
    },
    "view": {"choices": list(_STREAMING_VIEWS)},
}
_COMMANDS: dict[Command, Sequence[str]] = {}


def command(*arguments: str) -> Callable[[Command], Command]:
    """Register a function as a subcommand of the same name.

    Its docstring becomes the help text, and any DataFrame it returns is displayed or written to `--output`.
    """

    def register(function: Command) -> Command:
        _COMMANDS[function] = arguments
        return function

    return register


@command("--lake", "--replace", "--database")
def create_schema(spark: SparkSession, args: Namespace) -> DataFrame:
    """Create the five empty warehouse tables and register them in the Spark catalog."""
    Lake(spark, args.lake).warehouse.create(args.replace, args.database)
    return maintenance.describe_schema(spark, args.database)


@command("--lake", "--database")
def register_tables(spark: SparkSession, args: Namespace) -> None:
    """Register the tables of an existing warehouse in the Spark catalog."""
    Lake(spark, args.lake).warehouse.sql.register(args.database)


@command("snapshot", "--lake")
def restore(spark: SparkSession, args: Namespace) -> None:
    """Restore a snapshot into a new lake."""
    restore_options = {
        "ledger": True,
        "waiting": True,
        "retired": True,
        "transformed": True,
    }
    Snapshot(spark, args.snapshot).restore(
        TABLES, **restore_options, bundle=True, path=args.lake
    )


@command(
    "--lake", "--archive", "--boundaries", "--start-date", "--end-date", "--bundle"
)
def run(spark: SparkSession, args: Namespace) -> DataFrame:
    """Download the archive's files for a date range and load them into the warehouse."""
    lake = Lake(spark, args.lake)
    boundaries = read_boundaries(spark, args.boundaries)
    summary_df = star_load.run(
        lake,
        _open_archive(spark, args.archive),
        boundaries,
        args.start_date,
        args.end_date,
        args.bundle,
    )
    if pending_count := lake.ledger.pending().count():
        log.warning(
            "%d folders are incomplete and will be tried again by the next run",
            pending_count,
        )
    return summary_df


@command("--lake", "--archive", "--start-date", "--end-date", "--bundle")
def extract(spark: SparkSession, args: Namespace) -> DataFrame:
    """Download the archive's files for a date range into the staging area."""
    date_range = extraction.DateRange.parse(args.start_date, args.end_date)
    folders_df = extraction.extract(
        Lake(spark, args.lake),
        _open_archive(spark, args.archive),
        date_range,
        args.bundle,
    )
    return folders_df.filter("listed > 0 OR NOT processed")


@command("--lake", "--archive", "--bundle")
def resume(spark: SparkSession, args: Namespace) -> DataFrame:
    """Resume downloading pending folders one at a time, skipping files that are already staged."""
    lake = Lake(spark, args.lake)
    archive = _open_archive(spark, args.archive)
    status_df = extraction.download_pending(
        lake, archive, args.bundle, keep_staged=True, folders_per_commit=1
    )
    return status_df.groupBy("folder", "status").count()


@command("folder", "--lake", "--bundle")
def stage(spark: SparkSession, args: Namespace) -> DataFrame:
    """Stage the sensor files under a folder."""
    return (
        extraction.stage_folder(Lake(spark, args.lake), args.folder, args.bundle)
        .groupBy("status")
        .count()
    )


@command("--lake", "--boundaries")
def transform(spark: SparkSession, args: Namespace) -> DataFrame:
    """Transform pending sensor files into CSV files in the transformed zone."""
    outcomes_df = transformation.transform(
        Lake(spark, args.lake), read_boundaries(spark, args.boundaries)
    )
    return outcomes_df.groupBy("outcome").count()


@command("folder", "--lake")
def import_transformed(spark: SparkSession, args: Namespace) -> None:
    """Import the sensors, locations, time, concentration and temperature CSV folders into the transformed zone."""
    files_df = read_text_files(spark, [args.folder]).withColumnRenamed(
        "path", "object_key"
    )
    Lake(spark, args.lake).zone.import_files(files_df)


@command("--lake")
def load(spark: SparkSession, args: Namespace) -> None:
    """Load the transformed zone into the warehouse."""
    loading.load(Lake(spark, args.lake))


@command("--lake")
def reclaim(spark: SparkSession, args: Namespace) -> DataFrame:
    """Save orphan rows from loaded transformed files and list those files in the lake's `reclaimable` table."""
    return (
        reclaiming.reclaim(Lake(spark, args.lake))
        .groupBy("action")
        .sum("size_bytes", "orphan_rows")
    )


@command("--lake", "--boundaries")
def load_star(spark: SparkSession, args: Namespace) -> DataFrame:
    """Load pending sensor files directly into the warehouse."""
    return star_load.load_waiting_files(
        Lake(spark, args.lake), read_boundaries(spark, args.boundaries)
    )


@command("--lake", "--boundaries", "--every")
def ingest(spark: SparkSession, args: Namespace) -> DataFrame:
    """Stream sensor files into the warehouse as they arrive in the staging area, and show pending fact counts."""
    job = FileIngest(Lake(spark, args.lake), read_boundaries(spark, args.boundaries))
    return job.ingest(every=args.every).groupBy("fact_table", "reason").count()


@command("--lake", "--boundaries")
def replay(spark: SparkSession, args: Namespace) -> DataFrame:
    """Reprocess all retired sensor files to backfill missing rows."""
    return star_load.replay_retired_files(
        Lake(spark, args.lake), read_boundaries(spark, args.boundaries)
    )


@command("--lake", "--boundaries", "--replace")
def rebuild(spark: SparkSession, args: Namespace) -> None:
    """Rebuild the warehouse from all staged files. Rows from any other source are discarded."""
    star_load.rebuild(
        Lake(spark, args.lake), read_boundaries(spark, args.boundaries), args.replace
    )


@command("readings", "--lake")
def correct(spark: SparkSession, args: Namespace) -> None:
    """Upsert corrected raw readings from a Parquet table into the fact tables, overwriting existing values."""
    maintenance.upsert_corrections(
        Lake(spark, args.lake),
        spark.read.schema(to_ddl(RAW_READING_SCHEMA)).parquet(args.readings),
    )


@command("--lake", "--boundaries")
def refresh_addresses(spark: SparkSession, args: Namespace) -> None:
    """Update the stored locations from new boundary data."""
    maintenance.refresh_addresses(
        Lake(spark, args.lake).warehouse, read_boundaries(spark, args.boundaries)
    )


@command("--lake")
def refresh_summary(spark: SparkSession, args: Namespace) -> None:
    """Refresh the daily particle summary."""
    maintenance.refresh_daily_summary(Lake(spark, args.lake))


@command("--lake", "--days")
def compact(spark: SparkSession, args: Namespace) -> None:
    """Compact and sort the warehouse files, and bundle the retired sensor files."""
    lake = Lake(spark, args.lake)
    maintenance.compact_dimensions(lake.warehouse)
    maintenance.compact_facts(lake.warehouse, args.days)
    lake.staging.bundle_retired()


@command("--lake")
def unused_folders(spark: SparkSession, args: Namespace) -> None:
    """Print the folders that are no longer needed, without deleting them."""
    for folder in Lake(spark, args.lake).unused_folders():
        print(folder)


@command("folder", "--data")
def export_facts(spark: SparkSession, args: Namespace) -> None:
    """Export the facts to a folder as CSV, one batch per table and day."""
    exports.FactExport(spark, args.folder).write(open_star_schema(spark, args.data))


@command("--lake")
def export_dimensions(spark: SparkSession, args: Namespace) -> None:
    """Export the dimension rows missing from the transformed zone as CSV."""
    lake = Lake(spark, args.lake)
    exports.export_dimensions(lake.warehouse.star(), lake.zone)


@command("jdbc_url", "--data")
def publish(spark: SparkSession, args: Namespace) -> DataFrame:
    """Publish the warehouse to a database, logging in with SENSORLAKE_DB_USER and SENSORLAKE_DB_PASSWORD if set."""
    database = _create_database(spark, args.jdbc_url)
    publishing.publish(open_star_schema(spark, args.data), database)
    return publishing.published_totals(database)


@command("jdbc_url", "--lake")
def load_database(spark: SparkSession, args: Namespace) -> DataFrame:
    """Load the transformed zone into a database that `publish` has set up. Run it before `load` clears the zone."""
    return publishing.load_increment(
        Lake(spark, args.lake), _create_database(spark, args.jdbc_url)
    )


@command("view", "inbox", "--lake", "--every")
def follow(spark: SparkSession, args: Namespace) -> DataFrame:
    """Maintain a streaming view over the raw readings that arrive as Parquet files in a folder."""
    lake = Lake(spark, args.lake)
    job = _STREAMING_VIEWS[args.view](lake, f"{lake.path}/live/{args.view}")
    job.run(feed.reading_stream(spark, args.inbox), args.every)
    return job.result()


@command("name", "--data", "--set")
def query(spark: SparkSession, args: Namespace) -> DataFrame:
    """Run a named query. Use `queries` to list the available queries."""
    if (query_fn := catalog().get(args.name)) is None:
        raise ValueError(f"There is no query called {args.name}.")
    defaults = _get_parameter_defaults(query_fn)
    overrides = {}
    for name, _, raw_value in (setting.partition("=") for setting in args.set):
        if name not in defaults:
            raise ValueError(f"{args.name} has no parameter {name}.")
        overrides[name] = (
            raw_value
            if isinstance(defaults[name], str | None)
            else json.loads(raw_value)
        )
    return query_fn(spark, args.data, **overrides)


@command("statement", "--data")
def sql(spark: SparkSession, args: Namespace) -> DataFrame:
    """Run a SQL statement against the warehouse tables."""
    open_star_schema(spark, args.data).register_views()
    return spark.sql(args.statement)


def main(argv: Sequence[str] | None = None) -> None:
    parser = _build_parser()
    args = parser.parse_args(argv)
    if args.function is None:
        _print_queries()
        return
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("sensorlake").setLevel(logging.INFO)
    try:
        result_df = args.function(
            SparkSession.getActiveSession() or start_session(), args
        )
    except (ValueError, ConnectionError, FileExistsError, TablesExistError) as error:
        parser.exit(1, f"sensorlake: {error}\n")
    if result_df is not None and args.output:
        result_df.write.parquet(args.output)
    elif result_df is not None:
        result_df.show(args.rows, truncate=False)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        "sensorlake", description="A Spark warehouse for particle and climate sensors."
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    for function, arguments in _COMMANDS.items():
        name = function.__name__.replace("_", "-")
        subparser = subparsers.add_parser(
            name, help=function.__doc__, description=function.__doc__
        )
        for argument in arguments:
            subparser.add_argument(argument, **_ARGUMENTS.get(argument, {}))
        subparser.add_argument(
            "--output",
            help="write the result to this new Parquet folder instead of showing it",
        )
        subparser.add_argument(
            "--rows", type=int, default=100, help="how many rows of the result to show"
        )
        subparser.set_defaults(function=function)
    subparsers.add_parser(
        "queries", help="List the named queries and their parameters."
    ).set_defaults(function=None)
    return parser


def _open_archive(spark: SparkSession, location: str) -> Archive:
    if location.startswith(("http:", "https:", "file:")):
        return WebArchive(spark, f"{location.rstrip('/')}/")
    return Snapshot(spark, location).archive


def _create_database(spark: SparkSession, url: str) -> Database:
    credentials = {
        name: value
        for name in ("user", "password")
        if (value := os.getenv(f"SENSORLAKE_DB_{name.upper()}"))
    }
    return Database(spark, url, credentials)


def _get_parameter_defaults(query_fn: Callable) -> dict[str, object]:
    return {
        name: parameter.default
        for name, parameter in list(inspect.signature(query_fn).parameters.items())[2:]
    }


def _print_queries() -> None:
    for name, query_fn in sorted(catalog().items()):
        parameters = ", ".join(
            f"{key}={json.dumps(value)}"
            for key, value in _get_parameter_defaults(query_fn).items()
        )
        print(f"{name}({parameters})\n    {inspect.getdoc(query_fn).splitlines()[0]}")
