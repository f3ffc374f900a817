"""Command-line interface: `python -m perilune COMMAND`, or `spark-submit perilune/__main__.py COMMAND`."""

import argparse
import inspect
import json
import logging
from collections.abc import Callable, Sequence
from dataclasses import fields
from datetime import datetime

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from perilune.config import DEFAULT_MISSION, DEFAULT_WINDOW_HOURS, EVENT_TYPES, Settings
from perilune.plans.bronze.requests import write_manifest
from perilune.plans.bronze.upkeep import compact, redact_access_keys, upgrade_layout
from perilune.plans.workflow import STAGES, rebuild_mission, run_workflow
from perilune.queries import all_queries
from perilune.reporting import Report, log
from perilune.schemas import (
    LANDED,
    MISSIONS,
    RAW_EVENTS,
    RAW_VECTORS,
    SOURCE_ENDPOINTS,
    TABLES,
)
from perilune.session import build_session
from perilune.sources.catalog import DASHBOARD_TABLES, create_views, publish
from perilune.sources.files import ConcurrentWriteError
from perilune.sources.formats import READ_OPTIONS
from perilune.sources.inputs import read_files, read_table, read_folder_stream
from perilune.sources.lake import Lake
from perilune.sources.scratch import write_and_count
from perilune.streaming.gold import start_lake_refresh

Arguments = argparse.Namespace

MAINTENANCE_TASKS = {
    "upgrade": (upgrade_layout, [RAW_EVENTS]),
    "redact": (redact_access_keys, [RAW_VECTORS, RAW_EVENTS]),
    "compact": (compact, [RAW_VECTORS, RAW_EVENTS]),
}

OPTIONS = {
    "--lake": {"required": True, "help": "folder of the lake"},
    "--data": {
        "required": True,
        "help": "a lake, or a folder with one NAME.parquet per table",
    },
    "--landed": {"help": "file or folder of replies from the fetcher"},
    "--format": {
        "default": "parquet",
        "choices": READ_OPTIONS,
        "help": "format of the files",
    },
    "--default-mission": {
        "default": DEFAULT_MISSION,
        "help": "mission of replies that name none",
    },
    "--window-hours": {
        "type": int,
        "default": DEFAULT_WINDOW_HOURS,
        "help": "how far a nearby event may be",
    },
    "--event-types": {
        "nargs": "+",
        "choices": EVENT_TYPES,
        "default": EVENT_TYPES,
        "help": "the types to ingest",
    },
    "--processed-at": {
        "type": datetime.fromisoformat,
        "help": "UTC time to stamp rows with, in place of the clock",
    },
    "--publish-to": {
        "dest": "database",
        "help": "database whose dashboard tables are to be kept current",
    },
    "--stages": {
        "nargs": "+",
        "choices": STAGES,
        "default": STAGES,
        "metavar": "STAGE",
        "help": "some of %(choices)s",
    },
    "--every": {
        "help": "keep running and look for files this often, such as '5 minutes'"
    },
    "--files-per-batch": {"type": int, "help": "the most files to take at once"},
    "--output": {
        "help": "new folder to write the whole result to, in place of showing its first rows"
    },
    "--rows": {"type": int, "default": 20, "help": "how many rows to show"},
    "--database": {"required": True, "help": "database in the Spark catalog"},
    "--tables": {
        "nargs": "+",
        "choices": TABLES,
        "metavar": "TABLE",
        "help": "by default the dashboard tables",
    },
    "table": {"choices": TABLES, "metavar": "TABLE", "help": "one of %(choices)s"},
    "repair": {"choices": MAINTENANCE_TASKS},
}


def run(spark: SparkSession, args: Arguments) -> Report:
    """Process landed responses through Bronze, Silver and Gold. Safe to rerun after a failure."""
    landed_df = (
        read_files(spark, args.landed, LANDED, args.format) if args.landed else None
    )
    return run_workflow(spark, _build_settings(args), landed_df, stages=args.stages)


def follow(spark: SparkSession, args: Arguments) -> Report:
    """Run the pipeline incrementally, processing only new files in a directory and the dates they affect."""
    settings = _build_settings(args)
    landed_df = read_folder_stream(
        spark, args.path, LANDED, args.format, args.files_per_batch
    )
    with Lake(spark, settings.lake).exclusive() as lake:
        stream = start_lake_refresh(landed_df, lake, settings, args.every)
        stream.awaitTermination()
    return {"last_batch": stream.lastProgress and stream.lastProgress.batchId}


def rebuild(spark: SparkSession, args: Arguments) -> Report:
    """Persist a mission's event window, then rebuild its hourly rows and the Gold tables."""
    return rebuild_mission(
        spark, args.lake, args.mission, args.window_hours, args.database
    )


def load(spark: SparkSession, args: Arguments) -> Report:
    """Overwrite a lake table, such as the missions table, with rows from the input files."""
    spec = TABLES[args.table]
    with Lake(spark, args.lake).exclusive() as lake:
        return {
            "rows_written": lake[spec].overwrite(
                read_files(spark, args.path, spec, args.format)
            )
        }


def rewrite(spark: SparkSession, args: Arguments) -> Report:
    """Rewrite a table to compact the small files left by repeated appends."""
    with Lake(spark, args.lake).exclusive() as lake:
        table = lake[TABLES[args.table]]
        return {"rows_written": table.overwrite(table.read())}


def repair(spark: SparkSession, args: Arguments) -> Report:
    """Migrate the legacy Bronze layout, redact stored API keys, or compact duplicate responses."""
    job, specs = MAINTENANCE_TASKS[args.repair]
    with Lake(spark, args.lake).exclusive() as lake:
        return {spec.name: job(lake[spec]) for spec in specs}


def manifest(spark: SparkSession, args: Arguments) -> Report:
    """Write the request manifest for all missions and endpoints to a new directory as JSON Lines."""
    missions, endpoints = [
        read_table(spark, args.data, spec) for spec in (MISSIONS, SOURCE_ENDPOINTS)
    ]
    return write_manifest(missions, endpoints, args.path)


def query(spark: SparkSession, args: Arguments) -> Report | None:
    """Run a predefined, read-only query."""
    queries = all_queries()
    if args.name not in queries:
        raise ValueError(
            f"There is no query {args.name!r}; the command 'list' shows them all"
        )
    return _output_result(queries[args.name](spark, args.data), args)


def sql(spark: SparkSession, args: Arguments) -> Report | None:
    """Run a Spark SQL statement with the lake tables registered as views."""
    create_views(Lake(spark, args.lake))
    return _output_result(spark.sql(args.statement), args)


def register(spark: SparkSession, args: Arguments) -> Report:
    """Register the current versions of lake tables in the Spark catalog for dashboards to read."""
    lake = Lake(spark, args.lake)
    specs = [TABLES[name] for name in args.tables] if args.tables else DASHBOARD_TABLES
    return {"tables": [publish(lake[spec], args.database) for spec in specs]}


def tables(spark: SparkSession, args: Arguments) -> Report:
    """Describe the lake tables and list their unreferenced files."""
    return {
        table.spec.folder: {
            "description": table.spec.description,
            "version": table.version().number,
            "rows": table.read().count(),
            "unused_paths": table.unused_paths(),
        }
        for table in Lake(spark, args.lake).tables()
    }


_WORKFLOW_OPTIONS = (
    "--lake",
    "--format",
    "--default-mission",
    "--window-hours",
    "--processed-at",
    "--publish-to",
)
_OUTPUT_OPTIONS = ("--output", "--format", "--rows")

COMMANDS: dict[Callable[[SparkSession, Arguments], Report | None], tuple[str, ...]] = {
    run: ("--landed", *_WORKFLOW_OPTIONS, "--event-types", "--stages"),
    follow: ("path", *_WORKFLOW_OPTIONS, "--every", "--files-per-batch"),
    rebuild: ("mission", "--lake", "--window-hours", "--publish-to"),
    load: ("table", "path", "--lake", "--format"),
    rewrite: ("table", "--lake"),
    repair: ("repair", "--lake"),
    manifest: ("path", "--data"),
    query: ("name", "--data", *_OUTPUT_OPTIONS),
    sql: ("statement", "--lake", *_OUTPUT_OPTIONS),
    register: ("--lake", "--database", "--tables"),
    tables: ("--lake",),
}


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="perilune", description="A lake for mission telemetry and space weather."
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    subparsers.add_parser("list", help="Show the ready-made queries.").set_defaults(
        command=None
    )
    for command, options in COMMANDS.items():
        subparser = subparsers.add_parser(
            command.__name__, help=command.__doc__, description=command.__doc__
        )
        subparser.set_defaults(command=command)
        for option in options:
            subparser.add_argument(option, **OPTIONS.get(option, {}))
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run a command, logging progress to stderr and printing the final report to stdout as JSON."""
    args = build_parser().parse_args(argv)
    if args.command is None:
        for name, query_fn in all_queries().items():
            print(f"{name:28}{inspect.getdoc(query_fn).splitlines()[0]}")
        return

    logging.basicConfig(format="%(asctime)s %(message)s")
    log.setLevel(logging.INFO)
    try:
        report = args.command(SparkSession.getActiveSession() or build_session(), args)
    except (
        AnalysisException,
        ConcurrentWriteError,
        FileNotFoundError,
        ValueError,
    ) as error:
        raise SystemExit(f"perilune: {error}") from error
    if report is not None:
        print(json.dumps(report, indent=2))


def _build_settings(args: Arguments) -> Settings:
    return Settings(
        **{
            field.name: getattr(args, field.name)
            for field in fields(Settings)
            if field.name in args
        }
    )


def _output_result(df: DataFrame, args: Arguments) -> Report | None:
    if args.output:
        return {"rows_written": write_and_count(df, args.output, args.format)}
    df.show(args.rows, truncate=40)
    return None
