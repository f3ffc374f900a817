"""Restartable end-to-end workflow from landed responses to the dashboard tables."""

from collections.abc import Callable, Collection
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, expr, lit

from perilune import schemas
from perilune.config import EVENT_TYPES, Settings
from perilune.plans.audit.run_log import log_outcomes, log_starts, logging_failure
from perilune.plans.bronze.ingest import EVENT_FEED, VECTOR_FEED, ingest
from perilune.plans.bronze.landing import quarantine_replies
from perilune.plans.gold.serving import refresh_serving
from perilune.plans.gold.timeline import rebuild_timeline
from perilune.plans.missions import mission_or_default, create_mission_df
from perilune.plans.silver.events import load_events
from perilune.plans.silver.hourly import (
    group_missions_by_window,
    rebuild_hourly,
    rebuild_hourly_mission,
    window_radius,
)
from perilune.plans.silver.vectors import load_vectors
from perilune.reporting import Report, log
from perilune.schemas import (
    EVENTS,
    HOURLY,
    INGESTION_RUNS,
    MISSION_WINDOWS,
    RAW_EVENTS,
    RAW_VECTORS,
    TIMELINE,
    VECTORS,
)
from perilune.session import run_in_parallel
from perilune.sources.catalog import DASHBOARD_TABLES, publish_dashboards
from perilune.sources.inputs import read_table
from perilune.sources.lake import Lake

Stage = Callable[[], Report]

STORED_TABLES = (RAW_VECTORS, RAW_EVENTS, VECTORS, EVENTS)
DERIVED_TABLES = (HOURLY, TIMELINE, *DASHBOARD_TABLES)

# Stages within a step run in parallel and depend only on earlier steps.
STEPS = (
    ("audit_start", "quarantine", "bronze_vectors", "bronze_events"),
    ("audit", "silver_vectors", "silver_events"),
    ("hourly",),
    ("timeline",),
    ("serving",),
)
STAGES = tuple(stage for step in STEPS for stage in step)


class RunStoppedError(RuntimeError):
    """Raised when a run is stopped on request. Rerun the workflow to complete it."""


def _build_stages(
    lake: Lake, settings: Settings, landed: DataFrame, missions: DataFrame
) -> dict[str, Stage]:
    default_mission = settings.default_mission
    window_hours = settings.window_hours
    processed_at = settings.processed_at
    excluded_types = set(EVENT_TYPES) - set(settings.event_types)
    landed = landed.filter(
        ~coalesce(col("source_endpoint").isin(*excluded_types), lit(False))
    )

    def run_hourly_stage() -> Report:
        window_overrides = group_missions_by_window(lake[MISSION_WINDOWS])
        return rebuild_hourly(
            lake[VECTORS].read(),
            lake[EVENTS].read(),
            lake[HOURLY],
            window_hours,
            default_mission,
            window_overrides,
            processed_at,
        )

    return {
        "audit_start": lambda: log_starts(landed, lake[INGESTION_RUNS]),
        "quarantine": lambda: quarantine_replies(
            landed, lake[schemas.REJECTED_RESPONSES]
        ),
        "bronze_vectors": lambda: ingest(
            landed, VECTOR_FEED, lake[RAW_VECTORS], missions
        ),
        "bronze_events": lambda: ingest(landed, EVENT_FEED, lake[RAW_EVENTS], missions),
        "audit": lambda: log_outcomes(landed, lake),
        "silver_vectors": lambda: load_vectors(
            lake[RAW_VECTORS].read(), lake[VECTORS], default_mission, processed_at
        ),
        "silver_events": lambda: load_events(
            lake[RAW_EVENTS].read(), lake[EVENTS], default_mission, processed_at
        ),
        "hourly": run_hourly_stage,
        "timeline": lambda: rebuild_timeline(
            lake[HOURLY].read(), lake[TIMELINE], default_mission, processed_at
        ),
        "serving": lambda: _run_serving_stage(lake, settings.database),
    }


def _run_serving_stage(lake: Lake, database: str | None) -> Report:
    metrics = refresh_serving(lake[TIMELINE].read(), lake[EVENTS].read(), lake)
    publish_dashboards(lake, database)
    return metrics


def run_workflow(
    spark: SparkSession,
    settings: Settings,
    landed: DataFrame | None = None,
    missions: DataFrame | None = None,
    stages: Collection[str] = STAGES,
    stop_before: Callable[[str], bool] = lambda stage: False,
) -> dict[str, Report]:
    """Update the lake from the landed responses and return each stage's metrics.

    `landed` and `missions` default to the corresponding lake tables. A stage starts only after
    all earlier steps have succeeded. Every stage is idempotent and its writes are atomic, so a
    failed, stopped or killed run can safely be rerun. Failures are recorded in the audit log
    with their error.
    `stop_before` is called before each stage; if it returns True, the stages already started finish
    and `RunStoppedError` is raised. A second, concurrent run fails with `LakeBusyError`.
    """
    if unknown_stages := set(stages) - set(STAGES):
        raise ValueError(f"The stages are {STAGES}, got {sorted(unknown_stages)}")
    reports: dict[str, Report] = {}
    with Lake(spark, settings.lake).exclusive() as lake:
        for spec in (RAW_VECTORS, RAW_EVENTS, INGESTION_RUNS):
            lake[spec].ensure()
        landed = lake[schemas.LANDED].read() if landed is None else landed
        missions = lake[schemas.MISSIONS].read() if missions is None else missions
        jobs = _build_stages(lake, settings, landed, missions)
        for step in STEPS:
            requested = [name for name in step if name in stages]
            runnable = [name for name in requested if not stop_before(name)]
            with logging_failure(", ".join(runnable), lake[INGESTION_RUNS]):
                reports |= zip(
                    runnable, run_in_parallel(spark, *[jobs[name] for name in runnable])
                )
            if runnable != requested:
                raise RunStoppedError(
                    f"Stopped before {sorted(set(requested) - set(runnable))}"
                )
    return reports


def rebuild_mission(
    spark: SparkSession,
    location: str,
    mission: str,
    window_hours: int,
    database: str | None = None,
) -> dict[str, Report]:
    """Persist a mission's join window override for later runs, and rebuild the hourly and Gold tables."""
    window_radius(window_hours)
    with Lake(spark, location).exclusive() as lake:
        window_override = create_mission_df(spark, mission).withColumn(
            "join_window_hours", lit(window_hours)
        )
        lake[MISSION_WINDOWS].replace(window_override, on=["mission_name"])
        vectors = lake[VECTORS].read()
        events = lake[EVENTS].read()
        return {
            "hourly": rebuild_hourly_mission(
                vectors, events, lake[HOURLY], mission, window_hours
            ),
            "timeline": rebuild_timeline(lake[HOURLY].read(), lake[TIMELINE], mission),
            "serving": _run_serving_stage(lake, database),
        }


def count_rows_by_mission(lake: Lake, default_mission: str) -> DataFrame:
    """Count rows per mission in each Bronze, Silver and Gold table of the workflow."""
    labelled_dfs = [
        lake[spec]
        .read()
        .select(lit(spec.name).alias("table_name"), mission_or_default(default_mission))
        for spec in (*STORED_TABLES, *DERIVED_TABLES)
    ]
    return (
        reduce(DataFrame.union, labelled_dfs)
        .groupBy("table_name", "mission_name")
        .agg(expr("count(*) AS row_count"))
    )


def _read_inputs(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, data_dir, schemas.LANDED), read_table(
        spark, data_dir, schemas.MISSIONS
    )


def medallion_full_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the full workflow on an empty lake and return the dashboard summary."""
    lake = Lake.sandbox(spark)
    run_workflow(spark, Settings(lake.location), *_read_inputs(spark, data_dir))
    return lake[schemas.SERVING_SUMMARY].read()


def medallion_restart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test recovery on a copy of the stored lake: stop between the Silver loads, restart and return row counts."""
    lake = Lake.sandbox(spark)
    for spec in STORED_TABLES:
        lake.copy_in(data_dir, spec)
    settings = Settings(lake.location)
    try:
        run_workflow(
            spark,
            settings,
            *_read_inputs(spark, data_dir),
            stop_before=lambda stage: stage == "silver_events",
        )
    except RunStoppedError as error:
        log.info("%s; starting again", error)
    run_workflow(spark, settings, *_read_inputs(spark, data_dir))
    return count_rows_by_mission(lake, settings.default_mission)
