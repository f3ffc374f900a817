"""Track event changes across fetches, which are lost when only the latest version is loaded."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, expr, lit, struct

from perilune.config import DEFAULT_MISSION
from perilune.functions.json_values import (
    parse_json_document,
    json_member,
    json_string,
    null_if_empty,
)
from perilune.operators.joins import lookup_join
from perilune.operators.ranking import latest_per_key
from perilune.operators.series import find_runs, with_neighbours
from perilune.plans.silver.event_parsing import (
    VERSION_ORDER_COLUMNS,
    explode_event_elements,
    event_id,
    event_versions,
)
from perilune.schemas import EVENT_HISTORY, RAW_EVENTS
from perilune.sources.inputs import read_table
from perilune.sources.lake import Lake
from perilune.sources.scratch import materialise

EVENT_KEY_COLUMNS = ("event_id", "mission_name", "event_type")
TRACKED_COLUMNS = (
    "version_id",
    "event_time",
    "event_end_time",
    "class_type",
    "source_location",
)
REQUEST_KEY_COLUMNS = ("mission_name", "source_endpoint", "start_date", "end_date")


def build_validity_periods(versions: DataFrame) -> DataFrame:
    """Build SCD Type 2 history: contiguous, non-overlapping periods in which an event's tracked values are unchanged."""
    versions_with_id = versions.filter("event_id <> ''").select(
        *EVENT_KEY_COLUMNS, *VERSION_ORDER_COLUMNS, *TRACKED_COLUMNS
    )
    snapshots = latest_per_key(
        versions_with_id,
        [*EVENT_KEY_COLUMNS, "bronze_ingested_at"],
        VERSION_ORDER_COLUMNS[1:],
    )
    return (
        find_runs(
            snapshots, EVENT_KEY_COLUMNS, "bronze_ingested_at", struct(*TRACKED_COLUMNS)
        )
        .selectExpr(
            *EVENT_KEY_COLUMNS,
            "first_time AS valid_from",
            "next.first_time AS valid_to",
            "next IS NULL AS is_current",
            "state.*",
            "length AS sightings",
        )
        .select(*EVENT_HISTORY.columns)
    )


def find_withdrawn_events(
    responses: DataFrame, default_mission: str = DEFAULT_MISSION
) -> DataFrame:
    """Find events that a request previously returned but that are missing from its latest successful fetch.

    An event is withdrawn if and only if its request was fetched again after the event was last seen.
    """
    window_dates = {
        column: coalesce(json_string(json_member("parameters", name)), lit(""))
        for column, name in (("start_date", "startDate"), ("end_date", "endDate"))
    }
    responses_with_dates = responses.withColumn(
        "parameters", parse_json_document("request_params_json")
    ).withColumns(window_dates)
    # A single pass over the response bodies produces a row per event and a null-ID marker row per fetch.
    last_seen, _ = materialise(
        explode_event_elements(
            responses_with_dates,
            default_mission,
            keep=window_dates,
            mark_responses=True,
        )
        .withColumn("event_id", null_if_empty(event_id("source_endpoint")))
        .groupBy(
            *REQUEST_KEY_COLUMNS,
            "event_id",
            expr("if(event_id IS NULL, bronze_ingested_at, NULL) AS fetched_at"),
        )
        .agg(F.max("bronze_ingested_at").alias("last_seen_at"))
        .drop("fetched_at"),
        "sightings",
    )
    fetches = with_neighbours(
        last_seen.filter("event_id IS NULL"), REQUEST_KEY_COLUMNS, "last_seen_at"
    ).filter("next IS NOT NULL")
    superseded = fetches.selectExpr(
        *REQUEST_KEY_COLUMNS, "last_seen_at", "next.last_seen_at AS missing_since"
    )
    withdrawn = lookup_join(
        last_seen.filter("event_id IS NOT NULL"),
        superseded,
        [*REQUEST_KEY_COLUMNS, "last_seen_at"],
    )
    return withdrawn.select(
        *REQUEST_KEY_COLUMNS, "event_id", "last_seen_at", "missing_since"
    )


def event_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and return the event history table for point-in-time queries."""
    history = Lake.sandbox(spark)[EVENT_HISTORY]
    history.overwrite(
        build_validity_periods(event_versions(read_table(spark, data_dir, RAW_EVENTS)))
    )
    return history.read()


def events_withdrawn(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return events deleted at the source, which Silver would otherwise retain indefinitely."""
    return find_withdrawn_events(read_table(spark, data_dir, RAW_EVENTS))
