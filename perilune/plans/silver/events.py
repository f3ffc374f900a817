"""Maintain the latest version of each event in Silver through mission reloads, merges or upserts."""

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    coalesce,
    col,
    count,
    expr,
    isnull,
    lit,
    struct,
    when,
)

from perilune.config import DEFAULT_MISSION
from perilune.functions.http import HTTP_OK
from perilune.functions.times import utc_text
from perilune.operators.joins import prefilter_by_batch_keys
from perilune.operators.ranking import top_n, latest_per_key
from perilune.plans.missions import mission_or_default, create_mission_df
from perilune.plans.silver.event_parsing import (
    RESPONSE_ORDER_COLUMNS,
    VERSION_ORDER_COLUMNS,
    event_versions,
)
from perilune.reporting import Report, RowCounter, report
from perilune.schemas import EVENTS, RAW_EVENTS
from perilune.sources.inputs import read_table
from perilune.sources.lake import Lake
from perilune.sources.table import Table

# Together with the event time, these form the fallback key for events without an ID.
DESCRIPTIVE_COLUMNS = ("class_type", "location", "source_location")


def event_key() -> Column:
    """Build the deduplication key: mission, type and ID, with time and descriptive columns as the ID fallback."""
    description = [coalesce(name, lit("")).alias(name) for name in DESCRIPTIVE_COLUMNS]
    fallback_key = when(isnull("event_id"), struct("event_time", *description))
    return struct(
        "event_id", "mission_name", "event_type", fallback_key.alias("stand_in")
    ).alias("event_key")


def natural_key() -> Column:
    """Build a readable event key within a mission and type: the ID, or else type, time and descriptive columns."""
    parts = ["event_type", utc_text("event_time"), *DESCRIPTIVE_COLUMNS]
    return coalesce("event_id", array_join(array(*parts), "|", "")).alias("natural_key")


def get_latest_versions(versions: DataFrame) -> DataFrame:
    """Return the most recently fetched version of each event, with its `event_key`."""
    return latest_per_key(
        versions.select("*", event_key()), ["event_key"], VERSION_ORDER_COLUMNS
    )


def build_merged_events(existing: DataFrame, versions: DataFrame) -> DataFrame:
    """Return the latest row per event across both inputs, with its `merge_action`. Ties keep the existing row."""
    candidates = (
        existing.withColumn("is_stored", lit(True))
        .unionByName(
            versions.withColumn("is_stored", lit(False)), allowMissingColumns=True
        )
        .select("*", event_key())
    )
    order_columns = [*RESPONSE_ORDER_COLUMNS, "is_stored", "element_index"]
    action = expr(
        "CASE WHEN is_stored THEN 'kept' WHEN was_stored THEN 'updated' ELSE 'inserted' END"
    )
    latest = latest_per_key(
        candidates, ["event_key"], order_columns, was_stored=F.max("is_stored")
    )
    return latest.select(*existing.columns, action.alias("merge_action"))


def classify_merge_actions(incoming: DataFrame, existing: DataFrame) -> DataFrame:
    """Assign a `merge_action` to incoming rows (one per `event_key`), reading only key and order columns of `existing`."""
    fetch_order = struct(*RESPONSE_ORDER_COLUMNS)
    candidates = prefilter_by_batch_keys(
        existing.select(event_key(), *RESPONSE_ORDER_COLUMNS), incoming, ["event_key"]
    )
    latest_existing = candidates.groupBy("event_key").agg(
        F.max(fetch_order).alias("newest")
    )
    action = (
        when(isnull("newest"), "inserted")
        .when(fetch_order > col("newest"), "updated")
        .otherwise("kept")
    )
    return incoming.join(latest_existing, "event_key", "left").select(
        *EVENTS.columns, action.alias("merge_action")
    )


def load_events(
    responses: DataFrame,
    target: Table,
    default_mission: str = DEFAULT_MISSION,
    processed_at: datetime | None = None,
) -> Report:
    """Rebuild the default mission and every mission that has events in Bronze.

    Other missions are left unchanged. The write is skipped if Bronze contains no events.
    """
    response_counter = RowCounter(
        responses.filter(col("response_status_code") == HTTP_OK)
    )
    version_counter = RowCounter(
        event_versions(response_counter.rows, default_mission, processed_at)
    )
    rows_written = target.replace(
        get_latest_versions(version_counter.rows),
        on=["mission_name"],
        also=create_mission_df(target.spark, default_mission),
        skip_if_empty=True,
    )
    return report(
        "load_events",
        responses_read=response_counter.total(),
        versions_parsed=version_counter.total(),
        rows_written=rows_written,
    )


def merge_events(versions: DataFrame, target: Table) -> Report:
    """Merge a large batch of versions into the target table, leaving exactly one row per event."""
    action_conditions = {
        action: col("merge_action") == action
        for action in ("inserted", "updated", "kept")
    }
    merge_counter = RowCounter(
        build_merged_events(target.read(), versions), **action_conditions
    )
    target.overwrite(merge_counter.rows)
    counts = merge_counter.counts()
    return report(
        "merge_events",
        **{f"rows_{action}": counts[action] for action in action_conditions},
    )


def find_new_or_updated_events(versions: DataFrame, existing: DataFrame) -> DataFrame:
    """Return the latest version of each event that is new or was fetched more recently than its existing row."""
    return classify_merge_actions(get_latest_versions(versions), existing).filter(
        "merge_action <> 'kept'"
    )


def upsert_event_rows(updates: DataFrame, target: Table) -> int:
    """Upsert rows by event key within their mission partitions."""
    return target.replace(updates, on=["mission_name", event_key()])


def upsert_events(
    responses: DataFrame, target: Table, default_mission: str = DEFAULT_MISSION
) -> Report:
    """Upsert new or updated events from a batch of Bronze responses. Other missions' partitions are not read."""
    existing = target.read_around(responses.select(mission_or_default(default_mission)))
    updates = find_new_or_updated_events(
        event_versions(responses, default_mission), existing
    )
    return report("upsert_events", rows_written=upsert_event_rows(updates, target))


def select_summary_columns(events: DataFrame, *extra_columns: str) -> DataFrame:
    """Select the event key, descriptive and lineage columns, plus `extra_columns`."""
    event_columns = (
        "mission_name",
        "event_type",
        "event_id",
        "event_time",
        *DESCRIPTIVE_COLUMNS,
        "version_id",
        "note",
    )
    return events.select(
        *event_columns,
        "source_ingestion_run_id",
        "source_response_hash",
        "bronze_ingested_at",
        *extra_columns,
    )


def silver_events_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reload the missions in Bronze into a copy of the Silver event table and return the result."""
    silver = Lake.sandbox(spark).copy_in(data_dir, EVENTS)
    load_events(read_table(spark, data_dir, RAW_EVENTS), silver)
    return silver.read().drop("processed_at")


def events_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge Bronze into a copy of the Silver event table and return each event with its merge action."""
    silver = Lake.sandbox(spark).copy_in(data_dir, EVENTS)
    before_merge = silver.read()
    merge_events(event_versions(read_table(spark, data_dir, RAW_EVENTS)), silver)
    return select_summary_columns(
        classify_merge_actions(silver.read().select("*", event_key()), before_merge),
        "merge_action",
    )


def events_latest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return Silver events without the duplicates left by reruns, with each event's original row count."""
    events = (
        read_table(spark, data_dir, EVENTS)
        .select(natural_key(), "*")
        .drop("processed_at")
    )
    keys = ["natural_key", "mission_name", "event_type"]
    return latest_per_key(events, keys, RESPONSE_ORDER_COLUMNS, stored_rows=count("*"))


def events_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first 50 Silver events by time (nulls first) and type, to spot-check a load."""
    detail_columns = (*DESCRIPTIVE_COLUMNS, "active_region_number")
    events = read_table(spark, data_dir, EVENTS)
    preview = events.select(
        "event_type",
        "event_id",
        "event_time",
        *detail_columns,
        "mission_name",
        "processed_at",
    )
    return top_n(
        preview,
        [
            "event_time",
            "event_type",
            "event_id",
            "mission_name",
            "processed_at",
            *detail_columns,
        ],
        50,
    )
