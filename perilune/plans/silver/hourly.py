"""Enrich each state vector with the space-weather events in a time window around it."""

from collections.abc import Mapping
from datetime import datetime, timedelta
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array_join, col, count_if, expr, isnotnull

from perilune.config import DEFAULT_MISSION, DEFAULT_WINDOW_HOURS
from perilune.functions.solar import has_flare_class
from perilune.functions.times import processing_time
from perilune.operators.joins import lookup_join
from perilune.operators.ranges import (
    count_covering_spans,
    add_centered_spans,
    with_nearby_labels,
)
from perilune.operators.ranking import top_n
from perilune.operators.sizing import fits_broadcast
from perilune.plans.missions import create_mission_df
from perilune.reporting import Report, report
from perilune.schemas import (
    EVENTS,
    HOURLY,
    OBSERVED_AT,
    STATE_COLUMNS,
    TRACK_KEY,
    VECTORS,
)
from perilune.sources.inputs import read_table
from perilune.sources.lake import Lake
from perilune.sources.scratch import materialise
from perilune.sources.table import Table

PREVIEW_ROWS = 50
STATE_ORDER_COLUMNS = (OBSERVED_AT, *TRACK_KEY, *STATE_COLUMNS)


def window_radius(window_hours: int) -> timedelta:
    if window_hours < 0:
        raise ValueError(f"window_hours must not be negative, got {window_hours}")
    return timedelta(hours=window_hours)


def activity_conditions() -> dict[str, Column]:
    """Return predicates for the three event categories whose counts determine the activity level."""
    return {
        "events": isnotnull("event_id"),
        "m_class": has_flare_class("class_type", "M"),
        "x_class": has_flare_class("class_type", "X"),
    }


def enrich_vectors(
    vectors: DataFrame,
    events: DataFrame,
    window_hours: int = DEFAULT_WINDOW_HOURS,
    processed_at: datetime | None = None,
) -> DataFrame:
    """Return one hourly row per distinct state, with events from all missions within the window (bounds inclusive).

    Weather aggregates depend only on the timestamp, so they are computed once per distinct timestamp and
    equi-joined to the states. A state that is stored k times counts each event k times.
    """
    radius = window_radius(window_hours)
    counts = count_covering_spans(
        vectors,
        add_centered_spans(events, "event_time", radius),
        keys=[],
        time=OBSERVED_AT,
        flares=expr("event_type = 'FLR'"),
        shocks=expr("event_type = 'IPS'"),
        **activity_conditions(),
    )
    labels = {"types": "event_type", "classes": "class_type"}
    labelled = with_nearby_labels(
        counts, OBSERVED_AT, events, "event_time", radius, **labels
    )
    weather = labelled.withColumns({name: array_join(name, ",") for name in labels})
    if not fits_broadcast(vectors):
        # Materialise to get accurate size statistics. If `weather` can be broadcast, the join avoids shuffling states.
        weather, _ = materialise(weather, "weather")
    states = vectors.groupBy(OBSERVED_AT, *TRACK_KEY, *STATE_COLUMNS).agg(
        F.count("*").alias("copies")
    )
    hourly = lookup_join(states, weather, [OBSERVED_AT], keys_like=vectors).selectExpr(
        OBSERVED_AT,
        "target_body",
        "center",
        *STATE_COLUMNS,
        "mission_name",
        "copies * events AS nearby_space_weather_event_count",
        "copies * flares AS nearby_flare_event_count",
        "copies * shocks AS nearby_ips_event_count",
        "types AS nearby_event_types_csv",
        "classes AS nearby_flare_classes_csv",
        "m_class > 0 AS has_nearby_m_class_flare",
        "x_class > 0 AS has_nearby_x_class_flare",
        f"{window_hours:d} AS join_window_hours",
    )
    return hourly.select("*", processing_time(processed_at))


def enrich_by_mission(
    vectors: DataFrame,
    events: DataFrame,
    window_hours: int,
    window_overrides: Mapping[int, DataFrame],
    processed_at: datetime | None = None,
) -> DataFrame:
    """Apply `enrich_vectors` with the per-mission window overrides from `group_missions_by_window`."""
    override_groups, remaining = [], vectors
    for hours, missions in window_overrides.items():
        override_groups.append(
            (lookup_join(vectors, missions, ["mission_name"], "left_semi"), hours)
        )
        remaining = lookup_join(
            remaining, missions, ["mission_name"], "left_anti", keys_like=vectors
        )
    hourly_dfs = [
        enrich_vectors(df, events, hours, processed_at)
        for df, hours in [(remaining, window_hours), *override_groups]
    ]
    return reduce(DataFrame.unionByName, hourly_dfs)


def group_missions_by_window(mission_windows: Table) -> dict[int, DataFrame]:
    """Map each manually configured window length to its missions. Only a few distinct lengths are expected."""
    if not mission_windows.version().paths:
        return {}
    overrides = mission_windows.read()
    window_lengths = [
        hours for (hours,) in overrides.select("join_window_hours").distinct().collect()
    ]
    return {
        hours: overrides.filter(col("join_window_hours") == hours).select(
            "mission_name"
        )
        for hours in window_lengths
    }


def get_earliest_vectors(vectors: DataFrame, count: int) -> DataFrame:
    """Return the vectors at the first `count` distinct timestamps, which cover the first `count` hourly rows."""
    earliest_times = (
        vectors.select(OBSERVED_AT).distinct().orderBy(OBSERVED_AT).limit(count)
    )
    return vectors.filter(
        col(OBSERVED_AT) <= earliest_times.agg(F.max(OBSERVED_AT)).scalar()
    )


def rebuild_hourly(
    vectors: DataFrame,
    events: DataFrame,
    target: Table,
    window_hours: int = DEFAULT_WINDOW_HOURS,
    default_mission: str = DEFAULT_MISSION,
    window_overrides: Mapping[int, DataFrame] | None = None,
    processed_at: datetime | None = None,
) -> Report:
    """Replace the hourly rows of every mission that has vectors. Delete the default mission's rows if it has none."""
    hourly = enrich_by_mission(
        vectors, events, window_hours, window_overrides or {}, processed_at
    )
    rows_written = target.replace(
        hourly,
        on=["mission_name"],
        also=create_mission_df(target.spark, default_mission),
    )
    return report(
        "rebuild_hourly", join_window_hours=window_hours, rows_written=rows_written
    )


def rebuild_hourly_mission(
    vectors: DataFrame,
    events: DataFrame,
    target: Table,
    mission: str,
    window_hours: int,
) -> Report:
    """Replace one mission's hourly rows, or delete them if it has no vectors. Other missions are left unchanged."""
    return rebuild_hourly(
        vectors.filter(col("mission_name") == mission),
        events,
        target,
        window_hours,
        mission,
    )


def build_lake_with_hourly(spark: SparkSession, data_dir: str) -> Lake:
    """Create a sandbox lake and build its hourly table from the Silver tables in `data_dir`."""
    lake = Lake.sandbox(spark)
    rebuild_hourly(
        read_table(spark, data_dir, VECTORS),
        read_table(spark, data_dir, EVENTS),
        lake[HOURLY],
    )
    return lake


def silver_hourly_rebuild(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and return the hourly table: each state vector enriched with the events within six hours of it."""
    return build_lake_with_hourly(spark, data_dir)[HOURLY].read().drop("processed_at")


def hourly_mission_replace(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the default mission with `window_hours=12` and return per-mission totals for the hourly table."""
    hourly = build_lake_with_hourly(spark, data_dir)[HOURLY]
    vectors = read_table(spark, data_dir, VECTORS)
    events = read_table(spark, data_dir, EVENTS)
    rebuild_hourly_mission(vectors, events, hourly, DEFAULT_MISSION, window_hours=12)
    return (
        hourly.read()
        .groupBy("mission_name", "join_window_hours")
        .agg(
            F.count("*").alias("hourly_rows"),
            F.sum("nearby_space_weather_event_count").alias("nearby_events"),
            count_if("has_nearby_x_class_flare").alias("x_class_rows"),
        )
    )


def hourly_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 50 earliest hourly rows, to spot-check the join without building the full table."""
    vectors = get_earliest_vectors(read_table(spark, data_dir, VECTORS), PREVIEW_ROWS)
    hourly = enrich_vectors(vectors, read_table(spark, data_dir, EVENTS))
    return top_n(
        hourly.drop("join_window_hours", "processed_at"),
        STATE_ORDER_COLUMNS,
        PREVIEW_ROWS,
    )
