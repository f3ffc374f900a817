"""The mission timeline: elapsed time, distance, speed and activity level for each state vector."""

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from perilune.config import DEFAULT_MISSION, DEFAULT_WINDOW_HOURS
from perilune.functions.geometry import length, vector_columns
from perilune.functions.solar import activity_level
from perilune.functions.times import elapsed_hours, processing_time
from perilune.operators.joins import lookup_join
from perilune.operators.ranking import top_n
from perilune.plans.gold.activity import compute_mission_activity
from perilune.plans.missions import create_mission_df
from perilune.plans.silver.hourly import (
    PREVIEW_ROWS,
    STATE_ORDER_COLUMNS,
    get_earliest_vectors,
    enrich_vectors,
    build_lake_with_hourly,
)
from perilune.plans.silver.vectors import get_latest_magnitudes
from perilune.reporting import Report, report
from perilune.schemas import (
    EVENTS,
    HOURLY,
    OBSERVED_AT,
    POSITION_COLUMNS,
    TIMELINE,
    TRACK_KEY,
    VECTORS,
    VELOCITY_COLUMNS,
)
from perilune.sources.inputs import read_table
from perilune.sources.lake import Lake
from perilune.sources.table import Table


def first_observation(df: DataFrame) -> Column:
    """Return the earliest observation time as a scalar subquery. A window would shuffle all rows to one partition."""
    return df.agg(F.min(OBSERVED_AT)).scalar()


def build_timeline(
    hourly: DataFrame,
    start_time: Column | None = None,
    processed_at: datetime | None = None,
) -> DataFrame:
    """Build one timeline row per hourly row. `start_time` defaults to the earliest observation across all missions."""
    start = first_observation(hourly) if start_time is None else start_time
    level = activity_level(
        col("nearby_space_weather_event_count"),
        col("has_nearby_m_class_flare"),
        col("has_nearby_x_class_flare"),
    )
    derived_columns = {
        "mission_elapsed_hours": elapsed_hours("clock_start", OBSERVED_AT),
        "earth_moon_distance_km": length(vector_columns(POSITION_COLUMNS)),
        "moon_speed_km_s": length(vector_columns(VELOCITY_COLUMNS)),
        "space_weather_activity_level": level,
        "processed_at": processing_time(processed_at),
    }
    return (
        hourly.withColumn("clock_start", start)
        .withColumns(derived_columns)
        .select(*TIMELINE.columns)
    )


def rebuild_timeline(
    hourly: DataFrame,
    target: Table,
    default_mission: str = DEFAULT_MISSION,
    processed_at: datetime | None = None,
) -> Report:
    """Replace the timeline of each mission in `hourly`. The default mission's rows are deleted if it is absent."""
    default_mission_df = create_mission_df(target.spark, default_mission)
    rows_written = target.replace(
        build_timeline(hourly, processed_at=processed_at),
        on=["mission_name"],
        also=default_mission_df,
    )
    return report("rebuild_timeline", rows_written=rows_written)


def build_scoped_timeline(
    vectors: DataFrame, events: DataFrame, window_hours: int = DEFAULT_WINDOW_HOURS
) -> DataFrame:
    """Build each mission's timeline independently, using its own latest states, events and start time."""
    start_times = vectors.groupBy("mission_name").agg(
        F.min(OBSERVED_AT).alias("clock_start")
    )
    levels = compute_mission_activity(vectors, events, window_hours)
    activity = lookup_join(levels, start_times, ["mission_name"], keys_like=vectors)
    return lookup_join(
        get_latest_magnitudes(vectors),
        activity,
        ["mission_name", OBSERVED_AT],
        keys_like=vectors,
    ).select(
        *TRACK_KEY,
        OBSERVED_AT,
        elapsed_hours("clock_start", OBSERVED_AT).alias("mission_elapsed_hours"),
        "distance_km",
        "speed_km_s",
        col("events").alias("nearby_event_count"),
        "activity_level",
    )


def build_lake_with_timeline(spark: SparkSession, data_dir: str) -> Lake:
    """Create a sandbox lake with hourly and timeline tables built from the Silver tables in `data_dir`."""
    lake = build_lake_with_hourly(spark, data_dir)
    rebuild_timeline(lake[HOURLY].read(), lake[TIMELINE])
    return lake


def gold_timeline_rebuild(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild and return the Gold timeline table."""
    return (
        build_lake_with_timeline(spark, data_dir)[TIMELINE].read().drop("processed_at")
    )


def mission_timeline_scoped(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the timelines of all missions, each computed independently."""
    return build_scoped_timeline(
        read_table(spark, data_dir, VECTORS), read_table(spark, data_dir, EVENTS)
    )


def timeline_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 50 earliest timeline rows without building the full timeline."""
    vectors = read_table(spark, data_dir, VECTORS)
    events = read_table(spark, data_dir, EVENTS)
    hourly = enrich_vectors(get_earliest_vectors(vectors, PREVIEW_ROWS), events)
    timeline = build_timeline(hourly, first_observation(vectors))
    return top_n(timeline, STATE_ORDER_COLUMNS, PREVIEW_ROWS).select(
        "place",
        "mission_name",
        "target_body",
        "mission_elapsed_hours",
        OBSERVED_AT,
        "earth_moon_distance_km",
        "moon_speed_km_s",
        "nearby_space_weather_event_count",
        "nearby_event_types_csv",
        "space_weather_activity_level",
    )
