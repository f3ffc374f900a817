"""Temporal joins between vectors and events: flares and storms at each hour, and positions at each event."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr

from perilune.config import DEFAULT_WINDOW_HOURS
from perilune.functions.geometry import length, vector_columns
from perilune.functions.solar import is_major_flare, storm_scale
from perilune.functions.times import (
    HOUR,
    MINUTE,
    SECOND,
    floor_div,
    to_micros,
    shift_timestamp,
    whole_units_between,
)
from perilune.operators.joins import lookup_join
from perilune.operators.ranges import (
    asof_join_backward,
    asof_join_nearest,
    filter_to_nearby_days,
    compute_slot_coverage,
)
from perilune.plans.silver.event_details import extract_storm_readings
from perilune.plans.silver.hourly import window_radius
from perilune.plans.silver.vectors import get_latest_states, filter_moon_vectors
from perilune.schemas import EVENTS, OBSERVED_AT, POSITION_COLUMNS, RAW_EVENTS, VECTORS
from perilune.sources.inputs import read_table
from perilune.sources.scratch import materialise

KP_INTERVAL = timedelta(hours=3)


def find_latest_major_flares(vectors: DataFrame, events: DataFrame) -> DataFrame:
    """Return the latest M- or X-class flare as of each mission observation time, and the minutes since it."""
    flares = events.filter(
        expr("event_type = 'FLR' AND event_time IS NOT NULL")
        & is_major_flare("class_type")
    )
    flare_lookup = flares.selectExpr(
        "mission_name",
        "event_time AS flare_time",
        "class_type AS flare_class",
        "event_id AS flare_id",
    )
    matched = asof_join_backward(
        vectors, OBSERVED_AT, flare_lookup, "flare_time", ["mission_name"]
    )
    return matched.withColumn(
        "minutes_since", whole_units_between("flare_time", OBSERVED_AT, MINUTE)
    )


def compute_hourly_flare_overlap(vectors: DataFrame, events: DataFrame) -> DataFrame:
    """For the hour starting at each observation time, count overlapping flares and seconds covered by any flare."""
    flares = (
        events.filter("event_type = 'FLR' AND event_end_time > event_start_time")
        .selectExpr(
            "mission_name",
            "event_id",
            "event_start_time AS span_start",
            "event_end_time AS span_end",
        )
        .distinct()
    )
    return compute_slot_coverage(
        vectors, flares, ["mission_name"], OBSERVED_AT, HOUR
    ).select(
        "mission_name",
        OBSERVED_AT,
        col("spans").alias("flare_count"),
        floor_div(col("covered_micros"), to_micros(SECOND)).alias("flare_seconds"),
    )


def find_storm_hours(vectors: DataFrame, readings: DataFrame) -> DataFrame:
    """Return the observation times covered by a Kp reading from the same mission, with its storm scale level.

    A reading is valid for three hours or until the next one. Timestamp ties are broken by the highest Kp index.
    """
    valid_readings = readings.filter("observed_at IS NOT NULL AND kp_index IS NOT NULL")
    kp_lookup, _ = materialise(
        valid_readings.selectExpr(
            "mission_name",
            "observed_at AS kp_observed_at",
            "kp_index",
            "event_id AS storm_id",
        ),
        "kp",
    )
    candidate_vectors = filter_to_nearby_days(
        vectors, OBSERVED_AT, kp_lookup, "kp_observed_at", ["mission_name"], KP_INTERVAL
    )
    return (
        asof_join_backward(
            candidate_vectors,
            OBSERVED_AT,
            kp_lookup,
            "kp_observed_at",
            ["mission_name"],
        )
        .filter(col(OBSERVED_AT) < shift_timestamp("kp_observed_at", KP_INTERVAL))
        .withColumn("storm_scale", storm_scale(col("kp_index")))
    )


def join_nearest_moon_state(
    vectors: DataFrame, events: DataFrame, window_hours: int = DEFAULT_WINDOW_HOURS
) -> DataFrame:
    """Join each timestamped event to its mission's moon state nearest in time, with nulls if none is in the window."""
    timed_events = events.filter("event_time IS NOT NULL").select(
        "mission_name", "event_type", "event_id", "event_time"
    )
    states = get_latest_states(filter_moon_vectors(vectors), POSITION_COLUMNS).drop(
        "target_body", "center"
    )
    event_times = timed_events.select("mission_name", "event_time")
    nearest_states = asof_join_nearest(
        event_times,
        "event_time",
        states,
        OBSERVED_AT,
        ["mission_name"],
        window_radius(window_hours),
    )
    return lookup_join(
        timed_events, nearest_states, ["mission_name", "event_time"], "left"
    ).select(
        *timed_events.columns,
        OBSERVED_AT,
        *POSITION_COLUMNS,
        length(vector_columns(POSITION_COLUMNS)).alias("earth_moon_distance_km")
    )


def last_major_flare(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the most recent major flare as of each mission hour."""
    return find_latest_major_flares(
        read_table(spark, data_dir, VECTORS), read_table(spark, data_dir, EVENTS)
    )


def flares_in_progress(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the flare count and seconds of flare activity for each mission hour."""
    return compute_hourly_flare_overlap(
        read_table(spark, data_dir, VECTORS), read_table(spark, data_dir, EVENTS)
    )


def storm_exposure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return mission hours during geomagnetic storms, which the timeline misses because storms have no event time."""
    return find_storm_hours(
        read_table(spark, data_dir, VECTORS),
        extract_storm_readings(read_table(spark, data_dir, RAW_EVENTS)),
    )


def event_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the moon's position at the time of each event."""
    return join_nearest_moon_state(
        read_table(spark, data_dir, VECTORS), read_table(spark, data_dir, EVENTS)
    )
