"""Gap detection and short-gap interpolation for the hourly vector series."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    coalesce,
    col,
    explode,
    expr,
    lit,
    sequence,
    timestamp_micros,
    unix_micros,
    when,
)

from perilune.functions.geometry import hermite_interpolate
from perilune.functions.times import (
    HOUR,
    SECOND,
    to_micros,
    shift_timestamp,
    time_between,
    time_bucket,
    utc_date,
    utc_hour,
)
from perilune.operators.series import find_runs, with_neighbours
from perilune.plans.silver.vectors import get_latest_states, filter_moon_vectors
from perilune.schemas import (
    MISSIONS,
    OBSERVED_AT,
    POSITION_COLUMNS,
    STATE_COLUMNS,
    TRACK_KEY,
    VECTORS,
    VELOCITY_COLUMNS,
)
from perilune.sources.inputs import read_table

MAX_INTERPOLATION_GAP = timedelta(hours=6)


def _last_hour_before(timestamp_column: str) -> Column:
    """Return the last whole hour strictly before the timestamp, in hours since the epoch."""
    return time_bucket(shift_timestamp(timestamp_column, -timedelta.resolution), HOUR)


def build_observed_hour_bitmasks(vectors: DataFrame) -> DataFrame:
    """Build an `hours` bitmask per mission and UTC `day`, marking the whole hours that have a moon vector."""
    return (
        filter_moon_vectors(vectors)
        .filter(unix_micros(OBSERVED_AT) % to_micros(HOUR) == 0)
        .withColumn("hour", utc_hour(OBSERVED_AT))
        .groupBy("mission_name", utc_date(OBSERVED_AT).alias("day"))
        .agg(expr("bit_or(shiftleft(1, hour)) AS hours"))
    )


def check_coverage(missions: DataFrame, vectors: DataFrame) -> DataFrame:
    """Count the whole hours with a moon vector in each mission's window, and find the first missing hour.

    The window runs from midnight of the first day to midnight of the last. Vectors are pre-aggregated
    to at most one row per mission and day before the join, regardless of input size.
    """
    in_window_mask = """CASE WHEN day >= mission_start_date AND day < mission_end_date THEN hours
                        WHEN day >= mission_start_date AND day = mission_end_date THEN hours & 1
                        ELSE 0 END"""
    prior_days_window = (
        Window.partitionBy("mission_name")
        .orderBy("day")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    # A day's leading hours extend contiguous coverage from mission start only if all earlier hours are covered.
    contiguous_hours = """if(zeroifnull(covered_before) = 24 * datediff(day, mission_start_date),
                     bit_count(hours & ~(hours + 1)), 0)"""
    first_missing = f"timestamp_micros((24L * unix_date(mission_start_date) + unbroken) * {to_micros(HOUR)})"
    return (
        missions.join(build_observed_hour_bitmasks(vectors), "mission_name", "left")
        .withColumn("hours", expr(in_window_mask))
        .withColumn("covered_before", F.sum(bit_count("hours")).over(prior_days_window))
        .groupBy(*MISSIONS.columns)
        .agg(
            expr("sum(bit_count(hours)) AS covered_hours"),
            expr(f"sum({contiguous_hours}) AS unbroken"),
        )
        .withColumn(
            "expected_hours",
            expr(
                "greatest(24L * datediff(mission_end_date, mission_start_date) + 1, 0)"
            ),
        )
        .selectExpr(
            "mission_name",
            "expected_hours",
            "covered_hours",
            "expected_hours - covered_hours AS missing_hours",
            f"if(unbroken < expected_hours, {first_missing}, NULL) AS first_missing_hour",
        )
    )


def find_gaps(vectors: DataFrame) -> DataFrame:
    """Find gaps of over an hour between a track's consecutive observations, and count the whole hours missing."""
    runs = find_runs(
        vectors.select(*TRACK_KEY, OBSERVED_AT).distinct(),
        TRACK_KEY,
        OBSERVED_AT,
        lit(True),
        HOUR,
    )
    return (
        runs.filter("next IS NOT NULL")
        .selectExpr(*TRACK_KEY, "last_time AS gap_start", "next.first_time AS gap_end")
        .withColumn(
            "missing_hours",
            _last_hour_before("gap_end") - time_bucket("gap_start", HOUR),
        )
    )


def interpolate_hourly_positions(
    states: DataFrame, max_gap: timedelta = MAX_INTERPOLATION_GAP
) -> DataFrame:
    """Resample positions to whole hours, using cubic Hermite interpolation where there is no observation.

    Each state generates the whole hours from its own timestamp (inclusive) to the next state's (exclusive).
    """
    next_observed_at = f"next.{OBSERVED_AT}"
    interval_columns = {
        "first_hour": _last_hour_before(OBSERVED_AT) + 1,
        "last_hour": coalesce(
            _last_hour_before(next_observed_at), time_bucket(OBSERVED_AT, HOUR)
        ),
        "seconds": time_between(OBSERVED_AT, next_observed_at, SECOND),
    }
    seconds = col("seconds")
    fraction = col("share")

    def interpolate_axis(position_column: str, velocity_column: str) -> Column:
        start = col(position_column)
        end = col(f"next.{position_column}")
        interpolated = hermite_interpolate(
            start,
            col(velocity_column) * seconds,
            end,
            col(f"next.{velocity_column}") * seconds,
            fraction,
        )
        return (
            when(col("interpolated"), interpolated)
            .otherwise(start)
            .alias(position_column)
        )

    return (
        with_neighbours(states, TRACK_KEY, OBSERVED_AT, STATE_COLUMNS, reach=max_gap)
        .withColumns(interval_columns)
        .filter("first_hour <= last_hour")
        .withColumn("hour", explode(sequence("first_hour", "last_hour")))
        .withColumn("hour_utc", timestamp_micros(col("hour") * to_micros(HOUR)))
        .withColumn("share", time_between(OBSERVED_AT, "hour_utc", SECOND) / seconds)
        .withColumn("interpolated", col("hour_utc") > col(OBSERVED_AT))
        .select(
            *TRACK_KEY,
            "hour_utc",
            *map(interpolate_axis, POSITION_COLUMNS, VELOCITY_COLUMNS),
            "interpolated",
        )
    )


def mission_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether each mission has a moon vector for every hour of its window."""
    return check_coverage(
        read_table(spark, data_dir, MISSIONS), read_table(spark, data_dir, VECTORS)
    )


def track_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the gaps in each track so that they can be backfilled."""
    return find_gaps(read_table(spark, data_dir, VECTORS))


def track_hourly_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resample every track to whole hours, interpolating gaps of up to six hours."""
    return interpolate_hourly_positions(
        get_latest_states(read_table(spark, data_dir, VECTORS))
    )
