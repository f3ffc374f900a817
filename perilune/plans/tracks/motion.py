"""Detection of corrupt vectors and apsides from consecutive states of a track."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, greatest, lit

from perilune.functions.geometry import (
    distance,
    length,
    subtract_vectors,
    vector_columns,
)
from perilune.functions.times import HOUR, SECOND, time_between
from perilune.operators.series import with_neighbours
from perilune.plans.silver.vectors import get_latest_magnitudes, get_latest_states
from perilune.schemas import (
    OBSERVED_AT,
    POSITION_COLUMNS,
    STATE_COLUMNS,
    TRACK_KEY,
    VECTORS,
    VELOCITY_COLUMNS,
)
from perilune.sources.inputs import read_table

RESIDUAL_ABS_TOLERANCE_KM = 1.0
RESIDUAL_REL_TOLERANCE = 0.05


def find_implausible_steps(
    states: DataFrame,
    abs_tolerance_km: float = RESIDUAL_ABS_TOLERANCE_KM,
    rel_tolerance: float = RESIDUAL_REL_TOLERANCE,
) -> DataFrame:
    """Find steps of up to an hour whose displacement differs from that predicted by the mean endpoint velocity.

    The residual must exceed both `abs_tolerance_km` and `rel_tolerance` times the distance moved.
    """
    seconds = col("seconds")
    displacement = subtract_vectors(
        vector_columns(POSITION_COLUMNS, of="next"), vector_columns(POSITION_COLUMNS)
    )
    predicted = [
        (v0 + v1) / 2 * seconds
        for v0, v1 in zip(
            vector_columns(VELOCITY_COLUMNS),
            vector_columns(VELOCITY_COLUMNS, of="next"),
        )
    ]
    return (
        with_neighbours(states, TRACK_KEY, OBSERVED_AT, STATE_COLUMNS, reach=HOUR)
        .withColumn("seconds", time_between(OBSERVED_AT, f"next.{OBSERVED_AT}", SECOND))
        .select(
            *TRACK_KEY,
            col(OBSERVED_AT).alias("step_start"),
            col(f"next.{OBSERVED_AT}").alias("step_end"),
            length(displacement).alias("moved_km"),
            distance(displacement, predicted).alias("residual_km"),
        )
        .filter(
            col("residual_km")
            > greatest(lit(abs_tolerance_km), col("moved_km") * rel_tolerance)
        )
    )


def find_apsides(magnitudes: DataFrame) -> DataFrame:
    """Find strict local minima and maxima of distance from the center. Both neighbours must be within an hour."""
    apsis_expr = """CASE WHEN distance_km < previous.distance_km AND distance_km < next.distance_km THEN 'nearest'
                    WHEN distance_km > previous.distance_km AND distance_km > next.distance_km THEN 'farthest'
               END AS apsis"""
    apsides = (
        with_neighbours(magnitudes, TRACK_KEY, OBSERVED_AT, ["distance_km"], reach=HOUR)
        .selectExpr(*TRACK_KEY, OBSERVED_AT, apsis_expr, "distance_km", "speed_km_s")
        .filter("apsis IS NOT NULL")
    )
    hours_since_previous = time_between(
        f"previous.{OBSERVED_AT}", OBSERVED_AT, HOUR
    ).alias("hours_since_previous")
    return with_neighbours(apsides, [*TRACK_KEY, "apsis"], OBSERVED_AT).select(
        *apsides.columns, hours_since_previous
    )


def track_motion_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find steps where position and velocity are inconsistent, which suggests a corrupt vector."""
    return find_implausible_steps(
        get_latest_states(read_table(spark, data_dir, VECTORS))
    )


def track_apsides(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each track's periapses and apoapses, with the time since the previous apsis of the same type."""
    return find_apsides(get_latest_magnitudes(read_table(spark, data_dir, VECTORS)))
