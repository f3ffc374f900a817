"""Orbital elements and close approaches derived from state vectors."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    atan2,
    col,
    count,
    create_map,
    degrees,
    expr,
    hypot,
    lit,
    nullifzero,
    try_divide,
    when,
)

from perilune.functions.geometry import cross, dot, length, vector_columns
from perilune.operators.proximity import find_pairs_within_radius
from perilune.operators.ranking import latest_per_key
from perilune.plans.silver.vectors import FETCH_ORDER_COLUMNS, get_latest_states
from perilune.schemas import (
    OBSERVED_AT,
    POSITION_COLUMNS,
    TRACK_KEY,
    VECTORS,
    VELOCITY_COLUMNS,
)
from perilune.sources.inputs import read_table

# Standard gravitational parameters in km3/s2.
GRAVITATIONAL_PARAMETERS = {"earth": 398600.4418, "moon": 4902.8}

SCREENING_RADIUS_KM = 1000.0

_ANGULAR_MOMENTUM_COLUMNS = ("hx", "hy", "hz")


def derive_orbital_elements(states: DataFrame) -> DataFrame:
    """Compute the two-body semi-major axis, eccentricity and inclination for each state.

    All three are null for a zero position or a center with no known gravitational parameter.
    The semi-major axis is negative for an unbound state.
    """
    position = vector_columns(POSITION_COLUMNS)
    velocity = vector_columns(VELOCITY_COLUMNS)
    angular_momentum = vector_columns(_ANGULAR_MOMENTUM_COLUMNS)
    center_mu = create_map(
        *[lit(part) for entry in GRAVITATIONAL_PARAMETERS.items() for part in entry]
    )[col("center")]
    mu, radius = col("mu"), col("radius")
    eccentricity = length(
        [
            c / mu - r / radius
            for c, r in zip(cross(velocity, angular_momentum), position)
        ]
    )
    has_orbital_plane = expr(
        "mu IS NOT NULL AND radius IS NOT NULL AND (hx <> 0 OR hy <> 0 OR hz <> 0)"
    )
    base_columns = {"mu": center_mu, "radius": nullifzero(length(position))}
    return states.withColumns(
        base_columns | dict(zip(_ANGULAR_MOMENTUM_COLUMNS, cross(position, velocity)))
    ).select(
        *TRACK_KEY,
        OBSERVED_AT,
        try_divide(lit(1.0), 2 / radius - dot(velocity, velocity) / mu).alias(
            "semi_major_axis_km"
        ),
        eccentricity.alias("eccentricity"),
        when(has_orbital_plane, degrees(atan2(hypot("hx", "hy"), "hz"))).alias(
            "inclination_deg"
        ),
    )


def find_close_approaches(
    vectors: DataFrame, radius_km: float = SCREENING_RADIUS_KM
) -> DataFrame:
    """Find pairs of bodies, across all missions, observed within `radius_km` of each other at the same time."""
    keys = (OBSERVED_AT, "center", "target_body")
    latest_positions = latest_per_key(
        vectors.select(*keys, *FETCH_ORDER_COLUMNS, *POSITION_COLUMNS),
        keys,
        FETCH_ORDER_COLUMNS,
    )
    nonzero_positions = latest_positions.filter("x_km <> 0 OR y_km <> 0 OR z_km <> 0")
    return (
        find_pairs_within_radius(
            nonzero_positions,
            [OBSERVED_AT, "center"],
            "target_body",
            POSITION_COLUMNS,
            radius_km,
        )
        .groupBy("center", col("first").alias("body_a"), col("second").alias("body_b"))
        .agg(
            count("*").alias("close_times"),
            F.min(OBSERVED_AT).alias("first_close_at"),
            F.max(OBSERVED_AT).alias("last_close_at"),
            F.min("separation").alias("min_separation_km"),
        )
    )


def orbital_elements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the semi-major axis, eccentricity and inclination for the latest version of each state vector."""
    return derive_orbital_elements(
        get_latest_states(read_table(spark, data_dir, VECTORS))
    )


def close_approaches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all pairs of tracked bodies that come within 1,000 km of each other."""
    return find_close_approaches(read_table(spark, data_dir, VECTORS))
