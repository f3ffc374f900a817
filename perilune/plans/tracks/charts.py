"""Downsampled series and percentiles of distance and speed for charts."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    arrays_zip,
    count,
    expr,
    inline,
    inline_outer,
    lit,
    percentile_approx,
)

from perilune.config import QUANTILE_ACCURACY
from perilune.functions.geometry import length, vector_columns
from perilune.functions.times import utc_date
from perilune.plans.silver.vectors import get_latest_magnitudes
from perilune.schemas import (
    OBSERVED_AT,
    POSITION_COLUMNS,
    TRACK_KEY,
    VECTORS,
    VELOCITY_COLUMNS,
)
from perilune.sources.inputs import read_table

SERIES_COLUMNS = ("distance_km", "speed_km_s")
PERCENTILES = (1, 25, 50, 75, 99)


def downsample_series(magnitudes: DataFrame) -> DataFrame:
    """Keep the first, last, minimum and maximum point per track, series and day (M4 downsampling).

    This preserves the shape of a line chart. Ties for the minimum or maximum resolve to the earliest point.
    """

    def build_m4_expr(series: str) -> str:
        point = f"struct({OBSERVED_AT}, {series} AS point_value)"
        extrema = [
            f"min_by({point}, struct({sign}{series}, {OBSERVED_AT}))" for sign in "+-"
        ]
        return f"array_distinct(array(min({point}), max({point}), {', '.join(extrema)})) AS {series}"

    return (
        magnitudes.groupBy(*TRACK_KEY, utc_date(OBSERVED_AT).alias("day"))
        .agg(*[expr(build_m4_expr(series)) for series in SERIES_COLUMNS])
        .unpivot(list(TRACK_KEY), list(SERIES_COLUMNS), "series_name", "points")
        .select(*TRACK_KEY, "series_name", inline_outer("points"))
    )


def estimate_percentiles(
    vectors: DataFrame, percentiles: Sequence[int] = PERCENTILES
) -> DataFrame:
    """Estimate distance and speed percentiles over all stored rows using mergeable, bounded-size sketches."""
    quantiles = [percentile / 100 for percentile in percentiles]
    return (
        vectors.groupBy("mission_name", "center")
        .agg(
            count("*").alias("observations"),
            percentile_approx(
                length(vector_columns(POSITION_COLUMNS)), quantiles, QUANTILE_ACCURACY
            ).alias("distance_km"),
            percentile_approx(
                length(vector_columns(VELOCITY_COLUMNS)), quantiles, QUANTILE_ACCURACY
            ).alias("speed_km_s"),
        )
        .withColumn("percent_point", lit(list(percentiles)))
        .select(
            "mission_name",
            "center",
            "observations",
            inline(arrays_zip("percent_point", *SERIES_COLUMNS)),
        )
        .select(
            "mission_name", "center", "percent_point", "observations", *SERIES_COLUMNS
        )
    )


def chart_series_downsample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Downsample distance and speed for line charts, preserving each day's endpoints and extrema."""
    return downsample_series(
        get_latest_magnitudes(read_table(spark, data_dir, VECTORS))
    )


def approx_distance_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distance and speed percentiles per mission and center, for chart axes and outlier thresholds."""
    return estimate_percentiles(read_table(spark, data_dir, VECTORS))
