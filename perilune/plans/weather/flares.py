"""Solar flare intensity and source location statistics."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    desc,
    expr,
    struct,
)

from perilune.functions.solar import flare_flux, is_major_flare, parse_solar_location
from perilune.functions.times import utc_month
from perilune.operators.ranges import add_rolling_aggregates
from perilune.operators.ranking import top_n_per_key
from perilune.schemas import EVENTS
from perilune.sources.inputs import read_table

GRID_DEGREES = 10


def get_flares_with_flux(events: DataFrame, *extra_columns: str) -> DataFrame:
    """Return each mission's distinct flares that have a well-formed class, with their `flux` in nW/m2."""
    return (
        events.filter("event_type = 'FLR'")
        .select("mission_name", "event_id", "event_time", "class_type", *extra_columns)
        .distinct()
        .withColumn("flux", flare_flux(col("class_type")))
        .filter("flux IS NOT NULL")
    )


def compute_rolling_flare_stats(events: DataFrame) -> DataFrame:
    """Compute each mission's rolling 24-hour flare count, total flux and peak flux at each flare timestamp."""
    stats_by_timestamp = (
        get_flares_with_flux(events.filter("event_time IS NOT NULL"))
        .groupBy("mission_name", "event_time")
        .agg(
            count("*").alias("flares"),
            F.sum("flux").alias("flux"),
            F.max("flux").alias("peak"),
        )
    )
    return add_rolling_aggregates(
        stats_by_timestamp,
        ["mission_name"],
        "event_time",
        timedelta(hours=24),
        sums={"flares_24h": "flares", "flux_24h": "flux"},
        maxima={"peak_flux_24h": "peak"},
    ).drop("flares", "flux", "peak")


def rank_regions(events: DataFrame, top_n: int = 3) -> DataFrame:
    """Return the `top_n` active regions by total flux for each mission."""
    region_stats = (
        get_flares_with_flux(
            events.filter("active_region_number IS NOT NULL"), "active_region_number"
        )
        .groupBy("mission_name", "active_region_number")
        .agg(
            count("*").alias("flare_count"),
            F.sum("flux").alias("total_flux"),
            F.max(struct("flux", "class_type"))["class_type"].alias("strongest_class"),
        )
    )
    ranked = top_n_per_key(
        region_stats,
        ["mission_name"],
        [desc("total_flux"), "active_region_number"],
        top_n,
    )
    return ranked.select("mission_name", "place", *region_stats.columns[1:])


def bin_flares_by_location(
    events: DataFrame, grid_degrees: int = GRID_DEGREES
) -> DataFrame:
    """Count flare reports per month and solar grid cell. Each cell is identified by its south-east corner."""
    latitude, longitude = parse_solar_location("source_location")
    return (
        events.filter("event_type = 'FLR' AND event_time IS NOT NULL")
        .withColumns({"latitude": latitude, "longitude": longitude})
        .filter("latitude IS NOT NULL")
        .groupBy(
            utc_month("event_time").alias("event_month"),
            expr(f"latitude - pmod(latitude, {grid_degrees:d}) AS latitude_cell"),
            expr(f"longitude - pmod(longitude, {grid_degrees:d}) AS longitude_cell"),
        )
        .agg(
            count("*").alias("reports"),
            count_if(is_major_flare("class_type")).alias("major_reports"),
            count_distinct("active_region_number").alias("region_count"),
        )
    )


def flare_index_rolling(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each mission's rolling 24-hour flare statistics at each flare timestamp."""
    return compute_rolling_flare_stats(read_table(spark, data_dir, EVENTS))


def active_region_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top three active regions by total flare flux for each mission."""
    return rank_regions(read_table(spark, data_dir, EVENTS))


def flare_location_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count flare reports by month and ten-degree solar grid cell."""
    return bin_flares_by_location(read_table(spark, data_dir, EVENTS))
