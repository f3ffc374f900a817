"""Key metrics for dashboard summary cards, with one row per mission."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, count_if, expr, when

from perilune.config import EVENT_TYPES
from perilune.functions.solar import flare_flux
from perilune.operators.ranking import latest_per_key
from perilune.plans.silver.event_parsing import RESPONSE_ORDER_COLUMNS
from perilune.plans.silver.events import event_key
from perilune.plans.silver.vectors import get_latest_magnitudes, filter_moon_vectors
from perilune.schemas import EVENTS, OBSERVED_AT, VECTORS
from perilune.sources.inputs import read_table


def summarise_missions(vectors: DataFrame, events: DataFrame) -> DataFrame:
    """Aggregate moon statistics and event counts by type for each mission with moon vectors or events.

    States and events are deduplicated to their latest fetch, so repeated fetches do not inflate the metrics.
    States with a zero position are placeholders and are excluded.
    """
    moon_stats = (
        get_latest_magnitudes(filter_moon_vectors(vectors))
        .filter("distance_km > 0")
        .groupBy("mission_name")
        .agg(
            count("*").alias("observations"),
            F.min(OBSERVED_AT).alias("first_observation"),
            F.max(OBSERVED_AT).alias("last_observation"),
            F.min("distance_km").alias("min_distance_km"),
            F.max("distance_km").alias("max_distance_km"),
            avg("speed_km_s").alias("avg_speed_km_s"),
        )
    )

    count_columns = {
        f"{event_type.lower()}_events": event_type for event_type in EVENT_TYPES
    }
    event_stats = (
        latest_per_key(
            events.select(event_key(), *RESPONSE_ORDER_COLUMNS, "class_type"),
            ["event_key"],
            RESPONSE_ORDER_COLUMNS,
        )
        .select("event_key.mission_name", "event_key.event_type", "class_type")
        .withColumn(
            "flux", when(expr("event_type = 'FLR'"), flare_flux(col("class_type")))
        )
        .groupBy("mission_name")
        .agg(
            *[
                count_if(col("event_type") == event_type).alias(name)
                for name, event_type in count_columns.items()
            ],
            expr(
                "max(if(flux IS NULL, NULL, struct(flux, class_type))).class_type AS strongest_flare"
            ),
        )
    )
    return moon_stats.join(event_stats, "mission_name", "full").fillna(
        0, ["observations", *count_columns]
    )


def mission_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each mission's observation period, moon distance and speed, event counts and strongest flare."""
    return summarise_missions(
        read_table(spark, data_dir, VECTORS), read_table(spark, data_dir, EVENTS)
    )
