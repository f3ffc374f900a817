"""Extract coronal mass ejection (CME) and geomagnetic storm measurements not covered by the common event schema."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_max,
    array_size,
    concat,
    expr,
    lit,
    struct,
    transform,
    try_element_at,
    when,
    zeroifnull,
)

from perilune.config import DEFAULT_MISSION
from perilune.functions.json_values import (
    json_is_true,
    json_number,
    json_objects,
    json_string,
)
from perilune.operators.ranking import latest_per_key
from perilune.plans.silver.event_parsing import (
    VERSION_ORDER_COLUMNS,
    explode_event_elements,
    event_id,
    json_time,
    get_event_field,
)
from perilune.schemas import RAW_EVENTS
from perilune.sources.inputs import read_table

EVENT_KEY_COLUMNS = ("mission_name", "event_id")


def extract_cme_analyses(
    responses: DataFrame, default_mission: str = DEFAULT_MISSION
) -> DataFrame:
    """Extract each CME's start time, speed and half angle, using the best analysis of its latest version.

    The best analysis is the last one flagged as most accurate, or the last one if none is flagged.
    """
    most_accurate = F.filter(
        "analyses", lambda analysis: json_is_true(analysis["isMostAccurate"])
    )
    versions = (
        explode_event_elements(
            responses.filter("source_endpoint = 'CME'"), default_mission
        )
        .withColumn(
            "analyses", array_compact(json_objects(get_event_field("cmeAnalyses")))
        )
        .withColumn("best", try_element_at(concat("analyses", most_accurate), lit(-1)))
    )
    return _select_latest_versions(
        versions,
        event_id=json_string(get_event_field("activityID")),
        start_time=json_time(get_event_field("startTime")),
        analyses=zeroifnull(array_size("analyses")),
        speed_km_s=json_number(expr("best['speed']")),
        half_angle_deg=json_number(expr("best['halfAngle']")),
    )


def extract_storm_readings(
    responses: DataFrame, default_mission: str = DEFAULT_MISSION
) -> DataFrame:
    """Return one row per Kp reading in the latest version of each storm, with the storm's peak Kp."""

    def parse_reading(reading: Column) -> Column:
        observed_at = json_time(reading["observedTime"])
        kp_index = json_number(reading["kpIndex"])
        return when(
            reading.isNotNull(),
            struct(observed_at.alias("observed_at"), kp_index.alias("kp_index")),
        )

    storms = _select_latest_versions(
        explode_event_elements(
            responses.filter("source_endpoint = 'GST'"), default_mission
        ),
        event_id=event_id("source_endpoint"),
        start_time=json_time(get_event_field("startTime")),
        readings=transform(json_objects(get_event_field("allKpIndex")), parse_reading),
    )
    return (
        storms.withColumn("storm_peak_kp", array_max("readings.kp_index"))
        .selectExpr("*", "posexplode(readings) AS (reading_index, reading)")
        .filter("reading IS NOT NULL")
        .select(
            *EVENT_KEY_COLUMNS,
            "reading_index",
            "start_time",
            "reading.*",
            "storm_peak_kp"
        )
    )


def _select_latest_versions(elements: DataFrame, **columns: Column) -> DataFrame:
    """Select `columns`, which must include `event_id`, from the latest version of each event that has an ID."""
    versions = elements.withColumns(columns).filter("event_id <> ''")
    projected = versions.select("mission_name", *columns, *VERSION_ORDER_COLUMNS)
    return latest_per_key(projected, EVENT_KEY_COLUMNS, VERSION_ORDER_COLUMNS).drop(
        *VERSION_ORDER_COLUMNS
    )


def cme_analysis_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the start time, speed and half angle of every CME in Bronze."""
    return extract_cme_analyses(read_table(spark, data_dir, RAW_EVENTS))


def storm_kp_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the three-hourly Kp readings of every geomagnetic storm in Bronze."""
    return extract_storm_readings(read_table(spark, data_dir, RAW_EVENTS))
