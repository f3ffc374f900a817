"""Denormalised serving tables for dashboards: hourly facts, event details and a daily summary."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, expr

from perilune.functions.solar import activity_score
from perilune.functions.times import utc_date, utc_hour
from perilune.plans.gold.timeline import build_lake_with_timeline
from perilune.reporting import Report, report
from perilune.schemas import (
    EVENTS,
    OBSERVED_AT,
    SERVING_EVENTS,
    SERVING_SUMMARY,
    SERVING_TIMELINE,
    TIMELINE,
)
from perilune.session import run_in_parallel
from perilune.sources.inputs import read_table
from perilune.sources.lake import Lake
from perilune.sources.table import Table


def build_timeline_facts(timeline: DataFrame) -> DataFrame:
    """Enrich the timeline with the date, hour and numeric activity score that charts group by."""
    columns = {
        "observation_date": utc_date(OBSERVED_AT),
        "observation_hour_utc": utc_hour(OBSERVED_AT),
        "space_weather_activity_score": activity_score(
            col("space_weather_activity_level")
        ),
    }
    return timeline.withColumns(columns).select(*SERVING_TIMELINE.columns)


def build_event_details(events: DataFrame) -> DataFrame:
    """Add the UTC date and hour to each event row. Both are null if `event_time` is null."""
    columns = {
        "event_date": utc_date("event_time"),
        "event_hour_utc": utc_hour("event_time"),
    }
    return events.withColumns(columns).select(*SERVING_EVENTS.columns)


def build_activity_summary(facts: DataFrame) -> DataFrame:
    """Aggregate hours, events, distance and speed by mission, day and activity level, weighting fact rows equally."""
    event_count_column = "nearby_space_weather_event_count"
    distance_column = "earth_moon_distance_km"
    return facts.groupBy(
        "mission_name", "observation_date", "space_weather_activity_level"
    ).agg(
        count("*").alias("timeline_hours"),
        F.sum(event_count_column).alias(event_count_column),
        *[
            expr(f"{agg}({distance_column}) AS {agg}_{distance_column}")
            for agg in ("avg", "min", "max")
        ],
        avg("moon_speed_km_s").alias("avg_moon_speed_km_s"),
        F.max("space_weather_activity_score").alias("max_space_weather_activity_score"),
    )


def refresh_facts(timeline: DataFrame, target: Table) -> Report:
    return report(
        "refresh_facts", timeline_rows=target.overwrite(build_timeline_facts(timeline))
    )


def refresh_event_details(events: DataFrame, target: Table) -> Report:
    return report(
        "refresh_event_details",
        event_rows=target.overwrite(build_event_details(events)),
    )


def refresh_summary(facts: DataFrame, target: Table) -> Report:
    return report(
        "refresh_summary", summary_rows=target.overwrite(build_activity_summary(facts))
    )


def refresh_serving(timeline: DataFrame, events: DataFrame, lake: Lake) -> Report:
    """Overwrite all three serving tables. The summary is built from the newly written fact table."""

    def refresh_facts_and_summary() -> Report:
        fact_table = lake[SERVING_TIMELINE]
        return refresh_facts(timeline, fact_table) | refresh_summary(
            fact_table.read(), lake[SERVING_SUMMARY]
        )

    timeline_report, details_report = run_in_parallel(
        lake.spark,
        refresh_facts_and_summary,
        lambda: refresh_event_details(events, lake[SERVING_EVENTS]),
    )
    return timeline_report | details_report


def serving_timeline_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh and return the hourly fact table."""
    lake = build_lake_with_timeline(spark, data_dir)
    refresh_facts(lake[TIMELINE].read(), lake[SERVING_TIMELINE])
    return lake[SERVING_TIMELINE].read().drop("processed_at")


def serving_events_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh and return the event detail table."""
    details_table = Lake.sandbox(spark)[SERVING_EVENTS]
    refresh_event_details(read_table(spark, data_dir, EVENTS), details_table)
    return details_table.read()


def serving_summary_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh all three serving tables and return the summary table."""
    lake = build_lake_with_timeline(spark, data_dir)
    refresh_serving(lake[TIMELINE].read(), read_table(spark, data_dir, EVENTS), lake)
    return lake[SERVING_SUMMARY].read()
