"""Event reporting statistics: instrument usage, report latency and notifications."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    collect_set,
    count,
    count_distinct,
    count_if,
    explode,
    explode_outer,
    expr,
    sort_array,
)

from perilune.functions.json_values import (
    parse_json_document,
    json_objects,
    json_string,
    distinct_member_strings,
    null_if_empty,
)
from perilune.functions.times import MINUTE, time_between, utc_month
from perilune.operators.quantiles import exact_quantiles
from perilune.operators.sizing import repartition_if_small
from perilune.plans.silver.event_parsing import json_time
from perilune.schemas import EVENTS
from perilune.sources.inputs import read_table

LATE_REPORT_MINUTES = 360


def count_instruments(events: DataFrame) -> DataFrame:
    """Count total reports and single-instrument reports per event type and instrument.

    A mission has few distinct instrument lists, so reports are pre-aggregated before the JSON is parsed.
    """
    return (
        events.groupBy("event_type", "mission_name", "instruments_json")
        .agg(expr("count(*) AS reports"), expr("max(event_time) AS last_event_time"))
        .withColumn(
            "names",
            distinct_member_strings(
                parse_json_document("instruments_json"), "displayName"
            ),
        )
        .select("*", explode_outer("names").alias("instrument"))
        .filter("instrument IS NOT NULL")
        .groupBy("event_type", "instrument")
        .agg(
            expr("sum(reports) AS reports"),
            expr("sum(if(size(names) = 1, reports, 0)) AS sole_reports"),
            expr("count(DISTINCT mission_name) AS mission_count"),
            expr("max(last_event_time) AS last_event_time"),
        )
    )


def measure_latency(events: DataFrame) -> DataFrame:
    """Compute report counts and exact event-to-submission latency quantiles (minutes) per event type and month."""
    group_keys = ["event_type", "event_month"]
    latencies = events.filter(
        "event_time IS NOT NULL AND submission_time IS NOT NULL"
    ).withColumns(
        {
            "event_month": utc_month("event_time"),
            "minutes": time_between("event_time", "submission_time", MINUTE),
        }
    )
    counts = latencies.groupBy(*group_keys).agg(
        count("*").alias("reports"),
        count_if(col("minutes") > LATE_REPORT_MINUTES).alias("late_reports"),
    )
    quantiles = exact_quantiles(
        latencies,
        group_keys,
        "minutes",
        median_minutes=0.5,
        p90_minutes=0.9,
        max_minutes=1.0,
    )
    return counts.join(quantiles, group_keys)


def summarise_notifications(events: DataFrame) -> DataFrame:
    """Return one row per mission and notification, summarising the events it covers."""
    return (
        repartition_if_small(events.filter("sent_notifications_json IS NOT NULL"))
        .withColumn(
            "message",
            explode(json_objects(parse_json_document("sent_notifications_json"))),
        )
        .withColumn("message_id", json_string(expr("message['messageID']")))
        .filter("message_id <> ''")
        .groupBy("mission_name", "message_id")
        .agg(
            F.min(json_time(expr("message['messageIssueTime']"))).alias("issued_at"),
            count_distinct(null_if_empty("event_id")).alias("event_count"),
            array_join(sort_array(collect_set("event_type")), ",").alias(
                "event_types_csv"
            ),
            F.min("event_time").alias("first_event_time"),
        )
    )


def instrument_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count how often each instrument reports each event type, and how often it is the only instrument listed."""
    return count_instruments(read_table(spark, data_dir, EVENTS))


def report_latency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latency from event to report submission, by event type and month."""
    return measure_latency(read_table(spark, data_dir, EVENTS))


def notification_digest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise the notifications referenced by events, with one row per mission and message."""
    return summarise_notifications(read_table(spark, data_dir, EVENTS))
