"""Deduplicated catalog of physical events. Missions that overlap in time report the same events."""

from datetime import timedelta
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    count,
    count_distinct,
    date_add,
    explode,
    expr,
    hll_sketch_agg,
    hll_union_agg,
    lit,
    sequence,
    translate,
    trim,
)

from perilune.config import SKETCH_BITS
from perilune.functions.json_values import null_if_empty
from perilune.functions.times import time_bucket, utc_date
from perilune.operators.joins import lookup_join
from perilune.operators.series import sessionize
from perilune.plans.silver.events import DESCRIPTIVE_COLUMNS
from perilune.reporting import Report, report
from perilune.schemas import EVENT_SKETCHES, EVENTS
from perilune.sources.inputs import read_table
from perilune.sources.lake import Lake
from perilune.sources.table import Table

MATCH_TOLERANCE = timedelta(minutes=20)
SOLAR_ROTATION_DAYS = 27


def match_reports(
    events: DataFrame, tolerance: timedelta = MATCH_TOLERANCE
) -> DataFrame:
    """Sessionize reports with matching attributes into catalog entries, allowing gaps of up to `tolerance`.

    Reports in the same time bucket of width `tolerance` always share a session, so only the buckets
    are sorted and sessionized. This avoids pairwise comparison of reports.
    """
    match_keys = ("event_type", *DESCRIPTIVE_COLUMNS)
    normalised_columns = {
        name: translate(trim(coalesce(name, lit(""))), ascii_lowercase, ascii_uppercase)
        for name in DESCRIPTIVE_COLUMNS
    }
    timestamped_events = events.filter("event_time IS NOT NULL")
    reports = timestamped_events.withColumns(
        {**normalised_columns, "cell": time_bucket("event_time", tolerance)}
    )
    buckets = reports.groupBy(*match_keys, "cell").agg(
        F.min("event_time").alias("first"), F.max("event_time").alias("last")
    )
    bucket_sessions = sessionize(buckets, match_keys, "first", "last", tolerance).drop(
        "first", "last"
    )
    return (
        lookup_join(reports, bucket_sessions, [*match_keys, "cell"])
        .groupBy(*match_keys, "session")
        .agg(
            F.min("event_time").alias("first_time"),
            F.max("event_time").alias("last_time"),
            count("*").alias("reports"),
            count_distinct("mission_name").alias("mission_count"),
            count_distinct(null_if_empty("event_id")).alias("id_count"),
        )
        .drop("session")
    )


def add_to_sketches(events: DataFrame, target: Table) -> Report:
    """Merge event ids into the stored HyperLogLog sketch for their type and day. Duplicate ids count once."""
    merged_sketches = (
        events.filter("event_time IS NOT NULL AND event_id <> ''")
        .groupBy("event_type", utc_date("event_time").alias("event_date"))
        .agg(hll_sketch_agg("event_id", SKETCH_BITS).alias("event_id_sketch"))
        .union(target.read())
        .groupBy("event_type", "event_date")
        .agg(hll_union_agg("event_id_sketch").alias("event_id_sketch"))
    )
    return report("add_to_sketches", rows_written=target.overwrite(merged_sketches))


def estimate_distinct(
    sketches: DataFrame, window_days: int = SOLAR_ROTATION_DAYS
) -> DataFrame:
    """Estimate distinct events for each day that has a sketch, and for the `window_days` days ending on it."""
    return (
        sketches.withColumn("age", explode(sequence(lit(0), lit(window_days - 1))))
        .groupBy("event_type", date_add("event_date", "age").alias("event_date"))
        .agg(
            expr(
                "max(if(age = 0, hll_sketch_estimate(event_id_sketch), NULL)) AS day_events"
            ),
            expr(
                "hll_sketch_estimate(hll_union_agg(event_id_sketch)) AS rotation_events"
            ),
        )
        .filter("day_events IS NOT NULL")
    )


def event_report_matching(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a catalog of physical events by matching reports across missions, regardless of event id."""
    return match_reports(read_table(spark, data_dir, EVENTS))


def approx_distinct_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct events per day and per solar rotation from stored daily sketches."""
    sketch_table = Lake.sandbox(spark)[EVENT_SKETCHES]
    add_to_sketches(read_table(spark, data_dir, EVENTS), sketch_table)
    return estimate_distinct(sketch_table.read())
