"""Streaming space weather monitoring: X-class flare alerts and event burst detection."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, isnotnull, lit
from pyspark.sql.streaming import StreamingQuery

from perilune.config import DEFAULT_WINDOW_HOURS
from perilune.functions.solar import has_flare_class
from perilune.functions.times import time_bucket
from perilune.operators.joins import prefilter_by_batch_keys, unseen
from perilune.operators.ranges import asof_join_nearest, filter_to_nearby_days
from perilune.operators.series import sessionize
from perilune.plans.silver.hourly import window_radius
from perilune.schemas import (
    EVENT_BURSTS,
    EVENTS,
    FLARE_ALERTS,
    FLARE_TRIGGERS,
    OBSERVED_AT,
    TRACK_TIMES,
    VECTORS,
)
from perilune.session import run_in_parallel
from perilune.sources.inputs import replay_table
from perilune.sources.lake import Lake
from perilune.sources.table import Batch
from perilune.streaming.batches import for_each_batch

BURST_GAP = timedelta(hours=6)


def start_flare_alerts(
    vectors: DataFrame,
    events: DataFrame,
    lake: Lake,
    window_hours: int = DEFAULT_WINDOW_HOURS,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Emit one alert per track and timestamp within the window of an X-class event for the same mission.

    Vectors and events may arrive in either order. New timestamps are matched against all known flare
    triggers, and new triggers cause stored timestamps on nearby days to be re-evaluated.
    """
    radius = window_radius(window_hours)

    def filter_near_flares(track_times: DataFrame, triggers: DataFrame) -> DataFrame:
        return filter_to_nearby_days(
            track_times, OBSERVED_AT, triggers, "flare_time", ["mission_name"], radius
        )

    def process_batch(batch_df: DataFrame, batch: Batch) -> None:
        times_table, triggers_table, alerts_table = [
            lake[spec].once_for(batch)
            for spec in (TRACK_TIMES, FLARE_TRIGGERS, FLARE_ALERTS)
        ]
        new_times = batch_df.filter("flare_time IS NULL").select(*TRACK_TIMES.columns)
        new_triggers = batch_df.filter("flare_time IS NOT NULL").select(
            *FLARE_TRIGGERS.columns
        )
        all_triggers = new_triggers.union(
            prefilter_by_batch_keys(
                triggers_table.read_around(batch_df), batch_df, ["mission_name"]
            )
        )

        candidates = filter_near_flares(new_times, all_triggers).union(
            filter_near_flares(times_table.read_around(new_triggers), new_triggers)
        )
        flares = all_triggers.groupBy("mission_name", "flare_time").agg(
            F.max("flare_class").alias("flare_class")
        )
        matches = asof_join_nearest(
            candidates, OBSERVED_AT, flares, "flare_time", ["mission_name"], radius
        )
        new_alerts = unseen(
            matches, alerts_table.read_around(batch_df), TRACK_TIMES.columns
        )
        run_in_parallel(
            lake.spark,
            lambda: alerts_table.append(new_alerts),
            lambda: times_table.append(new_times.distinct()),
            lambda: triggers_table.append(new_triggers.distinct()),
        )

    x_class_events = events.filter(
        isnotnull("event_time") & has_flare_class("class_type", "X")
    )
    combined_stream = vectors.select(*TRACK_TIMES.columns).unionByName(
        x_class_events.selectExpr(
            "mission_name", "event_time AS flare_time", "class_type AS flare_class"
        ),
        allowMissingColumns=True,
    )
    return for_each_batch(
        combined_stream,
        lake.checkpoint("flare_alerts"),
        process_batch,
        trigger_interval,
    )


def merge_bursts(
    events: DataFrame, existing_bursts: DataFrame, max_gap: timedelta = BURST_GAP
) -> DataFrame:
    """Return all bursts for missions with new events. An event may extend a burst or merge two into one."""

    def aggregate_intervals(intervals: DataFrame, group_col: str) -> DataFrame:
        agg_exprs = (
            "min(started_at)",
            "max(ended_at)",
            "sum(reports)",
            "sum(flare_reports)",
            "max(has_x_class)",
        )
        return (
            intervals.groupBy("mission_name", group_col)
            .agg(*map(expr, agg_exprs))
            .drop(group_col)
            .toDF(*EVENT_BURSTS.columns)
        )

    event_intervals = events.filter("event_time IS NOT NULL").withColumns(
        {
            "started_at": col("event_time"),
            "ended_at": col("event_time"),
            "reports": lit(1),
            "flare_reports": expr("if(event_type = 'FLR', 1, 0)"),
            "has_x_class": has_flare_class("class_type", "X"),
            "cell": time_bucket("event_time", max_gap),
        }
    )
    mission_bursts = existing_bursts.join(
        event_intervals.select("mission_name").distinct(), "mission_name", "left_semi"
    )
    intervals = aggregate_intervals(event_intervals, "cell").unionByName(mission_bursts)
    return aggregate_intervals(
        sessionize(intervals, ["mission_name"], "started_at", "ended_at", max_gap),
        "session",
    )


def start_event_bursts(
    events: DataFrame,
    lake: Lake,
    max_gap: timedelta = BURST_GAP,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Incrementally sessionize each mission's events into bursts, splitting on gaps longer than `max_gap`."""

    def process_batch(batch_df: DataFrame, batch: Batch) -> None:
        bursts_table = lake[EVENT_BURSTS].once_for(batch)
        bursts_table.replace(
            merge_bursts(batch_df, bursts_table.read_around(batch_df), max_gap),
            on=["mission_name"],
        )

    return for_each_batch(
        events, lake.checkpoint("event_bursts"), process_batch, trigger_interval
    )


def stream_flare_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the Silver vectors and events as two streams and return the resulting alerts."""
    lake = Lake.sandbox(spark)
    vectors, events = run_in_parallel(
        spark,
        lambda: replay_table(spark, data_dir, VECTORS, *TRACK_TIMES.columns),
        lambda: replay_table(
            spark, data_dir, EVENTS, "mission_name", "event_time", "class_type"
        ),
    )
    start_flare_alerts(vectors, events, lake).awaitTermination()
    return lake[FLARE_ALERTS].read()


def stream_event_bursts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream all Silver events and return the bursts, separated by gaps of more than six hours."""
    lake = Lake.sandbox(spark)
    events = replay_table(
        spark,
        data_dir,
        EVENTS,
        "mission_name",
        "event_type",
        "event_time",
        "class_type",
    )
    start_event_bursts(events, lake).awaitTermination()
    return lake[EVENT_BURSTS].read()
