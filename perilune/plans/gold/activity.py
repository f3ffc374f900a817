"""Hourly activity levels for each mission, computed from that mission's own events."""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    expr,
    greatest,
    inline,
    isnotnull,
    lit,
    struct,
    trunc,
    when,
)

from perilune.config import DEFAULT_WINDOW_HOURS
from perilune.functions.solar import ACTIVITY_LEVELS, activity_level
from perilune.functions.times import (
    DAY,
    HOUR,
    to_micros,
    micros_between,
    shift_timestamp,
    utc_date,
)
from perilune.operators.ranges import (
    count_covering_spans,
    filter_to_nearby_days,
    add_centered_spans,
)
from perilune.operators.series import find_runs
from perilune.plans.silver.hourly import activity_conditions, window_radius
from perilune.reporting import Report, report
from perilune.schemas import DAILY_ACTIVITY, EVENTS, OBSERVED_AT, VECTORS
from perilune.sources.inputs import read_table
from perilune.sources.lake import Lake
from perilune.sources.table import Table

SWEEP_HOURS = (1, 3, 6, 12, 24)
LATE_REPORT_THRESHOLD = timedelta(hours=24)

HOUR_COUNT_COLUMNS = tuple(f"{level}_hours" for level in ACTIVITY_LEVELS)


def compute_mission_activity(
    vectors: DataFrame,
    events: DataFrame,
    window_hours: int = DEFAULT_WINDOW_HOURS,
    **extra_conditions: Column,
) -> DataFrame:
    """Return the nearby `events` count and `activity_level` for each mission and observation time."""
    spans = add_centered_spans(events, "event_time", window_radius(window_hours))
    counts = count_covering_spans(
        vectors,
        spans,
        ["mission_name"],
        OBSERVED_AT,
        **activity_conditions(),
        **extra_conditions,
    )
    return counts.withColumn("activity_level", _activity_level_for_prefix())


def _activity_level_for_prefix(prefix: str = "") -> Column:
    return activity_level(
        col(f"{prefix}events"),
        expr(f"{prefix}m_class > 0"),
        expr(f"{prefix}x_class > 0"),
    )


def _count_activity_by_view(
    vectors: DataFrame, events: DataFrame, views: dict[str, tuple[Column, Column]]
) -> DataFrame:
    """Compute activity counts for several event window definitions in a single pass.

    `views` maps an output column prefix to the inclusive start and end times at which an event is counted.
    """
    conditions = activity_conditions()
    spans = [
        struct(
            lit(view).alias("view"), start.alias("span_start"), end.alias("span_end")
        )
        for view, (start, end) in views.items()
    ]
    event_spans = (
        events.filter("event_time IS NOT NULL")
        .withColumns(conditions)
        .select("*", inline(array(*spans)))
    )
    view_conditions = {
        view + name: expr(f"view = '{view}' AND {name}")
        for view in views
        for name in conditions
    }
    return count_covering_spans(
        vectors, event_spans, ["mission_name"], OBSERVED_AT, **view_conditions
    )


def _window_around_event(window_hours: int) -> tuple[Column, Column]:
    radius = window_radius(window_hours)
    return shift_timestamp("event_time", -radius), shift_timestamp("event_time", radius)


def _count_hours_by_level() -> list[Column]:
    return [
        expr(f"count_if(activity_level = '{level}') AS {level}_hours")
        for level in ACTIVITY_LEVELS
    ]


def aggregate_daily_hours(activity: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Count observation times by activity level for each mission and day."""
    by_day = activity.groupBy(
        "mission_name", utc_date(OBSERVED_AT).alias("observation_date")
    )
    return by_day.agg(*_count_hours_by_level(), *extra_aggs)


def sweep_windows(
    vectors: DataFrame, events: DataFrame, window_sizes: Sequence[int] = SWEEP_HOURS
) -> DataFrame:
    """Count each mission's hours by activity level for each event window size."""
    counts = _count_activity_by_view(
        vectors,
        events,
        {f"w{hours}_": _window_around_event(hours) for hours in window_sizes},
    )
    stack_args = ", ".join(
        f"{hours}, w{hours}_events, w{hours}_m_class, w{hours}_x_class"
        for hours in window_sizes
    )
    return (
        counts.selectExpr(
            "*",
            f"stack({len(window_sizes)}, {stack_args}) AS (window_hours, events, m_class, x_class)",
        )
        .withColumn("activity_level", _activity_level_for_prefix())
        .groupBy("mission_name", "window_hours")
        .agg(*_count_hours_by_level(), F.sum("events").alias("event_matches"))
    )


def compute_point_in_time_activity(
    vectors: DataFrame, events: DataFrame, window_hours: int = DEFAULT_WINDOW_HOURS
) -> DataFrame:
    """Compute each hour's activity both from all events and from only those submitted by that hour."""
    start, end = _window_around_event(window_hours)
    known_from = when(isnotnull("submission_time"), greatest(start, "submission_time"))
    return _count_activity_by_view(
        vectors, events, {"all_": (start, end), "known_": (known_from, end)}
    ).select(
        "mission_name",
        OBSERVED_AT,
        col("all_events").alias("event_count"),
        col("known_events").alias("known_event_count"),
        _activity_level_for_prefix("all_").alias("activity_level"),
        _activity_level_for_prefix("known_").alias("known_activity_level"),
    )


def roll_up_activity(daily: DataFrame) -> DataFrame:
    """Roll up hours by activity level to day, month, mission and overall totals, with a mean score for each."""
    weighted_sum_sql = " + ".join(
        f"{score} * {column}" for score, column in enumerate(HOUR_COUNT_COLUMNS)
    )
    group_columns = ("mission_name", "observation_month", "observation_date")
    return (
        daily.withColumn("observation_month", trunc("observation_date", "month"))
        .rollup(*group_columns)
        .agg(
            expr(
                "array('day', 'month', 'mission', 'all')[bit_count(grouping_id())] AS grain"
            ),
            *[F.sum(column).alias(column) for column in HOUR_COUNT_COLUMNS],
        )
        .selectExpr(
            "grain",
            *group_columns,
            *HOUR_COUNT_COLUMNS,
            f"({weighted_sum_sql}) / ({' + '.join(HOUR_COUNT_COLUMNS)}) AS mean_score",
        )
    )


def find_episodes(activity: DataFrame) -> DataFrame:
    """Find runs of consecutive observations with the same activity level. A gap of over an hour also ends a run."""
    return find_runs(
        activity, ["mission_name"], OBSERVED_AT, col("activity_level"), HOUR
    ).selectExpr(
        "mission_name",
        "first_time AS started_at",
        "last_time AS ended_at",
        "state AS activity_level",
        "length AS observations",
        "previous.state AS previous_level",
    )


def apply_late_events(
    vectors: DataFrame,
    events: DataFrame,
    is_late: Column,
    target: Table,
    window_hours: int = DEFAULT_WINDOW_HOURS,
) -> Report:
    """Recompute and upsert each mission day that has a late-arriving event in any observation's window.

    `events` must contain all events, including the late ones. Affected days are fully recomputed
    rather than incrementally adjusted, so the operation is idempotent.
    """
    radius = window_radius(window_hours)
    late_events = events.filter(is_late)
    # Recomputing a day requires every event in the window of any of its observations.
    activity = compute_mission_activity(
        filter_to_nearby_days(
            vectors, OBSERVED_AT, late_events, "event_time", ["mission_name"], radius
        ),
        filter_to_nearby_days(
            events,
            "event_time",
            late_events,
            "event_time",
            ["mission_name"],
            2 * radius + DAY,
        ),
        window_hours,
        late=is_late,
    )
    affected_days = aggregate_daily_hours(
        activity, expr("max(late) > 0 AS refreshed")
    ).filter("refreshed")
    return report(
        "apply_late_events",
        days_refreshed=target.replace(
            affected_days, on=["mission_name", "observation_date"]
        ),
    )


def _read_silver_tables(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, data_dir, VECTORS), read_table(spark, data_dir, EVENTS)


def join_window_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare activity levels across event window sizes from 1 to 24 hours."""
    return sweep_windows(*_read_silver_tables(spark, data_dir))


def timeline_as_known(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the final and point-in-time activity levels for each hour."""
    return compute_point_in_time_activity(*_read_silver_tables(spark, data_dir))


def activity_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return hours by activity level per day, month and mission, for stacked charts and summary cards."""
    return roll_up_activity(
        aggregate_daily_hours(
            compute_mission_activity(*_read_silver_tables(spark, data_dir))
        )
    )


def activity_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each mission's continuous periods at the same activity level."""
    return find_episodes(
        compute_mission_activity(*_read_silver_tables(spark, data_dir))
    )


def summary_late_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the daily activity table from on-time events, then apply the late-arriving ones."""
    vectors, events = _read_silver_tables(spark, data_dir)
    is_late = micros_between("bronze_ingested_at", "processed_at") > to_micros(
        LATE_REPORT_THRESHOLD
    )
    daily_table = Lake.sandbox(spark)[DAILY_ACTIVITY]
    daily_table.overwrite(
        aggregate_daily_hours(
            compute_mission_activity(vectors, events.filter(~is_late)),
            expr("false AS refreshed"),
        )
    )
    apply_late_events(vectors, events, is_late, daily_table)
    return daily_table.read()
