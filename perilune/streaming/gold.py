"""Incrementally refresh Silver and Gold as responses arrive, recomputing only the affected days."""

from collections.abc import Collection
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, unix_date
from pyspark.sql.streaming import StreamingQuery

from perilune.config import Settings
from perilune.functions.times import (
    DAY,
    explode_dates_within,
    to_micros,
    time_bucket,
    utc_date,
)
from perilune.operators.joins import lookup_join
from perilune.plans.audit.run_log import log_outcomes, log_starts, logging_failure
from perilune.plans.gold.serving import (
    build_activity_summary,
    build_event_details,
    build_timeline_facts,
)
from perilune.plans.gold.timeline import build_timeline, first_observation
from perilune.plans.missions import mission_or_default
from perilune.plans.silver.event_parsing import event_versions
from perilune.plans.silver.events import (
    event_key,
    find_new_or_updated_events,
    upsert_event_rows,
)
from perilune.plans.silver.hourly import (
    enrich_by_mission,
    group_missions_by_window,
    window_radius,
)
from perilune.plans.silver.vectors import not_loaded, parse_vectors
from perilune.schemas import (
    EVENTS,
    HOURLY,
    INGESTION_RUNS,
    MISSION_WINDOWS,
    OBSERVED_AT,
    RAW_EVENTS,
    RAW_VECTORS,
    SERVING_EVENTS,
    SERVING_SUMMARY,
    SERVING_TIMELINE,
    STALE_DAYS,
    TIMELINE,
    VECTORS,
    TableSpec,
)
from perilune.session import run_in_parallel
from perilune.sources.catalog import publish_dashboards
from perilune.sources.inputs import replay_table
from perilune.sources.lake import Lake
from perilune.sources.scratch import materialise
from perilune.sources.table import Batch, Table
from perilune.streaming.batches import for_each_batch
from perilune.streaming.layers import index_stored_bodies, store_in_bronze


def start_gold_refresh(
    vector_responses: DataFrame,
    event_responses: DataFrame,
    lake: Lake,
    settings: Settings | None = None,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Refresh both Silver tables, the timeline and the summary from two streams of Bronze responses.

    Both feeds run through one query, so there is one writer and one checkpoint.
    """
    settings = settings or Settings(lake.location)

    def process_batch(responses: DataFrame, batch: Batch) -> None:
        vector_batch = responses.filter("has_vectors")
        event_batch = responses.filter("NOT has_vectors")
        stale_days = store_in_silver(vector_batch, event_batch, lake, batch, settings)
        recompute_days(stale_days, (TIMELINE, SERVING_SUMMARY), lake, batch, settings)

    feeds = vector_responses.withColumn("has_vectors", lit(True)).unionByName(
        event_responses.withColumn("has_vectors", lit(False)), allowMissingColumns=True
    )
    return for_each_batch(
        feeds, lake.checkpoint("gold_refresh"), process_batch, trigger_interval
    )


def start_lake_refresh(
    landed: DataFrame,
    lake: Lake,
    settings: Settings | None = None,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Stream landed responses through all nine workflow tables, parsing each body only once.

    This is the incremental equivalent of the workflow's full Bronze reload and Gold rebuild.
    A stream sees each response only once, so it processes all event types.
    """
    settings = settings or Settings(lake.location)

    @logging_failure("lake_refresh", lake[INGESTION_RUNS])
    def process_batch(responses: DataFrame, batch: Batch) -> None:
        log_starts(responses, lake[INGESTION_RUNS])
        store_in_bronze(responses, lake, batch)
        log_outcomes(responses, lake)
        # A workflow run may have already loaded this batch's responses while the stream was stopped.
        pending_responses = not_loaded(
            lake[RAW_VECTORS].written_for(batch), lake[VECTORS].read()
        )
        stale_days = store_in_silver(
            pending_responses,
            lake[RAW_EVENTS].written_for(batch),
            lake,
            batch,
            settings,
        )
        recompute_days(
            stale_days,
            (HOURLY, TIMELINE, SERVING_TIMELINE, SERVING_SUMMARY),
            lake,
            batch,
            settings,
        )
        changed_events = lake[EVENTS].written_for(batch)
        upsert_event_rows(
            build_event_details(
                _semi_join_on_event_key(
                    lake[EVENTS].read_around(changed_events), changed_events
                )
            ),
            lake[SERVING_EVENTS],
        )
        publish_dashboards(lake, settings.database)

    index_stored_bodies(lake)
    return for_each_batch(
        landed, lake.checkpoint("lake_refresh"), process_batch, trigger_interval
    )


def store_in_silver(
    vector_responses: DataFrame,
    event_responses: DataFrame,
    lake: Lake,
    batch: Batch,
    settings: Settings,
) -> set[int]:
    """Append a batch's vectors, upsert its event versions, and return the stale dates as days since the epoch.

    The stale dates are persisted before the upsert, because the previous timestamp of a
    revised event is no longer available afterwards.
    """
    vector_table, event_table, stale_days_table = [
        lake[spec].once_for(batch) for spec in (VECTORS, EVENTS, STALE_DAYS)
    ]
    parse_args = (settings.default_mission, settings.processed_at)
    existing_events = event_table.read_around(
        event_responses.select(mission_or_default(settings.default_mission))
    )
    _, (changed_events, _) = run_in_parallel(
        lake.spark,
        lambda: vector_table.append(parse_vectors(vector_responses, *parse_args)),
        lambda: materialise(
            find_new_or_updated_events(
                event_versions(event_responses, *parse_args), existing_events
            ),
            "event-news",
        ),
    )
    vector_days = _find_days_affected_by_vectors(
        vector_table.written_for(batch), lake[TIMELINE]
    )
    stale_days_table.overwrite(
        vector_days.union(
            _find_days_affected_by_events(
                changed_events, existing_events, _get_max_window_radius(lake, settings)
            )
        ).distinct()
    )
    # Safe to collect: one row per calendar day, regardless of batch size.
    stale_days_df = stale_days_table.read().select(unix_date("observation_date"))
    _, day_rows = run_in_parallel(
        lake.spark,
        lambda: upsert_event_rows(changed_events, event_table),
        stale_days_df.collect,
    )
    return {epoch_day for (epoch_day,) in day_rows}


def recompute_days(
    days: Collection[int],
    target_specs: Collection[TableSpec],
    lake: Lake,
    batch: Batch,
    settings: Settings,
) -> None:
    """Recompute the given days for all missions from Silver, and replace them in the `target_specs` tables."""
    if not days:
        return
    padding_days = -(-_get_max_window_radius(lake, settings) // DAY)
    event_days = {
        day + offset
        for day in days
        for offset in range(-padding_days, padding_days + 1)
    }
    days_df = lake.spark.range(1, numPartitions=1).selectExpr(
        f"explode(array({', '.join(map(str, days))})) AS day"
    )
    candidate_vectors = lake[VECTORS].read_around(
        days_df.selectExpr(f"timestamp_micros(day * {to_micros(DAY)}) AS {OBSERVED_AT}")
    )
    vectors = _filter_by_days(days, candidate_vectors, OBSERVED_AT)
    events = _filter_by_days(event_days, lake[EVENTS].read(), "event_time")

    def write_if_target(df: DataFrame, spec: TableSpec) -> DataFrame:
        if spec not in target_specs:
            return df
        lake[spec].once_for(batch).replace(df, on=[spec.partitioning.key])
        return lake[spec].written_for(batch)

    missions_by_window = group_missions_by_window(lake[MISSION_WINDOWS])
    processed_at = settings.processed_at
    hourly = write_if_target(
        enrich_by_mission(
            vectors, events, settings.window_hours, missions_by_window, processed_at
        ),
        HOURLY,
    )
    timeline = write_if_target(
        build_timeline(
            hourly, first_observation(lake[VECTORS].read_earliest()), processed_at
        ),
        TIMELINE,
    )
    facts = write_if_target(build_timeline_facts(timeline), SERVING_TIMELINE)
    write_if_target(build_activity_summary(facts), SERVING_SUMMARY)


def _get_max_window_radius(lake: Lake, settings: Settings) -> timedelta:
    return window_radius(
        max([settings.window_hours, *group_missions_by_window(lake[MISSION_WINDOWS])])
    )


def _find_days_affected_by_vectors(
    new_vectors: DataFrame, timeline: Table
) -> DataFrame:
    """Return the dates of new vectors, plus all timeline dates if one precedes the start of the mission clock."""
    timestamps = new_vectors.select(OBSERVED_AT)
    if not timestamps.filter(
        col(OBSERVED_AT) < first_observation(timeline.read_earliest())
    ).isEmpty():
        timestamps = timestamps.union(timeline.read().select(OBSERVED_AT))
    return timestamps.select(utc_date(OBSERVED_AT).alias("observation_date"))


def _find_days_affected_by_events(
    changed_events: DataFrame, existing_events: DataFrame, radius: timedelta
) -> DataFrame:
    """Return the dates within `radius` of new event versions or the versions they replace."""
    timestamps = changed_events.select("event_time").union(
        _semi_join_on_event_key(existing_events, changed_events).select("event_time")
    )
    return timestamps.select(explode_dates_within("event_time", radius))


def _semi_join_on_event_key(left_df: DataFrame, right_df: DataFrame) -> DataFrame:
    return lookup_join(
        left_df.select("*", event_key()),
        right_df.select(event_key()),
        ["event_key"],
        "left_semi",
    )


def _filter_by_days(days: Collection[int], df: DataFrame, time_col: str) -> DataFrame:
    """Filter to the given epoch days. The additional range predicate lets the scan skip row groups."""
    start = min(days) * to_micros(DAY)
    end = (max(days) + 1) * to_micros(DAY)
    in_range = df.filter(
        f"{time_col} >= timestamp_micros({start}) AND {time_col} < timestamp_micros({end})"
    )
    return (
        in_range.withColumn("day", time_bucket(time_col, DAY))
        .filter(f"day IN ({', '.join(map(str, days))})")
        .drop("day")
    )


def stream_gold_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream both Bronze tables into an empty lake and return the dashboard summary."""
    lake = Lake.sandbox(spark)
    feeds = run_in_parallel(
        spark,
        lambda: replay_table(spark, data_dir, RAW_VECTORS),
        lambda: replay_table(spark, data_dir, RAW_EVENTS),
    )
    start_gold_refresh(*feeds, lake).awaitTermination()
    return lake[SERVING_SUMMARY].read()
