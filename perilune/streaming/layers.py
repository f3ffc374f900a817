"""Streaming versions of the Bronze and Silver jobs, built from the same transformations."""

from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.streaming import StreamingQuery

from perilune.config import DEFAULT_MISSION
from perilune.operators.joins import unseen
from perilune.plans.bronze.ingest import (
    FEEDS,
    Feed,
    bronze_rows,
    get_earliest_deliveries,
)
from perilune.plans.bronze.landing import quarantine_replies
from perilune.plans.silver.events import select_summary_columns, upsert_events
from perilune.plans.silver.vectors import parse_vectors
from perilune.schemas import (
    DELIVERIES,
    EVENTS,
    LANDED,
    MISSIONS,
    RAW_EVENTS,
    RAW_VECTORS,
    REJECTED_RESPONSES,
    VECTORS,
)
from perilune.session import run_in_parallel
from perilune.sources.inputs import replay_table
from perilune.sources.lake import Lake
from perilune.sources.scratch import materialise
from perilune.sources.table import Batch
from perilune.streaming.batches import for_each_batch


def index_stored_bodies(lake: Lake) -> None:
    """Backfill the deduplication index with Bronze rows from other writers. Called once at stream startup."""
    dedup_keys = ["source_endpoint", "response_hash"]
    # Event rows in the legacy schema have no event type and are not indexed until they are migrated.
    bronze_dfs = [
        lake[feed.table]
        .read()
        .dropna(subset=feed.identity)
        .select(*dedup_keys, "ingested_at")
        for feed in FEEDS
    ]
    unindexed = unseen(
        reduce(DataFrame.union, bronze_dfs), lake[DELIVERIES].read(), dedup_keys
    ).dropDuplicates(dedup_keys)
    lake[DELIVERIES].append(
        unindexed.withColumns(dict.fromkeys(DELIVERIES.nullable, lit(None)))
    )


def store_in_bronze(responses: DataFrame, lake: Lake, batch: Batch) -> None:
    """Write a batch of responses to Bronze or to quarantine.

    Deduplication reads only the index partitions for the batch's hashes, not Bronze itself. The
    index is written last; if the job stops before then, `index_stored_bodies` backfills it.
    """
    missions = lake[MISSIONS].read()
    dedup_index = lake[DELIVERIES]

    def ingest_feed(feed: Feed) -> DataFrame:
        deliveries, _ = materialise(
            get_earliest_deliveries(responses, feed), "deliveries"
        )
        new_deliveries = unseen(
            deliveries,
            dedup_index.read_around(deliveries),
            ["source_endpoint", "response_hash"],
        )
        lake[feed.table].once_for(batch).append(
            bronze_rows(new_deliveries, responses, feed, missions)
        )
        return new_deliveries.select(*DELIVERIES.columns)

    quarantine = partial(quarantine_replies, responses, lake[REJECTED_RESPONSES])
    _, *index_updates = run_in_parallel(
        lake.spark, quarantine, *[partial(ingest_feed, feed) for feed in FEEDS]
    )
    dedup_index.append(reduce(DataFrame.union, index_updates))


def start_bronze_ingest(
    landed: DataFrame, lake: Lake, trigger_interval: str | None = None
) -> StreamingQuery:
    """Ingest responses into Bronze, deduplicating bodies per endpoint however late a duplicate arrives."""

    def process_batch(responses: DataFrame, batch: Batch) -> None:
        store_in_bronze(responses, lake, batch)

    index_stored_bodies(lake)
    return for_each_batch(
        landed, lake.checkpoint("bronze_ingest"), process_batch, trigger_interval
    )


def start_vector_parsing(
    responses: DataFrame,
    lake: Lake,
    default_mission: str = DEFAULT_MISSION,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Parse vectors from incoming Bronze responses and append them to Silver exactly once."""

    def process_batch(batch_df: DataFrame, batch: Batch) -> None:
        lake[VECTORS].once_for(batch).append(parse_vectors(batch_df, default_mission))

    return for_each_batch(
        responses, lake.checkpoint("vector_parsing"), process_batch, trigger_interval
    )


def start_event_upserts(
    responses: DataFrame,
    lake: Lake,
    default_mission: str = DEFAULT_MISSION,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Upsert the latest version of each event into Silver, regardless of arrival order."""

    def process_batch(batch_df: DataFrame, batch: Batch) -> None:
        upsert_events(batch_df, lake[EVENTS], default_mission)

    return for_each_batch(
        responses, lake.checkpoint("event_upserts"), process_batch, trigger_interval
    )


def stream_bronze_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the landed responses into an empty lake and return the index of Bronze deliveries."""
    lake = Lake.sandbox(spark)
    start_bronze_ingest(replay_table(spark, data_dir, LANDED), lake).awaitTermination()
    return lake[DELIVERIES].read()


def stream_vectors_parse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the Bronze vector responses into an empty lake and return the Silver vectors."""
    lake = Lake.sandbox(spark)
    start_vector_parsing(
        replay_table(spark, data_dir, RAW_VECTORS), lake
    ).awaitTermination()
    return lake[VECTORS].read().drop("processed_at")


def stream_events_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the Bronze event responses into an empty lake and return the Silver events."""
    lake = Lake.sandbox(spark)
    start_event_upserts(
        replay_table(spark, data_dir, RAW_EVENTS), lake
    ).awaitTermination()
    return select_summary_columns(lake[EVENTS].read())
