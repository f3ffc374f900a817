"""Ingest landed responses into Bronze, deduplicated by content."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, desc, length, lit, to_json

from perilune.config import EVENT_TYPES, VECTOR_ENDPOINT
from perilune.functions.http import content_hash, status_code
from perilune.functions.json_values import parse_json_document, add_separator_spaces
from perilune.functions.times import utc_date
from perilune.operators.joins import lookup_join, unseen
from perilune.operators.ranking import earliest_per_key, top_n
from perilune.plans.bronze.landing import quarantine_replies, validate_responses
from perilune.reporting import Report, report
from perilune.schemas import (
    LANDED,
    MISSIONS,
    RAW_EVENTS,
    RAW_VECTORS,
    REJECTED_RESPONSES,
    TableSpec,
)
from perilune.session import run_in_parallel
from perilune.sources.inputs import read_table
from perilune.sources.lake import Lake
from perilune.sources.table import Table


@dataclass(frozen=True)
class Feed:
    """A source web service, with its endpoints, Bronze table and deduplication key (`identity`)."""

    name: str
    source_system: str
    endpoints: tuple[str, ...]
    table: TableSpec
    identity: tuple[str, ...]

    def share_of(self, landed: DataFrame) -> DataFrame:
        return landed.filter(col("source_endpoint").isin(*self.endpoints))


VECTOR_FEED = Feed(
    "vectors", "ephemeris_service", (VECTOR_ENDPOINT,), RAW_VECTORS, ("response_hash",)
)
EVENT_FEED = Feed(
    "events",
    "weather_service",
    EVENT_TYPES,
    RAW_EVENTS,
    ("response_hash", "event_type", "source_endpoint"),
)
FEEDS = (VECTOR_FEED, EVENT_FEED)

_FETCH_ORDER_COLUMNS = ("ingested_at", "landing_id")


def hash_valid_responses(landed: DataFrame, feed: Feed) -> DataFrame:
    """Return the feed's valid responses, adding `response_hash` and `event_type` for deduplication."""
    valid_responses = (
        validate_responses(feed.share_of(landed), feed.endpoints)
        .filter("reason IS NULL")
        .drop("reason", "response_status")
    )
    return valid_responses.withColumns(
        {
            "response_hash": content_hash("response_body"),
            "event_type": col("source_endpoint"),
        }
    )


def get_earliest_deliveries(landed: DataFrame, feed: Feed) -> DataFrame:
    """Return the feed's earliest delivery per deduplication key, without the response body."""
    metadata = hash_valid_responses(landed, feed).select(
        *dict.fromkeys(
            [
                *feed.identity,
                *_FETCH_ORDER_COLUMNS,
                "source_endpoint",
                "ingestion_run_id",
                "mission_name",
            ]
        ),
        length("response_body").alias("response_body_length"),
    )
    return earliest_per_key(metadata, feed.identity, _FETCH_ORDER_COLUMNS)


def to_bronze_rows(responses: DataFrame, feed: Feed) -> DataFrame:
    """Add the source system and ingestion date to hashed responses, and sort their request parameters by key."""
    sorted_params = add_separator_spaces(
        to_json(parse_json_document("request_params_json"))
    )
    return responses.withColumns(
        {
            "source_system": lit(feed.source_system),
            "request_params_json": coalesce(sorted_params, "request_params_json"),
            "ingested_date": utc_date("ingested_at"),
        }
    )


def bronze_rows(
    deliveries: DataFrame, landed: DataFrame, feed: Feed, missions: DataFrame
) -> DataFrame:
    """Build full Bronze rows for deliveries from `get_earliest_deliveries`, with mission dates where available.

    Upstream steps use only metadata, so the response bodies are shuffled just once, here.
    """
    join_keys = [*feed.identity, *_FETCH_ORDER_COLUMNS]
    with_dates = lookup_join(
        deliveries,
        missions.select(*MISSIONS.columns),
        ["mission_name"],
        "left",
        keys_like=landed,
    )
    responses = hash_valid_responses(landed, feed).join(
        with_dates.select(*join_keys, "mission_start_date", "mission_end_date"),
        join_keys,
    )
    # Deduplicate again: a file that landed twice produces multiple rows for the same delivery.
    return to_bronze_rows(earliest_per_key(responses, join_keys, []), feed)


def append_new_responses(
    landed: DataFrame, feed: Feed, target: Table, missions: DataFrame
) -> int:
    """Append the feed's responses whose deduplication key is not already in the target table."""
    new_deliveries = unseen(
        get_earliest_deliveries(landed, feed), target.read(), feed.identity
    )
    return target.append(bronze_rows(new_deliveries, landed, feed, missions))


def ingest(landed: DataFrame, feed: Feed, target: Table, missions: DataFrame) -> Report:
    """Append the feed's new responses, and report counts of requests, written rows and status codes.

    Responses are deduplicated against the target table itself, so reruns are idempotent regardless of
    where the previous run stopped.
    """
    target.ensure()
    # Safe to collect: at most 1,001 statuses for each of the feed's few endpoints.
    status_counts = (
        feed.share_of(landed)
        .groupBy("source_endpoint", status_code("response_status"))
        .count()
    )
    records_written, status_rows = run_in_parallel(
        target.spark,
        lambda: append_new_responses(landed, feed, target, missions),
        status_counts.collect,
    )
    statuses: dict[str, dict[int | None, int]] = {
        endpoint: {} for endpoint in feed.endpoints
    }
    for endpoint, status, count in status_rows:
        statuses[endpoint][status] = count
    return report(
        f"ingest_{feed.name}",
        records_requested=sum(count for _, _, count in status_rows),
        records_written=records_written,
        statuses=statuses,
    )


def get_latest_responses(raw_vectors: DataFrame, raw_events: DataFrame) -> DataFrame:
    """Return the latest 10 vector and 20 event responses, with each body replaced by its length."""
    order_by = [
        desc("ingested_at"),
        "event_type",
        "ingestion_run_id",
        "source_endpoint",
        "response_hash",
    ]

    def select_latest(responses: DataFrame, spec: TableSpec, limit: int) -> DataFrame:
        # Computing the cutoff first lets the scan skip row groups that contain only older bodies.
        cutoff = (
            responses.orderBy(order_by[0])
            .limit(limit)
            .agg(F.min("ingested_at"))
            .scalar()
        )
        metadata = responses.filter(col("ingested_at") >= cutoff).select(
            "ingestion_run_id",
            "source_system",
            "source_endpoint",
            "event_type",
            "response_status_code",
            length("response_body").alias("response_body_length"),
            "response_hash",
            "ingested_at",
            "ingested_date",
            "mission_name",
        )
        return top_n(metadata, order_by, limit).select(
            lit(spec.name).alias("table_name"), "*"
        )

    aligned_vectors = raw_vectors.withColumn("event_type", lit(None).cast("string"))
    return select_latest(aligned_vectors, RAW_VECTORS, 10).union(
        select_latest(raw_events, RAW_EVENTS, 20)
    )


def _ingest_into_copy(spark: SparkSession, data_dir: str, feed: Feed) -> DataFrame:
    lake = Lake.sandbox(spark)
    bronze = lake.copy_in(data_dir, feed.table)
    landed = feed.share_of(read_table(spark, data_dir, LANDED))
    run_in_parallel(
        spark,
        lambda: ingest(landed, feed, bronze, read_table(spark, data_dir, MISSIONS)),
        lambda: quarantine_replies(landed, lake[REJECTED_RESPONSES]),
    )
    with_body_length = bronze.read().withColumn(
        "response_body", length("response_body")
    )
    return with_body_length.withColumnRenamed("response_body", "response_body_length")


def bronze_vectors_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest landed ephemeris responses into a copy of the Bronze vector table, deduplicating by body."""
    return _ingest_into_copy(spark, data_dir, VECTOR_FEED)


def bronze_events_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest landed event responses into a copy of the Bronze event table, deduplicating by type and body."""
    return _ingest_into_copy(spark, data_dir, EVENT_FEED)


def bronze_recent_ingests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest responses from both Bronze tables, for spot checks after ingestion."""
    return get_latest_responses(
        read_table(spark, data_dir, RAW_VECTORS),
        read_table(spark, data_dir, RAW_EVENTS),
    )
