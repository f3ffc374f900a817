"""Write the ingestion audit log, then validate, reconcile and summarise it."""

import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from datetime import datetime, timezone
from functools import reduce

from pyspark.sql import Column, DataFrame, GroupedData, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    current_timestamp,
    explode,
    expr,
    format_string,
    isnotnull,
    isnull,
    lit,
    struct,
    when,
    zeroifnull,
)

from perilune.config import FINAL_STATUSES, RUN_STATUSES
from perilune.functions.http import HTTP_OK, status_code
from perilune.functions.times import SECOND, time_between, utc_date
from perilune.operators.joins import prefilter_by_batch_keys, unseen
from perilune.operators.quantiles import exact_quantiles
from perilune.plans.bronze.ingest import FEEDS, Feed, get_earliest_deliveries
from perilune.reporting import Report, log, report
from perilune.schemas import INGESTION_RUNS, LANDED, RAW_EVENTS, RAW_VECTORS
from perilune.sources.inputs import read_table
from perilune.sources.lake import Lake
from perilune.sources.scratch import materialise
from perilune.sources.table import Table

ATTEMPT_KEY = ("ingestion_run_id", "source_endpoint")


def audit_attempts(
    landed: DataFrame, get_written_rows: Callable[[Feed], DataFrame]
) -> DataFrame:
    """Build one audit row per landed run and endpoint.

    `get_written_rows` returns the Bronze rows written by a feed's runs. An attempt is `failed` if it has
    no HTTP 200 response with a body, and otherwise `skipped` if it wrote no new rows.
    """
    is_usable = status_code("response_status").eqNullSafe(HTTP_OK) & isnotnull(
        "response_body"
    )

    def aggregate_feed_attempts(feed: Feed) -> DataFrame:
        return (
            _group_by_attempt(landed, feed)
            .agg(
                F.min("ingested_at").alias("run_started_at"),
                F.max("ingested_at").alias("run_finished_at"),
                count("*").alias("records_requested"),
                F.max(is_usable).alias("usable"),
            )
            .join(
                get_written_rows(feed).groupBy(*ATTEMPT_KEY).count(),
                list(ATTEMPT_KEY),
                "left",
            )
            .withColumn("records_written", zeroifnull("count"))
            .withColumns(_feed_metadata_columns(feed))
        )

    is_failed = ~col("usable")
    outcome_columns = {
        "status": when(is_failed, "failed")
        .when(col("records_written") == 0, "skipped")
        .otherwise("succeeded"),
        "error_message": when(
            is_failed,
            format_string("No 200 with a body among %d replies", "records_requested"),
        ),
        "created_at": current_timestamp(),
    }
    attempts = reduce(DataFrame.unionByName, map(aggregate_feed_attempts, FEEDS))
    return attempts.withColumns(outcome_columns).select(
        *INGESTION_RUNS.columns, "records_requested"
    )


def log_starts(landed: DataFrame, target: Table) -> Report:
    """Append a `started` row for each landed run and endpoint that does not already have one."""

    def build_start_rows(feed: Feed) -> DataFrame:
        attempts = _group_by_attempt(landed, feed).agg(
            F.min("ingested_at").alias("run_started_at")
        )
        return attempts.withColumns(
            _feed_metadata_columns(feed) | {"status": lit("started")}
        )

    start_rows = reduce(DataFrame.unionByName, map(build_start_rows, FEEDS))
    new_start_rows = unseen(
        start_rows, target.read_around(landed), [*ATTEMPT_KEY, "status"]
    )
    return report(
        "log_starts", rows_written=target.append(_as_log_rows(new_start_rows))
    )


def log_attempts(attempts: DataFrame, target: Table) -> Report:
    """Append attempts whose status or row count differs from their latest final-status row.

    Unknown statuses are rejected. A run's responses may span several loads, so an attempt that already
    had a usable response is not marked as failed when a later load has none.
    """
    logged_attempts = get_logged_attempts(
        prefilter_by_batch_keys(target.read_around(attempts), attempts, ATTEMPT_KEY)
    )
    ignore_failure = expr("status = 'failed' AND final.status <> 'failed'")
    status = when(
        ignore_failure, expr("if(records_written = 0, 'skipped', 'succeeded')")
    ).otherwise(col("status"))
    changed_attempts = (
        attempts.join(logged_attempts, list(ATTEMPT_KEY), "left")
        .withColumns(
            {
                "status": status,
                "error_message": when(status == "failed", col("error_message")),
            }
        )
        .filter(
            "NOT (status <=> final.status AND records_written <=> final.records_written)"
        )
    )
    return report("log_attempts", rows_written=target.append(changed_attempts))


def log_outcomes(landed: DataFrame, lake: Lake) -> Report:
    """Log the final status of each ingested attempt, with its current total row count in Bronze."""

    def get_written_rows(feed: Feed) -> DataFrame:
        return prefilter_by_batch_keys(
            lake[feed.table].read().select(*ATTEMPT_KEY), landed, ATTEMPT_KEY
        )

    return log_attempts(audit_attempts(landed, get_written_rows), lake[INGESTION_RUNS])


@contextmanager
def logging_failure(job_name: str, target: Table) -> Iterator[None]:
    """If the block raises, append a `failed` row with the error, a new run ID and no endpoint, then re-raise."""
    started_at = datetime.now(timezone.utc)
    try:
        yield
    except Exception as error:
        row = {
            "ingestion_run_id": str(uuid.uuid4()),
            "job_name": job_name,
            "run_started_at": started_at,
            "run_finished_at": datetime.now(timezone.utc),
            "status": "failed",
            "error_message": f"{type(error).__name__}: {error}",
        }
        try:
            failure = target.spark.range(1, numPartitions=1).withColumns(
                {name: lit(row[name]) for name in row}
            )
            target.append(_as_log_rows(failure))
        except Exception:
            log.exception("The failure of %s could not be logged", job_name)
        raise


def _group_by_attempt(landed: DataFrame, feed: Feed) -> GroupedData:
    return (
        feed.share_of(landed)
        .filter("ingestion_run_id IS NOT NULL")
        .groupBy(*ATTEMPT_KEY)
    )


def _feed_metadata_columns(feed: Feed) -> dict[str, Column]:
    return {
        "job_name": lit(f"ingest_{feed.name}"),
        "source_system": lit(feed.source_system),
    }


def _as_log_rows(df: DataFrame) -> DataFrame:
    missing_columns = {
        name: lit(None) for name in INGESTION_RUNS.columns if name not in df.columns
    }
    return df.withColumns(missing_columns | {"created_at": current_timestamp()})


def find_rule_violations(runs: DataFrame) -> DataFrame:
    """Return one row per audit log entry and violated rule."""
    status = col("status")
    rules = {
        "bad_status": status.isNull() | ~status.isin(*RUN_STATUSES),
        "no_finish": status.isin(*FINAL_STATUSES) & isnull("run_finished_at"),
        "negative_duration": expr("run_finished_at < run_started_at"),
        "negative_count": expr("records_written < 0"),
        "no_error_text": expr("status = 'failed' AND coalesce(error_message, '') = ''"),
    }
    violated_rule = explode(
        array(*[when(is_violated, name) for name, is_violated in rules.items()])
    )
    return runs.select(
        *ATTEMPT_KEY, "status", "created_at", violated_rule.alias("rule_name")
    ).filter("rule_name IS NOT NULL")


def get_logged_attempts(runs: DataFrame) -> DataFrame:
    """Return one row per logged attempt, with its start time (`began_at`) and latest final-status row (struct `final`)."""
    final_record = struct(
        "created_at", "status", "records_written", "run_finished_at", "run_started_at"
    )
    return (
        runs.filter("source_endpoint IS NOT NULL")
        .groupBy(*ATTEMPT_KEY)
        .agg(
            F.min("run_started_at").alias("began_at"),
            F.max(when(col("status").isin(*FINAL_STATUSES), final_record)).alias(
                "final"
            ),
        )
    )


def reconcile_row_counts(
    runs: DataFrame, raw_vectors: DataFrame, raw_events: DataFrame
) -> DataFrame:
    """Return the attempts whose Bronze row count differs from the logged count."""
    bronze_counts = (
        raw_vectors.select(*ATTEMPT_KEY)
        .union(raw_events.select(*ATTEMPT_KEY))
        .groupBy(*ATTEMPT_KEY)
        .count()
    )
    finding = (
        when(isnull("status"), "unlogged")
        .when(expr("records_stored < records_logged"), "missing_rows")
        .otherwise("extra_rows")
    )
    return (
        get_logged_attempts(runs)
        .join(bronze_counts, list(ATTEMPT_KEY), "full")
        .selectExpr(
            *ATTEMPT_KEY,
            "final.status",
            "final.records_written AS records_logged",
            "zeroifnull(count) AS records_stored",
        )
        .filter("records_stored <> zeroifnull(records_logged)")
        .withColumn("finding", finding)
    )


def compute_daily_health(runs: DataFrame) -> DataFrame:
    """Compute attempt counts by status, and median and maximum duration, per endpoint and day."""
    group_keys = ["source_endpoint", "run_date"]
    duration_seconds = time_between(
        "final.run_started_at", "final.run_finished_at", SECOND
    )
    attempts = (
        get_logged_attempts(runs)
        .filter("began_at IS NOT NULL")
        .withColumns(
            {
                "run_date": utc_date("began_at"),
                "seconds": when(duration_seconds >= 0, duration_seconds),
            }
        )
    )
    status_counts = attempts.groupBy(*group_keys).agg(
        expr("count(*) AS attempts"),
        *[
            expr(f"count_if(final.status = '{status}') AS {status}")
            for status in FINAL_STATUSES
        ],
        expr("count_if(final IS NULL) AS unfinished"),
    )
    return status_counts.join(
        exact_quantiles(
            attempts, group_keys, "seconds", median_seconds=0.5, max_seconds=1.0
        ),
        group_keys,
        "left",
    )


def ingest_run_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log and return the fetched count, new row count and status for each landed run and endpoint."""
    landed = read_table(spark, data_dir, LANDED)

    def get_new_deliveries(feed: Feed) -> DataFrame:
        return unseen(
            get_earliest_deliveries(landed, feed),
            read_table(spark, data_dir, feed.table),
            feed.identity,
        )

    attempts, _ = materialise(audit_attempts(landed, get_new_deliveries), "attempts")
    log_attempts(attempts, Lake.sandbox(spark)[INGESTION_RUNS])
    return attempts.select(
        *ATTEMPT_KEY,
        "run_started_at",
        "run_finished_at",
        "status",
        "records_requested",
        "records_written",
        "error_message",
    )


def audit_rule_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the audit log rows that violate the status constraint or a consistency rule."""
    return find_rule_violations(read_table(spark, data_dir, INGESTION_RUNS))


def audit_bronze_reconcile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report row count mismatches between the audit log and Bronze."""
    return reconcile_row_counts(
        *[
            read_table(spark, data_dir, spec)
            for spec in (INGESTION_RUNS, RAW_VECTORS, RAW_EVENTS)
        ]
    )


def run_daily_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report ingestion attempt statuses and durations per endpoint and day."""
    return compute_daily_health(read_table(spark, data_dir, INGESTION_RUNS))
