"""Ingestion monitoring: endpoint error rates and anomalous attempts."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, isnotnull, isnull, struct, when, window
from pyspark.sql.streaming import StreamingQuery

from perilune.config import FINAL_STATUSES
from perilune.functions.http import HTTP_OK, HTTP_TOO_MANY_REQUESTS, status_code
from perilune.functions.times import shift_timestamp
from perilune.plans.audit.run_log import ATTEMPT_KEY
from perilune.schemas import (
    ENDPOINT_ERRORS,
    INGESTION_RUNS,
    LANDED,
    RUN_FINDINGS,
    RUN_PROGRESS,
    RUN_WATCHLIST,
    WINDOW_DAY,
)
from perilune.session import session_settings
from perilune.sources.inputs import replay_table
from perilune.sources.lake import Lake
from perilune.sources.scratch import materialise
from perilune.sources.table import Batch
from perilune.streaming.batches import for_each_batch

ATTEMPT_TIMEOUT = timedelta(hours=1)
# Fixed for the query's lifetime, and every partition is committed in each batch. The error counts need only a few.
STATE_PARTITIONS = 4


def compute_error_rates(
    landed: DataFrame, window_duration: str = "6 hours", slide_duration: str = "1 hour"
) -> DataFrame:
    """Compute response, failure and throttling counts and the failure rate per endpoint over sliding windows."""
    return (
        landed.withColumn("code", status_code("response_status"))
        .groupBy(
            "source_endpoint", window("ingested_at", window_duration, slide_duration)
        )
        .agg(
            expr("count(*) AS responses"),
            expr(f"count_if(code IS DISTINCT FROM {HTTP_OK}) AS failures"),
            expr(f"count_if(code = {HTTP_TOO_MANY_REQUESTS}) AS throttled"),
        )
        .selectExpr(
            "*", "window.start AS window_start", "failures / responses AS failure_rate"
        )
        .select(*ENDPOINT_ERRORS.columns)
    )


def start_endpoint_errors(
    landed: DataFrame, lake: Lake, trigger_interval: str | None = None
) -> StreamingQuery:
    """Upsert error rates into a table, updating a window whenever a late response arrives for it.

    The counts stay in Spark's state store: one entry per endpoint and hour, regardless of response volume.
    """

    def process_batch(error_rates: DataFrame, batch: Batch) -> None:
        lake[ENDPOINT_ERRORS].replace(
            error_rates, on=[WINDOW_DAY, "source_endpoint", "window_start"]
        )

    with session_settings(
        landed.sparkSession, {"spark.sql.shuffle.partitions": str(STATE_PARTITIONS)}
    ):
        return for_each_batch(
            compute_error_rates(landed),
            lake.checkpoint("endpoint_errors"),
            process_batch,
            trigger_interval,
        )


def update_attempt_progress(log_rows: DataFrame, progress: DataFrame) -> DataFrame:
    """Return updated progress for attempts with new log rows. Duplicate and out-of-order rows are tolerated."""
    status = col("status")
    logged_at = col("created_at")
    updates = log_rows.select(
        *ATTEMPT_KEY,
        when(status == "started", logged_at),
        when(status.isin(*FINAL_STATUSES), logged_at),
        logged_at,
    ).toDF(*RUN_PROGRESS.columns)
    return (
        updates.unionByName(_join_on_attempt(progress, log_rows))
        .groupBy(*ATTEMPT_KEY)
        .agg(F.min("start_logged_at"), F.min("end_logged_at"), F.max("last_logged_at"))
        .toDF(*RUN_PROGRESS.columns)
    )


def flag_anomalous_attempts(
    progress: DataFrame, now: Column, timeout: timedelta = ATTEMPT_TIMEOUT
) -> DataFrame:
    """Return attempts that ended without a start, ended late, or are overdue, with the reason in `finding`."""
    deadline = shift_timestamp("start_logged_at", timeout)
    has_ended = isnotnull("end_logged_at")
    finding = (
        when(has_ended & isnull("start_logged_at"), "no_start")
        .when(col("end_logged_at") > deadline, "slow")
        .when(~has_ended & (now > deadline), "hanging")
    )
    return progress.withColumn("finding", finding).filter(
        "source_endpoint IS NOT NULL AND finding IS NOT NULL"
    )


def start_run_monitor(
    runs: DataFrame,
    lake: Lake,
    timeout: timedelta = ATTEMPT_TIMEOUT,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Maintain a table of anomalous attempts. Late log rows update or remove earlier findings.

    The latest timestamp in the whole log serves as the current time, so backfills and live runs produce
    the same findings. Each batch evaluates its own attempts plus a small watchlist, which holds the
    only other attempts whose findings can change as time advances.
    """

    def process_batch(log_rows: DataFrame, batch: Batch) -> None:
        progress = lake[RUN_PROGRESS]
        watchlist = lake[RUN_WATCHLIST]
        progress.once_for(batch).replace(
            update_attempt_progress(log_rows, progress.read_around(log_rows)),
            on=ATTEMPT_KEY,
        )
        unchanged_attempts = _join_on_attempt(watchlist.read(), log_rows, "left_anti")
        candidates, _ = materialise(
            progress.written_for(batch).unionByName(unchanged_attempts), "due-attempts"
        )
        now = candidates.agg(F.max("last_logged_at")).scalar()
        lake[RUN_FINDINGS].replace(
            flag_anomalous_attempts(candidates, now, timeout),
            on=ATTEMPT_KEY,
            also=candidates,
        )
        is_pending = isnull("end_logged_at") & (
            now <= shift_timestamp("start_logged_at", timeout)
        )
        watchlist.overwrite(
            candidates.filter(is_pending | (col("last_logged_at") == now))
        )

    return for_each_batch(
        runs.filter("created_at IS NOT NULL"),
        lake.checkpoint("run_watch"),
        process_batch,
        trigger_interval,
    )


def _join_on_attempt(
    progress: DataFrame, log_rows: DataFrame, how: str = "left_semi"
) -> DataFrame:
    # Use a struct key for a null-safe join, since rows without an endpoint still advance event time.
    join_key = struct(*ATTEMPT_KEY).alias("attempt")
    logged_keys = log_rows.select(join_key).distinct()
    return (
        progress.select("*", join_key).join(logged_keys, "attempt", how).drop("attempt")
    )


def stream_endpoint_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream all landed responses and return each endpoint's error rate over six-hour windows."""
    lake = Lake.sandbox(spark)
    landed = replay_table(
        spark, data_dir, LANDED, "source_endpoint", "response_status", "ingested_at"
    )
    start_endpoint_errors(landed, lake).awaitTermination()
    return lake[ENDPOINT_ERRORS].read()


def stream_run_watch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the full audit log and return attempts that are hanging, slow or missing a start entry."""
    lake = Lake.sandbox(spark)
    runs = replay_table(
        spark, data_dir, INGESTION_RUNS, *ATTEMPT_KEY, "status", "created_at"
    )
    start_run_monitor(runs, lake).awaitTermination()
    return lake[RUN_FINDINGS].read()
