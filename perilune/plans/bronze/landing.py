"""Validate and quarantine landed responses, and report on fetch statuses, outages and volume."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    expr,
    forall,
    hll_sketch_agg,
    hll_sketch_estimate,
    isnotnull,
    isnull,
    lit,
    octet_length,
    percentile_approx,
    sha2,
    struct,
    to_json,
    when,
    xxhash64,
)

from perilune.config import ENDPOINTS, EVENT_TYPES, QUANTILE_ACCURACY, SKETCH_BITS
from perilune.functions.http import HTTP_OK, status_code
from perilune.functions.times import utc_month
from perilune.operators.joins import lookup_join, unseen
from perilune.operators.series import assign_balanced_slices, add_running_aggregate
from perilune.reporting import Report, report
from perilune.schemas import ACCEPTED, LANDED, REJECTED_RESPONSES, SOURCE_ENDPOINTS
from perilune.session import run_in_parallel
from perilune.sources.inputs import read_table
from perilune.sources.lake import Lake
from perilune.sources.table import Table


def validate_responses(
    landed: DataFrame, endpoints: DataFrame | Sequence[str] = ENDPOINTS
) -> DataFrame:
    """Add `response_status_code` and a rejection `reason`, which is null for valid responses.

    Error statuses and empty bodies pass validation: Bronze keeps them as a record of what the service returned.
    """
    if "raw_record" not in landed.columns:
        landed = landed.withColumn("raw_record", lit(None).cast("string"))
    if isinstance(endpoints, DataFrame):
        known_endpoints = endpoints.selectExpr(
            "source_endpoint", "true AS is_known"
        ).distinct()
        flagged = lookup_join(
            landed, known_endpoints, ["source_endpoint"], "left"
        ).select(*landed.columns, "is_known")
    else:
        flagged = landed.withColumn("is_known", col("source_endpoint").isin(*endpoints))
    required_columns = [name for name in LANDED.columns if name not in LANDED.nullable]
    reason = (
        when(isnotnull("raw_record"), "unreadable_record")
        .when(expr("is_known IS NOT TRUE"), "unknown_endpoint")
        .when(isnull("response_status_code"), "bad_status")
        .when(isnull("response_body"), "no_body")
        .when(
            expr(" OR ".join(f"{name} IS NULL" for name in required_columns)),
            "incomplete",
        )
    )
    with_status_code = flagged.withColumn(
        "response_status_code", status_code("response_status")
    )
    return with_status_code.withColumn("reason", reason).drop("is_known")


def quarantine_replies(
    landed: DataFrame, target: Table, endpoints: DataFrame | Sequence[str] = ENDPOINTS
) -> Report:
    """Append invalid responses, in full and with their rejection reason, to the quarantine table.

    Reruns are idempotent: responses are deduplicated by `landing_id`, or by a hash of the record if the ID is null.
    """
    record_hash = sha2(to_json(struct(*LANDED.columns, "raw_record")), 256)
    dedup_key = coalesce(col("landing_id").cast("string"), record_hash).alias(
        "identity"
    )
    rejected = (
        validate_responses(landed, endpoints)
        .filter("reason IS NOT NULL")
        .select("*", dedup_key)
        .dropDuplicates(["identity"])
    )
    existing = target.read_around(landed)
    # Use two scans so that all columns are read only for existing rows without a `landing_id`.
    existing_keys = (
        existing.filter("landing_id IS NULL")
        .select(dedup_key)
        .union(existing.selectExpr("string(landing_id)"))
    )
    return report(
        "quarantine_replies",
        records_rejected=target.append(unseen(rejected, existing_keys, ["identity"])),
    )


def sort_replies(
    landed: DataFrame,
    endpoints: DataFrame,
    accepted_table: Table,
    rejected_table: Table,
) -> Report:
    """Route each landed response to either the accepted or the rejected table."""
    valid_responses = validate_responses(landed, endpoints).filter("reason IS NULL")
    records_accepted, quarantine_report = run_in_parallel(
        accepted_table.spark,
        lambda: accepted_table.append(
            unseen(valid_responses, accepted_table.read(), ["landing_id"])
        ),
        lambda: quarantine_replies(landed, rejected_table, endpoints),
    )
    return report(
        "sort_replies", records_accepted=records_accepted, **quarantine_report
    )


def pivot_statuses_by_run(
    landed: DataFrame, event_types: Sequence[str] = EVENT_TYPES
) -> DataFrame:
    """Return one row per event run with each endpoint's latest status code, or null if it cannot be parsed."""
    status_record = struct(
        "ingested_at", "landing_id", status_code("response_status").alias("code")
    )
    status_columns = {
        event_type: f"{event_type.lower()}_status" for event_type in event_types
    }
    latest_statuses = [
        F.max(when(col("source_endpoint") == event_type, col("answer")))["code"].alias(
            column
        )
        for event_type, column in status_columns.items()
    ]
    return (
        landed.filter(col("source_endpoint").isin(*event_types))
        .withColumn("answer", status_record)
        .groupBy("ingestion_run_id")
        .agg(
            F.min("ingested_at").alias("started_at"),
            count("*").alias("records_requested"),
            *latest_statuses,
        )
        .withColumn(
            "all_ok",
            forall(
                array(*status_columns.values()), lambda code: code.eqNullSafe(HTTP_OK)
            ),
        )
    )


def find_outages(landed: DataFrame, min_failures: int = 2) -> DataFrame:
    """Find periods of consecutive failures per endpoint, with the recovery time of each.

    This is a gaps-and-islands grouping: an outage's failures and the success that ends it share the same
    count of preceding successes. The running count is computed in slices to avoid skew, since all rows
    belong to a few endpoints.
    """
    order_by = ["ingested_at", "landing_id"]
    success_flag = (
        status_code("response_status").eqNullSafe(HTTP_OK).cast("int").alias("ok")
    )
    responses = assign_balanced_slices(
        landed.select("source_endpoint", *order_by, "ingestion_run_id", success_flag),
        ["source_endpoint", *order_by],
    )
    with_success_count = add_running_aggregate(
        responses, ["source_endpoint"], "slice", order_by, F.sum, "ok"
    )
    return (
        with_success_count.groupBy("source_endpoint", expr("so_far - ok"))
        .agg(
            expr("min(struct(ingested_at, landing_id)) AS first"),
            expr("max(if(ok = 0, ingested_at, NULL)) AS last_failure_at"),
            expr("max(if(ok = 1, ingested_at, NULL)) AS recovered_at"),
            expr("count_if(ok = 0) AS failures"),
            expr("count(DISTINCT if(ok = 0, ingestion_run_id, NULL)) AS run_count"),
        )
        .filter(col("failures") >= min_failures)
        .selectExpr(
            "source_endpoint",
            "first.landing_id AS first_landing_id",
            "first.ingested_at AS started_at",
            "last_failure_at",
            "recovered_at",
            "failures",
            "run_count",
        )
    )


def profile_bodies(landed: DataFrame) -> DataFrame:
    """Compute exact volume, approximate distinct body count and approximate p95 size per endpoint and month."""
    return (
        landed.filter("response_body IS NOT NULL")
        .withColumns(
            {
                "bytes": octet_length("response_body").cast("long"),
                "body": xxhash64("response_body"),
            }
        )
        .groupBy("source_endpoint", utc_month("ingested_at").alias("ingested_month"))
        .agg(
            count("*").alias("responses"),
            F.sum("bytes").alias("total_bytes"),
            hll_sketch_estimate(hll_sketch_agg("body", SKETCH_BITS)).alias(
                "distinct_bodies"
            ),
            percentile_approx("bytes", 0.95, QUANTILE_ACCURACY).alias("p95_bytes"),
        )
    )


def landed_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split landed responses into accepted and rejected, and return the rejected ones with their reason."""
    lake = Lake.sandbox(spark)
    landed = read_table(spark, data_dir, LANDED)
    endpoints = read_table(spark, data_dir, SOURCE_ENDPOINTS)
    rejected_table = lake[REJECTED_RESPONSES]
    sort_replies(landed, endpoints, lake[ACCEPTED], rejected_table)
    return rejected_table.read().drop(
        "raw_record",
        "request_url",
        "request_params_json",
        "response_body",
        "mission_name",
    )


def run_status_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the status code returned by each of the five event endpoints in every run."""
    return pivot_statuses_by_run(read_table(spark, data_dir, LANDED))


def endpoint_outages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report endpoint outages (two or more consecutive failures) and their recovery times."""
    return find_outages(read_table(spark, data_dir, LANDED))


def approx_landing_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile landed volume and distinct bodies per endpoint and month, for Bronze capacity planning."""
    return profile_bodies(read_table(spark, data_dir, LANDED))
