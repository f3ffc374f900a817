"""Lineage, data quality and freshness checks of Silver against Bronze and the missions table."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    isnull,
    lit,
    unix_micros,
    when,
    zeroifnull,
)

from perilune.config import DEFAULT_MISSION, VECTOR_ENDPOINT
from perilune.functions.http import HTTP_OK, content_hash
from perilune.functions.times import (
    DAY,
    HOUR,
    SECOND,
    to_micros,
    utc_date,
    whole_units_between,
)
from perilune.operators.joins import unseen
from perilune.plans.bronze.landing import validate_responses
from perilune.plans.missions import mission_or_default
from perilune.plans.silver.event_parsing import event_versions
from perilune.plans.silver.events import find_new_or_updated_events
from perilune.plans.silver.vectors import not_loaded, parse_vectors
from perilune.schemas import (
    EVENTS,
    LANDED,
    MISSIONS,
    OBSERVED_AT,
    RAW_EVENTS,
    RAW_VECTORS,
    VECTORS,
)
from perilune.sources.inputs import read_table

JULIAN_DATE_OF_EPOCH = 2440587.5


def trace_lineage(bronze: DataFrame, silver: DataFrame) -> DataFrame:
    """Return the Bronze and Silver row counts and lineage status for each response in either layer."""
    response_key = ("ingestion_run_id", "response_hash")
    bronze_keys = bronze.selectExpr(
        *response_key,
        "true AS in_bronze",
        f"response_status_code = {HTTP_OK} AS succeeded",
    )
    silver_keys = silver.selectExpr(
        "source_ingestion_run_id", "source_response_hash", "false", "false"
    )
    lineage_status = (
        when(F.expr("bronze_rows = 0"), "orphan")
        .when(F.expr("silver_rows > 0"), "loaded")
        .when(col("succeeded"), "not_loaded")
        .otherwise("failed_fetch")
    )
    return (
        bronze_keys.union(silver_keys)
        .groupBy(*response_key)
        .agg(
            F.expr("count_if(in_bronze) AS bronze_rows"),
            F.expr("count_if(NOT in_bronze) AS silver_rows"),
            F.expr("max(succeeded) AS succeeded"),
        )
        .withColumn("lineage", lineage_status)
        .drop("succeeded")
    )


def count_rule_violations(
    df: DataFrame, time_column: str, missions: DataFrame, **rules: Column
) -> DataFrame:
    """Count checked and failed rows per mission and rule.

    In addition to the given rules, rows must belong to a known mission and fall within its date range.
    Rows are pre-aggregated by day to avoid a hot key in the join to `missions`.
    """
    daily_counts = df.groupBy("mission_name", utc_date(time_column).alias("day")).agg(
        count("*").alias("rows"),
        *[count_if(is_violated).alias(name) for name, is_violated in rules.items()],
    )
    failure_exprs = {
        "unknown_mission": "if(mission_start_date IS NULL, rows, 0)",
        "outside_window": "if(day < mission_start_date OR day > mission_end_date, rows, 0)",
        **{name: name for name in rules},
    }
    return (
        daily_counts.join(missions, "mission_name", "left")
        .groupBy("mission_name")
        .agg(
            F.expr("sum(rows) AS checked_rows"),
            *[F.expr(f"sum({expr}) AS {name}") for name, expr in failure_exprs.items()],
        )
        .unpivot(
            ["mission_name", "checked_rows"],
            list(failure_exprs),
            "rule_name",
            "failed_rows",
        )
        .select("mission_name", "rule_name", "checked_rows", "failed_rows")
    )


def check_vectors(vectors: DataFrame, missions: DataFrame) -> DataFrame:
    """Check that vectors have a non-zero position and a Julian date within one second of their timestamp."""
    julian_seconds = (col("observation_julian_date") - JULIAN_DATE_OF_EPOCH) * (
        DAY // SECOND
    )
    return count_rule_violations(
        vectors,
        OBSERVED_AT,
        missions,
        zero_position=F.expr("x_km = 0 AND y_km = 0 AND z_km = 0"),
        julian_mismatch=F.abs(
            julian_seconds - unix_micros(OBSERVED_AT) / to_micros(SECOND)
        )
        > 1,
    )


def check_events(events: DataFrame, missions: DataFrame) -> DataFrame:
    """Check that events have an ID and a timestamp, and do not end before they start."""
    return count_rule_violations(
        events,
        "event_time",
        missions,
        no_id=F.expr("coalesce(event_id, '') = ''"),
        no_time=isnull("event_time"),
        ends_before_start=F.expr("event_end_time < event_start_time"),
    )


def measure_freshness(
    landed: DataFrame,
    raw_vectors: DataFrame,
    raw_events: DataFrame,
    vectors: DataFrame,
    events: DataFrame,
    default_mission: str = DEFAULT_MISSION,
) -> DataFrame:
    """Return the latest successful fetch and pending response counts per mission and endpoint.

    A response is pending in landing if its body is not in Bronze, and pending in Bronze if loading it
    would add vectors or newer event versions. Duplicates of stored bodies and Bronze responses that yield
    no rows are therefore never pending. `silver_lag_hours` is the number of whole hours from the oldest
    pending response to the lake's latest successful fetch, plus one, or 0 if nothing is pending.
    """

    def select_fetches(df: DataFrame, pending_layer: str | None = None) -> DataFrame:
        layer = lit(pending_layer).cast("string").alias("waits_in")
        return df.select(
            mission_or_default(default_mission), "source_endpoint", "ingested_at", layer
        )

    def get_source_responses(silver_rows: DataFrame, endpoint_expr: str) -> DataFrame:
        response_columns = (
            "mission_name",
            "source_response_hash",
            "bronze_ingested_at AS ingested_at",
        )
        return silver_rows.selectExpr(
            f"{endpoint_expr} AS source_endpoint", *response_columns
        ).distinct()

    is_success = col("response_status_code") == HTTP_OK
    content_key = ["source_endpoint", "response_hash"]
    valid_responses = validate_responses(landed).filter(is_success & isnull("reason"))
    bronze = raw_vectors.unionByName(raw_events.drop("event_type"))
    pending_in_landing = unseen(
        valid_responses.withColumn("response_hash", content_hash("response_body")),
        bronze,
        content_key,
    )
    new_vectors = parse_vectors(not_loaded(raw_vectors, vectors), default_mission)
    new_events = find_new_or_updated_events(
        event_versions(raw_events, default_mission), events
    )
    pending_in_bronze = get_source_responses(new_vectors, f"'{VECTOR_ENDPOINT}'").union(
        get_source_responses(new_events, "event_type")
    )

    successful_fetches = select_fetches(valid_responses).union(
        select_fetches(bronze.filter(is_success))
    )
    lag_hours = (
        whole_units_between(
            "waiting_since", successful_fetches.agg(F.max("ingested_at")).scalar(), HOUR
        )
        + 1
    )
    return (
        successful_fetches.union(select_fetches(pending_in_landing, "landing"))
        .union(select_fetches(pending_in_bronze, "bronze"))
        .groupBy("mission_name", "source_endpoint")
        .agg(
            F.expr("max(ingested_at) AS newest_fetch"),
            *[
                F.expr(f"count_if(waits_in = '{layer}') AS waiting_in_{layer}")
                for layer in ("landing", "bronze")
            ],
            F.expr(
                "min(ingested_at) FILTER (WHERE waits_in IS NOT NULL) AS waiting_since"
            ),
        )
        .withColumn("silver_lag_hours", zeroifnull(lag_hours))
    )


def lake_freshness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the size and age of the Silver backlog per mission and endpoint, to detect stalled loads."""
    specs = (LANDED, RAW_VECTORS, RAW_EVENTS, VECTORS, EVENTS)
    # Only Bronze is required: responses may come from an inbox, and a Silver load may never have run.
    tables = [
        read_table(spark, data_dir, spec, missing_ok=spec.layer != "bronze")
        for spec in specs
    ]
    return measure_freshness(*tables)


def silver_lineage_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each Bronze response was loaded into Silver, and flag orphaned Silver rows."""
    vectors = trace_lineage(
        read_table(spark, data_dir, RAW_VECTORS), read_table(spark, data_dir, VECTORS)
    )
    events = trace_lineage(
        read_table(spark, data_dir, RAW_EVENTS), read_table(spark, data_dir, EVENTS)
    )
    return vectors.selectExpr("'vectors' AS feed", "*").union(
        events.selectExpr("'events'", "*")
    )


def silver_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report violation counts per Silver table, mission and data quality rule."""
    missions = read_table(spark, data_dir, MISSIONS)
    vectors = check_vectors(read_table(spark, data_dir, VECTORS), missions)
    events = check_events(read_table(spark, data_dir, EVENTS), missions)
    return vectors.select(lit(VECTORS.name).alias("table_name"), "*").union(
        events.select(lit(EVENTS.name), "*")
    )
