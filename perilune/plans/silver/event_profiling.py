"""Profile space-weather API responses: malformed bodies, timestamp formats, field names and types."""

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    count,
    expr,
    isnull,
    lit,
    lower,
    octet_length,
    schema_of_variant,
    to_json,
    when,
)

from perilune.config import EVENT_TYPES
from perilune.functions.http import HTTP_OK
from perilune.functions.json_values import (
    canonical_json,
    parse_json_document,
    json_int,
    json_objects,
    json_string,
    json_text,
    json_type,
    escape_lossy_json_values,
    placeholder_index,
)
from perilune.functions.times import read_time_text
from perilune.operators.sizing import repartition_if_small
from perilune.plans.silver.event_parsing import (
    INTEGER_FIELDS,
    NESTED_FIELDS,
    STRING_FIELDS,
    TIME_FIELDS,
    explode_event_elements,
    json_time,
)
from perilune.schemas import MALFORMED_EVENT_RESPONSES, RAW_EVENTS, REJECTED_VALUES
from perilune.sources.inputs import read_table
from perilune.sources.lake import Lake
from perilune.sources.scratch import materialise
from perilune.sources.table import Table

ALL_TIME_FIELDS = ("eventTime", *TIME_FIELDS.values())
ID_FIELDS = ("activityID", *(f"{event_type.lower()}ID" for event_type in EVENT_TYPES))
MALFORMED_OUTCOMES = ("no_body", "bad_json", "too_large", "not_array")
# A body over 64 MiB can exceed the 128 MiB VARIANT limit, so it may fail to parse even if it is valid JSON.
LARGE_BODY_BYTES = 64 << 20


def triage_event_responses(responses: DataFrame) -> DataFrame:
    """Add each response's `outcome` and its counts of object and non-object array elements."""
    succeeded = col("response_status_code") == HTTP_OK
    outcome = (
        when(~succeeded, "http_error")
        .when(expr("coalesce(response_body, '') = ''"), "no_body")
        .when(
            isnull("document") & (octet_length("response_body") > LARGE_BODY_BYTES),
            "too_large",
        )
        .when(isnull("document"), "bad_json")
        .when(isnull("elements"), "not_array")
        .when(col("object_elements") == 0, "no_events")
        .otherwise("ok")
    )
    return (
        repartition_if_small(responses)
        .withColumn("document", when(succeeded, parse_json_document("response_body")))
        .withColumn("elements", json_objects("document"))
        .withColumn(
            "object_elements", expr("coalesce(array_size(array_compact(elements)), 0L)")
        )
        .withColumn(
            "other_elements",
            expr("coalesce(array_size(elements), 0) - object_elements"),
        )
        .withColumn("outcome", outcome)
        .drop("document", "elements")
    )


def quarantine_malformed(responses: DataFrame, target: Table) -> DataFrame:
    """Write successful responses whose body is not a JSON array to the quarantine table for review.

    Returns the triage results for all responses, computed in the same pass over the bodies.
    """
    is_malformed = col("outcome").isin(*MALFORMED_OUTCOMES)
    malformed_body = when(is_malformed, col("response_body"))
    triaged, _ = materialise(
        triage_event_responses(responses).withColumn("response_body", malformed_body),
        "triage",
    )
    target.overwrite(
        triaged.filter(is_malformed).withColumnRenamed("outcome", "reason")
    )
    return triaged.select(
        "ingestion_run_id",
        "source_endpoint",
        "response_hash",
        "outcome",
        "object_elements",
        "other_elements",
    )


def extract_field_values(responses: DataFrame, field_names: Iterable[str]) -> DataFrame:
    """Unpivot the given fields of each event into `member_name` and `value`, skipping null or missing values."""
    stack_args = [f"'{name}', element['{name}']" for name in field_names]
    return (
        explode_event_elements(responses)
        .selectExpr(
            "*",
            f"stack({len(stack_args)}, {', '.join(stack_args)}) AS (member_name, value)",
        )
        .filter("value IS NOT NULL AND NOT is_variant_null(value)")
    )


def profile_time_strings(responses: DataFrame) -> DataFrame:
    """Count the distinct timestamp strings per field and parse each to UTC, or null if unparsable."""
    return (
        extract_field_values(responses, ALL_TIME_FIELDS)
        .groupBy("member_name", json_string(col("value")).alias("raw_text"))
        .agg(count("*").alias("occurrences"))
        .filter("raw_text IS NOT NULL")
        .select(
            "member_name",
            "raw_text",
            read_time_text("raw_text").alias("utc_time"),
            "occurrences",
        )
    )


def canonicalize_nested_values(responses: DataFrame) -> DataFrame:
    """Return each distinct nested value as canonical JSON, with its count regardless of source formatting.

    Equal values already have the same compact JSON, so the more expensive canonicalization runs once per value.
    """
    escaped = responses.withColumn(
        "response_body", escape_lossy_json_values(col("response_body"))
    )
    return (
        extract_field_values(escaped, NESTED_FIELDS.values())
        .groupBy("member_name", json_text(col("value")).alias("compact"))
        .agg(count("*").alias("occurrences"))
        .select(
            "member_name",
            canonical_json(col("compact")).alias("canonical_json"),
            "occurrences",
        )
    )


def find_rejected_values(responses: DataFrame) -> DataFrame:
    """Find source values that become null in Silver, with their location and rejection reason.

    An empty timestamp string is treated as missing, not invalid. ID fields of other event types are
    ignored because they are never parsed.
    """
    field_name = col("member_name")
    value = col("value")
    is_invalid_time = json_time(value).isNull() & (value.cast("string") != "")
    reason = (
        when(
            field_name.isin(*ID_FIELDS[1:])
            & (field_name != concat(lower("event_type"), lit("ID"))),
            None,
        )
        .when(placeholder_index(value).isNotNull(), "too_large")
        .when(field_name.isin(*ALL_TIME_FIELDS), when(is_invalid_time, "bad_time"))
        .when(
            field_name.isin(*INTEGER_FIELDS.values()),
            when(json_int(value).isNull(), "not_an_integer"),
        )
        .when(json_string(value).isNull(), "not_a_string")
    )
    # to_json would make the rejected value 1.0 indistinguishable from the valid integer 1.
    decimal_string = when(
        schema_of_variant(value).startswith("DECIMAL"),
        value.cast("double").cast("string"),
    )
    return (
        extract_field_values(
            responses,
            [
                *ID_FIELDS,
                *ALL_TIME_FIELDS,
                *INTEGER_FIELDS.values(),
                *STRING_FIELDS.values(),
            ],
        )
        .withColumns(
            {"reason": reason, "value_json": coalesce(decimal_string, to_json(value))}
        )
        .filter("reason IS NOT NULL")
        .select(*REJECTED_VALUES.columns)
    )


def profile_fields(responses: DataFrame) -> DataFrame:
    """Compute the count, share of events, and first and last seen times per endpoint, field and JSON type."""
    group_keys = ("source_endpoint", "member_name", "json_type")
    profile = (
        explode_event_elements(responses)
        .selectExpr(
            "source_endpoint",
            "bronze_ingested_at",
            "posexplode_outer(element) AS (place, member_name, value)",
        )
        .withColumn("json_type", json_type(col("value")))
        .groupBy(*group_keys)
        .agg(
            expr("count(*) AS occurrences"),
            # Count each event once: on its first field, or on its null-field row if the object is empty.
            expr("count_if(coalesce(place, 0) = 0) AS events"),
            expr("min(bronze_ingested_at) AS first_seen_at"),
            expr("max(bronze_ingested_at) AS last_seen_at"),
        )
    )
    share = col("occurrences") / F.sum("events").over(
        Window.partitionBy("source_endpoint")
    )
    with_share = profile.select(
        *group_keys,
        "occurrences",
        share.alias("share"),
        "first_seen_at",
        "last_seen_at",
    )
    return with_share.filter("member_name IS NOT NULL")


def event_response_triage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each Bronze event response by parsing outcome and quarantine the malformed ones."""
    return quarantine_malformed(
        read_table(spark, data_dir, RAW_EVENTS),
        Lake.sandbox(spark)[MALFORMED_EVENT_RESPONSES],
    )


def event_time_normalise(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each distinct timestamp string in the event feed with its UTC value, or null if unparsable."""
    return profile_time_strings(read_table(spark, data_dir, RAW_EVENTS))


def event_json_canonical(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return nested event fields as canonical JSON, so that equal values match regardless of formatting."""
    return canonicalize_nested_values(read_table(spark, data_dir, RAW_EVENTS))


def event_value_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and return the quarantine table of event values that failed to parse."""
    quarantine = Lake.sandbox(spark)[REJECTED_VALUES]
    quarantine.overwrite(find_rejected_values(read_table(spark, data_dir, RAW_EVENTS)))
    return quarantine.read()


def event_field_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each endpoint's fields and value types over time to detect schema drift."""
    return profile_fields(read_table(spark, data_dir, RAW_EVENTS))
