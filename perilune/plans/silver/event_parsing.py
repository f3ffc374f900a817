"""Parse JSON arrays from the space-weather API into typed rows. Malformed response bodies never fail a job."""

from collections.abc import Iterable
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_append,
    coalesce,
    col,
    concat,
    expr,
    lit,
    lower,
    try_element_at,
    when,
)

from perilune.config import DEFAULT_MISSION
from perilune.functions.http import HTTP_OK
from perilune.functions.json_values import (
    parse_json_document,
    json_int,
    json_objects,
    json_string,
    json_text,
    sort_keys_by_code_point,
    null_if_empty,
)
from perilune.functions.times import processing_time, read_time_text
from perilune.operators.sizing import repartition_if_small
from perilune.plans.missions import mission_or_default
from perilune.schemas import EVENTS, RAW_EVENTS
from perilune.sources.inputs import read_table

# Silver column -> source JSON field, grouped by how the value is parsed.
STRING_FIELDS = {
    "catalog": "catalog",
    "location": "location",
    "source_location": "sourceLocation",
    "class_type": "classType",
    "link": "link",
    "note": "note",
}
TIME_FIELDS = {
    "event_start_time": "beginTime",
    "event_peak_time": "peakTime",
    "event_end_time": "endTime",
    "submission_time": "submissionTime",
}
INTEGER_FIELDS = {"version_id": "versionId", "active_region_number": "activeRegionNum"}
NESTED_FIELDS = {
    "instruments_json": "instruments",
    "linked_events_json": "linkedEvents",
    "sent_notifications_json": "sentNotifications",
}

# Sort keys for event versions: the version with the greatest values is the latest.
RESPONSE_ORDER_COLUMNS = (
    "bronze_ingested_at",
    "source_ingestion_run_id",
    "source_response_hash",
)
VERSION_ORDER_COLUMNS = (*RESPONSE_ORDER_COLUMNS, "element_index")


def get_event_field(name: str) -> Column:
    """Return the named field of the event object in the `element` column."""
    return try_element_at("element", lit(name))


def json_time(value: Column) -> Column:
    """Parse a JSON string as a timestamp. No type check is needed, as other JSON types never match the format."""
    return read_time_text(value.cast("string"))


def event_id(event_type: Column | str) -> Column:
    """Return the type-specific ID, such as flrID, falling back to activityID."""
    type_specific_id = try_element_at("element", concat(lower(event_type), lit("ID")))
    return coalesce(
        null_if_empty(json_string(type_specific_id)),
        json_string(get_event_field("activityID")),
    )


def explode_event_elements(
    responses: DataFrame,
    default_mission: str = DEFAULT_MISSION,
    keep: Iterable[str] = (),
    mark_responses: bool = False,
) -> DataFrame:
    """Explode successful JSON array responses into one row per object, with Silver's lineage columns.

    `element` maps the object's field names to their values and `element_index` is its position in the
    array. `keep` lists additional passthrough columns. With `mark_responses`, an empty object is appended
    to each array as a marker, so that an empty array still produces a row.
    """
    elements = json_objects(parse_json_document("response_body"))
    if mark_responses:
        elements = array_append(elements, expr("CAST(map() AS map<string,variant>)"))
    return (
        repartition_if_small(responses.filter(col("response_status_code") == HTTP_OK))
        .select(
            expr("ingestion_run_id AS source_ingestion_run_id"),
            expr("response_hash AS source_response_hash"),
            expr("ingested_at AS bronze_ingested_at"),
            expr("coalesce(event_type, source_endpoint) AS event_type"),
            mission_or_default(default_mission),
            "source_endpoint",
            *keep,
            elements.alias("elements"),
        )
        # A plain explode would make the optimizer add a size filter that parses each body again.
        .selectExpr("*", "posexplode_outer(elements) AS (element_index, element)")
        .filter("element IS NOT NULL")
        .drop("elements")
    )


def event_versions(
    responses: DataFrame,
    default_mission: str = DEFAULT_MISSION,
    processed_at: datetime | None = None,
) -> DataFrame:
    """Parse every event in the Bronze responses into a Silver row, plus `element_index`. Supports streaming input.

    Values of the wrong JSON type and unparsable timestamps become null.
    """
    columns = {
        "event_id": event_id("event_type"),
        "processed_at": processing_time(processed_at),
    }
    for field_mapping, parser in (
        (STRING_FIELDS, json_string),
        (TIME_FIELDS, json_time),
        (INTEGER_FIELDS, json_int),
        (NESTED_FIELDS, json_text),
    ):
        columns |= {
            column: parser(get_event_field(name))
            for column, name in field_mapping.items()
        }
    raw_event_time = get_event_field("eventTime").cast("string")
    event_time = when(raw_event_time != "", read_time_text(raw_event_time)).otherwise(
        col("event_start_time")
    )
    return (
        explode_event_elements(responses, default_mission)
        .withColumns(columns)
        .withColumns(
            {
                "event_time": event_time,
                **{name: sort_keys_by_code_point(col(name)) for name in NESTED_FIELDS},
            }
        )
        .select(*EVENTS.columns, "element_index")
    )


def event_versions_flatten(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all event versions in Bronze as typed rows, without deduplication."""
    return event_versions(read_table(spark, data_dir, RAW_EVENTS)).drop("processed_at")
