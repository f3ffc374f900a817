"""Plan requests for the fetcher, a plain HTTP client that runs outside Spark."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    concat_ws,
    count,
    date_sub,
    expr,
    inline,
    lit,
    row_number,
    struct,
    to_json,
    when,
)

from perilune.config import DEFAULT_MISSION, VECTOR_ENDPOINT
from perilune.functions.http import HTTP_OK
from perilune.functions.json_values import is_json_array, add_separator_spaces
from perilune.operators.sizing import repartition_if_small
from perilune.plans.missions import mission_or_default
from perilune.plans.silver.vectors import is_parsable_vector_response
from perilune.plans.tracks.completeness import build_observed_hour_bitmasks
from perilune.reporting import Report, report
from perilune.schemas import (
    MISSIONS,
    RAW_EVENTS,
    RAW_VECTORS,
    REQUESTS,
    SOURCE_ENDPOINTS,
    VECTORS,
)
from perilune.sources.inputs import read_files, read_table
from perilune.sources.scratch import new_scratch_path, write_and_count

# Ephemeris request parameters: hourly state vectors of the Moon (301) relative to Earth's center
# (500@399), returned as CSV embedded in JSON.
VECTOR_PARAMETERS = {
    "format": "json",
    "COMMAND": "301",
    "OBJ_DATA": "YES",
    "MAKE_EPHEM": "YES",
    "EPHEM_TYPE": "VECTORS",
    "CENTER": "500@399",
    "STEP_SIZE": "'1 h'",
    "VEC_TABLE": "2",
    "CSV_FORMAT": "YES",
}
ENDPOINTS_PER_ARRAY = 1_000


def cross_join_endpoints(rows: DataFrame, endpoints: DataFrame) -> DataFrame:
    """Cross join rows with endpoints. A small endpoint list is sent to every task as one array and exploded instead."""
    endpoints = endpoints.select(*SOURCE_ENDPOINTS.columns)
    if endpoints.count() > ENDPOINTS_PER_ARRAY:
        return rows.crossJoin(endpoints)
    endpoint_array = endpoints.agg(collect_list(struct("*"))).scalar()
    return rows.withColumn("endpoints", endpoint_array).select(
        *rows.columns, inline("endpoints")
    )


def plan_requests(missions: DataFrame, endpoints: DataFrame) -> DataFrame:
    """Build the request URL and parameters for every mission and endpoint. The fetcher adds its own access key."""
    start = col("mission_start_date")
    end = col("mission_end_date")
    is_vector_endpoint = col("source_endpoint") == VECTOR_ENDPOINT
    url = when(is_vector_endpoint, col("base_url")).otherwise(
        concat_ws("/", "base_url", "source_endpoint")
    )
    parameters = when(
        is_vector_endpoint, _build_vector_parameters(start, end)
    ).otherwise(_to_sorted_json(startDate=start, endDate=end))
    return (
        cross_join_endpoints(missions, endpoints)
        .withColumns({"request_url": url, "request_params_json": parameters})
        .select(*REQUESTS.columns)
    )


def plan_gap_requests(
    missions: DataFrame, endpoints: DataFrame, vectors: DataFrame
) -> DataFrame:
    """Build one vector backfill request per range of consecutive days with missing hours in a mission's window."""
    mission_days = missions.filter("mission_start_date <= mission_end_date").selectExpr(
        "mission_name",
        "mission_end_date",
        "explode(sequence(mission_start_date, mission_end_date)) AS day",
    )
    # The mission window ends at 00:00 on the last day, so only that day's first hour is expected.
    expected_hours_mask = "if(day < mission_end_date, shiftleft(1, 24) - 1, 1)"
    gap_id = date_sub(
        "day", row_number().over(Window.partitionBy("mission_name").orderBy("day"))
    )
    gaps = (
        mission_days.join(
            build_observed_hour_bitmasks(vectors), ["mission_name", "day"], "left"
        )
        .withColumn(
            "missing_hours",
            expr(f"bit_count({expected_hours_mask} & ~zeroifnull(hours))"),
        )
        .filter("missing_hours > 0")
        .withColumn("stretch", gap_id)
        .groupBy("mission_name", "stretch")
        .agg(
            expr("min(day) AS start_date"),
            expr("max(least(day + 1, mission_end_date)) AS stop_date"),
            expr("sum(missing_hours) AS missing_hours"),
        )
        .drop("stretch")
    )
    return cross_join_endpoints(
        gaps, endpoints.filter(col("source_endpoint") == VECTOR_ENDPOINT)
    ).select(
        *gaps.columns,
        col("base_url").alias("request_url"),
        _build_vector_parameters(col("start_date"), col("stop_date")).alias(
            "request_params_json"
        ),
    )


def _build_vector_parameters(start: Column, stop: Column) -> Column:
    static_params = {name: lit(value) for name, value in VECTOR_PARAMETERS.items()}
    return _to_sorted_json(**static_params, START_TIME=start, STOP_TIME=stop)


def _to_sorted_json(**fields: Column) -> Column:
    return add_separator_spaces(
        to_json(
            struct(
                *[fields[name].cast("string").alias(name) for name in sorted(fields)]
            )
        )
    )


def write_manifest(
    missions: DataFrame, endpoints: DataFrame, output_dir: str
) -> Report:
    """Write the requests as JSON Lines to a new directory, so a fetcher can read them without Spark."""
    return report(
        "write_manifest",
        requests=write_and_count(
            plan_requests(missions, endpoints), output_dir, "json"
        ),
    )


def find_backlog(
    missions: DataFrame,
    endpoints: DataFrame,
    raw_vectors: DataFrame,
    raw_events: DataFrame,
    default_mission: str = DEFAULT_MISSION,
) -> DataFrame:
    """Return mission and endpoint pairs with no response usable by Silver, with their attempt count and latest attempt."""

    def select_attempts(responses: DataFrame, is_usable: Column) -> DataFrame:
        return responses.select(
            mission_or_default(default_mission),
            "source_endpoint",
            struct("ingested_at", "response_status_code").alias("attempt"),
            is_usable.alias("usable"),
        )

    is_array = is_json_array(col("response_body"))
    attempt_summary = (
        select_attempts(raw_vectors, is_parsable_vector_response())
        .union(
            select_attempts(
                repartition_if_small(raw_events),
                (col("response_status_code") == HTTP_OK) & is_array,
            )
        )
        .groupBy("mission_name", "source_endpoint")
        .agg(
            count("*").alias("attempts"),
            F.max("attempt").alias("last"),
            F.max("usable").alias("usable"),
        )
    )
    return (
        cross_join_endpoints(missions, endpoints)
        .join(attempt_summary, ["mission_name", "source_endpoint"], "left")
        .filter("usable IS NOT TRUE")
        .selectExpr(
            "mission_name",
            "source_endpoint",
            "coalesce(attempts, 0) AS attempts",
            "last.ingested_at AS last_attempt_at",
            "last.response_status_code AS last_status_code",
        )
    )


def request_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the fetcher's request manifest for all missions and read it back."""
    manifest_dir = new_scratch_path(spark, "manifest")
    write_manifest(
        read_table(spark, data_dir, MISSIONS),
        read_table(spark, data_dir, SOURCE_ENDPOINTS),
        manifest_dir,
    )
    return read_files(spark, manifest_dir, REQUESTS, "json")


def refetch_backlog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the requests to retry because Bronze has no usable response for them."""
    specs = (MISSIONS, SOURCE_ENDPOINTS, RAW_VECTORS, RAW_EVENTS)
    return find_backlog(*[read_table(spark, data_dir, spec) for spec in specs])


def gap_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the vector requests needed to backfill each mission's missing hours without a full refetch."""
    return plan_gap_requests(
        *[
            read_table(spark, data_dir, spec)
            for spec in (MISSIONS, SOURCE_ENDPOINTS, VECTORS)
        ]
    )
