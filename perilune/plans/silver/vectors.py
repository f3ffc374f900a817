"""Parse ephemeris responses into state vectors and load them into Silver."""

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_distinct,
    explode,
    expr,
    isnull,
    lit,
    posexplode_outer,
    struct,
    when,
)

from perilune.config import CENTER, DEFAULT_MISSION, TARGET_BODY
from perilune.functions.geometry import distance, length, vector_columns
from perilune.functions.http import HTTP_OK
from perilune.functions.times import processing_time
from perilune.functions.vector_text import (
    BLOCK_START,
    INPUT_ERROR_MARKER,
    extract_block_lines,
    is_blank,
    split_line_fields,
    parse_calendar_time,
    response_text,
)
from perilune.operators.joins import unseen
from perilune.operators.ranking import top_n, latest_per_key
from perilune.operators.sizing import repartition_if_small
from perilune.plans.missions import mission_or_default
from perilune.reporting import Report, RowCounter, report
from perilune.schemas import (
    OBSERVED_AT,
    POSITION_COLUMNS,
    RAW_VECTORS,
    REJECTED_LINES,
    STATE_COLUMNS,
    TRACK_KEY,
    VECTORS,
    VELOCITY_COLUMNS,
)
from perilune.sources.inputs import read_table
from perilune.sources.lake import Lake
from perilune.sources.table import Table

FETCH_ORDER_COLUMNS = ("bronze_ingested_at", "source_ingestion_run_id")


def is_parsable_vector_response() -> Column:
    """Check whether a Bronze vector response succeeded, has a data block and reports no input error."""
    body = col("response_body")
    return (
        (col("response_status_code") == HTTP_OK)
        & body.contains(BLOCK_START)
        & ~body.contains(INPUT_ERROR_MARKER)
    )


def parse_vector_lines(responses: DataFrame) -> DataFrame:
    """Parse each response's data block into one row per line: `line_number`, `line_text`, its values and a `verdict`.

    The verdict is 'valid', 'blank', or the first validation error: 'layout', 'bad_time' or 'bad_number'. A
    response without a data block produces one row with a null verdict.
    """
    state_exprs = {
        name: expr(f"try_cast(fields[{index}] AS double)")
        for index, name in enumerate(STATE_COLUMNS, 2)
    }
    line = col("line_text")
    validation_status = (
        when(
            isnull("fields"),
            when(is_blank(line), "blank").when(line.isNotNull(), "layout"),
        )
        .when(isnull(OBSERVED_AT), "bad_time")
        .when(
            expr(
                " AND ".join(f"abs({name}) < double('inf')" for name in STATE_COLUMNS)
            ),
            "valid",
        )
        .otherwise("bad_number")
    )
    return (
        responses.withColumn("text", response_text("response_body"))
        .withColumn("lines", extract_block_lines("text"))
        .select("*", posexplode_outer("lines").alias("line_index", "line_text"))
        .withColumns(
            {"line_number": expr("line_index + 1"), "fields": split_line_fields(line)}
        )
        .withColumns(
            {
                "observation_julian_date": expr("try_cast(fields[0] AS double)"),
                OBSERVED_AT: parse_calendar_time(expr("fields[1]")),
                **state_exprs,
            }
        )
        # The explode blocks predicate pushdown. A pushed-down filter on `verdict` would parse each line again.
        .withColumn("verdict", explode(array(validation_status)))
        .drop("response_body", "text", "lines", "line_index", "fields")
    )


def parse_vectors(
    responses: DataFrame,
    default_mission: str = DEFAULT_MISSION,
    processed_at: datetime | None = None,
) -> DataFrame:
    """Parse the valid lines of Bronze vector responses into Silver rows. Supports streaming input."""
    return (
        parse_vector_lines(
            repartition_if_small(responses.filter(is_parsable_vector_response()))
        )
        .filter("verdict = 'valid'")
        .select(
            col("ingestion_run_id").alias("source_ingestion_run_id"),
            col("response_hash").alias("source_response_hash"),
            lit(TARGET_BODY).alias("target_body"),
            lit(CENTER).alias("center"),
            "observation_julian_date",
            OBSERVED_AT,
            *STATE_COLUMNS,
            mission_or_default(default_mission),
            col("ingested_at").alias("bronze_ingested_at"),
            processing_time(processed_at),
        )
    )


def load_vectors(
    responses: DataFrame,
    target: Table,
    default_mission: str = DEFAULT_MISSION,
    processed_at: datetime | None = None,
) -> Report:
    """Parse Bronze responses and replace each ingestion run's vectors in the target table.

    Runs with no valid lines keep their existing rows.
    """
    response_counter = RowCounter(responses.filter(is_parsable_vector_response()))
    rows_written = target.replace(
        parse_vectors(response_counter.rows, default_mission, processed_at),
        on=["source_ingestion_run_id"],
    )
    return report(
        "load_vectors",
        bronze_records_read=response_counter.total(),
        silver_records_written=rows_written,
    )


def not_loaded(responses: DataFrame, vectors: DataFrame) -> DataFrame:
    """Return the Bronze responses that have no corresponding rows in `vectors`."""
    loaded_keys = vectors.selectExpr(
        "source_ingestion_run_id AS ingestion_run_id",
        "source_response_hash AS response_hash",
    )
    return unseen(responses, loaded_keys, loaded_keys.columns)


def rejected_lines(responses: DataFrame) -> DataFrame:
    """Return the non-blank lines that `parse_vectors` drops, with the rejection reason."""
    return (
        parse_vector_lines(
            repartition_if_small(responses.filter(is_parsable_vector_response()))
        )
        .filter("verdict NOT IN ('valid', 'blank')")
        .selectExpr("ingestion_run_id", "line_number", "line_text", "verdict AS reason")
    )


def triage_vector_responses(responses: DataFrame) -> DataFrame:
    """Report each response's vector count and time range, or the reason it yields no vectors."""
    body = col("response_body")
    failure_reason = (
        when(col("response_status_code") != HTTP_OK, "http_error")
        .when(body.isNull() | (body == ""), "no_body")
        .when(body.contains(INPUT_ERROR_MARKER), "input_error")
        .when(~body.contains(BLOCK_START), "no_block")
    )
    classified = repartition_if_small(responses).withColumn("fault", failure_reason)
    outcome = expr(
        "CASE WHEN lines = 0 THEN 'no_block' WHEN valid_lines = 0 THEN 'no_vectors' ELSE 'ok' END"
    )
    return (
        parse_vector_lines(
            classified.withColumn("response_body", when(isnull("fault"), body))
        )
        .groupBy("ingestion_run_id", col("fault").alias("outcome"))
        .agg(
            expr("count(verdict) AS lines"),
            expr("count_if(verdict = 'valid') AS valid_lines"),
            expr("count_if(verdict NOT IN ('valid', 'blank')) AS rejected_lines"),
            expr(
                f"min({OBSERVED_AT}) FILTER (WHERE verdict = 'valid') AS first_observation"
            ),
            expr(
                f"max({OBSERVED_AT}) FILTER (WHERE verdict = 'valid') AS last_observation"
            ),
        )
        .withColumn("outcome", coalesce("outcome", outcome))
        .drop("lines")
    )


def filter_moon_vectors(vectors: DataFrame) -> DataFrame:
    """Filter to the geocentric Moon track, which every mission requests."""
    return vectors.filter(
        (col("target_body") == TARGET_BODY) & (col("center") == CENTER)
    )


def get_latest_states(
    vectors: DataFrame, columns: tuple[str, ...] = STATE_COLUMNS
) -> DataFrame:
    """Return the given columns from the most recent fetch for each track and timestamp."""
    keys = (*TRACK_KEY, OBSERVED_AT)
    return latest_per_key(
        vectors.select(*keys, *FETCH_ORDER_COLUMNS, *columns), keys, FETCH_ORDER_COLUMNS
    ).drop(*FETCH_ORDER_COLUMNS)


def get_latest_magnitudes(vectors: DataFrame) -> DataFrame:
    """Apply `get_latest_states` to only `distance_km` and `speed_km_s`, to reduce shuffle size."""
    magnitudes = {
        "distance_km": length(vector_columns(POSITION_COLUMNS)),
        "speed_km_s": length(vector_columns(VELOCITY_COLUMNS)),
    }
    return get_latest_states(vectors.withColumns(magnitudes), tuple(magnitudes))


def measure_revisions(vectors: DataFrame) -> DataFrame:
    """Measure the shift from the first to the latest state for each track and timestamp present in multiple runs."""
    versioned_state = struct(*FETCH_ORDER_COLUMNS, *STATE_COLUMNS)
    return (
        vectors.groupBy(*TRACK_KEY, OBSERVED_AT)
        .agg(
            count_distinct("source_ingestion_run_id").alias("run_count"),
            F.min(versioned_state).alias("first"),
            F.max(versioned_state).alias("latest"),
        )
        .filter("run_count > 1")
        .withColumns(
            {
                "first_run_id": col("first.source_ingestion_run_id"),
                "latest_run_id": col("latest.source_ingestion_run_id"),
                "position_shift_km": distance(
                    vector_columns(POSITION_COLUMNS, of="first"),
                    vector_columns(POSITION_COLUMNS, of="latest"),
                ),
                "velocity_shift_km_s": distance(
                    vector_columns(VELOCITY_COLUMNS, of="first"),
                    vector_columns(VELOCITY_COLUMNS, of="latest"),
                ),
            }
        )
        .drop("first", "latest")
    )


def silver_vectors_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all Bronze vector responses into a copy of the Silver vector table and return the result."""
    silver = Lake.sandbox(spark).copy_in(data_dir, VECTORS)
    load_vectors(read_table(spark, data_dir, RAW_VECTORS), silver)
    return silver.read().drop("processed_at")


def vector_response_triage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each Bronze vector response by parsing outcome, including why it yields no vectors, if so."""
    return triage_vector_responses(read_table(spark, data_dir, RAW_VECTORS))


def vector_line_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and return the quarantine table of ephemeris lines that failed to parse."""
    quarantine = Lake.sandbox(spark)[REJECTED_LINES]
    quarantine.overwrite(rejected_lines(read_table(spark, data_dir, RAW_VECTORS)))
    return quarantine.read()


def vectors_latest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest row per track and timestamp, with the row count before deduplication."""
    vectors = read_table(spark, data_dir, VECTORS).drop("processed_at")
    return latest_per_key(
        vectors, (*TRACK_KEY, OBSERVED_AT), FETCH_ORDER_COLUMNS, stored_rows=count("*")
    )


def vector_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the position and velocity shifts of states that were fetched more than once."""
    return measure_revisions(read_table(spark, data_dir, VECTORS))


def vectors_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 25 earliest Silver vectors, to spot-check a load."""
    vectors = read_table(spark, data_dir, VECTORS)
    preview = vectors.drop(
        "source_response_hash", "observation_julian_date", "bronze_ingested_at"
    )
    return top_n(preview, [OBSERVED_AT, "source_ingestion_run_id"], 25)
