"""Bronze table maintenance and integrity checks. Rewrites are atomic: an interrupted one leaves the table unchanged."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, expr, lit

from perilune.functions.http import content_hash, redact_params, redact_url
from perilune.functions.times import utc_date
from perilune.operators.joins import lookup_join
from perilune.operators.ranking import earliest_per_key
from perilune.reporting import Report, RowCounter, report
from perilune.schemas import RAW_EVENTS, RAW_VECTORS, TableSpec
from perilune.session import run_in_parallel
from perilune.sources.inputs import read_table
from perilune.sources.lake import Lake
from perilune.sources.table import Table

# The keys exclude `event_type` so that legacy-schema rows, which lack it, match their later duplicates.
RESPONSE_KEYS = {
    RAW_VECTORS.name: ("response_hash",),
    RAW_EVENTS.name: ("response_hash", "source_endpoint"),
}
_RESPONSE_ROW_KEY = (
    "ingestion_run_id",
    "source_endpoint",
    "response_hash",
    "ingested_at",
)


def upgrade_event_schema(raw_events: DataFrame) -> DataFrame:
    """Backfill `event_type` and `ingested_date` in legacy rows, and flag those rows as `upgraded`."""
    return raw_events.withColumns(
        {
            "upgraded": expr("event_type IS NULL OR ingested_date IS NULL"),
            "event_type": coalesce("event_type", "source_endpoint"),
            "ingested_date": coalesce("ingested_date", utc_date("ingested_at")),
        }
    )


def without_access_keys(responses: DataFrame) -> DataFrame:
    """Redact access keys from the request URL and parameters, and flag affected rows as `redacted`."""
    url = redact_url("request_url")
    params = redact_params("request_params_json")
    is_redacted = (url != col("request_url")) | (params != col("request_params_json"))
    return responses.withColumns(
        {"redacted": is_redacted, "request_url": url, "request_params_json": params}
    )


def deduplicate_responses(responses: DataFrame, spec: TableSpec) -> DataFrame:
    """Keep the earliest row per response, with its occurrence count (`copies`) and `last_seen_at` timestamp."""
    return earliest_per_key(
        responses,
        RESPONSE_KEYS[spec.name],
        ["ingested_at", "ingestion_run_id"],
        copies=count("*"),
        last_seen_at=F.max("ingested_at"),
    )


def find_corrupt_responses(responses: DataFrame) -> DataFrame:
    """Return the rows whose body is missing or does not match the stored hash."""
    return (
        responses.withColumn("actual_hash", content_hash("response_body"))
        .filter("actual_hash IS DISTINCT FROM response_hash")
        .select(
            "ingestion_run_id",
            "source_endpoint",
            "ingested_at",
            "response_hash",
            "actual_hash",
        )
        .withColumn("problem", expr("if(actual_hash IS NULL, 'no_body', 'mismatch')"))
    )


def upgrade_layout(table: Table) -> Report:
    """Rewrite the Bronze event table, backfilling missing event types and ingestion dates."""
    counter = RowCounter(upgrade_event_schema(table.read()), upgraded=col("upgraded"))
    rows_written = table.overwrite(counter.rows)
    return report(
        "upgrade_layout",
        rows_written=rows_written,
        rows_upgraded=counter.counts()["upgraded"],
    )


def redact_access_keys(table: Table) -> Report:
    """Rewrite a Bronze table with access keys redacted. The keys remain in older files until those are expired."""
    counter = RowCounter(without_access_keys(table.read()), redacted=col("redacted"))
    rows_written = table.overwrite(counter.rows)
    return report(
        "redact_access_keys",
        rows_written=rows_written,
        rows_redacted=counter.counts()["redacted"],
    )


def compact(table: Table) -> Report:
    """Deduplicate and rewrite a Bronze table. This also compacts the small files left by repeated appends."""
    return report(
        "compact",
        rows_written=table.overwrite(deduplicate_responses(table.read(), table.spec)),
    )


def _with_table_name(df: DataFrame, spec: TableSpec) -> DataFrame:
    return df.select(lit(spec.name).alias("table_name"), "*")


def _annotate_written_rows(
    table: Table, changes: DataFrame, *annotation_columns: str
) -> DataFrame:
    """Join `annotation_columns` from the planned changes onto the rows of the rewritten table."""
    annotations = changes.groupBy(*_RESPONSE_ROW_KEY).agg(
        *[F.max(column).alias(column) for column in annotation_columns]
    )
    return lookup_join(table.read(), annotations, _RESPONSE_ROW_KEY, "left")


def bronze_schema_upgrade(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upgrade a copy of the Bronze event table, and return each written row with its `upgraded` flag."""
    table = Lake.sandbox(spark).copy_in(data_dir, RAW_EVENTS)
    changes = upgrade_event_schema(table.read())
    upgrade_layout(table)
    return _annotate_written_rows(table, changes, "upgraded").select(
        "ingestion_run_id",
        "source_endpoint",
        "event_type",
        "response_hash",
        "ingested_at",
        "ingested_date",
        "upgraded",
    )


def bronze_key_redaction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Redact access keys in a copy of the Bronze event table, and return each written row with its `redacted` flag."""
    table = Lake.sandbox(spark).copy_in(data_dir, RAW_EVENTS)
    changes = without_access_keys(table.read())
    redact_access_keys(table)
    return _annotate_written_rows(table, changes, "redacted").select(
        *_RESPONSE_ROW_KEY, "request_url", "request_params_json", "redacted"
    )


def bronze_compaction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact copies of both Bronze tables, and return each retained row with its original occurrence count."""
    lake = Lake.sandbox(spark)
    columns = (
        "source_endpoint",
        "response_hash",
        "ingestion_run_id",
        "ingested_at",
        "mission_name",
    )

    def compact_copy(spec: TableSpec) -> DataFrame:
        table = lake.copy_in(data_dir, spec)
        deduplicated = deduplicate_responses(table.read().select(*columns), spec)
        compact(table)
        return _with_table_name(
            _annotate_written_rows(
                table, deduplicated, "copies", "last_seen_at"
            ).select(*deduplicated.columns),
            spec,
        )

    vectors, events = run_in_parallel(
        spark, lambda: compact_copy(RAW_VECTORS), lambda: compact_copy(RAW_EVENTS)
    )
    return vectors.union(events)


def bronze_hash_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the responses in either Bronze table that fail checksum validation."""
    vectors, events = [
        _with_table_name(
            find_corrupt_responses(read_table(spark, data_dir, spec)), spec
        )
        for spec in (RAW_VECTORS, RAW_EVENTS)
    ]
    return vectors.union(events)
