"""Tests for Bronze ingestion, audit logging and maintenance. All access keys and malformed lines are synthetic."""

import json
from dataclasses import replace
from datetime import date

import pytest

from perilune.plans.audit.run_log import audit_attempts, log_attempts
from perilune.plans.bronze.ingest import EVENT_FEED, VECTOR_FEED, ingest
from perilune.plans.bronze.landing import quarantine_replies, sort_replies
from perilune.plans.bronze.upkeep import compact, redact_access_keys, upgrade_layout
from perilune.schemas import (
    ACCEPTED,
    INGESTION_RUNS,
    LANDED,
    MISSIONS,
    RAW_EVENTS,
    RAW_VECTORS,
    REJECTED_RESPONSES,
    SOURCE_ENDPOINTS,
)
from perilune.sources.inputs import read_files
from tests.support import (
    at,
    bronze_row,
    create_dataframe,
    landed_row,
    mission_row,
    collect_records,
    sha256,
    values,
    write_parquet_file,
)


def test_ingest_stores_response_with_hash_sorted_params_and_mission_dates(spark, lake):
    landed_df = create_dataframe(
        spark, LANDED, [landed_row(1, "vectors", "état", response_status=" 503")]
    )
    metrics = ingest(
        landed_df,
        VECTOR_FEED,
        lake[RAW_VECTORS],
        create_dataframe(spark, MISSIONS, [mission_row()]),
    )

    expected = (
        bronze_row("état", "vectors", response_status_code=503, ingested_at=at(101))
        | mission_row()
    )
    assert collect_records(lake[RAW_VECTORS].read()) == [
        {name: expected[name] for name in RAW_VECTORS.columns}
    ]
    assert metrics == {
        "records_requested": 1,
        "records_written": 1,
        "statuses": {"vectors": {503: 1}},
    }


def test_ingest_deduplicates_bodies_per_event_type_keeping_earliest(
    spark, lake, either_size
):
    responses = [
        landed_row(1, ingested_at=at(9)),
        landed_row(2, ingested_at=at(8)),
        landed_row(3, "CME"),
    ]
    landed_df = create_dataframe(spark, LANDED, responses)
    bronze = lake[RAW_EVENTS]
    missions_df = lake[MISSIONS].read()

    assert [
        ingest(landed_df, EVENT_FEED, bronze, missions_df)["records_written"]
        for _ in range(2)
    ] == [2, 0]
    assert values(bronze.read(), "event_type", "ingestion_run_id") == [
        ("CME", "run-3"),
        ("FLR", "run-2"),
    ]


def test_each_response_is_accepted_or_rejected_exactly_once(spark, lake):
    responses = [
        landed_row(1, body="", response_status="503"),
        landed_row(2, "flr", response_status=None),
        landed_row(3, body=None, response_status="timeout"),
        landed_row(4, body=None),
        landed_row(5, ingested_at=None),
    ]
    endpoints_df = create_dataframe(
        spark, SOURCE_ENDPOINTS, [{"source_endpoint": "FLR"}]
    )
    for _ in range(2):
        sort_replies(
            create_dataframe(spark, LANDED, responses),
            endpoints_df,
            lake[ACCEPTED],
            lake[REJECTED_RESPONSES],
        )

    assert values(lake[ACCEPTED].read(), "landing_id", "response_status_code") == [
        (1, 503)
    ]
    rejected = values(lake[REJECTED_RESPONSES].read(), "landing_id", "reason")
    assert rejected == [
        (2, "unknown_endpoint"),
        (3, "bad_status"),
        (4, "no_body"),
        (5, "incomplete"),
    ]


def test_malformed_lines_do_not_fail_ingestion(spark, lake, tmp_path):
    valid_line = json.dumps(landed_row(1, ingested_at="2024-03-09T00:00:00Z"))
    bad_timestamp_line = json.dumps(landed_row(2, body="[2]", ingested_at="soon"))
    (tmp_path / "replies.json").write_text(
        "\n".join([valid_line, bad_timestamp_line, valid_line[:40]])
    )
    landed_df = read_files(spark, str(tmp_path / "replies.json"), LANDED, "json")

    assert (
        ingest(landed_df, EVENT_FEED, lake[RAW_EVENTS], lake[MISSIONS].read())[
            "records_written"
        ]
        == 1
    )
    assert quarantine_replies(landed_df, lake[REJECTED_RESPONSES]) == {
        "records_rejected": 2
    }


@pytest.mark.parametrize("file_format", ["json", "csv"])
def test_malformed_line_is_quarantined_once_with_raw_text(
    spark, lake, tmp_path, file_format
):
    malformed_lines = ["not a record", "7,cut off", "{neither"]
    header = [",".join(LANDED.columns)] if file_format == "csv" else []
    (tmp_path / "replies").write_text(
        "\n".join([*header, *malformed_lines, malformed_lines[0], ""])
    )
    landed_df = read_files(spark, str(tmp_path / "replies"), LANDED, file_format)

    assert [
        quarantine_replies(landed_df, lake[REJECTED_RESPONSES])["records_rejected"]
        for _ in range(3)
    ] == [3, 0, 0]
    quarantined = values(lake[REJECTED_RESPONSES].read(), "raw_record", "reason")
    assert quarantined == [
        (line, "unreadable_record") for line in sorted(malformed_lines)
    ]


def test_each_attempt_is_logged_once_with_its_status(spark, lake):
    landed_df = create_dataframe(
        spark,
        LANDED,
        [
            landed_row(1),
            landed_row(2),
            landed_row(3, body="busy", response_status="503"),
        ],
    )
    ingest(landed_df, EVENT_FEED, lake[RAW_EVENTS], lake[MISSIONS].read())
    attempts_df = audit_attempts(landed_df, lambda feed: lake[feed.table].read())

    assert [
        log_attempts(attempts_df, lake[INGESTION_RUNS])["rows_written"]
        for _ in range(2)
    ] == [3, 0]
    logged = values(
        lake[INGESTION_RUNS].read(), "ingestion_run_id", "status", "records_written"
    )
    assert logged == [
        ("run-1", "succeeded", 1),
        ("run-2", "skipped", 0),
        ("run-3", "failed", 1),
    ]


def test_legacy_schema_table_supports_append_and_upgrade(spark, lake, tmp_path):
    added_columns = ("event_type", "ingested_date")
    legacy_spec = replace(
        RAW_EVENTS,
        columns=tuple(name for name in RAW_EVENTS.columns if name not in added_columns),
    )
    write_parquet_file(
        tmp_path / "older.parquet",
        legacy_spec,
        [bronze_row("[]", "GST", ingested_at=at(1))],
    )
    bronze = lake[RAW_EVENTS]
    bronze.start_from(str(tmp_path / "older.parquet"))
    ingest(
        create_dataframe(spark, LANDED, [landed_row(1)]),
        EVENT_FEED,
        bronze,
        lake[MISSIONS].read(),
    )

    assert [upgrade_layout(bronze)["rows_upgraded"] for _ in range(2)] == [1, 0]
    assert values(bronze.read(), *added_columns) == [
        ("FLR", date(2024, 3, 13)),
        ("GST", date(2024, 3, 9)),
    ]


def test_redaction_preserves_bodies_and_hashes(spark, lake):
    body = '["?api_key=part-of-the-body"]'
    row = bronze_row(
        body,
        request_url="/FLR?api_key=made-up",
        request_params_json='{"api_key": "made-up"}',
    )
    bronze = lake[RAW_EVENTS]
    bronze.append(create_dataframe(spark, RAW_EVENTS, [row]))

    assert [redact_access_keys(bronze)["rows_redacted"] for _ in range(2)] == [1, 0]
    assert "made-up" not in str(collect_records(bronze.read()))
    assert values(bronze.read(), "response_body", "response_hash") == [
        (body, sha256(body))
    ]


def test_compaction_keeps_earliest_duplicate_with_its_body(spark, lake):
    earliest_row = bronze_row("[1]", run="first", ingested_at=at(1), event_type=None)
    bronze = lake[RAW_EVENTS]
    bronze.append(
        create_dataframe(
            spark,
            RAW_EVENTS,
            [
                bronze_row("[1]"),
                earliest_row,
                earliest_row,
                bronze_row("[1]", "CME", "other"),
            ],
        )
    )

    assert compact(bronze) == {"rows_written": 2}
    assert values(bronze.read(), "ingestion_run_id", "response_body") == [
        ("first", "[1]"),
        ("other", "[1]"),
    ]
