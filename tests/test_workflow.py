"""Tests that the batch workflow and streaming refresh produce identical tables across failures and reruns."""

import pytest
from pyspark.errors import StreamingQueryException

from perilune.config import Settings
from perilune.plans.audit.run_log import audit_bronze_reconcile
from perilune.plans.audit.silver_checks import lake_freshness
from perilune.plans.workflow import (
    DERIVED_TABLES,
    STAGES,
    STORED_TABLES,
    rebuild_mission,
    run_workflow,
)
from perilune.schemas import (
    EVENTS,
    HOURLY,
    INGESTION_RUNS,
    LANDED,
    RAW_VECTORS,
    SERVING_SUMMARY,
    SERVING_TIMELINE,
    VECTORS,
)
from perilune.sources.inputs import read_folder_stream
from perilune.sources.lake import Lake
from perilune.sources.lease import LakeBusyError
from perilune.streaming.gold import start_lake_refresh
from perilune.streaming.monitors import stream_run_watch
from tests.support import (
    Crash,
    assert_same_tables,
    at,
    crash_on_write,
    flare,
    create_dataframe,
    landed_row,
    values,
    vector_body,
    vector_line,
    write_parquet_file,
)

ALL_TABLES = (*STORED_TABLES, *DERIVED_TABLES)

INITIAL_RESPONSES = [
    landed_row(
        1,
        "vectors",
        vector_body(vector_line(at(50)), vector_line(at(108)), vector_line(at(300))),
    ),
    landed_row(2, "FLR", [flare("moved", at(108), "X1.0"), flare("weak", at(49))]),
    landed_row(3, "vectors", vector_body(vector_line(at(1))), response_status="503"),
]
# These responses shift the baseline for mission elapsed time and move an event to a different day.
INCREMENTAL_RESPONSES = [
    landed_row(4, "vectors", vector_body(vector_line(at(2))), mission_name=None),
    landed_row(5, "FLR", [flare("moved", at(3), "X1.0")]),
]


def run(lake, responses=INITIAL_RESPONSES + INCREMENTAL_RESPONSES, **options):
    return run_workflow(
        lake.spark,
        Settings(lake.location),
        create_dataframe(lake.spark, LANDED, responses),
        **options
    )


@pytest.fixture(scope="module")
def finished(spark, tmp_path_factory):
    lake = Lake(spark, str(tmp_path_factory.mktemp("finished")))
    assert tuple(run(lake)) == STAGES
    return lake


def test_builds_serving_timeline_from_responses(finished):
    columns = (
        "mission_elapsed_hours",
        "mission_name",
        "space_weather_activity_level",
        "space_weather_activity_score",
    )
    timeline_df = finished[SERVING_TIMELINE].read()
    assert values(timeline_df, *columns, "observation_hour_utc") == [
        (0, "lunar_survey", "high", 3, 2),
        (48, "alpha", "low", 1, 2),
        (106, "alpha", "none", 0, 12),
        (298, "alpha", "none", 0, 12),
    ]
    assert set(values(timeline_df, "earth_moon_distance_km", "moon_speed_km_s")) == {
        (5e5, 1.0)
    }


def test_failed_stage_blocks_downstream_stages_until_rerun(lake, finished):
    with crash_on_write(lake[EVENTS]), pytest.raises(Crash):
        run(lake)
    assert lake[VECTORS].read().count() == 4
    assert [lake[spec].version().number for spec in (EVENTS, *DERIVED_TABLES)] == [
        0
    ] * 6
    failures_df = (
        lake[INGESTION_RUNS]
        .read()
        .filter("status = 'failed' AND source_endpoint IS NULL")
    )
    ((job_name, error_message),) = values(failures_df, "job_name", "error_message")
    assert (
        "silver_events" in job_name
        and error_message == "Crash: crashed at weather_events"
    )

    reports = run(lake)
    assert (
        reports["bronze_vectors"]["records_written"]
        == reports["audit"]["rows_written"]
        == 0
    )
    assert_same_tables(lake, finished, ALL_TABLES)


def test_workflow_fails_when_another_run_holds_lease(lake):
    with lake.exclusive(), pytest.raises(LakeBusyError):
        run(lake)
    assert lake.tables() == []


def test_stages_can_run_individually(lake):
    assert list(run(lake, stages=["bronze_vectors"])) == ["bronze_vectors"]
    assert (lake[RAW_VECTORS].read().count(), lake[VECTORS].version().number) == (3, 0)
    with pytest.raises(ValueError, match="platinum"):
        run(lake, stages=["platinum"])


def test_mission_join_window_override_persists_across_runs(
    spark, lake, finished, tmp_path
):
    for spec in ALL_TABLES:
        lake.copy_in(finished.location, spec)
    rebuild_mission(spark, lake.location, "alpha", window_hours=48)

    assert set(values(lake[HOURLY].read(), "mission_name", "join_window_hours")) == {
        ("alpha", 48),
        ("lunar_survey", 6),
    }
    assert values(lake[SERVING_SUMMARY].read(), "space_weather_activity_level") == [
        "high",
        "high",
        "none",
        "none",
    ]

    write_parquet_file(
        tmp_path / "inbox" / "new.parquet",
        LANDED,
        [landed_row(6, "FLR", [flare("far", at(340), "M1.0")])],
    )
    settings = Settings(lake.location, database="followed")
    start_lake_refresh(
        read_folder_stream(spark, str(tmp_path / "inbox"), LANDED), lake, settings
    ).awaitTermination()
    activity_levels = values(
        spark.table("followed.serving_summary"), "space_weather_activity_level"
    )
    assert activity_levels == ["high", "high", "moderate", "none"]
    run(lake, stages=["hourly"])
    assert set(values(lake[HOURLY].read(), "mission_name", "join_window_hours")) == {
        ("alpha", 48),
        ("lunar_survey", 6),
    }


def test_workflow_uses_configured_event_types_timestamp_and_database(spark, lake):
    settings = Settings(
        lake.location, event_types=("IPS",), processed_at=at(999), database="chosen"
    )
    shock_response = landed_row(6, "IPS", [{"activityID": "shock"}])
    run_workflow(
        spark,
        settings,
        create_dataframe(spark, LANDED, [*INITIAL_RESPONSES, shock_response]),
    )

    assert values(spark.table("chosen.serving_events"), "event_id") == ["shock"]
    for spec in (VECTORS, EVENTS, HOURLY, SERVING_TIMELINE):
        assert set(values(lake[spec].read(), "processed_at")) == {at(999)}


def test_monitors_report_no_issues_for_run_split_across_loads(spark, lake):
    loads = [("[1]", "200"), ("[2]", "200"), ("busy", "503"), ("[1]", "200")]
    for landing_id, (body, status) in enumerate(loads):
        response = landed_row(
            landing_id, body=body, response_status=status, ingestion_run_id="one run"
        )
        run(lake, [response], stages=["audit_start", "bronze_events", "audit"])

    audit_entries = values(lake[INGESTION_RUNS].read(), "status", "records_written")
    assert audit_entries == [
        ("started", None),
        ("succeeded", 1),
        ("succeeded", 2),
        ("succeeded", 3),
    ]
    assert audit_bronze_reconcile(spark, lake.location).isEmpty()
    assert stream_run_watch(spark, lake.location).isEmpty()


def test_freshness_reports_backlog_after_partial_run_but_not_full_run(
    spark, lake, finished
):
    def get_backlog():
        columns = (
            "mission_name",
            "source_endpoint",
            "waiting_in_landing",
            "waiting_in_bronze",
            "silver_lag_hours",
        )
        return [
            row
            for row in values(lake_freshness(spark, lake.location), *columns)
            if any(row[2:])
        ]

    for spec in STORED_TABLES:
        lake.copy_in(finished.location, spec)
    assert get_backlog() == []

    duplicate_response = landed_row(6, body=INITIAL_RESPONSES[1]["response_body"])
    empty_response = landed_row(7)
    responses = [
        duplicate_response,
        empty_response,
        landed_row(8, body=[flare("new", at(0))]),
        landed_row(10, "vectors", "not ingested"),
    ]
    lake[LANDED].append(create_dataframe(spark, LANDED, responses))
    run(lake, responses, stages=["bronze_events"])
    assert get_backlog() == [("alpha", "FLR", 0, 1, 3), ("alpha", "vectors", 1, 0, 1)]


@pytest.mark.parametrize(
    ("crash_at", "workflow_between"),
    [(EVENTS, False), (VECTORS, True)],
    ids=["resumed", "overtaken by the workflow"],
)
def test_streaming_refresh_matches_batch_workflow_after_crash(
    lake, finished, tmp_path, crash_at, workflow_between
):
    def run_streaming_refresh():
        start_lake_refresh(
            read_folder_stream(lake.spark, str(tmp_path / "inbox"), LANDED), lake
        ).awaitTermination()

    run(lake, INITIAL_RESPONSES)
    write_parquet_file(
        tmp_path / "inbox" / "later.parquet",
        LANDED,
        INITIAL_RESPONSES[:1] + INCREMENTAL_RESPONSES,
    )
    with crash_on_write(lake[crash_at], after=not workflow_between):
        with pytest.raises(StreamingQueryException, match="crashed"):
            run_streaming_refresh()
    if workflow_between:
        run(lake)
    run_streaming_refresh()

    assert_same_tables(lake, finished, ALL_TABLES)
