"""Tests for streaming jobs with late-arriving data and a restart after a failure in the second micro-batch."""

import os

import pytest
from pyspark.errors import StreamingQueryException

from perilune import schemas
from perilune.crosscheck import load_sql
from perilune.schemas import (
    EVENTS,
    LANDED,
    OBSERVED_AT,
    RAW_EVENTS,
    RAW_VECTORS,
    VECTORS,
)
from perilune.sources.inputs import replay_table, read_folder_stream
from perilune.streaming import gold, layers, monitors, weather
from perilune.streaming.batches import for_each_batch
from tests.support import (
    ONE_MICROSECOND,
    at,
    bronze_row,
    crash_on_write,
    event_row,
    flare,
    landed_row,
    collect_records,
    run_sql,
    values,
    vector_body,
    vector_line,
    vector_row,
    write_parquet_file,
)


@pytest.fixture
def stream(spark, tmp_path):
    """Return a factory for streams that emit each list of rows as a separate micro-batch."""

    def create_stream(spec, *batches):
        for batch_index, rows in enumerate(batches):
            path = tmp_path / spec.name / f"{batch_index}.parquet"
            write_parquet_file(path, spec, rows)
            os.utime(path, (batch_index + 1, batch_index + 1))
        return read_folder_stream(
            spark, str(tmp_path / spec.name), spec, files_per_batch=1
        )

    return create_stream


def run_with_crash(start_query, table):
    """Fail the query after the second micro-batch writes to the table, then restart it to replay that batch."""
    with crash_on_write(table, after=True, skip=1), pytest.raises(
        StreamingQueryException, match="crashed"
    ):
        start_query().awaitTermination()
    start_query().awaitTermination()


def test_replay_table_emits_all_rows_in_multiple_batches(spark, lake, sample_dir):
    batch_sizes = []
    replay = replay_table(spark, sample_dir, EVENTS, "event_id")
    query = for_each_batch(
        replay,
        lake.checkpoint("sizes"),
        lambda df, _: batch_sizes.append(df.count()),
        None,
    )
    query.awaitTermination()
    assert len(batch_sizes) == 3
    assert (
        sum(batch_sizes) == run_sql(sample_dir, "SELECT 1 FROM weather_events").num_rows
    )


def test_bronze_deduplicates_bodies_regardless_of_lateness(stream, lake):
    late_duplicate = landed_row(4, body="[1]", ingested_at=at(20_000))
    batches = [
        [landed_row(1, body="[1]")],
        [landed_row(2, "vectors"), landed_row(3, "PING")],
        [late_duplicate],
    ]
    landed = stream(LANDED, *batches)
    run_with_crash(lambda: layers.start_bronze_ingest(landed, lake), lake[RAW_VECTORS])

    tables = (RAW_EVENTS, RAW_VECTORS, schemas.REJECTED_RESPONSES)
    assert [values(lake[spec].read(), "ingestion_run_id") for spec in tables] == [
        ["run-1"],
        ["run-2"],
        ["run-3"],
    ]


def test_vectors_are_appended_exactly_once(stream, lake):
    bodies = [vector_body(vector_line(at(hour))) for hour in (0, 1, 1)]
    responses = stream(RAW_VECTORS, *[[bronze_row(body, "vectors")] for body in bodies])
    run_with_crash(lambda: layers.start_vector_parsing(responses, lake), lake[VECTORS])
    assert values(lake[VECTORS].read(), OBSERVED_AT) == [at(0), at(1), at(1)]


def test_upsert_ignores_late_arriving_older_version(stream, lake):
    fetches = [("C1.0", 50), ("X1.0", 70), ("M1.0", 60)]
    responses = stream(
        RAW_EVENTS,
        *[
            [bronze_row([flare("f", at(0), c)], ingested_at=at(hour))]
            for c, hour in fetches
        ],
    )
    run_with_crash(lambda: layers.start_event_upserts(responses, lake), lake[EVENTS])
    assert values(lake[EVENTS].read(), "class_type") == ["X1.0"]


def test_gold_refresh_reflects_revised_event_and_earlier_mission_start(
    stream, lake, either_size
):
    def make_vector_batch(*hours):
        return [
            bronze_row(
                vector_body(*[vector_line(at(hour)) for hour in hours]), "vectors"
            )
        ]

    def make_flare_batch(hour, ingested_hour):
        return [
            bronze_row([flare("f", at(hour), "X1.0")], ingested_at=at(ingested_hour))
        ]

    vectors = stream(RAW_VECTORS, make_vector_batch(1000, 2000), make_vector_batch(0))
    events = stream(
        RAW_EVENTS,
        make_flare_batch(1001, ingested_hour=1),
        make_flare_batch(3, ingested_hour=2),
    )
    run_with_crash(lambda: gold.start_gold_refresh(vectors, events, lake), lake[EVENTS])

    level_column = "space_weather_activity_level"
    timeline = values(
        lake[schemas.TIMELINE].read(), "mission_elapsed_hours", level_column
    )
    assert timeline == [(0, "high"), (1000, "none"), (2000, "none")]
    summary = values(
        lake[schemas.SERVING_SUMMARY].read(), "observation_date", level_column
    )
    assert summary == [(at(hours).date(), level) for hours, level in timeline]


def test_late_response_updates_all_six_sliding_windows(stream, lake):
    responses = [(0.5, "200"), (5000, "200"), (0, "429")]
    landed = stream(
        LANDED,
        *[
            [landed_row(1, ingested_at=at(hour), response_status=code)]
            for hour, code in responses
        ],
    )
    run_with_crash(
        lambda: monitors.start_endpoint_errors(landed, lake),
        lake[schemas.ENDPOINT_ERRORS],
    )

    windows = values(
        lake[schemas.ENDPOINT_ERRORS].read(),
        "window_start",
        "responses",
        "throttled",
        "failure_rate",
    )
    assert windows == [(at(h), 2, 1, 0.5) for h in range(-5, 1)] + [
        (at(h), 1, 0, 0.0) for h in range(4995, 5001)
    ]


def test_flare_alert_is_emitted_once_regardless_of_arrival_order(stream, lake):
    def make_x_flare(time, **overrides):
        return event_row(time, class_type="X1.0", **overrides)

    vectors = stream(
        VECTORS,
        [vector_row(at(20)), vector_row(at(200))],
        [vector_row(at(100))],
        [vector_row(at(20))],
    )
    unmatched = [
        make_x_flare(at(206) + ONE_MICROSECOND),
        make_x_flare(at(200), mission_name="another"),
    ]
    events = stream(
        EVENTS,
        [make_x_flare(at(94))],
        [make_x_flare(at(26))],
        [make_x_flare(at(101)), *unmatched],
    )
    run_with_crash(
        lambda: weather.start_flare_alerts(vectors, events, lake),
        lake[schemas.FLARE_ALERTS],
    )

    assert values(lake[schemas.FLARE_ALERTS].read(), OBSERVED_AT, "flare_time") == [
        (at(20), at(26)),
        (at(100), at(94)),
    ]


def test_late_event_merges_two_bursts(stream, lake):
    batches = [
        [event_row(at(0)), event_row(at(12))],
        [event_row(at(6), class_type="X1.0")],
        [event_row(at(18) + ONE_MICROSECOND)],
    ]
    events = stream(EVENTS, *batches)
    run_with_crash(
        lambda: weather.start_event_bursts(events, lake), lake[schemas.EVENT_BURSTS]
    )

    bursts = values(
        lake[schemas.EVENT_BURSTS].read(),
        "started_at",
        "ended_at",
        "reports",
        "has_x_class",
    )
    assert bursts == [
        (at(0), at(12), 3, True),
        (at(18) + ONE_MICROSECOND, at(18) + ONE_MICROSECOND, 1, False),
    ]


def test_late_log_rows_update_and_delete_findings(stream, lake):
    def log_row(run_id, status, hour):
        return {
            "ingestion_run_id": run_id,
            "source_endpoint": "FLR",
            "status": status,
            "created_at": at(hour),
        }

    runs = stream(
        schemas.INGESTION_RUNS,
        [
            log_row("fine", "started", 0),
            log_row("slow", "started", 0),
            log_row("reordered", "failed", 2),
        ],
        [
            log_row("fine", "succeeded", 1),
            log_row("reordered", "started", 1.5),
            log_row("stuck", "started", 2),
        ],
        [log_row("slow", "skipped", 4), log_row("headless", "succeeded", 4)],
    )
    run_with_crash(
        lambda: monitors.start_run_monitor(runs, lake), lake[schemas.RUN_PROGRESS]
    )

    findings = values(lake[schemas.RUN_FINDINGS].read(), "ingestion_run_id", "finding")
    assert findings == [
        ("headless", "no_start"),
        ("slow", "slow"),
        ("stuck", "hanging"),
    ]


def test_run_is_flagged_as_hanging_when_other_rows_advance_event_time(
    stream, lake, either_size
):
    starts = [("old", 0), ("recent", 0.5), ("newest", 1.25), ("late", -3)]
    rows = [
        {"ingestion_run_id": run_id, "status": "started", "created_at": at(hour)}
        for run_id, hour in starts
    ]
    runs = stream(
        schemas.INGESTION_RUNS, *[[row | {"source_endpoint": "FLR"}] for row in rows]
    )
    run_with_crash(
        lambda: monitors.start_run_monitor(runs, lake), lake[schemas.RUN_FINDINGS]
    )
    assert values(lake[schemas.RUN_FINDINGS].read(), "ingestion_run_id") == [
        "late",
        "old",
    ]
    assert values(lake[schemas.RUN_WATCHLIST].read(), "ingestion_run_id") == [
        "newest",
        "recent",
    ]


@pytest.mark.parametrize(
    ("query", "candidates", "key_length"),
    [
        (weather.stream_flare_alerts, "alert_triggers", 4),
        (layers.stream_bronze_ingest, "storable_deliveries", 2),
    ],
)
def test_order_dependent_query_returns_one_candidate_per_key(
    spark, sample_dir, query, candidates, key_length
):
    result = query(spark, sample_dir)
    rows = values(result, *result.columns)
    candidate_rows = {
        tuple(row.values())
        for row in collect_records(run_sql(sample_dir, load_sql(candidates)))
    }

    assert rows and set(rows) <= candidate_rows
    assert [row[:key_length] for row in rows] == sorted(
        {row[:key_length] for row in candidate_rows}
    )
