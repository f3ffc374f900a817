"""Tests for Silver parsing, loading and the hourly join. Malformed lines and response bodies are synthetic."""

import json

import pytest

from perilune.plans.silver.event_parsing import event_versions
from perilune.plans.silver.events import load_events, merge_events
from perilune.plans.silver.hourly import (
    enrich_vectors,
    rebuild_hourly,
    rebuild_hourly_mission,
)
from perilune.plans.silver.vectors import (
    load_vectors,
    parse_vectors,
    parse_vector_lines,
)
from perilune.schemas import (
    EVENTS,
    HOURLY,
    OBSERVED_AT,
    RAW_EVENTS,
    RAW_VECTORS,
    STATE_COLUMNS,
    VECTORS,
)
from tests.support import (
    ONE_MICROSECOND,
    assert_same_rows,
    at,
    bronze_row,
    event_row,
    flare,
    create_dataframe,
    collect_records,
    values,
    vector_body,
    vector_line,
    vector_row,
)

NEARBY_EVENT_COLUMNS = HOURLY.columns[10:17]


def test_parses_vector_line_to_nearest_doubles_from_text_or_json(spark):
    line = "2460378.541666667, A.D. 2024-Mar-09 01:00:00.0000, -3.141592653589793E+05,  2.5E+04, +0.E+00, "
    body = vector_body(line + "1.414213562373095E-02, -1E+00, .5E-03,")
    responses = [
        bronze_row(text, "vectors", mission_name="")
        for text in (body, json.dumps({"result": body}))
    ]

    parsed = parse_vectors(
        create_dataframe(spark, RAW_VECTORS, responses), default_mission="fallback"
    )
    state = (-314159.2653589793, 25000.0, 0.0, 0.01414213562373095, -1.0, 0.0005)
    expected = ("fallback", "moon", "earth", 2460378.541666667, at(1), *state)
    columns = (
        "mission_name",
        "target_body",
        "center",
        "observation_julian_date",
        OBSERVED_AT,
        *STATE_COLUMNS,
    )
    assert values(parsed, *columns) == [expected] * 2


def test_line_verdict_reports_first_validation_failure(spark):
    valid = vector_line(at(1))
    lines_by_verdict = {
        "valid": [
            valid[:-1],
            valid.replace("Mar", "MAR"),
            valid.replace(", ", "\t,\t"),
            valid.replace(" ", " "),
        ],
        "blank": ["", " \t"],
        "layout": ["junk", valid.lower(), valid + ","],
        "bad_time": [
            valid.replace("Mar-09", "Feb-30"),
            valid.replace(":00.000000", ":00"),
            valid.replace("2024", "0000"),
        ],
        "bad_number": [valid.replace(" 3.0", " 3.0.0"), valid.replace("E+05", "E+999")],
    }
    expected = {
        line: verdict for verdict, lines in lines_by_verdict.items() for line in lines
    }
    lines = parse_vector_lines(
        create_dataframe(
            spark, RAW_VECTORS, [bronze_row(vector_body(*expected), "vectors")]
        )
    )
    assert dict(values(lines, "line_text", "verdict")) == expected


def test_load_vectors_overwrites_only_runs_with_valid_lines(spark, lake, either_size):
    silver = lake[VECTORS]
    silver.append(
        create_dataframe(
            spark,
            VECTORS,
            [vector_row(at(0), source_ingestion_run_id=run) for run in "abc"],
        )
    )
    bodies = {
        "a": vector_body(vector_line(at(1)), vector_line(at(1))),
        "b": vector_body("junk"),
    }
    responses = create_dataframe(
        spark,
        RAW_VECTORS,
        [bronze_row(body, "vectors", run) for run, body in bodies.items()],
    )

    for _ in range(2):
        assert load_vectors(responses, silver) == {
            "bronze_records_read": 2,
            "silver_records_written": 2,
        }
    stored = values(silver.read(), "source_ingestion_run_id", OBSERVED_AT)
    assert stored == [("a", at(1)), ("a", at(1)), ("b", at(0)), ("c", at(0))]


def test_event_parsing_falls_back_to_activity_id_and_begin_time(spark):
    elements = [
        flare(
            "own",
            at(1),
            activityID="unused",
            versionId=2,
            instruments=[{"z": 1, "a": None}],
            linkedEvents=None,
        ),
        "not an object",
        flare(
            "",
            at(1),
            5,
            activityID="general",
            eventTime="2024-03-09T02:00Z",
            versionId="2",
            linkedEvents=[],
        ),
        {"startTime": "2024-03-09T03:00Z"},
    ]
    versions = event_versions(
        create_dataframe(spark, RAW_EVENTS, [bronze_row(elements, event_type=None)])
    )
    columns = ("element_index", "event_id", "event_time", "class_type", "version_id")
    assert values(versions, *columns, "instruments_json", "linked_events_json") == [
        (0, "own", at(1), "C1.0", 2, '[{"a":null,"z":1}]', None),
        (2, "general", at(2), None, None, None, "[]"),
        (3, None, None, None, None, None, None),
    ]


@pytest.fixture
def stored_events(spark, lake):
    rows = [
        event_row(at(0), "stored", mission_name=name)
        for name in ("alpha", "beta", "lunar_survey")
    ]
    lake[EVENTS].append(create_dataframe(spark, EVENTS, rows))
    return lake[EVENTS]


def test_load_events_keeps_latest_ingested_version_and_overwrites_by_mission(
    spark, stored_events, either_size
):
    earlier = bronze_row([flare("f", at(1), "C1.0", versionId=9)], ingested_at=at(50))
    later = bronze_row(
        [flare("f", at(1), "M1.0"), flare("f", at(1), "X1.0")], ingested_at=at(60)
    )
    failed = bronze_row(
        [flare("f", at(1), "B1.0")], ingested_at=at(70), response_status_code=503
    )

    metrics = load_events(
        create_dataframe(spark, RAW_EVENTS, [later, earlier, failed]), stored_events
    )

    assert metrics == {"responses_read": 2, "versions_parsed": 3, "rows_written": 1}
    assert values(stored_events.read(), "mission_name", "class_type") == [
        ("alpha", "X1.0"),
        ("beta", None),
    ]


def test_load_events_skips_write_when_no_events_are_parsed(spark, stored_events):
    metrics = load_events(
        create_dataframe(spark, RAW_EVENTS, [bronze_row("[]"), bronze_row("[{")]),
        stored_events,
    )
    assert metrics == {"responses_read": 2, "versions_parsed": 0, "rows_written": 0}
    assert stored_events.version().number == 1


def test_merge_events_is_idempotent(spark, stored_events):
    response = bronze_row(
        [flare("stored", at(1)), flare("new", at(2))], ingested_at=at(200)
    )
    versions = event_versions(create_dataframe(spark, RAW_EVENTS, [response]))

    assert merge_events(versions, stored_events) == {
        "rows_inserted": 1,
        "rows_updated": 1,
        "rows_kept": 2,
    }
    merged = stored_events.read()
    assert merge_events(versions, stored_events) == {
        "rows_inserted": 0,
        "rows_updated": 0,
        "rows_kept": 4,
    }
    assert_same_rows(stored_events.read(), merged)


def test_join_window_includes_both_bounds_and_all_missions(spark):
    events = [
        event_row(at(4), class_type="M1.0", mission_name="another"),
        event_row(at(16), None, event_type="IPS"),
        *[
            event_row(time, class_type="X1.0")
            for time in (at(4) - ONE_MICROSECOND, at(16) + ONE_MICROSECOND, None)
        ],
    ]
    hourly = enrich_vectors(
        create_dataframe(spark, VECTORS, map(vector_row, [at(10), at(40)])),
        create_dataframe(spark, EVENTS, events),
    )
    assert values(hourly, OBSERVED_AT, *NEARBY_EVENT_COLUMNS) == [
        (at(10), 1, 1, 1, "FLR,IPS", "M1.0", True, False),
        (at(40), 0, 0, 0, "", "", False, False),
    ]


def test_duplicate_vector_doubles_nearby_event_count(spark):
    vectors = create_dataframe(
        spark,
        VECTORS,
        [vector_row(at(0)), vector_row(at(0)), vector_row(at(0), x_km=1.0)],
    )
    hourly = enrich_vectors(
        vectors, create_dataframe(spark, EVENTS, [event_row(at(0))])
    )
    assert dict(values(hourly, "x_km", "nearby_space_weather_event_count")) == {
        3e5: 2,
        1.0: 1,
    }


def test_rebuild_clears_only_default_or_specified_mission(spark, lake):
    vectors = create_dataframe(
        spark,
        VECTORS,
        [
            vector_row(at(0), mission_name=name)
            for name in ("a", "b", "c", "lunar_survey")
        ],
    )
    events = lake[EVENTS].read()
    hourly = lake[HOURLY]
    mission_a_df = vectors.filter("mission_name = 'a'")
    rebuild_hourly(vectors, events, hourly)

    assert rebuild_hourly(mission_a_df, events, hourly, window_hours=12) == {
        "join_window_hours": 12,
        "rows_written": 1,
    }
    rebuild_hourly_mission(mission_a_df, events, hourly, "b", window_hours=3)

    assert values(hourly.read(), "mission_name", "join_window_hours") == [
        ("a", 12),
        ("c", 6),
    ]
    assert all(row["processed_at"] for row in collect_records(hourly.read()))
