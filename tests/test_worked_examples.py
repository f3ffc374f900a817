"""Tests for report queries on small inputs with hand-calculated expected results."""

import json
from datetime import date

import pytest

from perilune.plans.bronze import requests
from perilune.queries import all_queries
from perilune.schemas import OBSERVED_AT, STATE_COLUMNS
from tests.support import (
    at,
    bronze_row,
    event_row,
    flare,
    landed_row,
    mission_row,
    values,
    vector_row,
    write_data_folder,
)

ENDPOINTS = [
    {
        "source_endpoint": name,
        "source_system": "service",
        "base_url": "https://service.example",
    }
    for name in ("vectors", "FLR", "CME")
]


@pytest.fixture
def answer(spark, tmp_path):
    """Return a function that runs a query on the given tables and collects the selected columns."""

    def run_query(query_name, columns, **tables):
        return values(
            all_queries()[query_name](spark, write_data_folder(tmp_path, **tables)),
            *columns.split(),
        )

    return run_query


def hourly_bronze_rows(*bodies):
    return [bronze_row(body, ingested_at=at(hour)) for hour, body in enumerate(bodies)]


def state(hour, *components, **overrides):
    return vector_row(
        at(hour), **dict(zip(STATE_COLUMNS, map(float, components))), **overrides
    )


def test_withdrawn_events_ignore_reappearing_events_and_failed_fetches(answer):
    withdrawn_event = flare("gone", at(0))
    reappearing_event = flare("back", at(0))
    responses = hourly_bronze_rows(
        [withdrawn_event, reappearing_event],
        [withdrawn_event],
        [],
        [reappearing_event],
        "cut off",
    )
    actual = answer(
        "events_withdrawn",
        "event_id last_seen_at missing_since",
        raw_event_responses=responses,
    )
    assert actual == [("gone", at(1), at(2))]


def test_reverting_to_earlier_values_starts_new_validity_period(answer):
    responses = hourly_bronze_rows(
        *[
            [flare("f", at(0), flare_class)]
            for flare_class in ("C1.0", "C1.0", "M2.0", "C1.0")
        ]
    )
    assert answer(
        "event_history",
        "valid_from valid_to class_type sightings",
        raw_event_responses=responses,
    ) == [
        (at(0), at(2), "C1.0", 2),
        (at(2), at(3), "M2.0", 1),
        (at(3), None, "C1.0", 1),
    ]


def test_reports_match_transitively_within_twenty_minute_gap(answer):
    reports = [
        (0, "a", "one", "M1.0"),
        (20, "b", "two", " m1.0"),
        (40, "", "two", "M1.0"),
        (61, "a", "one", "M1.0"),
    ]
    events = [
        event_row(at(minutes=m), event_id, mission_name=mission, class_type=c)
        for m, event_id, mission, c in reports
    ]
    actual = answer(
        "event_report_matching",
        "last_time reports mission_count id_count",
        weather_events=events,
    )
    assert actual == [(at(minutes=40), 3, 2, 2), (at(minutes=61), 1, 1, 1)]


def test_outage_requires_two_consecutive_failures(answer):
    statuses = ["503", " 200", "timeout", None, "429", "200", "500", "500"]
    responses = [
        landed_row(landing_id, response_status=status)
        for landing_id, status in enumerate(statuses)
    ]
    actual = answer(
        "endpoint_outages",
        "first_landing_id failures recovered_at",
        landed_responses=responses,
    )
    assert actual == [(2, 3, at(105)), (6, 2, None)]


def test_orbital_elements_for_circular_polar_and_hyperbolic_retrograde_orbits(answer):
    mu = 398600.4418
    states = [state(0, mu, 0, 0, 0, 0, 1), state(1, mu, 0, 0, 0, -2, 0)]
    actual = answer(
        "orbital_elements",
        "semi_major_axis_km eccentricity inclination_deg",
        ephemeris_vectors=states,
    )
    assert actual == [pytest.approx((-mu / 2, 3, 180)), pytest.approx((mu, 0, 90))]


def test_hourly_fill_interpolates_only_short_gaps(answer):
    # A body that departs at 1 km/s and returns after two hours peaks at 1,800 km.
    states = [
        state(0, 0, 0, 0, 1, 0, 0),
        state(2, 0, 0, 0, -1, 0, 0),
        state(9, 5, 0, 0, 0, 0, 0),
    ]
    assert answer(
        "track_hourly_fill", "hour_utc interpolated x_km", ephemeris_vectors=states
    ) == [
        (at(0), False, 0),
        (at(1), True, pytest.approx(1800)),
        (at(2), False, 0),
        (at(9), False, 5),
    ]


def test_coverage_and_gap_requests_report_missing_hours(answer):
    hours = [*set(range(73)) - {30, 31}, 5, 30.5, 80]
    tables = {
        "missions": [mission_row()],
        "ephemeris_vectors": [vector_row(at(hour)) for hour in hours],
    }
    assert answer(
        "mission_coverage", "expected_hours covered_hours first_missing_hour", **tables
    ) == [(73, 71, at(30))]
    actual = answer(
        "gap_requests",
        "start_date stop_date missing_hours",
        source_endpoints=ENDPOINTS,
        **tables,
    )
    assert actual == [(date(2024, 3, 10), date(2024, 3, 11), 2)]


def test_links_are_resolved_within_their_mission(answer):
    def make_linked_event(hour, event_id, *linked_ids):
        return event_row(
            at(hour),
            event_id,
            linked_events_json=json.dumps(
                [{"activityID": linked_id} for linked_id in linked_ids]
            ),
        )

    events = [
        make_linked_event(0, "a", "a", "b", "c"),
        make_linked_event(2, "b", "a"),
        event_row(at(0), "c", mission_name="beta"),
    ]
    actual = answer(
        "event_links_resolve",
        "event_id linked_id is_stored is_mutual lag_seconds",
        weather_events=events,
    )
    assert actual == [
        ("a", "b", True, True, 7200),
        ("a", "c", False, False, None),
        ("b", "a", True, True, -7200),
    ]


@pytest.mark.parametrize("endpoints_per_array", [1_000, 2])
def test_refetch_backlog_lists_only_endpoints_without_valid_response(
    answer, monkeypatch, endpoints_per_array
):
    monkeypatch.setattr(requests, "ENDPOINTS_PER_ARRAY", endpoints_per_array)
    actual = answer(
        "refetch_backlog",
        "source_endpoint attempts last_status_code",
        missions=[mission_row()],
        source_endpoints=ENDPOINTS,
        raw_vector_responses=[bronze_row("$$SOE INPUT ERROR", "vectors")],
        raw_event_responses=hourly_bronze_rows("[]", "cut off"),
    )
    assert actual == [("CME", 0, None), ("vectors", 1, 200)]


def test_non_string_ids_and_invalid_timestamps_are_quarantined(answer):
    body = [
        {"flrID": 123},
        {"activityID": 7},
        {"flrID": "f", "sepID": 1, "peakTime": "", "endTime": "soon"},
    ]
    assert answer(
        "event_value_quarantine",
        "member_name value_json reason",
        raw_event_responses=hourly_bronze_rows(body),
    ) == [
        ("activityID", "7", "not_a_string"),
        ("endTime", '"soon"', "bad_time"),
        ("flrID", "123", "not_a_string"),
    ]


def test_mission_overview_deduplicates_states_and_events(answer):
    later_run = {"bronze_ingested_at": at(200), "source_ingestion_run_id": "run-2"}
    vectors = [
        state(0, 9, 0, 0, 1, 0, 0),
        state(0, 3, 4, 0, 2, 0, 0, **later_run),
        state(1, 0, 0, 0, 0, 0, 0),
    ]
    event_versions = [
        event_row(at(0), class_type="X9.0"),
        event_row(at(0), class_type="C9.0", **later_run),
    ]
    actual = answer(
        "mission_overview",
        "observations flr_events strongest_flare max_distance_km avg_speed_km_s",
        ephemeris_vectors=vectors,
        weather_events=[*event_versions, event_row(at(1), "other", class_type="M1.0")],
    )
    assert actual == [(1, 2, "M1.0", 5, 2)]


def test_storm_reading_is_valid_for_three_hours_or_until_next_reading(answer):
    readings = [
        {"observedTime": f"{at(hour):%Y-%m-%dT%H:%M}Z", "kpIndex": kp}
        for hour, kp in ((1, 6), (3, 8))
    ]
    actual = answer(
        "storm_exposure",
        f"{OBSERVED_AT} kp_index",
        ephemeris_vectors=[vector_row(at(hour)) for hour in (0, 2, 3, 5, 6)],
        raw_event_responses=[
            bronze_row([{"gstID": "storm", "allKpIndex": readings}], "GST")
        ],
    )
    assert actual == [(at(2), 6), (at(3), 8), (at(5), 8)]


def test_hourly_preview_returns_earliest_fifty_rows_with_event_counts(answer):
    actual = answer(
        "hourly_preview",
        f"place {OBSERVED_AT} nearby_flare_event_count",
        ephemeris_vectors=[vector_row(at(hour)) for hour in reversed(range(60))],
        weather_events=[event_row(at(55))],
    )
    assert actual == [(hour + 1, at(hour), int(hour == 49)) for hour in range(50)]


def test_late_arriving_flare_refreshes_days_within_join_window(answer):
    actual = answer(
        "summary_late_refresh",
        "observation_date none_hours low_hours high_hours refreshed",
        ephemeris_vectors=[vector_row(at(hour)) for hour in (1, 23, 25, 50)],
        weather_events=[
            event_row(at(24), class_type="X1.0", processed_at=at(125)),
            event_row(at(50), "punctual"),
        ],
    )
    assert actual == [
        (at(0).date(), 1, 0, 1, True),
        (at(24).date(), 0, 0, 1, True),
        (at(48).date(), 0, 1, 0, False),
    ]
