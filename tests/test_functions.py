"""Tests for column functions on hand-picked values. All API keys and malformed strings are synthetic."""

import json
from datetime import date, datetime, timedelta, timezone

import pytest
from pyspark.sql.functions import array, lit, to_json

from perilune.functions import geometry, http, json_values, solar, times, vector_text
from perilune.functions.json_values import parse_json_document
from tests.support import ONE_MICROSECOND, at, evaluate


def utc(*parts):
    return datetime(*parts, tzinfo=timezone.utc)


def check(spark, column_fn, expected):
    assert evaluate(spark, column_fn, expected) == expected


def test_timestamps_parse_as_utc_unless_offset_is_given(spark):
    expected = {
        "2024-03-10T05:30Z": utc(2024, 3, 10, 5, 30),
        "2024-03-10T02:30": utc(2024, 3, 10, 2, 30),
        "2024-03-10": utc(2024, 3, 10),
        "\t2024-02-29T23:59:59.999999Z\n": utc(2024, 2, 29, 23, 59, 59, 999999),
        "2024-03-10T01:00+05:45": utc(2024, 3, 9, 19, 15),
        "1969-12-31T20:00:00.5-03:30": utc(1969, 12, 31, 23, 30, 0, 500000),
    }
    check(spark, times.read_time_text, expected)


def test_malformed_and_out_of_range_timestamps_parse_to_null(spark):
    out_of_range = [
        "2023-02-29T00:00Z",
        "2024-03-10T24:00Z",
        "2024-03-10T10:60Z",
        "0000-01-01T00:00Z",
    ]
    malformed = [
        "2024-03-10 10:00",
        "2024-3-1",
        "2024-03-10Z",
        "2024-03-10T10:00:00.1234567",
        "now",
        "",
        None,
    ]
    check(spark, times.read_time_text, dict.fromkeys(out_of_range + malformed))


def test_dates_and_hours_are_utc_before_and_after_epoch(spark):
    epoch = utc(1970, 1, 1)
    check(
        spark,
        times.utc_date,
        {
            epoch: date(1970, 1, 1),
            epoch - ONE_MICROSECOND: date(1969, 12, 31),
            at(1): date(2024, 3, 9),
        },
    )
    check(
        spark,
        times.utc_hour,
        {epoch: 0, epoch - ONE_MICROSECOND: 23, at(30): 6, None: None},
    )
    check(
        spark,
        times.utc_text,
        {
            at(30): "2024-03-10 06:00:00",
            at(0, milliseconds=250): "2024-03-09 00:00:00.25",
        },
    )


def test_one_day_shift_is_24_hours_across_dst_transition(spark):
    check(
        spark,
        lambda time: times.shift_timestamp(time, timedelta(days=1)),
        {at(12): at(36)},
    )


def test_elapsed_hours_ignores_fractional_seconds(spark):
    start = lit(at(0, milliseconds=900))
    check(
        spark,
        lambda time: times.elapsed_hours(start, time),
        {at(1) - ONE_MICROSECOND: 0, at(1): 1, at(49.5): 49},
    )


def test_parse_json_document_requires_exactly_one_value(spark):
    valid = {
        ' {"b": 1, "a": [null]}\n': '{"a":[null],"b":1}',
        '{"a": 1, "a": 2}': '{"a":2}',
        "null": "null",
    }
    malformed = dict.fromkeys(
        [
            "",
            " ",
            "[{",
            "[{}] x",
            "[{}]]",
            "[1],[2]",
            "[1,]",
            "{'a': 1}",
            "<html>",
            None,
        ]
    )
    check(spark, lambda text: to_json(parse_json_document(text)), valid | malformed)


def test_is_json_array_accepts_only_valid_arrays(spark):
    non_arrays = dict.fromkeys(['"[]"', '{"a": []}', "[1", "[] []", ""], False)
    check(
        spark,
        json_values.is_json_array,
        {"[]": True, "\r\n\t [1, {}] ": True} | non_arrays,
    )


@pytest.mark.parametrize(
    ("read", "accepted"),
    [
        (json_values.json_string, {'"4"': "4", '""': ""}),
        (json_values.json_int, {"4": 4}),
        (json_values.json_number, {"4": 4.0, "4.0": 4.0, "2147483648": 2.0**31}),
    ],
)
def test_mismatched_json_types_are_not_coerced(spark, read, accepted):
    texts = ['"4"', '""', "4", "4.0", "2147483648", "true", "null", "[4]", "{}"]
    check(
        spark,
        lambda text: read(parse_json_document(text)),
        dict.fromkeys(texts) | accepted,
    )


def test_canonical_json_matches_json_dumps_with_sorted_keys(spark):
    nested_values = [
        [{"b": [1, None, {"z": True, "a": -7}], "a": {}}, []],
        {"text": 'a "b", c: \\u00E9 \t\x1f é \U0001f31e'},
        {"\U0001f31e": 1, "！": 2, "A": 3},
    ]
    expected = {
        json.dumps(value, indent=2, ensure_ascii=False): json.dumps(
            value, sort_keys=True
        )
        for value in nested_values
    }
    check(
        spark,
        lambda text: json_values.canonical_json(
            json_values.json_text(parse_json_document(text))
        ),
        expected,
    )


def test_distinct_member_strings_returns_only_unique_non_empty_strings(spark):
    expected = {
        '[{"id": "a"}, {"id": "a"}, {"id": ""}, {"id": 5}, {"ID": "b"}, null, "c"]': [
            "a"
        ],
        '{"id": "a"}': None,
    }
    check(
        spark,
        lambda text: json_values.distinct_member_strings(
            parse_json_document(text), "id"
        ),
        expected,
    )


def test_extracts_block_between_first_start_and_end_markers(spark):
    bodies = {
        "head\n$$SOE\na\r\nb\rc\n$$EOE\n$$SOE\nd\n$$EOE": ["", "a", "b", "c", ""],
        json.dumps({"result": "$$SOE\nä\n$$EOE"}): ["", "ä", ""],
        json.dumps({"result": None, "other": "$$SOE a $$EOE"}): [" a "],
        "$$SOE\r\r\n\n$$EOE": ["", "", "", ""],
        "$$SOE$$EOE": [""],
    }
    without_block = dict.fromkeys(
        ["$$EOE $$SOE a $$EOE", "$$SOE a", "a $$EOE", "", None]
    )
    check(
        spark,
        lambda body: vector_text.extract_block_lines(vector_text.response_text(body)),
        bodies | without_block,
    )


def test_status_code_requires_three_ascii_digits(spark):
    malformed = dict.fromkeys(["200 OK", "200\n", "２００", "20", "+20", "", None])
    check(spark, http.status_code, {"200": 200, " 503 ": 503} | malformed)


def test_redaction_changes_only_the_api_key(spark):
    urls = {
        "/a?api_key=made-up&b=1": "/a?api_key=REDACTED&b=1",
        "/a?b=1&api_key=#top": "/a?b=1&api_key=REDACTED#top",
    }
    check(
        spark,
        http.redact_url,
        urls | {url: url for url in ["/a?API_KEY=x&my_api_key=y", *urls.values()]},
    )
    params = {
        '{"api_key" : "made \\"up\\"", "b": 1}': '{"api_key" : "REDACTED", "b": 1}'
    }
    check(
        spark,
        http.redact_params,
        params | {text: text for text in ['{"api_key": null}', '{"a": "api_key"}']},
    )


def test_flare_flux_requires_well_formed_class(spark):
    malformed = dict.fromkeys(
        ["m2.5", " M2.5", "M2.5\n", "M2", "M100.0", "Z1.0", "", None]
    )
    check(
        spark,
        solar.flare_flux,
        {"A0.1": 1, "M2.5": 25_000, "X10.0": 1_000_000} | malformed,
    )


def test_solar_coordinates_are_positive_north_and_west(spark):
    locations = {
        "S16E55": [-16, -55],
        " n00w90 ": [0, 90],
        "N91W10": [None, None],
        "S1E5": [None, None],
    }
    check(
        spark, lambda location: array(*solar.parse_solar_location(location)), locations
    )


@pytest.mark.parametrize(
    ("m_class", "x_class", "by_count"),
    [
        (False, False, {0: "none", 1: "low", 2: "low", 3: "moderate"}),
        (True, False, {0: "moderate", 9: "moderate"}),
        (True, True, {0: "high", 9: "high"}),
    ],
)
def test_activity_levels(spark, m_class, x_class, by_count):
    check(
        spark,
        lambda count: solar.activity_level(count, lit(m_class), lit(x_class)),
        by_count,
    )


def test_activity_score_and_storm_scale(spark):
    check(
        spark,
        solar.activity_score,
        {"none": 0, "low": 1, "moderate": 2, "high": 3, "other": 0},
    )
    check(
        spark,
        solar.storm_scale,
        {4.33: "G0", 4.67: "G1", 6.0: "G2", 7.33: "G3", 8.67: "G4", 9.0: "G5"},
    )


def test_hermite_interpolation_reproduces_a_cubic(spark):
    start, start_slope, end, end_slope = map(lit, (1.0, -2.0, 4.0, 12.0))
    expected = {t: 1 - 2 * t + t**2 + 4 * t**3 for t in (0.0, 0.25, 0.5, 1.0)}
    check(
        spark,
        lambda t: geometry.hermite_interpolate(start, start_slope, end, end_slope, t),
        expected,
    )
