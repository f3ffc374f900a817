"""Tests for valid JSON bodies that Spark's parser cannot handle directly. All payloads are synthetic."""

import json

import pytest

from perilune.functions import json_values
from perilune.functions.vector_text import response_text
from perilune.plans.silver.event_parsing import event_versions
from perilune.plans.silver.event_profiling import (
    canonicalize_nested_values,
    find_rejected_values,
)
from perilune.plans.silver.vectors import parse_vectors
from perilune.schemas import RAW_EVENTS, RAW_VECTORS
from tests.support import (
    at,
    bronze_row,
    evaluate,
    flare,
    create_dataframe,
    values,
    vector_body,
    vector_line,
)


@pytest.fixture
def low_limit(monkeypatch):
    monkeypatch.setattr(json_values, "LONGEST_STRING", 50)


def test_parses_all_lines_of_result_over_twenty_million_characters(spark):
    text = vector_body(*[vector_line(at(minutes=10 * step)) for step in range(110_000)])
    assert len(text) > 20_000_000
    assert (
        parse_vectors(
            create_dataframe(
                spark, RAW_VECTORS, [bronze_row({"result": text}, "vectors")]
            )
        ).count()
        == 110_000
    )


def test_oversized_strings_are_decoded_like_short_strings(spark, low_limit):
    text = 'a "quoted" \\ line é 🌞\n' * 700
    payload = {"other": "x" * 99, "nested": {"result": "y" * 99}, "result": text}
    valid_bodies = [
        json.dumps(payload),
        json.dumps(payload, ensure_ascii=False, indent=1),
    ]
    passthrough_bodies = [
        valid_bodies[0][:-1],
        valid_bodies[0].replace("\\n", "\\q"),
        json.dumps([text]),
        text,
    ]
    assert evaluate(
        spark, response_text, valid_bodies + passthrough_bodies
    ) == dict.fromkeys(valid_bodies, text) | dict(
        zip(passthrough_bodies, passthrough_bodies)
    )


def test_oversized_value_is_quarantined_without_dropping_event(spark, low_limit):
    responses_df = create_dataframe(
        spark,
        RAW_EVENTS,
        [bronze_row([flare("a", at(0), note="x" * 99), flare("b", at(1), note="x")])],
    )
    assert values(event_versions(responses_df), "event_id", "note") == [
        ("a", None),
        ("b", "x"),
    ]
    assert values(
        find_rejected_values(responses_df), "element_index", "member_name", "reason"
    ) == [(0, "note", "too_large")]


def test_canonical_json_preserves_large_integers_and_lone_surrogates(spark):
    nested_values = [
        [10**40, -(10**38), 7, str(10**40)],
        {"\ud800": "\udc00 🌞 \\ud800", "": 1, "a": 10**45},
    ]
    body = json.dumps([{"instruments": value} for value in nested_values])
    responses_df = create_dataframe(
        spark,
        RAW_EVENTS,
        [bronze_row(body), bronze_row(body.replace("udc00", "uDC00"))],
    )
    expected = sorted((json.dumps(value, sort_keys=True), 2) for value in nested_values)
    assert (
        values(
            canonicalize_nested_values(responses_df), "canonical_json", "occurrences"
        )
        == expected
    )
