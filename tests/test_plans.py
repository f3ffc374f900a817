"""Check physical plans for scalability problems that small test datasets would not expose."""

import re

import pytest

from perilune.operators.joins import unseen
from perilune.plans.bronze.ingest import (
    EVENT_FEED,
    bronze_rows,
    get_earliest_deliveries,
)
from perilune.plans.gold.activity import activity_episodes, compute_mission_activity
from perilune.plans.gold.timeline import build_timeline
from perilune.plans.silver.event_parsing import event_versions
from perilune.plans.silver.events import get_latest_versions
from perilune.plans.silver.hourly import enrich_vectors
from perilune.plans.silver.vectors import parse_vectors, vectors_latest
from perilune.plans.tracks.completeness import track_gaps, track_hourly_fill
from perilune.plans.tracks.motion import track_apsides
from perilune.plans.weather.flares import flare_index_rolling
from perilune.schemas import EVENTS, LANDED, MISSIONS, RAW_EVENTS, RAW_VECTORS, VECTORS
from perilune.session import session_settings
from perilune.sources.inputs import read_table
from tests.support import LARGE_TABLE_CONF, UNSCALABLE_OPERATOR_PATTERN, physical_plan


@pytest.fixture(autouse=True)
def large_tables(spark):
    with session_settings(
        spark, LARGE_TABLE_CONF | {"spark.sql.maxMetadataStringLength": "2000"}
    ):
        yield


@pytest.fixture
def table(spark, sample_dir):
    return lambda spec: read_table(spark, sample_dir, spec)


@pytest.mark.parametrize(
    ("parse", "spec"), [(parse_vectors, RAW_VECTORS), (event_versions, RAW_EVENTS)]
)
def test_parser_pushes_down_filter_and_parses_once_without_shuffle(table, parse, spec):
    plan = physical_plan(parse(table(spec)))
    assert "EqualTo(response_status_code,200)" in plan
    assert plan.count("parseJson") == 1 + plan.count("parseJson(regexp_replace")
    assert "Exchange" not in plan
    assert "request_url" not in plan


def test_timeline_avoids_range_join_and_broadcast(table):
    plan = physical_plan(build_timeline(enrich_vectors(table(VECTORS), table(EVENTS))))
    assert not UNSCALABLE_OPERATOR_PATTERN.search(plan)
    assert "Broadcast" not in plan
    assert "note" not in plan


def count_shuffles_with_column(column, df):
    """Count the Exchange nodes in the physical plan whose schema includes the column."""

    def count_shuffles(node):
        children = node.children()
        shuffles_column = node.nodeName() == "Exchange" and re.search(
            rf"\b{column}\b", node.schema().catalogString()
        )
        return bool(shuffles_column) + sum(
            count_shuffles(children.apply(i)) for i in range(children.size())
        )

    return count_shuffles(df._jdf.queryExecution().executedPlan().initialPlan())


def test_ingestion_shuffles_new_bodies_once_without_reading_stored_bodies(table):
    new_deliveries = unseen(
        get_earliest_deliveries(table(LANDED), EVENT_FEED),
        table(RAW_EVENTS),
        EVENT_FEED.identity,
    )
    bronze_df = bronze_rows(new_deliveries, table(LANDED), EVENT_FEED, table(MISSIONS))
    (bronze_scan,) = [
        line
        for line in physical_plan(bronze_df).splitlines()
        if RAW_EVENTS.name in line
    ]
    assert "response_body" not in bronze_scan
    assert count_shuffles_with_column("response_body", bronze_df) == 1


def test_vectors_are_shuffled_once_when_weather_fits_broadcast_threshold(spark, table):
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "300k"}):
        vectors = table(VECTORS).union(table(VECTORS))
        assert (
            count_shuffles_with_column("x_km", enrich_vectors(vectors, table(EVENTS)))
            == 1
        )


def test_deduplication_uses_partial_aggregation_before_single_shuffle(
    spark, sample_dir, table
):
    for latest in (
        vectors_latest(spark, sample_dir),
        get_latest_versions(event_versions(table(RAW_EVENTS))),
    ):
        _, before_shuffle = physical_plan(latest).split("Exchange")
        assert "partial_max" in before_shuffle


def test_mission_activity_uses_no_joins(table):
    assert "Join" not in physical_plan(
        compute_mission_activity(table(VECTORS), table(EVENTS))
    )


@pytest.mark.parametrize(
    "query",
    [
        activity_episodes,
        flare_index_rolling,
        track_apsides,
        track_gaps,
        track_hourly_fill,
    ],
)
def test_no_window_spans_a_whole_mission(spark, sample_dir, query):
    windows = re.findall(
        r"windowspecdefinition\((.*?)specifiedwindowframe",
        physical_plan(query(spark, sample_dir)),
    )
    assert windows and all(re.search("_slice|_block", window) for window in windows)
