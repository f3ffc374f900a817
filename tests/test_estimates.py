"""Validate approximate queries against exact results."""

import math
from collections import defaultdict
from datetime import timedelta

import pytest
from pyspark.sql.functions import explode, lit, sequence

from perilune.plans.bronze.landing import approx_landing_profile
from perilune.plans.tracks.charts import (
    PERCENTILES,
    SERIES_COLUMNS,
    approx_distance_quantiles,
    estimate_percentiles,
)
from perilune.plans.weather.catalog import (
    add_to_sketches,
    approx_distinct_events,
    estimate_distinct,
)
from perilune.schemas import (
    EVENT_SKETCHES,
    EVENTS,
    POSITION_COLUMNS,
    STATE_COLUMNS,
    VELOCITY_COLUMNS,
)
from tests.support import (
    at,
    event_row,
    create_dataframe,
    collect_records,
    run_sql,
    values,
)


def approx_count(count):
    return pytest.approx(count, rel=0.05, abs=2)


def is_within_rank_tolerance(estimate, sorted_values, quantile, slack):
    n = len(sorted_values)
    min_rank = math.floor((quantile - slack) * n)
    max_rank = math.ceil((quantile + slack) * n) + 1
    return (
        sorted_values[max(min_rank, 1) - 1] * (1 - 1e-12)
        <= estimate
        <= sorted_values[min(max_rank, n) - 1] * (1 + 1e-12)
    )


def test_approx_distinct_events_match_exact_counts(spark, sample_dir):
    event_ids = defaultdict(set)
    for row in collect_records(
        run_sql(
            sample_dir,
            "FROM weather_events WHERE event_time IS NOT NULL AND event_id <> ''",
        )
    ):
        event_ids[row["event_type"], row["event_time"].date()].add(row["event_id"])

    def build_expected_row(event_type, day):
        rotation_ids = set().union(
            *[
                event_ids.get((event_type, day - timedelta(days_ago)), ())
                for days_ago in range(27)
            ]
        )
        return (
            event_type,
            day,
            approx_count(len(event_ids[event_type, day])),
            approx_count(len(rotation_ids)),
        )

    estimates_df = approx_distinct_events(spark, sample_dir)
    assert values(estimates_df, *estimates_df.columns) == [
        build_expected_row(*key) for key in sorted(event_ids)
    ]


def test_sketches_merge_over_27_day_window_with_bounded_size(spark, lake):
    def create_events(day, first_id, last_id):
        template_df = create_dataframe(spark, EVENTS, [event_row(at(24 * day))])
        return template_df.withColumn(
            "event_id",
            explode(sequence(lit(first_id), lit(last_id)).cast("array<string>")),
        )

    sketches = lake[EVENT_SKETCHES]
    invalid_df = create_dataframe(
        spark, EVENTS, [event_row(None), event_row(at(24), ""), event_row(at(24), None)]
    )
    add_to_sketches(
        create_events(0, 1, 60_000)
        .union(create_events(26, 50_001, 80_000))
        .union(invalid_df),
        sketches,
    )
    add_to_sketches(
        create_events(26, 70_001, 90_000).union(create_events(27, 1, 3)), sketches
    )

    daily_estimates = values(
        estimate_distinct(sketches.read()),
        "event_date",
        "day_events",
        "rotation_events",
    )
    assert [row[1:] for row in daily_estimates] == [
        (approx_count(60_000), approx_count(60_000)),
        (approx_count(40_000), approx_count(90_000)),
        (3, approx_count(40_003)),
    ]
    assert max(map(len, values(sketches.read(), "event_id_sketch"))) < 17_000


def test_distance_and_speed_percentiles_are_within_rank_tolerance(spark, sample_dir):
    magnitudes = defaultdict(list)
    for row in collect_records(run_sql(sample_dir, "FROM ephemeris_vectors")):
        for name, axes in zip(SERIES_COLUMNS, (POSITION_COLUMNS, VELOCITY_COLUMNS)):
            magnitudes[row["mission_name"], row["center"], name].append(
                math.hypot(*[row[axis] for axis in axes])
            )

    estimates = collect_records(approx_distance_quantiles(spark, sample_dir))
    assert len(estimates) * len(SERIES_COLUMNS) == len(magnitudes) * len(PERCENTILES)
    for row in estimates:
        for name in SERIES_COLUMNS:
            sorted_values = sorted(magnitudes[row["mission_name"], row["center"], name])
            assert row["observations"] == len(sorted_values)
            assert is_within_rank_tolerance(
                row[name], sorted_values, row["percent_point"] / 100, slack=0.005
            )


def test_percentiles_are_accurate_for_group_much_larger_than_sketch(spark):
    permuted_x_expr = "double(id * 7919 % 200000) AS x_km"
    zero_exprs = [f"0D AS {name}" for name in STATE_COLUMNS[1:]]
    vectors_df = spark.range(200_000).selectExpr(
        "'alpha' AS mission_name", "'earth' AS center", permuted_x_expr, *zero_exprs
    )
    estimates = dict(
        values(estimate_percentiles(vectors_df), "percent_point", "distance_km")
    )
    assert estimates == {
        percentile: pytest.approx(percentile * 2_000, abs=1_000)
        for percentile in PERCENTILES
    }


def test_approx_landing_profile_matches_exact_statistics(spark, sample_dir):
    bodies_by_group = defaultdict(list)
    for row in collect_records(
        run_sql(sample_dir, "FROM landed_responses WHERE response_body IS NOT NULL")
    ):
        bodies_by_group[
            row["source_endpoint"], row["ingested_at"].date().replace(day=1)
        ].append(row["response_body"].encode())

    for row in collect_records(approx_landing_profile(spark, sample_dir)):
        bodies = bodies_by_group.pop((row["source_endpoint"], row["ingested_month"]))
        sizes = sorted(map(len, bodies))
        assert (row["responses"], row["total_bytes"]) == (len(bodies), sum(sizes))
        assert row["distinct_bodies"] == approx_count(len(set(bodies)))
        assert is_within_rank_tolerance(row["p95_bytes"], sizes, 0.95, slack=0.01)
    assert not bodies_by_group
