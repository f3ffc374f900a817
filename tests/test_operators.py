"""Compare operators with brute-force implementations on random rows concentrated at hour and day boundaries."""

import itertools
import math
import random
from datetime import datetime, timedelta, timezone
from unittest import mock

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, spark_partition_id

from perilune.functions.times import HOUR
from perilune.operators import (
    graphs,
    joins,
    proximity,
    quantiles,
    ranges,
    ranking,
    series,
)
from perilune.session import session_settings
from tests.support import (
    LARGE_TABLE_CONF,
    ONE_MICROSECOND,
    assert_same_rows,
    physical_plan,
    values,
)

EPOCH = datetime(1970, 1, 1, tzinfo=timezone.utc)


@pytest.fixture
def chance():
    return random.Random(7)


def table(spark, column_names, rows):
    return spark.createDataFrame(
        pa.Table.from_pylist([dict(zip(column_names.split(), row)) for row in rows])
    )


def generate_keyed_timestamps(chance, count):
    """Return sorted, distinct (key, timestamp) pairs around the epoch, with a gap of several days."""
    hours = [*range(-30, 30), *range(200, 210)]
    offsets = [timedelta(0)] * 3 + [
        ONE_MICROSECOND,
        -ONE_MICROSECOND,
        timedelta(minutes=30),
    ]
    times = [
        EPOCH + chance.choice(hours) * HOUR + chance.choice(offsets)
        for _ in range(count)
    ]
    return sorted({(chance.choice("aab"), time) for time in times})


def group_by_key(rows):
    return [
        list(group)
        for _, group in itertools.groupby(sorted(rows), key=lambda row: row[0])
    ]


@pytest.mark.parametrize(
    ("hours", "crowded"), [(0, False), (6, False), (30, False), (6, True)]
)
def test_window_counts_and_labels_match_range_join(
    spark, chance, monkeypatch, hours, crowded
):
    if crowded:
        monkeypatch.setattr(ranges, "MAX_SLICE_ROWS", 10)
    probes = generate_keyed_timestamps(chance, 80)
    tolerance = hours * HOUR
    facts = [
        (*row, chance.choice(["p", "q", "r", "", None]))
        for row in generate_keyed_timestamps(chance, 60) * 2
    ]
    probes_df = table(spark, "key time", probes * 2)
    facts_df = table(spark, "key at label", [*facts, ("a", None, "untimed")])

    spans = ranges.add_centered_spans(facts_df, "at", tolerance)
    counted = ranges.count_covering_spans(
        probes_df, spans, ["key"], "time", p=expr("label = 'p'")
    )
    labelled = ranges.with_nearby_labels(
        counted, "time", facts_df, "at", tolerance, labels="label"
    )

    def expected_row(key, time):
        nearby = [
            (fact_key, label)
            for fact_key, ts, label in facts
            if abs(ts - time) <= tolerance
        ]
        return (
            key,
            time,
            nearby.count((key, "p")),
            sorted({label for _, label in nearby} - {None}),
        )

    assert values(labelled, "key", "time", "p", "labels") == [
        expected_row(*probe) for probe in probes
    ]
    assert ("_second" in physical_plan(counted)) == crowded


def test_nearest_and_backward_asof_joins_match_linear_search(spark, chance):
    probes = generate_keyed_timestamps(chance, 120)
    samples = generate_keyed_timestamps(chance, 20)
    join_args = (
        table(spark, "key time", probes),
        "time",
        table(spark, "key at", samples),
        "at",
        ["key"],
    )

    expected_nearest, expected_backward = [], []
    for key, time in probes:
        sample_times = [ts for sample_key, ts in samples if sample_key == key]
        distance, ts = min((abs(ts - time), ts) for ts in sample_times)
        expected_nearest += [(key, time, ts)] if distance <= 3 * HOUR else []
        expected_backward.append(
            (key, time, max((ts for ts in sample_times if ts <= time), default=None))
        )

    assert (
        values(ranges.asof_join_nearest(*join_args, 3 * HOUR), "key", "time", "at")
        == expected_nearest
    )
    assert (
        values(ranges.asof_join_backward(*join_args), "key", "time", "at")
        == expected_backward
    )


def test_slot_coverage_counts_overlapping_time_once(spark, chance):
    slots = generate_keyed_timestamps(chance, 100)
    durations = [ONE_MICROSECOND, HOUR / 3, HOUR / 2, HOUR, 2 * HOUR]
    spans = [
        (key, start, start + chance.choice(durations))
        for key, start in generate_keyed_timestamps(chance, 50)
    ]
    spans.append(("b", EPOCH + 20 * HOUR, EPOCH + 203 * HOUR))

    def expected_row(key, slot_start):
        overlaps = sorted(
            (max(start, slot_start), min(end, slot_start + HOUR))
            for k, start, end in spans
            if k == key
        )
        overlaps = [(start, end) for start, end in overlaps if start < end]
        covered, max_end = timedelta(0), slot_start
        for start, end in overlaps:
            covered = covered + max(end, max_end) - max(start, max_end)
            max_end = max(end, max_end)
        return key, slot_start, len(overlaps), covered // ONE_MICROSECOND

    spans_df = table(spark, "key span_start span_end", spans)
    coverage = ranges.compute_slot_coverage(
        table(spark, "key time", slots), spans_df, ["key"], "time", HOUR
    )
    assert values(coverage, "key", "time", "spans", "covered_micros") == [
        expected_row(*slot) for slot in slots
    ]


def test_rolling_aggregates_match_sliding_window(spark, chance):
    rows = [
        (*row, chance.randint(-5, 50)) for row in generate_keyed_timestamps(chance, 120)
    ]

    def expected_row(key, time, _):
        window = [
            amount
            for row_key, ts, amount in rows
            if row_key == key and time - 5 * HOUR < ts <= time
        ]
        return key, time, sum(window), max(window)

    amounts = table(spark, "key time amount", rows)
    totals = ranges.add_rolling_aggregates(
        amounts, ["key"], "time", 5 * HOUR, {"total": "amount"}, {"peak": "amount"}
    )
    assert values(totals, "key", "time", "total", "peak") == [
        expected_row(*row) for row in rows
    ]


@pytest.mark.parametrize("reach", [None, HOUR])
def test_neighbours_are_found_across_slices(spark, chance, reach):
    rows = generate_keyed_timestamps(chance, 90)
    expected = []
    for group in group_by_key(rows):
        padded = [None, *[time for _, time in group], None]
        for (key, time), neighbours in zip(group, zip(padded, padded[2:])):
            nearby = [
                ts if ts and (reach is None or abs(ts - time) <= reach) else None
                for ts in neighbours
            ]
            expected.append((key, time, *nearby))

    result = series.with_neighbours(
        table(spark, "key time", rows), ["key"], "time", reach=reach
    )
    flattened = result.selectExpr(
        "key", "time", "previous.time AS before", "next.time AS after"
    )
    assert values(flattened, *flattened.columns) == expected


@pytest.mark.parametrize("share_of_other_state", [0, 0.05, 0.5])
def test_runs_are_merged_across_slices(spark, chance, share_of_other_state):
    rows = [
        (*row, None if chance.random() < share_of_other_state else "on")
        for row in generate_keyed_timestamps(chance, 150)
    ]
    expected = []
    for group in group_by_key(rows):
        runs = [
            list(run) for _, run in itertools.groupby(group, key=lambda row: row[2])
        ]
        next_starts = [*[run[0][1] for run in runs[1:]], None]
        expected += [
            (*run[0], run[-1][1], len(run), start)
            for run, start in zip(runs, next_starts)
        ]

    result = series.find_runs(
        table(spark, "key time mode", rows), ["key"], "time", col("mode")
    )
    flattened = result.selectExpr(
        "key",
        "first_time",
        "state",
        "last_time",
        "length",
        "next.first_time AS next_start",
    )
    assert values(flattened, *flattened.columns) == expected


def test_exact_quantiles_match_numpy(spark, chance):
    groups = {
        "wide": [
            chance.choice([-1, 1]) * chance.lognormvariate(0, 6) for _ in range(200)
        ],
        "repeats": [float(chance.choice([0, 1, 1, 1, 7])) for _ in range(50)],
        "one": [3.0],
    }
    rows = [
        (key, amount) for key, amounts in groups.items() for amount in [*amounts, None]
    ]
    result = quantiles.exact_quantiles(
        table(spark, "key amount", rows), ["key"], "amount", a=0, b=0.5, c=0.9, d=1
    )
    expected = [
        {"key": key, **dict(zip("abcd", np.quantile(data, [0, 0.5, 0.9, 1])))}
        for key, data in groups.items()
    ]
    assert_same_rows(result, pa.Table.from_pylist(expected))


def test_pairs_within_radius_include_boundary(spark, chance, either_size):
    points = [
        (chance.choice("ab"), name, *[float(chance.randint(-11, 11)) for _ in "xyz"])
        for name in range(300)
    ]
    pairs = [
        (a, b, math.dist(a[2:], b[2:]))
        for a, b in itertools.combinations(points, 2)
        if a[0] == b[0]
    ]
    assert any(distance == 5 for _, _, distance in pairs)

    result = proximity.find_pairs_within_radius(
        table(spark, "key name x y z", points), ["key"], "name", "xyz", radius=5
    )
    assert values(result, "first", "second") == sorted(
        (a[1], b[1]) for a, b, distance in pairs if distance <= 5
    )


def test_latest_per_key_keeps_entire_row_including_nulls(spark):
    df = table(
        spark,
        "key fetch a b",
        [("x", 1, "old", "old"), ("x", 2, None, "new"), (None, 1, "no", "key")],
    )
    latest = ranking.latest_per_key(df, ["key"], ["fetch"], copies=F.count("*"))
    assert values(latest, *latest.columns) == [
        (None, 1, "no", "key", 1),
        ("x", 2, None, "new", 2),
    ]


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_lookup_join_matches_standard_join(spark, either_size, how):
    facts = spark.range(60, numPartitions=11).selectExpr(
        "id", "if(id < 30, 0, nullif(id % 7, 6)) AS key"
    )
    lookup = spark.range(4).selectExpr("id AS key", "-id AS found")
    assert_same_rows(
        joins.lookup_join(facts, lookup, ["key"], how), facts.join(lookup, "key", how)
    )


def test_lookup_join_distributes_skewed_key_across_partitions(spark):
    facts = spark.range(90_000, numPartitions=24).selectExpr(
        "if(id % 3 = 0, 0, id) AS key"
    )
    lookup = spark.range(90_000).selectExpr("id AS key", "-id AS found")
    fixed_partitions_conf = {
        "spark.sql.shuffle.partitions": "24",
        "spark.sql.adaptive.enabled": "false",
    }
    with session_settings(spark, LARGE_TABLE_CONF | fixed_partitions_conf):
        partition_ids = joins.lookup_join(facts, lookup, ["key"]).select(
            spark_partition_id().alias("task")
        )
        rows_per_partition = values(partition_ids.groupBy("task").count(), "count")
    assert sum(rows_per_partition) == 90_000
    assert max(rows_per_partition) < 10_000


def test_running_total_slices_are_balanced_with_identical_timestamps(spark):
    df = spark.range(4_000).selectExpr("'a' AS key", "0 AS instant", "id", "1 AS one")
    with session_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        sliced = series.assign_balanced_slices(df, ["key", "instant", "id"])
    assert max(values(sliced.groupBy("slice").count(), "count")) < 1_500
    totals = series.add_running_aggregate(
        sliced, ["key"], "slice", ["instant", "id"], F.sum, "one"
    )
    assert values(totals, "id", "so_far", "overall") == [
        (i, i + 1, 4_000) for i in range(4_000)
    ]


def test_lookup_join_rejects_full_outer_join(spark):
    with pytest.raises(ValueError, match="full"):
        joins.lookup_join(spark.range(1), spark.range(1), ["id"], "full")


def test_prefilter_and_anti_join_with_large_table_and_small_batch(spark):
    stored = spark.range(3_000_000)
    batch = spark.range(2_999_998, 3_000_002)
    assert values(joins.prefilter_by_batch_keys(stored, batch, ["id"]), "id") == [
        2_999_998,
        2_999_999,
    ]
    assert values(joins.unseen(batch, stored, ["id"]), "id") == [3_000_000, 3_000_001]


@pytest.fixture
def edges(chance):
    """Return edges for a large graph (hub, shuffled path, random edges) and a tiny graph that reuses its node IDs."""
    nodes = [f"n{i}" for i in range(60)] + ["\U0001f31e", "！"]
    chance.shuffle(nodes)
    nodes[4:7] = ["a", "a\0b", "a\0c"]
    edge_list = [
        *zip(nodes[:10], nodes[1:11]),
        *[(node, nodes[11]) for node in nodes[12:25]],
    ]
    edge_list += [
        (chance.choice(nodes[25:]), chance.choice(nodes[25:])) for _ in range(35)
    ]
    start_nodes = {nodes[0], *nodes[25:31]}
    return [("large", *edge, edge[0] in start_nodes) for edge in edge_list] + [
        ("tiny", nodes[3], nodes[0], True)
    ]


def shortest_distances(edge_list, start):
    distances, frontier, hops = {}, {start}, 0
    while frontier:
        distances |= dict.fromkeys(frontier, hops)
        frontier, hops = {
            head for tail, head in edge_list if tail in frontier
        } - distances.keys(), hops + 1
    return distances


@pytest.mark.parametrize("task_edges", [1000, 10], ids=["in one task", "by joins"])
def test_connected_components_match_bfs(spark, edges, task_edges):
    expected = []
    for graph_edges in group_by_key(edges):
        members = {tail for _, tail, _, _ in graph_edges}
        undirected_edges = [
            edge
            for _, tail, head, _ in graph_edges
            for edge in ((tail, head), (head, tail))
        ]
        for node in sorted(members):
            component = members & shortest_distances(undirected_edges, node).keys()
            expected.append((graph_edges[0][0], node, min(component), len(component)))

    result = graphs.connected_components(
        table(spark, "graph tail head", edges), task_edges
    )
    assert values(result, "graph", "node", "component", "size") == expected


@pytest.mark.parametrize(
    ("task_edges", "shallow_hops"),
    [(1000, 16), (10, 16), (10, 1)],
    ids=["in one task", "by joins", "by components"],
)
def test_shortest_hops_match_bfs_from_each_start_node(
    spark, edges, task_edges, shallow_hops
):
    expected = []
    for graph_edges in group_by_key(edges):
        edge_list = [(tail, head) for _, tail, head, _ in graph_edges]
        hops_by_start = {
            tail: shortest_distances(edge_list, tail)
            for _, tail, _, is_start in graph_edges
            if is_start
        }
        for node in sorted(set().union(*hops_by_start.values())):
            nearest = min(
                (hops[node], start)
                for start, hops in hops_by_start.items()
                if node in hops
            )
            expected.append(
                (graph_edges[0][0], node, *nearest, node in dict(edge_list))
            )

    result = graphs.shortest_hops(
        table(spark, "graph tail head is_start", edges), task_edges, shallow_hops
    )
    assert values(result, "graph", "node", "hops", "start", "is_member") == expected


def test_shortest_hops_limits_materialisations_on_long_branching_chain(
    spark, monkeypatch
):
    nodes = [f"n{i:04}" for i in range(2_001)]
    edge_list = [
        *zip(nodes, nodes[1:]),
        *zip(nodes[1:1000], nodes),
        (nodes[500], nodes[1500]),
        (nodes[2000], nodes[1700]),
    ]
    edge_list += [
        ("ring 1", "ring 2"),
        ("ring 2", "ring 3"),
        ("ring 3", "ring 1"),
        ("ring 3", nodes[900]),
    ]
    materialise_spy = mock.Mock(wraps=graphs.materialise)
    monkeypatch.setattr(graphs, "materialise", materialise_spy)

    edges = table(
        spark,
        "graph tail head is_start",
        [("chain", *edge, edge[0] == nodes[0]) for edge in edge_list],
    )
    result = graphs.shortest_hops(edges, task_edges=10, shallow_hops=2)
    assert dict(values(result, "node", "hops")) == shortest_distances(
        edge_list, nodes[0]
    )
    assert materialise_spy.call_count <= 48


@pytest.mark.parametrize(
    ("solve", "listed_graphs"),
    [
        (graphs.connected_components, 1),
        (graphs.connected_components, 0),
        (graphs.shortest_hops, 1),
    ],
)
def test_large_graph_nodes_are_never_broadcast(
    spark, monkeypatch, solve, listed_graphs
):
    rows = [("large", f"n{i // 6}", f"n{i}", i < 6) for i in range(14)]
    edges = table(
        spark, "graph tail head is_start", [*rows, ("tiny", "n1", "n0", True)]
    )
    single_task_rows = solve(edges).collect()
    materialise_spy = mock.Mock(wraps=graphs.materialise)
    monkeypatch.setattr(graphs, "materialise", materialise_spy)
    monkeypatch.setattr(graphs, "_BROADCAST_NODES", 0, raising=False)
    monkeypatch.setattr(graphs, "_LISTED_GRAPHS", listed_graphs, raising=False)

    result = solve(edges, task_edges=10)
    assert sorted(result.collect()) == sorted(single_task_rows)
    for df in [result, *(call.args[0] for call in materialise_spy.call_args_list)]:
        assert "Broadcast" not in physical_plan(df)
