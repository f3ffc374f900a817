"""Connected components and shortest paths over many independent graphs with skewed sizes.

Edges have the non-null string columns `graph`, `tail` and `head`. A node that is the tail of an edge
is a *member* of its graph; a self-loop makes an isolated node a member.

Edges are counted per graph first. Graphs with at most `task_edges` edges are hashed into buckets of
about that size, and each bucket is processed in a single task. Larger graphs are never collected: they
use iterative joins, with each iteration materialised in the shared scratch directory. Both methods are exact.
"""

import math
from collections.abc import Callable
from functools import reduce

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    count,
    expr,
    lit,
    pmod,
    to_json,
    xxhash64,
)

from perilune.operators import graph_kernels
from perilune.operators.joins import lookup_join
from perilune.operators.sizing import fits_broadcast
from perilune.sources.scratch import materialise

cloudpickle.register_pickle_by_value(graph_kernels)

MAX_EDGES_PER_TASK = 200_000
SHALLOW_HOPS = 16
_LEVELS_PER_MERGE = 8
# Broadcast frontiers of up to this many nodes to avoid shuffling all edges in that iteration.
_BROADCAST_NODES = 10_000
# Select up to this many large graphs with an `isin` filter; above that, use a join.
_LISTED_GRAPHS = 1_000

_NODE_KEY = ["graph", "node"]
_HOPS_SCHEMA = "graph string, node string, hops int, start string, is_member boolean"


def connected_components(
    edges: DataFrame, task_edges: int = MAX_EDGES_PER_TASK
) -> DataFrame:
    """Return one row per member: `graph`, `node`, `component` (smallest member ID) and `size` (member count).

    Edges are treated as undirected. Non-member nodes connect other nodes but are not counted.
    """
    schema = "graph string, node string, component string, size bigint"
    return _dispatch_by_graph_size(
        edges, task_edges, graph_kernels.label_components, schema, _components_by_joins
    )


def shortest_hops(
    edges: DataFrame,
    task_edges: int = MAX_EDGES_PER_TASK,
    shallow_hops: int = SHALLOW_HOPS,
) -> DataFrame:
    """Compute shortest hop counts from the start nodes, the tails of edges marked `is_start`.

    Returns one row per reachable node: `graph`, `node`, `hops`, `start` (the smallest start ID at that
    distance) and `is_member`. The first `shallow_hops` hops of a large graph take one iteration each.
    The remainder is split into connected components: small ones are searched in buckets, and large
    ones by iterative joins after path compression.
    """

    def search(
        graph_edges: DataFrame, distributed_solver: Callable[[DataFrame], DataFrame]
    ) -> DataFrame:
        return _dispatch_by_graph_size(
            graph_edges,
            task_edges,
            graph_kernels.search_outwards,
            _HOPS_SCHEMA,
            distributed_solver,
        )

    def search_deep(large_edges: DataFrame) -> DataFrame:
        return _flag_members(
            _relax_edges(
                _build_shortcut_edges(large_edges), _get_start_nodes(large_edges)
            )[0],
            large_edges,
        )

    def search_large(large_edges: DataFrame) -> DataFrame:
        large_edges, _ = materialise(large_edges, "large-edges")
        reached, converged = _relax_edges(
            large_edges.withColumn("length", lit(1)),
            _get_start_nodes(large_edges),
            shallow_hops,
        )
        if not converged:
            deep_hops = search(
                _build_unreached_subgraphs(large_edges, reached), search_deep
            ).where("hops > 0")
            columns = (
                "from_json(graph, 'array<string>')[0]",
                "node",
                f"hops + {shallow_hops:d}",
                "start",
            )
            reached = reached.union(deep_hops.selectExpr(*columns))
        return _flag_members(reached, large_edges)

    return search(edges, search_large)


def _dispatch_by_graph_size(
    edges: DataFrame,
    task_edges: int,
    local_solver: Callable[[pd.DataFrame], pd.DataFrame],
    schema: str,
    distributed_solver: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    edges, edge_count = materialise(edges, "edges")
    num_buckets = max(
        math.ceil(edge_count / task_edges),
        edges.sparkSession.sparkContext.defaultParallelism,
    )
    bucket = pmod(xxhash64("graph"), num_buckets)

    def solve_in_buckets(df: DataFrame) -> DataFrame:
        return (
            df.withColumn("pack", bucket)
            .groupBy("pack")
            .applyInPandas(local_solver, schema)
        )

    if edge_count <= task_edges:
        return solve_in_buckets(edges)
    graph_sizes = edges.groupBy("graph").count()
    large_graphs, large_count = materialise(
        graph_sizes.where(col("count") > task_edges).select("graph"), "large-graphs"
    )
    if not large_count:
        return solve_in_buckets(edges)
    if large_count <= _LISTED_GRAPHS:
        is_large = col("graph").isin([row.graph for row in large_graphs.collect()])
        large_edges = edges.where(is_large)
        small_edges = edges.where(~is_large.eqNullSafe(True))
    else:
        large_edges, small_edges = (
            _shuffle_join(edges, large_graphs, ["graph"], how)
            for how in ("left_semi", "left_anti")
        )
    return solve_in_buckets(small_edges).unionByName(distributed_solver(large_edges))


def _shuffle_join(
    facts: DataFrame,
    lookup: DataFrame,
    on: list[str],
    how: str = "inner",
    keys_like: DataFrame | None = None,
) -> DataFrame:
    """Join two tables that both grow with the graph, without broadcasting either.

    IDs compress so well that Spark underestimates these tables and would broadcast one in every iteration.
    """
    return lookup_join(facts, lookup, on, how, keys_like, may_broadcast=False)


def _get_member_nodes(edges: DataFrame) -> DataFrame:
    return edges.selectExpr("graph", "tail AS node").distinct()


def _components_by_joins(edges: DataFrame) -> DataFrame:
    node_roots = _find_component_roots(edges)
    components = node_roots.groupBy("graph", "root").agg(
        expr("min(node) AS component"), expr("count(*) AS size")
    )
    return _shuffle_join(node_roots, components, ["graph", "root"]).drop("root")


def _find_component_roots(edges: DataFrame) -> DataFrame:
    """Find each member's `root`, the smallest node in its component, in a logarithmic number of iterations.

    The algorithm is from Kiveris et al., "Connected Components in MapReduce and Beyond" (2014).
    """
    links = edges.where("tail <> head").selectExpr(
        "graph", "greatest(tail, head) node", "least(tail, head) other"
    )
    while True:
        links, _ = materialise(_small_star(_large_star(links)), "stars")
        if _is_star_forest(links):
            break
    members = _get_member_nodes(edges).join(links.hint("merge"), _NODE_KEY, "left")
    node_roots, _ = materialise(
        members.selectExpr(*_NODE_KEY, "coalesce(other, node) AS root"), "roots"
    )
    return node_roots


def _large_star(links: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of its neighbourhood. Links have `node` > `other`."""
    min_neighbours = (
        links.groupBy(*_NODE_KEY)
        .agg(expr("min(other) AS least"))
        .withColumnRenamed("node", "other")
    )
    joined = _shuffle_join(links, min_neighbours, ["graph", "other"], "left")
    return joined.selectExpr(*_NODE_KEY, "coalesce(least, other) AS other").distinct()


def _small_star(links: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    min_neighbours = links.groupBy(*_NODE_KEY).agg(expr("min(other) AS least"))
    joined = _shuffle_join(links, min_neighbours, _NODE_KEY)
    return joined.selectExpr(
        "graph", "if(other = least, node, other) AS node", "least AS other"
    ).distinct()


def _is_star_forest(links: DataFrame) -> bool:
    """Return whether the links form a star forest, where a node linked to a smaller node has no other link."""
    return (
        links.selectExpr(
            "graph", "stack(2, node, true, other, false) AS (node, leads_down)"
        )
        .groupBy(*_NODE_KEY)
        .agg(expr("max(leads_down) AND count(*) > 1 AS unsettled"))
        .where("unsettled")
        .isEmpty()
    )


def _get_start_nodes(edges: DataFrame) -> DataFrame:
    return (
        edges.where("is_start")
        .selectExpr("graph", "tail AS node", "0 AS hops", "tail AS start")
        .distinct()
    )


def _flag_members(reached: DataFrame, edges: DataFrame) -> DataFrame:
    members = _get_member_nodes(edges).withColumn("is_member", lit(True))
    return reached.join(members.hint("merge"), _NODE_KEY, "left").fillna(
        {"is_member": False}
    )


def _relax_edges(
    edges: DataFrame, start_nodes: DataFrame, max_iterations: float = math.inf
) -> tuple[DataFrame, bool]:
    """Return each node's minimum (`hops`, `start`) over edges weighted by `length`, and whether the search converged.

    Each iteration expands the nodes improved by the previous one and writes only the nodes it improves.
    """

    def select_shortest(df: DataFrame) -> DataFrame:
        return df.groupBy(*_NODE_KEY).agg(expr("min(struct(hops, start)) AS best"))

    out_edges = edges.where("tail <> head").selectExpr(
        "graph", "tail AS node", "head", "length"
    )
    frontier, frontier_size = materialise(start_nodes, "frontier")
    levels = [frontier]
    while frontier_size and max_iterations > 0:
        reached = reduce(DataFrame.union, levels)
        if len(levels) > _LEVELS_PER_MERGE:
            levels = [reached := materialise(reached, "reached")[0]]
        can_broadcast = frontier_size <= _BROADCAST_NODES and fits_broadcast(frontier)
        expanded = (
            out_edges.join(broadcast(frontier), _NODE_KEY)
            if can_broadcast
            else _shuffle_join(out_edges, frontier, _NODE_KEY)
        )
        candidates = expanded.selectExpr(
            "graph", "head node", "hops + length hops", "start"
        )
        compared = select_shortest(candidates).join(
            select_shortest(reached).withColumnRenamed("best", "known").hint("merge"),
            _NODE_KEY,
            "left",
        )
        improved = compared.where("known IS NULL OR best < known").select(
            *_NODE_KEY, "best.*"
        )
        frontier, frontier_size = materialise(improved, "frontier")
        levels.append(frontier)
        max_iterations -= 1
    return (
        select_shortest(reduce(DataFrame.union, levels)).select(*_NODE_KEY, "best.*"),
        not frontier_size,
    )


def _build_unreached_subgraphs(edges: DataFrame, reached: DataFrame) -> DataFrame:
    """Return the edges into unreached nodes, as one graph per component that contains a start node.

    A tail that was already reached is replaced by its start node. All such tails are at the same depth.
    """
    remaining = _shuffle_join(
        edges, reached.withColumnRenamed("node", "head"), ["graph", "head"], "left_anti"
    )
    remaining = _shuffle_join(
        remaining,
        reached.withColumnRenamed("node", "tail"),
        ["graph", "tail"],
        "left",
        keys_like=edges,
    )
    remaining = remaining.selectExpr(
        "graph",
        "coalesce(start, tail) AS tail",
        "head",
        "start IS NOT NULL AS is_start",
    )
    remaining, _ = materialise(remaining, "unreached")
    edges_with_roots = _shuffle_join(
        remaining,
        _find_component_roots(remaining).withColumnRenamed("node", "tail"),
        ["graph", "tail"],
    )
    start_components = (
        edges_with_roots.where("is_start").select("graph", "root").distinct()
    )
    subgraphs = _shuffle_join(
        edges_with_roots, start_components, ["graph", "root"], "left_semi"
    )
    return subgraphs.withColumn("graph", to_json(array("graph", "root"))).drop("root")


def _build_shortcut_edges(edges: DataFrame) -> DataFrame:
    """Build edges weighted by `length` that preserve distances but traverse any chain or tree in one step.

    A shortest path never backtracks. So if an edge's tail is not a start node and has exactly one
    predecessor other than the edge's head, the edge always follows that predecessor, its `previous`.
    Pointer doubling extends each edge back to the nearest start node or junction. A cycle with neither
    is unreachable.
    """
    distinct_edges = (
        edges.where("tail <> head").select("graph", "tail", "head").distinct()
    )
    predecessors = (
        distinct_edges.groupBy("graph", col("head").alias("node"))
        .agg(
            expr("array_distinct(array(min(tail), max(tail))) AS sources"),
            count("*").alias("count"),
        )
        .where("count <= 2")
        .join(_get_start_nodes(edges).hint("merge"), _NODE_KEY, "left_anti")
        .selectExpr("graph", "node AS tail", "sources")
    )
    previous_expr = "if(array_size(array_remove(sources, head)) = 1, array_remove(sources, head)[0], NULL) AS previous"
    paths = _shuffle_join(
        distinct_edges, predecessors, ["graph", "tail"], "left", keys_like=edges
    )
    paths, path_count = materialise(
        paths.selectExpr(
            *distinct_edges.columns, "tail AS origin", "1 AS length", previous_expr
        ),
        "paths",
    )
    for _ in range(path_count.bit_length()):
        if paths.where("previous IS NOT NULL").isEmpty():
            break
        prefixes = paths.selectExpr(
            "graph",
            "tail previous",
            "head origin",
            "struct(origin, length, previous) before",
        )
        extended = _shuffle_join(
            paths.where("previous IS NOT NULL"),
            prefixes,
            ["graph", "previous", "origin"],
        )
        extended = extended.selectExpr(
            *distinct_edges.columns,
            "before.origin",
            "length + before.length",
            "before.previous",
        )
        paths, _ = materialise(paths.where("previous IS NULL").union(extended), "paths")
    return paths.where("previous IS NULL").selectExpr(
        "graph", "origin AS tail", "head", "length"
    )
