"""Kernels that process a batch of small graphs within a single task. See `perilune.operators.graphs`.

These functions are serialized to executors by value, so this module must not import the rest of the package.
"""

import numpy as np
import pandas as pd


def label_components(edges: pd.DataFrame) -> pd.DataFrame:
    nodes, tails, heads = _index_nodes(edges)
    root = np.arange(len(nodes))
    while (roots_differ := root[tails] != root[heads]).any():
        tail_roots = root[tails[roots_differ]]
        head_roots = root[heads[roots_differ]]
        np.minimum.at(
            root, np.maximum(tail_roots, head_roots), np.minimum(tail_roots, head_roots)
        )
        while (root != (grandparent := root[root])).any():
            root = grandparent

    members = np.unique(tails)
    _, first_index, component, sizes = np.unique(
        root[members], return_index=True, return_inverse=True, return_counts=True
    )
    min_member = nodes["node"].to_numpy()[members[first_index]]
    return nodes.iloc[members].assign(
        component=min_member[component], size=sizes[component]
    )


def search_outwards(edges: pd.DataFrame) -> pd.DataFrame:
    nodes, tails, heads = _index_nodes(edges)
    heads_by_tail = heads[np.argsort(tails)]
    out_degree = np.bincount(tails, minlength=len(nodes))
    end_offsets = np.cumsum(out_degree)

    frontier = np.unique(tails[edges["is_start"].to_numpy(dtype=bool)])
    hops = np.full(len(nodes), -1, dtype=np.int32)
    start_node = np.full(len(nodes), len(nodes))
    start_node[frontier] = frontier
    depth = 0
    while len(frontier):
        hops[frontier] = depth
        fan_out = out_degree[frontier]
        targets = heads_by_tail[
            np.repeat(end_offsets[frontier] - np.cumsum(fan_out), fan_out)
            + np.arange(fan_out.sum())
        ]
        unvisited = hops[targets] < 0
        np.minimum.at(
            start_node,
            targets[unvisited],
            np.repeat(start_node[frontier], fan_out)[unvisited],
        )
        frontier = np.unique(targets[unvisited])
        depth = depth + 1

    visited = hops >= 0
    return nodes[visited].assign(
        hops=hops[visited],
        start=nodes["node"].to_numpy()[start_node[visited]],
        is_member=out_degree[visited] > 0,
    )


def _index_nodes(edges: pd.DataFrame) -> tuple[pd.DataFrame, np.ndarray, np.ndarray]:
    """Return the sorted nodes and the node indices of each edge's tail and head."""
    graph_codes, graphs = _factorize_strings(edges["graph"].tolist())
    name_codes, names = _factorize_strings([*edges["tail"], *edges["head"]])
    codes, node_indices = np.unique(
        np.tile(graph_codes, 2) * len(names) + name_codes, return_inverse=True
    )
    nodes = pd.DataFrame(
        {"graph": graphs[codes // len(names)], "node": names[codes % len(names)]}
    )
    return nodes, node_indices[: len(edges)], node_indices[len(edges) :]


def _factorize_strings(values: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Return integer codes and the sorted unique values. Avoids `pd.factorize`, which truncates strings at a NUL."""
    uniques = sorted(set(values))
    code_by_value = {value: code for code, value in enumerate(uniques)}
    return np.array([code_by_value[value] for value in values]), np.array(
        uniques, dtype=object
    )
