"""Distributed union-find using iterative joins. No component has to fit in a single task or on the driver."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col

from perilune.llm.staging import settle, checkpoint_and_count


def find_roots(edges: DataFrame) -> DataFrame:
    """Given (`node`, `other`) edges, map each `node` to `root`, the smallest node in its connected component.

    Roots themselves have no output row. Each iteration links every root to its smallest neighbour, if
    smaller than itself, compresses paths and relabels the edges with the new roots. Every two iterations
    at least halve the number of roots that still have an edge.
    """
    remaining_edges, num_edges = _checkpoint_root_links(edges)
    roots = remaining_edges.withColumnRenamed("other", "root").limit(0)
    while num_edges:
        new_roots = _compress_paths(
            remaining_edges.groupBy("node").agg(F.min("other").alias("root"))
        )
        roots = with_root(roots, new_roots, "root", "root").unionByName(new_roots)
        remaining_edges, num_edges = _checkpoint_root_links(
            with_root(
                with_root(remaining_edges, new_roots, "node", "node"),
                new_roots,
                "other",
                "other",
            )
        )
    return settle(roots, "roots")


def with_root(
    df: DataFrame, roots: DataFrame, node_col: str = "node", output_col: str = "root"
) -> DataFrame:
    """Set `output_col` to the root of the node in `node_col`."""
    lookup = roots.select(col("node").alias(node_col), col("root").alias("_root"))
    return (
        df.join(lookup, node_col, "left")
        .withColumn(output_col, coalesce("_root", node_col))
        .drop("_root")
    )


def _checkpoint_root_links(edges: DataFrame) -> tuple[DataFrame, int]:
    canonical_edges = edges.filter("node <> other").selectExpr(
        "greatest(node, other) node", "least(node, other) other"
    )
    return checkpoint_and_count(canonical_edges.distinct(), "links")


def _compress_paths(parents: DataFrame) -> DataFrame:
    """Point every node at its root by pointer jumping. Each pass halves the tree depth."""
    while True:
        with_grandparents = settle(
            with_root(parents, parents, "root", "above"), "parents"
        )
        parents = with_grandparents.selectExpr("node", "above AS root")
        if with_grandparents.filter("above <> root").isEmpty():
            return parents
