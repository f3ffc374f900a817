"""Grid-based spatial self-join that finds nearby points without comparing every pair in a group."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, explode, floor, sequence, struct

from perilune.functions.geometry import distance, vector_columns
from perilune.operators.joins import lookup_join
from perilune.operators.sizing import fits_broadcast
from perilune.sources.scratch import materialise


def find_pairs_within_radius(
    points: DataFrame,
    keys: Sequence[str],
    id_col: str,
    axes: Sequence[str],
    radius: float,
) -> DataFrame:
    """Return all pairs of points with equal keys that are at most `radius` apart.

    The result has the keys, the IDs `first` < `second`, and `separation`. Space is divided into grid
    cells of width `2 * radius`, and each point is compared only with points in the eight cells that its
    bounding box overlaps. Every point belongs to one cell, so there are no duplicate pairs. Dense cells
    are spread across many tasks, and a constant fraction of their candidate pairs are matches.
    """
    if not fits_broadcast(points):
        points, _ = materialise(points.select(*keys, id_col, *axes), "points")
    cell_size = 2.0 * radius
    # Add a tolerance so that floating-point error cannot drop a pair at exactly the radius.
    search_radius = radius * (1 + 1e-9)
    cell_cols = [f"_cell_{axis}" for axis in axes]

    indexed_points = points.select(
        *keys,
        struct(id_col, *axes).alias("_a"),
        *[
            floor(col(axis) / cell_size).alias(cell_col)
            for axis, cell_col in zip(axes, cell_cols)
        ],
    )
    query_points = points.select(*keys, struct(id_col, *axes).alias("_b"))
    for coordinate, cell_col in zip(vector_columns(axes, of="_b"), cell_cols):
        cell_range = sequence(
            floor((coordinate - search_radius) / cell_size),
            floor((coordinate + search_radius) / cell_size),
        )
        query_points = query_points.withColumn(cell_col, explode(cell_range))

    return (
        lookup_join(
            query_points, indexed_points, [*keys, *cell_cols], keys_like=indexed_points
        )
        .withColumn(
            "separation",
            distance(vector_columns(axes, of="_a"), vector_columns(axes, of="_b")),
        )
        .selectExpr(
            *keys, f"_a.{id_col} AS first", f"_b.{id_col} AS second", "separation"
        )
        .filter((col("first") < col("second")) & (col("separation") <= radius))
    )
