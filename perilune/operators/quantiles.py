"""Exact quantiles for groups of any size.

Spark's `percentile` holds all values of a group in one task's memory. This module counts the values,
ranks them in parallel within narrow bins, and keeps only those at the required ranks.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, isnotnull

from perilune.operators.series import add_running_aggregate

# Log-scale bins are about 3% wide, so fewer than 3,000 of them cover all 64-bit integers.
_BINS_PER_LOG_UNIT = 32


def exact_quantiles(
    df: DataFrame, keys: Sequence[str], value_col: str, **probabilities: float
) -> DataFrame:
    """Return one row per key with non-null values, with one quantile column per named probability.

    For n sorted values, quantile p is at position p(n - 1), with linear interpolation.
    """
    value_counts = (
        df.filter(isnotnull(value_col))
        .groupBy(*keys, value_col)
        .agg(expr("count(*) AS _copies"))
        .selectExpr(
            "*",
            f"floor(signum({value_col}) * log1p(abs({value_col})) * {_BINS_PER_LOG_UNIT}) AS _band",
        )
    )
    ranked = add_running_aggregate(
        value_counts, keys, "_band", [value_col], F.sum, "_copies"
    )

    def value_at_rank(rank: str) -> str:
        return f"max(if({rank} BETWEEN so_far - _copies AND so_far - 1, double({value_col}), NULL))"

    quantiles = []
    for name, probability in probabilities.items():
        position = f"(double({probability}) * (overall - 1))"
        lower = value_at_rank(f"floor({position})")
        upper = value_at_rank(f"ceil({position})")
        quantiles.append(
            expr(f"{lower} + max({position} % 1) * ({upper} - {lower}) AS {name}")
        )
    return ranked.groupBy(*keys).agg(*quantiles)
