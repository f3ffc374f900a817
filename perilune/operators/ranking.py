"""Ordered row selection: deduplication by key and top-N."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr


def latest_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], **aggregates: Column
) -> DataFrame:
    """Return the row with the greatest `order_by` per key, plus any extra aggregates over the key's rows.

    This uses an aggregation, so each task shuffles only one row per key regardless of input size.
    The remaining columns break ties, which keeps the result deterministic across task retries.
    """
    return _select_one_per_key(df, keys, order_by, "max", aggregates)


def earliest_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], **aggregates: Column
) -> DataFrame:
    """Like `latest_per_key`, but return the row with the smallest `order_by`."""
    return _select_one_per_key(df, keys, order_by, "min", aggregates)


def top_n(df: DataFrame, order_by: Sequence[Column | str], n: int) -> DataFrame:
    """Return the first `n` rows, numbered from 1 in `place`. Each task emits only its local top `n`."""
    row_number = F.row_number().over(Window.orderBy(*order_by))
    return df.orderBy(*order_by).limit(n).select(row_number.alias("place"), "*")


def top_n_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str], n: int
) -> DataFrame:
    """Return the first `n` rows per key, numbered in `place`. Spark applies the limit before the shuffle."""
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn("place", row_number).filter(col("place") <= n)


def _select_one_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    agg_name: str,
    aggregates: dict[str, Column],
) -> DataFrame:
    tiebreak_cols = [name for name in df.columns if name not in (*keys, *order_by)]
    deduplicated = df.groupBy(*keys).agg(
        expr(f"{agg_name}(struct({', '.join([*order_by, *tiebreak_cols])})) AS _row"),
        *[aggregate.alias(name) for name, aggregate in aggregates.items()],
    )
    return deduplicated.selectExpr(
        *[name if name in keys else f"_row.{name}" for name in df.columns], *aggregates
    )
