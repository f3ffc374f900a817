"""Globally ordered ranks and running totals, computed without a window over an entire table or source."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, spark_partition_id

from perilune.llm.staging import settle


def add_exclusive_prefix_sums(
    df: DataFrame,
    order_by: Sequence[str],
    group_by: Sequence[str] = (),
    **values: Column,
) -> DataFrame:
    """Add a column for each of `values` holding its sum over the preceding rows of the same `group_by` group.

    Summing a constant 1 gives a zero-based rank. `order_by` must have no ties and the `group_by` columns
    must not be null. Rows are range-partitioned into similar sizes, which also splits skewed groups.
    Each partition computes its local prefix sums and adds an offset derived from the totals of the
    preceding partitions.
    """
    partitioned = df.withColumns(values).repartitionByRange(*group_by, *order_by)
    partitioned = settle(
        partitioned.withColumn("_range", spark_partition_id()), "ranges"
    )
    range_keys = ["_range", *group_by]

    def sum_preceding(
        name: str, partition_columns: Sequence[str], sort_columns: Sequence[str]
    ) -> Column:
        window = (
            Window.partitionBy(*partition_columns)
            .orderBy(*sort_columns)
            .rowsBetween(Window.unboundedPreceding, Window.currentRow)
        )
        return F.sum(name).over(window) - col(name)

    totals = partitioned.groupBy(*range_keys).agg(
        *[F.sum(name).alias(name) for name in values]
    )
    offsets = totals.select(
        *range_keys,
        *[
            sum_preceding(name, group_by, ["_range"]).alias(f"_start_{name}")
            for name in values
        ],
    )
    prefix_sums = {
        name: col(f"_start_{name}") + sum_preceding(name, range_keys, order_by)
        for name in values
    }
    return (
        partitioned.join(offsets, range_keys)
        .withColumns(prefix_sums)
        .select(*df.columns, *values)
    )
