"""Window operations on series that are too large for a single task.

A window partitioned only by key would send a high-volume mission or endpoint to a single task. These
operators partition each series into slices, normally UTC days, and process the slices in parallel.
One or two rows per slice carry state across slice boundaries, so results match those of a single window.
"""

from collections.abc import Callable, Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    explode,
    expr,
    first,
    lag,
    lead,
    lit,
    sequence,
    spark_partition_id,
    struct,
    when,
)

from perilune.functions.times import (
    DAY,
    to_micros,
    micros_between,
    shift_timestamp,
    time_bucket,
)
from perilune.sources.scratch import materialise

SLICE_DURATION = DAY


def explode_overlapping_slices(
    time: Column | str, before: timedelta, after: timedelta
) -> Column:
    """Generate one row for each slice that overlaps [`time` - `before`, `time` + `after`]."""
    return explode(
        sequence(
            time_bucket(shift_timestamp(time, -before), SLICE_DURATION),
            time_bucket(shift_timestamp(time, after), SLICE_DURATION),
        )
    )


def assign_balanced_slices(df: DataFrame, order_by: Sequence[str]) -> DataFrame:
    """Add a `slice` column that range-partitions the rows by `order_by` into roughly equal parts.

    Use this when any number of rows may share a timestamp, which would skew daily slices.
    Range boundaries are sampled, so the result is materialised to give every reader the same slices.
    """
    sliced, _ = materialise(
        df.repartitionByRange(*order_by).withColumn("slice", spark_partition_id()),
        "slices",
    )
    return sliced


def add_running_aggregate(
    df: DataFrame,
    keys: Sequence[str],
    slice_by: str,
    order_by: Sequence[str],
    agg_func: Callable[[str], Column],
    value_col: str,
) -> DataFrame:
    """Add the running and overall `F.sum`, `F.max` or `F.min` of a column per key.

    `so_far` covers the rows up to the current one and `overall` covers them all. Rows are ordered by
    the column `slice_by` and then by `order_by`. Each slice is seeded with one extra row containing
    the aggregates from the other slices.
    """
    key_window = Window.partitionBy(*keys).orderBy(slice_by)
    seed_cols = {
        "overall": agg_func(value_col).over(
            key_window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
        ),
        value_col: agg_func(value_col).over(
            key_window.rowsBetween(Window.unboundedPreceding, -1)
        ),
        "_is_row": lit(False),
    }
    seed_rows = (
        df.groupBy(*keys, slice_by)
        .agg(agg_func(value_col).alias(value_col))
        .withColumns(seed_cols)
    )
    running_window = (
        Window.partitionBy(*keys, slice_by)
        .orderBy("_is_row", *order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return (
        df.withColumn("_is_row", lit(True))
        .unionByName(seed_rows, allowMissingColumns=True)
        .withColumns(
            {
                "so_far": agg_func(value_col).over(running_window),
                "overall": first("overall").over(running_window),
            }
        )
        .filter("_is_row")
        .drop("_is_row")
    )


def with_neighbours(
    df: DataFrame,
    keys: Sequence[str],
    time: str,
    columns: Sequence[str] = (),
    reach: timedelta | None = None,
) -> DataFrame:
    """Add `previous` and `next` structs with the `time` and `columns` of the preceding and following rows.

    Timestamps must be unique within a key. If `reach` is set, neighbours beyond it are null and
    only one shuffle is needed instead of two.
    """
    row_struct = struct(time, *columns)
    slice_window = Window.partitionBy(*keys, "_slice").orderBy(time)
    neighbours = {
        "previous": lag(row_struct).over(slice_window),
        "next": lead(row_struct).over(slice_window),
    }

    if reach is not None:
        neighbours_in_range = {
            name: when(
                F.abs(micros_between(time, f"{name}.{time}")) <= to_micros(reach),
                col(name),
            )
            for name in neighbours
        }
        neighbours_df = df.withColumn(
            "_slice", explode_overlapping_slices(time, reach, reach)
        ).withColumns(neighbours)
        return (
            neighbours_df.filter(col("_slice") == time_bucket(time, SLICE_DURATION))
            .withColumns(neighbours_in_range)
            .drop("_slice")
        )

    neighbours_df = df.withColumn(
        "_slice", time_bucket(time, SLICE_DURATION)
    ).withColumns(neighbours)
    cross_slice_neighbours = {
        name: coalesce(name, neighbour) for name, neighbour in neighbours.items()
    }
    return (
        _colocate_slice_boundaries(neighbours_df)
        .withColumns(cross_slice_neighbours)
        .drop("_slice")
    )


def find_runs(
    df: DataFrame,
    keys: Sequence[str],
    time: str,
    state: Column,
    max_gap: timedelta | None = None,
) -> DataFrame:
    """Collapse consecutive rows with the same `state` into runs; a gap longer than `max_gap` also ends a run.

    Timestamps must be unique within a key. The result has the keys, `state`, `first_time`, `last_time`,
    `length`, and the structs `previous` (state, last_time) and `next` (first_time) for the adjacent
    runs. Runs are first found within each slice and then merged across slice boundaries.
    """
    single_row_runs = df.select(
        *keys,
        time_bucket(time, SLICE_DURATION).alias("_slice"),
        state.alias("state"),
        col(time).alias("first_time"),
        col(time).alias("last_time"),
    ).selectExpr("*", "1 AS length", "NULL AS previous", "NULL AS next")
    slice_runs = _merge_partial_runs(single_row_runs, keys, max_gap)
    return _merge_partial_runs(
        _colocate_slice_boundaries(slice_runs), keys, max_gap
    ).drop("_slice")


def sessionize(
    spans: DataFrame, keys: Sequence[str], start: str, end: str, max_gap: timedelta
) -> DataFrame:
    """Add a `session` ID per key, starting a new session after any gap longer than `max_gap`.

    All spans of a key are processed in one task. Pre-aggregate them by `time_bucket(..., max_gap)`
    so that their number is bounded by the time range rather than by the input row count.
    """
    key_window = Window.partitionBy(*keys).orderBy(start, end)
    max_previous_end = F.max(end).over(
        key_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        spans.withColumn(
            "_opens", micros_between(max_previous_end, start) > to_micros(max_gap)
        )
        .withColumn("session", count_if("_opens").over(key_window))
        .drop("_opens")
    )


def _colocate_slice_boundaries(df: DataFrame) -> DataFrame:
    """Move the first and last row of every slice into a shared null slice, so a window can link them."""
    return df.withColumn(
        "_slice", expr("if(previous IS NULL OR next IS NULL, NULL, _slice)")
    )


def _merge_partial_runs(
    partial_runs: DataFrame, keys: Sequence[str], max_gap: timedelta | None
) -> DataFrame:
    slice_window = Window.partitionBy(*keys, "_slice").orderBy("first_time")
    neighbours = {
        "previous": coalesce(
            "previous", lag(struct("state", "last_time")).over(slice_window)
        ),
        "next": coalesce("next", lead(struct("first_time")).over(slice_window)),
    }
    is_run_start = expr("previous IS NULL OR NOT previous.state <=> state")
    if max_gap is not None:
        is_run_start |= micros_between("previous.last_time", "first_time") > to_micros(
            max_gap
        )
    return (
        partial_runs.withColumns(neighbours)
        .withColumn("_run", count_if(is_run_start).over(slice_window))
        .groupBy(*keys, "_slice", "_run", "state")
        .agg(
            expr("min(first_time) AS first_time"),
            expr("max(last_time) AS last_time"),
            expr("sum(length) AS length"),
            expr("min_by(previous, first_time) AS previous"),
            expr("max_by(next, first_time) AS next"),
        )
        .drop("_run")
    )
