"""Time-range aggregations that avoid range joins.

Joining every observation to every nearby event scales with the product of the two table sizes.
These operators use a sweep line instead: they union both tables, sort each time slice and scan it
once, so the cost scales with the sum. Rows with the same timestamp are pre-aggregated before the shuffle.
"""

from collections.abc import Callable, Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    desc,
    explode,
    expr,
    greatest,
    isnotnull,
    isnull,
    lag,
    least,
    lit,
    pmod,
    sequence,
    struct,
    unix_micros,
    when,
    zeroifnull,
)

from perilune.functions.times import (
    SECOND,
    explode_dates_within,
    floor_div,
    to_micros,
    micros_between,
    shift_timestamp,
    time_bucket,
    utc_date,
)
from perilune.operators.joins import lookup_join
from perilune.operators.series import (
    SLICE_DURATION,
    add_running_aggregate,
    explode_overlapping_slices,
)
from perilune.operators.sizing import has_group_larger_than

MAX_SLICE_ROWS = 10_000_000


def add_centered_spans(rows: DataFrame, time: str, reach: timedelta) -> DataFrame:
    """Add `span_start` and `span_end` at `reach` before and after `time`, dropping rows where it is null."""
    bounds = {
        "span_start": shift_timestamp(time, -reach),
        "span_end": shift_timestamp(time, reach),
    }
    return rows.filter(isnotnull(time)).withColumns(bounds)


def filter_to_nearby_days(
    rows: DataFrame,
    time: str,
    events: DataFrame,
    event_time: str,
    keys: Sequence[str],
    reach: timedelta,
) -> DataFrame:
    """Keep the rows whose UTC day is within `reach` of an event with the same key."""
    nearby_days = events.select(
        *keys, explode_dates_within(event_time, reach).alias("_day")
    ).distinct()
    rows_with_day = rows.withColumn("_day", utc_date(time))
    return lookup_join(rows_with_day, nearby_days, [*keys, "_day"], "left_semi").select(
        *rows.columns
    )


def count_covering_spans(
    probes: DataFrame,
    spans: DataFrame,
    keys: Sequence[str],
    time: str,
    **conditions: Column,
) -> DataFrame:
    """For each distinct key and time in `probes`, count the spans containing that time, per condition.

    Spans cover the closed interval [`span_start`, `span_end`] and only match probes with the same key.
    They are replicated to every slice they overlap, so they should not cover more than a few slices.
    If a burst makes any slice too large for one task, all slices are further partitioned by second.
    """
    slices = sequence(
        time_bucket("span_start", SLICE_DURATION),
        time_bucket("span_end", SLICE_DURATION),
    )
    span_deltas = (
        spans.filter("span_start <= span_end")
        .select(
            *keys,
            "span_start",
            "span_end",
            *[condition.alias(name) for name, condition in conditions.items()],
        )
        .withColumn("_slice", explode(slices))
        .selectExpr(
            "*",
            "stack(2, unix_micros(span_start), 1, unix_micros(span_end) + 1, -1) AS (_at, _step)",
        )
        .filter(f"_at < (_slice + 1) * {to_micros(SLICE_DURATION)}")
        .selectExpr(
            *keys,
            "_slice",
            f"greatest(_at, _slice * {to_micros(SLICE_DURATION)}) AS _at",
            "false AS _is_probe",
            *[f"if({name}, _step, 0) AS {name}" for name in conditions],
        )
    )
    probe_events = probes.withColumn(
        "_slice", time_bucket(time, SLICE_DURATION)
    ).selectExpr(
        *keys, "_slice", f"unix_micros({time})", "true", *["0"] * len(conditions)
    )
    partition_cols = [*keys, "_slice"]
    events = (
        span_deltas.union(probe_events)
        .groupBy(*partition_cols, "_at")
        .agg(
            expr("max(_is_probe) AS _is_probe"),
            *[expr(f"sum({name}) AS {name}") for name in conditions],
        )
    )
    inputs = ((probes, time), (spans, "span_start"))
    if any(
        has_group_larger_than(
            df, [*keys, time_bucket(time_col, SLICE_DURATION)], MAX_SLICE_ROWS
        )
        for df, time_col in inputs
    ):
        events = _partition_by_second(events, partition_cols, list(conditions))
        partition_cols = [*partition_cols, "_second"]
    running_window = (
        Window.partitionBy(*partition_cols)
        .orderBy("_at")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return (
        events.withColumns(
            {name: F.sum(name).over(running_window) for name in conditions}
        )
        .filter("_is_probe")
        .selectExpr(*keys, f"timestamp_micros(_at) AS {time}", *conditions)
    )


def _partition_by_second(
    events: DataFrame, partition_cols: Sequence[str], delta_cols: Sequence[str]
) -> DataFrame:
    """Add `_second`, plus a seed row per second with the totals of the partition's earlier seconds.

    A second has at most a million distinct timestamps and a day has 86,400 seconds, which bounds both windows.
    """
    bucketed = events.withColumn("_second", floor_div(col("_at"), to_micros(SECOND)))
    preceding_window = (
        Window.partitionBy(*partition_cols)
        .orderBy("_second")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    seed_rows = (
        bucketed.groupBy(*partition_cols, "_second")
        .agg(*[F.sum(name).alias(name) for name in delta_cols])
        .withColumns({name: F.sum(name).over(preceding_window) for name in delta_cols})
    )
    return bucketed.unionByName(seed_rows, allowMissingColumns=True)


def with_nearby_labels(
    probes: DataFrame,
    probe_time: str,
    facts: DataFrame,
    fact_time: str,
    reach: timedelta,
    **labels: str,
) -> DataFrame:
    """Add a sorted array per label with the distinct strings in `facts` within `reach` of each probe.

    Time is divided into blocks exactly as long as the window, so each window is a suffix of one block
    plus a prefix of the next. A value is in the window if its last occurrence in the first block is in
    that suffix, or its first occurrence in the second is in that prefix. This needs only two offsets
    per value and block, and a block's array holds no more values than two windows do.
    """
    block_length = 2 * to_micros(reach) + 1

    def assign_blocks(rows: DataFrame, epoch_micros: Column) -> DataFrame:
        return rows.withColumns(
            {
                "_block": floor_div(epoch_micros, block_length),
                "_at": pmod(epoch_micros, block_length),
            }
        )

    stack_args = ", ".join(f"'{name}', {column}" for name, column in labels.items())
    occurrences = (
        assign_blocks(facts.filter(isnotnull(fact_time)), unix_micros(fact_time))
        .selectExpr(
            "_block", "_at", f"stack({len(labels)}, {stack_args}) AS (label, value)"
        )
        .filter("value IS NOT NULL")
        .selectExpr(
            "label",
            "value",
            "stack(2, _block, _at, NULL, _block - 1, NULL, _at) AS (_block, own, next)",
        )
        .groupBy("_block", "label", "value")
        .agg(
            expr(
                "struct(value, max(own) AS last_own, min(next) AS first_next) AS sighting"
            )
        )
        .groupBy("_block")
        .agg(
            *[
                expr(
                    f"sort_array(collect_list(if(label = '{name}', sighting, NULL))) {name}"
                )
                for name in labels
            ]
        )
    )
    filter_template = "coalesce(filter({}, s -> s.last_own >= _at OR s.first_next < _at).value, array())"
    return (
        assign_blocks(probes, unix_micros(probe_time) - to_micros(reach))
        .join(occurrences, "_block", "left")
        .withColumns({name: expr(filter_template.format(name)) for name in labels})
        .drop("_block", "_at")
    )


def asof_join_nearest(
    probes: DataFrame,
    probe_time: str,
    samples: DataFrame,
    sample_time: str,
    keys: Sequence[str],
    reach: timedelta,
) -> DataFrame:
    """Join each distinct probe to the nearest sample in time with the same key, preferring the earlier on ties.

    Samples must be unique by key and time. Probes with no sample within `reach` are dropped.
    """
    sample_cols = [name for name in samples.columns if name not in keys]
    sample_events = samples.select(
        *keys,
        col(sample_time).alias("_at"),
        struct(*sample_cols).alias("_sample"),
        explode_overlapping_slices(sample_time, reach, reach).alias("_slice"),
    )
    probe_events = probes.distinct().selectExpr("*", f"{probe_time} AS _at")
    window_spec = f"PARTITION BY {', '.join([*keys, '_slice'])} ORDER BY _at, _is_probe"
    gap_before = micros_between(f"_before.{sample_time}", "_at")
    gap_after = micros_between("_at", f"_after.{sample_time}")
    return (
        probe_events.withColumn("_slice", time_bucket("_at", SLICE_DURATION))
        .unionByName(sample_events, allowMissingColumns=True)
        .selectExpr("*", "_sample IS NULL AS _is_probe")
        .selectExpr(
            "*",
            f"lag(_sample) IGNORE NULLS OVER ({window_spec}) AS _before",
            f"lead(_sample) IGNORE NULLS OVER ({window_spec}) AS _after",
        )
        .filter("_is_probe")
        .withColumn(
            "_nearest",
            when(gap_after < gap_before, col("_after")).otherwise(
                coalesce("_before", "_after")
            ),
        )
        .filter(least(gap_before, gap_after) <= to_micros(reach))
        .select(*probes.columns, "_nearest.*")
    )


def asof_join_backward(
    probes: DataFrame,
    probe_time: str,
    samples: DataFrame,
    sample_time: str,
    keys: Sequence[str],
) -> DataFrame:
    """Return the latest sample at or before each distinct key and time in `probes`, with unbounded lookback.

    Timestamp ties are broken by the remaining columns in order. Sample columns are null if there is no match.
    """
    value_cols = [name for name in samples.columns if name not in (*keys, sample_time)]
    sample_events = samples.groupBy(*keys, col(sample_time).alias("_at")).agg(
        F.max(struct(sample_time, *value_cols)).alias("_sample")
    )
    events = (
        probes.selectExpr(*keys, f"{probe_time} AS _at")
        .distinct()
        .unionByName(sample_events, allowMissingColumns=True)
        .withColumns(
            {
                "_slice": time_bucket("_at", SLICE_DURATION),
                "_is_probe": isnull("_sample"),
            }
        )
    )
    return (
        add_running_aggregate(
            events, keys, "_slice", ["_at", "_is_probe"], F.max, "_sample"
        )
        .filter("_is_probe")
        .selectExpr(*keys, f"_at AS {probe_time}", "so_far.*")
    )


def compute_slot_coverage(
    slots: DataFrame,
    spans: DataFrame,
    keys: Sequence[str],
    time: str,
    slot_length: timedelta,
) -> DataFrame:
    """Compute how much of the slot starting at each distinct key and time is covered by that key's spans.

    Spans may have any length but require `span_start` < `span_end`. Spans and slots are end-exclusive.
    In the result, `spans` counts the spans overlapping the slot, and `covered_micros` is the time with
    at least one active span. Both are derived from running totals at the slot's start and end.
    """
    # `_turn` orders events with the same timestamp: span ends (0), slot boundaries (1), span starts (2).
    span_deltas = (
        spans.selectExpr(
            *keys, "stack(2, span_start, 2, span_end, 0) AS (_time, _turn)"
        )
        .groupBy(*keys, "_time", "_turn")
        .agg(expr("sum(_turn - 1) AS _step"))
        .withColumns(
            {
                "_slice": time_bucket("_time", SLICE_DURATION),
                "_at": unix_micros("_time"),
            }
        )
        .drop("_time")
    )
    # A slot that crosses a slice boundary is clipped and measured separately in each slice.
    clipped_start = (
        f"greatest(unix_micros({time}), _slice * {to_micros(SLICE_DURATION)})"
    )
    clipped_end = f"least(unix_micros({time}) + {to_micros(slot_length)}, (_slice + 1) * {to_micros(SLICE_DURATION)})"
    slot_boundaries = (
        slots.select(*keys, time)
        .distinct()
        .withColumn(
            "_slice",
            explode_overlapping_slices(
                time, timedelta(0), slot_length - timedelta.resolution
            ),
        )
        .selectExpr(
            "*",
            "1 AS _turn",
            "0 AS _step",
            f"stack(2, {clipped_start}, -1, {clipped_end}, 1) AS (_at, _sign)",
        )
    )
    events = slot_boundaries.unionByName(span_deltas, allowMissingColumns=True)
    slice_window = Window.partitionBy(*keys, "_slice").orderBy("_at", "_turn")
    running_totals = {
        "_covered": F.sum(expr("if(_open > _step, _elapsed, 0)")).over(slice_window),
        "_begun": F.sum(expr("greatest(_step, 0)")).over(slice_window),
    }
    return (
        add_running_aggregate(events, keys, "_slice", ["_at", "_turn"], F.sum, "_step")
        .withColumnRenamed("so_far", "_open")
        .withColumn(
            "_elapsed", coalesce(col("_at") - lag("_at").over(slice_window), lit(0))
        )
        .withColumns(running_totals)
        .filter("_turn = 1")
        .groupBy(*keys, time)
        .agg(
            expr(
                f"sum(_sign * _begun + if(_at = unix_micros({time}), _open, 0)) AS spans"
            ),
            expr("sum(_sign * _covered) AS covered_micros"),
        )
    )


def add_rolling_aggregates(
    rows: DataFrame,
    keys: Sequence[str],
    time: str,
    window_length: timedelta,
    sums: dict[str, str],
    maxima: dict[str, str],
) -> DataFrame:
    """Add rolling sums and maxima per key over the trailing window (`time` - `window_length`, `time`].

    Timestamps must be unique within a key; `sums` and `maxima` map output names to input columns.
    Time is divided into blocks as long as the window, so each window is a suffix of the previous block
    plus a prefix of the current one. Two running aggregates compute these in linear time, whereas a
    sliding frame would recompute every window.
    """
    block_window = Window.partitionBy(*keys, "_block")
    prefix_window = block_window.orderBy("_at").rangeBetween(
        Window.unboundedPreceding, 0
    )
    suffix_window = block_window.orderBy(desc("_at")).rangeBetween(
        Window.unboundedPreceding, -1
    )

    def build_partial_aggs(
        agg_func: Callable[[Column], Column], column: str
    ) -> tuple[Column, Column]:
        prefix_agg = agg_func(expr(f"if(_is_own, {column}, NULL)")).over(prefix_window)
        return prefix_agg, agg_func(expr(f"if(_is_own, NULL, {column})")).over(
            suffix_window
        )

    aggregates = {}
    for name, column in sums.items():
        prefix_sum, suffix_sum = build_partial_aggs(F.sum, column)
        aggregates[name] = prefix_sum + zeroifnull(suffix_sum)
    aggregates |= {
        name: greatest(*build_partial_aggs(F.max, column))
        for name, column in maxima.items()
    }
    return (
        rows.withColumns(
            {
                "_home": time_bucket(time, window_length),
                "_at": pmod(unix_micros(time), to_micros(window_length)),
            }
        )
        .selectExpr("*", "stack(2, _home, true, _home + 1, false) AS (_block, _is_own)")
        .withColumns(aggregates)
        .filter("_is_own")
        .select(*rows.columns, *aggregates)
    )
