"""Size estimates for broadcasts and tasks. Byte sizes come from plan statistics and do not trigger a job."""

from collections.abc import Sequence

from py4j.java_gateway import JavaObject
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col

# Below this compressed size, a task is not worth its overhead and would produce small files.
_MIN_BYTES_PER_TASK = 128 << 10


def estimated_bytes(df: DataFrame) -> int:
    return _plan_size_bytes(df._jdf.queryExecution().optimizedPlan())


def fits_broadcast(df: DataFrame) -> bool:
    """Whether the rows are within the session's `spark.sql.autoBroadcastJoinThreshold`."""
    return estimated_bytes(df) <= df.sparkSession._jconf.autoBroadcastJoinThreshold()


def has_large_source(df: DataFrame) -> bool:
    """Return whether any source table of `df` exceeds the broadcast threshold."""
    return max(_source_bytes(df)) > df.sparkSession._jconf.autoBroadcastJoinThreshold()


def has_group_larger_than(
    df: DataFrame, keys: Sequence[Column | str], max_rows: int
) -> bool:
    """Return whether any key has more than `max_rows` rows. Inputs under `8 * max_rows` bytes are assumed not to."""
    if estimated_bytes(df) < 8 * max_rows:
        return False
    return not df.groupBy(*keys).count().filter(col("count") > max_rows).isEmpty()


def repartition_if_small(df: DataFrame) -> DataFrame:
    """Repartition a small input to increase parallelism before expensive per-row work.

    Spark sizes scan tasks by compressed bytes, so a few megabytes of response bodies would be parsed
    by one core. An input whose scan already has enough parallelism is not shuffled.
    """
    if df.isStreaming:
        return df
    spark = df.sparkSession
    num_cores = spark.sparkContext.defaultParallelism
    input_bytes = sum(_source_bytes(df))
    num_partitions = min(num_cores, input_bytes // _MIN_BYTES_PER_TASK)
    scan_tasks = input_bytes / max(spark._jconf.filesOpenCostInBytes(), 1)
    return (
        df.repartition(num_partitions)
        if num_partitions > max(2 * scan_tasks, 1)
        else df
    )


def _source_bytes(df: DataFrame) -> list[int]:
    sources = df._jdf.queryExecution().analyzed().collectLeaves()
    return [_plan_size_bytes(sources.apply(index)) for index in range(sources.size())]


def _plan_size_bytes(plan: JavaObject) -> int:
    return int(str(plan.stats().sizeInBytes()))
