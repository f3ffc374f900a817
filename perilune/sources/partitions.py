"""Partitioning and partition pruning for large tables, so that each batch touches only a few partitions."""

import re
from collections.abc import Collection, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

# Session config key for the number of hash buckets. After a change, tables migrate as their rows are rewritten.
BUCKETS_SETTING = "spark.perilune.buckets"
DEFAULT_BUCKETS = 64


@dataclass(frozen=True)
class Partitioning:
    """Partition by a hash of the SQL expression `key`, or by its calendar month if `monthly` is set.

    Rows are shuffled by partition before a write, unless `arrive_grouped` marks them as already clustered.
    Each file is sorted by the `sorted_by` columns to enable data skipping for filters on them.
    """

    key: str
    monthly: bool = False
    arrive_grouped: bool = False
    sorted_by: tuple[str, ...] = ()


class PartitionFolders:
    """Prepare partitioned writes and prune a table's paths by partition.

    Directory names encode the partitioning scheme. Paths with another scheme, or none, may contain
    any row and are never pruned.
    """

    def __init__(self, spark: SparkSession, scheme: Partitioning):
        self._rule = scheme
        num_buckets = int(spark.conf.get(BUCKETS_SETTING, str(DEFAULT_BUCKETS)))
        self.name = "month" if scheme.monthly else f"bucket_of_{num_buckets}"
        month_expr = f"year({scheme.key}) * 100 + month({scheme.key})"
        hash_expr = f"pmod(xxhash64({scheme.key}), {num_buckets})"
        self._number = month_expr if scheme.monthly else hash_expr

    def arranged(self, df: DataFrame) -> DataFrame:
        """Prepare `df` for `partitionBy(name)`. Adaptive query execution splits partitions too large for one task."""
        df = df.withColumn(self.name, expr(self._number))
        df = df if self._rule.arrive_grouped else df.hint("rebalance", self.name)
        return df.sortWithinPartitions(self.name, *self._rule.sorted_by)

    def numbers_in(self, paths: Sequence[str]) -> list[int]:
        return sorted({*map(self._number_of, paths)} - {None})

    def around(self, paths: Sequence[str], batch_df: DataFrame) -> list[str]:
        """Return the paths that may contain rows in the same partitions as the batch."""
        # Collects at most one row per partition value to the driver.
        affected_partitions = (
            batch_df.selectExpr(self._number).distinct().collect()
            if self.numbers_in(paths)
            else []
        )
        return self._among(paths, {value for (value,) in affected_partitions})

    def earliest(self, paths: Sequence[str]) -> list[str]:
        return self._among(paths, self.numbers_in(paths)[:1])

    def _among(
        self, paths: Sequence[str], partition_values: Collection[int]
    ) -> list[str]:
        return [
            path
            for path in paths
            if (value := self._number_of(path)) is None or value in partition_values
        ]

    def _number_of(self, path: str) -> int | None:
        match = re.search(rf"/data/\w+/{self.name}=(-?\d+)(/[^/]+)?$", path)
        return int(match[1]) if match else None
