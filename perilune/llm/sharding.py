"""Stratified sharding that preserves the corpus's source distribution in each shard. Uses no UDFs.

The rows of each source are randomly ordered and spaced evenly over the interval from 0 to 1. Sorting all rows
by that fraction interleaves the sources proportionally, so any contiguous range contains each source's
share to within about one row. Shards are equal-sized ranges of this order. Only keys are sorted.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, explode, expr, lit, pmod, xxhash64

from perilune.llm.documents import document_key, null_safe_key, join_document_results
from perilune.llm.expressions import alias_columns, quoted_col
from perilune.llm.ordering import add_exclusive_prefix_sums
from perilune.llm.staging import settle, checkpoint_and_count

_COPIES_PER_ARRAY = 100_000


def assign_shards(
    docs: DataFrame, num_shards: int, stratify_by: str = "source", seed: int = 0
) -> DataFrame:
    """Add `shard` and `slot`, the row's zero-based position in its shard. Shard sizes differ by at most one row.

    The result is deterministic for a given input and seed, and `text` is not required. A null source forms its
    own stratum. Duplicate rows are placed independently and each gets its own slot, as do rows with null
    or duplicate ids. Other columns pass through. With fewer rows than shards, some shards are empty.
    """
    if num_shards < 1:
        raise ValueError("There must be at least one shard")
    join_key = {"doc_order": document_key()["doc_order"], "row_hash": _row_hash(docs)}
    key_counts = docs.groupBy(
        *alias_columns(join_key), null_safe_key(stratify_by).alias("stratum")
    ).count()
    row_keys, total_rows = checkpoint_and_count(
        _explode_copies(key_counts), "shard-keys"
    )

    randomized = row_keys.withColumn("draw", xxhash64(lit(seed), "doc_order", "copy"))
    ranked = add_exclusive_prefix_sums(
        randomized, ["draw", *join_key, "copy"], ["stratum"], rank=lit(1)
    )
    # Without a per-stratum offset, all single-row sources would get the same fraction.
    offset = pmod(xxhash64(lit(seed), "stratum"), lit(2**52)) / 2**52
    fractional_ranks = ranked.join(
        row_keys.groupBy("stratum").count(), "stratum"
    ).select(
        *join_key, "stratum", ((col("rank") + offset) / col("count")).alias("fraction")
    )
    assignments = (
        add_exclusive_prefix_sums(
            settle(fractional_ranks, "fractions"),
            ["fraction", "stratum"],
            position=lit(1),
        )
        .withColumn(
            "shard", expr(f"int(position * {num_shards} div {max(total_rows, 1)}L)")
        )
        .withColumn(
            "slot",
            expr(
                f"position - (shard * {total_rows}L + {num_shards - 1}) div {num_shards}"
            ),
        )
    )
    slots = settle(assignments.select(*join_key, "shard", "slot"), "slots")
    result_cols = {name: col(name) for name in ("shard", "slot")}
    return join_document_results(
        docs, slots, "inner", result_cols, join_key, once_per_key=True
    )


def write_shards(
    sharded_docs: DataFrame, output_dir: str, file_format: str = "parquet"
) -> None:
    """Write the result of `assign_shards` to a new directory, partitioned by shard, with files and rows in slot order."""
    sorted_docs = sharded_docs.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )
    sorted_docs.write.partitionBy("shard").save(output_dir, file_format)


def _row_hash(docs: DataFrame) -> Column:
    """Hash all columns, casting to string to support any type and adding null flags because `xxhash64` skips nulls."""
    columns = [quoted_col(name) for name in docs.columns]
    return xxhash64(
        *[
            part
            for column in columns
            for part in (column.isNull(), column.cast("string"))
        ]
    )


def _explode_copies(key_counts: DataFrame) -> DataFrame:
    """Repeat each row `count` times with a zero-based `copy` index, exploding in two steps to bound array size."""
    return (
        key_counts.withColumn(
            "start", explode(expr(f"sequence(0, count - 1, {_COPIES_PER_ARRAY})"))
        )
        .withColumn(
            "copy",
            explode(
                expr(f"sequence(start, least(start + {_COPIES_PER_ARRAY}, count) - 1)")
            ),
        )
        .drop("start", "count")
    )
