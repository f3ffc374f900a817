"""Find bucket collisions in a hash index without generating node pairs."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, desc, explode, expr, lit, sequence

_NUM_SALTS = 16
# Fraction of signatures sampled to detect hot buckets, and the maximum number of buckets to salt.
_SAMPLE_FRACTION = 0.01
_MAX_HOT_BUCKETS = 1_000


def find_bucket_collisions(entries: DataFrame) -> DataFrame:
    """Return the (`node`, `bucket`) entries that share a bucket, with its `size` and minimum node (`pivot`).

    Entries are salted, and each bucket's summary is replicated only for the salts present in that bucket.
    Adaptive query execution splits any partition that is still skewed.
    """
    # `pmod` is nullable, and a null filter on only one side of the join would compute the entries twice.
    salted = entries.withColumn("salt", F.hash("node").bitwiseAND(_NUM_SALTS - 1))
    bucket_stats = (
        salted.groupBy("bucket")
        .agg(
            F.min("node").alias("pivot"),
            count("*").alias("size"),
            expr("bit_or(1 << salt) AS salts"),
        )
        .filter("size > 1")
        .withColumn("salt", explode(sequence(lit(0), lit(_NUM_SALTS - 1))))
        .filter("bit_get(salts, salt) = 1")
    )
    return salted.join(bucket_stats.hint("shuffle_hash"), ["bucket", "salt"]).select(
        "node", "bucket", "size", "pivot"
    )


def find_band_collisions(signatures: DataFrame, skew_threshold: int) -> DataFrame:
    """Like `find_bucket_collisions`, for a materialized table with `node` and one bucket column per band.

    Most buckets have a single entry, which one shuffle and a window function detect at about half the cost.
    Only hot buckets found by sampling are salted. Each entry takes exactly one of the two paths, and
    both are exact, so sampling does not affect the result.
    """
    bucket = explode(array(*signatures.drop("node").columns)).alias("bucket")
    sample_counts = (
        signatures.sample(_SAMPLE_FRACTION, seed=0)
        .select(bucket)
        .groupBy("bucket")
        .count()
    )
    hot_buckets = (
        sample_counts.filter(col("count") > skew_threshold * _SAMPLE_FRACTION)
        .orderBy(desc("count"))
        .take(_MAX_HOT_BUCKETS)
    )
    is_hot_bucket = col("bucket").isin([row.bucket for row in hot_buckets])

    entries = signatures.select("node", bucket)
    bucket_window = Window.partitionBy("bucket")
    stats_columns = {
        "size": count("*").over(bucket_window),
        "pivot": F.min("node").over(bucket_window),
    }
    unsalted_collisions = (
        entries.filter(~is_hot_bucket).withColumns(stats_columns).filter("size > 1")
    )
    return unsalted_collisions.unionByName(
        find_bucket_collisions(entries.filter(is_hot_bucket))
    )
