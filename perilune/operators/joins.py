"""Joins for skewed keys and for matching a small batch against a large table."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col, xxhash64

from perilune.operators.sizing import fits_broadcast

# A key is hot if it accounts for more than this fraction of the rows, so there are at most 200 hot keys.
HOT_KEY_FRACTION = 0.005


def lookup_join(
    facts: DataFrame,
    lookup: DataFrame,
    on: Sequence[str],
    how: str = "inner",
    keys_like: DataFrame | None = None,
    may_broadcast: bool = True,
) -> DataFrame:
    """Perform an inner, left, semi or anti join that handles skewed keys in `facts`.

    A small fact table uses a plain join, and a lookup within the broadcast threshold is broadcast.
    Otherwise, one pass over the join keys detects hot keys. Their fact rows are salted by input
    partition ID, which spreads even identical rows and is stable across task retries. Only the lookup
    rows of hot keys are replicated.
    If `facts` is expensive to compute, pass a DataFrame with a similar key distribution as `keys_like`.
    With `may_broadcast=False`, both sides are shuffled regardless of Spark's size estimates.
    """
    if how not in ("inner", "left", "left_semi", "left_anti"):
        raise ValueError(f"A {how} join would repeat the unmatched rows of the lookup")
    key_source = facts if keys_like is None else keys_like

    def join(left: DataFrame, right: DataFrame, keys: Sequence[str]) -> DataFrame:
        return left.join(
            right if may_broadcast else right.hint("merge"), list(keys), how
        )

    if fits_broadcast(key_source):
        return join(facts, lookup, on)
    if may_broadcast and fits_broadcast(lookup):
        return facts.join(broadcast(lookup), list(on), how)

    key_hash = xxhash64(*[col(name).cast("string") for name in on]).alias(
        "_fingerprint"
    )
    (hot_keys,) = (
        key_source.select(key_hash)
        .freqItems(["_fingerprint"], HOT_KEY_FRACTION)
        .first()
    )
    is_hot = f"_fingerprint IN ({', '.join(f'{key}L' for key in hot_keys) or 'NULL'})"
    num_salts = f"if({is_hot}, {facts.sparkSession.conf.get('spark.sql.shuffle.partitions')}, 1)"

    def add_salt(df: DataFrame, salt_expr: str) -> DataFrame:
        return df.select("*", key_hash).selectExpr(*df.columns, f"{salt_expr} AS _salt")

    replicated_lookup = add_salt(lookup, f"explode(sequence(0, {num_salts} - 1))")
    return join(
        add_salt(facts, f"spark_partition_id() % {num_salts}"),
        replicated_lookup,
        [*on, "_salt"],
    ).drop("_salt")


def prefilter_by_batch_keys(
    existing: DataFrame, batch: DataFrame, on: Sequence[str]
) -> DataFrame:
    """Filter `existing` to the batch's join keys if the keys fit in a broadcast and the table does not.

    Rows are dropped during the table scan, so the subsequent join shuffles roughly a batch's worth of data.
    """
    batch_keys = batch.select(*on).distinct()
    if fits_broadcast(existing) or not fits_broadcast(batch_keys):
        return existing
    return existing.join(broadcast(batch_keys), list(on), "left_semi").select(
        *existing.columns
    )


def unseen(batch: DataFrame, existing: DataFrame, on: Sequence[str]) -> DataFrame:
    """Return the batch rows whose key is not in `existing`. Appending only these makes reruns idempotent."""
    return batch.join(
        prefilter_by_batch_keys(existing.select(*on), batch, on).distinct(),
        list(on),
        "left_anti",
    )
