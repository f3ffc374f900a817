"""Exact substring deduplication across documents, using fixed-size blocks as anchors.

Blocks are half the minimum match length, so every duplicate passage contains a whole block of the earlier
text, regardless of alignment. Only non-overlapping blocks are therefore indexed, and every block-sized
sliding window probes the index. Both sides of a hit are then extended to each full window around the
anchor, and matching windows are merged into maximal duplicate spans.

Documents are hash-partitioned into batches (`pack`) and the index into buckets, both of bounded size. A
batch emits a block or window at most twice, however many of its documents contain it, and hits are never
expanded into pairs. Very frequent passages therefore cost no more than rare ones. Texts are shuffled
once, and all three passes reuse that shuffle.
"""

import math
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    lit,
    octet_length,
    pmod,
    spark_partition_id,
    xxhash64,
)

from perilune.llm.documents import select_keyed_texts, text_or_empty
from perilune.llm.kernels.repeats import DocumentBatch, match_blocks, match_windows

WINDOW_WORDS = 13
BATCH_BYTES = 3 << 20
_BATCHES_PER_BUCKET = 2

_BLOCKS_SCHEMA = "pack bigint, bucket bigint, blocks array<int>"
_WINDOWS_SCHEMA = (
    "pack bigint, bucket bigint, windows array<bigint>, owners array<bigint>"
)
_DEDUPLICATED_SCHEMA = "doc_id bigint, text binary, n_words bigint, removed_spans array<struct<start: bigint, end: bigint>>"


def deduplicate_passages(
    docs: DataFrame, window: int = WINDOW_WORDS, pack_bytes: int = BATCH_BYTES
) -> DataFrame:
    """Remove every sequence of `window` words that also occurs in a document with a smaller `doc_id`.

    Returns one row per input row: `doc_id`, the remaining `text` with its original whitespace, `n_words`,
    `n_removed` and `removed_spans` (zero-based word offsets, end exclusive). Other columns are dropped.
    Words are split on ASCII whitespace and are not normalized; sequences are compared by a 64-bit hash
    within a bucket chosen by a second hash. Duplicates are detected in the input, before any removal.

    Null text becomes an empty string. Texts shorter than the window and repeats within a document are kept.
    Rows with the same id are not deduplicated against each other, and null ids sort last. Empty input
    returns an empty DataFrame.
    """
    if window < 1:
        raise ValueError("A window holds at least one word")
    (total_bytes,) = docs.agg(
        F.sum(octet_length(text_or_empty()).cast("bigint") + 16)
    ).first()
    num_batches = math.ceil((total_bytes or 1) / pack_bytes)
    make_batch = partial(
        DocumentBatch,
        window=window,
        buckets=math.ceil(num_batches / _BATCHES_PER_BUCKET),
    )

    # Salt with the input partition id, which spreads out identical rows and is stable across task retries.
    batch_id = pmod(
        xxhash64("doc_order", "text_hash", spark_partition_id()), lit(num_batches)
    )
    batches = (
        select_keyed_texts(docs, doc_id=col("doc_id").cast("bigint"))
        .select(
            batch_id.alias("pack"), "doc_id", "doc_order", col("text").cast("binary")
        )
        .groupBy("pack")
    )
    candidate_blocks = batches.applyInArrow(
        lambda table: make_batch(table).offer_blocks(),
        f"{_BLOCKS_SCHEMA}, is_reference boolean",
    )
    matched_blocks = candidate_blocks.groupBy("bucket").applyInArrow(
        match_blocks, _BLOCKS_SCHEMA
    )
    candidate_windows = batches.cogroup(matched_blocks.groupBy("pack")).applyInArrow(
        lambda table, matches: make_batch(table).extend_hits(matches), _WINDOWS_SCHEMA
    )
    duplicate_windows = candidate_windows.groupBy("bucket").applyInArrow(
        match_windows, _WINDOWS_SCHEMA
    )
    deduplicated = batches.cogroup(duplicate_windows.groupBy("pack")).applyInArrow(
        lambda table, matches: make_batch(table).cut_repeats(matches),
        _DEDUPLICATED_SCHEMA,
    )
    return deduplicated.selectExpr(
        "doc_id",
        "CAST(text AS string) AS text",
        "n_words",
        "aggregate(removed_spans, 0L, (words, span) -> words + span.end - span.start) AS n_removed",
        "removed_spans",
    )
