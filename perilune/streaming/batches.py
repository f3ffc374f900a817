"""A `foreachBatch` helper for writing micro-batches to tables."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from perilune.sources.table import Batch


def for_each_batch(
    stream: DataFrame,
    checkpoint: str,
    process_batch: Callable[[DataFrame, Batch], object],
    trigger_interval: str | None,
) -> StreamingQuery:
    """Call `process_batch` with the new or updated rows of each micro-batch.

    With a `trigger_interval` such as "5 minutes", the query keeps running; otherwise it stops after
    processing all available data. An interrupted batch is replayed on restart, so writes that are
    not already idempotent must go through `Table.once_for`.
    """

    def dispatch_batch(batch_df: DataFrame, batch_id: int) -> None:
        # The query ID has the same lifetime as the checkpoint, and therefore as the batch ID sequence.
        process_batch(
            batch_df,
            Batch(
                batch_df.sparkSession.sparkContext.getLocalProperty(
                    "sql.streaming.queryId"
                ),
                batch_id,
            ),
        )

    trigger = (
        {"processingTime": trigger_interval}
        if trigger_interval
        else {"availableNow": True}
    )
    writer = (
        stream.writeStream.foreachBatch(dispatch_batch)
        .outputMode("update")
        .trigger(**trigger)
    )
    return writer.start(checkpointLocation=checkpoint)
