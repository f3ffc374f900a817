"""Checkpointing of intermediate results between operator phases."""

from pyspark.sql import DataFrame

from perilune.session import session_settings
from perilune.sources.scratch import materialise

_STAGING_CONF = {
    # Shuffle files are not needed once the checkpoint is written, so free their disk space for the next phase.
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    # Operator joins are many-to-one, so AQE can always split a skewed key across tasks.
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
}


def checkpoint_and_count(rows: DataFrame, label: str) -> tuple[DataFrame, int]:
    """Write `rows` to the shared checkpoint directory to truncate lineage; return the result and its row count."""
    with session_settings(rows.sparkSession, _STAGING_CONF):
        return materialise(rows, label)


def settle(rows: DataFrame, label: str) -> DataFrame:
    return checkpoint_and_count(rows, label)[0]
