"""Metrics that a job logs and returns on completion."""

import logging
from typing import Any

from py4j.protocol import Py4JJavaError
from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql.functions import count, count_if

Report = dict[str, Any]

log = logging.getLogger("perilune")


def report(job: str, **metrics: Any) -> Report:
    """Log and return a job's metrics."""
    log.info("%s: %s", job, metrics)
    return metrics


class RowCounter:
    """Counts rows during a write using an `Observation`, which avoids a second scan.

    Build the write from the `rows` attribute, and read the counts only after it has run.
    """

    def __init__(self, rows: DataFrame, **conditions: Column):
        self._source = rows
        self._counts = [count("*").alias("total")]
        self._counts += [
            count_if(condition).alias(name) for name, condition in conditions.items()
        ]
        self._observation = Observation()
        self.rows = rows.observe(self._observation, *self._counts)

    def counts(self) -> dict[str, int]:
        """Return the row count under `total`, and the matching row count under each condition's name."""
        try:
            return self._observation.get
        except Py4JJavaError:
            # Adaptive query execution prunes a plan branch with empty output, along with its metrics.
            return self._source.agg(*self._counts).first().asDict()

    def total(self) -> int:
        return self.counts()["total"]
