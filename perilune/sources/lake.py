"""Data lake layout: one directory per layer, with one subdirectory per table."""

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from datetime import timedelta

from pyspark.sql import SparkSession

from perilune.schemas import TABLES, TableSpec
from perilune.sources.files import HadoopFileSystem, Journal
from perilune.sources.inputs import resolve_table_paths
from perilune.sources.lease import LEASE_DURATION, Lease
from perilune.sources.scratch import new_scratch_path
from perilune.sources.table import Table


class Lake:
    """A collection of tables under one root location. Use `lake[spec]` to get a table."""

    def __init__(
        self,
        spark: SparkSession,
        location: str,
        before_publish: Callable[[], None] | None = None,
    ):
        self.spark = spark
        self.location = location.rstrip("/")
        self._before_publish = before_publish

    @classmethod
    def sandbox(cls, spark: SparkSession) -> "Lake":
        """Return a new, empty lake in the shared scratch directory."""
        return cls(spark, new_scratch_path(spark, "lake"))

    def __getitem__(self, spec: TableSpec) -> Table:
        return Table(
            self.spark, f"{self.location}/{spec.folder}", spec, self._before_publish
        )

    def tables(self) -> list[Table]:
        """Return the tables that have at least one committed version."""
        return [
            table
            for table in map(self.__getitem__, TABLES.values())
            if table.version().number
        ]

    def copy_in(self, data_dir: str, spec: TableSpec) -> Table:
        """Clone a table from `data_dir` into the lake. Writes to the clone never modify the source."""
        table = self[spec]
        table.start_from(*resolve_table_paths(self.spark, data_dir, spec))
        return table

    def checkpoint(self, stream_name: str) -> str:
        """Return the checkpoint location for a streaming job."""
        return f"{self.location}/checkpoints/{stream_name}"

    @contextmanager
    def exclusive(self, duration: timedelta = LEASE_DURATION) -> Iterator["Lake"]:
        """Acquire an exclusive lease and yield a lake whose tables accept writes only while it is held."""
        with Lease(
            Journal(
                HadoopFileSystem(self.spark, self.location), f"{self.location}/leases"
            ),
            duration,
        ) as lease:
            yield Lake(self.spark, self.location, lease.check)
