"""A versioned Parquet table with atomic writes.

Spark's built-in overwrite deletes existing data before the write completes, so an interrupted job
can leave a partial table. Here each write is a regular `DataFrame.write` to a new directory, committed
by a small version file that lists the table's paths. Until that file exists, readers see the previous
version. Data files are never modified or deleted, so previously read DataFrames remain valid.

Once a table exceeds the broadcast threshold, it is partitioned according to its spec. Each partition
directory is tracked as a separate path, so a batch only lists and reads the partitions it touches.
"""

import copy
import posixpath
import uuid
from collections.abc import Callable, Sequence
from dataclasses import asdict, dataclass, field
from typing import NamedTuple
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, struct

from perilune.operators.conform import conform_to_schema
from perilune.operators.joins import lookup_join
from perilune.operators.sizing import fits_broadcast, has_large_source
from perilune.schemas import TableSpec
from perilune.session import configure_session
from perilune.sources.files import HadoopFileSystem, Journal
from perilune.sources.partitions import PartitionFolders
from perilune.sources.scratch import materialise, write_and_count


class Batch(NamedTuple):
    """Identifies a micro-batch of a streaming query."""

    stream: str
    number: int


@dataclass(frozen=True)
class Version:
    """Table snapshot metadata. `last_batches` holds the `number` and `paths` of each stream's latest write."""

    number: int
    description: str = ""
    columns: dict[str, str] = field(default_factory=dict)
    paths: list[str] = field(default_factory=list)
    last_batches: dict[str, dict] = field(default_factory=dict)


def scan(spark: SparkSession, paths: Sequence[str], spec: TableSpec) -> DataFrame:
    """Read Parquet paths, or return an empty DataFrame if there are none. Columns missing from older files are null."""
    if paths:
        df = configure_session(spark).read.schema(spec.schema).parquet(*paths)
        # Restore the column order, since Spark moves partition columns to the end.
        return df if tuple(df.columns) == spec.columns else df.select(*spec.columns)
    null_columns = [
        f"CAST(NULL AS {sql_type}) AS {name}"
        for name, sql_type in spec.column_types.items()
    ]
    return configure_session(spark).range(1).selectExpr(*null_columns).limit(0)


class Table:
    """A table at a given location. All writes validate rows against the spec and return the row count."""

    def __init__(
        self,
        spark: SparkSession,
        location: str,
        spec: TableSpec,
        before_publish: Callable[[], None] | None = None,
    ):
        self.spark = configure_session(spark)
        self.spec = spec
        self._files = HadoopFileSystem(spark, location)
        self.location = self._files.qualify(location)
        self._versions = Journal(self._files, f"{self.location}/versions")
        self._before_publish = before_publish
        self._batch: Batch | None = None
        self._partitions = spec.partitioning and PartitionFolders(
            spark, spec.partitioning
        )

    def version(self) -> Version:
        """Return the current version, numbered 0 if the table does not exist."""
        number, entry = self._versions.last()
        return Version(number, **entry)

    def read(self) -> DataFrame:
        """Read the current snapshot. Later writes are not visible in the result."""
        return self._scan(self.version().paths)

    def read_around(self, batch_df: DataFrame) -> DataFrame:
        """Read the partitions that a batch touches, which include all rows sharing its partition keys."""
        return self._scan(self._partitions.around(self.version().paths, batch_df))

    def read_earliest(self) -> DataFrame:
        """Read the first partition, which includes the earliest rows of a table partitioned by month."""
        return self._scan(self._partitions.earliest(self.version().paths))

    def once_for(self, batch: Batch) -> "Table":
        """Return a table handle that commits at most one write for this batch, skipping replays after a restart."""
        table = copy.copy(self)
        table._batch = batch
        return table

    def written_for(self, batch: Batch) -> DataFrame:
        """Read the rows that a stream's latest batch wrote through `once_for`, in this run or before a restart."""
        last_batch = self.version().last_batches.get(batch.stream, {})
        if last_batch.get("number") != batch.number:
            raise ValueError(
                f"{batch} is not its stream's latest write to {self.location}"
            )
        return self._scan(last_batch["paths"])

    def ensure(self) -> None:
        """Create the table if it does not exist, and add any columns missing from an older schema."""
        base_version = self.version()
        self._publish(base_version, base_version.paths)

    def start_from(self, *paths: str) -> None:
        """Create the table from existing Parquet files or directories, as a shallow clone where possible."""
        data_paths = [
            HadoopFileSystem(self.spark, path).qualify(path) for path in paths
        ]
        if any(
            "=" in posixpath.basename(child)
            for path in data_paths
            for child in HadoopFileSystem(self.spark, path).children(path)
        ):
            # Rewrite the data, since partition values are stored in directory names rather than in the files.
            data_paths, _ = self._write(self._scan(data_paths), [])
        self._publish(Version(0), data_paths)

    def append(self, df: DataFrame) -> int:
        return self._change(df, lambda existing_paths, added_paths: existing_paths)

    def overwrite(self, df: DataFrame) -> int:
        return self._change(df, lambda existing_paths, added_paths: [])

    def replace(
        self,
        df: DataFrame,
        on: Sequence[Column | str],
        also: DataFrame | None = None,
        skip_if_empty: bool = False,
    ) -> int:
        """Upsert `df`, replacing all existing rows that match it on the keys in `on`.

        Existing rows that match `also` are deleted too, unless `df` is empty and `skip_if_empty` is set.
        Strings in `on` are SQL expressions. If one is the table's partition key, only the partitions
        touched by `df` or `also` are scanned. Only files containing a matched row are rewritten.
        """
        key = struct(
            *[F.expr(expr) if isinstance(expr, str) else expr for expr in on]
        ).alias("_key")
        partitioning = self.spec.partitioning
        can_prune_partitions = partitioning and partitioning.key in [
            expr for expr in on if isinstance(expr, str)
        ]

        def delete_matches(
            existing_paths: list[str], added_paths: list[str]
        ) -> list[str]:
            if not existing_paths or (
                not added_paths and (skip_if_empty or also is None)
            ):
                return existing_paths
            source_df = self._scan(added_paths)
            if also is not None:
                source_df = source_df.unionByName(also, allowMissingColumns=True)
            scan_paths = (
                self._partitions.around(existing_paths, source_df)
                if can_prune_partitions
                else existing_paths
            )
            return sorted({*existing_paths} - {*scan_paths}) + self._without(
                scan_paths, key, source_df.select(key).distinct()
            )

        return self._change(df, delete_matches)

    def unused_paths(self) -> list[str]:
        """List the paths in the table's data directory that the current version does not reference.

        They belong to earlier versions, or to interrupted or in-progress writes.
        """
        version = self.version()
        used_paths = set(version.paths).union(
            *[batch["paths"] for batch in version.last_batches.values()]
        )
        data_dir = f"{self.location}/data"
        parent_dirs = {
            data_dir,
            *(path.rsplit("/", levels)[0] for path in used_paths for levels in (1, 2)),
        } - used_paths

        def find_unused(path: str) -> list[str]:
            if path in parent_dirs:
                return [
                    unused
                    for child in self._files.children(path)
                    for unused in find_unused(child)
                ]
            return [] if path in used_paths else [path]

        return find_unused(data_dir) if self._files.exists(data_dir) else []

    def _change(
        self,
        df: DataFrame,
        get_retained_paths: Callable[[list[str], list[str]], list[str]],
    ) -> int:
        base_version, batch = self.version(), self._batch
        if (
            batch
            and base_version.last_batches.get(batch.stream, {}).get("number", -1)
            >= batch.number
        ):
            return 0
        added_paths, row_count = self._write(
            conform_to_schema(df, self.spec), base_version.paths
        )
        progress = (
            {batch.stream: {"number": batch.number, "paths": added_paths}}
            if batch
            else {}
        )
        self._publish(
            base_version,
            sorted(get_retained_paths(base_version.paths, added_paths) + added_paths),
            progress,
        )
        return row_count

    def _without(
        self, paths: list[str], key: Column, delete_keys: DataFrame
    ) -> list[str]:
        """Return paths containing only the rows that do not match `delete_keys`, rewriting files as needed."""
        if paths and not fits_broadcast(delete_keys):
            # Materialise the keys so Spark sees their actual size, which is often far below its estimate.
            delete_keys, _ = materialise(delete_keys, "outgoing-keys")
        # For small inputs, a full rewrite is faster than finding the affected files.
        is_small = not paths or fits_broadcast(self._scan(paths))
        retained_paths, rewrite_paths = (
            ([], paths) if is_small else self._sort_files(paths, key, delete_keys)
        )
        if not rewrite_paths:
            return retained_paths
        retained_df = lookup_join(
            self._scan(rewrite_paths).select("*", key),
            delete_keys,
            ["_key"],
            "left_anti",
        )
        return (
            retained_paths
            + self._write(retained_df.select(*self.spec.columns), paths)[0]
        )

    def _sort_files(
        self, paths: list[str], key: Column, delete_keys: DataFrame
    ) -> tuple[list[str], list[str]]:
        """Return the paths with no match in `delete_keys`, and the partially matched files that need rewriting."""
        existing_keys = self._scan(paths).select(key, "_metadata.file_path").distinct()
        file_stats = (
            existing_keys.join(delete_keys.withColumn("hit", lit(True)), "_key", "left")
            .groupBy("file_path")
            .agg(F.expr("count(hit) / count(*)"))
        )
        # Safe to collect: one row per scanned file is smaller than the file listing Spark already holds.
        match_ratios = [(unquote(file), ratio) for file, ratio in file_stats.collect()]
        intact_paths = set(paths) - {
            posixpath.dirname(file) for file, ratio in match_ratios if ratio
        }
        retained_paths = {
            parent if (parent := posixpath.dirname(file)) in intact_paths else file
            for file, ratio in match_ratios
            if not ratio
        }
        return list(retained_paths), [
            file for file, ratio in match_ratios if 0 < ratio < 1
        ]

    def _scan(self, paths: list[str]) -> DataFrame:
        return scan(self.spark, paths, self.spec)

    def _write(self, df: DataFrame, existing_paths: list[str]) -> tuple[list[str], int]:
        """Write to a new directory, partitioned per the spec if the combined data is large or already partitioned."""
        output_dir = f"{self.location}/data/{uuid.uuid4().hex}"
        partitions = self._partitions
        if partitions and (
            partitions.numbers_in(existing_paths)
            or has_large_source(df.union(self._scan(existing_paths)))
        ):
            row_count = write_and_count(
                partitions.arranged(df),
                output_dir,
                partitionBy=partitions.name,
                **self.spec.write_options,
            )
            return self._files.children(output_dir), row_count
        row_count = write_and_count(df, output_dir, **self.spec.write_options)
        return [output_dir] if row_count else [], row_count

    def _publish(
        self,
        base_version: Version,
        paths: list[str],
        progress: dict[str, dict] | None = None,
    ) -> None:
        columns = self.spec.column_types
        incompatible_columns = [
            name
            for name, sql_type in base_version.columns.items()
            if columns.get(name) != sql_type
        ]
        if incompatible_columns:
            raise ValueError(
                f"{self.location} has columns that {self.spec.name} would drop or retype: {incompatible_columns}"
            )
        new_version = Version(
            base_version.number,
            self.spec.description,
            columns,
            paths,
            base_version.last_batches | (progress or {}),
        )
        if new_version == base_version:
            return
        if self._before_publish:
            self._before_publish()
        entry = asdict(new_version)
        self._versions.add(entry.pop("number") + 1, entry)
