"""Batch and streaming readers for upstream data. Schemas are always declared, never inferred."""

import math

from pyspark.sql import DataFrame, SparkSession

from perilune.schemas import LANDED, TableSpec
from perilune.session import configure_session
from perilune.sources.files import HadoopFileSystem
from perilune.sources.formats import READ_OPTIONS
from perilune.sources.scratch import new_scratch_path
from perilune.sources.table import Table, scan

REPLAY_BATCHES = 3


def resolve_table_paths(
    spark: SparkSession, data_dir: str, spec: TableSpec, missing_ok: bool = False
) -> list[str]:
    """Return a table's data paths, checking `data_dir` for a `<name>.parquet` file or directory, then a lake table."""
    parquet_path = f"{data_dir}/{spec.name}.parquet"
    if HadoopFileSystem(spark, parquet_path).exists(parquet_path):
        return [parquet_path]
    version = Table(spark, f"{data_dir}/{spec.folder}", spec).version()
    if not (version.number or missing_ok):
        raise FileNotFoundError(
            f"{data_dir} holds neither {spec.name}.parquet nor the table {spec.folder}"
        )
    return version.paths


def read_table(
    spark: SparkSession, data_dir: str, spec: TableSpec, missing_ok: bool = False
) -> DataFrame:
    return scan(spark, resolve_table_paths(spark, data_dir, spec, missing_ok), spec)


def read_files(
    spark: SparkSession, path: str, spec: TableSpec, file_format: str = "parquet"
) -> DataFrame:
    """Read Parquet, ORC, JSON Lines or CSV. Corrupt records in landed JSON or CSV are kept in `raw_record`."""
    return configure_session(spark).read.load(
        path, **_build_read_options(spec, file_format)
    )


def read_folder_stream(
    spark: SparkSession,
    input_dir: str,
    spec: TableSpec,
    file_format: str = "parquet",
    files_per_batch: int | None = None,
) -> DataFrame:
    """Stream existing and newly arriving files from a directory."""
    rate_limit = {"maxFilesPerTrigger": files_per_batch} if files_per_batch else {}
    return configure_session(spark).readStream.load(
        input_dir, **_build_read_options(spec, file_format), **rate_limit
    )


def _build_read_options(spec: TableSpec, file_format: str) -> dict:
    options = {
        "format": file_format,
        "schema": spec.schema,
        **READ_OPTIONS[file_format],
    }
    if spec == LANDED and file_format in ("json", "csv"):
        options |= {
            "schema": spec.schema.add("raw_record", "string"),
            "columnNameOfCorruptRecord": "raw_record",
        }
    return options


def replay_table(
    spark: SparkSession,
    data_dir: str,
    spec: TableSpec,
    *columns: str,
    batches: int = REPLAY_BATCHES,
) -> DataFrame:
    """Replay a stored table, or selected columns, in micro-batches to backfill a streaming job.

    File streams consume whole files. A single directory with enough files is read in place; any other
    table is first split into scratch files, preserving row order.
    """
    paths = resolve_table_paths(spark, data_dir, spec)
    df = scan(spark, paths, spec).select(*(columns or spec.columns))
    num_files = len(df.inputFiles())
    if len(paths) != 1 or num_files < max(batches, 2):
        paths = [new_scratch_path(spark, spec.name)]
        df.write.options(
            maxRecordsPerFile=math.ceil(df.count() / batches), **spec.write_options
        ).parquet(paths[0])
        num_files = len(scan(spark, paths, spec).inputFiles())
    return read_folder_stream(
        spark, paths[0], spec, files_per_batch=max(round(num_files / batches), 1)
    ).select(*df.columns)
