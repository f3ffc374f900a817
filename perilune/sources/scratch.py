"""Scratch storage in the cluster's shared checkpoint directory, which survives executor loss."""

import tempfile
import uuid

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import expr

from perilune.sources.formats import WRITE_OPTIONS


def new_scratch_path(spark: SparkSession, label: str) -> str:
    """A path that nobody has used yet, below `spark.checkpoint.dir`."""
    return f"{_get_checkpoint_dir(spark).rstrip('/')}/{label}-{uuid.uuid4().hex}"


def write_and_count(
    rows: DataFrame, output_dir: str, file_format: str = "parquet", **options: str
) -> int:
    """Write to `output_dir`, which must not already exist, and return the row count."""
    observation = Observation()
    observed_df = rows.observe(observation, expr("count(*) AS rows"))
    observed_df.write.save(
        output_dir,
        file_format,
        "errorifexists",
        **WRITE_OPTIONS[file_format],
        **options,
    )
    return observation.get["rows"]


def materialise(rows: DataFrame, label: str) -> tuple[DataFrame, int]:
    """Materialise a DataFrame in scratch storage to truncate its lineage, and return it with its row count."""
    spark = rows.sparkSession
    scratch_dir = new_scratch_path(spark, label)
    row_count = write_and_count(rows, scratch_dir)
    return spark.read.schema(rows.schema).parquet(scratch_dir), row_count


def _get_checkpoint_dir(spark: SparkSession) -> str:
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if sc.master.split("[")[0] != "local":
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that every executor can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="perilune-"))
    return sc.getCheckpointDir()
