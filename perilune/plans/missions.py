"""Helpers for the default mission, used as a fallback when a response has no mission name."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, lit, nullif


def mission_or_default(default_mission: str) -> Column:
    """Return the `mission_name` column with null or empty values replaced by the default."""
    return coalesce(nullif("mission_name", lit("")), lit(default_mission)).alias(
        "mission_name"
    )


def create_mission_df(spark: SparkSession, name: str) -> DataFrame:
    """Create a single-row DataFrame with the mission name, for use as a key to select that mission's rows."""
    return spark.range(1, numPartitions=1).select(lit(name).alias("mission_name"))
