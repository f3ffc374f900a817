"""Register lake tables in the Spark catalog for SQL users and dashboards."""

import uuid

from perilune.schemas import SERVING_EVENTS, SERVING_SUMMARY, SERVING_TIMELINE
from perilune.sources.lake import Lake
from perilune.sources.table import Table

DASHBOARD_TABLES = (SERVING_TIMELINE, SERVING_EVENTS, SERVING_SUMMARY)
# Hive metastore limit on the length of a table location.
_MAX_LOCATION_LENGTH = 4_000


def create_views(lake: Lake) -> None:
    """Create a temporary view over the current version of each table in the lake."""
    for table in lake.tables():
        table.read().createOrReplaceTempView(table.spec.name)


def publish(table: Table, database: str) -> str:
    """Register the current version as an external table, including comments, and return its qualified name.

    Readers switch from the previous version to the new one atomically.
    """
    spark, spec = table.spark, table.spec
    table_name = f"{database}.{spec.name}"
    path = _ensure_single_location(table)
    spark.sql("CREATE DATABASE IF NOT EXISTS IDENTIFIER(?)", [database])
    if spark.catalog.tableExists(table_name):
        spark.sql("ALTER TABLE IDENTIFIER(?) SET LOCATION ?", [table_name, path])
    else:
        spark.catalog.createTable(
            table_name, path, "parquet", spec.schema, spec.description
        )
        spark.sql(
            "ALTER TABLE IDENTIFIER(?) SET TBLPROPERTIES ('layer' = ?)",
            [table_name, spec.layer],
        )
    return table_name


def publish_dashboards(lake: Lake, database: str | None) -> list[str]:
    """Publish the dashboard tables to the catalog if a database is specified."""
    return [publish(lake[spec], database) for spec in DASHBOARD_TABLES if database]


def _ensure_single_location(table: Table) -> str:
    """Return one path or glob covering exactly the current version, exporting a copy if neither is possible."""
    paths = table.version().paths
    prefix = f"{table.location}/data/"
    if len(paths) == 1:
        return paths[0]
    glob = prefix + "{" + ",".join(path.removeprefix(prefix) for path in paths) + "}"
    if (
        paths
        and all(path.startswith(prefix) for path in paths)
        and len(glob) <= _MAX_LOCATION_LENGTH
    ):
        return glob
    export_dir = f"{table.location}/exports/{uuid.uuid4().hex}"
    table.read().write.parquet(export_dir)
    return export_dir
