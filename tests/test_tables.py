"""Tests for lake tables: write validation, atomic commits, concurrency control and catalog registration."""

import time
from dataclasses import replace
from datetime import date, timedelta
from pathlib import Path
from urllib.parse import unquote, urlparse

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import col

from perilune.config import Settings
from perilune.plans.missions import create_mission_df
from perilune.plans.silver.events import upsert_events
from perilune.schemas import (
    COLUMNS,
    EVENTS,
    FLARE_TRIGGERS,
    INGESTION_RUNS,
    LANDED,
    MISSIONS,
    RAW_EVENTS,
    TABLES,
    TableSpec,
)
from perilune.session import session_settings
from perilune.sources.catalog import create_views, publish
from perilune.sources.files import ConcurrentWriteError, HadoopFileSystem, Journal
from perilune.sources.inputs import read_files, read_table
from perilune.sources.lease import LakeBusyError
from perilune.sources.partitions import BUCKETS_SETTING
from perilune.sources.scratch import materialise, write_and_count
from perilune.sources.table import Batch, Table
from tests.support import (
    LARGE_TABLE_CONF,
    ONE_MICROSECOND,
    assert_same_rows,
    at,
    bronze_row,
    flare,
    create_dataframe,
    landed_row,
    mission_row,
    collect_records,
    values,
    write_data_folder,
)

FUTURE_DATE = date(2030, 1, 1)


def missions(spark, *mission_names, **overrides):
    return create_dataframe(
        spark, MISSIONS, [mission_row(name, **overrides) for name in mission_names]
    ).coalesce(1)


def names(table):
    return values(table.read(), "mission_name")


def test_table_specs_match_data_dictionary():
    assert {name for spec in TABLES.values() for name in spec.columns} == set(COLUMNS)
    assert all(set(spec.nullable) <= set(spec.columns) for spec in TABLES.values())


def test_rejects_unknown_layer_and_invalid_settings():
    with pytest.raises(ValueError, match="layer"):
        TableSpec("notes", "platinum", "", ("note",))
    with pytest.raises(ValueError, match="window_hours"):
        Settings("lake", window_hours=-1)
    with pytest.raises(ValueError, match="default_mission"):
        Settings("lake", default_mission="")


def test_missing_table_reads_as_empty_with_schema(lake):
    assert lake[MISSIONS].read().dtypes == list(MISSIONS.column_types.items())
    assert names(lake[MISSIONS]) == []
    assert lake.tables() == []


def test_append_conforms_rows_to_table_schema(spark, lake):
    df = spark.sql(
        "SELECT '2024-03-12' mission_end_date, 1 extra, '2024-03-09' mission_start_date, 7 mission_name"
    )
    assert lake[MISSIONS].append(df) == 1
    assert_same_rows(lake[MISSIONS].read(), missions(spark, "7"))
    with pytest.raises(ValueError, match="mission_name"):
        lake[MISSIONS].append(df.drop("mission_name"))


def test_failed_overwrite_preserves_existing_rows(spark, lake):
    table = lake[MISSIONS]
    table.append(missions(spark, "kept"))
    with pytest.raises(PySparkException, match="mission_name must not be null"):
        table.overwrite(missions(spark, "new").union(missions(spark, None)))
    assert names(table) == ["kept"]


@pytest.mark.parametrize("status", ["FAILED", None])
def test_audit_log_rejects_invalid_status(spark, lake, status):
    with pytest.raises(PySparkException, match="status must be one of"):
        lake[INGESTION_RUNS].append(
            create_dataframe(
                spark, INGESTION_RUNS, [{"ingestion_run_id": "run", "status": status}]
            )
        )


def test_replace_affects_only_matching_keys(spark, lake, either_size):
    table = lake[MISSIONS]
    table.append(missions(spark, "a", "a", "b", "b", "c"))
    snapshot_df = table.read()

    rows_written = table.replace(
        missions(spark, "a", "d", end=FUTURE_DATE),
        on=["mission_name"],
        also=create_mission_df(spark, "c"),
    )

    assert rows_written == 2
    result_df = table.read().withColumn(
        "is_new", col("mission_end_date") == FUTURE_DATE
    )
    assert values(result_df, "mission_name", "is_new") == [
        ("a", True),
        ("b", False),
        ("b", False),
        ("d", True),
    ]
    assert values(snapshot_df, "mission_name") == ["a", "a", "b", "b", "c"]


def test_replace_rewrites_only_affected_files_of_large_table(spark, lake):
    table = lake[MISSIONS]
    with session_settings(spark, {"spark.sql.files.maxRecordsPerFile": "2"}):
        table.append(missions(spark, "a", "b", "c"))
    files_before = dict(
        table.read().select("mission_name", "_metadata.file_name").collect()
    )

    with session_settings(spark, LARGE_TABLE_CONF):
        table.replace(missions(spark, "a"), on=["mission_name"])

    files_after = dict(
        table.read().select("mission_name", "_metadata.file_name").collect()
    )
    assert {name: files_after[name] == file for name, file in files_before.items()} == {
        "a": False,
        "b": False,
        "c": True,
    }
    assert [path.rsplit("/", 1)[1] for path in table.unused_paths()] == [
        files_before["a"]
    ]


def test_upsert_does_not_read_or_rewrite_unrelated_partitions(spark, lake):
    def make_response(mission, flare_class, hour):
        return bronze_row(
            [flare("f", at(0), flare_class)], mission_name=mission, ingested_at=at(hour)
        )

    with session_settings(spark, LARGE_TABLE_CONF | {BUCKETS_SETTING: "16"}):
        table = lake[EVENTS]
        upsert_events(
            create_dataframe(
                spark,
                RAW_EVENTS,
                [make_response(f"mission {n}", "C1.0", 1) for n in range(60)],
            ),
            table,
        )
        paths_before = table.version().paths
        target_files = table.read_around(
            create_mission_df(spark, "mission 7")
        ).inputFiles()
        other_files = {
            Path(unquote(urlparse(file).path))
            for file in set(table.read().inputFiles()) - set(target_files)
        }
        original_contents = {file: file.read_bytes() for file in other_files}
        # Corrupt the other partitions' files so that any attempt to read them fails.
        for file in other_files:
            file.write_text("not Parquet")
        upsert_events(
            create_dataframe(
                spark, RAW_EVENTS, [make_response("mission 7", "X1.0", 2)]
            ),
            table,
        )

    for file, content in original_contents.items():
        file.write_bytes(content)
    assert (
        len(paths_before) > 12
        and len(set(paths_before) - set(table.version().paths)) == 1
    )
    assert values(table.read(), "class_type") == ["C1.0"] * 59 + ["X1.0"]


def test_replace_and_publish_handle_mixed_partition_layouts(spark, lake):
    def create_triggers_df(flare_class, *mission_names):
        rows = [
            {"mission_name": name, "flare_time": at(0), "flare_class": flare_class}
            for name in mission_names
        ]
        return create_dataframe(spark, FLARE_TRIGGERS, rows)

    lake[FLARE_TRIGGERS].append(create_triggers_df("small", "a", "b"))
    with session_settings(spark, LARGE_TABLE_CONF | {BUCKETS_SETTING: "2"}):
        lake[FLARE_TRIGGERS].append(create_triggers_df("two", "a", "c"))
    with session_settings(spark, LARGE_TABLE_CONF | {BUCKETS_SETTING: "5"}):
        lake[FLARE_TRIGGERS].replace(
            create_triggers_df("five", "a"), on=["mission_name"]
        )

    published_df = spark.table(publish(lake[FLARE_TRIGGERS], "published"))
    assert values(published_df, "mission_name", "flare_class") == [
        ("a", "five"),
        ("b", "small"),
        ("c", "two"),
    ]
    assert set(published_df.inputFiles()) == set(
        lake[FLARE_TRIGGERS].read().inputFiles()
    )


def test_empty_write_does_not_create_new_version(spark, lake):
    table = lake[MISSIONS]
    table.append(missions(spark, "a"))
    table.append(missions(spark))
    table.replace(
        missions(spark),
        on=["mission_name"],
        also=create_mission_df(spark, "a"),
        skip_if_empty=True,
    )
    assert table.version().number == 1


def test_batch_writes_are_idempotent(spark, lake):
    table = lake[MISSIONS]
    first_batch = Batch("stream", 0)
    second_batch = Batch("stream", 1)
    assert [
        table.once_for(batch).append(missions(spark, "a"))
        for batch in (first_batch, first_batch)
    ] == [1, 0]
    assert [
        table.once_for(batch).append(missions(spark, "b"))
        for batch in (second_batch, Batch("other", 0))
    ] == [1, 1]
    assert names(table) == ["a", "b", "b"]
    assert values(table.written_for(second_batch), "mission_name") == ["b"]
    with pytest.raises(ValueError, match="latest write"):
        table.written_for(first_batch)


def test_later_commit_fails_on_concurrent_write(spark, lake):
    table = lake[MISSIONS]
    slow_writer = Table(
        spark,
        table.location,
        MISSIONS,
        before_publish=lambda: table.append(missions(spark, "quick")),
    )
    with pytest.raises(ConcurrentWriteError):
        slow_writer.append(missions(spark, "slow"))
    assert names(table) == ["quick"]


def test_columns_can_be_added_but_not_dropped(spark, lake):
    old_spec = replace(MISSIONS, columns=MISSIONS.columns[:2])
    lake[old_spec].append(missions(spark, "a"))
    lake[MISSIONS].ensure()
    assert values(lake[MISSIONS].read(), "mission_name", "mission_end_date") == [
        ("a", None)
    ]
    with pytest.raises(ValueError, match="mission_end_date"):
        lake[old_spec].ensure()


def test_writes_to_copy_do_not_modify_source(spark, lake, tmp_path):
    source_dir = write_data_folder(
        tmp_path / "data", missions=[mission_row("a"), mission_row("b")]
    )
    lake.copy_in(source_dir, MISSIONS).replace(
        missions(spark, "c"), on=["mission_name"], also=create_mission_df(spark, "a")
    )
    assert values(read_table(spark, lake.location, MISSIONS), "mission_name") == [
        "b",
        "c",
    ]
    assert values(read_table(spark, source_dir, MISSIONS), "mission_name") == ["a", "b"]


def test_copy_in_preserves_partition_column(spark, lake, tmp_path):
    missions(spark, "a/b", "c").write.partitionBy("mission_name").parquet(
        str(tmp_path / "missions.parquet")
    )
    table = lake.copy_in(str(tmp_path), MISSIONS)
    table.append(missions(spark, "d"))
    assert_same_rows(table.read(), missions(spark, "a/b", "c", "d"))
    assert_same_rows(
        read_table(spark, str(tmp_path), MISSIONS), missions(spark, "a/b", "c")
    )


@pytest.mark.parametrize("file_format", ["parquet", "orc", "json", "csv"])
def test_landed_responses_round_trip_in_each_file_format(spark, tmp_path, file_format):
    bodies = [' [{"note": "a, \\"b\\" é"}]\n', "line\nline", "", None]
    responses = [
        landed_row(landing_id, body=body, ingested_at=at(30) + ONE_MICROSECOND)
        for landing_id, body in enumerate(bodies)
    ]
    write_and_count(
        create_dataframe(spark, LANDED, responses),
        str(tmp_path / "landed"),
        file_format,
    )
    landed_df = read_files(spark, str(tmp_path / "landed"), LANDED, file_format)
    assert_same_rows(
        landed_df.drop("raw_record"), create_dataframe(spark, LANDED, responses)
    )
    assert not any(row.get("raw_record") for row in collect_records(landed_df))


def test_materialise_writes_to_shared_checkpoint_dir(spark):
    df, row_count = materialise(spark.range(3), "numbers")
    assert row_count == 3
    assert all(
        spark.conf.get("spark.checkpoint.dir") in file for file in df.inputFiles()
    )


def test_lease_blocks_other_runs_until_released(lake):
    with lake.exclusive(timedelta(seconds=3)):
        time.sleep(3.5)
        with pytest.raises(LakeBusyError), lake.exclusive():
            pass
    with lake.exclusive() as leased_lake:
        leased_lake[MISSIONS].ensure()


def test_expired_lease_can_be_acquired_and_stale_holder_cannot_write(spark, lake):
    leases = Journal(HadoopFileSystem(spark, lake.location), f"{lake.location}/leases")
    leases.add(1, {"holder": "killed", "expires_at": time.time() - 1})
    with lake.exclusive() as leased_lake:
        leases.add(3, {"holder": "successor", "expires_at": time.time() + 60})
        with pytest.raises(LakeBusyError):
            leased_lake[MISSIONS].append(missions(spark, "a"))
    assert names(lake[MISSIONS]) == []


def test_publish_refreshes_catalog_table(spark, lake):
    table = lake[MISSIONS]
    for expected in ([], ["a"], ["a", "b"]):
        table.append(missions(spark, *expected[-1:]))
        assert publish(table, "published") == "published.missions"
        assert values(spark.table("published.missions"), "mission_name") == expected

    assert (
        spark.catalog.getTable("published.missions").description == MISSIONS.description
    )
    assert all(
        column.description for column in spark.catalog.listColumns("published.missions")
    )
    assert ("layer", "config") in values(
        spark.sql("SHOW TBLPROPERTIES published.missions"), "key", "value"
    )


def test_create_views_registers_existing_tables(spark, lake):
    lake[MISSIONS].append(missions(spark, "a"))
    create_views(lake)
    assert values(spark.sql("SELECT * FROM missions"), "mission_name") == ["a"]
