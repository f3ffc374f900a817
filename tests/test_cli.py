"""End-to-end CLI tests, from loading configuration to reading results."""

import json

import pytest

from perilune.cli import main
from perilune.queries import all_queries
from perilune.schemas import LANDED
from tests.support import at, landed_row, vector_body, vector_line, write_parquet_file


@pytest.fixture
def perilune(spark, capsys):
    def run_cli(*args):
        main([str(arg) for arg in args])
        output = capsys.readouterr().out
        return json.loads(output) if output.startswith("{") else output

    return run_cli


def read_json_lines(folder):
    return [
        json.loads(line)
        for file in folder.glob("*.json")
        for line in file.read_text().splitlines()
    ]


def test_manifest_is_generated_from_loaded_config(perilune, tmp_path):
    csv_by_table = {
        "missions": "mission_name,mission_start_date,mission_end_date\nalpha,2024-03-09,2024-03-12\n",
        "source_endpoints": "source_endpoint,source_system,base_url\nFLR,weather_service,https://service.example\n",
    }
    for table, text in csv_by_table.items():
        (tmp_path / table).write_text(text)
        perilune(
            "load",
            table,
            tmp_path / table,
            "--format",
            "csv",
            "--lake",
            tmp_path / "lake",
        )

    assert perilune("manifest", tmp_path / "requests", "--data", tmp_path / "lake") == {
        "requests": 1
    }
    (request,) = read_json_lines(tmp_path / "requests")
    assert request["request_url"] == "https://service.example/FLR"
    assert (
        request["request_params_json"]
        == '{"endDate": "2024-03-12", "startDate": "2024-03-09"}'
    )


def test_pipeline_output_can_be_repaired_queried_and_registered(
    spark, perilune, tmp_path
):
    lake_path = tmp_path / "lake"
    landed_path = tmp_path / "landed.parquet"
    write_parquet_file(
        landed_path,
        LANDED,
        [landed_row(1, "vectors", vector_body(vector_line(at(0)), vector_line(at(4))))],
    )

    metrics = perilune(
        "run",
        "--lake",
        lake_path,
        "--landed",
        landed_path,
        "--stages",
        "silver_vectors",
        "bronze_vectors",
    )
    assert metrics["silver_vectors"]["silver_records_written"] == 2
    assert perilune("repair", "compact", "--lake", lake_path)[
        "raw_vector_responses"
    ] == {"rows_written": 1}
    assert perilune("rewrite", "ephemeris_vectors", "--lake", lake_path) == {
        "rows_written": 2
    }
    assert (
        len(
            perilune("tables", "--lake", lake_path)["silver/ephemeris_vectors"][
                "unused_paths"
            ]
        )
        == 1
    )

    perilune(
        "query",
        "track_gaps",
        "--data",
        lake_path,
        "--output",
        tmp_path / "gaps",
        "--format",
        "json",
    )
    assert [gap["missing_hours"] for gap in read_json_lines(tmp_path / "gaps")] == [3]
    assert "alpha" in perilune(
        "sql",
        "SELECT DISTINCT mission_name FROM ephemeris_vectors",
        "--lake",
        lake_path,
    )
    perilune(
        "register",
        "--lake",
        lake_path,
        "--database",
        "reporting",
        "--tables",
        "ephemeris_vectors",
    )
    assert spark.table("reporting.ephemeris_vectors").count() == 2


def test_lists_every_query_with_description(perilune):
    descriptions = dict(
        line.split(maxsplit=1) for line in perilune("list").splitlines()
    )
    assert descriptions.keys() == all_queries().keys()


@pytest.mark.parametrize(
    ("name", "message"), [("track_gap", "no query"), ("track_gaps", "holds neither")]
)
def test_invalid_arguments_exit_with_message_instead_of_traceback(
    perilune, tmp_path, name, message
):
    with pytest.raises(SystemExit, match=message):
        perilune("query", name, "--data", tmp_path)
