import os
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pytest

from perilune.crosscheck import load_sql
from perilune.queries import all_queries
from perilune.session import build_session, session_settings
from perilune.sources.lake import Lake
from tests.awkward_data import generate_edge_case_tables
from tests.support import LARGE_TABLE_CONF, physical_plan, run_sql, write_data_folder


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "4",
            "spark.default.parallelism": "4",
            "spark.driver.memory": "6g",
            # The suite runs thousands of tiny jobs, all too short to benefit from the optimising JIT compiler.
            "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("checkpoints")),
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
            # A half-hour UTC offset with daylight saving exposes any dependence on the session time zone.
            "spark.sql.session.timeZone": "America/St_Johns",
        },
    )
    session.sparkContext.setLogLevel("OFF")
    # Interpreted execution is faster than codegen on tiny inputs. New sessions still use codegen.
    session.conf.set("spark.sql.codegen.wholeStage", "false")
    session.conf.set("spark.sql.codegen.factoryMode", "NO_CODEGEN")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sample_dir():
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture
def lake(spark, tmp_path):
    return Lake(spark, str(tmp_path / "the lake"))


@pytest.fixture(params=["small", "large"])
def either_size(request, spark):
    """Run a test twice: once with small-table query plans and once with large-table query plans."""
    with session_settings(spark, LARGE_TABLE_CONF if request.param == "large" else {}):
        yield request.param


@pytest.fixture(scope="session")
def folders(sample_dir, tmp_path_factory):
    return {
        "sample": sample_dir,
        "awkward": write_data_folder(
            tmp_path_factory.mktemp("awkward"), **generate_edge_case_tables(seed=1)
        ),
        "empty": write_data_folder(tmp_path_factory.mktemp("empty")),
    }


@pytest.fixture(scope="session", autouse=True)
def query_runs(request):
    """Yield futures of (physical plan, result, SQL result), keyed by each selected test's `query_name` and `folder`.

    Query planning dominates Spark's runtime on small data, so these queries run in separate sessions,
    concurrently with the other tests. The edge-case dataset uses the large-table query plans.
    """
    cases = [
        item.callspec.params
        for item in request.session.items
        if "query_name" in item.fixturenames
    ]
    if not cases:
        yield {}
        return
    spark = request.getfixturevalue("spark")
    folders = request.getfixturevalue("folders")
    queries = all_queries()
    sessions = {folder: spark.newSession() for folder in folders}
    for key, value in LARGE_TABLE_CONF.items():
        sessions["awkward"].conf.set(key, value)

    def run_query(query_name, folder):
        result_df = queries[query_name](sessions[folder], folders[folder])
        return (
            physical_plan(result_df),
            result_df.toArrow(),
            run_sql(folders[folder], load_sql(query_name)),
        )

    pool = ThreadPoolExecutor(4)
    yield {
        (case["query_name"], case["folder"]): pool.submit(run_query, **case)
        for case in cases
    }
    pool.shutdown(cancel_futures=True)


def pytest_collection_modifyitems(items):
    items.sort(key=lambda item: "query_name" in item.fixturenames)
