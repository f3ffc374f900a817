"""Helpers for building test tables and comparing results."""

import hashlib
import itertools
import json
import math
import re
from contextlib import contextmanager
from datetime import date, datetime, timedelta, timezone
from pathlib import Path
from unittest import mock

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from perilune import schemas
from perilune.sources.partitions import BUCKETS_SETTING
from perilune.sources.table import Table

INPUT_TABLES = (
    schemas.SOURCE_ENDPOINTS,
    schemas.MISSIONS,
    schemas.LANDED,
    schemas.RAW_VECTORS,
    schemas.RAW_EVENTS,
    schemas.VECTORS,
    schemas.EVENTS,
    schemas.INGESTION_RUNS,
)

# Disable broadcast joins and repartitioning of small inputs, and split tables into a few partitions.
LARGE_TABLE_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.files.openCostInBytes": "1",
    BUCKETS_SETTING: "4",
}
# Operators that compare all pairs of rows, or call Python once per row.
UNSCALABLE_OPERATOR_PATTERN = re.compile(
    "CartesianProduct|NestedLoopJoin|BatchEvalPython"
)

# Daylight saving time starts the next day in the test session's time zone.
START = datetime(2024, 3, 9, tzinfo=timezone.utc)
ONE_MICROSECOND = timedelta(microseconds=1)


def at(hours=0.0, **timedelta_kwargs):
    return START + timedelta(hours=hours, **timedelta_kwargs)


def sha256(text):
    return hashlib.sha256((text or "").encode()).hexdigest()


def vector_line(time, *state):
    julian_date = 2440587.5 + time.timestamp() / 86400
    state_text = ", ".join(
        f"{value: .15E}" for value in state or (3e5, 4e5, 0, 0.6, 0.8, 0)
    )
    return f"{julian_date:.9f}, A.D. {time:%Y-%b-%d %H:%M:%S.%f}, {state_text},"


def vector_body(*lines):
    return "\n".join(["heading", "$$SOE", *lines, "$$EOE", "closing words"])


def flare(flare_id, time, class_type="C1.0", **extra_fields):
    return {
        "flrID": flare_id,
        "beginTime": f"{time:%Y-%m-%dT%H:%M}Z",
        "classType": class_type,
        **extra_fields,
    }


def mission_row(name="alpha", start=date(2024, 3, 9), end=date(2024, 3, 12)):
    return {"mission_name": name, "mission_start_date": start, "mission_end_date": end}


def landed_row(landing_id, endpoint="FLR", body="[]", **changes):
    return {
        "landing_id": landing_id,
        "ingestion_run_id": f"run-{landing_id}",
        "source_endpoint": endpoint,
        "request_url": f"https://service.example/{endpoint}",
        "request_params_json": '{"startDate":"2024-03-09","endDate":"2024-03-12"}',
        "response_status": "200",
        "response_body": _as_text(body),
        "ingested_at": at(100 + landing_id),
        "mission_name": "alpha",
    } | changes


def bronze_row(body, endpoint="FLR", run="run-1", **changes):
    body = _as_text(body)
    return {
        "ingestion_run_id": run,
        "source_system": (
            "ephemeris_service" if endpoint == "vectors" else "weather_service"
        ),
        "source_endpoint": endpoint,
        "event_type": endpoint,
        "request_url": f"https://service.example/{endpoint}",
        "request_params_json": '{"endDate": "2024-03-12", "startDate": "2024-03-09"}',
        "response_status_code": 200,
        "response_body": body,
        "response_hash": sha256(body),
        "ingested_at": at(100),
        "ingested_date": at(100).date(),
        "mission_name": "alpha",
    } | changes


def _as_text(body):
    return body if body is None or isinstance(body, str) else json.dumps(body)


def _lineage():
    return {
        "source_ingestion_run_id": "run-1",
        "source_response_hash": "hash",
        "mission_name": "alpha",
        "bronze_ingested_at": at(100),
        "processed_at": at(101),
    }


def vector_row(time, **changes):
    observation = {
        "target_body": "moon",
        "center": "earth",
        "observation_julian_date": 2440587.5 + time.timestamp() / 86400,
        "observation_timestamp_utc": time,
    }
    return (
        _lineage()
        | observation
        | dict(zip(schemas.STATE_COLUMNS, (3e5, 4e5, 0.0, 0.6, 0.8, 0.0)))
        | changes
    )


def event_row(time, event_id="flare", **changes):
    return (
        _lineage()
        | {"event_type": "FLR", "event_id": event_id, "event_time": time}
        | changes
    )


def to_arrow_table(spec, rows):
    schema = pa.schema(
        [
            field.with_nullable(True).remove_metadata()
            for field in to_arrow_schema(spec.schema)
        ]
    )
    return pa.Table.from_pylist(list(rows), schema)


def create_dataframe(spark, spec, rows):
    return spark.createDataFrame(to_arrow_table(spec, rows))


def write_parquet_file(path, spec, rows):
    Path(path).parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(to_arrow_table(spec, rows), path)


def write_data_folder(folder, **tables):
    """Write each input table as Parquet and return the folder path. Omitted tables are written empty."""
    for spec in INPUT_TABLES:
        write_parquet_file(
            Path(folder) / f"{spec.name}.parquet", spec, tables.get(spec.name, [])
        )
    return str(folder)


def collect_records(result):
    """Collect rows as dicts with UTC timestamps, regardless of the system or session time zone."""
    return (result if isinstance(result, pa.Table) else result.toArrow()).to_pylist()


def values(df, *columns):
    """Return the sorted values of a single column, or sorted tuples for multiple columns."""
    rows = sorted(
        (
            tuple(row[name] for name in columns)
            for row in collect_records(df.select(*columns))
        ),
        key=_row_sort_key,
    )
    return [row[0] for row in rows] if len(columns) == 1 else rows


def evaluate(spark, column_fn, inputs):
    """Apply a column function and return a dict mapping each input to its output."""
    df = spark.createDataFrame(pa.table({"input": list(inputs)}))
    return {
        row["input"]: row["output"]
        for row in collect_records(df.withColumn("output", column_fn(df["input"])))
    }


def physical_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def run_sql(data_dir, statement):
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for spec in INPUT_TABLES:
            connection.read_parquet(f"{data_dir}/{spec.name}.parquet").create_view(
                spec.name
            )
        return connection.sql(statement).to_arrow_table()


def assert_same_rows(actual, expected):
    """Assert that the results are equal as multisets of rows, comparing doubles with a tolerance of 1e-9."""
    actual, expected = [
        sorted(
            (tuple(row.values()) for row in collect_records(result)), key=_row_sort_key
        )
        for result in (actual, expected)
    ]
    for actual_row, expected_row in zip(actual, expected):
        assert len(actual_row) == len(expected_row) and all(
            map(_values_equal, actual_row, expected_row)
        ), f"\n{actual_row}\n{expected_row}"
    assert len(actual) == len(expected)


def assert_same_tables(actual_lake, expected_lake, specs):
    for spec in specs:
        assert_same_rows(
            *[
                lake[spec].read().drop("processed_at")
                for lake in (actual_lake, expected_lake)
            ]
        )


class Crash(Exception):
    pass


@contextmanager
def crash_on_write(target, after=False, skip=0):
    """Allow `skip` data writes to `target`, then raise `Crash` just before or after the next one commits."""
    original_change = Table._change
    call_counter = itertools.count()

    def crash():
        raise Crash(f"crashed at {target.spec.name}")

    def failing_change(table, rows, survivors):
        if table.location != target.location or next(call_counter) != skip:
            return original_change(table, rows, survivors)
        if not after:
            table._before_publish = crash
        original_change(table, rows, survivors)
        crash()

    with mock.patch.object(Table, "_change", failing_change):
        yield


def _values_equal(a, b):
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9)
    return a == b


def _row_sort_key(row):
    exact_values = [
        (value is not None, value) for value in row if not isinstance(value, float)
    ]
    rounded_floats = [
        float(f"{value:.9g}") for value in row if isinstance(value, float)
    ]
    return [isinstance(value, float) for value in row], exact_values, rounded_floats
