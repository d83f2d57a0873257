"""Test helpers for building small tables and comparing results."""

from __future__ import annotations

import math
import re
import uuid
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from datetime import date, datetime
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from tallyhouse.session import create_small_df
from tallyhouse.sources import scratch
from tallyhouse.sources.tables import SCHEMAS

JAN, FEB, MAR, APR = (date(2010, month, 1) for month in range(1, 5))
HEADER_LINE = (
    "Invoice,StockCode,Description,Quantity,InvoiceDate,Price,Customer ID,Country"
)

# Disable automatic broadcast joins and partition coalescing so that plans resemble those for large data.
CLUSTER_LIKE_SETTINGS = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "string": pa.string(),
    "binary": pa.binary(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
}
_SILVER_DEFAULTS = {
    "load_date": JAN,
    "invoice": "1",
    "stock_code": "A",
    "description": "MUG",
    "quantity": 1.0,
    "invoice_date": datetime(2009, 12, 1, 9, 30),
    "price": 2.0,
    "customer_id": "C1",
    "country": "UK",
}
_BRONZE_DEFAULTS = _SILVER_DEFAULTS | {
    "quantity": "1",
    "invoice_date": "12/1/2009 9:30",
    "price": "2.0",
}


def silver(spark: SparkSession, *row_overrides: Mapping) -> DataFrame:
    """Create silver lines numbered from 1, using defaults for any fields not given."""
    return _create_lines_df(spark, "silver_lines", _SILVER_DEFAULTS, row_overrides)


def bronze(spark: SparkSession, *row_overrides: Mapping) -> DataFrame:
    """Create bronze lines numbered from 1, using defaults for any fields not given."""
    return _create_lines_df(spark, "bronze_lines", _BRONZE_DEFAULTS, row_overrides)


def _create_lines_df(
    spark: SparkSession, table: str, defaults: Mapping, row_overrides: Sequence[Mapping]
) -> DataFrame:
    rows = [
        tuple({"line_id": line_id, **defaults, **overrides}.values())
        for line_id, overrides in enumerate(row_overrides, 1)
    ]
    return create_small_df(spark, rows, SCHEMAS[table])


def write_table(path: Path, table: str, rows: Iterable[tuple]) -> None:
    """Write ``rows`` as one Parquet file with the schema of the input table ``table``."""
    schema = pa.schema(
        (name, _ARROW_TYPES[data_type])
        for name, data_type in map(str.split, SCHEMAS[table].split(", "))
    )
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        pa.Table.from_pylist(
            [dict(zip(schema.names, row, strict=True)) for row in rows], schema
        ),
        path,
    )


def write_tables(data_dir: Path, **tables: Sequence[tuple]) -> str:
    """Write every input table as a directory of three Parquet files. Omitted tables are written empty."""
    for table in SCHEMAS:
        for part in range(3):
            write_table(
                data_dir / f"{table}.parquet" / f"{part}.parquet",
                table,
                tables.get(table, [])[part::3],
            )
    return str(data_dir)


def read_records(data_dir: str | Path, table: str) -> list[dict]:
    """Read an input table as a list of dicts."""
    return pq.read_table(f"{data_dir}/{table}.parquet").to_pylist()


def run_sql(
    data_dir: str | Path, sql: str, tables: Iterable[str] = tuple(SCHEMAS)
) -> pa.Table:
    """Run ``sql`` against the input tables in DuckDB and return the result."""
    with duckdb.connect() as connection:
        for table in tables:
            connection.register(table, pq.read_table(f"{data_dir}/{table}.parquet"))
        return connection.sql(sql).to_arrow_table()


def collect_tuples(result: DataFrame | pa.Table | Iterable[Sequence]) -> list[tuple]:
    """Collect a result as a list of tuples, preserving row order."""
    if isinstance(result, DataFrame):
        result = result.toArrow()
    if isinstance(result, pa.Table):
        result = (record.values() for record in result.to_pylist())
    return [tuple(row) for row in result]


def assert_same_rows(actual, expected) -> None:
    """Assert that the rows are equal as multisets, tolerating floating-point error from summation order."""
    actual, expected = (
        sorted(collect_tuples(result), key=_sort_key) for result in (actual, expected)
    )
    for actual_row, expected_row in zip(actual, expected, strict=False):
        assert len(actual_row) == len(expected_row) and all(
            map(_values_match, actual_row, expected_row)
        ), f"{actual_row} is not {expected_row}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"


def _sort_key(row: tuple) -> tuple:
    non_float_values = [repr(value) for value in row if not isinstance(value, float)]
    return non_float_values, [value for value in row if isinstance(value, float)]


def _values_match(got, wanted) -> bool:
    if isinstance(got, float) and isinstance(wanted, float):
        return math.isclose(got, wanted, rel_tol=1e-9, abs_tol=2e-8)
    return got == wanted


def get_file_mtimes(directory: Path) -> dict[Path, int]:
    """Return the modification time of every file under ``directory``, for checking that files are unchanged."""
    return {
        path: path.stat().st_mtime_ns for path in directory.rglob("*") if path.is_file()
    }


def get_shuffle_write_bytes(spark: SparkSession) -> int:
    """Return the total shuffle bytes written by the session's tasks so far."""
    sc = spark.sparkContext._jsc.sc()
    sc.listenerBus().waitUntilEmpty()
    return sc.statusStore().executorSummary("driver").totalShuffleWrite()


def count_rows_read(spark: SparkSession, action: Callable[[], object]) -> int:
    """Run ``action`` and return the number of rows its tasks read from storage."""
    sc = spark.sparkContext
    job_group = uuid.uuid4().hex
    sc.setLocalProperty("spark.jobGroup.id", job_group)
    try:
        action()
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    tracker = sc.statusTracker()
    store = sc._jsc.sc().statusStore()
    stage_ids = {
        stage_id
        for job_id in tracker.getJobIdsForGroup(job_group)
        for stage_id in tracker.getJobInfo(job_id).stageIds
    }
    return sum(
        store.lastStageAttempt(stage_id).inputRecords() for stage_id in stage_ids
    )


def get_staged_bytes(spark: SparkSession) -> int:
    """Return the total size of all scratch tables in bytes."""
    scratch_dir = Path(scratch.get_application_root(spark).removeprefix("file:"))
    return sum(path.stat().st_size for path in get_file_mtimes(scratch_dir))


def get_physical_plan(df: DataFrame) -> str:
    """Return the physical plan as a string."""
    return df._jdf.queryExecution().executedPlan().toString()


def assert_scalable(df: DataFrame, allowed: Sequence[str] = ()) -> None:
    """Assert that the plan has no unpartitioned window, and no keyless join or Python operator unless ``allowed``."""
    plan = get_physical_plan(df)
    expensive_operators = re.findall(
        r"CartesianProduct|NestedLoopJoin|\b[A-Z]\w*(?:EvalPython|InPandas|InArrow)",
        plan,
    )
    assert set(expensive_operators) <= set(allowed), plan
    assert not re.search(
        r"Window \[.*\]\n[^\n]*(?:Sort \[.*\n[^\n]*)?Exchange SinglePartition", plan
    ), plan


@contextmanager
def settings(spark: SparkSession, values: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override session settings, restoring them on exit."""
    original_values = {name: spark.conf.get(name) for name in values}
    try:
        for name, value in values.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in original_values.items():
            spark.conf.set(name, value)
