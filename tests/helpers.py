"""Helpers for building small test inputs and comparing results."""

from __future__ import annotations

import importlib
import inspect
import io
import math
import os
import pkgutil
import re
from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import AbstractContextManager, contextmanager, redirect_stdout
from datetime import datetime
from pathlib import Path
from unittest.mock import patch

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from apothecast import queries
from apothecast.queries.sql import duckdb_sql
from apothecast.schemas import INPUT_SCHEMAS, to_ddl
from apothecast.sources.files import Files
from apothecast.sources.inputs import create_local_dataframe, table_path

_SPARK_TYPES = {
    "BIGINT": "bigint",
    "INTEGER": "int",
    "DOUBLE": "double",
    "VARCHAR": "string",
    "VARCHAR[]": "array<string>",
    "BOOLEAN": "boolean",
    "DATE": "date",
    "TIMESTAMP": "timestamp_ntz",
}


def get_sample_dir(name: str) -> str:
    """Return the directory of the named sample dataset."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            f"set TEST_DATA_DIR to the folder that holds the sample tables in {name}",
            pytrace=False,
        )
    return f"{os.environ['TEST_DATA_DIR']}/{name}"


def make_record(row_id: int, **overrides) -> dict:
    """Build a raw demand record from valid defaults and any ``overrides``."""
    return {
        "row_id": row_id,
        "demand_date": "2024-01-01",
        "drug": "A",
        "loaded_at": datetime(2024, 1, 2),
        **overrides,
    }


def make_input_df(
    spark: SparkSession, table_name: str, rows: Iterable[dict]
) -> DataFrame:
    """Create a DataFrame with an input table's schema, filling missing columns with null."""
    return create_local_dataframe(
        spark,
        ([row.get(column) for column in INPUT_SCHEMAS[table_name]] for row in rows),
        to_ddl(INPUT_SCHEMAS[table_name]),
    )


def write_input(path: Path | str, table_name: str, rows: Sequence[dict]) -> None:
    """Write rows of an input table as a single Parquet file."""
    Path(path).parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        pa.Table.from_pylist(
            list(rows),
            to_arrow_schema(StructType.fromDDL(to_ddl(INPUT_SCHEMAS[table_name]))),
        ),
        path,
    )


def run_sql(query_name: str, data_dir: str) -> duckdb.DuckDBPyRelation:
    """Run a query's reference SQL in DuckDB against the input tables in ``data_dir``."""
    connection = duckdb.connect(config={"threads": 4})
    for table in INPUT_SCHEMAS:
        if os.path.exists(table_path(data_dir, table)):
            connection.read_parquet(table_path(data_dir, table)).create_view(table)
    return connection.sql(duckdb_sql(query_name))


def assert_matches_sql(result_df: DataFrame, query_name: str, data_dir: str) -> None:
    """Assert that the schema and rows match the output of the reference SQL for ``query_name``."""
    expected = run_sql(query_name, data_dir)
    assert result_df.dtypes == [
        (column, _SPARK_TYPES[str(dtype)])
        for column, dtype in zip(expected.columns, expected.types)
    ]
    assert_same_rows(result_df, expected.fetchall())


def assert_same_rows(
    actual: DataFrame | Iterable[Sequence],
    expected: Iterable[Sequence],
    tolerance: float = 1e-9,
) -> None:
    """Assert that rows match in any order, comparing floats within a relative or absolute ``tolerance``."""
    actual_rows = sorted(
        map(tuple, actual.collect() if isinstance(actual, DataFrame) else actual),
        key=_sort_key,
    )
    expected_rows = sorted(map(tuple, expected), key=_sort_key)
    for left, right in zip(actual_rows, expected_rows):
        assert all(
            _is_close(a, b, tolerance) for a, b in zip(left, right, strict=True)
        ), f"{left} != {right}"
    assert len(actual_rows) == len(expected_rows)


def _sort_key(row: tuple) -> tuple:
    exact_values = [repr(value) for value in row if not isinstance(value, float)]
    return exact_values, [round(value, 6) for value in row if isinstance(value, float)]


def _is_close(a: object, b: object, tolerance: float) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=tolerance, abs_tol=tolerance)
    return a == b


def get_all_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return all built-in query functions, keyed by name."""
    packages = (
        module.name
        for module in pkgutil.iter_modules(queries.__path__, f"{queries.__name__}.")
        if module.ispkg
    )
    return {
        name: function
        for package in packages
        for name, function in inspect.getmembers(
            importlib.import_module(package), inspect.isfunction
        )
        if function.__module__ == package and not name.startswith("_")
    }


def has_sql(query_name: str) -> bool:
    """Return whether the query has a reference SQL file."""
    return any(Path(queries.__file__).parent.glob(f"*/{query_name}.sql"))


def get_physical_plan(df: DataFrame) -> str:
    """Return the formatted physical plan of ``df``."""
    with redirect_stdout(io.StringIO()) as output:
        df.explain("formatted")
    return output.getvalue()


@contextmanager
def executed_plans(spark: SparkSession) -> Iterator[list[str]]:
    """Yield a list populated on exit with the physical plan of every action, write and micro-batch in the block."""
    status_store = spark._jsparkSession.sharedState().statusStore()

    def run_marker_query() -> int:
        spark.range(0).collect()
        spark.sparkContext._jsc.sc().listenerBus().waitUntilEmpty()
        return status_store.executionsList().last().executionId()

    plans: list[str] = []
    start_id = run_marker_query()
    yield plans
    executions = map(status_store.execution, range(start_id + 1, run_marker_query()))
    plans += [
        execution.get().physicalPlanDescription()
        for execution in executions
        if execution.isDefined()
    ]
    assert plans


def find_plan_nodes(plans: Iterable[str], pattern: str) -> set[str]:
    """Return the node names in ``plans`` that match the regex ``pattern``."""
    nodes = {
        node
        for plan in plans
        for node in re.findall(r"^\(\d+\) (\w+)", plan, re.MULTILINE)
    }
    assert nodes
    return {node for node in nodes if re.search(pattern, node)}


def assert_no_cross_join(plans: Iterable[str]) -> None:
    """Assert that no plan contains a Cartesian product or nested loop join."""
    assert not find_plan_nodes(plans, "CartesianProduct|NestedLoopJoin")


def assert_no_python_execution(plans: Iterable[str]) -> None:
    """Assert that no plan sends rows to a Python worker."""
    assert not find_plan_nodes(plans, "Python|Pandas|Arrow")


class Stopped(Exception):
    """Raised to simulate a killed job."""


def fail_before_commit(table_name: str) -> AbstractContextManager:
    """Fail any job that writes ``table_name`` after its data is written but before the write is committed."""
    original_publish = Files.publish_text

    def publish_or_fail(fs: Files, path: str, text: str) -> None:
        if f"/{table_name}/" in path:
            raise Stopped(path)
        original_publish(fs, path, text)

    return patch.object(Files, "publish_text", publish_or_fail)
