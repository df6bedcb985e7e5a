"""Test helpers for comparing results and reading job output."""

from __future__ import annotations

import csv
import json
import math
from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from webgloss.sources.catalog import SCHEMAS


def run_sql(data_dir: str | Path, sql: str) -> tuple[list[str], list[tuple]]:
    """Run a DuckDB query on the Parquet tables in a directory and return (column names, rows)."""
    with duckdb.connect() as conn:
        for table_path in Path(data_dir).glob("*.parquet"):
            file_glob = table_path / "*.parquet" if table_path.is_dir() else table_path
            conn.read_parquet(str(file_glob), union_by_name=True).create_view(
                table_path.stem
            )
        result = conn.execute(sql)
        return [column[0] for column in result.description], result.fetchall()


def _sort_key(row: tuple) -> tuple:
    non_float_values = [repr(value) for value in row if not isinstance(value, float)]
    return non_float_values, [
        f"{value + 0.0:.6e}" if isinstance(value, float) else "" for value in row
    ]


def _values_match(a: object, b: object) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-12) or (
            math.isnan(a) and math.isnan(b)
        )
    return a == b


def assert_rows_equal(
    actual: DataFrame | Iterable[tuple], expected: DataFrame | Iterable[tuple]
) -> None:
    """Assert that both inputs contain the same rows, including duplicates, in any order."""
    actual_rows, expected_rows = (
        sorted(
            map(tuple, data.collect() if isinstance(data, DataFrame) else data),
            key=_sort_key,
        )
        for data in (actual, expected)
    )
    for a, b in zip(actual_rows, expected_rows):
        assert len(a) == len(b) and all(
            map(_values_match, a, b)
        ), f"got {a}, expected {b}"
    assert len(actual_rows) == len(
        expected_rows
    ), f"got {len(actual_rows)} rows, expected {len(expected_rows)}"


def assert_matches_sql(df: DataFrame, data_dir: str | Path, sql: str) -> None:
    expected_columns, expected_rows = run_sql(data_dir, sql)
    assert df.columns == expected_columns
    assert_rows_equal(df, expected_rows)


def write_table(
    data_dir: Path, table_name: str, rows: Iterable[tuple], part: str = "part-0"
) -> None:
    """Write the rows as a Parquet part file of an input table."""
    schema = to_arrow_schema(StructType.fromDDL(SCHEMAS[table_name]))
    table_dir = data_dir / f"{table_name}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    table = pa.Table.from_pylist(
        [dict(zip(schema.names, row, strict=True)) for row in rows], schema
    )
    pq.write_table(table, table_dir / f"{part}.parquet")


def read_csv_rows(csv_dir: Path, delimiter: str = ",") -> list[dict[str, str]]:
    """Read a directory of CSV part files in file name order, using Python's csv module."""
    rows = []
    for path in sorted(csv_dir.glob("part-*.csv")):
        with path.open(encoding="utf-8", newline="") as file:
            rows += csv.DictReader(file, delimiter=delimiter)
    return rows


def read_parquet_column(table_dir: Path, column: str) -> list:
    """Read one column from a directory of Parquet files in file name order."""
    paths = sorted(table_dir.glob("*.parquet"))
    return [
        value
        for path in paths
        for value in pq.ParquetFile(path).read()[column].to_pylist()
    ]


def report(output_dir: Path, name: str) -> dict:
    return json.loads((output_dir / f"{name}.report.json").read_text(encoding="utf-8"))


def get_executed_plan(df: DataFrame) -> str:
    """Run the query and return its final physical plan after adaptive query execution (AQE)."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


@contextmanager
def executed_plans(spark: SparkSession) -> Iterator[list[str]]:
    """Yield a list that is filled on exit with the physical plan of each query run in the block."""

    def list_executions() -> list:
        spark.sparkContext._jsc.sc().listenerBus().waitUntilEmpty()
        executions = spark._jsparkSession.sharedState().statusStore().executionsList()
        return [executions.apply(i) for i in range(executions.size())]

    plans = []
    prior_ids = {execution.executionId() for execution in list_executions()}
    yield plans
    plans += [
        execution.physicalPlanDescription()
        for execution in list_executions()
        if execution.executionId() not in prior_ids
    ]
