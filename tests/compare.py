"""Helpers for comparing Spark results with DuckDB reference results and with each other."""

import math
from collections.abc import Iterable, Sequence

import duckdb
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame

from tillsight.plans.definitions import load_sql_definitions
from tillsight.schemas import TABLES

DEFINITIONS = load_sql_definitions()


def run_sql(data_dir: str, query: str) -> pa.Table:
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for name in TABLES:
            connection.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
        return connection.sql(query).to_arrow_table()


def run_reference_sql(job: str, data_dir: str, key: str) -> pd.DataFrame:
    """Run a job's reference SQL and return the result indexed and sorted by ``key``."""
    return run_sql(data_dir, DEFINITIONS[job]).to_pandas().set_index(key).sort_index()


def to_indexed_pandas(df: DataFrame, key: str) -> pd.DataFrame:
    return df.toArrow().to_pandas().set_index(key, verify_integrity=True).sort_index()


def _to_arrow(table: pa.Table | DataFrame) -> pa.Table:
    return table if isinstance(table, pa.Table) else table.toArrow()


def to_tuples(table: pa.Table | DataFrame) -> list[tuple]:
    return list(zip(*(column.to_pylist() for column in _to_arrow(table).columns)))


def _sort_rows(rows: Iterable[Sequence]) -> list[Sequence]:
    def sort_key(row: Sequence) -> tuple:
        non_floats = [repr(value) for value in row if not isinstance(value, float)]
        return non_floats, [value for value in row if isinstance(value, float)]

    return sorted(rows, key=sort_key)


def _values_equal(left, right) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-11, abs_tol=1e-9)
    return left == right


def assert_same_rows(actual: Iterable[Sequence], expected: Iterable[Sequence]) -> None:
    """Assert that the rows match, ignoring order. Doubles are compared with a tolerance far below one cent."""
    actual, expected = _sort_rows(actual), _sort_rows(expected)
    mismatches = [
        (left, right)
        for left, right in zip(actual, expected)
        if not all(map(_values_equal, left, right))
    ]
    assert (
        not mismatches
    ), f"{len(mismatches)} rows differ, the first being {mismatches[0]}"
    assert len(actual) == len(expected)


def assert_matches_definition(
    result: pa.Table | DataFrame, job: str, data_dir: str
) -> None:
    """Assert that the column names, types and rows match the output of the job's reference SQL."""
    actual = _to_arrow(result)
    expected = run_sql(data_dir, DEFINITIONS[job])
    assert (actual.schema.names, actual.schema.types) == (
        expected.schema.names,
        expected.schema.types,
    )
    assert_same_rows(to_tuples(actual), to_tuples(expected))
