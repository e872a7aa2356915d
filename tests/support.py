"""Helpers for comparing query results with each other and with DuckDB."""

import math
from collections.abc import Iterable
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from tillwise.sources.schemas import TABLE_SCHEMAS
from tillwise.sources.tables import get_table_path


def run_duckdb_query(sql: str, data_dir: str) -> pa.Table:
    """Run a SQL query in DuckDB against the input tables in ``data_dir``."""
    with duckdb.connect() as connection:
        for table in TABLE_SCHEMAS:
            path = Path(get_table_path(data_dir, table))
            connection.read_parquet(
                str(path / "*.parquet" if path.is_dir() else path)
            ).create_view(table)
        return pa.table(connection.sql(sql))


def to_sorted_rows(result: DataFrame | pa.Table | Iterable[tuple]) -> list[tuple]:
    """Return the rows as tuples, sorted by a key that is largely insensitive to floating-point error."""
    if isinstance(result, DataFrame):
        result = result.collect()
    elif isinstance(result, pa.Table):
        result = zip(*(column.to_pylist() for column in result.columns))

    def sort_key(row: tuple) -> tuple:
        non_float_key = [
            (value is None, str(value)) for value in row if not isinstance(value, float)
        ]
        return non_float_key, [
            f"{value:.6g}" for value in row if isinstance(value, float)
        ]

    return sorted(map(tuple, result), key=sort_key)


def assert_same_rows(actual, expected) -> None:
    """Assert that both results contain the same rows, ignoring order and comparing floats with a tolerance."""
    if isinstance(actual, pa.Table) and isinstance(expected, pa.Table):
        assert actual.column_names == expected.column_names
    actual = to_sorted_rows(actual)
    expected = to_sorted_rows(expected)
    for got, wanted in zip(actual, expected):
        assert len(got) == len(wanted) and all(
            map(_values_match, got, wanted)
        ), f"{got} instead of {wanted}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"


def max_plan_output_rows(collected_df: DataFrame) -> int:
    """Return the largest output row count of any plan node. The DataFrame must have been collected with AQE off."""

    def max_output_rows(node) -> int:
        metric = node.metrics().get("numOutputRows")
        children = node.children()
        child_maxima = (
            max_output_rows(children.apply(i)) for i in range(children.size())
        )
        return max([metric.get().value() if metric.isDefined() else 0, *child_maxima])

    return max_output_rows(collected_df._jdf.queryExecution().executedPlan())


def _values_match(got, wanted) -> bool:
    if isinstance(got, float) and isinstance(wanted, float):
        return math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-8)
    return got == wanted
