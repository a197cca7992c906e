"""Order-insensitive result comparison, with a tolerance for floating-point summation order."""

import math
from collections.abc import Iterable, Sequence
from contextlib import redirect_stdout
from datetime import date
from io import StringIO
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from candlemill.sources.dataset import INPUT_SCHEMAS
from candlemill.sources.tables import Table


def run_sql(statement: str, data_dir: str) -> pa.Table:
    """Run a DuckDB statement against the input tables in ``data_dir``."""
    connection = duckdb.connect()
    connection.execute("SET TimeZone = 'UTC'")
    for name in (name for name in INPUT_SCHEMAS if name in statement):
        path = Path(data_dir, f"{name}.parquet")
        files = path / "*.parquet" if path.is_dir() else path
        connection.execute(f"CREATE VIEW {name} AS FROM read_parquet('{files}')")
    return pa.table(connection.sql(statement))


def collect_sorted_rows(
    result: DataFrame | pa.Table | Iterable[Sequence],
) -> list[tuple]:
    """Return rows as sorted tuples. Timestamps are tz-aware, so the host timezone has no effect."""
    if isinstance(result, DataFrame):
        result = result.toArrow()
    if isinstance(result, pa.Table):
        result = zip(*(_cast_to_utc(column).to_pylist() for column in result.columns))
    rows = [tuple(row) for row in result]
    float_indices = {
        i for row in rows for i, value in enumerate(row) if isinstance(value, float)
    }

    def row_sort_key(row: tuple) -> list:
        indices = sorted(range(len(row)), key=float_indices.__contains__)
        return [_sort_key(row[i]) for i in indices]

    return sorted(rows, key=row_sort_key)


def assert_same_rows(
    actual, expected, rel_tol: float = 1e-9, abs_tol: float = 1e-12
) -> None:
    def values_match(a, b) -> bool:
        if isinstance(a, float) and isinstance(b, float | int):
            both_nan = math.isnan(a) and math.isnan(b)
            return both_nan or math.isclose(a, b, rel_tol=rel_tol, abs_tol=abs_tol)
        return a == b

    actual = collect_sorted_rows(actual)
    expected = collect_sorted_rows(expected)
    for actual_row, expected_row in zip(actual, expected):
        rows_match = len(actual_row) == len(expected_row) and all(
            map(values_match, actual_row, expected_row)
        )
        assert (
            rows_match
        ), f"got {actual_row}, expected {expected_row} ({len(actual)} and {len(expected)} rows)"
    extra = actual[len(expected) :]
    missing = expected[len(actual) :]
    assert not extra, f"{len(extra)} unexpected rows, such as {extra[0]}"
    assert not missing, f"{len(missing)} missing rows, such as {missing[0]}"


def assert_matches_sql(
    result: DataFrame | pa.Table, statement: str, data_dir: str
) -> None:
    """Assert that column names, types and rows match the output of the SQL statement."""
    actual = result.toArrow() if isinstance(result, DataFrame) else result
    expected = run_sql(statement, data_dir)
    assert _get_column_types(actual) == _get_column_types(
        expected
    ), f"{_get_column_types(actual)} != {_get_column_types(expected)}"
    assert_same_rows(actual, expected)


def get_query_plan(df: DataFrame, mode: str = "simple") -> str:
    with redirect_stdout(StringIO()) as buffer:
        df.explain(mode)
    return buffer.getvalue()


def list_data_files(table: Table, day: date | None = None) -> set[Path]:
    """Return a table's Parquet files on disk, optionally limited to one date partition."""
    files = Path(table.warehouse.location, table.layout.name).rglob("*.parquet")
    return {file for file in files if day is None or f"={day}/" in str(file)}


def _get_column_types(table: pa.Table) -> list[tuple[str, pa.DataType]]:
    return [(name, _cast_to_utc(table[name]).type) for name in table.column_names]


def _cast_to_utc(column: pa.ChunkedArray) -> pa.ChunkedArray:
    is_tz_aware = pa.types.is_timestamp(column.type) and column.type.tz
    return column.cast(pa.timestamp("us", "UTC")) if is_tz_aware else column


def _sort_key(value) -> tuple:
    if value is None:
        return (0,)
    return (1,) if isinstance(value, float) and math.isnan(value) else (2, value)
