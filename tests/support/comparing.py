"""Helpers for comparing results as multisets of rows and querying Parquet tables with DuckDB."""

import math
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame


def run_sql(sql: str, data_dir) -> pa.Table:
    """Run ``sql`` with each ``<name>.parquet`` file or directory in ``data_dir`` as a view."""
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for path in Path(data_dir).glob("*.parquet"):
            if path.stem in sql:
                files = path / "*.parquet" if path.is_dir() else path
                connection.execute(
                    f"CREATE VIEW {path.stem} AS FROM read_parquet('{files}')"
                )
        return connection.sql(sql).to_arrow_table()


def collect_sorted_rows(result: DataFrame | pa.Table, *columns: str) -> list[tuple]:
    """Return rows as tuples sorted nulls first, with timezone-aware timestamps in UTC."""
    table = _to_arrow(result)
    column_values = (_values(table[name]) for name in columns or table.column_names)
    return sorted(zip(*column_values), key=_sort_key)


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that column names, types and rows match. Doubles are compared with a tolerance."""
    actual, expected = _to_arrow(actual), _to_arrow(expected)
    assert _normalize_schema(actual) == _normalize_schema(expected), (
        _normalize_schema(actual),
        _normalize_schema(expected),
    )
    assert actual.num_rows == expected.num_rows, (actual.num_rows, expected.num_rows)
    sort_columns = sorted(
        actual.column_names, key=lambda name: actual[name].type == pa.float64()
    )
    for actual_row, expected_row in zip(
        collect_sorted_rows(actual, *sort_columns),
        collect_sorted_rows(expected, *sort_columns),
    ):
        assert actual_row == expected_row or all(
            map(_is_close, actual_row, expected_row)
        ), (sort_columns, actual_row, expected_row)


def assert_has_rows(actual: DataFrame, expected: list[dict]) -> None:
    """Assert that ``actual`` has exactly the ``expected`` rows, ignoring keys not in its schema."""
    assert expected
    table = _to_arrow(actual)
    rows = [{name: row[name] for name in table.column_names} for row in expected]
    assert_same_rows(table, pa.Table.from_pylist(rows, table.schema))


def _to_arrow(result: DataFrame | pa.Table) -> pa.Table:
    return result.toArrow() if isinstance(result, DataFrame) else result


def _is_tz_timestamp(data_type: pa.DataType) -> bool:
    return pa.types.is_timestamp(data_type) and data_type.tz is not None


def _values(column: pa.ChunkedArray) -> list:
    if _is_tz_timestamp(column.type):
        column = column.cast(pa.timestamp("us", "UTC"))
    return column.to_pylist()


def _normalize_schema(table: pa.Table) -> list[tuple[str, str]]:
    return [
        (field.name, "instant" if _is_tz_timestamp(field.type) else str(field.type))
        for field in table.schema
    ]


def _sort_key(row: tuple) -> tuple:
    return tuple((value is not None, value) for value in row)


def _is_close(got, wanted) -> bool:
    if isinstance(got, float) and isinstance(wanted, float):
        return math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-12)
    return got == wanted
