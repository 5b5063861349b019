"""Compare results ignoring row order, with a tolerance for floating-point summation order."""

import math

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from ticksieve.sources.capture import CAPTURE_SCHEMAS


def query_duckdb(capture_dir: str, sql: str) -> pa.Table:
    """Run ``sql`` in DuckDB against the capture tables in ``capture_dir``."""
    with duckdb.connect() as connection:
        for name in CAPTURE_SCHEMAS:
            connection.sql(
                f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{capture_dir}/{name}.parquet')"
            )
        return connection.sql(sql).to_arrow_table()


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    actual, expected = (_to_arrow(data) for data in (actual, expected))
    assert actual.column_names == expected.column_names
    assert [_format_type(t) for t in actual.schema.types] == [
        _format_type(t) for t in expected.schema.types
    ]
    assert actual.num_rows == expected.num_rows
    for actual_row, expected_row in zip(_sorted_rows(actual), _sorted_rows(expected)):
        rows_match = actual_row == expected_row or all(
            map(_values_match, actual_row, expected_row)
        )
        assert rows_match, f"{actual.column_names}\n{actual_row}\n{expected_row}"


def _to_arrow(data: DataFrame | pa.Table) -> pa.Table:
    return data if isinstance(data, pa.Table) else data.toArrow()


def _format_type(dtype: pa.DataType) -> str:
    if pa.types.is_timestamp(dtype):
        return "timestamp"
    return (
        f"list<{_format_type(dtype.value_type)}>"
        if pa.types.is_list(dtype)
        else str(dtype)
    )


def _sorted_rows(table: pa.Table) -> list[tuple]:
    """Sort rows by their non-float columns first, so that rounding errors can't misalign them."""
    columns = [
        column.cast(pa.int64()) if pa.types.is_timestamp(column.type) else column
        for column in table.columns
    ]
    float_mask = [pa.types.is_floating(column.type) for column in columns]

    def sort_key(row: tuple) -> tuple:
        non_floats = [value for value, is_float in zip(row, float_mask) if not is_float]
        floats = [
            f"{v:.9e}"
            for v, is_float in zip(row, float_mask)
            if is_float and v is not None
        ]
        return repr(non_floats), floats, [value is None for value in row]

    return sorted(zip(*(column.to_pylist() for column in columns)), key=sort_key)


def _values_match(actual: object, expected: object) -> bool:
    if isinstance(actual, float) and isinstance(expected, float):
        both_nan = math.isnan(actual) and math.isnan(expected)
        return both_nan or math.isclose(actual, expected, rel_tol=1e-9, abs_tol=1e-12)
    return actual == expected
