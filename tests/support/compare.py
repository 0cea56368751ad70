"""Helpers for comparing results as plain Python rows."""

from collections import defaultdict
from collections.abc import Iterable
from functools import cache
from operator import itemgetter
from pathlib import Path

import duckdb
import pyarrow as pa
import pytest
from pyspark.sql import DataFrame


def collect_arrow_table(df: DataFrame) -> pa.Table:
    """Collect a DataFrame as an Arrow table, with timestamps cast to naive UTC."""
    table = df.toArrow()
    naive_type = pa.timestamp("us")
    fields = (
        f.with_type(naive_type) if pa.types.is_timestamp(f.type) else f
        for f in table.schema
    )
    return table.cast(pa.schema(fields))


def collect_rows(df: DataFrame) -> list[dict]:
    return collect_arrow_table(df).to_pylist()


@cache
def query(archive: Path, sql: str) -> pa.Table:
    """Run a DuckDB SQL query against an archive's tables."""
    with duckdb.connect() as connection:
        for path in archive.glob("*.parquet"):
            connection.read_parquet(str(path)).create_view(path.stem)
        return connection.sql(sql).to_arrow_table()


def assert_same_rows(actual: Iterable[dict], expected: Iterable[dict]) -> None:
    """Assert that the rows match in any order, comparing floats with a small tolerance."""

    def sort_key(row: dict) -> str:
        return repr(
            [value for _, value in sorted(row.items()) if not isinstance(value, float)]
        )

    actual = sorted(actual, key=sort_key)
    expected = sorted(expected, key=sort_key)
    for actual_row, expected_row in zip(actual, expected, strict=False):
        if actual_row != expected_row:
            approx_row = {
                name: (
                    pytest.approx(value, rel=1e-9, abs=1e-9)
                    if type(value) is float
                    else value
                )
                for name, value in expected_row.items()
            }
            assert actual_row == approx_row, f"{actual_row} is not {expected_row}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"


def assert_same_table(result: DataFrame | pa.Table, expected: pa.Table) -> None:
    """Assert that the column names, column types and rows match."""

    def get_schema(table: pa.Table) -> list[tuple]:
        return [(f.name, getattr(f.type, "value_type", f.type)) for f in table.schema]

    actual = collect_arrow_table(result) if isinstance(result, DataFrame) else result
    assert get_schema(actual) == get_schema(
        expected
    ), f"{get_schema(actual)} is not {get_schema(expected)}"
    assert_same_rows(actual.to_pylist(), expected.to_pylist())


def group_rows(rows: Iterable[dict], *key_columns: str) -> dict[object, list[dict]]:
    groups = defaultdict(list)
    for row in rows:
        groups[itemgetter(*key_columns)(row)].append(row)
    return groups
