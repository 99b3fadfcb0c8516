"""Helpers to write input tables from Python rows, query them with DuckDB, and compare results."""

from __future__ import annotations

import math
from collections.abc import Iterable, Sequence
from datetime import UTC, datetime
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame

from macropanel.sources.schemas import SCHEMAS

_ARROW_TYPES = {
    "string": pa.string(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "boolean": pa.bool_(),
    "date": pa.date32(),
    "timestamp": pa.timestamp("us", "UTC"),
}


def parse_utc_timestamp(text: str) -> datetime:
    """Parse an ISO 8601 string as a UTC timestamp."""
    return datetime.fromisoformat(text).replace(tzinfo=UTC)


def write_file(path: Path, table: str, rows: Iterable[Sequence]) -> None:
    """Write `rows` to a single Parquet file using the input table's declared schema."""
    column_defs = (column.split() for column in SCHEMAS[table].split(","))
    schema = pa.schema(
        [(name, _ARROW_TYPES[data_type]) for name, data_type, *_ in column_defs]
    )
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        pa.Table.from_pylist(
            [dict(zip(schema.names, row, strict=True)) for row in rows], schema
        ),
        path,
    )


def write_tables(data_dir: Path, **rows_by_table: Iterable[Sequence]) -> str:
    """Write all input tables to `data_dir` and return its path. Unspecified tables are written empty."""
    for table in SCHEMAS:
        write_file(
            data_dir / f"{table}.parquet" / "first.parquet",
            table,
            rows_by_table.get(table, ()),
        )
    return str(data_dir)


def run_sql(statement: str, data_dir: str) -> pa.Table:
    """Run a DuckDB statement against the input tables in `data_dir`."""
    with duckdb.connect(config={"threads": 2}) as connection:
        for table in SCHEMAS:
            path = Path(data_dir, f"{table}.parquet")
            connection.sql(
                f"CREATE VIEW {table} AS FROM '{path / '*.parquet' if path.is_dir() else path}'"
            )
        return pa.table(connection.sql(statement))


def to_sorted_rows(result: DataFrame | pa.Table | Iterable[Sequence]) -> list[tuple]:
    """Return rows as tuples in a deterministic order that tolerates small floating-point errors."""
    if isinstance(result, DataFrame):
        result = result.toArrow()
    if isinstance(result, pa.Table):
        result = zip(*(column.to_pylist() for column in result.columns))
    return sorted(map(tuple, result), key=_sort_key)


def assert_same_rows(actual, expected) -> None:
    """Assert that rows match, including duplicates, ignoring order and floating-point rounding error."""
    actual = to_sorted_rows(actual)
    expected = to_sorted_rows(expected)
    for row, expected_row in zip(actual, expected):
        is_match = row == expected_row or (
            len(row) == len(expected_row) and all(map(_is_close, row, expected_row))
        )
        assert (
            is_match
        ), f"Got {row}, expected {expected_row}; {len(actual)} rows against {len(expected)}."
    assert len(actual) == len(
        expected
    ), f"Got {len(actual)} rows, expected {len(expected)}."


def assert_same_table(actual: pa.Table, expected: pa.Table) -> None:
    """Assert that two tables have the same column names, types and rows."""
    actual_cols, expected_cols = (
        [(f.name, str(f.type).partition("[")[0]) for f in table.schema]
        for table in (actual, expected)
    )
    assert (
        actual_cols == expected_cols
    ), f"Got the columns {actual_cols}, expected {expected_cols}."
    assert_same_rows(actual, expected)


def get_query_plan(df: DataFrame, mode: str = "simple") -> str:
    """Return the output of `df.explain` as a string."""
    return df.sparkSession._jvm.PythonSQLUtils.explainString(
        df._jdf.queryExecution(), mode
    )


def _sort_key(row: tuple) -> tuple:
    exact_key = tuple(
        (0,) if v is None else (1,) if isinstance(v, float) else (2, v) for v in row
    )
    return exact_key, tuple(float(f"{v:.7g}") for v in row if isinstance(v, float))


def _is_close(ours, theirs) -> bool:
    if isinstance(ours, float) and isinstance(theirs, float):
        return math.isclose(ours, theirs, rel_tol=1e-9, abs_tol=1e-9)
    return ours == theirs
