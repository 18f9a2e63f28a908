"""Comparing a job's result with what DuckDB computes from the same tables."""

from collections import Counter
from contextlib import redirect_stdout
from datetime import UTC, datetime
from io import StringIO
from pathlib import Path

import duckdb
import pyarrow as pa


def connect(folder: str | Path) -> duckdb.DuckDBPyConnection:
    """A connection with a view for each table of an export."""
    connection = duckdb.connect()
    connection.execute("SET TimeZone = 'UTC'")
    for path in Path(folder).glob("*.parquet"):
        files = path / "*.parquet" if path.is_dir() else path
        connection.execute(f"CREATE VIEW {path.stem} AS FROM read_parquet('{files}')")
    return connection


def difference(actual: pa.Table, expected: pa.Table) -> str:
    """How two tables differ, apart from row order; empty if they do not."""
    if actual.column_names != expected.column_names:
        return f"columns {actual.column_names}, expected {expected.column_names}"
    for column, stated in zip(actual.schema, expected.schema):
        if not _same_kind(column.type, stated.type):
            return f"{column.name} is a {column.type}, expected a {stated.type}"
    got, wanted = (
        Counter(map(_comparable, table.to_pylist())) for table in (actual, expected)
    )
    if got == wanted:
        return ""
    surplus, missing = (
        sorted(rows.elements(), key=repr) for rows in (got - wanted, wanted - got)
    )
    return f"{len(surplus)} surplus rows {surplus[:2]}, {len(missing)} missing rows {missing[:2]}"


def assert_matches_sql(result, statement: str, folder: str | Path) -> None:
    """Fail unless a DataFrame has exactly the columns and rows of a statement."""
    assert not difference(
        result.toArrow(), connect(folder).sql(statement).to_arrow_table()
    )


def _same_kind(actual: pa.DataType, expected: pa.DataType) -> bool:
    """DuckDB widens sums and has its own precisions, so exact numbers count as one kind."""
    kinds = (
        lambda kind: pa.types.is_integer(kind) or pa.types.is_decimal(kind),
        pa.types.is_floating,
        pa.types.is_boolean,
        pa.types.is_timestamp,
        pa.types.is_date,
        pa.types.is_nested,
    )
    return all(is_kind(actual) == is_kind(expected) for is_kind in kinds)


def _comparable(value):
    if isinstance(value, dict):
        return tuple(map(_comparable, value.values()))
    if isinstance(value, list):
        return tuple(map(_comparable, value))
    if isinstance(value, float):
        return f"{value:.9e}"
    return value.astimezone(UTC).isoformat() if isinstance(value, datetime) else value


def final_plan(result) -> str:
    """The physical plan that a DataFrame ends up running with."""
    result.collect()
    with redirect_stdout(StringIO()) as printed:
        result.explain()
    return printed.getvalue().split("== Initial Plan ==")[0]
