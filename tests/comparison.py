"""Helpers for inspecting Spark results and comparing them with DuckDB results, ignoring row order."""

import io
from contextlib import redirect_stdout
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.dataset as ds
from pyspark.sql import DataFrame, SparkSession

from larder.plans import sql
from larder.sources.tables import create_small_table


def connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-memory DuckDB connection with a view for each table in ``data_dir``."""
    connection = duckdb.connect()
    for path in Path(data_dir).glob("*.parquet"):
        connection.read_parquet(
            str(path / "*.parquet" if path.is_dir() else path)
        ).create_view(path.stem)
    return connection


def run_sql(data_dir: str, statement: str) -> pa.Table:
    """Run a SQL statement in DuckDB against the tables in ``data_dir``."""
    with connect_duckdb(data_dir) as connection:
        return connection.sql(statement).to_arrow_table()


def run_reference_query(name: str, data_dir: str) -> pa.Table:
    """Run one of the library's SQL statements by name in DuckDB."""
    return run_sql(data_dir, sql.build_statement(name))


def evaluate_expression(spark: SparkSession, expression: str, values: list) -> list:
    """Evaluate a SQL expression for each of ``values``, exposed as column ``x``."""
    return [
        row[0]
        for row in create_small_table(spark, x=values).selectExpr(expression).collect()
    ]


def get_physical_plan(df: DataFrame) -> str:
    """Return the formatted physical plan as a string."""
    with redirect_stdout(io.StringIO()) as buffer:
        df.explain("formatted")
    return buffer.getvalue()


def count_candidate_files(table_dir: str, column: str, value: int | str) -> int:
    """Count the Parquet files that footer statistics cannot prune for the filter ``column == value``."""
    fragments = ds.dataset(table_dir).get_fragments()
    return sum(
        bool(fragment.split_by_row_group(ds.field(column) == value))
        for fragment in fragments
    )


def assert_same_rows(
    result: DataFrame | pa.Table, target: DataFrame | pa.Table
) -> None:
    """Assert that schemas and rows match, including duplicates. Doubles are compared to nine digits."""
    tables = [
        table.toArrow() if isinstance(table, DataFrame) else table
        for table in (result, target)
    ]
    with duckdb.connect() as connection:
        relations = [connection.from_arrow(table) for table in tables]
        schemas = [
            list(zip(relation.columns, map(str, relation.types)))
            for relation in relations
        ]
        assert schemas[0] == schemas[1]
        order_by = ", ".join(
            f'"{name}"'
            for name, _ in sorted(schemas[0], key=lambda column: column[1] == "DOUBLE")
        )
        actual, expected = (
            relation.order(order_by).to_arrow_table() for relation in relations
        )
    assert (
        actual.num_rows == expected.num_rows
    ), f"{actual.num_rows} rows in place of {expected.num_rows}"
    for name, dtype in schemas[0]:
        mismatches = _find_mismatched_rows(
            actual[name], expected[name], dtype == "DOUBLE"
        )
        assert (
            not mismatches
        ), f"{name} differs in {len(mismatches)} rows, first: " + " in place of ".join(
            str(table.slice(mismatches[0], 1).to_pylist())
            for table in (actual, expected)
        )


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect ``columns`` (all by default) of a small DataFrame as sorted tuples, nulls first."""
    rows = (df.select(*columns) if columns else df).collect()
    return sorted(
        map(tuple, rows), key=lambda row: [(value is not None, value) for value in row]
    )


def _find_mismatched_rows(
    actual: pa.ChunkedArray, expected: pa.ChunkedArray, approximate: bool
) -> list[int]:
    if approximate:
        is_close = np.isclose(
            actual.to_numpy(),
            expected.to_numpy(),
            rtol=1e-9,
            atol=1e-12,
            equal_nan=True,
        )
        return np.flatnonzero(
            ~is_close | (actual.is_null().to_numpy() != expected.is_null().to_numpy())
        ).tolist()
    if actual.equals(expected):
        return []
    return [
        i
        for i, (a, b) in enumerate(zip(actual.to_pylist(), expected.to_pylist()))
        if a != b
    ]
