"""Projections that conform a DataFrame to an expected schema."""

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from larder.functions.numbers import finite_or_null, parse_integer, parse_number
from larder.functions.sql import quoted
from larder.schema import Columns


def derive_columns(df: DataFrame, **expressions: str) -> DataFrame:
    """Add or replace one column per keyword, each given as a SQL expression."""
    return df.withColumns(
        {name: F.expr(expression) for name, expression in expressions.items()}
    )


def conform_columns(df: DataFrame, schema: Columns) -> DataFrame:
    """Select and cast exactly the columns in ``schema``, in order. Missing columns become typed nulls."""
    existing_columns = set(df.columns)
    return df.selectExpr(
        *(
            f"CAST({name if name in existing_columns else 'NULL'} AS {dtype}) AS {name}"
            for name, dtype in schema.items()
        )
    )


def select_available(df: DataFrame, columns: Iterable[str]) -> DataFrame:
    """Select the requested columns in order, skipping any that do not exist."""
    existing_columns = set(df.columns)
    return df.select(*(quoted(name) for name in columns if name in existing_columns))


def coerce_types(df: DataFrame, schema: Columns) -> DataFrame:
    """Parse string columns as the types in ``schema``. Empty and unparseable values become null."""
    return derive_columns(
        df, **{name: _parsed(quoted(name), dtype) for name, dtype in schema.items()}
    )


def normalize_nulls(df: DataFrame) -> DataFrame:
    """Replace empty strings, NaN and infinity with null."""
    return df.selectExpr(
        *(
            f"{_normalize_null_expr(quoted(name), dtype)} AS {quoted(name)}"
            for name, dtype in df.dtypes
        )
    )


def _parsed(expr: str, dtype: str) -> str:
    if dtype == "double":
        return parse_number(expr)
    if dtype in ("int", "bigint"):
        return parse_integer(expr, dtype)
    return (
        _normalize_null_expr(expr, dtype)
        if dtype == "string"
        else f"try_cast({expr} AS {dtype})"
    )


def _normalize_null_expr(expr: str, dtype: str) -> str:
    if dtype == "string":
        return f"IF({expr} <> '', {expr}, NULL)"
    return finite_or_null(expr) if dtype == "double" else expr
