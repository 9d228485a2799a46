"""Helpers for safely building SQL expression strings."""

from collections.abc import Iterable, Mapping

from pyspark.sql import Column
from pyspark.sql.functions import expr

# The dollar sign is escaped because Spark substitutes ${...} before it parses an expression.
_ESCAPES = {code: f"\\u{code:04x}" for code in (*range(32), *b"\\'$")}


def literal(value: str | int | float | list | None) -> str:
    """Render a value as a SQL literal, escaping strings to prevent SQL injection from data or user input."""
    if value is None:
        return "NULL"
    if isinstance(value, str):
        return f"'{value.translate(_ESCAPES)}'"
    if isinstance(value, list):
        return f"array({', '.join(map(literal, value))})"
    if isinstance(value, float):
        return f"double('{float(value)!r}')"
    return f"{int(value)}L"


def array_literal(values: Iterable, element_type: str) -> str:
    """Render an array literal that keeps its element type even when empty."""
    return f"CAST({literal(list(values))} AS array<{element_type}>)"


def is_in(expression: str, values: Iterable) -> str:
    """Build an ``IN`` predicate over literal values, or ``false`` if there are none."""
    literals = ", ".join(map(literal, values))
    return f"({expression} IN ({literals}))" if literals else "false"


def case_when(branches: Mapping[str, str], otherwise: str = "NULL") -> str:
    """Build a ``CASE`` expression from a mapping of conditions to results. The first match wins."""
    when_clauses = " ".join(
        f"WHEN {condition} THEN {result}" for condition, result in branches.items()
    )
    return f"CASE {when_clauses} ELSE {otherwise} END" if when_clauses else otherwise


def let(name: str, value: str, body: str) -> str:
    """Evaluate ``value`` once and bind it to ``name`` inside ``body``."""
    return f"transform(array({value}), {name} -> {body})[0]"


def quoted(name: str) -> str:
    """Quote a column name that may contain dots, spaces or backticks."""
    return "`" + name.replace("`", "``") + "`"


def aliased_columns(**expressions: str) -> list[Column]:
    """Build columns for ``select`` or ``agg``, aliasing each expression to its keyword."""
    return [
        expr(f"{expression} AS {quoted(name)}")
        for name, expression in expressions.items()
    ]
