"""Helpers for quoting SQL values and applying expression strings to DataFrames."""

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def literal(text: str) -> str:
    """Quote text as a SQL string literal, also escaping ``${...}`` variable substitution."""
    escaped = text.replace("\\", "\\\\").replace("'", "\\'").replace("$", "\\u0024")
    return f"'{escaped}'"


def numbers(values: Iterable[float]) -> str:
    """Format finite numbers as an array literal of full-precision doubles."""
    return f"array({', '.join(f'{float(value)!r}D' for value in values)})"


def identifier(name: str) -> str:
    """Quote a column name, which may contain dots or spaces."""
    return "`" + name.replace("`", "``") + "`"


def is_in(value: str, choices: Iterable[str]) -> str:
    """Build an ``IN`` predicate for the given strings, or ``false`` if there are none."""
    in_list = ", ".join(literal(choice) for choice in sorted(set(choices)))
    return f"({value} IN ({in_list}))" if in_list else "false"


def to_aliased_columns(**expressions: str) -> list[Column]:
    """Convert ``name=expression`` pairs to columns for ``select``, ``groupBy`` or ``agg``."""
    return [
        F.expr(f"{expr} AS {identifier(name)}") for name, expr in expressions.items()
    ]


def with_columns(df: DataFrame, /, **expressions: str) -> DataFrame:
    """Add or replace columns given as ``name=expression``."""
    return df.withColumns({name: F.expr(expr) for name, expr in expressions.items()})


def with_column_evaluated_once(df: DataFrame, name: str, expression: str) -> DataFrame:
    """Add or replace an expensive column, evaluating it only once per row.

    Spark inlines projected expressions into later filters and lambdas, where they run once per
    reference or once per array element. A column produced by a generator is never inlined.
    """
    return df.withColumn(name, F.expr(f"explode(array({expression}))"))
