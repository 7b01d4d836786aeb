"""Helpers for writing DataFrame expressions as Spark SQL."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr


def quoted(value: str) -> str:
    """Escape and quote a value as a Spark SQL string literal."""
    return (
        "'"
        + value.replace("\\", "\\\\").replace("'", "\\'").replace("${", "$\\{")
        + "'"
    )


def struct_of(columns: Iterable[str]) -> str:
    """Return SQL for a struct of the columns. Structs compare field by field; nulls sort first and compare equal."""
    return f"struct({', '.join(columns)})"


def alias_expressions(**expressions: str) -> list[Column]:
    """Convert ``name="SQL"`` arguments to aliased columns for ``select``, ``groupBy`` or ``agg``."""
    return [
        expr(f"{expression} AS `{name}`") for name, expression in expressions.items()
    ]


def with_sql_columns(rows: DataFrame, /, **expressions: str | Column) -> DataFrame:
    """Add or replace columns. All expressions are evaluated against the input DataFrame's original columns."""
    return rows.withColumns(
        {
            name: expr(value) if isinstance(value, str) else value
            for name, value in expressions.items()
        }
    )


def sum_sales(
    value: str = "total_value", *, where: str | None = None, or_zero: bool = False
) -> str:
    """Return a SQL aggregate that sums either sale amounts or subtotals as ``decimal(22,2)``."""
    sum_expr = f"sum({value}) FILTER (WHERE {where})" if where else f"sum({value})"
    sum_expr = f"cast({sum_expr} AS decimal(22,2))"
    return f"coalesce({sum_expr}, 0)" if or_zero else sum_expr
