"""Helpers for building columns from SQL expressions."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickloom.functions.text import quoted


def to_select_exprs(exprs: Mapping[str, str]) -> list[str]:
    """Convert named SQL expressions to aliased expression strings for `selectExpr`."""
    return [f"{expr} AS {quoted(name)}" for name, expr in exprs.items()]


def to_agg_columns(exprs: Mapping[str, str]) -> list[Column]:
    """Convert named SQL expressions to aliased columns for `agg`."""
    return [F.expr(expr) for expr in to_select_exprs(exprs)]


def with_formulas(df: DataFrame, exprs: Mapping[str, str]) -> DataFrame:
    """Like `withColumns` for SQL expressions: replace existing columns in place and append new ones."""
    return df.selectExpr(
        *(
            f"{exprs[name]} AS {quoted(name)}" if name in exprs else quoted(name)
            for name in df.columns
        ),
        *to_select_exprs(
            {name: expr for name, expr in exprs.items() if name not in df.columns}
        ),
    )
