"""DataFrame helpers shared by the other operators."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rillwork.functions.sql import quoted, struct

# A SQL expression string or a Column.
Expression = str | Column


def _to_column(expr: Expression) -> Column:
    return F.expr(expr) if isinstance(expr, str) else expr


def derive(rows: DataFrame, /, **columns: Expression) -> DataFrame:
    """Add or replace columns."""
    return rows.withColumns({name: _to_column(expr) for name, expr in columns.items()})


def derive_once(rows: DataFrame, /, **columns: str) -> DataFrame:
    """Add or replace expensive columns, such as parsed text, evaluating each only once per row.

    Catalyst inlines a projected expression into every filter that it pushes down. Generator
    output is never inlined, and filters on the other columns are still pushed down to the scan.
    """
    expanded = expand_struct(
        rows, struct({f"_new_{name}": expr for name, expr in columns.items()})
    )
    passthrough_columns = [quoted(name) for name in rows.columns if name not in columns]
    return expanded.selectExpr(
        *passthrough_columns,
        *[f"{quoted(f'_new_{n}')} AS {quoted(n)}" for n in columns],
    )


def expand_struct(rows: DataFrame, struct_expr: str) -> DataFrame:
    """Expand an expensive struct into columns, evaluating it once per row as in `derive_once`."""
    return rows.selectExpr("*", f"inline(array({struct_expr}))")


def aggregate(
    rows: DataFrame, keys: Sequence[str], /, **columns: Expression
) -> DataFrame:
    """Group by `keys` and compute the named aggregates."""
    return rows.groupBy(*keys).agg(
        *[_to_column(expr).alias(name) for name, expr in columns.items()]
    )


def union_all(*dfs: DataFrame | None) -> DataFrame:
    """Union DataFrames by column name, skipping None and filling missing columns with null."""
    provided_dfs = [df for df in dfs if df is not None]
    return reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True), provided_dfs
    )


def null_safe_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    """Join on `keys` using null-safe equality, keeping only the left side's key columns."""
    right_aliases = {key: f"_right_{key}" for key in keys}
    condition = " AND ".join(
        f"{quoted(key)} <=> {quoted(alias)}" for key, alias in right_aliases.items()
    )
    return left.join(
        right.withColumnsRenamed(right_aliases), F.expr(condition), how
    ).drop(*right_aliases.values())
