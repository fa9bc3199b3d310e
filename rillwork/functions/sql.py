"""Helpers for safely embedding identifiers and values in SQL strings."""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql.types import DataType, StructType


def literal(text: str) -> str:
    """Build a SQL string literal, escaping `${` to prevent Spark variable substitution."""
    return (
        "'" + text.replace("\\", "\\\\").replace("'", "\\'").replace("${", "$\\{") + "'"
    )


def quoted(name: str) -> str:
    """Quote a column or field name that may contain special characters."""
    return "`" + name.replace("`", "``") + "`"


def in_list(value: str, choices: Iterable[str]) -> str:
    literals = ", ".join(map(literal, choices))
    return f"{value} IN ({literals})" if literals else "false"


def in_ranges(
    value: str, ranges: Iterable[tuple[int, int]], literal_format: str = "{}L"
) -> str:
    """Build a predicate that checks whether `value` falls in any of the inclusive ranges.

    The predicate is a binary search tree of comparisons that can be pushed down to scans.
    `literal_format` renders a range bound as a SQL literal.
    """
    merged: list[list[int]] = []
    for low, high in sorted(ranges):
        if merged and low <= merged[-1][1]:
            merged[-1][1] = max(merged[-1][1], high)
        else:
            merged.append([low, high])

    def build_tree(intervals: list[list[int]]) -> str:
        in_bounds = f"{value} >= {literal_format.format(intervals[0][0])} AND {value} <= {literal_format.format(intervals[-1][1])}"
        mid = len(intervals) // 2
        return (
            f"{in_bounds} AND ({build_tree(intervals[:mid])} OR {build_tree(intervals[mid:])})"
            if mid
            else in_bounds
        )

    return f"({build_tree(merged)})" if merged else "false"


def struct(fields: Mapping[str, str]) -> str:
    pairs = ", ".join(f"{literal(name)}, {value}" for name, value in fields.items())
    return f"named_struct({pairs})"


def case_when(value: str, branches: Mapping[str, str], otherwise: str = "NULL") -> str:
    """Build a CASE expression that maps the string `value` to its expression in `branches`."""
    cases = " ".join(
        f"WHEN {literal(text)} THEN {result}" for text, result in branches.items()
    )
    return f"CASE {value} {cases} ELSE {otherwise} END" if cases else otherwise


def let(name: str, value: str, body: str) -> str:
    """Evaluate `value` once and bind it to `name` within `body`."""
    return f"transform(array({value}), {name} -> {body})[0]"


def type_sql(data_type: DataType) -> str:
    """Render a data type as DDL for `CAST`, with field names quoted."""
    if not isinstance(data_type, StructType):
        return data_type.simpleString()
    fields = ", ".join(
        f"{quoted(field.name)}: {type_sql(field.dataType)}" for field in data_type
    )
    return f"struct<{fields}>"
