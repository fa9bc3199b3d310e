"""SQL helpers for the combined entity schema: table_name, id and the columns of every table."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable, Sequence

from rillwork.domain import Entity, Field
from rillwork.functions.casts import strict_cast
from rillwork.functions.json_text import to_compact_json
from rillwork.functions.sql import case_when, literal, quoted, struct

ROW_KEYS = ("table_name", "id")


def table_column_exprs(
    entities: Sequence[Entity], map_expr: str, spelling: Callable[[Field], str]
) -> list[str]:
    """Build SQL that extracts each non-key column from a string map, based on `table_name`."""
    exprs_by_column = defaultdict(dict)
    for entity in entities:
        for field in entity.fields:
            value_expr = f"{map_expr}[{literal(spelling(field))}]"
            exprs_by_column[field.column][entity.name] = strict_cast(
                value_expr, field.type
            )
    return [
        f"{case_when('table_name', exprs_by_table)} AS {quoted(column)}"
        for column, exprs_by_table in exprs_by_column.items()
        if column not in ROW_KEYS
    ]


def table_row_json(entities: Sequence[Entity]) -> str:
    """Build SQL that serializes a row to JSON with only its own table's columns."""
    structs_by_table = {
        entity.name: struct(
            {field.column: quoted(field.column) for field in entity.fields}
        )
        for entity in entities
    }
    return case_when(
        "table_name",
        {name: to_compact_json(expr) for name, expr in structs_by_table.items()},
    )
