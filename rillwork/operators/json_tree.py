"""Flattening and schema inference for arbitrarily nested JSON documents."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from rillwork.functions.json_text import as_array, as_object, json_type_of, parse_object
from rillwork.functions.sql import literal, struct
from rillwork.operators.rows import aggregate, derive, derive_once

_EMPTY_NODE_ARRAY = "CAST(array() AS array<struct<path: string, member: string>>)"


def explode_members(
    records: DataFrame, members: str, separator: str, enter_arrays: bool = False
) -> DataFrame:
    """Explode JSON into one row per nested value, with its `path`, `member` and `kind`.

    `members` is `record_value` parsed with `with_kinds=True`. Each document is traversed
    breadth-first within its own row, so any depth is handled in a single pass over the data.
    """

    def node_struct(path: str, member: str) -> str:
        return struct({"path": path, "member": member})

    def child_path(segment: str) -> str:
        return f"concat(_node.path, {literal(separator)}, {segment})"

    entries = f"map_entries({as_object('_node.member')})"
    child_exprs = [
        f"transform({entries}, _e -> {node_struct(child_path('_e.key'), '_e.value')})"
    ]
    if enter_arrays:
        items = as_array("_node.member")
        child_exprs.append(
            f"transform({items}, (_item, _i) -> {node_struct(child_path('_i'), '_item')})"
        )
    children = f"coalesce({', '.join(child_exprs)}, {_EMPTY_NODE_ARRAY})"

    root_nodes = (
        f"transform(map_entries({members}), _e -> {node_struct('_e.key', '_e.value')})"
    )
    next_state = struct(
        {
            "above": "concat(_walk.above, _walk.level)",
            "level": f"flatten(transform(_walk.level, _node -> {children}))",
        }
    )
    without_open_brackets = "replace(replace(record_value, '{', ''), '[', '')"
    depth_upper_bound = (
        f"octet_length(record_value) - octet_length({without_open_brackets})"
    )
    nodes = f"""aggregate(
        array_repeat(0, {depth_upper_bound} - 1),
        {struct({"above": _EMPTY_NODE_ARRAY, "level": root_nodes})},
        (_walk, _step) -> IF(size(_walk.level) = 0, _walk, {next_state}),
        _walk -> concat(_walk.above, _walk.level))"""
    return derive(
        records.selectExpr("*", f"inline({nodes})"), kind=json_type_of("member")
    )


def discover_schema(
    records: DataFrame, group_by: Sequence[str] = ("topic",)
) -> DataFrame:
    """Infer the dotted path, type and frequency of every JSON field in each group."""
    parsed = derive_once(records, _object=parse_object("record_value", with_kinds=True))
    type_counts = aggregate(
        explode_members(parsed, "_object", "."),
        [*group_by, "path", "kind"],
        n="count(*)",
    )
    return aggregate(
        type_counts,
        [*group_by, "path"],
        field_type="""CASE WHEN min(kind) = max(kind) THEN min(kind)
            WHEN bool_and(kind IN ('bigint', 'double')) THEN 'double' ELSE 'string' END""",
        present_count="sum(n)",
        null_count="sum(IF(kind IS NULL, n, 0))",
    )
