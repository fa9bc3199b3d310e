"""Parse, route and apply `{operation, clazz, object}` actions that modify the entity tables."""

from __future__ import annotations

from pyspark.sql import DataFrame

from rillwork.domain import DELETE_OPERATIONS, ENTITIES, UPSERT_OPERATIONS
from rillwork.functions.casts import strict_cast
from rillwork.functions.json_text import (
    MEMBER,
    OBJECT,
    as_object,
    as_struct,
    as_text,
    document_as_member,
    as_text_map,
)
from rillwork.functions.sql import let, in_list, struct
from rillwork.operators.entities import ROW_KEYS, table_column_exprs
from rillwork.operators.joins import lookup_join
from rillwork.operators.keyed import latest_by_key
from rillwork.operators.rows import aggregate, derive, union_all, expand_struct


def parse_actions(records: DataFrame, with_json: bool = False) -> DataFrame:
    """Parse actions, adding operation, table_name, id, is_deleted, `object` and `status`.

    `object` is a map of strings. `status` is `ok` for a known operation on a known class with an
    integer id, `ignored` for an unknown class, and `rejected` otherwise. Records with a null value
    are dropped. `with_json` also adds `object_json`, the object serialized as compact JSON.
    """
    schema = {
        "operation": MEMBER,
        "clazz": MEMBER,
        "object": MEMBER if with_json else OBJECT,
    }
    field_exprs = {
        "operation": as_text("_action.operation"),
        "table_name": as_text("_action.clazz"),
        "object": "_object",
        "id": strict_cast("_object['id']", "bigint"),
    }
    if with_json:
        field_exprs["object_json"] = as_text("_action.object")
    object_expr = as_object("_action.object") if with_json else "_action.object"
    action_expr = let(
        "_action",
        as_struct(document_as_member("record_value"), schema),
        let("_object", as_text_map(object_expr), struct(field_exprs)),
    )
    parsed_df = expand_struct(records.where("record_value IS NOT NULL"), action_expr)
    is_known_class = in_list("table_name", [entity.name for entity in ENTITIES])
    is_known_operation = in_list("operation", UPSERT_OPERATIONS + DELETE_OPERATIONS)
    return derive(
        parsed_df,
        is_deleted=in_list("operation", DELETE_OPERATIONS),
        status=f"""CASE WHEN {is_known_class} AND {is_known_operation} AND id IS NOT NULL THEN 'ok'
            WHEN NOT {is_known_class} THEN 'ignored' ELSE 'rejected' END""",
    )


def actions_to_changes(records: DataFrame) -> DataFrame:
    """Convert actions to upserts and deletes by table_name and id, with `status` ok or rejected."""
    actions_df = parse_actions(records).where("status <> 'ignored'")
    column_exprs = table_column_exprs(
        ENTITIES, "object", spelling=lambda field: field.name
    )
    return actions_df.selectExpr(
        *records.columns, "status", *ROW_KEYS, "is_deleted", *column_exprs
    )


def apply_changes(df: DataFrame, changes: DataFrame) -> DataFrame:
    """Apply upserts and deletes to `df`, using the latest change by `seq` for each table and id."""
    existing_df = derive(df, is_deleted="false")
    versions_df = union_all(
        existing_df, changes.select("seq", "is_deleted", *df.columns)
    )
    latest_df = latest_by_key(
        versions_df, ROW_KEYS, order=f"coalesce(seq, {-(2**63)}L)"
    )
    return latest_df.where("NOT is_deleted").select(df.columns)


def route(records: DataFrame) -> DataFrame:
    """Route each valid action to its entity's topic and emit an unkeyed audit copy.

    The entity record is keyed by id, and is a tombstone for a delete. An invalid action produces
    a single record with `status` set to `rejected`.
    """
    audit_record = "struct(topic, bigint(NULL) AS record_key, record_value)"
    entity_record = """struct(table_name AS topic, id AS record_key,
        IF(is_deleted, NULL, object_json) AS record_value)"""
    return parse_actions(records, with_json=True).selectExpr(
        "seq",
        "partition_no",
        "record_ts",
        "IF(status = 'ok', status, 'rejected') AS status",
        f"inline(IF(status = 'ok', array({entity_record}, {audit_record}), array({audit_record})))",
    )


def find_orphaned_rows(df: DataFrame) -> DataFrame:
    """Find members whose team or address is missing, and addresses whose member is missing."""
    member_address_df = aggregate(
        df.where("table_name <> 'Team'"),
        ["id"],
        has_member="bool_or(table_name = 'Member')",
        has_address="bool_or(table_name = 'Address')",
        team_id="max(team_id)",
    )
    teams_df = df.where("table_name = 'Team'").selectExpr(
        "id AS team_id", "true AS has_team"
    )
    findings_df = lookup_join(
        member_address_df, teams_df, ["team_id"], "left", spread_by="id"
    ).selectExpr(
        "id",
        """stack(3,
            'member_without_team', team_id, has_member AND has_team IS NULL,
            'member_without_address', id, NOT has_address,
            'address_without_member', id, NOT has_member) AS (finding, missing_id, applies)""",
    )
    return findings_df.where("applies").select("finding", "id", "missing_id")
