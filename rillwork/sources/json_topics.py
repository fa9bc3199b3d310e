"""Parse and validate JSON topic records into typed rows."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame

from rillwork.domain import Entity
from rillwork.functions.casts import strict_cast
from rillwork.functions.json_text import (
    get_case_insensitive,
    as_text,
    to_compact_json,
    member_at,
    parse_object,
    as_text_map,
)
from rillwork.functions.sql import case_when, let, literal, in_list, struct
from rillwork.operators.rows import derive, derive_once
from rillwork.sources.topics import subscribe

_STATUS = """CASE WHEN record_value IS NULL THEN 'tombstone'
    WHEN fields IS NULL THEN 'rejected' ELSE 'ok' END"""


def parse_json_fields(records: DataFrame) -> DataFrame:
    """Add `status` and `fields`, a map of each top-level field to its string value.

    `status` is `tombstone` for a null value, `rejected` for a malformed one, and `ok` otherwise.
    """
    return derive(
        derive_once(records, fields=as_text_map(parse_object("record_value"))),
        status=_STATUS,
    )


def field(name: str, type_name: str = "string", fields: str = "fields") -> str:
    """Return SQL for a field's typed value, which is null if missing, null or not castable."""
    return strict_cast(f"{fields}[{literal(name)}]", type_name)


def read_json(
    records: DataFrame, columns: Mapping[str, str], ignore_case: bool = False
) -> DataFrame:
    """Add `status` and the typed `columns`, given as name to type. Other fields are ignored."""
    members = [
        (
            get_case_insensitive("_object", name)
            if ignore_case
            else member_at("_object", name)
        )
        for name in columns
    ]
    fields_expr = (
        f"IF(_object IS NULL, NULL, array({', '.join(map(as_text, members))}))"
    )
    parsed_df = derive_once(
        records, fields=let("_object", parse_object("record_value"), fields_expr)
    )
    casts = {
        name: strict_cast(f"fields[{i}]", type_name)
        for i, (name, type_name) in enumerate(columns.items())
    }
    return derive(parsed_df, status=_STATUS, **casts).drop("fields")


def clear_raw_unless_rejected(df: DataFrame) -> DataFrame:
    """Null out `record_value` unless the row was rejected, so only the quarantine stores it."""
    return derive(df, record_value="IF(status = 'rejected', record_value, NULL)")


def entity_struct(entity: Entity, fields: str = "fields") -> str:
    """Return SQL for a struct of the entity's typed fields."""
    return struct(
        {spec.name: field(spec.name, spec.type, fields) for spec in entity.fields}
    )


def normalize_json(records: DataFrame, entities: Sequence[Entity]) -> DataFrame:
    """Conform each value to its entity's schema. Keep tombstones and drop malformed records."""
    parsed_df = parse_json_fields(
        subscribe(records, *[entity.name for entity in entities])
    )
    json_expr = case_when(
        "topic",
        {entity.name: to_compact_json(entity_struct(entity)) for entity in entities},
    )
    normalized_df = derive(
        parsed_df, record_value=f"IF(status = 'ok', {json_expr}, NULL)"
    )
    return normalized_df.where("status <> 'rejected'").select(records.columns)


def _rejection_reason(entity: Entity) -> str:
    is_known_field = in_list("_name", [spec.name for spec in entity.fields])
    cast_failures = [
        f"({field(spec.name)} IS NOT NULL AND {field(spec.name, spec.type)} IS NULL)"
        for spec in entity.fields
        if spec.type != "string"
    ]
    enum_violations = [
        f"NOT {in_list(field(spec.name), spec.choices)}"
        for spec in entity.fields
        if spec.choices
    ]
    return f"""CASE WHEN status = 'rejected' THEN 'malformed'
        WHEN exists(map_keys(fields), _name -> NOT {is_known_field}) THEN 'unknown_field'
        WHEN {" OR ".join(["false", *cast_failures])} THEN 'bad_integer'
        WHEN {" OR ".join(["false", *enum_violations])} THEN 'bad_enum' END"""


def validate_entities(records: DataFrame, entities: Sequence[Entity]) -> DataFrame:
    """Validate records against their topic's entity, adding `fields` and `reason` (null if valid)."""
    parsed_df = parse_json_fields(
        subscribe(records, *[entity.name for entity in entities])
    )
    return derive_once(
        parsed_df,
        reason=case_when("topic", {e.name: _rejection_reason(e) for e in entities}),
    )


def read_entity_strict(records: DataFrame, entity: Entity) -> DataFrame:
    """Return the entity's records with a typed `row` (null for tombstones). Fail on invalid ones."""
    error_message = """concat(reason, ' record in topic ', topic,
        ', partition ', partition_no, ', offset ', log_offset)"""
    validated_df = validate_entities(records, [entity])
    valid_df = validated_df.where(
        f"assert_true(reason IS NULL, {error_message}) IS NULL"
    )
    return valid_df.selectExpr(
        *records.columns, f"IF(status = 'ok', {entity_struct(entity)}, NULL) AS row"
    )
