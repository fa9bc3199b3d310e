"""Parse CDC events `{before, after, source, op, ts_ms}` from tables with any schema."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from rillwork.domain import Entity
from rillwork.functions.casts import strict_cast
from rillwork.functions.json_text import (
    MEMBER,
    OBJECT,
    Shape,
    as_struct,
    as_text,
    document_as_member,
    is_object,
    struct_has_field,
    parse_object,
    as_text_map,
)
from rillwork.functions.sql import case_when, let, literal, quoted, struct
from rillwork.operators.entities import table_column_exprs
from rillwork.operators.rows import derive, derive_once, expand_struct


def unwrap_envelopes(records: DataFrame) -> DataFrame:
    """Add `is_wrapped`, `is_tombstone` and `content` (the payload if wrapped, else the value)."""
    # Only parse a value as an envelope if it could contain a `payload` key, literal or escaped.
    maybe_envelope = r"""startswith(_document, '{"schema"') OR contains(_document, '"payload"')
        OR contains(_document, '\\u00')"""
    envelope_expr = as_struct("_document", {"schema": {}, "payload": MEMBER})
    is_wrapped = " AND ".join(
        struct_has_field("_document", "_envelope", n) for n in ("schema", "payload")
    )
    is_empty = f"_envelope.payload IS NULL AND {parse_object('record_value')}['schema'] IS NULL"
    payload_expr = f"IF({is_object('_envelope.payload')}, _envelope.payload, NULL)"
    result_struct = f"""IF({is_wrapped},
        struct(true AS is_wrapped, {is_empty} AS is_tombstone, {payload_expr} AS content),
        struct(false AS is_wrapped, _document IS NULL AS is_tombstone, _document AS content))"""
    unwrap_expr = let(
        "_document",
        document_as_member("record_value"),
        let("_envelope", f"IF({maybe_envelope}, {envelope_expr}, NULL)", result_struct),
    )
    return expand_struct(records.drop("is_tombstone"), unwrap_expr)


def parse_events(
    records: DataFrame, rows: Shape | None = None, source: Sequence[str] = ()
) -> DataFrame:
    """Parse wrapped or bare events into the columns below. Unrequested fields are not parsed.

    record_kind: `tombstone`, `malformed` or `event`.
    op, ts_ms, table_name: the operation, capture time and source table.
    before, after: the row images, null unless they are JSON objects. With `rows=OBJECT` each is a
        map from field name to string; any other shape is parsed as in `as_struct`.
    source: a struct with the requested source fields as strings.
    is_object: whether the content is a JSON object.
    is_event: whether that object has the keys op, source and before.
    is_usable: whether it also has a table, a timestamp and the row images its operation requires.
    """
    schema = {
        "before": rows or {},
        "after": rows or {},
        "source": dict.fromkeys(["table", *source], MEMBER),
        "op": MEMBER,
        "ts_ms": MEMBER,
    }
    field_exprs = {
        "is_object": "_event IS NOT NULL",
        "is_event": " AND ".join(
            struct_has_field("content", "_event", name)
            for name in ("op", "source", "before")
        ),
        "op": as_text("_event.op"),
        "ts_ms": let("_text", as_text("_event.ts_ms"), strict_cast("_text", "bigint")),
        "source": struct(
            {n: as_text(f"_event.source.{quoted(n)}") for n in schema["source"]}
        ),
        "before": _row("_event.before", rows),
        "after": _row("_event.after", rows),
    }
    event_expr = let("_event", as_struct("content", schema), struct(field_exprs))
    parsed_df = expand_struct(unwrap_envelopes(records), event_expr)
    has_before = "before IS NOT NULL"
    has_after = "after IS NOT NULL"
    has_row_images = case_when(
        "op",
        {"u": f"{has_before} AND {has_after}", "d": has_before},
        otherwise=has_after,
    )
    classified_df = derive(
        parsed_df,
        record_kind="""CASE WHEN is_tombstone THEN 'tombstone'
            WHEN is_wrapped OR is_object THEN 'event' ELSE 'malformed' END""",
        table_name="source.table",
        is_usable=f"is_event AND source.table IS NOT NULL AND ts_ms IS NOT NULL AND {has_row_images}",
    )
    return classified_df.drop("content")


def _row(expr: str, schema: Shape | None) -> str:
    if schema == MEMBER:
        return f"IF({is_object(expr)}, {expr}, NULL)"
    return as_text_map(expr) if schema == OBJECT else expr


def parse_usable_events(
    records: DataFrame, rows: Shape | None = None, source: Sequence[str] = ()
) -> DataFrame:
    return parse_events(records, rows, source).where("is_usable")


def with_changed_fields(events: DataFrame) -> DataFrame:
    """Add `changed_fields`: the fields of `before`, in order, whose string value differs in `after`.

    `events` must be parsed with `rows=OBJECT`. The list is null if `after` is missing a field of
    `before`, because the two row images are then not comparable.
    """
    is_comparable = """map_keys(before) = map_keys(after)
        OR array_size(array_except(map_keys(before), map_keys(after))) = 0"""
    changed_keys = (
        "map_keys(map_filter(before, (_field, _text) -> NOT _text <=> after[_field]))"
    )
    return derive_once(
        events, changed_fields=f"IF({is_comparable}, {changed_keys}, NULL)"
    )


def with_metric_line(events: DataFrame) -> DataFrame:
    """Add `line`, a line protocol metric tagged with the table, operation, id and changed fields.

    It is null for wrapped or unusable events, and for updates whose row images are not comparable.
    """
    operation = case_when(
        "op", {"u": "'update'", "d": "'delete'"}, otherwise="'insert'"
    )
    tags = f"""concat_ws(',', 'cdc', 'table=' || table_name, 'operation=' || {operation},
        'id=' || IF(op = 'd', before['id'], after['id']),
        IF(op = 'u', transform(changed_fields, _field -> _field || '=updated'), NULL))"""
    change_count = (
        "IF(op = 'u', concat('nbChanges=', array_size(changed_fields), ','), '')"
    )
    line = f"concat({tags}, ' ', {change_count}, 'found=1 ', ts_ms, '000000')"
    return derive_once(
        with_changed_fields(events),
        line=f"IF(is_usable AND NOT is_wrapped, {line}, NULL)",
    )


def flatten_wrapped_events(records: DataFrame, columns: dict[str, str]) -> DataFrame:
    """Flatten wrapped events into `cdc_operation` and the declared columns of `after`.

    Only `after` is read, so the declared columns are null for deletes.
    """
    events_df = parse_events(records, OBJECT).where("is_wrapped AND is_object")
    column_exprs = {
        name: strict_cast(f"after[{literal(name)}]", dtype)
        for name, dtype in columns.items()
    }
    flattened_df = derive(events_df, cdc_operation="op", **column_exprs)
    return flattened_df.select(*records.columns, "cdc_operation", *columns)


def extract_after_state(decoded_df: DataFrame) -> DataFrame:
    """Replace each typed event in `row` with its `after` image.

    Delete events are dropped, leaving only their tombstones. Records whose `status` is not `ok`
    pass through.
    """
    filtered_df = decoded_df.where(
        "status <> 'ok' OR (row.after IS NOT NULL AND NOT row.op <=> 'd')"
    )
    return derive(filtered_df, row="row.after")


def to_replica_changes(records: DataFrame, entities: Sequence[Entity]) -> DataFrame:
    """Convert the entities' CDC records to upserts and deletes by table_name and id, with `status`.

    An update that changes the id also deletes the old row. Records that cannot be applied are
    marked `rejected`. Tombstones are dropped, since they follow a delete event.
    """
    events_df = parse_events(records, OBJECT).where("NOT is_tombstone")
    with_ids_df = derive_once(
        events_df,
        _old_id=strict_cast("before['id']", "bigint"),
        _new_id=strict_cast("after['id']", "bigint"),
    )
    row_id = "IF(op = 'd', _old_id, _new_id)"
    is_valid = f"is_usable AND NOT is_wrapped AND {row_id} IS NOT NULL"
    row_change = f"struct({row_id} AS id, op <=> 'd' AS is_deleted)"
    old_row_delete = "struct(_old_id AS id, true AS is_deleted)"
    is_id_change = f"{is_valid} AND op = 'u' AND _old_id <> _new_id"
    table_expr = case_when(
        "topic", {entity.change_topic: literal(entity.name) for entity in entities}
    )
    return derive(with_ids_df, table_name=table_expr).selectExpr(
        *records.columns,
        f"IF({is_valid}, 'ok', 'rejected') AS status",
        "table_name",
        f"inline(IF({is_id_change}, array({row_change}, {old_row_delete}), array({row_change})))",
        *table_column_exprs(entities, "after", spelling=lambda field: field.in_events),
    )
