"""DuckDB SQL reference queries for the jobs that read and write JSON with schemas."""

from rillwork.plans.shared_sql import (
    EVENTS,
    as_integer,
    documents,
    from_millis,
    json_integer,
    json_object,
    text,
)

_FIELD_TEXT = "json_extract_string(event, '/' || json_extract_string(f, '$.field'))"


def _declared(name: str, value_expr: str) -> str:
    return f"CASE WHEN status = 'ok' AND '{name}' IN declared THEN {value_expr} END AS {name}"


SCHEMA_ENVELOPE_READ = f"""
    WITH {EVENTS},
    judged AS (
        SELECT *, {text("doc", "schema.fields[*].field")} AS declared, CASE
            WHEN is_tombstone THEN 'tombstone'
            WHEN wrapped AND event IS NOT NULL AND {text("doc", "schema.type")} = 'struct'
                AND len(list_filter(json_extract(doc, '$.schema.fields[*]'),
                    lambda f: {text("f", "optional")} = 'false' AND IF(
                        {text("f", "type")} = 'int64',
                        {as_integer(_FIELD_TEXT)} IS NULL, {_FIELD_TEXT} IS NULL))) = 0
                THEN 'ok' ELSE 'rejected' END AS status
        FROM opened WHERE topic = 'mysql-application')
    SELECT seq, status, {_declared("id", json_integer("event", "id"))},
        {_declared("name", text("event", "name"))},
        {_declared("team_email", text("event", "team_email"))},
        {_declared("last_modified", from_millis(json_integer("event", "last_modified")))},
        {_declared("active", f"TRY_CAST({text('event', 'active')} AS BOOLEAN)")},
        {_declared("budget", f"TRY_CAST({text('event', 'budget')} AS DOUBLE)")}
    FROM judged"""

TEAM_CHANGES_TYPED = f"""
    WITH {EVENTS},
    judged AS (
        SELECT *, wrapped AND op IS NOT NULL AND json_type(event, '$.source') = 'OBJECT' AS sound
        FROM events WHERE topic = 'dbserver1.mydb.team')
    SELECT seq, CASE WHEN is_tombstone THEN 'tombstone' WHEN sound THEN 'ok' ELSE 'rejected' END
            AS status,
        {json_integer(json_object("record_key"), "payload.id")} AS key_id, op,
        {json_integer("new", "id")} AS id, {text("new", "name")} AS name,
        {from_millis(json_integer("new", "last_modified"))} AS last_modified,
        {text("new", "motto")} AS motto
    FROM (SELECT * REPLACE (IF(sound, op, NULL) AS op, IF(sound, new, NULL) AS new) FROM judged)"""

_ID_FIELD = '{"type":"int64","optional":false,"field":"id"}'
_KEY_SCHEMA = f'{{"type":"struct","fields":[{_ID_FIELD}],"optional":false,"name":"application.Key"}}'
_VALUE_SCHEMA = (
    f'{{"type":"struct","fields":[{_ID_FIELD},'
    '{"type":"string","optional":false,"field":"name"},'
    '{"type":"string","optional":false,"field":"team_email"},'
    '{"type":"int64","optional":false,"name":"org.apache.kafka.connect.data.Timestamp",'
    '"version":1,"field":"last_modified"}],"optional":false,"name":"application"}'
)

SCHEMA_ENVELOPE_WRITE = f"""
    SELECT seq, '{{"schema":{_KEY_SCHEMA},"payload":{{"id":' || id || '}}}}' AS record_key,
        IF(write_kind = 'delete', '{{"schema":null,"payload":null}}',
            '{{"schema":{_VALUE_SCHEMA},"payload":' || json_object(
                'id', id, 'name', name, 'team_email', team_email,
                'last_modified', epoch_us(last_modified) // 1000) || '}}') AS record_value
    FROM application_writes WHERE db_name = 'mydb'"""


def _unwrap_optional(path: str) -> str:
    """Build SQL that extracts an optional value from its single-field Avro union wrapper."""
    union_values = f"json_extract(doc, '$.{path}.*')"
    return f"CASE WHEN len({union_values}) = 1 THEN {union_values}[1] END"


def _optional_text(path: str) -> str:
    return f"json_extract_string({_unwrap_optional(path)}, '$')"


AVRO_DUMP_INGEST = f"""
    SELECT seq, {text("doc", "op")} AS op, {as_integer(_optional_text("ts_ms"))} AS ts_ms,
        {_optional_text("source.db")} AS source_db,
        {_optional_text("source.table")} AS source_table,
        TRY_CAST({_optional_text("source.snapshot")} AS BOOLEAN) AS is_snapshot,
        {as_integer(_optional_text("source.thread"))} AS thread,
        {json_integer("doc", "source.pos")} AS pos,
        {json_integer("old", "id")} AS before_id, {text("old", "name")} AS before_name,
        {json_integer("new", "id")} AS after_id, {text("new", "name")} AS after_name,
        {text("new", "email")} AS after_email,
        {from_millis(json_integer("new", "last_modified"))} AS after_modified
    FROM (SELECT *, {_unwrap_optional("before")} AS old, {_unwrap_optional("after")} AS new
        FROM {documents("change_records", "topic = 'team-dump'")} WHERE doc IS NOT NULL)"""
