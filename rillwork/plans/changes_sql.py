"""DuckDB reference queries for the expected output of the CDC topic jobs."""

from rillwork.plans.shared_sql import (
    DUMP,
    EVENTS,
    bucket,
    from_millis,
    json_integer,
    qualify_latest_by_seq,
    table_columns,
    text,
)

_UNWRAPPED_ENTITY_EVENTS = """events WHERE usable AND NOT wrapped
    AND topic IN ('dbserver1.mydb.Team', 'dbserver1.mydb.Member', 'dbserver1.mydb.Address')"""
_OLD_ID = json_integer("old", "id")
_NEW_ID = json_integer("new", "id")

CHANGE_OUTLINE = f"""
    WITH {EVENTS}
    SELECT seq, topic,
        CASE WHEN is_tombstone THEN 'tombstone' WHEN doc IS NULL THEN 'malformed' ELSE 'event' END
            AS record_kind,
        ts_ms AS time_ms, op, table_name
    FROM events WHERE starts_with(topic, 'dbserver1.')"""

CHANGE_FLATTEN = f"""
    WITH {EVENTS}
    SELECT *, id IS NOT NULL AND seq = max(seq) OVER (PARTITION BY id) AS is_current
    FROM (
        SELECT seq, epoch_us(record_ts) // 1000 AS rowtime, ({_NEW_ID})::VARCHAR AS rowkey,
            op AS cdc_operation, {_NEW_ID} AS id, {text("new", "name")} AS name,
            {json_integer("new", "team_id")} AS team_id
        FROM events WHERE topic = 'dbserver1.mydb.member' AND wrapped AND event IS NOT NULL)"""

CHANGE_FIELD_DIFF = f"""
    WITH {EVENTS}
    SELECT seq, table_name, changed AS changed_fields, len(changed)::INT AS change_count
    FROM server_events WHERE op = 'u'"""

CHANGE_METRIC_LINES = f"""
    WITH {EVENTS}
    SELECT seq, record_key, concat(
        'cdc,table=', table_name,
        ',operation=', CASE op WHEN 'u' THEN 'update' WHEN 'd' THEN 'delete' ELSE 'insert' END,
        ',id=' || {text("IF(op = 'd', old, new)", "id")},
        CASE WHEN op = 'u' THEN
            concat(array_to_string(list_transform(changed, lambda f: ',' || f || '=updated'), ''),
                ' nbChanges=', len(changed), ',')
            ELSE ' ' END,
        'found=1 ', ts_ms, '000000') AS line
    FROM {_UNWRAPPED_ENTITY_EVENTS} AND (op IS DISTINCT FROM 'u' OR changed IS NOT NULL)"""

CHANGE_REPLICA_MERGE = f"""
    WITH {EVENTS}, {DUMP},
    applied AS (
        SELECT * REPLACE (split_part(topic, '.', 3) AS table_name),
            {_OLD_ID} AS old_id, {_NEW_ID} AS new_id
        FROM {_UNWRAPPED_ENTITY_EVENTS}),
    versions AS (
        SELECT *, -1::BIGINT AS seq, false AS gone FROM dump
        UNION ALL BY NAME
        SELECT seq, false AS gone, table_name, new_id AS id,
            {table_columns("firstName", "lastName")}
        FROM applied WHERE op IS DISTINCT FROM 'd' AND new_id IS NOT NULL
        UNION ALL BY NAME
        SELECT seq, true AS gone, table_name, old_id AS id
        FROM applied WHERE op = 'd' OR (op = 'u' AND old_id <> new_id))
    SELECT * EXCLUDE (seq, gone) FROM (SELECT * FROM versions {qualify_latest_by_seq("table_name", "id")})
    WHERE NOT gone"""

MEMBER_VERSION_HISTORY = f"""
    WITH {EVENTS},
    steps AS (
        SELECT *, lead(ts_ms) OVER later AS next_ms, lead(op) OVER later AS next_op
        FROM (SELECT *, IF(op = 'd', {_OLD_ID}, {_NEW_ID}) AS id FROM server_events
            WHERE wrapped AND topic = 'dbserver1.mydb.member')
        WHERE id IS NOT NULL WINDOW later AS (PARTITION BY id ORDER BY seq))
    SELECT seq, id, row_number() OVER (PARTITION BY id ORDER BY seq) AS version_no,
        {text("new", "name")} AS name, {json_integer("new", "team_id")} AS team_id,
        {from_millis("ts_ms")} AS valid_from, {from_millis("next_ms")} AS valid_to,
        CASE WHEN next_op = 'd' THEN 'deleted' WHEN next_ms IS NOT NULL THEN 'replaced' END
            AS end_reason
    FROM steps WHERE op IS DISTINCT FROM 'd'"""

CHANGE_REDELIVERY_REMOVAL = f"""
    WITH {EVENTS}
    SELECT seq, topic, record_key, record_value FROM server_events
    QUALIFY seq = min(seq) OVER (PARTITION BY topic, record_key, op,
        {text("event", "source.server_id")}, {text("event", "source.file")},
        {text("event", "source.pos")}, {text("event", "source.row")})"""

CHANGE_CHAIN_AUDIT = f"""
    WITH {EVENTS},
    steps AS (
        SELECT *, lag(seq) OVER chain AS previous_seq, lag(new) OVER chain AS known,
            lag(op) OVER chain IS NOT DISTINCT FROM 'd' AS was_deleted
        FROM server_events WHERE record_key IS NOT NULL
        WINDOW chain AS (PARTITION BY topic, record_key ORDER BY seq))
    SELECT * FROM (
        SELECT seq, previous_seq, topic, record_key, CASE
            WHEN coalesce(op, 'c') NOT IN ('u', 'd') THEN IF(was_deleted, NULL, 'insert_over_row')
            WHEN was_deleted THEN 'change_without_row'
            WHEN len(list_filter(list_intersect(json_keys(old), json_keys(known)),
                lambda f: json_extract_string(old, '/' || f)
                    IS DISTINCT FROM json_extract_string(known, '/' || f))) > 0
                THEN 'before_mismatch' END AS finding
        FROM steps WHERE previous_seq IS NOT NULL)
    WHERE finding IS NOT NULL"""

ROW_ID_LINEAGE = f"""
    WITH RECURSIVE {EVENTS},
    steps AS (
        SELECT * FROM (SELECT seq, topic, {_OLD_ID} AS old_id, {_NEW_ID} AS new_id
            FROM server_events WHERE op = 'u')
        WHERE old_id <> new_id),
    linked AS (
        SELECT *, (SELECT min(later.seq) FROM steps later WHERE later.topic = step.topic
            AND later.old_id = step.new_id AND later.seq > step.seq) AS next_seq
        FROM steps step),
    chains AS (
        SELECT *, new_id AS final_id, 1::BIGINT AS hops FROM linked
        UNION ALL
        SELECT c.seq, c.topic, c.old_id, c.new_id, n.next_seq, n.new_id, c.hops + 1
        FROM chains c JOIN linked n ON n.seq = c.next_seq)
    SELECT * EXCLUDE (next_seq) FROM chains WHERE next_seq IS NULL"""

# The exact delays behind the approximate percentiles, sorted in ascending order.
CAPTURE_DELAYS = f"""
    WITH {EVENTS}
    SELECT topic, {bucket("record_ts", 3600)} AS bucket_start,
        list_sort(list(ts_ms - 1000 * ts_sec)) AS delays
    FROM (SELECT *, {json_integer("event", "source.ts_sec")} AS ts_sec FROM server_events)
    WHERE ts_sec > 0 GROUP BY ALL"""
