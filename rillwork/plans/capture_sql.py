"""DuckDB reference queries for the expected output of the table-to-topic ingestion jobs."""

from rillwork.plans.shared_sql import (
    MIDNIGHT,
    ROW_CHANGES,
    bucket,
    qualify_latest_by_seq,
)

_ROWS_AS_JSON = """(
    SELECT 'Member' AS table_name, id, to_json(t)::VARCHAR AS row_json FROM db_members t
    UNION ALL SELECT 'Address', id, to_json(t)::VARCHAR FROM db_addresses t
    UNION ALL SELECT 'Team', id, to_json(t)::VARCHAR FROM db_teams t)"""

_WRITES = """writes AS (
    SELECT *, CASE WHEN write_kind <> 'delete'
        THEN struct_pack(name, team_email, last_modified) END AS new
    FROM application_writes WHERE db_name = 'mydb')"""
_OP = "CASE WHEN old IS NULL THEN 'c' WHEN new IS NULL THEN 'd' ELSE 'u' END"
_FINAL_ROWS = f"(SELECT id, new FROM writes {qualify_latest_by_seq('id')})"

DATABASE_BULK_LOAD = f"""
    SELECT 'mysql-' || table_name AS topic, id, row_json AS record_value FROM {_ROWS_AS_JSON}"""

# Excludes the capture timestamp, which depends on when the job runs.
UNTIMED_SNAPSHOT_EVENTS = f"""
    SELECT 'dbserver1.mydb.' || table_name AS topic, '{{"id":' || id || '}}' AS record_key,
        'c' AS op, NULL::VARCHAR AS before_json, row_json AS after_json, 'mydb' AS source_db,
        table_name AS source_table, true AS is_snapshot, 0::BIGINT AS server_id, 0::BIGINT AS ts_sec
    FROM {_ROWS_AS_JSON}"""

APPLICATION_CHANGE_CAPTURE = f"""
    WITH {_WRITES},
    changes AS (
        SELECT *, 'dbserver1.mydb.application' AS topic, '{{"id":' || id || '}}' AS record_key
        FROM (SELECT *, lag(new) OVER (PARTITION BY id ORDER BY seq) AS old FROM writes)
        WHERE old IS DISTINCT FROM new)
    SELECT seq, false AS is_tombstone, topic, record_key, {_OP} AS op,
        epoch_us(committed_ts) // 1000 AS ts_ms,
        old.name AS before_name, old.team_email AS before_email,
        epoch_us(old.last_modified) // 1000 AS before_modified_ms,
        new.name AS after_name, new.team_email AS after_email,
        epoch_us(new.last_modified) // 1000 AS after_modified_ms
    FROM changes
    UNION ALL BY NAME
    SELECT seq, true AS is_tombstone, topic, record_key FROM changes WHERE new IS NULL"""

SNAPSHOT_DIFF_EVENTS = f"""
    WITH {_WRITES},
    changes AS (
        SELECT *
        FROM (SELECT id, new AS old FROM writes WHERE committed_ts < {MIDNIGHT} {qualify_latest_by_seq("id")})
        FULL JOIN {_FINAL_ROWS} USING (id) WHERE old IS DISTINCT FROM new)
    SELECT id, false AS is_tombstone, {_OP} AS op,
        old.name AS before_name, old.team_email AS before_email,
        old.last_modified AS before_modified,
        new.name AS after_name, new.team_email AS after_email, new.last_modified AS after_modified
    FROM changes
    UNION ALL BY NAME SELECT id, true AS is_tombstone FROM changes WHERE new IS NULL"""

_POLLS = f"""{_WRITES},
    polls AS (SELECT DISTINCT {bucket("committed_ts", 7200, later=1)} AS poll_ts FROM writes),
    seen AS (
        SELECT *, [epoch_us(last_modified), id] AS place
        FROM (SELECT * FROM polls JOIN writes ON committed_ts < poll_ts
            {qualify_latest_by_seq("poll_ts", "id")})
        WHERE new IS NOT NULL AND last_modified IS NOT NULL),
    taken AS (
        SELECT * FROM seen WHERE coalesce(
            place > (SELECT max(place) FROM seen earlier WHERE earlier.poll_ts < seen.poll_ts),
            true))"""

APPLICATION_INCREMENTAL_LOAD = f"""
    WITH {_POLLS}
    SELECT poll_ts, id, 'mysql-application' AS topic, name, team_email,
        epoch_us(last_modified) // 1000 AS last_modified_ms
    FROM taken"""

POLLING_DRIFT_REPORT = f"""
    WITH {_POLLS}
    SELECT id,
        CASE WHEN new IS NULL THEN 'missed_delete' WHEN old IS NULL THEN 'missed_insert'
            ELSE 'missed_update' END AS finding,
        new.name AS source_name, new.last_modified AS source_modified,
        old.name AS copy_name, old.last_modified AS copy_modified
    FROM (SELECT id, arg_max(new, poll_ts) AS old FROM taken GROUP BY id)
    FULL JOIN {_FINAL_ROWS} USING (id) WHERE old IS DISTINCT FROM new"""

SNAPSHOT_THEN_CHANGE_CAPTURE = f"""
    WITH {ROW_CHANGES},
    captured AS (
        SELECT 'dbserver1.mydb.' || table_name AS topic,
            json_object('id', id)::VARCHAR AS record_key,
            IF(record_ts IS NULL, NULL, seq) AS seq, false AS is_tombstone,
            record_ts IS NULL AS is_snapshot, op,
            coalesce(epoch_ms(record_ts) // 1000, 0) AS ts_sec,
            old AS before_json, new AS after_json
        FROM row_changes)
    FROM captured
    UNION ALL SELECT topic, record_key, seq, true, false, NULL, NULL, NULL, NULL
    FROM captured WHERE op = 'd'"""
