"""Expected results of the topic jobs, as DuckDB SQL queries."""

from rillwork.plans.shared_sql import EVENTS, MIDNIGHT, STREAM_TS, documents


def _union_tables(*tables: str) -> str:
    selects = [
        f"SELECT '{table}' AS source_table, * REPLACE (record_key::VARCHAR AS record_key)"
        f" FROM {table}"
        for table in tables
    ]
    return f"({' UNION ALL '.join(selects)})"


_TEXT_RECORDS = _union_tables(
    "metric_lines", "json_records", "entity_records", "change_records"
)

TOPIC_MERGE = f"""
    SELECT * FROM {_union_tables("entity_records", "change_records")}
    WHERE topic IN ('Member', 'Team', 'dbserver1.mydb.Team')
        OR regexp_full_match(topic, 'dbserver1.mydb.*')"""

FIRST_MESSAGES = f"""
    SELECT source_table, topic,
        row_number() OVER (PARTITION BY source_table, topic ORDER BY log_offset, partition_no)::INT
            AS row_no,
        partition_no, log_offset, record_key, record_value
    FROM {_TEXT_RECORDS} QUALIFY row_no = 1"""

TOPIC_PARTITION_REPORT = f"""
    WITH sized AS (
        SELECT * REPLACE (strlen(record_value) AS record_value) FROM {_TEXT_RECORDS}
        UNION ALL
        SELECT * REPLACE (octet_length(record_value) AS record_value)
        FROM {_union_tables("avro_records")}),
    counted AS (
        SELECT *, count(record_key)
            OVER (PARTITION BY source_table, topic, partition_no, record_key) AS key_count
        FROM sized)
    SELECT source_table, topic, partition_no, count(*) AS record_count,
        min(log_offset) AS first_offset, max(log_offset) AS last_offset,
        last_offset - first_offset + 1 - record_count AS missing_offsets,
        count(*) - count(record_key) AS null_keys, count(*) - count(record_value) AS null_values,
        coalesce(sum(record_value), 0)::BIGINT AS value_bytes,
        count(DISTINCT record_key) AS distinct_keys, max(key_count) AS top_key_count
    FROM counted GROUP BY source_table, topic, partition_no"""

TOPIC_SCHEMA_DISCOVERY = f"""
    WITH RECURSIVE nodes AS (
        SELECT source_table, topic, NULL::VARCHAR AS path, doc AS node
        FROM {documents(_union_tables("json_records", "entity_records"))}
        UNION ALL
        SELECT source_table, topic, concat_ws('.', path, name), json_extract(node, '/' || name)
        FROM (SELECT *, unnest(json_keys(node)) AS name FROM nodes)),
    kinds AS (
        SELECT *, CASE json_type(node)
            WHEN 'NULL' THEN NULL WHEN 'VARCHAR' THEN 'string' WHEN 'BOOLEAN' THEN 'boolean'
            WHEN 'ARRAY' THEN 'array' WHEN 'OBJECT' THEN 'struct' WHEN 'DOUBLE' THEN 'double'
            ELSE IF(TRY_CAST(node::VARCHAR AS BIGINT) IS NULL, 'double', 'bigint') END AS kind
        FROM nodes WHERE path IS NOT NULL)
    SELECT source_table, topic, path,
        CASE WHEN count(DISTINCT kind) = 1 THEN min(kind)
            WHEN bool_and(kind IN ('bigint', 'double')) THEN 'double' ELSE 'string' END
            AS field_type,
        count(*) AS present_count, count(*) - count(kind) AS null_count
    FROM kinds GROUP BY ALL"""

TOPIC_COMPACTION = f"""
    WITH {EVENTS}
    SELECT topic, partition_no, record_key, log_offset, record_ts, record_value, is_tombstone
    FROM opened WHERE record_key IS NOT NULL
    QUALIFY log_offset = max(log_offset) OVER (PARTITION BY topic, partition_no, record_key)"""

TOPIC_COPY_RESUME = "SELECT * FROM json_records"

TOPIC_REPLAY_FROM_POSITION = f"""
    SELECT topic, partition_no, log_offset,
        min(log_offset) FILTER (record_ts >= {MIDNIGHT}) OVER (PARTITION BY topic, partition_no)
            AS start_offset,
        record_ts, record_key, record_value
    FROM json_records QUALIFY log_offset >= start_offset"""

LATE_RECORD_SPLIT = f"""
    SELECT *, (epoch_us(stream_ts) - epoch_us(record_ts)) // 1000 AS lateness_ms,
        CASE WHEN stream_ts = record_ts THEN 'on_time'
            WHEN record_ts >= stream_ts - INTERVAL 4 HOUR THEN 'late' ELSE 'dropped' END AS status
    FROM (SELECT seq, topic, partition_no, record_ts, {STREAM_TS} AS stream_ts
        FROM entity_records)"""
