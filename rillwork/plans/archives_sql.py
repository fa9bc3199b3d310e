"""DuckDB reference queries for the expected output of the JSON archive jobs."""

from rillwork.plans.shared_sql import EVENTS, MIDNIGHT, qualify_latest_by_seq

CHANGE_ARCHIVE_JSON = """
    SELECT topic, partition_no, min(log_offset) AS first_offset, max(log_offset) AS last_offset,
        count(*) AS record_count, count(*) < 3 AS is_short,
        printf('topics/%s/partition=%d/%s+%d+%010d.json',
            topic, partition_no, topic, partition_no, first_offset) AS object_key
    FROM (
        SELECT *, (row_number() OVER (PARTITION BY topic, partition_no ORDER BY log_offset) - 1)
            // 3 AS chunk
        FROM change_records WHERE regexp_full_match(topic, 'dbserver1.mydb.*'))
    GROUP BY topic, partition_no, chunk"""

ARCHIVE_POINT_IN_TIME_RESTORE = f"""
    WITH {EVENTS}
    SELECT topic, record_key, seq, ts_ms, new::VARCHAR AS row_json
    FROM (
        SELECT * FROM server_events
        WHERE starts_with(topic, 'dbserver1.mydb.') AND record_key IS NOT NULL
            AND ts_ms < epoch_ms({MIDNIGHT})
        {qualify_latest_by_seq("topic", "record_key")})
    WHERE op IS DISTINCT FROM 'd'"""
