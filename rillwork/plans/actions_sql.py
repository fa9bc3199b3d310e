"""DuckDB reference queries for the expected output of the action jobs."""

from rillwork.plans.shared_sql import ACTIONS, ROW_CHANGES, ROW_VERSIONS, bucket

ROUTE_ACTIONS = f"""
    WITH {ACTIONS}
    SELECT seq, table_name AS out_topic, id AS record_key,
        IF(gone, NULL, new::VARCHAR) AS record_value
    FROM actions
    UNION ALL SELECT seq, topic, NULL, record_value FROM actions"""

ACTIONS_TO_DATABASE = f"WITH {ROW_VERSIONS} SELECT * FROM final"

ORPHAN_ROWS_AFTER_ACTIONS = f"""
    WITH {ROW_VERSIONS},
    members AS (FROM final WHERE table_name = 'Member'),
    addresses AS (FROM final WHERE table_name = 'Address'),
    teams AS (FROM final WHERE table_name = 'Team')
    SELECT 'member_without_team' AS finding, m.id, m.team_id AS missing_id
    FROM members m ANTI JOIN teams t ON t.id = m.team_id
    UNION ALL SELECT 'member_without_address', id, id FROM members ANTI JOIN addresses USING (id)
    UNION ALL SELECT 'address_without_member', id, id FROM addresses ANTI JOIN members USING (id)"""

OVERLAPPING_ACTION_COUNTS = f"""
    WITH {ACTIONS}
    SELECT operation, window_start, window_start + INTERVAL 60 SECOND AS window_end,
        count(*) AS record_count
    FROM (SELECT operation,
            unnest([{", ".join(bucket("record_ts", 20, -offset) for offset in range(3))}])
                AS window_start
        FROM all_actions WHERE operation IS NOT NULL)
    GROUP BY operation, window_start"""

ACTION_COUNTS_TO_METRICS = f"""
    WITH {ACTIONS}
    SELECT tag_name, tag_value, {bucket("record_ts", 20)} AS point_ts,
        'kafka_consumer_ksql' AS measurement, 'COUNT' AS field, count(*)::DOUBLE AS reading
    FROM (SELECT 'OPERATION' AS tag_name, operation AS tag_value, record_ts FROM all_actions
        UNION ALL SELECT 'CLAZZ', table_name, record_ts FROM all_actions)
    WHERE tag_value IS NOT NULL GROUP BY ALL"""

CHANGE_ACTIVITY = f"""
    WITH {ROW_VERSIONS},
    listed AS (
        SELECT seq, record_ts, table_name, id, CASE WHEN NOT gone THEN [
            firstname, lastname, gender, phone, marital_status, team_id::VARCHAR, age::VARCHAR,
            role, street_name, street_address, city, state, country, name] END AS new
        FROM versions),
    steps AS (
        SELECT *, lag(new) OVER (PARTITION BY table_name, id ORDER BY seq) AS old FROM listed),
    compared AS (
        SELECT *, len(list_filter(new, lambda value, i: value IS DISTINCT FROM old[i])) AS altered
        FROM steps WHERE record_ts IS NOT NULL),
    changes AS (
        SELECT *, CASE WHEN old IS NULL AND new IS NOT NULL THEN 'insert'
            WHEN old IS NOT NULL AND new IS NULL THEN 'delete'
            WHEN altered > 0 THEN 'update' END AS operation
        FROM compared)
    SELECT {bucket("record_ts", 60)} AS bucket_start, table_name, operation,
        count(*) AS change_count,
        (sum(altered) FILTER (operation = 'update'))::BIGINT AS changed_fields
    FROM changes WHERE operation IS NOT NULL GROUP BY ALL"""

ACTIONS_TO_METRIC_STORE = f"""
    WITH {ROW_CHANGES},
    compared AS (
        SELECT *, IF(op = 'u', list_filter(json_keys(new),
            lambda name: (old ->> name) IS DISTINCT FROM (new ->> name)), []) AS altered
        FROM row_changes WHERE record_ts IS NOT NULL),
    tagged AS (
        SELECT *, epoch_ms(record_ts) * 1000000 AS time_ns, list_sort(
            [['table', table_name], ['id', id::VARCHAR], ['operation',
                CASE op WHEN 'c' THEN 'insert' WHEN 'u' THEN 'update' ELSE 'delete' END]]
            || [[name, 'updated'] FOR name IN altered]) AS tags
        FROM compared)
    SELECT DISTINCT 'cdc' AS measurement,
        array_to_string([tag[1] || '=' || tag[2] FOR tag IN tags], ',') AS tag_set, field, time_ns,
        IF(field = 'found', 1, len(altered))::DOUBLE AS reading
    FROM (SELECT *, unnest(IF(op = 'u', ['found', 'nbChanges'], ['found'])) AS field FROM tagged)"""
