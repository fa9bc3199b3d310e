"""Expected results of the join jobs, as DuckDB SQL queries."""

from rillwork.plans.shared_sql import (
    ACTIONS,
    EVENTS,
    STREAM_TS,
    documents,
    json_integer,
    text,
)

_RECORDS_WITH_GRACE = (
    "records AS (SELECT *, INTERVAL 4 HOUR AS grace FROM entity_records)"
)

_JOIN_SIDES = f"""
    timely AS (
        SELECT * FROM {documents("records")}
        QUALIFY record_ts >= {STREAM_TS} - grace AND doc IS NOT NULL),
    members AS (
        SELECT *, {text("doc", "firstname")} AS firstname, {text("doc", "lastname")} AS lastname,
            {json_integer("doc", "age", "INTEGER")} AS age, {json_integer("doc", "teamId")} AS team_id
        FROM timely WHERE topic = 'Member'),
    addresses AS (
        SELECT *, {text("doc", "city")} AS city, {text("doc", "country")} AS country
        FROM timely WHERE topic = 'Address'),
    teams AS (SELECT *, {text("doc", "name")} AS team_name FROM timely WHERE topic = 'Team'),
    pairs AS (
        SELECT m.seq AS member_seq, a.seq AS address_seq, m.record_key,
            greatest(m.record_ts, a.record_ts) AS joined_ts, firstname, lastname, age, city, country
        FROM members m JOIN addresses a ON m.record_key = a.record_key
            AND abs(epoch_us(m.record_ts) - epoch_us(a.record_ts)) <= 30000000)"""

MEMBER_ADDRESS_WINDOW_JOIN = (
    f"WITH {_RECORDS_WITH_GRACE}, {_JOIN_SIDES} SELECT * EXCLUDE (firstname) FROM pairs"
)

MEMBER_ADDRESS_WATERMARK_JOIN = f"""
    WITH records AS (
        SELECT *, INTERVAL 4 HOUR AS grace FROM entity_records WHERE topic IN ('Member', 'Address')
        QUALIFY record_ts >= max(record_ts) OVER (ORDER BY seq) - INTERVAL 4 HOUR),
    {_JOIN_SIDES} SELECT * EXCLUDE (firstname) FROM pairs"""

MEMBER_TEAM_OUTER_JOIN = f"""
    WITH {_RECORDS_WITH_GRACE}, {_JOIN_SIDES}
    SELECT m.seq AS member_seq, t.seq AS team_seq, coalesce(m.team_id, t.record_key) AS team_id,
        greatest(m.record_ts, t.record_ts) AS joined_ts, m.record_key AS member_id,
        lastname, team_name
    FROM members m FULL JOIN teams t ON m.team_id = t.record_key
        AND abs(epoch_us(m.record_ts) - epoch_us(t.record_ts)) <= 50000000"""

_AGGREGATES = """
    SELECT member_seq, address_seq, t.seq AS team_seq,
        coalesce(p.record_key, t.record_key) AS record_key,
        greatest(p.joined_ts, t.record_ts) AS joined_ts, firstname, lastname, age, city, team_name
    FROM (SELECT * FROM pairs WHERE age > 18 AND country = 'USA') p
    FULL JOIN (SELECT * FROM teams WHERE record_key IS NOT NULL) t ON p.record_key = t.record_key
        AND abs(epoch_us(p.joined_ts) - epoch_us(t.record_ts)) <= 50000000"""

MEMBER_ADDRESS_TEAM_JOIN = f"WITH {_RECORDS_WITH_GRACE}, {_JOIN_SIDES} {_AGGREGATES}"

ROUTED_ACTION_JOIN = f"""
    WITH {ACTIONS},
    records AS (
        SELECT seq, table_name AS topic, partition_no, record_ts, id AS record_key,
            IF(gone, NULL, new::VARCHAR) AS record_value, INTERVAL 4 HOUR AS grace
        FROM actions),
    {_JOIN_SIDES} {_AGGREGATES}"""

MEMBER_TEAM_ENRICHMENT = f"""
    WITH {EVENTS},
    flat AS (
        SELECT seq, topic, record_ts, op, {json_integer("new", "id")} AS id,
            {text("new", "name")} AS name, {json_integer("new", "team_id")} AS team_id
        FROM events WHERE wrapped AND event IS NOT NULL)
    SELECT m.seq, m.record_ts, m.op AS cdc_operation, m.id AS member_id, m.name AS member_name,
        m.team_id, t.name AS team_name
    FROM flat m LEFT JOIN flat t
        ON t.topic = 'dbserver1.mydb.team' AND t.id = m.team_id AND t.record_ts <= m.record_ts
    WHERE m.topic = 'dbserver1.mydb.member'
    QUALIFY row_number() OVER (PARTITION BY m.seq ORDER BY t.record_ts DESC, t.seq DESC) = 1"""

ACTION_TEAM_LOOKUP = f"""
    WITH {ACTIONS}
    SELECT a.*, t.name AS team_name
    FROM (SELECT seq, operation, id AS member_id, {json_integer("new", "teamId")} AS team_id
        FROM actions WHERE table_name = 'Member') a
    LEFT JOIN db_teams t ON t.id = a.team_id"""
