"""DuckDB SQL reference queries for the entity jobs."""

from rillwork.plans.shared_sql import (
    documents,
    json_integer,
    qualify_latest_by_seq,
    text,
)

_FIELDS = {
    "Member": "id firstname lastname gender phone maritalStatus teamId age role".split(),
    "Address": "id streetName streetAddress city state country".split(),
    "Team": "id name".split(),
}
_INTEGER_FIELD_TYPES = {"id": "BIGINT", "teamId": "BIGINT", "age": "INTEGER"}
_ENTITIES = documents("entity_records", "topic IN ('Member', 'Address', 'Team')")


def _value(name: str) -> str:
    return (
        json_integer("doc", name, _INTEGER_FIELD_TYPES[name])
        if name in _INTEGER_FIELD_TYPES
        else text("doc", name)
    )


def _cast_failed(name: str) -> str:
    return f"({text('doc', name)} IS NOT NULL AND {_value(name)} IS NULL)"


def _normalized_json_case(topic: str) -> str:
    pairs = ", ".join(f"'{name}', {_value(name)}" for name in _FIELDS[topic])
    return f"WHEN topic = '{topic}' THEN json_object({pairs})::VARCHAR"


ENTITY_JSON_VALIDATION = f"""
    SELECT *, log_offset = min(log_offset) OVER (PARTITION BY topic, partition_no) AS stops_reader
    FROM (
        SELECT seq, topic, partition_no, log_offset, CASE
            WHEN doc IS NULL THEN 'malformed'
            WHEN NOT list_has_all(CASE topic WHEN 'Member' THEN {_FIELDS["Member"]}
                WHEN 'Address' THEN {_FIELDS["Address"]} ELSE {_FIELDS["Team"]} END,
                json_keys(doc)) THEN 'unknown_field'
            WHEN {" OR ".join(map(_cast_failed, _INTEGER_FIELD_TYPES))} THEN 'bad_integer'
            WHEN {_value("gender")} NOT IN ('MALE', 'FEMALE', 'THIRD')
                OR {_value("maritalStatus")} NOT IN ('MARRIED', 'SINGLE', 'DIVORCED', 'WIDOWED')
                OR {_value("role")} NOT IN ('DEVELOPER', 'QA', 'ARCHITECT', 'MANAGER')
                THEN 'bad_enum' END AS reason
        FROM {_ENTITIES} WHERE record_value IS NOT NULL)
    WHERE reason IS NOT NULL"""

ENTITY_JSON_PUBLISH = f"""
    SELECT seq, topic, record_key,
        CASE WHEN doc IS NULL THEN NULL {" ".join(map(_normalized_json_case, _FIELDS))} END AS record_value
    FROM {_ENTITIES} AS records WHERE doc IS NOT NULL OR records.record_value IS NULL"""

_CURRENT_RECORDS = f"""(
    SELECT * FROM (
        SELECT * FROM {documents("entity_records", "record_key IS NOT NULL")}
        WHERE doc IS NOT NULL OR record_value IS NULL {qualify_latest_by_seq("topic", "record_key")})
    WHERE doc IS NOT NULL)"""

ENTITY_CURRENT_TABLE = (
    f"SELECT topic, record_key, seq, record_ts, record_value FROM {_CURRENT_RECORDS}"
)

LIVE_TEAM_HEADCOUNT = f"""
    SELECT team_id, team_name, count(*) AS member_count, sum(age)::BIGINT AS age_sum
    FROM (SELECT {_value("teamId")} AS team_id, {_value("age")} AS age
        FROM {_CURRENT_RECORDS} WHERE topic = 'Member')
    LEFT JOIN (SELECT record_key AS team_id, {_value("name")} AS team_name
        FROM {_CURRENT_RECORDS} WHERE topic = 'Team') USING (team_id)
    WHERE team_id IS NOT NULL GROUP BY ALL"""

# Omits the output partition, whose only requirement is that equal keys share a partition.
MEMBER_POSITIONS_BY_TEAM = f"""
    SELECT seq, rowkey,
        IF(rowkey IS NULL, NULL, row_number() OVER (PARTITION BY rowkey ORDER BY seq))
            AS key_position,
        record_value
    FROM (SELECT *, ({_value("teamId")})::VARCHAR AS rowkey FROM {_ENTITIES})
    WHERE topic = 'Member' AND doc IS NOT NULL"""

MEMBER_PROFILE_TABLE = f"""
    SELECT member_id, member_seq, firstname, lastname, age, team_id,
        address_seq, city, country, team_seq, team_name
    FROM (SELECT record_key AS member_id, seq AS member_seq, {_value("firstname")} AS firstname,
            {_value("lastname")} AS lastname, {_value("age")} AS age, {_value("teamId")} AS team_id
        FROM {_CURRENT_RECORDS} WHERE topic = 'Member')
    LEFT JOIN (SELECT record_key AS member_id, seq AS address_seq, {_value("city")} AS city,
            {_value("country")} AS country
        FROM {_CURRENT_RECORDS} WHERE topic = 'Address') USING (member_id)
    LEFT JOIN (SELECT record_key AS team_id, seq AS team_seq, {_value("name")} AS team_name
        FROM {_CURRENT_RECORDS} WHERE topic = 'Team') USING (team_id)"""

CONTINUOUS_SQL_TABLES = f"""
    SELECT team_id, team_name, count(*) AS record_count, min(m.seq) AS first_seq,
        max(m.seq) AS last_seq
    FROM (SELECT seq, {_value("teamId")} AS team_id FROM {documents("entity_records")}
        WHERE topic = 'Member' AND doc IS NOT NULL) m
    ASOF LEFT JOIN (SELECT seq, record_key, {_value("name")} AS team_name
        FROM {documents("entity_records")}
        WHERE topic = 'Team' AND (doc IS NOT NULL OR record_value IS NULL)) t
        ON t.record_key = m.team_id AND m.seq > t.seq
    GROUP BY ALL"""
