"""DuckDB SQL fragments shared by the reference queries of several job modules."""

MIDNIGHT = "TIMESTAMPTZ '2025-03-04 00:00:00+00'"


def json_object(expr: str) -> str:
    as_object = f"CASE WHEN json_type({expr}) = 'OBJECT' THEN ({expr})::JSON END"
    return f"CASE WHEN json_valid({expr}) THEN {as_object} END"


def text(document: str, path: str) -> str:
    return f"json_extract_string({document}, '$.{path}')"


def as_integer(value: str, type_name: str = "BIGINT") -> str:
    is_integer = f"regexp_full_match({value}, '-?[0-9]+')"
    return f"CASE WHEN {is_integer} THEN TRY_CAST({value} AS {type_name}) END"


def json_integer(document: str, path: str, type_name: str = "BIGINT") -> str:
    return as_integer(text(document, path), type_name)


def json_text_ignore_case(document: str, name: str) -> str:
    matching_key = (
        f"list_filter(json_keys({document}), lambda k: lower(k) = '{name}')[1]"
    )
    return f"json_extract_string({document}, '/' || {matching_key})"


def from_millis(epoch_millis: str) -> str:
    return f"make_timestamptz(({epoch_millis}) * 1000)"


def bucket(timestamp: str, seconds: int, later: int = 0) -> str:
    """Return SQL for the start of the bucket containing `timestamp`, offset by `later` buckets."""
    bucket_micros = seconds * 1_000_000
    return f"make_timestamptz((epoch_us({timestamp}) // {bucket_micros} + {later}) * {bucket_micros})"


def documents(table: str, where: str = "true") -> str:
    """Return a topic table subquery that adds `doc`: the value if it is a JSON object, else null."""
    return (
        f"(SELECT *, {json_object('record_value')} AS doc FROM {table} WHERE {where})"
    )


def qualify_latest_by_seq(*keys: str) -> str:
    return f"QUALIFY row_number() OVER (PARTITION BY {', '.join(keys)} ORDER BY seq DESC) = 1"


STREAM_TS = "max(record_ts) OVER (PARTITION BY topic, partition_no ORDER BY seq)"

EVENTS = f"""
    enveloped AS (
        SELECT *, coalesce(list_has_all(json_keys(doc), ['schema', 'payload']), false) AS wrapped
        FROM {documents("change_records")}),
    opened AS (
        SELECT *,
            record_value IS NULL OR (wrapped AND json_type(doc, '$.schema') = 'NULL'
                AND json_type(doc, '$.payload') = 'NULL') AS is_tombstone,
            CASE WHEN NOT wrapped THEN doc
                WHEN json_type(doc, '$.payload') = 'OBJECT' THEN doc -> '$.payload' END AS event
        FROM enveloped),
    outlined AS (
        SELECT *, {text("event", "op")} AS op, {json_integer("event", "ts_ms")} AS ts_ms,
            {text("event", "source.table")} AS table_name,
            CASE WHEN json_type(event, '$.before') = 'OBJECT' THEN event -> '$.before' END AS old,
            CASE WHEN json_type(event, '$.after') = 'OBJECT' THEN event -> '$.after' END AS new
        FROM opened),
    events AS MATERIALIZED (
        SELECT *,
            coalesce(list_has_all(json_keys(event), ['op', 'source', 'before']), false)
                AND table_name IS NOT NULL AND ts_ms IS NOT NULL
                AND CASE op WHEN 'u' THEN old IS NOT NULL AND new IS NOT NULL
                    WHEN 'd' THEN old IS NOT NULL ELSE new IS NOT NULL END AS usable,
            CASE WHEN list_has_all(json_keys(new), json_keys(old)) THEN list_filter(
                json_keys(old), lambda f: json_extract_string(old, '/' || f)
                    IS DISTINCT FROM json_extract_string(new, '/' || f)) END AS changed
        FROM outlined),
    server_events AS (SELECT * FROM events WHERE usable AND starts_with(topic, 'dbserver1.'))"""

ACTIONS = f"""
    all_actions AS (
        SELECT *, {text("doc", "operation")} AS operation, {text("doc", "clazz")} AS table_name,
            {json_integer("doc", "object.id")} AS id, doc -> '$.object' AS new
        FROM {documents("json_records", "topic = 'RandomProducerAction'")}),
    actions AS (
        SELECT *, operation IN ('DELETE_TEAM', 'DELETE_MEMBER') AS gone FROM all_actions
        WHERE id IS NOT NULL AND table_name IN ('Member', 'Address', 'Team') AND operation IN (
            'DELETE_TEAM', 'DELETE_MEMBER', 'NEW_TEAM', 'NEW_MEMBER', 'TEAM_NAME_CHANGE',
            'NEW_MARITAL_STATUS', 'CHANGE_PHONE', 'CHANGE_ADDRESS_IN_TOWN', 'CHANGE_CITY',
            'CHANGE_COUNTRY', 'CHANGE_GENDER', 'CHANGE_TEAM', 'CHANGE_ROLE', 'ANNIVERSARY'))"""

DUMP = """
    dump AS (
        SELECT 'Member' AS table_name, * FROM db_members
        UNION ALL BY NAME SELECT 'Address' AS table_name, * FROM db_addresses
        UNION ALL BY NAME SELECT 'Team' AS table_name, * FROM db_teams)"""


def table_columns(firstname_path: str, lastname_path: str) -> str:
    """Return a select list for all three tables, extracted from the JSON `new` by `table_name`."""
    columns_by_table = {
        "Member": {
            "firstname": text("new", firstname_path),
            "lastname": text("new", lastname_path),
            "gender": text("new", "gender"),
            "phone": text("new", "phone"),
            "marital_status": text("new", "maritalStatus"),
            "team_id": json_integer("new", "teamId"),
            "age": json_integer("new", "age", "INTEGER"),
            "role": text("new", "role"),
        },
        "Address": {
            "street_name": text("new", "streetName"),
            "street_address": text("new", "streetAddress"),
            "city": text("new", "city"),
            "state": text("new", "state"),
            "country": text("new", "country"),
        },
        "Team": {"name": text("new", "name")},
    }
    return ", ".join(
        f"CASE WHEN table_name = '{table}' THEN {expr} END AS {name}"
        for table, columns in columns_by_table.items()
        for name, expr in columns.items()
    )


ROW_VERSIONS = f"""{ACTIONS}, {DUMP},
    versions AS (
        SELECT *, -1::BIGINT AS seq, false AS gone FROM dump
        UNION ALL BY NAME
        SELECT seq, record_ts, gone, table_name, id, {table_columns("firstname", "lastname")}
        FROM actions),
    final AS (
        SELECT * EXCLUDE (seq, record_ts, gone)
        FROM (SELECT * FROM versions {qualify_latest_by_seq("table_name", "id")}) WHERE NOT gone)"""

ROW_CHANGES = f"""{ROW_VERSIONS},
    rendered AS (
        SELECT seq, record_ts, table_name, id, CASE WHEN gone THEN NULL
            WHEN table_name = 'Member' THEN to_json(struct_pack(
                id, firstname, lastname, gender, phone, marital_status, team_id, age, role))
            WHEN table_name = 'Address'
                THEN to_json(struct_pack(id, street_name, street_address, city, state, country))
            ELSE to_json(struct_pack(id, name)) END::VARCHAR AS new
        FROM versions),
    row_changes AS (
        SELECT *, CASE WHEN old IS NULL THEN 'c' WHEN new IS NULL THEN 'd' ELSE 'u' END AS op
        FROM (SELECT *, lag(new) OVER (PARTITION BY table_name, id ORDER BY seq) AS old
            FROM rendered)
        WHERE old IS DISTINCT FROM new)"""

NUMBERS = f"""(
    SELECT * FROM (SELECT *, {as_integer("record_value", "INTEGER")} AS number FROM json_records)
    WHERE topic = 'numbers' AND number IS NOT NULL)"""


def tag(name: str) -> str:
    return f"list_filter(tags, lambda t: t.tag_name = '{name}')[1].tag_value"


def metric(measurement: str, *fields: str) -> str:
    field_list = ", ".join(f"'{field}'" for field in fields)
    return f"(measurement = '{measurement}' AND field IN ({field_list}) AND reading IS NOT NULL)"


def time_grid(seconds: int, later: int = 0) -> str:
    """Return a subquery with every `bucket_start` from the earliest point to the latest."""
    first_bucket, last_bucket = (
        bucket(f"{agg}(point_ts)", seconds, later) for agg in ("min", "max")
    )
    return f"""(SELECT unnest(generate_series({first_bucket}, {last_bucket}, INTERVAL {seconds} SECOND))
        AS bucket_start FROM metric_points)"""


LATEST_READING = "last(reading ORDER BY point_ts, seq)"
