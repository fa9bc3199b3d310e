"""DuckDB SQL reference queries for the jobs over JSON and numeric topics."""

from rillwork.plans.shared_sql import (
    NUMBERS,
    json_text_ignore_case,
    as_integer,
    documents,
    json_object,
    text,
)

HERO_JSON_INGEST = f"""
    SELECT seq, epoch_us(record_ts) // 1000 AS rowtime, record_key AS rowkey,
        CASE WHEN record_value IS NULL THEN 'tombstone' WHEN doc IS NULL THEN 'rejected'
            ELSE 'ok' END AS status,
        {json_text_ignore_case("doc", "name")} AS name, {json_text_ignore_case("doc", "firstname")} AS firstname,
        {as_integer(json_text_ignore_case("doc", "age"))} AS age
    FROM {documents("json_records", "topic = 'heroes'")}"""

HERO_DERIVED_STREAMS = f"""
    SELECT IF(name = 'varnoth', 'family', 'random_heroes') AS stream_name, * EXCLUDE (status)
    FROM ({HERO_JSON_INGEST}) WHERE name = 'varnoth' OR starts_with(name, 'random')"""

HERO_AGE_TABLE = f"""
    SELECT name, trunc(sum(age) / count(*))::BIGINT AS average, sum(age)::BIGINT AS sum_age,
        count(*) AS record_count, max(age) AS max_age, min(age) AS min_age
    FROM ({HERO_JSON_INGEST}) WHERE name IS NOT NULL GROUP BY name"""

HERO_WINDOW_COUNTS = f"""
    SELECT name, rowtime, name || ' : Window{{start=' || rowtime || ' end=-}}' AS rowkey,
        count(*) AS record_count
    FROM (SELECT name, rowtime // 20000 * 20000 AS rowtime FROM ({HERO_JSON_INGEST}))
    WHERE starts_with(name, 'random') GROUP BY name, rowtime"""

FAMILY_HOURLY_AGES = f"""
    SELECT make_timestamptz(rowtime // 3600000 * 3600000000) AS window_start,
        trunc(sum(age) / count(*))::BIGINT AS average, count(*) AS record_count,
        max(age) AS max_age, min(age) AS min_age
    FROM ({HERO_JSON_INGEST}) WHERE name = 'varnoth' GROUP BY window_start"""

NESTED_FIELD_COUNT = f"""
    SELECT name, count({text(json_object("obj"), "subField")}) AS value_count
    FROM (SELECT {json_text_ignore_case("doc", "name")} AS name, {json_text_ignore_case("doc", "obj")} AS obj
        FROM {documents("json_records", "topic = 'nested'")})
    WHERE name IS NOT NULL GROUP BY name"""

EVEN_NUMBER_SUM = f"""
    SELECT 1 AS sum_key, sum(number)::BIGINT AS total FROM {NUMBERS}
    WHERE number % 2 = 0 HAVING count(*) > 0"""

JSON_ROWS_TO_POINTS = f"""
    WITH RECURSIVE records AS {documents("json_records", "topic IN ('heroes', 'nested')")},
    nodes AS (
        SELECT seq, NULL::VARCHAR AS path, doc AS node FROM records
        UNION ALL
        SELECT seq, concat_ws('_', path, step), json_extract(node, '/' || step)
        FROM (SELECT *, unnest(json_keys(node) || range(json_array_length(node)::INT)::VARCHAR[])
            AS step FROM nodes)
        WHERE path IS NOT NULL OR step NOT IN ('name', 'firstname'))
    SELECT seq, path AS field, topic || '_ksql' AS measurement, {text("doc", "name")} AS tag_name,
        {text("doc", "firstname")} AS tag_firstname, record_ts AS point_ts,
        TRY_CAST(node::VARCHAR AS DOUBLE) AS reading
    FROM nodes JOIN records USING (seq) WHERE json_type(node) IN ('BIGINT', 'UBIGINT', 'DOUBLE')"""
