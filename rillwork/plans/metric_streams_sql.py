"""DuckDB reference queries for the expected output of the metric stream jobs."""

from rillwork.plans.shared_sql import LATEST_READING, STREAM_TS, bucket

_LINES_WITH_FIRST_WORD = """(
    SELECT *, regexp_extract(record_value, '^[^, ]*') AS word FROM metric_lines
    WHERE record_value IS NOT NULL)"""

# A name never ends in a backslash, since that would escape the separator after it.
_NAME_PATTERN = r"(?:\\+[^\\\n]|[^\\, =\n])+"
_VALUE_PATTERN = (
    r'"(?:[^"\\\n]|\\[^\n])*"|-?[0-9]+i|-?[0-9]+(?:\.[0-9]+)?(?:[eE][+-]?[0-9]+)?'
)
_FIELD_PATTERN = f"{_NAME_PATTERN}=(?:{_VALUE_PATTERN})"
_LINE_PATTERN = rf"^({_NAME_PATTERN})((?:,{_NAME_PATTERN}={_NAME_PATTERN})*) ({_FIELD_PATTERN}(?:,{_FIELD_PATTERN})*) (-?[0-9]+)\n?$"


def _unescape(name: str) -> str:
    return rf"regexp_replace({name}, '\\([, =])', '\1', 'g')"


_PARSED_LINES = rf"""
    matched AS (
        SELECT seq, unnest(regexp_extract(record_value, '{_LINE_PATTERN}', ['head', 'tags', 'body', 'ns']))
        FROM metric_lines WHERE regexp_matches(record_value, '{_LINE_PATTERN}')),
    written_fields AS (
        SELECT seq, unnest(names) AS name, generate_subscripts(names, 1) AS place,
            unnest(regexp_extract_all(body, '({_NAME_PATTERN})=({_VALUE_PATTERN})', 2)) AS value
        FROM (SELECT *, regexp_extract_all(body, '({_NAME_PATTERN})=({_VALUE_PATTERN})', 1) AS names FROM matched)),
    fields AS (
        SELECT seq, place, {_unescape("name")} AS field,
            IF(value[-1] = 'i', TRY_CAST(value[:-2] AS BIGINT), NULL) AS value_long,
            IF(isfinite(TRY_CAST(value AS DOUBLE)), TRY_CAST(value AS DOUBLE), NULL)
                AS value_double,
            IF(value[1] = '"', regexp_replace(value[2:-2], '\\(["\\])', '\1', 'g'), NULL)
                AS value_string
        FROM written_fields),
    lines AS (
        SELECT seq, {_unescape("head")} AS measurement, TRY_CAST(ns AS BIGINT) AS time_ns,
            regexp_extract_all(tags, ',({_NAME_PATTERN}={_NAME_PATTERN})', 1) AS pairs
        FROM matched WHERE time_ns IS NOT NULL AND seq NOT IN (SELECT seq FROM fields
            WHERE value_long IS NULL AND value_double IS NULL AND value_string IS NULL)),
    line_tags AS (
        SELECT *, {_unescape(f"regexp_extract(pair, '^{_NAME_PATTERN}')")} AS tag_name
        FROM (SELECT seq, unnest(pairs) AS pair, generate_subscripts(pairs, 1) AS place FROM lines)
        QUALIFY place = min(place) OVER (PARTITION BY seq, tag_name)),
    series AS (
        SELECT seq, measurement, time_ns,
            coalesce(string_agg(pair, ',' ORDER BY tag_name), '') AS tag_set
        FROM lines LEFT JOIN line_tags USING (seq) GROUP BY ALL)"""

METRIC_STORE_LOAD = f"""
    WITH {_PARSED_LINES}
    SELECT measurement, tag_set, field, time_ns, make_timestamp_ns(time_ns)::DATE AS point_day,
        value_long, value_double, value_string
    FROM series JOIN fields USING (seq)
    QUALIFY row_number() OVER (
        PARTITION BY measurement, tag_set, field, time_ns ORDER BY seq DESC, place DESC) = 1"""

METRIC_LINES_TO_PANEL = rf"""
    WITH points AS (
        SELECT *, make_timestamptz(time_ns // 60000000000 * 60000000) AS bucket_start,
            {_unescape(f"regexp_extract(tag_set, '(?:^|,)container_image=({_NAME_PATTERN})', 1)")}
                AS group_value
        FROM ({METRIC_STORE_LOAD})
        WHERE measurement = 'docker_container_cpu' AND value_string IS NULL),
    means AS (
        SELECT group_value, bucket_start, avg(coalesce(value_double, value_long)) AS reading
        FROM points WHERE field = 'usage_percent' GROUP BY ALL),
    slots AS (
        SELECT group_value, unnest((SELECT generate_series(min(bucket_start), max(bucket_start),
            INTERVAL 1 MINUTE) FROM points)) AS bucket_start
        FROM (SELECT DISTINCT group_value FROM means))
    SELECT 'container_cpu' AS panel, *
    FROM slots LEFT JOIN means USING (group_value, bucket_start)"""

# Exact counts that the HyperLogLog sketches estimate.
SERIES_CARDINALITY = f"""
    WITH {_PARSED_LINES}
    SELECT measurement, tag_name, count(*) AS line_count, count(DISTINCT pair) AS distinct_values,
        count(DISTINCT tag_set) AS distinct_series
    FROM series JOIN line_tags USING (seq) GROUP BY ALL"""

METRIC_TOPIC_FAN_OUT = rf"""
    WITH lines AS (
        SELECT *, epoch_us(record_ts) // 10000000 * 10000 AS start_ms,
            length(regexp_replace(record_value, '[\x{{10000}}-\x{{10FFFF}}]', '..', 'g')) AS units
        FROM {_LINES_WITH_FIRST_WORD})
    SELECT unnest(['telegraf-input-by-thread', 'telegraf-length-divisible-by-' || CASE
            WHEN units % 3 = 0 THEN '3' WHEN units % 5 = 0 THEN '5' ELSE 'neither-3-nor-5' END])
            AS out_topic,
        seq::VARCHAR AS out_key, record_value AS line, NULL::BIGINT AS total
    FROM lines
    UNION ALL SELECT 'telegraf-global-count', word, NULL, count(*) FROM lines GROUP BY word
    UNION ALL
    SELECT 'telegraf-10s-window-count',
        concat('[', word, '@', start_ms, '/', start_ms + 10000, ']'), NULL, count(*)
    FROM lines GROUP BY word, start_ms"""

RUNNING_MEASUREMENT_COUNT = f"""
    SELECT seq, word, row_number() OVER (PARTITION BY word ORDER BY seq) AS running_count
    FROM {_LINES_WITH_FIRST_WORD}"""

# Expected totals per word, summed over all processing-time windows.
WORD_COUNTS = (
    f"SELECT word, count(*) AS record_count FROM {_LINES_WITH_FIRST_WORD} GROUP BY word"
)

PERIODIC_FLUSH_BATCHES = f"""
    SELECT topic, partition_no, {bucket("clock", 10, later=1)} AS flush_ts, count(*) AS batch_size,
        min(log_offset) AS first_offset, max(log_offset) AS last_offset
    FROM (SELECT *, {STREAM_TS} AS clock FROM metric_lines) GROUP BY ALL"""

METRIC_MINUTE_ROLLUP = f"""
    SELECT measurement, field, host, {bucket("point_ts", 60)} AS bucket_start,
        count(*) AS point_count, sum(reading) AS sum_value, avg(reading) AS mean_value,
        min(reading) AS min_value, max(reading) AS max_value, {LATEST_READING} AS last_value
    FROM metric_points WHERE reading IS NOT NULL GROUP BY ALL"""
