"""DuckDB reference queries for the expected output of the alert, trend and series jobs."""

from rillwork.plans.shared_sql import (
    MIDNIGHT,
    LATEST_READING,
    bucket,
    time_grid,
    qualify_latest_by_seq,
    metric,
    tag,
)

_HOST_CPU = metric("cpu", "usage_user")
_CHECK_TIMES = f"(SELECT bucket_start AS check_ts FROM {time_grid(60, later=1)})"
_IN_LOOKBACK_WINDOW = (
    "bucket_start >= check_ts - INTERVAL 5 MINUTE AND bucket_start < check_ts"
)
_ALERT_STATE = "CASE WHEN average IS NULL THEN 'no_data' WHEN average > 10 THEN 'alerting' ELSE 'ok' END"

CPU_ALERT = f"""
    SELECT check_ts, count(mean) AS bucket_count, avg(mean) AS average, {_ALERT_STATE} AS alert_state
    FROM {_CHECK_TIMES} LEFT JOIN (
        SELECT {bucket("point_ts", 10)} AS bucket_start, avg(reading) AS mean
        FROM metric_points WHERE {_HOST_CPU} GROUP BY ALL) ON {_IN_LOOKBACK_WINDOW}
    GROUP BY check_ts"""

HOST_ALERT_TRANSITIONS = f"""
    WITH means AS (
        SELECT host, {bucket("point_ts", 10)} AS bucket_start, avg(reading) AS mean
        FROM metric_points WHERE {_HOST_CPU} AND host IS NOT NULL GROUP BY ALL),
    checks AS (
        SELECT host, unnest((SELECT list(check_ts) FROM {_CHECK_TIMES})) AS check_ts
        FROM (SELECT DISTINCT host FROM means)),
    states AS (
        SELECT checks.host, check_ts, avg(mean) AS average, {_ALERT_STATE} AS alert_state
        FROM checks LEFT JOIN means ON checks.host = means.host AND {_IN_LOOKBACK_WINDOW}
        GROUP BY checks.host, check_ts)
    SELECT host, check_ts,
        lag(alert_state, 1, 'no_data') OVER (PARTITION BY host ORDER BY check_ts) AS previous_state,
        alert_state, average
    FROM states QUALIFY previous_state <> alert_state"""

LEARNED_ALERT_THRESHOLDS = f"""
    WITH cpu AS (
        SELECT * FROM metric_points
        WHERE {_HOST_CPU} OR {metric("docker_container_cpu", "usage_percent")}),
    learned AS (
        SELECT measurement, field, host, count(*) AS train_count, avg(reading) AS baseline,
            IF(count(DISTINCT reading) = 1, min(reading), baseline + 3 * stddev_samp(reading))
                AS threshold
        FROM cpu WHERE point_ts < {MIDNIGHT}
        GROUP BY measurement, field, host HAVING count(*) >= 2)
    SELECT l.*, count(c.reading) AS scored_count,
        count(*) FILTER (c.reading > l.threshold) AS alert_count
    FROM learned l LEFT JOIN cpu c ON c.point_ts >= {MIDNIGHT} AND c.measurement = l.measurement
        AND c.field = l.field AND c.host IS NOT DISTINCT FROM l.host
    GROUP BY ALL"""

HEAP_GROWTH_TREND = f"""
    WITH points AS (
        SELECT {tag("jolokia_agent_url")} AS agent_url, field, reading, epoch_us(point_ts) AS time
        FROM metric_points WHERE agent_url IS NOT NULL
            AND {metric("java_lang_memory", "HeapMemoryUsage.used", "NonHeapMemoryUsage.used")})
    SELECT agent_url, field, count(*) AS point_count,
        IF(min(age) < 0, regr_slope(reading, age), NULL) AS bytes_per_second,
        regr_intercept(reading, age) + 3600 * bytes_per_second AS projected_bytes
    FROM (SELECT *, (time - max(time) OVER (PARTITION BY agent_url, field)) / 1e6 AS age
        FROM points)
    GROUP BY agent_url, field"""

# The exact readings, in ascending order, from which the medians are estimated.
HOURLY_READINGS = f"""
    SELECT measurement, field, {bucket("point_ts", 3600)} AS bucket_start,
        list_sort(list(reading)) AS readings
    FROM metric_points WHERE reading IS NOT NULL GROUP BY ALL"""

SERIES_GAP_FILL = rf"""
    WITH means AS (
        SELECT struct_pack(measurement, host, field, tag_set := coalesce(array_to_string(
                list_transform(tags, lambda t: regexp_replace(t.tag_name, '[, =]', '\\\0', 'g')
                    || '=' || regexp_replace(t.tag_value, '[, =]', '\\\0', 'g')), ','), ''))
                AS line,
            {bucket("point_ts", 10)} AS bucket_start, avg(reading) AS mean
        FROM metric_points GROUP BY ALL),
    slots AS (
        SELECT line, unnest(generate_series(min(bucket_start), max(bucket_start),
            INTERVAL 10 SECOND)) AS bucket_start
        FROM means GROUP BY line)
    SELECT line.measurement, line.host, line.tag_set, line.field, bucket_start, mean AS fill_null,
        coalesce(mean, 0) AS fill_zero,
        last_value(mean IGNORE NULLS) OVER (PARTITION BY line ORDER BY bucket_start)
            AS fill_previous
    FROM slots LEFT JOIN means USING (line, bucket_start)"""

RESPONSE_QUEUE_TOTAL = f"""
    SELECT host, bucket_start, sum(newest) AS total, count(*) AS series_count
    FROM (
        SELECT host, tags, {bucket("point_ts", 60)} AS bucket_start, {LATEST_READING} AS newest
        FROM metric_points
        WHERE {metric("kafka_network_request_channel_per_processor", "ResponseQueueSize")}
        GROUP BY ALL)
    GROUP BY ALL"""

RECENT_SERIES_POINTS = f"""
    SELECT seq, host, {tag("container_image")} AS container_image,
        {tag("container_name")} AS container_name, point_ts, reading,
        row_number() OVER (PARTITION BY host, tags ORDER BY point_ts, seq) AS point_no
    FROM metric_points
    WHERE measurement = 'docker_container_cpu' AND field = 'usage_percent'
        AND point_ts >= (SELECT max(point_ts) FROM metric_points) - INTERVAL 5 MINUTE
        AND {tag("cpu")} = 'cpu-total' AND regexp_matches(container_name, '_[0-9]*[0-7]$')"""

COUNTER_RATES = f"""
    WITH counted AS (
        FROM metric_points
        WHERE reading IS NOT NULL AND (ends_with(field, '-total')
            OR field IN ('usage_total', 'CollectionCount', 'CollectionTime', 'Count'))
        {qualify_latest_by_seq("measurement", "host", "tags", "field", "point_ts")}),
    steps AS (
        SELECT *, reading - lag(reading) OVER counter AS rise,
            (epoch_us(point_ts) - epoch_us(lag(point_ts) OVER counter)) / 1e6 AS seconds
        FROM counted
        WINDOW counter AS (PARTITION BY measurement, host, tags, field ORDER BY point_ts)),
    per_counter AS (
        SELECT measurement, host, tags, field, {bucket("point_ts", 60)} AS bucket_start,
            sum(IF(rise < 0, reading, rise)) AS risen, sum(seconds) AS seconds,
            count(*) FILTER (rise < 0) AS restarts
        FROM steps WHERE rise IS NOT NULL GROUP BY ALL)
    SELECT measurement, host, field, bucket_start, sum(risen) AS increase,
        sum(risen / seconds) AS rate_per_second, sum(restarts)::BIGINT AS restart_count,
        count(*) AS series_count
    FROM per_counter GROUP BY ALL"""
