"""DuckDB SQL reference queries for the log jobs."""

from rillwork.plans.shared_sql import bucket, json_object, metric, tag, text

_ISO_TIME = (
    r"\d{4}-\d\d-\d\dT([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d{1,6})?(Z|[+-]\d\d:\d\d)"
)

LOG_STORE_LOAD = f"""
    SELECT make_timestamp(epoch_us(log_ts))::DATE AS log_day, * FROM (
        SELECT coalesce(
                IF(regexp_full_match(written, '{_ISO_TIME}'),
                    TRY_CAST(written AS TIMESTAMPTZ), NULL),
                received_ts) AS log_ts,
            sender, {text("doc", "docker.name")} AS container_name,
            {text("doc", "docker.image")} AS image,
            IF(doc IS NULL, payload, {text("doc", "message")}) AS message,
            doc IS NULL AS parse_failed
        FROM (SELECT *, {json_object("payload")} AS doc, {text("doc", "@timestamp")} AS written
            FROM container_logs WHERE payload IS NOT NULL))
    WHERE image IS NULL OR NOT starts_with(image, 'logstash')"""

RECENT_LOGS = f"""
    WITH latest AS (SELECT max(received_ts) AS now FROM container_logs)
    SELECT row_number() OVER (
            ORDER BY log_ts DESC, container_name NULLS LAST, message NULLS LAST)::INT AS row_no,
        log_ts, container_name, message
    FROM ({LOG_STORE_LOAD})
    WHERE log_ts BETWEEN (FROM latest) - INTERVAL 5 MINUTE AND (FROM latest)
    QUALIFY row_no <= 500"""

IMAGE_CPU_WITH_LOGS = f"""
    WITH cpu AS (
        SELECT {tag("container_image")} AS image, {bucket("point_ts", 60)} AS bucket_start,
            avg(reading) AS cpu_mean, max(reading) AS cpu_max
        FROM metric_points
        WHERE {metric("docker_container_cpu", "usage_percent")} AND image IS NOT NULL GROUP BY ALL),
    logs AS (
        SELECT split_part(image, ':', 1) AS image, {bucket("log_ts", 60)} AS bucket_start,
            count(*) AS lines, count(*) FILTER (starts_with(message, 'ERROR')) AS errors
        FROM ({LOG_STORE_LOAD}) WHERE image IS NOT NULL GROUP BY ALL)
    SELECT image, bucket_start, cpu_mean, cpu_max, coalesce(lines, 0) AS log_count,
        coalesce(errors, 0) AS error_count
    FROM cpu FULL JOIN logs USING (image, bucket_start)"""

# Expected total per image when the counts of the extracted patterns are summed.
MESSAGE_COUNTS = f"""
    SELECT IF(image IS NULL, NULL, split_part(image, ':', 1)) AS image, count(*) AS log_count
    FROM ({LOG_STORE_LOAD}) WHERE NOT parse_failed AND message IS NOT NULL GROUP BY ALL"""
