"""DuckDB SQL reference queries for the dashboard jobs."""

from rillwork.plans.shared_sql import LATEST_READING, bucket, time_grid, metric, tag

_MINUTE = bucket("point_ts", 60)
_TEN_SECONDS = bucket("point_ts", 10)
_REQUEST_CHANNEL = "kafka_network_request_channel_per_processor"


def _minute_panel_sql(
    panel: str, group_expr: str, agg_expr: str, predicate: str
) -> str:
    return f"""
        SELECT '{panel}' AS panel, {group_expr} AS group_value, {_MINUTE} AS bucket_start,
            {agg_expr} AS reading
        FROM metric_points WHERE {predicate} AND {group_expr} IS NOT NULL GROUP BY ALL"""


def _host_panel_sql(panel: str, stat_name: str, agg_expr: str, predicate: str) -> str:
    return f"""
        SELECT '{panel}' AS panel, host, {stat_name} AS stat_name, {_TEN_SECONDS} AS bucket_start,
            {agg_expr} AS reading
        FROM metric_points WHERE {predicate} AND host IS NOT NULL GROUP BY ALL"""


def _gap_fill_sql(
    series_keys: str, bucket_seconds: int, fill_expr: str, *panel_queries: str
) -> str:
    return f"""
        WITH buckets AS ({" UNION ALL ".join(panel_queries)}),
        slots AS (
            SELECT *, unnest((SELECT list(bucket_start) FROM {time_grid(bucket_seconds)})) AS bucket_start
            FROM (SELECT DISTINCT {series_keys} FROM buckets))
        SELECT {series_keys}, bucket_start, {fill_expr} AS reading
        FROM slots LEFT JOIN buckets USING ({series_keys}, bucket_start)"""


CPU_DASHBOARD = _gap_fill_sql(
    "panel, group_value",
    60,
    "reading",
    _minute_panel_sql(
        "overall_cpu", "'all'", "avg(reading)", metric("cpu", "usage_user")
    ),
    _minute_panel_sql(
        "container_cpu",
        f"coalesce({tag('container_image')}, '')",
        "avg(reading)",
        metric("docker_container_cpu", "usage_percent"),
    ),
)

_PROCESS_TAG = tag("jolokia_agent_url")
_MEMORY = "java_lang_memory"
_GC = "java_lang_garbage_collector"
_THREADS = "java_lang_threading"

JVM_DASHBOARD = _gap_fill_sql(
    "panel, group_value",
    60,
    "IF(panel = 'gc_time', coalesce(reading, 0), reading)",
    _minute_panel_sql(
        "heap_used",
        _PROCESS_TAG,
        "avg(reading)",
        metric(_MEMORY, "HeapMemoryUsage.used"),
    ),
    _minute_panel_sql(
        "non_heap_used",
        _PROCESS_TAG,
        "avg(reading)",
        metric(_MEMORY, "NonHeapMemoryUsage.used"),
    ),
    _minute_panel_sql(
        "gc_count", "'all'", "sum(reading)", metric(_GC, "CollectionCount")
    ),
    _minute_panel_sql(
        "gc_time", "'all'", "median(reading)", metric(_GC, "CollectionTime")
    ),
    _minute_panel_sql(
        "max_threads", "'all'", "max(reading)", metric(_THREADS, "ThreadCount")
    ),
    _minute_panel_sql(
        "peak_threads", "'all'", LATEST_READING, metric(_THREADS, "PeakThreadCount")
    ),
)

BROKER_DASHBOARD = _gap_fill_sql(
    "panel, host, stat_name",
    10,
    """IF(panel = 'controller', reading, last_value(reading IGNORE NULLS)
        OVER (PARTITION BY panel, host, stat_name ORDER BY bucket_start))""",
    _host_panel_sql(
        "request_queue",
        "''",
        "median(reading)",
        metric(_REQUEST_CHANNEL, "RequestQueueSize"),
    ),
    _host_panel_sql(
        "response_queue",
        "''",
        "sum(reading)",
        f"{metric(_REQUEST_CHANNEL, 'ResponseQueueSize')} AND {tag('name')} = 'ResponseQueueSize'",
    ),
    _host_panel_sql(
        "purgatory",
        "''",
        LATEST_READING,
        f"""{metric("kafka_server_delayed_operation_purgatory", "PurgatorySize")}
            AND {tag("delayedOperation")} = 'Produce'""",
    ),
    _host_panel_sql(
        "controller",
        f"coalesce({tag('name')}, '')",
        "avg(reading)",
        metric("kafka_controller_controller_stats", "Count"),
    ),
)

_CLIENT_BYTES = metric(
    "kafka_consumer_metrics", "incoming-byte-total", "incoming-byte-rate"
)
_STREAM_PROCESS_METRICS = metric(
    "kafka_streams_stream_metrics", "process-rate", "process-total"
)

CLIENT_DASHBOARDS = _gap_fill_sql(
    "measurement, field, client_id",
    60,
    "reading",
    f"""
    SELECT measurement, field, {tag("client-id")} AS client_id, {_MINUTE} AS bucket_start,
        IF(field = 'record-send-total', {LATEST_READING}, avg(reading)) AS reading
    FROM metric_points WHERE client_id IS NOT NULL AND ({_CLIENT_BYTES} OR {_STREAM_PROCESS_METRICS}
        OR {metric("kafka_consumer_metrics", "request-size-avg", "request-size-max")}
        OR {metric("kafka_consumer_consumer_coordinator_metrics", "assigned-partitions")}
        OR {metric("kafka_producer_producer_metrics", "record-send-rate", "record-send-total")})
    GROUP BY measurement, field, client_id, bucket_start""",
)

CLIENT_CURRENT_SHARE = f"""
    WITH means AS (
        SELECT measurement, field, coalesce({tag("client-id")}, '') AS client_id,
            {_MINUTE} AS bucket_start, avg(reading) AS current_value
        FROM metric_points WHERE {_CLIENT_BYTES} OR {_STREAM_PROCESS_METRICS} OR
            {metric("kafka_producer_producer_metrics", "outgoing-byte-total", "outgoing-byte-rate")}
        GROUP BY ALL)
    SELECT *,
        current_value / nullif(sum(current_value) OVER (PARTITION BY measurement, field), 0)
            AS share
    FROM (SELECT * FROM means
        QUALIFY bucket_start = max(bucket_start)
            OVER (PARTITION BY measurement, field, client_id))"""

DASHBOARD_TAG_VALUES = """
    WITH lookups(measurement, tag_name) AS (VALUES
        ('java_lang_memory', 'jolokia_agent_url'),
        ('kafka_server_broker_topic_metrics_per_topic', 'host'),
        ('kafka_consumer_metrics', 'client-id'),
        ('kafka_producer_producer_metrics', 'client-id'),
        ('kafka_streams_stream_metrics', 'client-id')),
    all_tags AS (
        SELECT measurement, unnest(tags, recursive := true) FROM metric_points
        UNION SELECT measurement, 'host', host FROM metric_points WHERE host IS NOT NULL)
    SELECT *, row_number() OVER (PARTITION BY measurement, tag_name ORDER BY tag_value) AS sort_no
    FROM all_tags JOIN lookups USING (measurement, tag_name)"""
