"""Jobs that compute monitoring dashboard data for all hosts, processes and clients at once."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession

from rillwork.functions.sql import literal
from rillwork.functions.tags import tag_value, tag_equals
from rillwork.operators.panels import (
    Panel,
    compute_current_shares,
    build_time_series_panels,
)
from rillwork.operators.rows import derive
from rillwork.operators.series import TimeRange, is_metric, distinct_tag_values
from rillwork.sources.tables import read_table

__all__ = [
    "broker_dashboard",
    "client_current_share",
    "client_dashboards",
    "cpu_dashboard",
    "dashboard_tag_values",
    "jvm_dashboard",
]

MINUTE = timedelta(minutes=1)

# Measurement names written by the metrics collection agents.
MEMORY = "java_lang_memory"
GARBAGE_COLLECTOR = "java_lang_garbage_collector"
THREADING = "java_lang_threading"
REQUEST_CHANNEL = "kafka_network_request_channel_per_processor"
PURGATORY = "kafka_server_delayed_operation_purgatory"
CONTROLLER = "kafka_controller_controller_stats"
BROKER_TOPICS = "kafka_server_broker_topic_metrics_per_topic"
CONSUMER = "kafka_consumer_metrics"
COORDINATOR = "kafka_consumer_consumer_coordinator_metrics"
PRODUCER = "kafka_producer_producer_metrics"
STREAMS = "kafka_streams_stream_metrics"


def _tag_or_empty(name: str) -> str:
    return f"coalesce({tag_value(name)}, '')"


_OVERALL_LABELS = {"group_value": "'all'"}
_IMAGE_LABELS = {"group_value": _tag_or_empty("container_image")}
_PROCESS_LABELS = {"group_value": tag_value("jolokia_agent_url")}
_HOST_LABELS = {"host": "host", "stat_name": "''"}
_HOST_AND_NAME_LABELS = {"host": "host", "stat_name": _tag_or_empty("name")}

CONTAINER_CPU_PANEL = Panel(
    "container_cpu", "docker_container_cpu", "usage_percent", "mean", _IMAGE_LABELS
)
CPU_PANELS = (
    Panel("overall_cpu", "cpu", "usage_user", "mean", _OVERALL_LABELS),
    CONTAINER_CPU_PANEL,
)
JVM_PANELS = (
    Panel("heap_used", MEMORY, "HeapMemoryUsage.used", "mean", _PROCESS_LABELS),
    Panel("non_heap_used", MEMORY, "NonHeapMemoryUsage.used", "mean", _PROCESS_LABELS),
    Panel("gc_count", GARBAGE_COLLECTOR, "CollectionCount", "sum", _OVERALL_LABELS),
    Panel(
        "gc_time",
        GARBAGE_COLLECTOR,
        "CollectionTime",
        "median",
        _OVERALL_LABELS,
        fill="zero",
    ),
    Panel("max_threads", THREADING, "ThreadCount", "max", _OVERALL_LABELS),
    Panel("peak_threads", THREADING, "PeakThreadCount", "last", _OVERALL_LABELS),
)
BROKER_PANELS = (
    Panel(
        "request_queue",
        REQUEST_CHANNEL,
        "RequestQueueSize",
        "median",
        _HOST_LABELS,
        fill="previous",
    ),
    Panel(
        "response_queue",
        REQUEST_CHANNEL,
        "ResponseQueueSize",
        "sum",
        _HOST_LABELS,
        where=tag_equals("name", "ResponseQueueSize"),
        fill="previous",
    ),
    Panel(
        "purgatory",
        PURGATORY,
        "PurgatorySize",
        "last",
        _HOST_LABELS,
        where=tag_equals("delayedOperation", "Produce"),
        fill="previous",
    ),
    Panel("controller", CONTROLLER, "Count", "mean", _HOST_AND_NAME_LABELS),
)

# Maps each client dashboard to the (measurement, field, statistic) of its graphs.
CLIENT_GRAPHS = {
    "consumer": (
        (CONSUMER, "incoming-byte-total", "mean"),
        (CONSUMER, "incoming-byte-rate", "mean"),
        (CONSUMER, "request-size-avg", "mean"),
        (CONSUMER, "request-size-max", "mean"),
        (COORDINATOR, "assigned-partitions", "mean"),
    ),
    "producer": (
        (PRODUCER, "record-send-rate", "mean"),
        (PRODUCER, "record-send-total", "last"),
    ),
    "streams": ((STREAMS, "process-rate", "mean"), (STREAMS, "process-total", "mean")),
}
CLIENT_PIE_METRICS = (
    is_metric(CONSUMER, "incoming-byte-total", "incoming-byte-rate"),
    is_metric(PRODUCER, "outgoing-byte-total", "outgoing-byte-rate"),
    is_metric(STREAMS, "process-total", "process-rate"),
)
TAG_LOOKUPS = (
    (MEMORY, "jolokia_agent_url"),
    (BROKER_TOPICS, "host"),
    (CONSUMER, "client-id"),
    (PRODUCER, "client-id"),
    (STREAMS, "client-id"),
)


def cpu_dashboard(
    spark: SparkSession,
    data_dir: str,
    span: TimeRange | None = None,
    bucket: timedelta = MINUTE,
) -> DataFrame:
    """Build time series of overall user CPU and CPU per container image, leaving gaps visible."""
    return build_time_series_panels(
        read_table(spark, data_dir, "metric_points"), CPU_PANELS, bucket, span
    )


def jvm_dashboard(
    spark: SparkSession,
    data_dir: str,
    span: TimeRange | None = None,
    bucket: timedelta = MINUTE,
) -> DataFrame:
    """Build time series of per-process memory usage, garbage collection and thread counts."""
    return build_time_series_panels(
        read_table(spark, data_dir, "metric_points"), JVM_PANELS, bucket, span
    )


def broker_dashboard(
    spark: SparkSession,
    data_dir: str,
    span: TimeRange | None = None,
    bucket: timedelta = timedelta(seconds=10),
) -> DataFrame:
    """Build time series of queue sizes, purgatory size and controller counts per broker."""
    return build_time_series_panels(
        read_table(spark, data_dir, "metric_points"), BROKER_PANELS, bucket, span
    )


def client_dashboards(
    spark: SparkSession,
    data_dir: str,
    span: TimeRange | None = None,
    bucket: timedelta = MINUTE,
    dashboard: str | None = None,
    client_id: str | None = None,
) -> DataFrame:
    """Build consumer, producer and Kafka Streams time series.

    Pass `dashboard` or `client_id` to restrict the output to a single dashboard or client.
    """
    selected_dashboards = (
        CLIENT_GRAPHS.values() if dashboard is None else [CLIENT_GRAPHS[dashboard]]
    )
    panels = [
        Panel(
            f"{measurement}/{field}",
            measurement,
            field,
            statistic,
            {
                "measurement": literal(measurement),
                "field": literal(field),
                "client_id": tag_value("client-id"),
            },
            where="true" if client_id is None else tag_equals("client-id", client_id),
        )
        for graphs in selected_dashboards
        for measurement, field, statistic in graphs
    ]
    points = read_table(spark, data_dir, "metric_points")
    return build_time_series_panels(points, panels, bucket, span).drop("panel")


def client_current_share(
    spark: SparkSession, data_dir: str, bucket: timedelta = MINUTE
) -> DataFrame:
    """Compute each client's current value and share of the total for the pie charts."""
    points = read_table(spark, data_dir, "metric_points")
    client_points = derive(points, client_id=_tag_or_empty("client-id"))
    return compute_current_shares(
        client_points, CLIENT_PIE_METRICS, "client_id", bucket
    )


def dashboard_tag_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the sorted, distinct tag values that populate the dashboard filters."""
    return distinct_tag_values(
        read_table(spark, data_dir, "metric_points"), TAG_LOOKUPS
    )
