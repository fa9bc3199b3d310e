"""Alerts, trends and series queries over the stored metric points."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import UTC, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession

from rillwork.functions.tags import tag_value, tag_equals, tag_matches
from rillwork.functions.times import timestamp_literal
from rillwork.operators.alerts import (
    AlertRule,
    evaluate_alert_checks,
    alert_transitions,
    count_exceedances,
    learn_thresholds,
)
from rillwork.operators.counters import compute_counter_deltas, rates_by_host
from rillwork.operators.rows import derive
from rillwork.operators.series import (
    TimeRange,
    resample_all_series,
    aggregate_by_bucket,
    is_metric,
    fit_linear_trend,
    number_series_points,
    readings,
    sum_latest_readings,
)
from rillwork.plans.dashboards import MEMORY, REQUEST_CHANNEL
from rillwork.sources.tables import read_table
from rillwork.streaming.run import Run, RunOptions

__all__ = [
    "approx_bucket_median",
    "counter_rates",
    "cpu_alert",
    "heap_growth_trend",
    "host_alert_transitions",
    "learned_alert_thresholds",
    "recent_series_points",
    "response_queue_total",
    "series_gap_fill",
]

CPU_ALERT = AlertRule("cpu", "usage_user", threshold=10)

# Matches the monotonic counter fields of containers, processes and clients.
COUNTER_FILTER = """field IN ('usage_total', 'CollectionCount', 'CollectionTime', 'Count')
    OR endswith(field, '-total')"""

HOST_CPU = is_metric("cpu", "usage_user")
CONTAINER_CPU = is_metric("docker_container_cpu", "usage_percent")

MONITORED_CONTAINER_FILTERS = (
    CONTAINER_CPU,
    tag_equals("cpu", "cpu-total"),
    tag_matches("container_name", "_[0-9]*[0-7]$"),
)

# The relative rank error of each bucket's approximate median is at most 1 / accuracy.
_PERCENTILE_ACCURACY = 1_000


def cpu_alert(
    spark: SparkSession,
    data_dir: str,
    rule: AlertRule = CPU_ALERT,
    time_range: TimeRange | None = None,
) -> DataFrame:
    """Check every minute whether user CPU averaged above 10 over the last five minutes."""
    return evaluate_alert_checks(
        read_table(spark, data_dir, "metric_points"), rule, time_range
    )


def host_alert_transitions(
    spark: SparkSession,
    data_dir: str,
    rule: AlertRule = CPU_ALERT,
    time_range: TimeRange | None = None,
) -> DataFrame:
    """Evaluate the CPU alert per host and return the state changes that would send notifications."""
    points = read_table(spark, data_dir, "metric_points")
    time_range = time_range or TimeRange.covering(points)
    return alert_transitions(
        points.where("host IS NOT NULL"), rule, ["host"], time_range
    )


def learned_alert_thresholds(
    spark: SparkSession,
    data_dir: str,
    options: RunOptions | None = None,
    train_until: datetime = datetime(2025, 3, 4, tzinfo=UTC),
) -> DataFrame:
    """Learn and store per-host CPU thresholds from points before `train_until`; score the rest."""
    keys = ["measurement", "field", "host"]
    cpu_points = readings(
        read_table(spark, data_dir, "metric_points"), HOST_CPU, CONTAINER_CPU
    )
    thresholds = learn_thresholds(
        cpu_points.where(f"point_ts < {timestamp_literal(train_until)}"), keys
    )
    stored_thresholds = (
        Run(spark, "learned_alert_thresholds", options)
        .log("thresholds")
        .add(thresholds)
    )
    return count_exceedances(
        cpu_points.where(f"point_ts >= {timestamp_literal(train_until)}"),
        stored_thresholds,
        keys,
    )


def heap_growth_trend(
    spark: SparkSession, data_dir: str, horizon: timedelta = timedelta(hours=1)
) -> DataFrame:
    """Fit a linear trend to each process's memory usage and extrapolate it to detect leaks."""
    memory_used_filter = is_metric(
        MEMORY, "HeapMemoryUsage.used", "NonHeapMemoryUsage.used"
    )
    points = readings(read_table(spark, data_dir, "metric_points"), memory_used_filter)
    process_points = derive(points, agent_url=tag_value("jolokia_agent_url")).where(
        "agent_url IS NOT NULL"
    )
    return fit_linear_trend(
        process_points, ["agent_url", "field"], horizon
    ).withColumnsRenamed(
        {"per_second": "bytes_per_second", "projected": "projected_bytes"}
    )


def approx_bucket_median(
    spark: SparkSession, data_dir: str, bucket: timedelta = timedelta(hours=1)
) -> DataFrame:
    """Estimate each metric's hourly median with a quantile sketch that scales to any bucket size."""
    return aggregate_by_bucket(
        readings(read_table(spark, data_dir, "metric_points")),
        ["measurement", "field"],
        bucket,
        point_count="count(*)",
        median_value=f"percentile_approx(reading, 0.5, {_PERCENTILE_ACCURACY})",
    )


def series_gap_fill(
    spark: SparkSession, data_dir: str, bucket: timedelta = timedelta(seconds=10)
) -> DataFrame:
    """Resample each series to a fixed interval; fill gaps with null, zero and the previous value."""
    return resample_all_series(
        read_table(spark, data_dir, "metric_points"), bucket
    ).selectExpr(
        "measurement",
        "host",
        "tag_set",
        "field",
        "bucket_start",
        "reading AS fill_null",
        "coalesce(reading, 0D) AS fill_zero",
        "last_reading AS fill_previous",
    )


def response_queue_total(
    spark: SparkSession, data_dir: str, bucket: timedelta = timedelta(minutes=1)
) -> DataFrame:
    """Sum the latest response queue size of each series per host and minute."""
    points = read_table(spark, data_dir, "metric_points")
    queue_sizes = readings(points, is_metric(REQUEST_CHANNEL, "ResponseQueueSize"))
    return sum_latest_readings(queue_sizes, ["host"], bucket)


def recent_series_points(
    spark: SparkSession,
    data_dir: str,
    now: datetime | None = None,
    lookback: timedelta = timedelta(minutes=5),
    conditions: Sequence[str] = MONITORED_CONTAINER_FILTERS,
) -> DataFrame:
    """Return the recent points of each series matching `conditions`, numbered oldest first.

    `now` defaults to the timestamp of the latest point.
    """
    points = read_table(spark, data_dir, "metric_points")
    time_range = TimeRange.ending(now or TimeRange.covering(points).last, lookback)
    return number_series_points(points, time_range, conditions).selectExpr(
        "seq",
        "host",
        f"{tag_value('container_image')} AS container_image",
        f"{tag_value('container_name')} AS container_name",
        "point_ts",
        "reading",
        "point_no",
    )


def counter_rates(
    spark: SparkSession, data_dir: str, bucket: timedelta = timedelta(minutes=1)
) -> DataFrame:
    """Compute each minute's increase and rate from cumulative counters, handling counter resets."""
    points = readings(read_table(spark, data_dir, "metric_points"), COUNTER_FILTER)
    return rates_by_host(compute_counter_deltas(points), bucket)
