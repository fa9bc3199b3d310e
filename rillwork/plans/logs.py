"""Jobs that ingest and analyze container logs."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import asc_nulls_last, desc, row_number

from rillwork.functions.tags import tag_value
from rillwork.functions.times import utc_date
from rillwork.operators.log_patterns import extract_log_patterns
from rillwork.operators.rows import derive, union_all
from rillwork.operators.series import TimeRange, aggregate_by_bucket, readings
from rillwork.plans.monitoring import CONTAINER_CPU
from rillwork.sources.logs import parse_logs
from rillwork.sources.tables import read_table
from rillwork.streaming.run import Run, RunOptions

__all__ = [
    "image_cpu_with_logs",
    "log_message_patterns",
    "log_store_load",
    "recent_logs",
]

_UNVERSIONED_IMAGE = "substring_index(image, ':', 1)"


def log_store_load(
    spark: SparkSession, data_dir: str, options: RunOptions | None = None
) -> DataFrame:
    """Write the container log stream partitioned by day, excluding the collector's own logs."""
    with Run(spark, "log_store_load", options) as run:
        logs = parse_logs(run.stream(data_dir, "container_logs"))
        logs_with_day = logs.selectExpr(f"{utc_date('log_ts')} AS log_day", "*")
        store = run.publish("load", logs_with_day, run.log("logs", ["log_day"]))
    return store.read()


def recent_logs(
    spark: SparkSession,
    data_dir: str,
    now: datetime | None = None,
    lookback: timedelta = timedelta(minutes=5),
    count: int = 500,
) -> DataFrame:
    """Return the latest `count` logs within `lookback`. `now` defaults to max(`received_ts`)."""
    raw_logs = read_table(spark, data_dir, "container_logs")
    time_range = TimeRange.ending(
        now or TimeRange.covering(raw_logs, "received_ts").last, lookback
    )
    logs_in_range = parse_logs(raw_logs).where(time_range.holds("log_ts"))
    sort_order = [
        desc("log_ts"),
        asc_nulls_last("container_name"),
        asc_nulls_last("message"),
    ]
    latest = (
        logs_in_range.select("log_ts", "container_name", "message")
        .orderBy(*sort_order)
        .limit(count)
    )
    # The limit runs as a per-task top-N, so this unpartitioned window gets at most `count` rows.
    return latest.select(
        row_number().over(Window.orderBy(*sort_order)).alias("row_no"), "*"
    )


def image_cpu_with_logs(
    spark: SparkSession, data_dir: str, bucket_size: timedelta = timedelta(minutes=1)
) -> DataFrame:
    """Aggregate CPU usage, log count and error count per container image and time bucket."""
    cpu = readings(
        read_table(spark, data_dir, "metric_points"), CONTAINER_CPU
    ).selectExpr(f"{tag_value('container_image')} AS image", "point_ts", "reading")
    logs = parse_logs(read_table(spark, data_dir, "container_logs")).selectExpr(
        f"{_UNVERSIONED_IMAGE} AS image",
        "log_ts AS point_ts",
        "startswith(message, 'ERROR') IS TRUE AS is_error",
    )
    return aggregate_by_bucket(
        union_all(cpu, logs).where("image IS NOT NULL"),
        ["image"],
        bucket_size,
        cpu_mean="avg(reading)",
        cpu_max="max(reading)",
        log_count="count(is_error)",
        error_count="count_if(is_error)",
    )


def log_message_patterns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract recurring patterns from log messages and count their occurrences per image."""
    logs = parse_logs(read_table(spark, data_dir, "container_logs")).where(
        "NOT parse_failed"
    )
    return extract_log_patterns(derive(logs, image=_UNVERSIONED_IMAGE), by=["image"])
