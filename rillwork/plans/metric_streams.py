"""Jobs that process the metric line and metric point streams."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession

from rillwork.functions.sql import literal
from rillwork.functions.text import (
    first_word,
    utf16_length,
    window_span_label,
    worker_name,
)
from rillwork.operators.aggregates import PROCESSING_TIME, count_by_key, window_counts
from rillwork.operators.keyed import PARTITION_KEYS
from rillwork.operators.ordered import total
from rillwork.operators.panels import Panel, build_time_series_panels
from rillwork.operators.routing import route_records
from rillwork.operators.rows import aggregate, derive, derive_once, union_all
from rillwork.operators.series import (
    LATEST_READING,
    TimeRange,
    aggregate_by_bucket,
    readings,
)
from rillwork.plans.dashboards import CONTAINER_CPU_PANEL
from rillwork.sinks.metric_store import MetricStore
from rillwork.sources.metric_points import parse_lines, get_rejected_lines
from rillwork.sources.tables import read_table
from rillwork.storage import cached
from rillwork.streaming.flush import PeriodicFlusher, compute_flush_stats
from rillwork.streaming.run import BatchHandler, Run, RunOptions
from rillwork.streaming.state import RunningState

__all__ = [
    "approx_series_cardinality",
    "metric_lines_to_panel",
    "metric_minute_rollup",
    "metric_store_load",
    "metric_topic_fan_out",
    "periodic_flush_batches",
    "processing_time_counts",
    "running_measurement_count",
]

COUNT_WINDOW = timedelta(seconds=10)

# Fan-out output topics. Each branch topic maps to a predicate on the line length.
COPY_TOPIC = "telegraf-input-by-thread"
TOTAL_TOPIC = "telegraf-global-count"
WINDOW_TOPIC = "telegraf-10s-window-count"
LENGTH_BRANCHES = {
    "telegraf-length-divisible-by-3": "length % 3 = 0",
    "telegraf-length-divisible-by-5": "length % 5 = 0",
    "telegraf-length-divisible-by-neither-3-nor-5": "true",
}

# Log2 of the HyperLogLog register count; 14 gives a standard error of 0.8%.
_SKETCH_BITS = 14


def _read_lines_with_first_word(run: Run, data_dir: str) -> DataFrame:
    """Stream non-null lines with their first `word`, which is the measurement in a valid line."""
    lines = run.stream(data_dir, "metric_lines").where("record_value IS NOT NULL")
    return derive(lines, word=first_word("record_value"))


def metric_store_load(
    spark: SparkSession,
    data_dir: str,
    options: RunOptions | None = None,
    query_name: str = "loader",
) -> DataFrame:
    """Parse the stream of metric lines into typed points, and upsert them into the metric store."""
    with Run(spark, "metric_store_load", options) as run:
        store = _start_metric_store(
            run, run.stream(data_dir, "metric_lines"), query_name
        )
    return store.points()


def _start_metric_store(run: Run, records: DataFrame, query_name: str) -> MetricStore:
    quarantine = run.log("quarantine")
    store = MetricStore(run.spark, run.path("metrics"))

    def load_batch(batch: DataFrame, batch_id: int) -> None:
        quarantine.append(get_rejected_lines(batch), batch_id)
        store.upsert(parse_lines(batch), batch_id)

    run.start(query_name, records, load_batch)
    return store


def metric_lines_to_panel(
    spark: SparkSession,
    data_dir: str,
    options: RunOptions | None = None,
    panel: Panel = CONTAINER_CPU_PANEL,
    time_range: TimeRange | None = None,
    bucket: timedelta = timedelta(minutes=1),
) -> DataFrame:
    """Load new raw lines into the metric store, then query it for a dashboard panel."""
    with Run(spark, "metric_lines_to_panel", options) as run:
        store = _start_metric_store(run, run.stream(data_dir, "metric_lines"), "loader")
    return build_time_series_panels(
        store.readings(panel.measurement, time_range), [panel], bucket, time_range
    )


def _fan_out_lines(lines: DataFrame) -> DataFrame:
    lines_with_length = derive_once(lines, length=utf16_length("record_value"))
    tagged_expr = f"concat({worker_name()}, ' ', record_value)"
    return derive(
        route_records(lines_with_length, LENGTH_BRANCHES), tagged=tagged_expr
    ).selectExpr(
        "seq",
        "record_ts",
        "record_key",
        f"stack(2, topic, record_value, {literal(COPY_TOPIC)}, tagged) AS (topic, record_value)",
    )


def metric_topic_fan_out(
    spark: SparkSession, data_dir: str, options: RunOptions | None = None
) -> DataFrame:
    """Fan out metric lines to a tagged copy, three length branches, two counts and a flush log."""
    with Run(spark, "metric_topic_fan_out", options) as run:
        lines = _read_lines_with_first_word(run, data_dir)
        fan_out_log = run.publish(
            "copy", _fan_out_lines(lines), run.log("topics", ["topic"])
        )

        window_label = window_span_label("word", "window_start", "window_end")
        counts_by_topic = {
            TOTAL_TOPIC: derive(count_by_key(lines, ["word"]), key="word"),
            WINDOW_TOPIC: derive(
                window_counts(lines, ["word"], COUNT_WINDOW), key=window_label
            ),
        }
        count_tables = {
            topic: run.table(topic, ["record_key"]) for topic in counts_by_topic
        }
        for topic, counts in counts_by_topic.items():
            records = counts.selectExpr(
                "key AS record_key", "record_count AS record_value"
            )
            run.start(topic, records, count_tables[topic].merge)

        # Records stay in the source between triggers, so stopping the query loses no buffered data.
        flush_log = run.log("flushes")
        buffered = derive(
            lines.select(*PARTITION_KEYS, "log_offset"), flush_ts=PROCESSING_TIME
        )
        run.start(
            "flush",
            buffered,
            lambda batch, batch_id: flush_log.append(
                compute_flush_stats(batch), batch_id
            ),
            every=COUNT_WINDOW,
        )

    untagged_expr = "substr(record_value, instr(record_value, ' ') + 1)"
    return union_all(
        fan_out_log.read().selectExpr(
            "topic AS out_topic",
            "string(seq) AS out_key",
            f"IF(topic = {literal(COPY_TOPIC)}, {untagged_expr}, record_value) AS line",
        ),
        *[
            table.read().selectExpr(
                f"{literal(topic)} AS out_topic",
                "record_key AS out_key",
                "record_value AS total",
            )
            for topic, table in count_tables.items()
        ],
    )


def running_measurement_count(
    spark: SparkSession, data_dir: str, options: RunOptions | None = None
) -> DataFrame:
    """Write a changelog of running counts per measurement, with one row per input line."""
    with Run(spark, "running_measurement_count", options, in_order=True) as run:
        count_state = RunningState(
            run, "counts", ["word"], "seq", running_count=total()
        )
        changelog = run.log("changelog")

        def update_counts(batch: DataFrame, batch_id: int) -> None:
            with cached(batch):
                changelog.append(count_state.advance(batch, batch_id), batch_id)

        run.start(
            "count",
            _read_lines_with_first_word(run, data_dir).select("seq", "word"),
            update_counts,
        )
    return changelog.read()


def processing_time_counts(
    spark: SparkSession,
    data_dir: str,
    options: RunOptions | None = None,
    window: timedelta = COUNT_WINDOW,
) -> DataFrame:
    """Count metric lines per first word in processing-time windows."""
    with Run(spark, "processing_time_counts", options) as run:
        lines = _read_lines_with_first_word(run, data_dir)
        # Records are never late in processing time, so state for past windows can be evicted.
        counts = window_counts(
            lines, ["word"], window, time=PROCESSING_TIME, grace=window
        )
        table = run.table("counts", ["word", "window_start"])
        run.start("count", counts, table.merge)
    return table.read()


def periodic_flush_batches(
    spark: SparkSession,
    data_dir: str,
    options: RunOptions | None = None,
    period: timedelta = COUNT_WINDOW,
    sink: BatchHandler | None = None,
) -> DataFrame:
    """Buffer records per partition, flush them to `sink` every period, and return flush stats."""
    with Run(spark, "periodic_flush_batches", options, in_order=True) as run:
        flush_log = run.log("flushes")

        def flush(records: DataFrame, batch_id: int) -> None:
            if sink and not records.isEmpty():
                sink(records, batch_id)
            flush_log.append(compute_flush_stats(records), batch_id)

        records = run.stream(data_dir, "metric_lines")
        run.start("flush", records, PeriodicFlusher(run, period, flush).accept)
    return flush_log.read()


def metric_minute_rollup(
    spark: SparkSession,
    data_dir: str,
    options: RunOptions | None = None,
    bucket: timedelta = timedelta(minutes=1),
) -> DataFrame:
    """Incrementally maintain per-minute statistics for each metric and host."""
    keys = ["measurement", "field", "host"]
    with Run(spark, "metric_minute_rollup", options) as run:
        statistics = aggregate_by_bucket(
            readings(run.stream(data_dir, "metric_points")),
            keys,
            bucket,
            point_count="count(*)",
            sum_value="sum(reading)",
            mean_value="avg(reading)",
            min_value="min(reading)",
            max_value="max(reading)",
            last_value=LATEST_READING,
        )
        rollup = run.table("rollup", [*keys, "bucket_start"])
        run.start("rollup", statistics, rollup.merge)
    return rollup.read()


def approx_series_cardinality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct values and series per tag, to find high-cardinality tags."""
    lines = parse_lines(read_table(spark, data_dir, "metric_lines"))
    series = lines.selectExpr("measurement", "tags", "xxhash64(tags) AS series_id")
    return aggregate(
        series.selectExpr("measurement", "series_id", "inline(tags)"),
        ["measurement", "tag_name"],
        line_count="count(*)",
        distinct_values=f"hll_sketch_estimate(hll_sketch_agg(xxhash64(tag_value), {_SKETCH_BITS}))",
        distinct_series=f"hll_sketch_estimate(hll_sketch_agg(series_id, {_SKETCH_BITS}))",
    )
