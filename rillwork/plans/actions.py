"""Jobs that route, apply and count records from the action stream."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession

from rillwork.domain import ACTION_TOPIC, ENTITIES, METRIC_TOPIC
from rillwork.functions.json_text import OBJECT, to_compact_json
from rillwork.functions.sql import case_when, literal, struct
from rillwork.functions.tags import from_tag_set, tag_value
from rillwork.functions.times import from_epoch_nanos
from rillwork.operators.actions import (
    actions_to_changes,
    apply_changes,
    find_orphaned_rows,
    route,
)
from rillwork.operators.aggregates import window_counts
from rillwork.operators.change_events import parse_events, with_metric_line
from rillwork.operators.entities import ROW_KEYS
from rillwork.operators.rows import derive
from rillwork.operators.series import aggregate_by_bucket
from rillwork.sinks.batch_log import BATCH_ID
from rillwork.sinks.database import merge_into_database
from rillwork.sinks.metric_store import MetricStore
from rillwork.sources.databases import JdbcDatabase, read_dump
from rillwork.sources.json_topics import read_json
from rillwork.sources.metric_points import (
    to_metric_samples,
    json_to_points,
    lines_to_points,
    parse_lines,
)
from rillwork.sources.tables import read_table
from rillwork.sources.topics import subscribe
from rillwork.storage import materialize
from rillwork.streaming.archive import JSON_OPTIONS
from rillwork.streaming.capture import RECORD_ORDER, ActionCapture
from rillwork.streaming.replicas import ReplicaTables
from rillwork.streaming.run import Run, RunOptions
from rillwork.streaming.totals import add_to_totals

__all__ = [
    "action_counts_to_metrics",
    "actions_to_database",
    "actions_to_metric_store",
    "change_activity",
    "orphan_rows_after_actions",
    "overlapping_action_counts",
    "route_actions",
]

# Maps each windowed action count topic to its grouping field.
COUNT_TOPICS = {"BY_OPERATION": "OPERATION", "BY_CLASS": "CLAZZ"}
COUNT_MEASUREMENT = "kafka_consumer"
COUNT_SUFFIX = "_ksql"


def _read_action_stream(run: Run, data_dir: str) -> DataFrame:
    return subscribe(run.stream(data_dir, "json_records"), ACTION_TOPIC)


def _read_valid_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    records = subscribe(read_table(spark, data_dir, "json_records"), ACTION_TOPIC)
    return actions_to_changes(records).where("status = 'ok'")


def route_actions(
    spark: SparkSession, data_dir: str, options: RunOptions | None = None
) -> DataFrame:
    """Route valid actions to their class topic and the audit topic; quarantine invalid ones."""
    with Run(spark, "route_actions", options) as run:
        topic_log = run.checked_log("topics", ["topic"])
        run.publish("route", route(_read_action_stream(run, data_dir)), topic_log)
    return topic_log.accepted().selectExpr(
        "seq", "topic AS out_topic", "record_key", "record_value"
    )


def actions_to_database(
    spark: SparkSession,
    data_dir: str,
    options: RunOptions | None = None,
    database: JdbcDatabase | None = None,
) -> DataFrame:
    """Merge the action stream into the member, address and team tables.

    The tables are stored as Parquet. If `database` is given, changes are also merged into its
    tables of the same names.
    """
    with Run(spark, "actions_to_database", options) as run:
        replicas = ReplicaTables(run, read_dump(spark, data_dir, ENTITIES))

        def merge_batch(changes: DataFrame, batch_id: int) -> None:
            replicas.merge(changes, batch_id)
            if database is not None:
                for entity in ENTITIES:
                    merge_into_database(
                        replicas.changes(entity, batch_id), database, entity.name
                    )

        run.start(
            "apply", actions_to_changes(_read_action_stream(run, data_dir)), merge_batch
        )
    return replicas.read()


def orphan_rows_after_actions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find members and addresses left orphaned after all actions, since deletes do not cascade."""
    keys_df = read_dump(spark, data_dir, ENTITIES).select(*ROW_KEYS, "team_id")
    return find_orphaned_rows(
        materialize(apply_changes(keys_df, _read_valid_changes(spark, data_dir)))
    )


def overlapping_action_counts(
    spark: SparkSession,
    data_dir: str,
    options: RunOptions | None = None,
    size: timedelta = timedelta(seconds=60),
    advance: timedelta = timedelta(seconds=20),
) -> DataFrame:
    """Count actions per operation in sliding windows."""
    with Run(spark, "overlapping_action_counts", options) as run:
        actions = read_json(_read_action_stream(run, data_dir), {"operation": "string"})
        counts = window_counts(
            actions.where("operation IS NOT NULL"), ["operation"], size, advance
        )
        counts_table = run.table("counts", ["operation", "window_start"])
        run.start("count", counts, counts_table.merge)
    return counts_table.read()


def _build_count_records(actions: DataFrame, window: timedelta) -> DataFrame:
    """Build JSON records of the updated counts for both count topics in a single aggregation."""
    stack_args = ", ".join(
        f"{literal(topic)}, {name.lower()}" for topic, name in COUNT_TOPICS.items()
    )
    unpivoted = actions.selectExpr(
        "record_ts", f"stack({len(COUNT_TOPICS)}, {stack_args}) AS (topic, record_key)"
    )
    counts = window_counts(
        unpivoted.where("record_key IS NOT NULL"), ["topic", "record_key"], window
    )
    value_exprs = {
        topic: to_compact_json(struct({name: "record_key", "COUNT": "record_count"}))
        for topic, name in COUNT_TOPICS.items()
    }
    return counts.selectExpr(
        "topic",
        "window_start AS record_ts",
        "record_key",
        f"{case_when('topic', value_exprs)} AS record_value",
    )


def action_counts_to_metrics(
    spark: SparkSession,
    data_dir: str,
    options: RunOptions | None = None,
    window: timedelta = timedelta(seconds=20),
) -> DataFrame:
    """Publish windowed action counts by operation and by class, and store them as metrics."""
    with Run(spark, "action_counts_to_metrics", options) as run:
        actions = read_json(
            _read_action_stream(run, data_dir),
            {"operation": "string", "clazz": "string"},
        )
        topic_log = run.publish(
            "count", _build_count_records(actions, window), run.log("topics", ["topic"])
        )

        # Use the batch id as the sequence number, since later batches hold a window's newer counts.
        published = run.follow(topic_log, with_batch_id=True).withColumnRenamed(
            BATCH_ID, "seq"
        )
        points = json_to_points(
            published,
            list(COUNT_TOPICS.values()),
            COUNT_SUFFIX,
            literal(COUNT_MEASUREMENT),
        )
        store = MetricStore(spark, run.path("metrics"))
        run.start("store", to_metric_samples(points), store.upsert)
    return store.points().selectExpr(
        f"inline({from_tag_set('tag_set')})",
        f"{from_epoch_nanos('time_ns')} AS point_ts",
        "measurement",
        "field",
        "value_double AS reading",
    )


def _to_metric_lines(records: DataFrame) -> DataFrame:
    """Convert CDC records to line protocol records for the metric topic."""
    events = with_metric_line(parse_events(records.where("NOT is_tombstone"), OBJECT))
    return events.selectExpr(
        "seq",
        f"{literal(METRIC_TOPIC)} AS topic",
        "record_ts",
        "record_key",
        "line AS record_value",
    )


def change_activity(
    spark: SparkSession,
    data_dir: str,
    options: RunOptions | None = None,
    bucket: timedelta = timedelta(minutes=1),
) -> DataFrame:
    """Aggregate the row changes caused by actions per time bucket, table and operation.

    Actions are converted end to end into change events, metric lines and then points. The points
    are summed directly because a metric store would merge changes with the same id and timestamp.
    """
    with Run(spark, "change_activity", options, in_order=True) as run:
        capture = ActionCapture(run, read_dump(spark, data_dir, ENTITIES))
        totals = run.table("totals", ["bucket_start", "table_name", "operation"])

        def update_totals(batch_df: DataFrame, batch_id: int) -> None:
            with capture.records(batch_df, batch_id) as records:
                add_to_totals(
                    totals,
                    _aggregate_change_activity(_to_metric_lines(records), bucket),
                    batch_id,
                )

        run.start(
            "total",
            actions_to_changes(_read_action_stream(run, data_dir)),
            update_totals,
        )
    return totals.read()


def _aggregate_change_activity(lines: DataFrame, bucket: timedelta) -> DataFrame:
    parsed_lines = derive(
        parse_lines(lines.select("record_value")),
        point_ts=from_epoch_nanos("time_ns"),
        table_name=tag_value("table"),
        operation=tag_value("operation"),
    )
    totals = aggregate_by_bucket(
        lines_to_points(parsed_lines),
        ["table_name", "operation"],
        bucket,
        change_count="sum(bigint(value_double)) FILTER (WHERE field = 'found')",
        changed_fields="sum(bigint(value_double)) FILTER (WHERE field = 'nbChanges')",
    )
    return totals.select(
        "bucket_start", "table_name", "operation", "change_count", "changed_fields"
    )


def actions_to_metric_store(
    spark: SparkSession, data_dir: str, options: RunOptions | None = None
) -> DataFrame:
    """Apply actions, capture and archive the resulting changes, and store them as metric points.

    Each micro-batch runs through the stages sequentially, and each stage reads the persisted
    output of its upstream stage.
    """
    with Run(spark, "actions_to_metric_store", options, in_order=True) as run:
        dump = read_dump(spark, data_dir, ENTITIES)
        replicas = ReplicaTables(run, dump)
        capture = ActionCapture(run, dump)
        change_log = run.log("change_topics", ["topic"])
        archive = run.log(
            "archive", ["topic"], file_format="json", file_options=JSON_OPTIONS
        )
        metric_log = run.log("metric_topic", ["topic"])
        store = MetricStore(spark, run.path("metrics"))

        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            replicas.merge(batch_df, batch_id)
            actions = replicas.received.read(batch_id)
            with capture.records(actions, batch_id, order_by=RECORD_ORDER) as records:
                change_log.append(records, batch_id)
            archive.append(change_log.read(batch_id), batch_id)
            metric_log.append(_to_metric_lines(change_log.read(batch_id)), batch_id)
            store.upsert(parse_lines(metric_log.read(batch_id)), batch_id)

        run.start(
            "flow",
            actions_to_changes(_read_action_stream(run, data_dir)),
            process_batch,
        )
    return store.points().selectExpr(
        "measurement", "tag_set", "field", "time_ns", "value_double AS reading"
    )
