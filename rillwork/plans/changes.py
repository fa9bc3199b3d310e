"""Jobs that consume change data capture (CDC) topics."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession

from rillwork.domain import ENTITIES, MEMBER_CDC_TOPIC, METRIC_TOPIC, SERVER
from rillwork.functions.casts import strict_cast
from rillwork.functions.json_text import MEMBER, OBJECT
from rillwork.functions.sql import literal
from rillwork.functions.times import bucket_start
from rillwork.operators.change_events import (
    flatten_wrapped_events,
    parse_events,
    to_replica_changes,
    parse_usable_events,
    with_changed_fields,
    with_metric_line,
)
from rillwork.operators.change_history import (
    LOG_POSITION,
    find_chain_breaks,
    first_deliveries,
    resolve_id_chains,
    find_id_changes,
    build_version_history,
    with_change_id,
)
from rillwork.operators.keyed import flag_one_per_key
from rillwork.operators.routing import observe_metrics
from rillwork.operators.rows import aggregate, derive, derive_once
from rillwork.sources.databases import read_dump
from rillwork.sources.json_topics import field
from rillwork.sources.tables import read_table
from rillwork.sources.topics import subscribe, with_system_columns
from rillwork.storage import materialize, temporary_tables
from rillwork.streaming.replicas import ReplicaTables
from rillwork.streaming.run import BatchHandler, Run, RunOptions

__all__ = [
    "capture_delay_percentiles",
    "change_chain_audit",
    "change_field_diff",
    "change_flatten",
    "change_metric_lines",
    "change_outline",
    "change_redelivery_removal",
    "change_replica_merge",
    "member_version_history",
    "row_id_lineage",
]

MEMBER_COLUMNS = {"id": "bigint", "name": "string", "team_id": "bigint"}

_OF_SERVER = f"startswith(topic, {literal(f'{SERVER}.')})"

# Accuracy for percentile_approx: the relative rank error per group is at most 1 / accuracy.
_RANK_ACCURACY = 2_000


def _read_server_records(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "change_records").where(_OF_SERVER)


def _read_entity_change_stream(run: Run, data_dir: str) -> DataFrame:
    topics = [entity.change_topic for entity in ENTITIES]
    return subscribe(run.stream(data_dir, "change_records"), *topics)


def change_outline(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the kind, timestamp, operation and table of every CDC record, wrapped or unwrapped."""
    return parse_events(_read_server_records(spark, data_dir)).selectExpr(
        "seq", "topic", "record_kind", "ts_ms AS time_ms", "op", "table_name"
    )


def change_flatten(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten wrapped member change events into rows keyed by id and flag the latest row per id."""
    records = subscribe(read_table(spark, data_dir, "change_records"), MEMBER_CDC_TOPIC)
    keyed = with_system_columns(
        derive(flatten_wrapped_events(records, MEMBER_COLUMNS), record_key="id")
    )
    flattened = materialize(
        keyed.select("seq", "rowtime", "rowkey", "cdc_operation", *MEMBER_COLUMNS)
    )
    return flag_one_per_key(
        flattened, ["id"], "max(seq) FILTER (WHERE id IS NOT NULL)", "is_current"
    )


def change_field_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """List and count the changed fields of every update, regardless of table schema."""
    updates = parse_usable_events(_read_server_records(spark, data_dir), OBJECT).where(
        "op = 'u'"
    )
    return with_changed_fields(updates).selectExpr(
        "seq",
        "table_name",
        "changed_fields",
        "array_size(changed_fields) AS change_count",
    )


def change_metric_lines(
    spark: SparkSession,
    data_dir: str,
    options: RunOptions | None = None,
    watch: BatchHandler | None = None,
) -> DataFrame:
    """Convert entity change events to line protocol metrics tagged with the changed fields.

    Events that cannot be converted are quarantined. If given, `watch` is called with each batch
    of written lines.
    """
    with Run(spark, "change_metric_lines", options) as run:
        events = parse_events(_read_entity_change_stream(run, data_dir), OBJECT)
        records = with_metric_line(
            events.where("is_event AND NOT is_wrapped")
        ).selectExpr(
            "seq",
            "IF(line IS NULL, 'rejected', 'ok') AS status",
            f"IF(line IS NULL, topic, {literal(METRIC_TOPIC)}) AS topic",
            "record_ts",
            "record_key",
            "coalesce(line, record_value) AS record_value",
        )
        topic_log = run.checked_log("topics", ["topic"])

        def write_batch(batch_df: DataFrame, batch_id: int) -> None:
            topic_log.append(batch_df, batch_id)
            if watch:
                watch(topic_log.accepted(batch_id), batch_id)

        observed = observe_metrics(
            records, "metric_lines", rejected="count_if(status = 'rejected')"
        )
        run.start("lines", observed, write_batch)
    return topic_log.accepted().selectExpr("seq", "record_key", "record_value AS line")


def change_replica_merge(
    spark: SparkSession, data_dir: str, options: RunOptions | None = None
) -> DataFrame:
    """Replicate the entity tables by merging their CDC streams into an initial database dump."""
    with Run(spark, "change_replica_merge", options) as run:
        replicas = ReplicaTables(run, read_dump(spark, data_dir, ENTITIES))
        changes = to_replica_changes(
            _read_entity_change_stream(run, data_dir), ENTITIES
        )
        run.start("merge", changes, replicas.merge)
    return replicas.read()


def member_version_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the SCD Type 2 history of members, with a validity interval for each version."""
    records = subscribe(read_table(spark, data_dir, "change_records"), MEMBER_CDC_TOPIC)
    events = parse_usable_events(records, OBJECT).where("is_wrapped")
    member_changes = derive_once(
        events,
        id=f"IF(op = 'd', {field('id', 'bigint', 'before')}, {field('id', 'bigint', 'after')})",
        is_deleted="op <=> 'd'",
        name=field("name", "string", "after"),
        team_id=field("team_id", "bigint", "after"),
    )
    return build_version_history(
        member_changes.where("id IS NOT NULL"), ["name", "team_id"]
    )


def change_redelivery_removal(
    spark: SparkSession, data_dir: str, options: RunOptions | None = None
) -> DataFrame:
    """Deduplicate the CDC stream, dropping events redelivered after a connector restart."""
    with Run(spark, "change_redelivery_removal", options, in_order=True) as run:
        records = run.stream(data_dir, "change_records").where(_OF_SERVER)
        events = parse_usable_events(records, source=LOG_POSITION)
        deduped_log = run.log("cleaned")
        seen_ids = run.table("seen", ["change_id"])

        def deduplicate_batch(batch_df: DataFrame, batch_id: int) -> None:
            # Materialize to files: a cache would hold each input split as one uncompressed block,
            # many times its original size. Files stay compressed, are re-split by size, and let
            # the lookup read only the id column.
            with temporary_tables(spark):
                staged = materialize(batch_df)
                delivered_ids = seen_ids.read_before(batch_id, keys_of=staged)
                deduped_log.append(first_deliveries(staged, delivered_ids), batch_id)
            seen_ids.merge(deduped_log.read(batch_id).select("change_id"), batch_id)

        keyed_events = with_change_id(events).select(
            "seq", "change_id", "record_ts", "record_value"
        )
        run.start("clean", keyed_events, deduplicate_batch)
    return deduped_log.read().select(
        "seq", "change_id.topic", "change_id.record_key", "record_value"
    )


def change_chain_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect missing or duplicate changes by comparing consecutive events for each key."""
    return find_chain_breaks(
        parse_usable_events(_read_server_records(spark, data_dir), MEMBER)
    )


def row_id_lineage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve primary key updates to each row's final id, so stale references can be repaired."""
    return resolve_id_chains(find_id_changes(_read_server_records(spark, data_dir)))


def capture_delay_percentiles(
    spark: SparkSession, data_dir: str, bucket: timedelta = timedelta(hours=1)
) -> DataFrame:
    """Compute approximate commit-to-capture latency percentiles per topic and time bucket."""
    events = parse_usable_events(
        _read_server_records(spark, data_dir), source=["ts_sec"]
    )
    committed = derive_once(
        events, ts_sec=strict_cast("source.ts_sec", "bigint")
    ).where("ts_sec > 0")
    delays = derive(
        committed,
        bucket_start=bucket_start("record_ts", bucket),
        delay="try_subtract(ts_ms, try_multiply(ts_sec, 1000))",
    )
    summary = aggregate(
        delays,
        ["topic", "bucket_start"],
        event_count="count(*)",
        max_ms="max(delay)",
        ranked=f"percentile_approx(delay, array(0.5, 0.95, 0.99), {_RANK_ACCURACY})",
    )
    percentiles = derive(
        summary, p50_ms="ranked[0]", p95_ms="ranked[1]", p99_ms="ranked[2]"
    )
    return percentiles.drop("ranked")
