"""Topic-level jobs: merging, copying, replaying, compacting and profiling."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import UTC, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession

from rillwork.functions.sql import literal
from rillwork.operators.json_tree import discover_schema
from rillwork.operators.keyed import PARTITION_KEYS, compact_records, first_n_by_key
from rillwork.operators.rows import derive, union_all
from rillwork.sources.tables import read_table
from rillwork.sources.topics import (
    OffsetTrackingReader,
    StartPosition,
    profile_partitions,
    replay_from_offsets,
    resolve_start_offsets,
    subscribe,
)
from rillwork.storage import cached, materialize
from rillwork.streaming.lateness import (
    GRACE_PERIOD,
    create_stream_time_state,
    with_lateness,
)
from rillwork.streaming.run import Run, RunOptions

__all__ = [
    "first_messages",
    "late_record_split",
    "topic_compaction",
    "topic_copy_resume",
    "topic_merge",
    "topic_partition_report",
    "topic_replay_from_position",
    "topic_schema_discovery",
]

TEXT_TABLES = ("metric_lines", "json_records", "entity_records", "change_records")


def _with_source_table(
    records: DataFrame, table: str, target_type: str = "string"
) -> DataFrame:
    """Add a `source_table` column and cast keys and values to a type common to all tables."""
    return records.selectExpr(
        f"{literal(table)} AS source_table",
        "* EXCEPT (record_key, record_value)",
        f"{target_type}(string(record_key)) AS record_key",
        f"{target_type}(record_value) AS record_value",
    )


def _union_tables(
    spark: SparkSession,
    data_dir: str,
    tables: Sequence[str],
    target_type: str = "string",
) -> DataFrame:
    return union_all(
        *[
            _with_source_table(read_table(spark, data_dir, t), t, target_type)
            for t in tables
        ]
    )


def topic_merge(
    spark: SparkSession,
    data_dir: str,
    options: RunOptions | None = None,
    topics: Sequence[str] = ("Member", "Team", "dbserver1.mydb.Team"),
    pattern: str = "dbserver1.mydb.*",
) -> DataFrame:
    """Merge the entity and change topics that match `topics` or `pattern` into one stream."""
    with Run(spark, "topic_merge", options) as run:
        tables = ("entity_records", "change_records")
        records = union_all(
            *[
                _with_source_table(run.stream(data_dir, table), table)
                for table in tables
            ]
        )
        subscribed = subscribe(records, *topics, pattern=pattern)
        merged_log = run.publish("merge", subscribed, run.log("merged"))
    return merged_log.read()


def first_messages(spark: SparkSession, data_dir: str, count: int = 1) -> DataFrame:
    """Return the first `count` records of each topic, ordered by offset and then partition."""
    records = _union_tables(spark, data_dir, TEXT_TABLES).drop("seq", "record_ts")
    keys = ["source_table", "topic"]
    order_by = ["log_offset", "partition_no"]
    # Compute an offset bound without reading keys and values, so the full scan can skip most data.
    (max_offset,) = (
        first_n_by_key(records, keys, order_by, count)
        .selectExpr("max(log_offset)")
        .first()
    )
    first_records = first_n_by_key(
        records.where(f"log_offset <= {max_offset or 0}"), keys, order_by, count
    )
    return first_records.select(
        *keys, "row_no", "partition_no", "log_offset", "record_key", "record_value"
    )


def topic_partition_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each topic partition for size, offset gaps, key skew and compacted size."""
    records = _union_tables(spark, data_dir, (*TEXT_TABLES, "avro_records"), "binary")
    return profile_partitions(records, ["source_table", *PARTITION_KEYS])


def topic_schema_discovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer the schema of each JSON topic from all of its messages."""
    records = _union_tables(spark, data_dir, ("json_records", "entity_records"))
    return discover_schema(records, ["source_table", "topic"])


def topic_compaction(
    spark: SparkSession,
    data_dir: str,
    options: RunOptions | None = None,
    keep_tombstones: bool = True,
) -> DataFrame:
    """Compact the change topics to the latest record per key, preserving offsets."""
    compacted = compact_records(
        read_table(spark, data_dir, "change_records").drop("seq"), keep_tombstones
    )
    run = Run(spark, "topic_compaction", options)
    written = run.log("compacted", PARTITION_KEYS, order_by=["log_offset"]).add(
        compacted
    )
    return written.select(
        *PARTITION_KEYS,
        "record_key",
        "log_offset",
        "record_ts",
        "record_value",
        "is_tombstone",
    )


def topic_copy_resume(
    spark: SparkSession,
    data_dir: str,
    options: RunOptions | None = None,
    reader: str = "copier",
    stops: Sequence[float] = (0.5,),
) -> DataFrame:
    """Copy the JSON topics to another log using a named reader that commits its offsets.

    The reader stops at each of `stops`, given as fractions of the `seq` range, so a failure during
    a long copy loses only one chunk. Each chunk resumes from the offsets committed under `reader`.
    """
    run = Run(spark, "topic_copy_resume", options)
    target_log = run.log("copy", ["topic"])

    def consume(predicate: str = "true") -> None:
        records = read_table(spark, data_dir, "json_records")
        OffsetTrackingReader(run, reader, target_log).consume(records.where(predicate))

    source_df = read_table(spark, data_dir, "json_records")
    min_seq, max_seq = source_df.selectExpr(
        "coalesce(min(seq), 0)", "coalesce(max(seq), 0)"
    ).first()
    for fraction in sorted(stops):
        consume(f"seq <= {min_seq + int(fraction * (max_seq - min_seq))}")
    run.repeat(consume)
    return target_log.read()


def topic_replay_from_position(
    spark: SparkSession,
    data_dir: str,
    start: StartPosition = datetime(2025, 3, 4, tzinfo=UTC),
) -> DataFrame:
    """Replay the JSON topics from a reader's starting offsets, including late records.

    `start` is a timestamp, `earliest`, `latest`, or rows of topic, partition_no and start_offset.
    """
    records = read_table(spark, data_dir, "json_records")
    return replay_from_offsets(
        records, materialize(resolve_start_offsets(records, start))
    ).select(
        *PARTITION_KEYS,
        "log_offset",
        "start_offset",
        "record_ts",
        "record_key",
        "record_value",
    )


def late_record_split(
    spark: SparkSession,
    data_dir: str,
    options: RunOptions | None = None,
    grace: timedelta = GRACE_PERIOD,
) -> DataFrame:
    """Accept entity records within the grace period and write the rest to a `dropped` partition."""
    with Run(spark, "late_record_split", options, in_order=True) as run:
        stream_time_state = create_stream_time_state(run)
        output_log = run.log("records", ["outcome"])

        def split_batch(batch: DataFrame, batch_id: int) -> None:
            with cached(batch):
                classified = with_lateness(
                    stream_time_state.advance(batch, batch_id), grace
                )
                outcome = "IF(status = 'dropped', 'dropped', 'accepted')"
                output_log.append(derive(classified, outcome=outcome), batch_id)

        run.start("split", run.stream(data_dir, "entity_records"), split_batch)
    return output_log.read().select(
        "seq", *PARTITION_KEYS, "record_ts", "stream_ts", "lateness_ms", "status"
    )
