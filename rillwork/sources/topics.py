"""Topic subscription, starting offsets and offset tracking."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime
from typing import Literal

from pyspark.sql import DataFrame

from rillwork.functions.sql import literal, in_list
from rillwork.functions.text import matches_whole
from rillwork.functions.times import timestamp_literal
from rillwork.operators.joins import lookup_join
from rillwork.operators.keyed import PARTITION_KEYS
from rillwork.operators.rows import aggregate, derive, null_safe_join
from rillwork.sinks.batch_log import BatchLog
from rillwork.streaming.run import Run

StartPosition = Literal["earliest", "latest"] | datetime | DataFrame

_MAX_TOPIC_BOUNDS = 50


def subscribe(
    records: DataFrame, *topics: str, pattern: str | None = None
) -> DataFrame:
    """Filter records to the listed topics and any topic whose name fully matches `pattern`."""
    predicate = in_list("topic", topics)
    if pattern is not None:
        predicate = f"{predicate} OR {matches_whole('topic', pattern)}"
    return records.where(predicate)


def with_system_columns(records: DataFrame) -> DataFrame:
    """Add `rowtime`, the record timestamp in epoch milliseconds, and `rowkey`, its key as a string."""
    return derive(
        records, rowtime="unix_millis(record_ts)", rowkey="string(record_key)"
    )


def resolve_start_offsets(records: DataFrame, start: StartPosition) -> DataFrame:
    """Return the `start_offset` of each topic partition.

    `start` is `earliest`; `latest`, to read only new records; a timestamp, to start at the first
    record at or after it, falling back to `latest`; or a DataFrame of explicit offsets.
    """
    if isinstance(start, DataFrame):
        return start
    end_offset = "max(log_offset) + 1"
    if isinstance(start, datetime):
        offset_for_time = (
            f"min(log_offset) FILTER (WHERE record_ts >= {timestamp_literal(start)})"
        )
        offset = f"coalesce({offset_for_time}, {end_offset})"
    else:
        offset = {"earliest": "min(log_offset)", "latest": end_offset}[start]
    return aggregate(records, PARTITION_KEYS, start_offset=offset)


def replay_from_offsets(records: DataFrame, offsets: DataFrame) -> DataFrame:
    """Return the records at or after each partition's `start_offset`.

    A partition missing from `offsets` is treated as new and read from its earliest record.
    """
    prefiltered_df = records.where(_offset_pushdown_filter(records, offsets))
    joined_df = lookup_join(prefiltered_df, offsets, PARTITION_KEYS, "left")
    return joined_df.where("start_offset IS NULL OR log_offset >= start_offset")


def _offset_pushdown_filter(records: DataFrame, offsets: DataFrame) -> str:
    """Build a literal predicate on each topic's minimum start offset so the scan skips older data."""
    partitions_df = records.select(*PARTITION_KEYS).distinct()
    start_offsets_df = null_safe_join(partitions_df, offsets, PARTITION_KEYS, "left")
    min_offsets_df = aggregate(
        start_offsets_df, ["topic"], bound=f"min(coalesce(start_offset, {-(2**63)}L))"
    )
    bounds = min_offsets_df.orderBy("bound").take(_MAX_TOPIC_BOUNDS)
    if not bounds or any(topic is None for topic, _ in bounds):
        return "true"
    # Bounds are sorted, so the last one is also a valid lower bound for topics beyond the limit.
    topic_filters = [
        f"topic = {literal(topic)} AND log_offset >= {bound}L"
        for topic, bound in bounds[:-1]
    ]
    return " OR ".join([f"log_offset >= {bounds[-1].bound}L", *topic_filters])


class OffsetTrackingReader:
    """Copies records to a log and commits per-partition offsets under the reader's name."""

    def __init__(self, run: Run, name: str, output: BatchLog):
        self._positions = run.table(f"readers/{name}", PARTITION_KEYS)
        self._output = output

    def consume(self, records: DataFrame) -> bool:
        """Append unread records, based on the committed offsets. Return whether there were any."""
        self._output.declare(records.schema)
        batch_id = max(self._positions.changes.batch_ids(), default=-1) + 1
        if batch_id in self._output.batch_ids():
            # Recover from an attempt that wrote its records but failed before committing offsets.
            self._commit(batch_id)
            batch_id += 1
        offsets_df = self._positions.read_before(batch_id)
        unread_df = (
            records
            if offsets_df is None
            else replay_from_offsets(records, offsets_df).select(records.columns)
        )
        if unread_df.isEmpty():
            return False
        self._output.append(unread_df, batch_id)
        self._commit(batch_id)
        return True

    def _commit(self, batch_id: int) -> None:
        self._positions.merge(
            resolve_start_offsets(self._output.read(batch_id), "latest"), batch_id
        )


def profile_partitions(
    records: DataFrame, by: Sequence[str] = PARTITION_KEYS
) -> DataFrame:
    """Compute the size, offset gaps and key skew of each topic partition."""
    key_stats_df = aggregate(
        records,
        [*by, "record_key"],
        records="count(*)",
        first_offset="min(log_offset)",
        last_offset="max(log_offset)",
        null_values="count_if(record_value IS NULL)",
        value_bytes="sum(coalesce(octet_length(record_value), 0))",
    )
    return aggregate(
        key_stats_df,
        by,
        record_count="sum(records)",
        first_offset="min(first_offset)",
        last_offset="max(last_offset)",
        missing_offsets="max(last_offset) - min(first_offset) + 1 - sum(records)",
        null_keys="sum(IF(record_key IS NULL, records, 0))",
        null_values="sum(null_values)",
        value_bytes="sum(value_bytes)",
        distinct_keys="count(record_key)",
        top_key_count="max(IF(record_key IS NULL, 0, records))",
    )
