"""Incremental loads that poll a table for rows after a (timestamp, id) cursor."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql.types import IntegralType, StructType, TimestampType

from rillwork.functions.sql import literal, quoted
from rillwork.functions.times import bucket_end, bucket_start, timestamp_literal
from rillwork.operators.joins import lookup_join
from rillwork.operators.keyed import latest_by_key
from rillwork.operators.rows import aggregate, derive
from rillwork.sinks.upsert_table import DELETED_COLUMN
from rillwork.storage import materialize
from rillwork.streaming.run import Run

_PRECEDING_POLLS_WINDOW = (
    "ORDER BY poll_ts ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
)


@dataclass(frozen=True)
class CursorColumns:
    """The columns that order a table's changes: first by timestamp, then by id."""

    time: str
    id: str

    def check(self, schema: StructType) -> None:
        """Reject nullable or wrongly typed cursor columns, which would silently skip rows."""
        for name, expected_type in (
            (self.time, TimestampType),
            (self.id, IntegralType),
        ):
            column = schema[name]
            if not isinstance(column.dataType, expected_type):
                raise ValueError(
                    f"cursor column {name} cannot be a {column.dataType.typeName()}"
                )
            if column.nullable:
                raise ValueError(f"cursor column {name} must be declared NOT NULL")

    @property
    def position(self) -> str:
        return (
            f"struct(unix_micros({quoted(self.time)}) AS time, {quoted(self.id)} AS id)"
        )

    def past(self, time_micros: int, last_id: int) -> str:
        """Return a predicate for rows after the cursor that JDBC and Parquet can push down."""
        time_column = quoted(self.time)
        cursor_time = f"timestamp_micros({time_micros}L)"
        is_after = f"{time_column} > {cursor_time} OR {quoted(self.id)} > {last_id}"
        return f"{time_column} >= {cursor_time} AND ({is_after})"


def get_visible_versions(writes: DataFrame, key: str, period: timedelta) -> DataFrame:
    """Return the row versions visible to end-of-period polls, each with its first `poll_ts`.

    `writes` is a table's change history with seq, committed_ts and is_deleted. Deletes and
    versions that are overwritten before the next poll are never visible.
    """
    bucketed_df = derive(writes, poll_ts=bucket_end("committed_ts", period))
    latest_df = latest_by_key(bucketed_df, [key, "poll_ts"])
    is_superseded = (
        f"seq < max(seq) OVER (PARTITION BY {quoted(key)} {_PRECEDING_POLLS_WINDOW})"
    )
    flagged_df = derive(latest_df, _overtaken=is_superseded)
    visible_df = flagged_df.where("_overtaken IS NOT TRUE AND NOT is_deleted")
    return visible_df.drop("_overtaken", "seq", "committed_ts", "is_deleted")


def select_polled_versions(
    visible_versions: DataFrame, cursor: CursorColumns, topic: str
) -> DataFrame:
    """Return the versions that successive polls would load, with `topic`, in a single query plan.

    After a poll, the cursor is the maximum position seen so far, whether or not that row was
    loaded. Each poll's cursor can therefore be computed from one aggregate row per earlier poll.
    """
    timestamped_df = visible_versions.where(f"{quoted(cursor.time)} IS NOT NULL")
    versions_df = materialize(derive(timestamped_df, topic=literal(topic)))
    max_positions_df = aggregate(
        versions_df, ["topic", "poll_ts"], _cursor=f"max({cursor.position})"
    )
    cursors_df = derive(
        max_positions_df,
        _cursor=f"max(_cursor) OVER (PARTITION BY topic {_PRECEDING_POLLS_WINDOW})",
    )
    joined_df = lookup_join(
        versions_df, materialize(cursors_df), ["topic", "poll_ts"], "inner", cursor.id
    )
    return joined_df.where(f"_cursor IS NULL OR {cursor.position} > _cursor").drop(
        "_cursor"
    )


class IncrementalLoader:
    """Appends a table's new and updated rows to a topic and checkpoints the cursor per batch."""

    def __init__(self, run: Run, topic: str, schema: StructType, cursor: CursorColumns):
        cursor.check(schema)
        self.output = run.log("topics", ["topic"])
        self._stored = run.bookmark("cursor")
        self._polled = run.bookmark("last_poll")
        self._topic = topic
        self._cursor = cursor
        self._columns = schema.names

    def poll(self, table: DataFrame, now: datetime) -> None:
        """Load the rows after the cursor from the table's current snapshot."""
        new_rows_df = self._past_stored_cursor(table)
        self._publish(
            derive(
                new_rows_df, topic=literal(self._topic), poll_ts=timestamp_literal(now)
            )
        )

    def catch_up(self, writes: DataFrame, period: timedelta, has_ended: bool) -> None:
        """Run all pending polls in one batch over the table's writes since the last poll.

        A period is polled only after a later write has closed it, or once the input `has_ended`.
        """
        if (last_poll := self._polled.before(None)) is not None:
            writes = writes.where(f"committed_ts >= timestamp_micros({last_poll}L)")
        cutoff_expr = (bucket_end if has_ended else bucket_start)(
            "max(committed_ts)", period
        )
        (cutoff_micros,) = writes.selectExpr(f"unix_micros({cutoff_expr})").first()
        if cutoff_micros in (None, last_poll) and self.output.batch_ids():
            return
        closed_periods_df = writes.where(
            f"committed_ts < timestamp_micros({cutoff_micros or 0}L)"
        )
        new_rows_df = self._past_stored_cursor(
            get_visible_versions(closed_periods_df, self._cursor.id, period)
        )
        self._publish(select_polled_versions(new_rows_df, self._cursor, self._topic))
        # If this save fails, the same periods are polled again and the cursor filters out every row.
        self._polled.save(cutoff_micros, self._polled.next_batch_id())

    def _past_stored_cursor(self, df: DataFrame) -> DataFrame:
        if self._stored.next_batch_id() in self.output.batch_ids():
            # Recover from a poll that wrote its rows but failed before saving its cursor.
            self._store_cursor(self._stored.next_batch_id())
        position = self._stored.before(self._stored.next_batch_id())
        timestamped_df = df.where(f"{quoted(self._cursor.time)} IS NOT NULL")
        return (
            timestamped_df.where(self._cursor.past(*position))
            if position
            else timestamped_df
        )

    def _publish(self, df: DataFrame) -> None:
        batch_id = self._stored.next_batch_id()
        self.output.append(df.select("topic", "poll_ts", *self._columns), batch_id)
        self._store_cursor(batch_id)

    def _store_cursor(self, batch_id: int) -> None:
        max_position = (
            self.output.read(batch_id)
            .selectExpr(f"max({self._cursor.position})")
            .first()[0]
        )
        self._stored.save(max_position or self._stored.before(batch_id), batch_id)


class PollingReplica:
    """A replica of a live table, maintained by upserting the rows that each poll publishes.

    Polling cannot detect hard deletes, so the source must soft-delete by setting `deleted_column`
    and updating the cursor timestamp. Changes at or before the cursor are never replicated.
    """

    def __init__(
        self,
        run: Run,
        topic: str,
        schema: StructType,
        cursor: CursorColumns,
        deleted_column: str,
    ):
        self.loader = IncrementalLoader(run, topic, schema, cursor)
        self.rows = run.table("copy", [cursor.id])
        self._deleted = deleted_column

    def poll(self, table: DataFrame, now: datetime) -> None:
        """Publish the rows of `table` after the cursor and merge pending batches into the replica."""
        self.loader.poll(table, now)
        last_applied_id = max(self.rows.changes.batch_ids(), default=-1)
        for batch_id in (
            i for i in self.loader.output.batch_ids() if i > last_applied_id
        ):
            published_df = self.loader.output.read(batch_id).drop("topic")
            changes_df = published_df.withColumnRenamed(self._deleted, DELETED_COLUMN)
            self.rows.merge(changes_df.fillna(False, [DELETED_COLUMN]), batch_id)
