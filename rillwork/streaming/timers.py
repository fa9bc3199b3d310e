"""User-defined stateful processing with a per-key inactivity timer."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import DataFrame

from rillwork.functions.sql import quoted
from rillwork.functions.times import bucket_start, shift_timestamp
from rillwork.operators.rows import (
    Expression,
    aggregate,
    derive,
    null_safe_join,
    union_all,
)
from rillwork.sinks.upsert_table import DELETED_COLUMN, UpsertTable
from rillwork.streaming.run import Run


@dataclass(frozen=True)
class TimerLogic:
    """Defines the per-key state and the output to emit once a key is inactive for `timeout`.

    on_record: per state column, an expression for a single record's state; it may call a Python UDF.
    merge: per state column, an aggregate that combines states. `first_ts` gives their order.
    on_timer: maps expired states, with key, fired_ts, first_ts and last_ts, to output rows.
        It must return at most one row per state and preserve the key and fired_ts.
    """

    timeout: timedelta
    on_record: Mapping[str, Expression]
    merge: Mapping[str, Expression]
    on_timer: Callable[[DataFrame], DataFrame]


def compute_record_states(
    records: DataFrame, keys: Sequence[str], logic: TimerLogic
) -> DataFrame:
    """Compute the state of each individual record, before any merging."""
    states = derive(
        records, first_ts="record_ts", last_ts="record_ts", **logic.on_record
    )
    return states.select(*keys, "first_ts", "last_ts", *logic.on_record)


def spells(
    states: DataFrame,
    keys: Sequence[str],
    logic: TimerLogic,
    previous_sessions: DataFrame | None = None,
) -> DataFrame:
    """Merge states into sessions (spells): runs of a key's records with no gap over the timeout.

    Records in the same timeout-wide bucket always share a session, so they are pre-aggregated. The
    per-key window then processes one row per bucket, even for hot keys.
    """
    agg_exprs = {"first_ts": "min(first_ts)", "last_ts": "max(last_ts)", **logic.merge}
    bucketed = derive(states, _bucket=bucket_start("first_ts", logic.timeout))
    partial_sessions = union_all(
        aggregate(bucketed, [*keys, "_bucket"], **agg_exprs), previous_sessions
    )
    window = f"PARTITION BY {', '.join(map(quoted, keys))} ORDER BY first_ts"
    previous_last_ts = (
        f"max(last_ts) OVER ({window} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"
    )
    flagged = derive(
        partial_sessions,
        _opens=f"first_ts > {shift_timestamp(previous_last_ts, logic.timeout)}",
    )
    numbered = derive(flagged, _spell=f"count_if(_opens) OVER ({window})")
    sessions = aggregate(numbered, [*keys, "_spell"], **agg_exprs).drop("_spell")
    return derive(sessions, fired_ts=shift_timestamp("last_ts", logic.timeout))


class TimerProcessor:
    """Runs a `TimerLogic` over a stream and upserts its output into the `firings` table.

    A timer fires when the stream's maximum event time passes it, or when the input ends. A late
    record updates the affected firings, so the result does not depend on arrival order.
    """

    def __init__(self, run: Run, keys: Sequence[str], logic: TimerLogic):
        self.firings = run.table("firings", [*keys, "fired_ts"])
        self._spells = run.table("spells", [*keys, "fired_ts"])
        self._clock = run.bookmark("clock")
        self._run = run
        self._keys = list(keys)
        self._logic = logic

    def start(self, records: DataFrame) -> None:
        self._run.start(
            "timers",
            compute_record_states(records, self._keys, self._logic),
            self._accept,
        )
        self._run.on_close(self._fire_rest)

    def _accept(self, batch_df: DataFrame, batch_id: int) -> None:
        min_timer_ts, max_event_ts = self._times(batch_df, self._clock.before(batch_id))
        self._clock.save(max_event_ts, batch_id)
        affected_df = self._spells.read_before(batch_id)
        if affected_df is not None:
            affected_df = affected_df.where(
                f"fired_ts >= {_timestamp_literal(min_timer_ts)}"
            )
        _replace_rows(
            self._spells,
            affected_df,
            spells(batch_df, self._keys, self._logic, affected_df),
            batch_id,
        )
        changes_df = self._spells.changes.read(batch_id)
        expired_df = changes_df.where(
            f"NOT {DELETED_COLUMN} AND fired_ts < {_timestamp_literal(max_event_ts)}"
        ).drop(DELETED_COLUMN)
        _replace_rows(
            self.firings, affected_df, self._logic.on_timer(expired_df), batch_id
        )

    def _fire_rest(self, batch_id: int) -> None:
        pending_df = self._spells.read().where(
            f"fired_ts >= {_timestamp_literal(self._clock.before(batch_id))}"
        )
        self.firings.merge(self._logic.on_timer(pending_df), batch_id)

    @staticmethod
    def _times(
        batch_df: DataFrame, max_event_ts: int | None
    ) -> tuple[int | None, int | None]:
        """Return the earliest timer the batch can affect and the new max event time, in epoch micros."""
        return batch_df.selectExpr(
            f"unix_micros(least(min(first_ts), {_timestamp_literal(max_event_ts)}))",
            f"unix_micros(greatest(max(last_ts), {_timestamp_literal(max_event_ts)}))",
        ).first()


def _timestamp_literal(epoch_micros: int | None) -> str:
    return (
        "timestamp(NULL)"
        if epoch_micros is None
        else f"timestamp_micros({epoch_micros}L)"
    )


def _replace_rows(
    table: UpsertTable, old_df: DataFrame | None, new_df: DataFrame, batch_id: int
) -> None:
    tombstones = None
    if old_df is not None:
        deleted_keys = null_safe_join(
            old_df.select(table.keys), new_df, table.keys, "left_anti"
        )
        tombstones = derive(deleted_keys, **{DELETED_COLUMN: "true"})
    table.merge(
        union_all(derive(new_df, **{DELETED_COLUMN: "false"}), tombstones), batch_id
    )
