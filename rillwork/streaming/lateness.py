"""Track stream time per topic partition and measure record lateness against it.

Spark's watermark is global to the query and advances only between batches, so the records it drops
depend on micro-batch boundaries. Per-partition stream time depends only on the records themselves.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame

from rillwork.functions.times import to_micros
from rillwork.operators.keyed import PARTITION_KEYS
from rillwork.operators.ordered import running_max
from rillwork.operators.rows import derive
from rillwork.streaming.run import Run
from rillwork.streaming.state import RunningState

GRACE_PERIOD = timedelta(hours=4)

_LATENESS_MICROS_SQL = "(unix_micros(stream_ts) - unix_micros(record_ts))"


def create_stream_time_state(run: Run) -> RunningState:
    """Create state that adds `stream_ts`, the running maximum event time per partition."""
    return RunningState(
        run, "clocks", PARTITION_KEYS, "seq", stream_ts=running_max("record_ts")
    )


def is_too_late(grace: timedelta) -> str:
    return f"{_LATENESS_MICROS_SQL} > {to_micros(grace)}L"


def with_lateness(df: DataFrame, grace: timedelta = GRACE_PERIOD) -> DataFrame:
    """Add `lateness_ms` and `status` to records that have a `stream_ts`.

    The status is on_time, late, or dropped if the lateness exceeds the grace period.
    """
    status_expr = f"""CASE WHEN {is_too_late(grace)} THEN 'dropped'
        WHEN stream_ts > record_ts THEN 'late' ELSE 'on_time' END"""
    return derive(
        df, lateness_ms=f"{_LATENESS_MICROS_SQL} div 1000", status=status_expr
    )
