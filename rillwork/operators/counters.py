"""Compute increases and rates of cumulative counters, accounting for counter resets."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame

from rillwork.operators.keyed import latest_by_key
from rillwork.operators.ordered import previous, with_running_aggregates
from rillwork.operators.rows import aggregate, derive
from rillwork.operators.series import SERIES_KEYS, aggregate_by_bucket
from rillwork.storage import materialize

_COUNTER_KEYS = [*SERIES_KEYS, "field"]


def compute_counter_deltas(points: DataFrame) -> DataFrame:
    """Add the `increase` and `seconds` since the previous reading, dropping each counter's first.

    Readings with the same timestamp are deduplicated, keeping the last write. A decrease is treated
    as a counter reset, in which case the increase equals the new reading.
    """
    deduplicated_df = materialize(
        latest_by_key(points, [*_COUNTER_KEYS, "point_ts"]).drop("seq")
    )
    previous_point = previous("struct(unix_micros(point_ts) AS time, reading)")
    lagged_df = with_running_aggregates(
        deduplicated_df, _COUNTER_KEYS, ["unix_micros(point_ts)"], before=previous_point
    )
    return derive(
        lagged_df.where("before IS NOT NULL"),
        is_restart="reading < before.reading",
        increase="IF(reading < before.reading, reading, reading - before.reading)",
        seconds="(unix_micros(point_ts) - before.time) / 1e6",
    ).drop("before")


def rates_by_host(deltas: DataFrame, bucket: timedelta) -> DataFrame:
    """Aggregate counter deltas by host and by the time bucket in which each delta ends.

    Each counter's rate is computed over its own elapsed time before the rates are summed.
    """
    per_counter_df = aggregate_by_bucket(
        deltas,
        _COUNTER_KEYS,
        bucket,
        rise="sum(increase)",
        seconds="sum(seconds)",
        restarts="count_if(is_restart)",
    )
    return aggregate(
        per_counter_df,
        ["measurement", "host", "field", "bucket_start"],
        increase="sum(rise)",
        rate_per_second="sum(rise / seconds)",
        restart_count="sum(restarts)",
        series_count="count(*)",
    )
