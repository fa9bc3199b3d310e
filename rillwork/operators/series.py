"""Time series operators for metric points: time ranges, bucketing and gap filling."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import datetime, timedelta

from pyspark.sql import DataFrame

from rillwork.functions.sql import literal, in_list, quoted
from rillwork.functions.tags import tag_value, to_tag_set
from rillwork.functions.times import (
    bucket_start,
    timestamp_literal,
    to_micros,
    to_datetime,
)
from rillwork.operators.ordered import with_running_aggregates, total
from rillwork.operators.rows import aggregate, derive
from rillwork.storage import materialize

SERIES_KEYS = ("measurement", "host", "tags")

LATEST_READING = "max_by(reading, struct(point_ts, seq))"

# Long gaps are filled in chunks of this many buckets, so no row holds a large array.
_GRID_CHUNK_SIZE = 4096

# Bounds of an empty time range in epoch microseconds: the start is far later than the end.
_EMPTY_TIME_BOUNDS = (2**57, 0)


@dataclass(frozen=True)
class TimeRange:
    """A time range from `first` to `last`, inclusive."""

    first: datetime
    last: datetime

    @classmethod
    def covering(cls, df: DataFrame, time_col: str = "point_ts") -> TimeRange:
        """Return the range from the min to the max time in `df`, or an empty range without rows."""
        bounds = df.selectExpr(
            f"unix_micros(min({time_col}))", f"unix_micros(max({time_col}))"
        ).first()
        return cls(
            *map(to_datetime, _EMPTY_TIME_BOUNDS if bounds[0] is None else bounds)
        )

    @classmethod
    def ending(cls, end: datetime, duration: timedelta) -> TimeRange:
        return cls(end - duration, end)

    def holds(self, time_col: str = "point_ts") -> str:
        return f"{time_col} >= {timestamp_literal(self.first)} AND {time_col} <= {timestamp_literal(self.last)}"


def is_metric(measurement: str, *fields: str) -> str:
    """Build a predicate on measurement and field that can be pushed down to the scan."""
    return f"(measurement = {literal(measurement)} AND {in_list('field', fields)})"


def readings(points: DataFrame, *metrics: str) -> DataFrame:
    """Return points with a non-null reading that match any `is_metric` predicate, if given."""
    return points.where(f"reading IS NOT NULL AND ({' OR '.join(metrics) or 'true'})")


def aggregate_by_bucket(
    points: DataFrame, keys: Sequence[str], bucket_size: timedelta, **aggregates: str
) -> DataFrame:
    """Aggregate points by key and epoch-aligned `bucket_start`."""
    bucketed = derive(points, bucket_start=bucket_start("point_ts", bucket_size))
    return aggregate(bucketed, [*keys, "bucket_start"], **aggregates)


def fill_time_grid(
    buckets: DataFrame,
    keys: Sequence[str],
    bucket_size: timedelta,
    time_range: TimeRange | None = None,
) -> DataFrame:
    """Fill in each key's missing buckets over `time_range`, or between its first and last bucket.

    `buckets` must have at most one row per key and `bucket_start`, all within `time_range`. The
    result has `reading`, which is null for empty buckets, and its forward fill, `last_reading`.

    Each row generates the gap that follows it, so empty buckets are never shuffled. A window
    partition holds at most one row per bucket, regardless of the number of raw points.
    """
    step_micros = to_micros(bucket_size)
    window = f"OVER (PARTITION BY {', '.join(map(quoted, keys))} ORDER BY bucket_start"
    current_bucket = "unix_micros(bucket_start)"
    first_bucket = current_bucket
    last_bucket = current_bucket
    if time_range is not None:
        bounds = (
            bucket_start(timestamp_literal(bound), bucket_size)
            for bound in (time_range.first, time_range.last)
        )
        first_bucket, last_bucket = (f"unix_micros({bound})" for bound in bounds)
    fill_ranges = derive(
        buckets,
        _from=f"IF(lag(bucket_start) {window}) IS NULL, {first_bucket}, {current_bucket})",
        _to=f"coalesce(unix_micros(lead(bucket_start) {window})) - {step_micros}L, {last_bucket})",
        _carried=f"last(reading, true) {window} ROWS UNBOUNDED PRECEDING)",
    )
    chunks = derive(
        fill_ranges,
        _stretch=f"explode(sequence(_from, _to, {step_micros * _GRID_CHUNK_SIZE}L))",
    )
    chunk_end = f"least(_to, _stretch + {step_micros * (_GRID_CHUNK_SIZE - 1)}L)"
    grid = derive(
        chunks, _slot=f"explode(sequence(_stretch, {chunk_end}, {step_micros}L))"
    )
    value_columns = [
        name for name in buckets.columns if name not in (*keys, "bucket_start")
    ]
    return grid.selectExpr(
        *map(quoted, keys),
        "timestamp_micros(_slot) AS bucket_start",
        *[
            f"IF(_slot = {current_bucket}, {quoted(name)}, NULL) AS {quoted(name)}"
            for name in value_columns
        ],
        f"IF(_slot >= {current_bucket}, _carried, NULL) AS last_reading",
    )


def resample_all_series(points: DataFrame, bucket_size: timedelta) -> DataFrame:
    """Resample each series and field to bucket means using `fill_time_grid`, adding `tag_set`.

    Series identifiers are several times larger than a reading, so points are shuffled by a
    128-bit fingerprint. The identifiers are shuffled once per series and joined back at the end.
    """
    hash_inputs = "measurement, host, host IS NULL, tags, field"
    hashed = derive(
        points, _high=f"xxhash64(1, {hash_inputs})", _low=f"xxhash64(2, {hash_inputs})"
    )
    fingerprint_keys = ["_high", "_low"]
    series = hashed.select(*fingerprint_keys, *SERIES_KEYS, "field").distinct()
    series_lookup = derive(series, tag_set=to_tag_set("tags")).drop("tags")
    means = aggregate_by_bucket(
        hashed, fingerprint_keys, bucket_size, reading="avg(reading)"
    )
    return (
        fill_time_grid(means, fingerprint_keys, bucket_size)
        .join(series_lookup, fingerprint_keys)
        .drop(*fingerprint_keys)
    )


def sum_latest_readings(
    points: DataFrame, keys: Sequence[str], bucket_size: timedelta
) -> DataFrame:
    """Sum the latest reading of each series per key and bucket, as `total` with `series_count`."""
    latest_readings = aggregate_by_bucket(
        points, SERIES_KEYS, bucket_size, reading=LATEST_READING
    )
    return aggregate(
        latest_readings,
        [*keys, "bucket_start"],
        total="sum(reading)",
        series_count="count(*)",
    )


def number_series_points(
    points: DataFrame, time_range: TimeRange, conditions: Sequence[str]
) -> DataFrame:
    """Filter points by `time_range` and all conditions, then number them per series by time."""
    filtered = points.where(
        " AND ".join(
            [time_range.holds(), *(f"({condition})" for condition in conditions)]
        )
    )
    order = ["unix_micros(point_ts)", "seq"]
    return with_running_aggregates(
        filtered, [*SERIES_KEYS, "field"], order, point_no=total()
    )


def distinct_tag_values(
    points: DataFrame, lookups: Sequence[tuple[str, str]]
) -> DataFrame:
    """Return the distinct values of each (measurement, tag name), numbered in ascending order."""
    stack_args = ", ".join(
        f"{literal(name)}, IF(measurement = {literal(measurement)}, {tag_value(name)}, NULL)"
        for measurement, name in lookups
    )
    filtered = points.where(
        in_list("measurement", [measurement for measurement, _ in lookups])
    )
    unpivoted = filtered.selectExpr(
        "measurement", f"stack({len(lookups)}, {stack_args}) (tag_name, tag_value)"
    )
    distinct_values = materialize(unpivoted.where("tag_value IS NOT NULL").distinct())
    return with_running_aggregates(
        distinct_values, ["measurement", "tag_name"], ["tag_value"], sort_no=total()
    )


def fit_linear_trend(
    points: DataFrame, keys: Sequence[str], horizon: timedelta
) -> DataFrame:
    """Fit a least-squares line per key: its slope `per_second` and value `projected` at `horizon`."""
    # Offset times from an arbitrary point, as doubles lack the precision for epoch microseconds.
    (origin,) = points.selectExpr("unix_micros(point_ts)").first() or [0]
    time_offset = f"double(unix_micros(point_ts) - ({origin}L))"
    slope = (
        f"IF(min(point_ts) < max(point_ts), regr_slope(reading, {time_offset}), NULL)"
    )
    return aggregate(
        points,
        keys,
        point_count="count(*)",
        per_second=f"{slope} * 1e6",
        projected=f"avg(reading) + {slope} * (max({time_offset}) - avg({time_offset}) + {to_micros(horizon)}L)",
    )
