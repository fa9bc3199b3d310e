"""Batch and streaming aggregations. All use map-side partial aggregation before the shuffle."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rillwork.functions.sql import quoted
from rillwork.functions.times import format_duration
from rillwork.operators.ordered import with_running_aggregates, total
from rillwork.operators.rows import aggregate, derive
from rillwork.storage import materialize

PROCESSING_TIME = "current_timestamp()"


def count_by_key(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    return aggregate(df, keys, record_count="count(*)")


def integer_stats(df: DataFrame, keys: Sequence[str], column: str) -> DataFrame:
    """Compute the sum, row count, min, max and average of an integer column per key.

    The average divides the sum by the count of all rows, including nulls, and truncates toward zero.
    """
    quoted_column = quoted(column)
    agg_exprs = {
        "average": f"sum({quoted_column}) div count(*)",
        f"sum_{column}": f"sum({quoted_column})",
        "record_count": "count(*)",
        f"max_{column}": f"max({quoted_column})",
        f"min_{column}": f"min({quoted_column})",
    }
    return aggregate(df, keys, **agg_exprs)


def window_counts(
    df: DataFrame,
    keys: Sequence[str],
    size: timedelta,
    advance: timedelta | None = None,
    time: str = "record_ts",
    grace: timedelta | None = None,
) -> DataFrame:
    """Count rows per key in epoch-aligned windows, which overlap if `advance` is less than `size`.

    `time` is a column or `PROCESSING_TIME`. On a stream, late records are always counted unless
    `grace` sets a watermark, which lets Spark evict windows that ended more than `grace` ago.
    """
    timestamped_df = derive(df, _time=time)
    if grace is not None:
        timestamped_df = timestamped_df.withWatermark("_time", format_duration(grace))
    window = F.window("_time", format_duration(size), format_duration(advance or size))
    counts_df = timestamped_df.groupBy(*keys, window).count()
    return counts_df.selectExpr(
        *map(quoted, keys),
        "window.start AS window_start",
        "window.end AS window_end",
        "count AS record_count",
    )


def exact_median(df: DataFrame, keys: Sequence[str], column: str) -> DataFrame:
    """Compute a non-null column's median per key, averaging the middle two for an even count.

    Spark's `median` holds all of a group's values in one task's memory. This instead counts the
    distinct values and scans them in sorted order, in chunks. A running total starts at minus the
    group size and increases by two per row, so the middle values are those where it crosses zero.
    """
    counts_df = materialize(aggregate(df, [*keys, column], _rows="count(*)"))
    initial_df = aggregate(counts_df, keys, _balance="-sum(_rows)")
    running_df = with_running_aggregates(
        counts_df, keys, [quoted(column)], initial_df, _balance=total("2 * _rows")
    )
    middle_df = running_df.where("_balance >= 0 AND _balance <= 2 * _rows")
    return aggregate(middle_df, keys, **{column: f"avg({quoted(column)})"})
