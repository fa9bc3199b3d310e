"""Alerts on metrics, with fixed or learned thresholds."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import DataFrame

from rillwork.functions.sql import quoted
from rillwork.functions.times import (
    bucket_end,
    epoch_micros,
    to_micros,
    next_aligned_time,
    shift_timestamp,
)
from rillwork.operators.joins import lookup_join
from rillwork.operators.rows import aggregate, derive, null_safe_join
from rillwork.operators.series import (
    TimeRange,
    aggregate_by_bucket,
    is_metric,
    fill_time_grid,
    readings,
)


@dataclass(frozen=True)
class AlertRule:
    """A threshold rule evaluated every `frequency`.

    It fires when the average of the bucket means in the `look_back` window exceeds `threshold`.
    """

    measurement: str
    field: str
    threshold: float
    look_back: timedelta = timedelta(minutes=5)
    frequency: timedelta = timedelta(minutes=1)
    bucket: timedelta = timedelta(seconds=10)

    @property
    def state(self) -> str:
        return f"""CASE WHEN reading IS NULL THEN 'no_data'
            WHEN reading > double('{self.threshold}') THEN 'alerting' ELSE 'ok' END"""

    def checks(self, time_range: TimeRange) -> TimeRange:
        """Return the range from the first check after the start to the first after the end."""
        return TimeRange(
            *(
                next_aligned_time(ts, self.frequency)
                for ts in (time_range.first, time_range.last)
            )
        )


def _look_back_averages(
    points: DataFrame, rule: AlertRule, keys: Sequence[str], check_range: TimeRange
) -> DataFrame:
    """Compute the look-back average for each key and check that has data.

    The check time is returned as `bucket_start` and the average as `reading`.
    """
    metric_df = readings(points, is_metric(rule.measurement, rule.field))
    means_df = aggregate_by_bucket(metric_df, keys, rule.bucket, mean="avg(reading)")
    first_check = f"unix_micros({bucket_end('bucket_start', rule.frequency)})"
    check_offsets = f"explode(sequence(0L, {rule.look_back // rule.frequency}L))"
    windowed_df = derive(
        derive(means_df, _later=check_offsets),
        _check=f"timestamp_micros({first_check} + _later * {to_micros(rule.frequency)}L)",
    ).where(
        f"_check <= {shift_timestamp('bucket_start', rule.look_back)} AND {check_range.holds('_check')}"
    )
    return aggregate(
        derive(windowed_df, bucket_start="_check"),
        [*keys, "bucket_start"],
        bucket_count="count(*)",
        reading="avg(mean)",
    )


def evaluate_alert_checks(
    points: DataFrame, rule: AlertRule, time_range: TimeRange | None = None
) -> DataFrame:
    """Evaluate the rule across all series at each check time.

    Returns check_ts, bucket_count, average and alert_state.
    """
    check_range = rule.checks(time_range or TimeRange.covering(points))
    checks_df = points.sparkSession.range(
        epoch_micros(check_range.first),
        epoch_micros(check_range.last) + 1,
        to_micros(rule.frequency),
    ).selectExpr("timestamp_micros(id) AS bucket_start")
    return checks_df.join(
        _look_back_averages(points, rule, [], check_range), "bucket_start", "left"
    ).selectExpr(
        "bucket_start AS check_ts",
        "coalesce(bucket_count, 0) AS bucket_count",
        "reading AS average",
        f"{rule.state} AS alert_state",
    )


def alert_transitions(
    points: DataFrame, rule: AlertRule, keys: Sequence[str], time_range: TimeRange
) -> DataFrame:
    """Return the checks at which a key's alert state changes. The initial state is `no_data`."""
    check_range = rule.checks(time_range)
    grid_df = fill_time_grid(
        _look_back_averages(points, rule, keys, check_range),
        keys,
        rule.frequency,
        check_range,
    )
    states_df = derive(
        grid_df, check_ts="bucket_start", alert_state=rule.state, average="reading"
    )
    window_spec = f"PARTITION BY {', '.join(map(quoted, keys))} ORDER BY check_ts"
    lagged_df = derive(
        states_df, previous_state=f"lag(alert_state, 1, 'no_data') OVER ({window_spec})"
    )
    transitions_df = lagged_df.where("alert_state <> previous_state")
    return transitions_df.select(
        *keys, "check_ts", "previous_state", "alert_state", "average"
    )


def learn_thresholds(
    points: DataFrame, keys: Sequence[str], num_stddevs: float = 3.0
) -> DataFrame:
    """Compute a baseline and threshold for each key with at least two readings.

    The baseline is the mean, and the threshold is `num_stddevs` standard deviations above it.
    """
    is_constant = "min(reading) = max(reading)"
    margin = f"double('{num_stddevs}') * stddev_samp(reading)"
    thresholds_df = aggregate(
        points,
        keys,
        train_count="count(*)",
        baseline=f"IF({is_constant}, max(reading), avg(reading))",
        threshold=f"IF({is_constant}, max(reading), avg(reading) + {margin})",
    )
    return thresholds_df.where("train_count >= 2")


def count_exceedances(
    points: DataFrame, thresholds: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Add the number of readings scored against each threshold and the number that exceeded it."""
    scored_df = lookup_join(
        points, thresholds.select(*keys, "threshold"), keys, "inner"
    )
    counts_df = aggregate(
        scored_df,
        keys,
        scored_count="count(*)",
        alert_count="count_if(reading > threshold)",
    )
    return null_safe_join(thresholds, counts_df, keys, "left").fillna(
        0, ["scored_count", "alert_count"]
    )
