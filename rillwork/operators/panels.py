"""Batched evaluation of metric queries for dashboard panels."""

from __future__ import annotations

import json
from collections import defaultdict
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast

from rillwork.functions.sql import literal, in_list
from rillwork.functions.times import bucket_start
from rillwork.operators.aggregates import exact_median
from rillwork.operators.rows import aggregate, derive, derive_once, union_all
from rillwork.operators.series import (
    LATEST_READING,
    TimeRange,
    aggregate_by_bucket,
    is_metric,
    fill_time_grid,
    readings,
)
from rillwork.storage import materialize

_STATISTICS = {
    "mean": "avg(reading)",
    "sum": "sum(reading)",
    "min": "min(reading)",
    "max": "max(reading)",
    "last": LATEST_READING,
}
_FILL_EXPRESSIONS = {
    "null": "reading",
    "zero": "coalesce(reading, 0D)",
    "previous": "last_reading",
}


@dataclass(frozen=True)
class Panel:
    """A chart of one metric aggregated per time bucket, with one series per label set.

    statistic: mean, sum, min, max, last or median.
    labels: SQL expression for each label column. Points with a null label are dropped.
    where: additional filter on the points.
    fill: fill strategy for empty buckets: null, zero or previous.
    """

    name: str
    measurement: str
    field_name: str
    statistic: str = "mean"
    labels: dict[str, str] = field(default_factory=dict)
    where: str = "true"
    fill: str = "null"

    def __post_init__(self) -> None:
        if (
            self.statistic not in (*_STATISTICS, "median")
            or self.fill not in _FILL_EXPRESSIONS
        ):
            raise ValueError(f"panel {self.name} has an unknown statistic or fill")

    @property
    def metric(self) -> str:
        return is_metric(self.measurement, self.field_name)


def _select_panel_points(
    points: DataFrame, panels: Sequence[Panel], labels: Sequence[str]
) -> DataFrame:
    panels_by_metric = defaultdict(lambda: defaultdict(list))
    for panel in panels:
        panels_by_metric[panel.measurement][panel.field_name].append(panel.name)
    lookup = f"from_json({literal(json.dumps(panels_by_metric))}, 'map<string,map<string,array<string>>>')"
    metric_points = readings(points, *[panel.metric for panel in panels])
    panel_points = derive(metric_points, panel=f"explode({lookup}[measurement][field])")
    filtered = panel_points.where(
        _case_by_panel({panel.name: panel.where for panel in panels})
    )
    label_exprs = {
        name: _case_by_panel({p.name: p.labels[name] for p in panels})
        for name in labels
    }
    return (
        derive_once(filtered, **label_exprs).dropna(subset=labels)
        if labels
        else filtered
    )


def _case_by_panel(expressions: Mapping[str, str]) -> str:
    """Build SQL that selects each panel's expression, with one branch per distinct expression."""
    panels_by_expr = defaultdict(list)
    for panel, expression in expressions.items():
        panels_by_expr[expression].append(panel)
    if len(panels_by_expr) == 1:
        return next(iter(panels_by_expr))
    cases = [
        f"WHEN {in_list('panel', panels)} THEN {expr}"
        for expr, panels in panels_by_expr.items()
    ]
    return f"CASE {' '.join(cases)} END"


def build_time_series_panels(
    points: DataFrame,
    panels: Sequence[Panel],
    bucket_size: timedelta,
    time_range: TimeRange | None = None,
) -> DataFrame:
    """Return panel, labels, bucket_start and reading, with each series gap-filled and time-ordered.

    All panels must have the same label columns. They share one scan and one aggregation; medians
    require a second. `time_range` defaults to the range covered by all points.
    """
    time_range = time_range or TimeRange.covering(points)
    points_in_range = points.where(time_range.holds())
    labels = list(panels[0].labels)
    series_keys = ["panel", *labels]

    results = []
    if non_median_panels := [panel for panel in panels if panel.statistic != "median"]:
        statistic = _case_by_panel(
            {p.name: _STATISTICS[p.statistic] for p in non_median_panels}
        )
        panel_points = _select_panel_points(points_in_range, non_median_panels, labels)
        results.append(
            aggregate_by_bucket(
                panel_points, series_keys, bucket_size, reading=statistic
            )
        )
    if median_panels := [panel for panel in panels if panel.statistic == "median"]:
        panel_points = _select_panel_points(points_in_range, median_panels, labels)
        bucketed = derive(
            panel_points, bucket_start=bucket_start("point_ts", bucket_size)
        )
        results.append(
            exact_median(bucketed, [*series_keys, "bucket_start"], "reading")
        )

    grid = fill_time_grid(union_all(*results), series_keys, bucket_size, time_range)
    filled = derive(
        grid,
        reading=_case_by_panel({p.name: _FILL_EXPRESSIONS[p.fill] for p in panels}),
    )
    # fill_time_grid leaves each series in a single partition, so sorting needs no shuffle.
    return filled.drop("last_reading").sortWithinPartitions(
        *series_keys, "bucket_start"
    )


def compute_current_shares(
    points: DataFrame, metrics: Sequence[str], dimension: str, bucket_size: timedelta
) -> DataFrame:
    """Return each `dimension` value's mean in its latest bucket and its share of the metric total."""
    metric_keys = ["measurement", "field"]
    means = aggregate_by_bucket(
        readings(points, *metrics),
        [*metric_keys, dimension],
        bucket_size,
        mean="avg(reading)",
    )
    latest_means = materialize(
        aggregate(
            means,
            [*metric_keys, dimension],
            bucket_start="max(bucket_start)",
            current_value="max_by(mean, bucket_start)",
        )
    )
    # Safe to broadcast: one row per requested metric.
    totals = broadcast(
        aggregate(latest_means, metric_keys, _total="sum(current_value)")
    )
    shares = derive(
        latest_means.join(totals, metric_keys),
        share="try_divide(current_value, _total)",
    )
    return shares.drop("_total")
