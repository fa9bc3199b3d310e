"""Per-key running aggregates that stay parallel under data skew.

A regular window sends all rows of a key to one task. This module range-partitions each hot key
into consecutive *slices*. Each slice is aggregated independently and then combined with a one-row
aggregate of the preceding slices. All other keys use a regular window in the same shuffle.
"""

from __future__ import annotations

import json
from collections import defaultdict
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast

from rillwork.functions.sql import literal, quoted, struct
from rillwork.operators.rows import aggregate, derive, null_safe_join, union_all

POSITION = "_position"
SLICE = "_slice"

MIN_SLICE_ROWS = 2_000
MAX_SLICES = 20_000
_SLICES_PER_TASK = 4
_PROBES_PER_SLICE = 20


@dataclass(frozen=True)
class RunningAggregate:
    """A cumulative aggregate over the ordered rows of a key. Null values are ignored."""

    function: str
    value: str
    inclusive: bool = True

    def over(self, column: str, window: str, inclusive: bool) -> str:
        agg_expr = (
            f"last({column}, true)"
            if self.function == "last"
            else f"{self.function}({column})"
        )
        frame_end = "CURRENT ROW" if inclusive else "1 PRECEDING"
        return f"{agg_expr} OVER ({window} ROWS BETWEEN UNBOUNDED PRECEDING AND {frame_end})"

    def summary(self, column: str) -> str:
        if self.function == "last":
            return f"max_by({column}, IF({column} IS NULL, NULL, struct({POSITION})))"
        return f"{self.function}({column})"

    def combine(self, earlier: str, later: str) -> str:
        return {
            "sum": f"coalesce({earlier} + {later}, {earlier}, {later})",
            "max": f"greatest({earlier}, {later})",
            "last": f"coalesce({later}, {earlier})",
        }[self.function]


def total(value: str = "1L") -> RunningAggregate:
    """Define a running sum including the current row; by default, the 1-based row number."""
    return RunningAggregate("sum", value)


def running_max(value: str) -> RunningAggregate:
    """Define a running maximum including the current row."""
    return RunningAggregate("max", value)


def latest(value: str) -> RunningAggregate:
    """Define a forward fill: the last non-null value up to and including the current row."""
    return RunningAggregate("last", value)


def previous(value: str) -> RunningAggregate:
    """Define a lag that ignores nulls: the last non-null value before the current row."""
    return RunningAggregate("last", value, inclusive=False)


@dataclass(frozen=True)
class SlicePlan:
    """SQL expressions for whether a row's key is hot and for its slice number, in sort order."""

    is_hot: str
    slice_no: str


def with_position(rows: DataFrame, order: Sequence[str]) -> DataFrame:
    """Add the sort key as one struct column. Its fields must be non-null numbers or strings."""
    return derive(
        rows,
        **{
            POSITION: struct({f"by{i}": sort_expr for i, sort_expr in enumerate(order)})
        },
    )


def plan_slices(
    positioned: DataFrame, keys: Sequence[str], min_rows: int | None = None
) -> SlicePlan | None:
    """Choose slice boundaries for hot keys, or return None if no key exceeds half a task's rows.

    As in range partitioning, the boundaries come from a bounded sample of rows. They affect only
    load balancing, never the result.
    """
    num_partitions = int(
        positioned.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    row_count = positioned.count()
    num_slices = min(
        row_count // (min_rows or MIN_SLICE_ROWS),
        _SLICES_PER_TASK * num_partitions,
        MAX_SLICES,
    )
    if num_slices < 2:
        return None

    key_hash = f"xxhash64({', '.join(map(quoted, keys))})"
    sort_keys = positioned.selectExpr(f"{key_hash} AS key", f"{POSITION}.*")
    samples_by_key = defaultdict(list)
    for sample in sort_keys.sample(
        num_slices * _PROBES_PER_SLICE / row_count, seed=0
    ).collect():
        samples_by_key[sample.key].append(sample)
    hot_keys = sorted(
        key
        for key, samples in samples_by_key.items()
        if len(samples) >= 2 * _PROBES_PER_SLICE
    )
    if not hot_keys:
        return None

    boundaries = [
        sample.asDict()
        for key in hot_keys
        for sample in sorted(samples_by_key[key])[_PROBES_PER_SLICE::_PROBES_PER_SLICE]
    ]
    boundary_array = f"from_json({literal(json.dumps(boundaries))}, 'array<{sort_keys.schema.simpleString()}>')"
    search_key = struct(
        {"key": key_hash}
        | {name: f"{POSITION}.{name}" for name in sort_keys.columns[1:]}
    )
    is_hot = f"{key_hash} IN ({', '.join(f'{key}L' for key in hot_keys)})"
    return SlicePlan(
        is_hot,
        f"IF({is_hot}, {_bisect_right(boundary_array, len(boundaries), search_key)}, 0)",
    )


def _bisect_right(sorted_array: str, length: int, value: str) -> str:
    """Build a SQL binary search that counts the entries of a sorted array that are <= `value`."""
    steps = ", ".join(str(1 << bit) for bit in reversed(range(length.bit_length())))
    next_index = f"IF(get({sorted_array}, _found + _step - 1) <= {value}, _found + _step, _found)"
    return f"aggregate(array({steps}), 0, (_found, _step) -> {next_index})"


def with_running_aggregates(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    start: DataFrame | None = None,
    min_slice_rows: int | None = None,
    **aggregates: RunningAggregate,
) -> DataFrame:
    """Add one column per running aggregate, partitioned by `keys` and sorted by `order`.

    `order` must be unique within a key; null keys form their own group. `start` optionally holds
    each key's initial aggregate values from earlier rows. `rows` is scanned more than once, so
    cache or materialize it if it is expensive. Lower `min_slice_rows` when rows are large.
    """
    positioned = with_position(rows, order)
    slice_plan = plan_slices(positioned, keys, min_slice_rows)
    inputs = union_all(with_aggregate_inputs(positioned, aggregates), start)
    if slice_plan is None:
        aggregated = _aggregate_unsliced(inputs, keys, aggregates)
    else:
        aggregated = _aggregate_sliced(inputs, keys, aggregates, slice_plan)
    return aggregated.where(f"{POSITION} IS NOT NULL").drop(POSITION)


def with_aggregate_inputs(
    positioned: DataFrame, aggregates: Mapping[str, RunningAggregate]
) -> DataFrame:
    """Initialize each aggregate's output column with its input value."""
    return derive(positioned, **{name: agg.value for name, agg in aggregates.items()})


def _window_spec(keys: Sequence[str], order: str) -> str:
    return f"PARTITION BY {', '.join(map(quoted, keys))} ORDER BY {order}"


def _aggregate_unsliced(
    inputs: DataFrame, keys: Sequence[str], aggregates: Mapping[str, RunningAggregate]
) -> DataFrame:
    window = _window_spec(keys, POSITION)
    return derive(
        inputs,
        **{
            name: agg.over(name, window, agg.inclusive)
            for name, agg in aggregates.items()
        },
    )


def _aggregate_sliced(
    inputs: DataFrame,
    keys: Sequence[str],
    aggregates: Mapping[str, RunningAggregate],
    slice_plan: SlicePlan,
) -> DataFrame:
    slice_keys = [*keys, SLICE]
    sliced = derive(inputs, **{SLICE: slice_plan.slice_no})
    partial_aggregates = aggregate(
        sliced.where(slice_plan.is_hot),
        slice_keys,
        **{name: agg.summary(name) for name, agg in aggregates.items()},
    )
    prefix_exprs = {
        f"_before_{name}": agg.over(name, _window_spec(keys, SLICE), inclusive=False)
        for name, agg in aggregates.items()
    }
    # Safe to broadcast: one row per hot-key slice, bounded by MAX_SLICES regardless of input size.
    prefix_aggregates = broadcast(
        derive(partial_aggregates, **prefix_exprs).drop(*aggregates)
    )
    joined = null_safe_join(
        _aggregate_unsliced(sliced, slice_keys, aggregates),
        prefix_aggregates,
        slice_keys,
        "left",
    )
    combined_exprs = {
        name: agg.combine(f"_before_{name}", name) for name, agg in aggregates.items()
    }
    return derive(joined, **combined_exprs).drop(SLICE, *prefix_exprs)
