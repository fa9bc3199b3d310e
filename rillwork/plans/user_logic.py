"""Jobs that run user-defined logic. Each has a default implementation that serves as an example."""

from __future__ import annotations

import json
from collections.abc import Callable
from datetime import timedelta
from typing import NoReturn

from pyspark.sql import DataFrame, SparkSession

from rillwork.operators.series import SERIES_KEYS, readings
from rillwork.operators.user_functions import Reducer, map_values, reduce_in_order
from rillwork.plans.json_streams import read_numbers
from rillwork.sources.tables import read_table
from rillwork.streaming.run import Run, RunOptions
from rillwork.streaming.sequential import Record, SequentialLogic, SequentialProcessor
from rillwork.streaming.timers import TimerLogic, TimerProcessor

__all__ = [
    "user_ordered_reducer",
    "user_sequential_processor",
    "user_timer_processor",
    "user_value_mapper",
]

CONTACT_FIELDS = ("phone", "streetAddress")

_CHECKSUM_BASE = 31
_CHECKSUM_MODULUS = 1_000_000_007


def _reject_json_constant(constant: str) -> NoReturn:
    raise ValueError(f"{constant} is not JSON")


def _to_compact_json(value) -> str:
    if isinstance(value, dict):
        return (
            "{"
            + ",".join(
                f"{_to_compact_json(k)}:{_to_compact_json(v)}" for k, v in value.items()
            )
            + "}"
        )
    if isinstance(value, list):
        return "[" + ",".join(map(_to_compact_json, value)) + "]"
    if isinstance(value, str):
        return json.encoder.encode_basestring(value)
    return value.decode() if isinstance(value, bytes) else json.dumps(value)


def remove_contact_fields(text: str) -> str:
    """Return a JSON object as compact JSON without its contact fields. Raise on any other input."""
    # Parse numbers as raw bytes to preserve their original formatting.
    fields = json.loads(
        text,
        parse_int=str.encode,
        parse_float=str.encode,
        parse_constant=_reject_json_constant,
    )
    if not isinstance(fields, dict):
        raise ValueError("the value is not a JSON object")
    return _to_compact_json(
        {name: value for name, value in fields.items() if name not in CONTACT_FIELDS}
    )


def _extend_checksum(checksum: int, rest: int, rest_count: int = 1) -> int:
    weight = pow(_CHECKSUM_BASE, rest_count, _CHECKSUM_MODULUS)
    return (checksum * weight + rest) % _CHECKSUM_MODULUS


ROLLING_CHECKSUM = Reducer(_extend_checksum, join_parts=_extend_checksum)

HOST_INACTIVITY_LOGIC = TimerLogic(
    timeout=timedelta(seconds=60),
    on_record={"record_count": "1L"},
    merge={"record_count": "sum(record_count)"},
    on_timer=lambda fired_df: fired_df.select(
        "host", "fired_ts", "first_ts", "last_ts", "record_count"
    ),
)


def _emit_point(
    state: dict, point: Record, reason: str, skipped_count: int
) -> list[Record]:
    state.update(last=point["reading"], held=None, held_count=0)
    return [{**point, "reason": reason, "skipped_count": skipped_count}]


def _emit_if_changed(state: dict, point: Record) -> list[Record]:
    if not state:
        return _emit_point(state, point, "first", 0)
    if 10 * abs(point["reading"] - state["last"]) > abs(state["last"]):
        return _emit_point(state, point, "change", state["held_count"])
    state.update(held=point, held_count=state["held_count"] + 1)
    return []


def _flush_buffered_point(state: dict) -> list[Record]:
    return (
        _emit_point(state, state["held"], "timer", state["held_count"] - 1)
        if state["held"]
        else []
    )


DEADBAND_FILTER_LOGIC = SequentialLogic(
    new_state=dict,
    on_record=_emit_if_changed,
    on_timer=_flush_buffered_point,
    period=timedelta(minutes=1),
    output="""seq bigint, measurement string, host string, field string, point_ts timestamp,
        reading double, reason string, skipped_count bigint""",
)


def user_value_mapper(
    spark: SparkSession,
    data_dir: str,
    function: Callable[[str], str | None] = remove_contact_fields,
) -> DataFrame:
    """Apply a function to every entity value, preserving keys and isolating failures."""
    mapped = map_values(read_table(spark, data_dir, "entity_records"), function)
    return mapped.select("seq", "topic", "record_key", "mapped_value", "failed")


def user_ordered_reducer(
    spark: SparkSession, data_dir: str, reducer: Reducer | Callable = ROLLING_CHECKSUM
) -> DataFrame:
    """Reduce each meter's values in arrival order, by default to an order-sensitive checksum."""
    numbers = read_numbers(read_table(spark, data_dir, "json_records"))
    keyed = numbers.where("record_key IS NOT NULL")
    return reduce_in_order(keyed, "record_key", "bigint(number)", reducer)


def user_timer_processor(
    spark: SparkSession,
    data_dir: str,
    options: RunOptions | None = None,
    logic: TimerLogic = HOST_INACTIVITY_LOGIC,
) -> DataFrame:
    """Run stateful logic with timers per host. The default reports inactive hosts."""
    with Run(spark, "user_timer_processor", options) as run:
        lines = run.stream(data_dir, "metric_lines").withColumnRenamed(
            "record_key", "host"
        )
        processor = TimerProcessor(run, ["host"], logic)
        processor.start(lines.where("host IS NOT NULL"))
    return processor.firings.read()


def user_sequential_processor(
    spark: SparkSession,
    data_dir: str,
    options: RunOptions | None = None,
    logic: SequentialLogic = DEADBAND_FILTER_LOGIC,
) -> DataFrame:
    """Run order-dependent logic per series and field. The default is a deadband filter.

    The filter emits a reading that differs from the last emitted one by more than 10%. Otherwise
    it buffers the latest reading and flushes it once a minute.
    """
    with Run(spark, "user_sequential_processor", options, in_order=True) as run:
        processor = SequentialProcessor(run, [*SERIES_KEYS, "field"], "point_ts", logic)
        processor.start(readings(run.stream(data_dir, "metric_points")))
    return processor.forwarded()
