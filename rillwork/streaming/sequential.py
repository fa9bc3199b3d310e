"""Run user-defined, order-dependent Python logic per key, with state, a timer and record output.

Spark sorts each batch by key and `seq`, with each key's stored state first. Rows are streamed through
the logic, so a key's records are never all held in memory. Sequential logic cannot be parallelized,
so each key runs in a single task. If the state is mergeable, `timers` can also distribute a hot key.

The key is serialized as JSON. Key columns that can be recovered from it are not shuffled twice.
"""

from __future__ import annotations

import json
import pickle
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from datetime import timedelta
from functools import partial
from itertools import groupby, islice
from operator import itemgetter
from typing import Any

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    IntegralType,
    StringType,
    StructType,
)

from rillwork.functions.json_text import to_compact_json
from rillwork.functions.sql import quoted
from rillwork.functions.times import floor_div, to_micros
from rillwork.operators.rows import derive, union_all
from rillwork.streaming.run import Run

Record = Mapping[str, Any]

_OUTPUT_BATCH_ROWS = 10_000


@dataclass(frozen=True)
class SequentialLogic:
    """Per-key processing logic. Both callbacks mutate the state and return the records to emit.

    new_state: returns a key's initial state, which must be picklable.
    on_record(state, record): called in `seq` order, with a mapping of column names to values.
    on_timer(state): called just before a record whose event time falls in a later epoch-aligned
        `period` than all of the key's previous records, and at the end of the input.
    output: the schema of the emitted records, as a DDL string.
    """

    new_state: Callable[[], Any]
    on_record: Callable[[Any, Record], Iterable[Record]]
    on_timer: Callable[[Any], Iterable[Record]]
    period: timedelta
    output: str


class SequentialProcessor:
    """Applies a `SequentialLogic` to each key of a stream.

    Output records and updated state share one write, so a restart loses or duplicates neither.
    """

    def __init__(
        self, run: Run, keys: Sequence[str], time: str, logic: SequentialLogic
    ):
        self.results = run.log("results", ["kind"])
        self._states = run.table("states", ["key"])
        self._run = run
        self._keys = keys
        self._time = time
        self._logic = logic

    def start(self, records: DataFrame) -> None:
        timestamp_columns = {
            name for name, dtype in records.dtypes if dtype == "timestamp"
        }
        key_exprs = [
            f"unix_micros({quoted(k)})" if k in timestamp_columns else quoted(k)
            for k in self._keys
        ]
        json_safe_keys = {
            f.name for f in records.schema if _is_json_round_trip_safe(f.dataType)
        } & set(self._keys)
        payload_columns = [
            quoted(name)
            for name in records.columns
            if name not in {"seq", *json_safe_keys}
        ]
        keyed_df = records.selectExpr(
            f"struct({', '.join(payload_columns)}) AS rest",
            f"{to_compact_json(f'struct({", ".join(key_exprs)})')} AS key",
            "seq",
        )
        self._run.start(
            "process", keyed_df, partial(self._advance, columns=records.columns)
        )
        self._run.on_close(self._end)

    def forwarded(self) -> DataFrame:
        return self.results.read().where("kind = 'forwarded'").select("record.*")

    def _advance(
        self, batch_df: DataFrame, batch_id: int, columns: Sequence[str]
    ) -> None:
        previous_state_df = self._states.read_before(batch_id, keys_of=batch_df)
        union_df = union_all(batch_df, previous_state_df)
        sorted_df = union_df.repartition("key").sortWithinPartitions("key", "seq")
        period_expr = floor_div(
            f"unix_micros(rest.{quoted(self._time)})", to_micros(self._logic.period)
        )
        with_period_df = derive(
            sorted_df,
            period=(
                period_expr
                if previous_state_df is None
                else f"coalesce(period, {period_expr})"
            ),
        )
        self.results.append(
            _process_partitions(with_period_df, self._logic, columns, at_end=False),
            batch_id,
        )
        new_state_df = self.results.read(batch_id).where("kind = 'state'")
        self._states.merge(new_state_df.select("key", "period", "state"), batch_id)

    def _end(self, batch_id: int) -> None:
        self.results.append(
            _process_partitions(self._states.read(), self._logic, (), at_end=True),
            batch_id,
        )


def _is_json_round_trip_safe(data_type: DataType) -> bool:
    """Return whether Python reads the same values from JSON as from a column of this type."""
    if isinstance(data_type, ArrayType):
        return _is_json_round_trip_safe(data_type.elementType)
    if isinstance(data_type, StructType):
        return all(_is_json_round_trip_safe(field.dataType) for field in data_type)
    return isinstance(data_type, StringType | IntegralType | BooleanType)


def _process_partitions(
    df: DataFrame, logic: SequentialLogic, columns: Sequence[str], at_end: bool
) -> DataFrame:
    schema = StructType.fromDDL("kind string, key string, period bigint, state binary")
    arrow_schema = to_arrow_schema(
        schema.add("record", StructType.fromDDL(logic.output))
    )

    def process_partition(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        groups = groupby(
            (row for batch in batches for row in batch.to_pylist()), itemgetter("key")
        )
        results = (
            row
            for key, group in groups
            for row in _process_key(key, group, logic, columns, at_end)
        )
        while chunk := list(islice(results, _OUTPUT_BATCH_ROWS)):
            yield pa.RecordBatch.from_pylist(chunk, arrow_schema)

    return df.mapInArrow(process_partition, schema)


def _process_key(
    key: str,
    rows: Iterable[dict],
    logic: SequentialLogic,
    columns: Sequence[str],
    at_end: bool,
) -> Iterator[dict]:
    def to_output_rows(records: Iterable[Record]) -> list[dict]:
        return [{"kind": "forwarded", "record": dict(record)} for record in records]

    state, current_period = logic.new_state(), None
    for row in rows:
        if row.get("state") is not None:
            state = pickle.loads(row["state"])
            current_period = row["period"]
            continue
        if current_period is None:
            current_period = row["period"]
        elif row["period"] is not None and row["period"] > current_period:
            current_period = row["period"]
            yield from to_output_rows(logic.on_timer(state))
        # Parse the key again for each record, because the callback may mutate lists it receives.
        values = json.loads(key) | row["rest"] | {"seq": row["seq"]}
        yield from to_output_rows(
            logic.on_record(state, {name: values[name] for name in columns})
        )
    if at_end:
        yield from to_output_rows(logic.on_timer(state))
    else:
        yield {
            "kind": "state",
            "key": key,
            "period": current_period,
            "state": pickle.dumps(state),
        }
