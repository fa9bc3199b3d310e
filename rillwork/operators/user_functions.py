"""Map and reduce operators for user-defined Python functions."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import groupby, islice
from typing import Any

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf
from pyspark.sql.pandas.types import to_arrow_schema

from rillwork.functions.sql import quoted
from rillwork.operators.ordered import SLICE, plan_slices, with_position

_OUTPUT_BATCH_ROWS = 10_000


def map_values(records: DataFrame, function: Callable[[str], str | None]) -> DataFrame:
    """Apply `function` to each non-null record value, adding `mapped_value` and `failed`.

    If the function raises or returns anything but a string or None, only that record is marked
    as failed.
    """

    def try_map(value: str | None) -> tuple[bytes | None, bool]:
        try:
            mapped = None if value is None else function(value)
            return (None if mapped is None else str.encode(mapped)), False
        except Exception:
            return None, True

    def map_batch(values):
        result_type = pa.struct([("mapped_value", pa.string()), ("failed", pa.bool_())])
        return pa.array([try_map(value) for value in values.to_pylist()], result_type)

    # Mark as nondeterministic so Catalyst does not re-evaluate the UDF for filters on its result.
    map_udf = arrow_udf(
        map_batch, "mapped_value string, failed boolean"
    ).asNondeterministic()
    mapped = records.withColumn("_outcome", map_udf("record_value"))
    return mapped.selectExpr(*map(quoted, records.columns), "_outcome.*")


@dataclass(frozen=True)
class Reducer:
    """A reduce function of the accumulator and the next value. It need not be associative.

    The optional join_parts(left, right, right_count) merges the partial results of two adjacent
    ranges of values, which allows a hot key to be reduced in parallel.
    """

    function: Callable[[Any, Any], Any]
    join_parts: Callable[[Any, Any, int], Any] | None = None


def reduce_in_order(
    df: DataFrame, key: str, value: str, reducer: Reducer | Callable[[Any, Any], Any]
) -> DataFrame:
    """Reduce each key's values in `seq` order, returning `value_count` and `reduced`.

    The first value initializes the accumulator. Spark sorts the rows and streams them through
    the function, so a key's values are never all held in memory.
    """
    if not isinstance(reducer, Reducer):
        reducer = Reducer(reducer)
    reduce_fn = reducer.function
    merge_fn = reducer.join_parts
    positioned = with_position(df, ["seq"])
    slice_plan = plan_slices(positioned, [key]) if merge_fn else None
    inputs = positioned.selectExpr(
        quoted(key),
        f"{slice_plan.slice_no if slice_plan else 0} AS {SLICE}",
        "seq",
        "1L AS value_count",
        f"{value} AS reduced",
    )
    partials = _reduce_sorted_partitions(
        inputs, [key, SLICE], "seq", lambda acc, x, _: reduce_fn(acc, x)
    )
    return (
        _reduce_sorted_partitions(partials, [key], SLICE, merge_fn)
        if slice_plan
        else partials.drop(SLICE)
    )


def _reduce_sorted_partitions(
    partials: DataFrame, keys: list[str], order: str, merge_fn: Callable
) -> DataFrame:
    sorted_df = partials.repartition(*keys).sortWithinPartitions(*keys, order)
    projected = sorted_df.select(*keys, "value_count", "reduced")
    schema = to_arrow_schema(projected.schema)

    def reduce_groups(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        rows = (
            row
            for batch in batches
            for row in zip(*batch.to_pydict().values(), strict=True)
        )
        for group_key, group_rows in groupby(rows, lambda row: row[:-2]):
            count, acc = next(group_rows)[-2:]
            for row in group_rows:
                count = count + row[-2]
                acc = merge_fn(acc, row[-1], row[-2])
            yield *group_key, count, acc

    def reduce_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        results = reduce_groups(batches)
        while chunk := list(islice(results, _OUTPUT_BATCH_ROWS)):
            yield pa.record_batch(list(zip(*chunk, strict=True)), schema)

    return projected.mapInArrow(reduce_partition, projected.schema)
