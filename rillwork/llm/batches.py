"""Helpers for applying Python functions to text in size-bounded Arrow batches."""

from __future__ import annotations

import pickle
from collections.abc import Callable, Iterable, Iterator, Mapping

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast, cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, arrow_udf, col, inline
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from rillwork.llm.arrays import run_offsets

# Intermediate arrays use about 30 times as much memory as the input text.
BATCH_BYTES = 2**20
TRANSFER_BYTES = 7 * BATCH_BYTES

Columns = Mapping[str, object]

_ARROW_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"


class _PickleByValue:
    """Wrapper that unpickles as its value, using cloudpickle to include the class definitions."""

    def __init__(self, value: object):
        self._value = value

    def __reduce__(self):
        return pickle.loads, (cloudpickle.dumps(self._value),)


def share(spark: SparkSession, value: object) -> Broadcast:
    """Broadcast an object of bounded size. Executors do not need this package installed."""
    return spark.sparkContext.broadcast(_PickleByValue(value))


def arrow_schema(ddl: str) -> pa.Schema:
    return to_arrow_schema(StructType.fromDDL(ddl))


def record_batch(columns: Columns, schema: pa.Schema) -> pa.RecordBatch:
    """Build a record batch with the given schema from named lists, NumPy arrays or Arrow arrays."""
    return pa.record_batch(
        [pa.array(columns[field.name], field.type) for field in schema], schema
    )


def _pieces(texts: pa.Array, max_bytes: int) -> Iterator[slice]:
    """Return row slices of at most `max_bytes` plus one text each. Texts are never split."""
    sizes = pc.binary_length(texts).fill_null(0).to_numpy()
    offsets = run_offsets(np.cumsum(sizes, dtype=np.int64) // max_bytes).tolist()
    return map(slice, offsets, offsets[1:])


def _rebatch(
    batches: Iterable[pa.RecordBatch], max_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Regroup rows into batches of about `max_bytes`, regardless of the input batch size."""
    buffer: list[pa.RecordBatch] = []
    for batch in batches:
        for chunk in _pieces(batch["text"], BATCH_BYTES):
            buffer.append(batch[chunk])
            if len(buffer) * BATCH_BYTES >= max_bytes:
                yield pa.concat_batches(buffer)
                buffer = []
    if buffer:
        yield pa.concat_batches(buffer)


def _limit_arrow_batch_bytes(spark: SparkSession) -> None:
    """Lower the size limit of Arrow batches sent to Python, unless the session already sets one.

    Several copies of each batch exist at once, off-heap and in the Python worker.
    """
    if spark.conf.get(_ARROW_BATCH_BYTES_CONF, None) is None:
        spark.conf.set(_ARROW_BATCH_BYTES_CONF, TRANSFER_BYTES)


def _release_memory() -> None:
    """Release unused Arrow memory so that reused workers do not retain their peak allocation."""
    pa.default_memory_pool().release_unused()
    pa.system_memory_pool().release_unused()


def with_text_columns(
    df: DataFrame, compute: Callable[[pa.Array], Columns], ddl: str, text: str = "text"
) -> DataFrame:
    """Add or replace the columns in `ddl` by applying `compute` to the `text` column."""
    _limit_arrow_batch_bytes(df.sparkSession)
    schema = arrow_schema(ddl)

    def apply(texts):
        results = [compute(texts[chunk]) for chunk in _pieces(texts, BATCH_BYTES)]
        table = pa.Table.from_batches(
            [record_batch(result, schema) for result in results], schema
        )
        _release_memory()
        return table.to_struct_array().combine_chunks()

    input_type = "binary" if df.select(text).dtypes[0][1] == "binary" else "string"
    result_col = arrow_udf(apply, StructType.fromDDL(ddl))(col(text).cast(input_type))
    # Wrap the UDF in a generator (inline) so that filters on its output do not re-evaluate it.
    return df.drop(*schema.names).select("*", inline(array(result_col)))


def map_texts(
    df: DataFrame,
    compute: Callable[[pa.RecordBatch], Columns],
    ddl: str,
    max_bytes: int = BATCH_BYTES,
) -> DataFrame:
    """Map each batch of about `max_bytes` of `text` to any number of output rows."""
    _limit_arrow_batch_bytes(df.sparkSession)
    schema = arrow_schema(ddl)

    def apply(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _rebatch(batches, max_bytes):
            yield record_batch(compute(batch), schema)
        _release_memory()

    return df.mapInArrow(apply, ddl)


def map_groups(
    df: DataFrame, key: str, compute: Callable[[pa.Table], Columns], ddl: str
) -> DataFrame:
    """Group by `key` and map each group to any number of rows. Callers must bound group size."""
    _limit_arrow_batch_bytes(df.sparkSession)
    schema = arrow_schema(ddl)

    def apply(group):
        result = pa.Table.from_batches([record_batch(compute(group), schema)])
        if group.get_total_buffer_size() > BATCH_BYTES:
            _release_memory()
        return result

    return df.groupBy(key).applyInArrow(apply, ddl)
