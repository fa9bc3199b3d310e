"""Append-only datasets with one directory per batch."""

from __future__ import annotations

import json
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import DataType, LongType, StructField, StructType

from rillwork.functions.sql import quoted
from rillwork.storage import Folder

BATCH_ID = "batch_id"

_SCHEMA_PREFIX = "_schema-"
# Supported type widenings, as (stored type, read type) pairs.
_TYPE_PROMOTIONS = {("int", "bigint"), ("int", "double"), ("float", "double")}


class BatchLog:
    """An append-only log under `path/batch_id=N/`, readable by any batch or streaming reader.

    Writes are atomic and idempotent, so a retried batch produces no duplicates.
    With `order_by`, each file in a partition holds one sorted range of rows. With `rebalance`,
    rows are first shuffled by the partition columns to keep the file count per partition low.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        partition_by: Sequence[str] = (),
        order_by: Sequence[str] = (),
        file_format: str = "parquet",
        file_options: Mapping[str, str] | None = None,
        rebalance: bool = False,
    ):
        self._rebalance = rebalance
        self._spark = spark
        self._folder = Folder(spark, path)
        self._partition_by = list(partition_by)
        self._order_by = list(order_by)
        self._format = file_format
        self._options = dict(file_options or {})
        self._schema: StructType | None = None

    @property
    def schema(self) -> StructType:
        """The most recently declared schema."""
        if self._schema is None:
            versions = self._folder.numbers(_SCHEMA_PREFIX)
            if not versions:
                raise FileNotFoundError(
                    f"nothing has been written to {self._folder.path}"
                )
            schema_json = self._folder.read_text(f"{_SCHEMA_PREFIX}{versions[-1]}")
            self._schema = StructType.fromJson(json.loads(schema_json))
        return self._schema

    def declare(self, schema: StructType) -> None:
        """Register the schema so that the log can be read while it is still empty.

        Schema evolution may add columns and struct fields, which read as null in earlier batches.
        """
        if self._schema is not None and _is_schema_superset(self._schema, schema):
            return
        version = len(self._folder.numbers(_SCHEMA_PREFIX))
        if version and _is_schema_superset(self.schema, schema):
            return
        if version and not _is_schema_superset(schema, self.schema):
            raise ValueError(
                f"{self._folder.path} holds {self.schema.simpleString()}, "
                f"which cannot become {schema.simpleString()}"
            )
        self._schema = schema.toNullable()
        self._folder.write_text(f"{_SCHEMA_PREFIX}{version}", self._schema.json())

    def append(self, df: DataFrame, batch_id: int) -> None:
        """Write `df` as batch `batch_id`, unless that batch already exists."""
        self.declare(df.schema)
        batch_dir = f"{BATCH_ID}={batch_id}"
        if self._folder.has(batch_dir):
            # A stateful query commits its state only when the batch is consumed.
            df.write.format("noop").mode("append").save()
            return
        if self._order_by:
            sort_columns = self._partition_by + self._order_by
            df = df.repartitionByRange(*sort_columns).sortWithinPartitions(
                *sort_columns
            )
        elif self._rebalance:
            df = df.hint("rebalance", *self._partition_by)
        with self._folder.publishing(batch_dir) as staging_path:
            df.write.save(
                staging_path,
                self._format,
                partitionBy=self._partition_by,
                **self._options,
            )

    def add(self, df: DataFrame) -> DataFrame:
        """Write `df` as the next batch and read that batch back."""
        batch_id = max(self.batch_ids(), default=-1) + 1
        self.append(df, batch_id)
        return self.read(batch_id)

    def batch_ids(self, before: int | None = None) -> list[int]:
        committed_ids = self._folder.numbers(f"{BATCH_ID}=")
        return [
            batch_id
            for batch_id in committed_ids
            if before is None or batch_id < before
        ]

    def read(self, *batch_ids: int, with_batch_id: bool = False) -> DataFrame:
        """Read the given batches, or all batches if none are given."""
        root = self._folder.path
        paths = [f"{root}/{BATCH_ID}={batch_id}" for batch_id in batch_ids] or root
        options = self._options | {"basePath": root}
        df = self._spark.read.load(
            paths, self._format, self._stored_schema(), **options
        )
        return self._in_declared_order(df, with_batch_id)

    def read_stream(self, with_batch_id: bool = False) -> DataFrame:
        """Read the log as a stream, starting from the first batch."""
        df = self._spark.readStream.load(
            self._folder.path, self._format, self._stored_schema(), **self._options
        )
        return self._in_declared_order(df, with_batch_id)

    def _stored_schema(self) -> StructType:
        data_fields = [
            field for field in self.schema if field.name not in self._partition_by
        ]
        partition_fields = [self.schema[name] for name in self._partition_by]
        return StructType(
            [*data_fields, StructField(BATCH_ID, LongType()), *partition_fields]
        )

    def _in_declared_order(self, df: DataFrame, with_batch_id: bool) -> DataFrame:
        columns = self.schema.names + ([BATCH_ID] if with_batch_id else [])
        return df.selectExpr(*map(quoted, columns))


def _is_schema_superset(superset: DataType, subset: DataType) -> bool:
    """Return whether `superset` has every field of `subset`, with the same or a wider type."""
    if not (isinstance(superset, StructType) and isinstance(subset, StructType)):
        type_names = subset.simpleString(), superset.simpleString()
        return type_names[0] == type_names[1] or type_names in _TYPE_PROMOTIONS
    return all(
        f.name in superset.names
        and _is_schema_superset(superset[f.name].dataType, f.dataType)
        for f in subset
    )


class QuarantiningLog(BatchLog):
    """A log partitioned by `status` that writes valid and quarantined rows in one atomic pass."""

    def __init__(
        self, spark: SparkSession, path: str, partition_by: Sequence[str] = ()
    ):
        super().__init__(spark, path, ["status", *partition_by])

    def accepted(self, *batch_ids: int) -> DataFrame:
        return self.read(*batch_ids).where("status = 'ok'").drop("status")

    def quarantined(self, *batch_ids: int) -> DataFrame:
        return self.read(*batch_ids).where("status = 'rejected'").drop("status")
