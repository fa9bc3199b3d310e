"""Archive topics as JSON or Avro files, with a manifest of their chunks.

A *chunk* is a sequence of consecutive records in a partition, identified in the manifest by its
first offset. File size is determined by Spark's tasks, and each file holds many chunks in offset
order, so a small chunk size does not cause a small-files problem.
"""

from __future__ import annotations

import json

from pyspark.sql import DataFrame

from rillwork.functions.sql import literal
from rillwork.operators.keyed import PARTITION_KEYS
from rillwork.operators.ordered import running_max, previous, total
from rillwork.operators.rows import aggregate, derive, union_all
from rillwork.sinks.batch_log import BatchLog
from rillwork.sources.avro_topics import SchemaRegistry, with_avro_status
from rillwork.storage import cached
from rillwork.streaming.run import Run
from rillwork.streaming.state import RunningState

_AVRO_FILE_FORMAT = "org.apache.spark.sql.avro.AvroFileFormat"
JSON_OPTIONS = {
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "timeZone": "UTC",
    "ignoreNullFields": "false",
}
_OFFSET_FIELD = "record_log_offset"


class _Manifest:
    """A table with one row per chunk. A partial chunk is continued by the next batch."""

    def __init__(self, run: Run, extension: str, chunk_size: int, *chunk_columns: str):
        if chunk_size < 1:
            raise ValueError("a chunk holds at least one record")
        self._table = run.table(
            "manifest", [*PARTITION_KEYS, "chunk_start", *chunk_columns]
        )
        self._last_chunks = run.table(
            "last_chunks", PARTITION_KEYS, order="chunk_start"
        )
        self._extension = extension
        self._size = chunk_size

    def add(self, numbered_df: DataFrame, run_start: str, batch_id: int) -> None:
        """Group records by `position` into chunks aligned to `run_start`, and upsert the chunks."""
        record_stats_df = derive(
            numbered_df,
            chunk_start=f"position - (position - {run_start}) % {self._size}",
            first_offset="log_offset",
            last_offset="log_offset",
            record_count="1L",
        )
        object_key_format = (
            f"topics/%1$s/partition=%2$d/%1$s+%2$d+%3$010d.{self._extension}"
        )
        chunks_df = aggregate(
            union_all(record_stats_df, self._open_chunks(record_stats_df, batch_id)),
            self._table.keys,
            first_offset="min(first_offset)",
            last_offset="max(last_offset)",
            record_count="sum(record_count)",
        )
        manifest_df = derive(
            chunks_df,
            is_short=f"record_count < {self._size}",
            object_key=f"format_string({literal(object_key_format)}, topic, partition_no, first_offset)",
        )
        self._table.merge(manifest_df, batch_id)

    def read(self) -> DataFrame:
        return self._table.read().drop("chunk_start")

    def _open_chunks(
        self, record_stats_df: DataFrame, batch_id: int
    ) -> DataFrame | None:
        """Return the trailing partial chunks of the batch's partitions without a full manifest scan."""
        if batch_id <= 0:
            return None
        self._last_chunks.merge(self._table.changes.read(batch_id - 1), batch_id - 1)
        return self._last_chunks.read_before(batch_id, keys_of=record_stats_df).where(
            "is_short"
        )


def create_json_log(run: Run) -> BatchLog:
    """Create a JSON Lines log of complete records, partitioned by topic and partition."""
    return run.log(
        "archive",
        PARTITION_KEYS,
        order_by=["log_offset"],
        file_format="json",
        file_options=JSON_OPTIONS,
    )


class JsonArchive:
    """Archives every record unchanged, in chunks of `chunk_size`."""

    def __init__(self, run: Run, chunk_size: int):
        self.files = create_json_log(run)
        self.manifest = _Manifest(run, "json", chunk_size)
        self._positions = RunningState(
            run, "positions", PARTITION_KEYS, "log_offset", position=total()
        )

    def accept(self, batch: DataFrame, batch_id: int) -> None:
        self.files.append(batch, batch_id)
        with cached(batch.select(*PARTITION_KEYS, "log_offset")) as offsets_df:
            self.manifest.add(
                self._positions.advance(offsets_df, batch_id), "1", batch_id
            )


class AvroArchive:
    """Archives decodable values with their writer schema. A schema change starts a new chunk."""

    def __init__(self, run: Run, registry: SchemaRegistry, chunk_size: int):
        self.manifest = _Manifest(run, "avro", chunk_size, "schema_id")
        self.quarantine = run.log("quarantine")
        self._run, self._registry = run, registry
        self._positions = RunningState(
            run,
            "positions",
            PARTITION_KEYS,
            "log_offset",
            position=total(),
            last_schema_id=previous("schema_id"),
        )
        self._schema_runs = RunningState(
            run,
            "schema_runs",
            PARTITION_KEYS,
            "log_offset",
            run_start=running_max("IF(schema_id <=> last_schema_id, NULL, position)"),
        )

    def files(self, schema_id: int) -> BatchLog:
        """Return the log for one schema. Its files embed that schema with an offset field appended."""
        schema = json.loads(self._registry[schema_id].schema_text)
        schema["fields"].append({"name": _OFFSET_FIELD, "type": "long"})
        return self._run.log(
            f"archive/schema-{schema_id}",
            PARTITION_KEYS,
            order_by=[_OFFSET_FIELD],
            file_format=_AVRO_FILE_FORMAT,
            file_options={"avroSchema": json.dumps(schema)},
        )

    def accept(self, batch: DataFrame, batch_id: int) -> None:
        with_schema_id_df = batch.withColumn(
            "schema_id", self._registry.decoded(batch)["schema_id"]
        )
        with cached(with_avro_status(with_schema_id_df)) as validated_df:
            self.quarantine.append(
                validated_df.where("status = 'rejected'")[batch.columns], batch_id
            )
            valid_df = validated_df.where("status = 'ok'")
            # Safe to collect: there is at most one row per registered schema.
            for (schema_id,) in valid_df.select("schema_id").distinct().collect():
                self._write(
                    valid_df.where(f"schema_id = {schema_id}"), schema_id, batch_id
                )
            offsets_df = valid_df.select(*PARTITION_KEYS, "log_offset", "schema_id")
            with cached(self._positions.advance(offsets_df, batch_id)) as numbered_df:
                schema_runs_df = self._schema_runs.advance(numbered_df, batch_id)
                self.manifest.add(schema_runs_df, "run_start", batch_id)

    def _write(self, records: DataFrame, schema_id: int, batch_id: int) -> None:
        decoded_col = self._registry.decoded(
            records, row_type=self._registry[schema_id].stored_type
        )
        events_df = records.withColumn("_decoded", decoded_col).selectExpr(
            "_decoded.row.*", f"log_offset AS {_OFFSET_FIELD}", *PARTITION_KEYS
        )
        self.files(schema_id).append(events_df, batch_id)
