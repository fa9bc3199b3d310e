"""Kafka source and sink using the landed tables' record schema. Requires spark-sql-kafka."""

from __future__ import annotations

import json
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession

Offsets = Mapping[str, Mapping[int, int]]


def reader_options(
    servers: str,
    topics: Sequence[str] = (),
    pattern: str | None = None,
    start: str | Offsets = "earliest",
) -> dict[str, str]:
    """Build source options. `start` is `earliest`, `latest`, or offsets by topic and partition."""
    if pattern is not None:
        escaped_topics = [rf"\Q{topic}\E" for topic in topics]
        subscription = {
            "subscribePattern": "|".join([*escaped_topics, f"(?:{pattern})"])
        }
    elif topics:
        subscription = {"subscribe": ",".join(topics)}
    else:
        raise ValueError("name at least one topic or a pattern")
    offsets = start if isinstance(start, str) else json.dumps(start)
    return {
        "kafka.bootstrap.servers": servers,
        "startingOffsets": offsets,
        **subscription,
    }


def from_kafka_rows(
    rows: DataFrame, key_type: str = "string", value_type: str = "string"
) -> DataFrame:
    """Convert Kafka source rows to the record schema. `seq` is assigned later, on landing."""
    return rows.selectExpr(
        "topic",
        "partition AS partition_no",
        "offset AS log_offset",
        "timestamp AS record_ts",
        f"{_decoded('key', key_type)} AS record_key",
        f"{_decoded('value', value_type)} AS record_value",
    )


def _decoded(column: str, type_name: str) -> str:
    """Return SQL that decodes bytes: strings as UTF-8, integers as signed big-endian 4 or 8 bytes."""
    if type_name in ("string", "binary"):
        return f"CAST({column} AS {type_name})"
    bits = f"bigint(conv(rpad(hex({column}), 16, '0'), 16, -10))"
    number = f"CASE length({column}) WHEN 4 THEN shiftright({bits}, 32) WHEN 8 THEN {bits} END"
    return f"try_cast({number} AS {type_name})"


def _encode_column(records: DataFrame, column: str) -> str:
    hex_width = {"int": 8, "bigint": 16}.get(
        records.schema[column].dataType.simpleString()
    )
    if hex_width is None:
        return f"CAST({column} AS binary)"
    return f"unhex(right(lpad(hex({column}), 16, '0'), {hex_width}))"


def to_kafka_rows(records: DataFrame) -> DataFrame:
    """Convert records to the Kafka sink schema, preserving null values as tombstones."""
    return records.selectExpr(
        "topic",
        f"{_encode_column(records, 'record_key')} AS key",
        f"{_encode_column(records, 'record_value')} AS value",
    )


def read_kafka_stream(
    spark: SparkSession, options: Mapping[str, str], **types: str
) -> DataFrame:
    """Read a stream of records from Kafka, using options built by `reader_options`."""
    return from_kafka_rows(
        spark.readStream.format("kafka").options(**options).load(), **types
    )


def write_kafka(records: DataFrame, servers: str) -> None:
    """Write a batch of records to their topics with at-least-once delivery."""
    writer = to_kafka_rows(records).write.format("kafka")
    writer.option("kafka.bootstrap.servers", servers).save()
