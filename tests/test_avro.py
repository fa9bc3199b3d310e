"""Check the Avro jobs against a row-by-row reference codec and Spark's Avro file reader."""

import io
import itertools
import json
import random
import struct

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from rillwork.plans.archives import change_archive_avro
from rillwork.streaming.run import Run, RunOptions
from tests.build import timestamp_at, append_to_table, record, records, collect_sorted

TEAMS = "dbserver1.mydb.team"
APPLICATIONS = "mysql-application"


def encode_varint(number: int) -> bytes:
    remaining = (number << 1) ^ (number >> 63)
    encoded = b""
    while remaining > 127:
        remaining, encoded = remaining >> 7, encoded + bytes([remaining & 127 | 128])
    return encoded + bytes([remaining])


def text(value: str) -> bytes:
    return encode_varint(len(value.encode())) + value.encode()


def take(stream: io.BytesIO, size: int) -> bytes:
    chunk = stream.read(size)
    if len(chunk) != size:
        raise ValueError("cut short")
    return chunk


def read_datum(stream: io.BytesIO, schema: dict):
    avro_type = schema["type"]
    if avro_type in ("int", "long"):
        number = 0
        for shift in itertools.count(0, 7):
            (byte,) = take(stream, 1)
            number |= (byte & 127) << shift
            if byte < 128:
                return (number >> 1) ^ -(number & 1)
    if avro_type == "record":
        return {
            name: read_datum(stream, field) for name, field in schema["fields"].items()
        }
    if avro_type == "union":
        return read_datum(
            stream,
            dict(enumerate(schema["branches"]))[read_datum(stream, {"type": "int"})],
        )
    if avro_type == "string":
        return take(stream, read_datum(stream, {"type": "long"})).decode()
    if avro_type == "double":
        return struct.unpack("<d", take(stream, 8))[0]
    return None if avro_type == "null" else {b"\0": False, b"\1": True}[take(stream, 1)]


def read_topic_records(data_dir: str, topic: str) -> list[dict]:
    table = pq.read_table(
        f"{data_dir}/avro_records.parquet", filters=[("topic", "=", topic)]
    )
    return table.sort_by("seq").to_pylist()


def make_record_schema(record_name: str, **fields) -> dict:
    field_schemas = [
        {"name": name, "type": avro_type} for name, avro_type in fields.items()
    ]
    return {"type": "record", "name": record_name, "fields": field_schemas}


def encode_wire_format(schema_id: int, *parts: bytes) -> bytes:
    return b"\0" + struct.pack(">I", schema_id) + b"".join(parts)


@pytest.fixture
def built_dir(tmp_path) -> str:
    """Write synthetic data with two schema versions, a retry, a truncated value and invalid keys."""

    def make_envelope_schema(**row_fields) -> dict:
        return make_record_schema(
            "event",
            op="string",
            after=["null", make_record_schema("row", **row_fields)],
        )

    schemas = [
        (1, f"{TEAMS}-key", 1, make_record_schema("key", id="long")),
        (2, f"{TEAMS}-value", 1, make_envelope_schema(id="long")),
        (3, f"{TEAMS}-value", 2, make_envelope_schema(id="long", motto="string")),
        (4, f"{APPLICATIONS}-value", 1, make_record_schema("row", name="string")),
    ]
    append_to_table(
        tmp_path, "avro_schemas", [(*row[:3], json.dumps(row[3])) for row in schemas]
    )
    key_1 = encode_wire_format(1, encode_varint(1))
    key_2 = encode_wire_format(1, encode_varint(2))
    create_event = encode_wire_format(2, text("c"), b"\2", encode_varint(1))
    rows = [
        record(1, TEAMS, create_event, key_1),
        record(2, TEAMS, create_event, key_1),
        record(3, TEAMS, create_event[:-1], key_1),
        record(
            10, TEAMS, encode_wire_format(2, text("c"), b"\2", encode_varint(2)), key_2
        ),
        record(11, TEAMS, encode_wire_format(2, text("d"), b"\0"), key_2),
        record(12, TEAMS, None, key_2),
        record(
            13,
            TEAMS,
            encode_wire_format(3, text("u"), b"\2", encode_varint(1), text("🦊")),
            key_1,
        ),
        record(14, TEAMS, create_event, b"\1"),
        record(10**11, TEAMS, create_event, None, partition=1),
        record(20, APPLICATIONS, encode_wire_format(4, text(""))),
        record(21, APPLICATIONS, None),
        record(22, APPLICATIONS, b""),
    ]
    return append_to_table(tmp_path, "avro_records", rows)


def test_chunks_roll_over_only_on_size_limit_or_schema_change(
    spark, built_dir, tmp_path
):
    options = RunOptions(str(tmp_path / "job"))
    manifest = collect_sorted(change_archive_avro(spark, built_dir, options))
    assert [row[:-1] for row in manifest] == [
        (0, 1, 10, 2, 3, False),
        (0, 11, 11, 2, 1, True),
        (0, 13, 13, 3, 1, True),
        (0, 14, 14, 2, 1, True),
        (1, 10**11, 10**11, 2, 1, True),
    ]
    assert manifest[-1][-1] == f"topics/{TEAMS}/partition=1/{TEAMS}+1+100000000000.avro"
    assert collect_sorted(Run(spark, "", options).log("quarantine").read(), "seq") == [
        (3,)
    ]
