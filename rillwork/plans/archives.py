"""Jobs that archive CDC topics to files and restore tables from those archives."""

from __future__ import annotations

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from rillwork.domain import DATABASE, SERVER, TEAM_CDC_TOPIC
from rillwork.functions.json_text import MEMBER
from rillwork.functions.sql import literal
from rillwork.operators.change_events import parse_usable_events
from rillwork.operators.change_history import rows_as_of
from rillwork.sources.avro_topics import SchemaRegistry
from rillwork.sources.tables import read_table
from rillwork.sources.topics import subscribe
from rillwork.streaming.archive import AvroArchive, JsonArchive, create_json_log
from rillwork.streaming.run import Run, RunOptions

__all__ = [
    "archive_point_in_time_restore",
    "change_archive_avro",
    "change_archive_json",
]


def change_archive_json(
    spark: SparkSession,
    data_dir: str,
    options: RunOptions | None = None,
    pattern: str = "dbserver1.mydb.*",
    chunk_size: int = 3,
) -> DataFrame:
    """Archive the CDC topics matching `pattern` as JSON files and return the manifest."""
    with Run(spark, "change_archive_json", options, in_order=True) as run:
        archive = JsonArchive(run, chunk_size)
        records = subscribe(run.stream(data_dir, "change_records"), pattern=pattern)
        run.start("archive", records, archive.accept)
    return archive.manifest.read()


def change_archive_avro(
    spark: SparkSession,
    data_dir: str,
    options: RunOptions | None = None,
    topic: str = TEAM_CDC_TOPIC,
    chunk_size: int = 3,
) -> DataFrame:
    """Archive an Avro CDC topic as Avro files and return the manifest."""
    registry = SchemaRegistry(read_table(spark, data_dir, "avro_schemas"))
    with Run(spark, "change_archive_avro", options, in_order=True) as run:
        archive = AvroArchive(run, registry, chunk_size)
        run.start(
            "archive",
            subscribe(run.stream(data_dir, "avro_records"), topic),
            archive.accept,
        )
    return archive.manifest.read().select(
        "partition_no",
        "first_offset",
        "last_offset",
        "schema_id",
        "record_count",
        "is_short",
        "object_key",
    )


def archive_point_in_time_restore(
    spark: SparkSession,
    data_dir: str,
    options: RunOptions | None = None,
    as_of: datetime = datetime(2025, 3, 4, tzinfo=UTC),
) -> DataFrame:
    """Update the JSON archive, then restore all tables to `as_of` using only the archive."""
    with Run(spark, "archive_point_in_time_restore", options) as run:
        topic_filter = f"startswith(topic, {literal(f'{SERVER}.{DATABASE}.')})"
        records = run.stream(data_dir, "change_records").where(topic_filter)
        archive = run.publish("archive", records, create_json_log(run))
    restored = rows_as_of(parse_usable_events(archive.read(), MEMBER), as_of)
    return run.log("restored", ["topic"]).add(restored)
