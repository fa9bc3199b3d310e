"""Schemas and readers for the landed input tables. Each is a `<name>.parquet` file or directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from rillwork.sinks.batch_log import BATCH_ID
from rillwork.storage import Folder

_TASK_BYTES = 2**19
_SMALL_FILE_BYTES = 2**25


def _topic_schema(key_type: str, value_type: str) -> str:
    return (
        "seq bigint, topic string, partition_no int, log_offset bigint, record_ts timestamp, "
        f"record_key {key_type}, record_value {value_type}"
    )


SCHEMAS = {
    "metric_lines": _topic_schema("string", "string"),
    "json_records": _topic_schema("string", "string"),
    "entity_records": _topic_schema("bigint", "string"),
    "change_records": _topic_schema("string", "string"),
    "avro_records": _topic_schema("binary", "binary"),
    "avro_schemas": "schema_id bigint, subject string, version_no int, schema_text string",
    "db_members": (
        "id bigint, firstname string, lastname string, gender string, phone string, "
        "marital_status string, team_id bigint, age int, role string"
    ),
    "db_addresses": (
        "id bigint, street_name string, street_address string, city string, state string, "
        "country string"
    ),
    "db_teams": "id bigint, name string",
    "application_writes": (
        "seq bigint, db_name string, committed_ts timestamp, write_kind string, id bigint, "
        "name string, team_email string, last_modified timestamp"
    ),
    "metric_points": (
        "seq bigint, measurement string, host string, "
        "tags array<struct<tag_name: string, tag_value: string>>, field string, "
        "point_ts timestamp, reading double"
    ),
    "container_logs": "received_ts timestamp, sender string, payload string",
}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table's current contents as a batch DataFrame."""
    df = spark.read.schema(SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")
    return _repartition_small_file(_declared(df, name), data_dir, name)


def stream_table(
    spark: SparkSession, data_dir: str, name: str, files_per_batch: int | None = None
) -> DataFrame:
    """Read a table as a file stream, oldest first, including files that arrive later."""
    # Declare the batch partition column up front, since no partition may have landed yet.
    reader = spark.readStream.schema(f"{SCHEMAS[name]}, {BATCH_ID} bigint")
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    location = f"{name}.parquet"
    if Folder(spark, data_dir).file_size(location) is not None:
        # A file stream requires a directory or a glob; braces turn the file name into a glob.
        location = f"{{{location}}}"
    return _repartition_small_file(
        _declared(reader.parquet(f"{data_dir}/{location}"), name), data_dir, name
    )


def _repartition_small_file(df: DataFrame, data_dir: str, name: str) -> DataFrame:
    """Repartition a topic stored as one small file, so that parsing does not run in a single task."""
    size_bytes = Folder(df.sparkSession, data_dir).file_size(f"{name}.parquet") or 0
    num_partitions = min(
        size_bytes // _TASK_BYTES, df.sparkSession.sparkContext.defaultParallelism
    )
    should_repartition = (
        "record_value" in df.columns
        and num_partitions > 1
        and size_bytes <= _SMALL_FILE_BYTES
    )
    return df.repartition(num_partitions, "seq") if should_repartition else df


def _declared(df: DataFrame, name: str) -> DataFrame:
    """Select the table's declared columns in schema order, regardless of partition layout."""
    return df.selectExpr(*StructType.fromDDL(SCHEMAS[name]).names)
