"""Ingest a live stream of records into a topic table that jobs can read."""

from __future__ import annotations

from pyspark.sql import DataFrame

from rillwork.operators.keyed import PARTITION_KEYS
from rillwork.operators.ordered import running_max, with_running_aggregates, total
from rillwork.operators.rows import derive
from rillwork.sinks.batch_log import BatchLog
from rillwork.storage import cached
from rillwork.streaming.run import Run


def assign_seq_numbers(records_df: DataFrame, last_seq: int = 0) -> DataFrame:
    """Assign consecutive `seq` numbers by event time, preserving offset order per partition."""
    without_seq_df = records_df.drop("seq")
    with_stream_time_df = with_running_aggregates(
        without_seq_df, PARTITION_KEYS, ["log_offset"], _clock=running_max("record_ts")
    )
    order_by = ["unix_micros(_clock)", *PARTITION_KEYS, "log_offset"]
    numbered_df = with_running_aggregates(
        derive(with_stream_time_df, _all="0"), ["_all"], order_by, _number=total()
    )
    return numbered_df.selectExpr(
        f"_number + {last_seq}L AS seq", *without_seq_df.columns
    )


def start_landing(run: Run, records_df: DataFrame, data_dir: str, table: str) -> None:
    """Start appending a record stream (e.g. from Kafka) to `table` with exactly-once semantics."""
    landing_log = BatchLog(run.spark, f"{data_dir}/{table}.parquet", order_by=["seq"])
    seq_checkpoint = run.bookmark(f"landed/{table}")

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        last_seq = seq_checkpoint.before(batch_id) or 0
        with cached(batch_df):
            landing_log.append(assign_seq_numbers(batch_df, last_seq), batch_id)
            seq_checkpoint.save(last_seq + batch_df.count(), batch_id)

    run.start(f"land-{table}", records_df, write_batch)
