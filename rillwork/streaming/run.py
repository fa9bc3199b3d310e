"""Manage a single job run: its working directory, outputs and streaming queries."""

from __future__ import annotations

import time
from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import percentile_approx
from pyspark.sql.streaming import StreamingQuery

from rillwork.functions.times import format_duration
from rillwork.sinks.batch_log import BatchLog, QuarantiningLog
from rillwork.sinks.bookmark import CheckpointStore
from rillwork.sinks.upsert_table import UpsertTable
from rillwork.sources.tables import stream_table
from rillwork.storage import Folder, materialize, scratch_path

BatchHandler = Callable[[DataFrame, int], None]

# Batch ID used to flush buffered rows at the end of the input.
CLOSING_BATCH = 2**62

_CLOSED_MARKER = "_closed"


@dataclass(frozen=True)
class RunOptions:
    """Job execution options. By default, all input is processed once in a new scratch directory.

    folder: directory for outputs, state and checkpoints. Reusing it resumes the job.
    every: run continuously, with this micro-batch trigger interval.
    files_per_batch: maximum number of input files per batch, or the equivalent number of rows.
    final: no more input will arrive, so flush buffered rows. Implied if `folder` is not set.
    """

    folder: str | None = None
    every: timedelta | None = None
    files_per_batch: int | None = None
    final: bool = False


@dataclass(frozen=True, eq=False)
class _StartedQuery:
    query: StreamingQuery
    name: str
    stream: DataFrame
    handle: BatchHandler


class Run:
    """Creates a job's outputs and starts its queries. Exiting the `with` block awaits the queries.

    With `in_order`, rows are delivered in ascending `seq` ranges, regardless of how they are
    distributed across the available input files.
    """

    def __init__(
        self,
        spark: SparkSession,
        job_name: str,
        options: RunOptions | None = None,
        in_order: bool = False,
    ):
        self.spark = spark
        self._in_order = in_order
        self._options = options or RunOptions()
        self._folder = Folder(
            spark, self._options.folder or scratch_path(spark, job_name)
        )
        self._started: list[_StartedQuery] = []
        self._closers: list[Callable[[int], None]] = []

    @property
    def is_final(self) -> bool:
        """Whether no more input is expected beyond what is currently available."""
        options = self._options
        return (options.final or options.folder is None) and options.every is None

    def path(self, name: str) -> str:
        return f"{self._folder.path}/{name}"

    def log(self, name: str, partition_by: Sequence[str] = (), **layout) -> BatchLog:
        return BatchLog(self.spark, self.path(name), partition_by, **layout)

    def checked_log(
        self, name: str, partition_by: Sequence[str] = ()
    ) -> QuarantiningLog:
        return QuarantiningLog(self.spark, self.path(name), partition_by)

    def table(self, name: str, keys: Sequence[str], **layout) -> UpsertTable:
        return UpsertTable(self.spark, self.path(name), keys, **layout)

    def bookmark(self, name: str) -> CheckpointStore:
        return CheckpointStore(self.spark, self.path(name))

    def stream(self, data_dir: str, table: str) -> DataFrame:
        """Read an input table as a stream, starting from its earliest record."""
        max_files = None if self._in_order else self._options.files_per_batch
        return stream_table(self.spark, data_dir, table, max_files)

    def follow(self, log: BatchLog, with_batch_id: bool = False) -> DataFrame:
        """Stream from a log written by a query started earlier in this run."""
        if self._options.every is None:
            self._wait()
        return log.read_stream(with_batch_id)

    def start(
        self,
        name: str,
        stream_df: DataFrame,
        handler: BatchHandler,
        every: timedelta | None = None,
        mode: str = "update",
    ) -> None:
        """Start a query that passes each micro-batch's new or updated rows to `handler`.

        The query's offsets and state are checkpointed under `name`. In a continuously running
        job, `every` overrides the trigger interval for this query.
        """

        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            if self._folder.has(_CLOSED_MARKER):
                raise RuntimeError(
                    f"new input for {self._folder.path} after its final run"
                )
            sub_batches = (
                self._steps(name, batch_df, batch_id)
                if self._in_order
                else [(batch_id, batch_df)]
            )
            for sub_batch_id, sub_batch_df in sub_batches:
                handler(sub_batch_df, sub_batch_id)

        writer = stream_df.writeStream.outputMode(mode).foreachBatch(process_batch)
        if self._options.every is None:
            writer = writer.trigger(availableNow=True)
        else:
            writer = writer.trigger(
                processingTime=format_duration(every or self._options.every)
            )
        query = writer.start(checkpointLocation=self.path(f"checkpoints/{name}"))
        self._started.append(_StartedQuery(query, name, stream_df, handler))

    def publish[Log: BatchLog](self, name: str, stream_df: DataFrame, log: Log) -> Log:
        """Start appending a stream's new or updated rows to a log for downstream queries."""
        log.declare(stream_df.schema)
        self.start(name, stream_df, log.append)
        return log

    def repeat(self, callback: Callable[[], object]) -> None:
        """Call `callback` once and, in a continuously running job, again after every interval."""
        callback()
        while self._options.every is not None:
            time.sleep(self._options.every.total_seconds())
            callback()

    def on_close(self, callback: Callable[[int], None]) -> None:
        """Register a callback that receives `CLOSING_BATCH` after a final run's input ends."""
        self._closers.append(callback)

    def __enter__(self) -> Run:
        return self

    def __exit__(self, exc_type, exc_value, traceback) -> None:
        try:
            if exc_value is None:
                self._wait()
                self._close()
        finally:
            for started_query in self._started:
                started_query.query.stop()

    def _steps(
        self, name: str, batch_df: DataFrame, trigger_id: int
    ) -> Iterable[tuple[int, DataFrame]]:
        """Split a trigger's input into numbered sub-batches that are identical across retries."""
        plan_checkpoint = self.bookmark(f"steps/{name}")
        first_id, previous_boundaries = plan_checkpoint.before(trigger_id) or (-1, [])
        first_id, boundaries = first_id + len(previous_boundaries) + 1, []
        if self._options.files_per_batch and "seq" in batch_df.columns:
            boundaries = _compute_seq_boundaries(
                batch_df, self._options.files_per_batch
            )
        plan_checkpoint.save([first_id, boundaries], trigger_id)
        _, boundaries = plan_checkpoint.before(trigger_id + 1)
        if not boundaries:
            return [(first_id, batch_df)]
        # Sort once so that each `seq` range can be read without scanning the others.
        staged_df = materialize(
            batch_df.repartitionByRange("seq").sortWithinPartitions("seq")
        )
        lower_filters = ["true", *[f"seq > {boundary}L" for boundary in boundaries]]
        upper_filters = [
            *[f"(seq <= {boundary}L OR seq IS NULL)" for boundary in boundaries],
            "true",
        ]
        sub_batches = [
            staged_df.where(lower).where(upper)
            for lower, upper in zip(lower_filters, upper_filters, strict=True)
        ]
        return enumerate(sub_batches, first_id)

    def _wait(self) -> None:
        """Poll all queries round-robin until they finish, so any failure surfaces promptly."""
        while self._started:
            for started_query in list(self._started):
                if started_query.query.awaitTermination(1):
                    self._started.remove(started_query)
                    self._prime_if_unused(started_query)

    def _prime_if_unused(self, started_query: _StartedQuery) -> None:
        """If the query has had no input files, process an empty batch so its outputs are readable."""
        if not Folder(
            self.spark, self.path(f"checkpoints/{started_query.name}/offsets")
        ).numbers():
            started_query.handle(
                self.spark.createDataFrame([], started_query.stream.schema), -1
            )

    def _close(self) -> None:
        if not (self.is_final and self._closers):
            return
        if not self._folder.has(_CLOSED_MARKER):
            self._folder.write_text(_CLOSED_MARKER, "")
        for callback in self._closers:
            callback(CLOSING_BATCH)


def _compute_seq_boundaries(batch_df: DataFrame, files_per_batch: int) -> list[int]:
    """Return the `seq` values that split a micro-batch into roughly equal sub-batches.

    Each sub-batch holds about as many rows as `files_per_batch` input files.
    """
    num_files = batch_df.selectExpr("input_file_name()").distinct().count()
    num_sub_batches = -(-num_files // files_per_batch)
    if num_sub_batches < 2:
        return []
    quantiles = [i / num_sub_batches for i in range(1, num_sub_batches)]
    boundaries = batch_df.select(
        percentile_approx("seq", quantiles, 100 * num_sub_batches)
    ).first()[0]
    return sorted(set(boundaries or ()))
