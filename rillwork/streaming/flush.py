"""Buffer records and flush them to a sink in periodic batches."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame

from rillwork.functions.times import bucket_end
from rillwork.operators.joins import lookup_join
from rillwork.operators.keyed import PARTITION_KEYS
from rillwork.operators.rows import aggregate, derive, union_all
from rillwork.storage import cached
from rillwork.streaming.lateness import create_stream_time_state
from rillwork.streaming.run import BatchHandler, Run


class PeriodicFlusher:
    """Buffers each partition's records until its stream time reaches the next multiple of `period`.

    Due records are written with that `flush_ts` to the `flushed` partition of the `buffer` log, then
    read back and passed to `sink`. A flush is never split across calls. Pending records go to the
    `held` partition in the same write, so no data is lost if the job stops.
    """

    def __init__(self, run: Run, period: timedelta, sink: BatchHandler):
        self.buffer = run.log("buffer", ["state"])
        self._clocks = create_stream_time_state(run)
        self._period, self._sink = period, sink
        run.on_close(
            lambda batch_id: self._flush(self._held_before(batch_id), "true", batch_id)
        )

    def accept(self, batch_df: DataFrame, batch_id: int) -> None:
        with cached(batch_df):
            with_stream_ts_df = self._clocks.advance(batch_df, batch_id)
            new_df = derive(
                with_stream_ts_df, flush_ts=bucket_end("stream_ts", self._period)
            )
            pending_df = union_all(
                new_df.drop("stream_ts"), self._held_before(batch_id)
            )
            joined_df = lookup_join(
                pending_df, self._clocks.after(batch_id), PARTITION_KEYS, "inner"
            )
            self._flush(joined_df, "flush_ts <= stream_ts", batch_id)

    def _flush(
        self, pending_df: DataFrame, flush_condition: str, batch_id: int
    ) -> None:
        with_state_df = derive(
            pending_df, state=f"IF({flush_condition}, 'flushed', 'held')"
        )
        self.buffer.append(with_state_df.drop("stream_ts"), batch_id)
        self._sink(self._records(batch_id, "flushed"), batch_id)

    def _held_before(self, batch_id: int) -> DataFrame | None:
        previous_ids = self.buffer.batch_ids(before=batch_id)
        return self._records(previous_ids[-1], "held") if previous_ids else None

    def _records(self, batch_id: int, state: str) -> DataFrame:
        return self.buffer.read(batch_id).where(f"state = '{state}'").drop("state")


def compute_flush_stats(
    flushed_df: DataFrame, keys: Sequence[str] = PARTITION_KEYS
) -> DataFrame:
    """Return the record count and offset range of each non-empty flush."""
    return aggregate(
        flushed_df,
        [*keys, "flush_ts"],
        batch_size="count(*)",
        first_offset="min(log_offset)",
        last_offset="max(log_offset)",
    )
