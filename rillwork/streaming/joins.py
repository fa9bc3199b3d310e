"""Stream-stream interval joins whose result is independent of micro-batch boundaries.

Accepted records are buffered in a log sorted by event time. Each micro-batch joins its new records
against the time ranges of that log that they can match. An unmatched record is emitted once no
record that could still be accepted can match it.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import DataFrame

from rillwork.functions.sql import in_ranges, literal
from rillwork.functions.times import to_micros
from rillwork.operators.joins import interval_inner_join, interval_anti_join
from rillwork.operators.rows import aggregate, derive, null_safe_join, union_all
from rillwork.sinks.batch_log import BATCH_ID
from rillwork.sinks.tiered_log import TieredLog
from rillwork.sources.topics import subscribe
from rillwork.storage import cached
from rillwork.streaming.lateness import (
    GRACE_PERIOD,
    is_too_late,
    create_stream_time_state,
)
from rillwork.streaming.run import CLOSING_BATCH, Run

# Sentinel lower and upper bounds for event time, in epoch microseconds.
_DAWN, _DUSK = -(2**58), 2**58

# A batch's event times are summarized as one range per time bucket. If there are too many buckets,
# a single range from the earliest to the latest event time is read instead.
_TIME_BUCKET_SIZE = timedelta(minutes=5)
_MAX_TIME_BUCKETS = 100

TimeRange = tuple[int, int]


@dataclass(frozen=True)
class WatermarkPolicy:
    """Controls which partitions an outer join waits for before emitting an unmatched row.

    partitions: partition count per topic. By default, the join waits for those seen so far.
    idle_after: do not wait for a partition that lags the fastest one by more than this duration.

    If a partition that was not waited for later delivers a match, the unmatched row is retracted.
    """

    partitions: Mapping[str, int] | None = None
    idle_after: timedelta | None = None


@dataclass(frozen=True)
class JoinBatch:
    """Computes the incremental join output for one micro-batch.

    Both join inputs must have a `batch_id` column. Times are in epoch microseconds.

    `settled` is the watermark: no more records with an earlier event time are expected.
    `was_settled` is the watermark before this batch. `spans` holds the time ranges that cover the
    batch's own records.
    """

    batch_id: int
    was_settled: int
    settled: int
    spans: Sequence[TimeRange]

    @property
    def reopens(self) -> bool:
        """Whether the batch contains records older than the previous watermark."""
        return any(start < self.was_settled for start, _ in self.spans)

    def inner(self, left: DataFrame, right: DataFrame, within: timedelta) -> DataFrame:
        """Return the matches in which at least one side comes from this batch."""
        left, right = (
            _filter_to_time_ranges(df, self.spans, within) for df in (left, right)
        )
        is_new = f"{BATCH_ID} = {self.batch_id}"
        is_old = f"{BATCH_ID} < {self.batch_id}"
        pairs = [(left.where(is_new), right)]
        if self.batch_id > 0:
            pairs.append((left.where(is_old), right.where(is_new)))
        return union_all(
            *[
                interval_inner_join(a.drop(BATCH_ID), b.drop(BATCH_ID), within)
                for a, b in pairs
            ]
        )

    def outer(self, left: DataFrame, right: DataFrame, within: timedelta) -> DataFrame:
        """Return the new matches and the rows from both sides newly finalized as unmatched."""
        matched_df = (
            None if self.batch_id == CLOSING_BATCH else self.inner(left, right, within)
        )
        return union_all(
            matched_df,
            self._unmatched(left, right, within),
            self._unmatched(right, left, within),
        )

    def _unmatched(
        self, df: DataFrame, other_df: DataFrame, within: timedelta
    ) -> DataFrame:
        was_final, is_final = (
            f"joined_ts < timestamp_micros({watermark - to_micros(within)}L)"
            for watermark in (self.was_settled, self.settled)
        )
        ranges = [
            (self.was_settled, self.settled),
            *[r for r in self.spans if r[0] < self.settled],
        ]
        finalized_df = _filter_to_time_ranges(df, ranges, within).where(
            f"{is_final} AND (NOT {was_final} OR {BATCH_ID} = {self.batch_id})"
        )
        return interval_anti_join(
            finalized_df.drop(BATCH_ID),
            _filter_to_time_ranges(other_df, ranges, within),
            within,
        )


def _filter_to_time_ranges(
    df: DataFrame, ranges: Sequence[TimeRange], within: timedelta
) -> DataFrame:
    """Filter rows to the given time ranges, padded by twice the join interval.

    The padding is doubled because the input may itself be the result of a narrower join, with its
    timestamp taken from a matched record.
    """
    padding = 2 * to_micros(within)
    padded_ranges = [(start - padding, end + padding) for start, end in ranges]
    return df.where(in_ranges("joined_ts", padded_ranges, "timestamp_micros({}L)"))


class JoinInput:
    """Ingests a join's input topics and quarantines malformed and too-late records.

    Input records have a `status` column alongside their typed columns. Each record is logged once,
    partitioned by status. Valid records beyond the grace period get the status `too_late`.
    """

    def __init__(
        self,
        run: Run,
        topics: Sequence[str],
        finality: WatermarkPolicy,
        grace: timedelta = GRACE_PERIOD,
    ):
        self.log = run.checked_log("records", ["topic"])
        self._by_time = TieredLog(
            run.spark,
            run.path("accepted"),
            self.log,
            ["record_ts"],
            ["topic"],
            _filter_accepted,
        )
        self._clocks = create_stream_time_state(run)
        self._settled = run.bookmark("settled")
        self._partitions = {
            topic: (finality.partitions or {}).get(topic, 1) for topic in topics
        }
        self._idle_after = finality.idle_after
        self._grace = grace

    def admit(self, batch_df: DataFrame, batch_id: int) -> JoinBatch:
        status_expr = (
            f"IF(status = 'ok' AND {is_too_late(self._grace)}, 'too_late', status)"
        )
        with cached(batch_df):
            with_stream_time_df = self._clocks.advance(batch_df, batch_id)
            self._by_time.append(
                derive(with_stream_time_df, status=status_expr).drop("stream_ts"),
                batch_id,
            )

        prev_watermark = self._settled_before(batch_id)
        watermark = max(
            prev_watermark, self._slowest_clock(batch_id) - to_micros(self._grace)
        )
        self._settled.save(watermark, batch_id)
        ranges = self._spans(batch_id) if batch_id > 0 else [(_DAWN, _DUSK)]
        return JoinBatch(batch_id, prev_watermark, watermark, ranges)

    def end(self, batch_id: int) -> JoinBatch:
        """Return the closing batch, after which no further matches are possible."""
        return JoinBatch(batch_id, self._settled_before(batch_id), _DUSK, [])

    def records(self, topic: str) -> DataFrame:
        """Return the records accepted so far for a topic, including their `batch_id`."""
        return subscribe(_filter_accepted(self._by_time.read()), topic)

    def _settled_before(self, batch_id: int) -> int:
        watermark = self._settled.before(batch_id)
        return _DAWN if watermark is None else watermark

    def _slowest_clock(self, batch_id: int) -> int:
        """Return the minimum stream time across partitions, with lag capped at `idle_after` if set.

        Returns `_DAWN` until all expected partitions have been seen.
        """
        all_partitions_seen = " AND ".join(
            f"count_if(topic = {literal(topic)}) >= {n}"
            for topic, n in self._partitions.items()
        )
        min_ts_expr = "unix_micros(min(stream_ts))"
        if self._idle_after is not None:
            max_ts_expr = "unix_micros(max(stream_ts))"
            min_ts_expr = f"greatest({min_ts_expr}, {max_ts_expr} - {to_micros(self._idle_after)})"
        stream_times_df = self._clocks.after(batch_id)
        return stream_times_df.selectExpr(
            f"IF({all_partitions_seen}, {min_ts_expr}, {_DAWN}L)"
        ).first()[0]

    def _spans(self, batch_id: int) -> list[TimeRange]:
        times_df = self.log.accepted(batch_id).selectExpr(
            "unix_micros(record_ts) AS time",
            f"time div {to_micros(_TIME_BUCKET_SIZE)} AS stretch",
        )
        ranges_df = aggregate(
            times_df.dropna(), ["stretch"], first="min(time)", last="max(time)"
        )
        range_rows = ranges_df.select("first", "last").take(_MAX_TIME_BUCKETS + 1)
        if len(range_rows) > _MAX_TIME_BUCKETS:
            range_rows = ranges_df.selectExpr("min(first)", "max(last)").collect()
        return list(map(tuple, range_rows))


def _filter_accepted(records: DataFrame) -> DataFrame:
    return records.where("status = 'ok'")


class OuterJoinOutput:
    """Stores the output of an outer join, with key columns identifying the left and right records.

    `log` is append-only. `withdrawn` holds the keys of retracted rows: those emitted as unmatched
    that later found a match.
    """

    def __init__(
        self,
        run: Run,
        name: str,
        left_keys: Sequence[str],
        right_keys: Sequence[str],
        partition_by: Sequence[str] = (),
    ):
        self.log = run.log(name, partition_by)
        self.withdrawn = run.log("withdrawn")
        self._left = list(left_keys)
        self._right = list(right_keys)

    def append(self, df: DataFrame, batch: JoinBatch) -> None:
        self.log.append(df, batch.batch_id)
        if batch.reopens:
            keys = self._left + self._right
            matched_df = self.log.read(batch.batch_id).dropna(subset=keys)
            retraction_keys_df = union_all(
                matched_df.select(self._left), matched_df.select(self._right)
            )
            finalized_df = self.log.read().where(
                f"joined_ts < timestamp_micros({batch.was_settled}L)"
            )
            self.withdrawn.append(
                null_safe_join(
                    finalized_df[keys], retraction_keys_df, keys, "left_semi"
                ),
                batch.batch_id,
            )

    def read(self) -> DataFrame:
        """Return the join output, excluding retracted rows."""
        if not self.withdrawn.batch_ids():
            return self.log.read()
        return null_safe_join(
            self.log.read(), self.withdrawn.read(), self._left + self._right, "anti"
        )
