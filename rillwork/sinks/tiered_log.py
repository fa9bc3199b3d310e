"""A log that compacts older batches into a few sorted runs, so that reads can skip most data."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from rillwork.operators.rows import union_all
from rillwork.sinks.batch_log import BATCH_ID, BatchLog
from rillwork.sinks.bookmark import CheckpointStore

SNAPSHOT_EVERY = 16

_OUTWEIGHS = 1.5
_ORIGIN = "origin_batch"


class TieredLog:
    """A log that compacts every `snapshot_every` batches of `recent` into a *snapshot*.

    Compaction is size-tiered: a new snapshot merges older ones only while each has at most
    `_OUTWEIGHS` times the rows accumulated so far. A large snapshot is therefore not rewritten
    until a comparable amount of data has changed, n batches leave O(log n) snapshots, and each
    row is rewritten O(log n) times. `reduce` determines which rows a snapshot retains.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        recent: BatchLog,
        order_by: Sequence[str],
        partition_by: Sequence[str] = (),
        reduce: Callable[[DataFrame], DataFrame] = lambda rows: rows,
        snapshot_every: int | None = None,
    ):
        self.recent = recent
        self._snapshots = BatchLog(spark, f"{path}/snapshots", partition_by, order_by)
        self._live = CheckpointStore(spark, f"{path}/live_snapshots")
        self._reduce = reduce
        self._snapshot_every = snapshot_every or SNAPSHOT_EVERY

    def append(self, rows: DataFrame, batch_id: int) -> None:
        self.recent.append(rows, batch_id)
        if batch_id >= 0 and (batch_id + 1) % self._snapshot_every == 0:
            self._fold(batch_id)

    def parts(self, before: int | None = None) -> tuple[list[int], list[int]]:
        """Return the IDs of the snapshots and uncompacted batches that precede batch `before`."""
        snapshots = [batch_id for batch_id, _ in self._live.before(before) or []]
        return snapshots, self._unfolded(snapshots, before)

    def read(self, before: int | None = None) -> DataFrame | None:
        """Read the rows preceding batch `before`, with `batch_id`; None if no batch precedes it."""
        return self.read_parts(*self.parts(before))

    def read_parts(self, snapshots: list[int], batches: list[int]) -> DataFrame | None:
        dfs = []
        if batches:
            dfs.append(self.recent.read(*batches, with_batch_id=True))
        if snapshots:
            dfs.append(
                self._snapshots.read(*snapshots).withColumnRenamed(_ORIGIN, BATCH_ID)
            )
        return union_all(*dfs) if dfs else None

    def _unfolded(self, snapshots: list[int], before: int | None) -> list[int]:
        return [
            i
            for i in self.recent.batch_ids(before)
            if not snapshots or i > snapshots[-1]
        ]

    def _fold(self, batch_id: int) -> None:
        live_snapshots = self._live.before(batch_id) or []
        batches = self._unfolded(
            [snapshot_id for snapshot_id, _ in live_snapshots], batch_id + 1
        )
        total_rows = self.recent.read(*batches).count()
        snapshots_to_merge = []
        while live_snapshots and live_snapshots[-1][1] <= _OUTWEIGHS * total_rows:
            older_id, row_count = live_snapshots.pop()
            total_rows += row_count
            snapshots_to_merge.append(older_id)
        compacted = self._reduce(self.read_parts(snapshots_to_merge, batches))
        self._snapshots.append(compacted.withColumnRenamed(BATCH_ID, _ORIGIN), batch_id)
        self._live.save(
            [*live_snapshots, [batch_id, self._snapshots.read(batch_id).count()]],
            batch_id,
        )
