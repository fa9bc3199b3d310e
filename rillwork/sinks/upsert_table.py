"""Keyed Parquet tables that support upserts and deletes."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import shiftright, struct

from rillwork.functions.sql import in_ranges, quoted
from rillwork.operators.keyed import latest_by_key
from rillwork.operators.rows import derive, null_safe_join
from rillwork.sinks.batch_log import BATCH_ID, BatchLog
from rillwork.sinks.tiered_log import TieredLog

DELETED_COLUMN = "is_deleted"

_HASH_COLUMN = "lookup_hash"
# A lookup pushes at most 2**_RANGE_BITS hash ranges down to the scan.
_RANGE_BITS = 7


class UpsertTable:
    """A merge-on-read table of snapshots and later changes. Reads return the latest row per key.

    Each batch writes only its own rows, which `TieredLog` compacts. Snapshots are sorted by a hash
    of `lookup_by` (all keys by default), so a lookup of a few keys reads only their Parquet pages.
    A lookup of many keys still skips files whose integer keys fall outside its range.
    Files are never overwritten.

    With `order`, the row with the greatest value in that column wins, regardless of batch.
    Without it, the later batch wins, and keys must be unique within a batch.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        keys: Sequence[str],
        order: str | None = None,
        partition_by: Sequence[str] = (),
        snapshot_every: int | None = None,
        lookup_by: Sequence[str] | None = None,
        rebalance: bool = False,
    ):
        self.keys = list(keys)
        self.changes = BatchLog(
            spark, f"{path}/changes", partition_by, rebalance=rebalance
        )
        self._order = order
        self._lookup_by = list(lookup_by or keys)
        self._hash = f"xxhash64({', '.join(map(quoted, self._lookup_by))})"
        remaining_keys = [
            key for key in keys if key not in [*self._lookup_by, *partition_by]
        ]
        self._log = TieredLog(
            spark,
            path,
            self.changes,
            [_HASH_COLUMN, *remaining_keys],
            partition_by,
            lambda rows: derive(self._latest(rows), **{_HASH_COLUMN: self._hash}),
            snapshot_every,
        )

    def merge(self, changes: DataFrame, batch_id: int) -> None:
        """Upsert `changes`, treating rows whose optional `is_deleted` column is true as deletes."""
        changes = _ensure_deleted_column(changes)
        if self._order:
            changes = latest_by_key(changes, self.keys, self._order)
        self._log.append(changes, batch_id)

    def declare(self, changes: DataFrame) -> None:
        """Register the schema so that the table can be read before its first batch."""
        self.changes.declare(_ensure_deleted_column(changes).schema)

    def load(self, rows: DataFrame) -> None:
        """Seed a new table with rows that have unique keys. Any later change supersedes them."""
        if not self.changes.batch_ids():
            min_order = {self._order: f"{-(2**63)}L"} if self._order else {}
            self.changes.append(
                derive(rows, **min_order, **{DELETED_COLUMN: "false"}), batch_id=-1
            )

    def read(self) -> DataFrame:
        """Return the current rows."""
        current = self.read_before(None)
        return self.changes.read().drop(DELETED_COLUMN) if current is None else current

    def read_before(
        self, batch_id: int | None, keys_of: DataFrame | None = None
    ) -> DataFrame | None:
        """Return the table state before `batch_id`, or None if there is no earlier batch.

        `keys_of` restricts the read to the `lookup_by` values it contains, before any shuffle.
        """
        snapshots, batches = self._log.parts(batch_id)
        rows = self._log.read_parts(snapshots, batches)
        if rows is None:
            return None
        if keys_of is not None:
            lookup_keys = keys_of.select(*self._lookup_by)
            if snapshots:
                rows = rows.where(self._scan_bounds(lookup_keys))
            rows = null_safe_join(
                rows, lookup_keys.distinct(), self._lookup_by, "left_semi"
            )
        if len(snapshots) + len(batches) > 1:
            rows = self._latest(rows)
        return rows.where(f"NOT {DELETED_COLUMN}").drop(
            DELETED_COLUMN, BATCH_ID, _HASH_COLUMN
        )

    def versions_before(self, batch_id: int) -> DataFrame | None:
        """Return the rows stored before `batch_id`, including superseded versions.

        Filters on the result are pushed down to the scan.
        """
        return self._log.read(batch_id)

    def _scan_bounds(self, lookup_keys: DataFrame) -> str:
        """Build a predicate of literal hash and integer key ranges that covers all lookup keys."""
        schema = self.changes.schema
        typed_keys = lookup_keys.select(
            [lookup_keys[key].cast(schema[key].dataType) for key in self._lookup_by]
        )
        hashed_keys = derive(typed_keys, **{_HASH_COLUMN: self._hash})
        integer_columns = [
            quoted(name)
            for name, dtype in hashed_keys.dtypes
            if dtype in ("int", "bigint")
        ]
        min_max_aggs = [struct(F.min(name), F.max(name)) for name in integer_columns]
        buckets = (
            hashed_keys.groupBy(shiftright(_HASH_COLUMN, 64 - _RANGE_BITS))
            .agg(*min_max_aggs)
            .collect()
        )
        predicates = []
        for index, name in enumerate(integer_columns, start=1):
            ranges = [
                bucket[index] for bucket in buckets if bucket[index][0] is not None
            ]
            if ranges and name != quoted(_HASH_COLUMN):
                ranges = [
                    (min(low for low, _ in ranges), max(high for _, high in ranges))
                ]
            predicates.append(f"({name} IS NULL OR {in_ranges(name, ranges)})")
        return " AND ".join(predicates)

    def _latest(self, rows: DataFrame) -> DataFrame:
        order = f"struct({self._order}, {BATCH_ID})" if self._order else BATCH_ID
        return latest_by_key(rows, self.keys, order)


def _ensure_deleted_column(changes: DataFrame) -> DataFrame:
    return (
        changes
        if DELETED_COLUMN in changes.columns
        else derive(changes, **{DELETED_COLUMN: "false"})
    )
