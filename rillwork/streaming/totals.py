"""Incrementally maintained totals over a table whose rows are updated, regrouped or deleted."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from rillwork.functions.sql import quoted
from rillwork.operators.rows import aggregate, union_all
from rillwork.sinks.upsert_table import UpsertTable
from rillwork.storage import cached
from rillwork.streaming.run import Run


def add_to_totals(totals: UpsertTable, batch_sums: DataFrame, batch_id: int) -> None:
    """Add `batch_sums`, which has one row per key, to the totals stored by previous batches."""
    if batch_id <= 0:
        totals.merge(batch_sums, batch_id)
        return
    with cached(batch_sums):
        combined_df = union_all(
            batch_sums, totals.read_before(batch_id, keys_of=batch_sums)
        )
        sum_exprs = {
            name: f"sum({quoted(name)})"
            for name in batch_sums.columns
            if name not in totals.keys
        }
        totals.merge(aggregate(combined_df, totals.keys, **sum_exprs), batch_id)


class LiveTotals:
    """Incrementally maintains `row_count` and the given sums per group as `rows` changes.

    Each batch retracts the old versions of the changed rows from their groups and adds the new
    versions, so only those rows and groups are shuffled. Groups that become empty are deleted.
    """

    def __init__(
        self,
        run: Run,
        name: str,
        rows: UpsertTable,
        group_keys: Sequence[str],
        **sums: str,
    ):
        self.totals = run.table(name, group_keys)
        self._rows, self._groups = rows, list(group_keys)
        self._sums = {"row_count": "1L", **sums}

    def follow(self, batch_id: int) -> None:
        """Update the totals for a batch that has already been merged into `rows`."""
        changes_df = self._rows.changes.read(batch_id)
        old_df = self._rows.read_before(batch_id, keys_of=changes_df)
        new_df = self._rows.read_before(
            batch_id + 1, keys_of=None if old_df is None else changes_df
        )
        deltas = union_all(
            self._signed(new_df, 1),
            None if old_df is None else self._signed(old_df, -1),
        )
        self.totals.merge(
            aggregate(
                union_all(deltas, self.totals.read_before(batch_id, keys_of=deltas)),
                self._groups,
                **{name: f"sum({quoted(name)})" for name in self._sums},
                is_deleted="sum(row_count) = 0",
            ),
            batch_id,
        )

    def _signed(self, rows: DataFrame, sign: int) -> DataFrame:
        delta_exprs = [
            f"{sign}L * ({expr}) AS {quoted(name)}" for name, expr in self._sums.items()
        ]
        return rows.dropna(subset=self._groups).selectExpr(
            *map(quoted, self._groups), *delta_exprs
        )
