"""Replicas of the entity tables, kept in sync by a change stream."""

from __future__ import annotations

from pyspark.sql import DataFrame

from rillwork.domain import Entity
from rillwork.functions.sql import literal
from rillwork.operators.entities import ROW_KEYS
from rillwork.sources.json_topics import clear_raw_unless_rejected
from rillwork.streaming.run import Run


class ReplicaTables:
    """Replicas partitioned by table name and initialized from a snapshot.

    Each batch is applied atomically across all tables. Changes have seq, table_name, id,
    is_deleted, the snapshot's columns and a `status`. Rejected changes are quarantined in
    `received`.
    """

    def __init__(self, run: Run, snapshot_df: DataFrame):
        self.received = run.checked_log("received")
        self._tables = run.table(
            "tables", ROW_KEYS, order="seq", partition_by=["table_name"]
        )
        self._columns = snapshot_df.columns
        self._tables.load(snapshot_df)

    def merge(self, changes_df: DataFrame, batch_id: int) -> None:
        self.received.append(clear_raw_unless_rejected(changes_df), batch_id)
        accepted_df = self.received.accepted(batch_id)
        self._tables.merge(
            accepted_df.select(*self._columns, "seq", "is_deleted"), batch_id
        )

    def changes(self, entity: Entity, batch_id: int) -> DataFrame:
        """Return the changes that a batch applied to the entity's table."""
        return self.received.accepted(batch_id).where(
            f"table_name = {literal(entity.name)}"
        )

    def read(self) -> DataFrame:
        """Return the current rows of all tables."""
        return self._tables.read().select(self._columns)

    def table(self, entity: Entity) -> DataFrame:
        """Return the current rows of the entity's table, with only that entity's columns."""
        entity_df = self.read().where(f"table_name = {literal(entity.name)}")
        return entity_df.select(*[field.column for field in entity.fields])
