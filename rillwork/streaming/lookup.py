"""Enrich a stream with a temporal join against a versioned table."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from rillwork.functions.times import timestamp_literal
from rillwork.operators.joins import as_of_join, lookup_join
from rillwork.operators.rows import aggregate, union_all
from rillwork.operators.series import TimeRange
from rillwork.streaming.run import Run


class TemporalLookup:
    """Enriches each event with `columns` from its key's version as of the event's `record_ts`.

    Events are emitted immediately. When a version arrives late, the affected events are rejoined
    and upserted, so `joined` does not depend on how the streams were interleaved. Versions and
    joined events are clustered by key and time, and each batch looks up only its own keys.
    """

    def __init__(self, run: Run, keys: Sequence[str], columns: Sequence[str]):
        self.events = run.log("events")
        self.versions = run.table(
            "versions", [*keys, "record_ts", "seq"], lookup_by=keys
        )
        self.joined = run.table("joined", [*keys, "record_ts", "seq"], lookup_by=keys)
        self._keys = list(keys)
        self._columns = list(columns)

    def advance(
        self, events_df: DataFrame, versions_df: DataFrame, batch_id: int
    ) -> None:
        self.events.append(events_df, batch_id)
        self.versions.merge(versions_df, batch_id)
        pending_df = self.events.read(batch_id)
        if batch_id > 0:
            pending_df = union_all(pending_df, self._outdated(batch_id))
        history_df = self.versions.read_before(
            batch_id + 1, keys_of=pending_df if batch_id > 0 else None
        )
        joined_df = as_of_join(
            pending_df, history_df, self._keys, "unix_micros(record_ts)", self._columns
        )
        self.joined.merge(joined_df, batch_id)

    def _outdated(self, batch_id: int) -> DataFrame:
        """Return previously joined events at or after a version of their key from this batch."""
        new_versions_df = self.versions.changes.read(batch_id).dropna(subset=self._keys)
        changed_keys_df = aggregate(
            new_versions_df, self._keys, _since="min(record_ts)"
        )
        # A literal lower bound can be pushed down, so the scan skips older events.
        min_ts = timestamp_literal(
            TimeRange.covering(new_versions_df, "record_ts").first
        )
        recent_df = self.joined.read_before(batch_id, keys_of=new_versions_df).where(
            f"record_ts >= {min_ts}"
        )
        affected_df = lookup_join(recent_df, changed_keys_df, self._keys, "inner")
        return affected_df.where("record_ts >= _since").drop("_since", *self._columns)
