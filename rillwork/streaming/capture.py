"""Change data capture (CDC) for a stream of actions on the entity tables."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame

from rillwork.domain import DATABASE, ENTITIES, SERVER
from rillwork.functions.sql import literal
from rillwork.operators.change_capture import (
    LAST_WRITE,
    to_event_records,
    with_tombstones,
    writes_to_changes,
)
from rillwork.operators.entities import ROW_KEYS, table_row_json
from rillwork.operators.rows import derive
from rillwork.storage import cached
from rillwork.streaming.run import Run
from rillwork.streaming.state import RunningState

# Sort order of the records within a key. Snapshot records have a null `seq` and sort first.
RECORD_ORDER = ("seq", "is_tombstone")
RECORD_COLUMNS = (*RECORD_ORDER, "topic", "record_ts", "record_key", "record_value")


class ActionCapture:
    """Tracks the latest version of each row, with state initialized from `snapshot_df`."""

    def __init__(self, run: Run, snapshot_df: DataFrame):
        self._rows = RunningState(run, "rows", ROW_KEYS, "seq", **LAST_WRITE)
        last_write_expr = f"struct({table_row_json(ENTITIES)} AS row) AS last_write"
        self._rows.load(snapshot_df.selectExpr(*ROW_KEYS, last_write_expr))

    @contextmanager
    def records(
        self, actions_df: DataFrame, batch_id: int, order_by: Sequence[str] = ()
    ) -> Iterator[DataFrame]:
        """Yield the change events and tombstones for a batch of `actions_to_changes` output.

        Use the result inside the `with` block. If `order_by` is given, the records are sorted
        for writing to a log partitioned by topic.
        """
        after_expr = f"IF(is_deleted, NULL, {table_row_json(ENTITIES)}) AS after"
        valid_df = actions_df.where("status = 'ok'")
        with cached(
            valid_df.selectExpr("seq", "record_ts", *ROW_KEYS, after_expr)
        ) as writes_df:
            changes_df = with_tombstones(
                writes_to_changes(self._rows.advance(writes_df, batch_id))
            )
            with_db_name_df = derive(changes_df, db_name=literal(DATABASE))
            records_df = to_event_records(
                with_db_name_df, SERVER, ["id"], order_by=order_by
            )
            yield records_df.select(*RECORD_COLUMNS)
