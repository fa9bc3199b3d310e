"""Generate CDC events from a table's rows, its writes, or the diff of two snapshots.

Each method produces *changes*: rows with `op` (c, u or d), `before` and `after`.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from rillwork.functions.json_text import to_compact_json
from rillwork.functions.sql import literal, in_list, quoted, struct
from rillwork.operators.ordered import RunningAggregate, previous
from rillwork.operators.rows import derive, union_all
from rillwork.sources.databases import Database
from rillwork.sources.envelopes import row_json

# Running aggregate over each key's writes, where `after` is the written row or null for a delete.
LAST_WRITE: dict[str, RunningAggregate] = {
    "last_write": previous("struct(after AS row)")
}


def _classify_changes(df: DataFrame) -> DataFrame:
    op_expr = (
        "CASE WHEN before IS NULL THEN 'c' WHEN after IS NULL THEN 'd' ELSE 'u' END"
    )
    return derive(df.where("NOT before <=> after"), op=op_expr)


def writes_to_changes(writes: DataFrame) -> DataFrame:
    """Convert writes annotated with the `LAST_WRITE` aggregate to changes, dropping no-op writes."""
    return _classify_changes(derive(writes, before="last_write.row").drop("last_write"))


def diff_snapshots(
    old_df: DataFrame, new_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the inserts, updates and deletes between two snapshots of a table."""
    row_struct = f"struct({', '.join(map(quoted, new_df.columns))})"
    before_df = old_df.selectExpr(*map(quoted, keys), f"{row_struct} AS before")
    after_df = new_df.selectExpr(*map(quoted, keys), f"{row_struct} AS after")
    return _classify_changes(before_df.join(after_df, list(keys), "full_outer"))


def with_tombstones(changes: DataFrame) -> DataFrame:
    """Emit a row after each delete with `is_tombstone` set and null op, before and after."""
    exploded_df = changes.selectExpr(
        "*", "explode(IF(op = 'd', array(false, true), array(false))) AS is_tombstone"
    )
    return derive(
        exploded_df,
        op="IF(is_tombstone, NULL, op)",
        before="IF(is_tombstone, NULL, before)",
    )


def filter_by_databases(writes: DataFrame, databases: Sequence[str]) -> DataFrame:
    return writes.where(in_list("db_name", databases))


def to_event_records(
    changes: DataFrame,
    server: str,
    keys: Sequence[str],
    is_snapshot: bool = False,
    order_by: Sequence[str] = (),
) -> DataFrame:
    """Add topic `server.database.table`, a JSON record_key, and the event as record_value.

    `changes` must have db_name, table_name, record_ts and the key columns, with `before` and
    `after` as JSON strings. A row with a null op becomes a tombstone. With `order_by`, the output
    is range-partitioned and sorted by topic and those columns.
    """
    routed_df = derive(
        changes, topic=f"concat_ws('.', {literal(server)}, db_name, table_name)"
    )
    if order_by:
        # Range partitioning evaluates its input twice, first to sample the partition bounds, so
        # serialize the events afterwards.
        sort_columns = ["topic", *order_by]
        routed_df = routed_df.repartitionByRange(*sort_columns).sortWithinPartitions(
            *sort_columns
        )
    source_struct = struct(
        {
            "name": literal(server),
            "server_id": "0",
            "ts_sec": "0" if is_snapshot else "unix_seconds(record_ts)",
            "pos": "0" if is_snapshot else "seq",
            "snapshot": str(is_snapshot).lower(),
            "db": "db_name",
            "table": "table_name",
        }
    )
    event_json = f"""concat(
        '{{"before":', coalesce(before, 'null'), ',"after":', coalesce(after, 'null'),
        ',"source":', {to_compact_json(source_struct)},
        ',"op":"', op, '","ts_ms":', unix_millis(record_ts), '}}')"""
    return derive(
        routed_df,
        record_key=to_compact_json(struct({key: quoted(key) for key in keys})),
        record_value=event_json,
    )


def to_snapshot_records(
    database: Database,
    server: str,
    db_name: str,
    tables: Sequence[str],
    keys: Sequence[str],
) -> DataFrame:
    """Snapshot the given tables as one keyed create event per row, with the current timestamp."""
    table_dfs = []
    for table_name in tables:
        table_df = database.table(table_name)
        table_dfs.append(
            table_df.selectExpr(
                *map(quoted, keys),
                f"{literal(table_name)} AS table_name",
                f"{row_json(table_df.schema)} AS after",
            )
        )
    inserts_df = derive(
        union_all(*table_dfs),
        db_name=literal(db_name),
        record_ts="current_timestamp()",
        op="'c'",
        before="string(NULL)",
    )
    records_df = to_event_records(inserts_df, server, keys, is_snapshot=True)
    return records_df.select("topic", "record_ts", "record_key", "record_value")
