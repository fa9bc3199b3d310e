"""CDC history analysis: row versions, gap detection, deduplication and primary key changes."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame

from rillwork.functions.casts import strict_cast
from rillwork.functions.json_text import MEMBER, as_object, as_text, as_text_map
from rillwork.functions.sql import quoted, struct
from rillwork.functions.times import from_epoch_millis, timestamp_literal
from rillwork.operators.change_events import parse_usable_events
from rillwork.operators.joins import as_of_join, lookup_join
from rillwork.operators.keyed import earliest_by_key, latest_by_key
from rillwork.operators.ordered import (
    RunningAggregate,
    previous,
    with_running_aggregates,
)
from rillwork.operators.rows import derive, derive_once, union_all
from rillwork.storage import materialize

# Fields of an event's `source` that identify its position in the database log.
LOG_POSITION = ("server_id", "file", "pos", "row")


def build_version_history(events: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Build an SCD Type 2 history with one row per version, valid until the id's next event.

    `events` must have seq, id, ts_ms, is_deleted and the versioned `columns`.
    """
    events = materialize(events.select("seq", "id", "ts_ms", "is_deleted", *columns))
    # Each row closes the previous version, so append a sentinel row per id to emit the current one.
    sentinels_df = events.selectExpr("id", f"{2**63 - 1}L AS seq").distinct()
    lagged_df = with_running_aggregates(
        union_all(events, sentinels_df),
        ["id"],
        ["seq"],
        version=previous(f"struct({', '.join(map(quoted, events.columns))})"),
        version_no=RunningAggregate("sum", "IF(is_deleted, 0L, 1L)", inclusive=False),
    )
    return lagged_df.where("NOT version.is_deleted").selectExpr(
        "version.seq",
        "id",
        "version_no",
        *[f"version.{quoted(name)}" for name in columns],
        f"{from_epoch_millis('version.ts_ms')} AS valid_from",
        f"{from_epoch_millis('ts_ms')} AS valid_to",
        "CASE is_deleted WHEN true THEN 'deleted' WHEN false THEN 'replaced' END AS end_reason",
    )


def find_chain_breaks(events: DataFrame) -> DataFrame:
    """Find usable events that are inconsistent with the previous event for their key.

    `finding` gives the type of inconsistency. `events` must be parsed with `rows=MEMBER`.
    """
    keyed_df = events.where("record_key IS NOT NULL")
    changes_df = keyed_df.select("seq", "topic", "record_key", "op", "before", "after")
    previous_event = previous("struct(seq, op, after)")
    lagged_df = with_running_aggregates(
        materialize(changes_df), ["topic", "record_key"], ["seq"], last=previous_event
    )
    # Skip parsing in the common case where `before` is identical to the previous `after`.
    parsed_df = derive_once(
        lagged_df.where("last IS NOT NULL"),
        _claimed=as_text_map(as_object("IF(before = last.after, NULL, before)")),
        _known=as_text_map(as_object("IF(before = last.after, NULL, last.after)")),
    )
    has_mismatch = """exists(map_entries(_claimed),
        _f -> NOT _f.value <=> _known[_f.key] AND map_contains_key(_known, _f.key))"""
    finding_expr = f"""CASE
        WHEN (op IN ('u', 'd')) IS NOT TRUE THEN IF(last.op <=> 'd', NULL, 'insert_over_row')
        WHEN last.op = 'd' THEN 'change_without_row'
        WHEN {has_mismatch} THEN 'before_mismatch' END"""
    findings_df = derive_once(parsed_df, finding=finding_expr).where(
        "finding IS NOT NULL"
    )
    return findings_df.selectExpr(
        "seq", "last.seq AS previous_seq", "topic", "record_key", "finding"
    )


def with_change_id(events: DataFrame) -> DataFrame:
    """Add `change_id`, a deduplication key built from the topic, key, op and log position."""
    position_fields = {name: f"source.{name}" for name in LOG_POSITION}
    key_fields = {
        "topic": "topic",
        "record_key": "record_key",
        "op": "op",
        **position_fields,
    }
    return derive(events, change_id=struct(key_fields))


def first_deliveries(
    events: DataFrame, delivered_df: DataFrame | None = None
) -> DataFrame:
    """Keep the earliest record per `change_id`, excluding changes already in `delivered_df`."""
    deduplicated_df = earliest_by_key(events, ["change_id"])
    return (
        deduplicated_df
        if delivered_df is None
        else deduplicated_df.join(delivered_df, "change_id", "left_anti")
    )


def rows_as_of(events: DataFrame, as_of: datetime) -> DataFrame:
    """Reconstruct each key's row as JSON from the usable events captured before `as_of`.

    `events` must be parsed with `rows=MEMBER`.
    """
    prior_events_df = events.where(
        f"record_key IS NOT NULL AND ts_ms < unix_millis({timestamp_literal(as_of)})"
    )
    versions_df = prior_events_df.selectExpr(
        "topic",
        "record_key",
        "seq",
        "ts_ms",
        f"IF(op = 'd', NULL, {as_text('after')}) AS row_json",
    )
    return latest_by_key(versions_df, ["topic", "record_key"]).where(
        "row_json IS NOT NULL"
    )


def find_id_changes(records: DataFrame) -> DataFrame:
    """Return seq, topic, old_id and new_id for each usable update that changes a row's id."""
    events_df = parse_usable_events(records, rows={"id": MEMBER})
    updates_df = events_df.where("op = 'u' AND before.id <> after.id")
    raw_ids_df = derive_once(
        updates_df, _old=as_text("before.id"), _new=as_text("after.id")
    )
    typed_ids_df = derive(
        raw_ids_df,
        old_id=strict_cast("_old", "bigint"),
        new_id=strict_cast("_new", "bigint"),
    )
    return typed_ids_df.where("old_id <> new_id").select(
        "seq", "topic", "old_id", "new_id"
    )


def resolve_id_chains(id_changes: DataFrame) -> DataFrame:
    """Add `final_id` and `hops`: the last id in each change's chain and the distance to it.

    A change's successor is the next change that starts from its new id. Chains are resolved by
    pointer jumping: in each iteration, every unresolved change adopts its successor's result so
    far, so n hops take about log2(n) iterations.
    """
    id_changes = materialize(id_changes)
    linked_df = as_of_join(
        derive(id_changes, final_id="new_id", hops="1L"),
        id_changes.selectExpr("topic", "old_id AS final_id", "seq", "seq AS next_seq"),
        ["topic", "final_id"],
        time="~seq",
        columns=["next_seq"],
    )
    current_df = materialize(linked_df)
    resolved_dfs = []
    while not (unresolved_df := current_df.where("next_seq IS NOT NULL")).isEmpty():
        successors_df = union_all(current_df, *resolved_dfs).selectExpr(
            "topic", "seq AS next_seq", "struct(final_id, hops, next_seq) AS ahead"
        )
        resolved_dfs.append(current_df.where("next_seq IS NULL"))
        advanced_df = derive(
            lookup_join(unresolved_df, successors_df, ["topic", "next_seq"], "inner"),
            final_id="ahead.final_id",
            hops="hops + ahead.hops",
            next_seq="ahead.next_seq",
        )
        current_df = materialize(advanced_df.drop("ahead"))
    return union_all(current_df, *resolved_dfs).select(
        *id_changes.columns, "final_id", "hops"
    )
