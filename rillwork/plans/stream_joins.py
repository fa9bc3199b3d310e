"""Stream-stream and stream-table join jobs."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession

from rillwork.domain import (
    ACTION_TOPIC,
    ADDRESS,
    MEMBER,
    MEMBER_CDC_TOPIC,
    TEAM,
    TEAM_CDC_TOPIC,
    Entity,
)
from rillwork.functions.json_text import to_compact_json
from rillwork.functions.sql import literal
from rillwork.functions.times import format_duration
from rillwork.operators.actions import parse_actions, route
from rillwork.operators.change_events import flatten_wrapped_events
from rillwork.operators.joins import interval_inner_join, lookup_join
from rillwork.operators.ordered import running_max
from rillwork.operators.rows import derive
from rillwork.sinks.batch_log import BATCH_ID
from rillwork.sinks.tiered_log import TieredLog
from rillwork.sources.json_topics import (
    entity_struct,
    field,
    clear_raw_unless_rejected,
    parse_json_fields,
)
from rillwork.sources.tables import read_table
from rillwork.sources.topics import subscribe
from rillwork.storage import cached
from rillwork.streaming.joins import (
    WatermarkPolicy,
    JoinInput,
    OuterJoinOutput,
    JoinBatch,
)
from rillwork.streaming.lateness import GRACE_PERIOD, is_too_late
from rillwork.streaming.lookup import TemporalLookup
from rillwork.streaming.run import BatchHandler, Run, RunOptions
from rillwork.streaming.state import RunningState

__all__ = [
    "action_team_lookup",
    "member_address_team_join",
    "member_address_watermark_join",
    "member_address_window_join",
    "member_team_enrichment",
    "member_team_outer_join",
    "routed_action_join",
]

ADDRESS_WINDOW = timedelta(seconds=30)
TEAM_WINDOW = timedelta(seconds=50)
AGGREGATE_TOPIC = "Aggregate"


def _read_entities(records: DataFrame, entities: Sequence[Entity]) -> DataFrame:
    """Parse the entities' records, adding a `status` and a struct column named after each entity."""
    struct_exprs = {
        entity.name.lower(): f"IF(topic = {literal(entity.name)}, {entity_struct(entity)}, NULL)"
        for entity in entities
    }
    parsed = parse_json_fields(
        subscribe(records, *[entity.name for entity in entities])
    )
    return clear_raw_unless_rejected(derive(parsed, **struct_exprs).drop("fields"))


def _build_join_side(
    records: DataFrame, entity: Entity, key: str, *extra_columns: str
) -> DataFrame:
    name = entity.name.lower()
    return records.selectExpr(
        *extra_columns,
        f"{key} AS join_key",
        "record_ts AS joined_ts",
        f"seq AS {name}_seq",
        f"record_key AS {name}_key",
        name,
    )


def _flatten_member_address_pairs(pairs: DataFrame) -> DataFrame:
    return pairs.selectExpr(
        "member_seq",
        "address_seq",
        "join_key AS record_key",
        "joined_ts",
        "member.lastname",
        "member.age",
        "address.city",
        "address.country",
    )


class _EntityStreams:
    """Splits a stream of entity records into one join input per entity."""

    def __init__(
        self,
        run: Run,
        records: DataFrame,
        entities: Sequence[Entity],
        finality: WatermarkPolicy | None = None,
    ):
        self._run = run
        self._records = _read_entities(records, entities)
        self._input = JoinInput(
            run, [entity.name for entity in entities], finality or WatermarkPolicy()
        )

    def side(self, entity: Entity, key: str = "record_key") -> DataFrame:
        return _build_join_side(self._input.records(entity.name), entity, key, BATCH_ID)

    def start(self, handler: Callable[[JoinBatch], None]) -> None:
        self._run.start(
            "join", self._records, lambda *args: handler(self._input.admit(*args))
        )

    def at_end(self, handler: Callable[[JoinBatch], None]) -> None:
        self._run.on_close(lambda batch_id: handler(self._input.end(batch_id)))


def member_address_window_join(
    spark: SparkSession,
    data_dir: str,
    options: RunOptions | None = None,
    within: timedelta = ADDRESS_WINDOW,
) -> DataFrame:
    """Inner join each member version with every version of its address within the join window."""
    with Run(spark, "member_address_window_join", options, in_order=True) as run:
        streams = _EntityStreams(
            run, run.stream(data_dir, "entity_records"), [MEMBER, ADDRESS]
        )
        output = run.log("joined")

        def join_batch(batch: JoinBatch) -> None:
            pairs = batch.inner(streams.side(MEMBER), streams.side(ADDRESS), within)
            output.append(_flatten_member_address_pairs(pairs), batch.batch_id)

        streams.start(join_batch)
    return output.read()


def member_address_watermark_join(
    spark: SparkSession,
    data_dir: str,
    options: RunOptions | None = None,
    within: timedelta = ADDRESS_WINDOW,
    grace: timedelta = GRACE_PERIOD,
) -> DataFrame:
    """Join member and address versions using Spark's state store, for short trigger intervals.

    A watermark drops late records silently, and which ones depends on micro-batch boundaries. So a
    first query quarantines, under `status=too_late`, records that are more than `grace` behind any
    earlier record in either topic. The join reads the rest, so its watermark never drops a record.
    """
    with Run(spark, "member_address_watermark_join", options, in_order=True) as run:
        records = _read_entities(
            run.stream(data_dir, "entity_records"), [MEMBER, ADDRESS]
        )
        stream_time = RunningState(
            run, "clock", ["clock"], "seq", stream_ts=running_max("record_ts")
        )
        checked_log = run.checked_log("records", ["topic"])
        checked_log.declare(records.schema)

        def flag_late_records(batch: DataFrame, batch_id: int) -> None:
            status_expr = (
                f"IF(status = 'ok' AND {is_too_late(grace)}, 'too_late', status)"
            )
            with cached(derive(batch, clock="0")) as rows:
                flagged = derive(
                    stream_time.advance(rows, batch_id), status=status_expr
                )
                checked_log.append(flagged.select(batch.columns), batch_id)

        run.start("check", records, flag_late_records)
        valid_records = run.follow(checked_log).where("status = 'ok'")
        delay = format_duration(grace + timedelta(seconds=1))
        sides = [
            _build_join_side(
                subscribe(valid_records, entity.name), entity, "record_key"
            ).withWatermark("joined_ts", delay)
            for entity in (MEMBER, ADDRESS)
        ]
        output = run.log("joined")
        pairs = _flatten_member_address_pairs(interval_inner_join(*sides, within))
        run.start("join", pairs, output.append, mode="append")
    return output.read()


def member_team_outer_join(
    spark: SparkSession,
    data_dir: str,
    options: RunOptions | None = None,
    within: timedelta = TEAM_WINDOW,
    finality: WatermarkPolicy | None = None,
) -> DataFrame:
    """Full outer join members with their team's records within the join window."""
    with Run(spark, "member_team_outer_join", options, in_order=True) as run:
        records = run.stream(data_dir, "entity_records")
        streams = _EntityStreams(run, records, [MEMBER, TEAM], finality)
        output = OuterJoinOutput(run, "joined", ["member_seq"], ["team_seq"])

        def join_batch(batch: JoinBatch) -> None:
            members = streams.side(MEMBER, key="member.teamId")
            joined = batch.outer(members, streams.side(TEAM), within).selectExpr(
                "member_seq",
                "team_seq",
                "join_key AS team_id",
                "joined_ts",
                "member_key AS member_id",
                "member.lastname",
                "team.name AS team_name",
            )
            output.append(joined, batch)

        streams.start(join_batch)
        streams.at_end(join_batch)
    return output.read()


def member_address_team_join(
    spark: SparkSession,
    data_dir: str,
    options: RunOptions | None = None,
    watch: BatchHandler | None = None,
    finality: WatermarkPolicy | None = None,
) -> DataFrame:
    """Join adult members, their USA addresses and teams with the same key into one topic.

    `watch` is called with each batch of joined records after it is written.
    """
    with Run(spark, "member_address_team_join", options, in_order=True) as run:
        output = _start_aggregate_join(
            run, run.stream(data_dir, "entity_records"), finality, watch
        )
    return output.read().drop("topic", "record_value")


def routed_action_join(
    spark: SparkSession,
    data_dir: str,
    options: RunOptions | None = None,
    finality: WatermarkPolicy | None = None,
) -> DataFrame:
    """Route actions to the entity topics, and join those into the aggregate topic, end to end."""
    with Run(spark, "routed_action_join", options, in_order=True) as run:
        actions = subscribe(run.stream(data_dir, "json_records"), ACTION_TOPIC)
        routed_log = run.publish(
            "route", route(actions), run.checked_log("routed", ["topic"])
        )
        output = _start_aggregate_join(
            run, run.follow(routed_log).drop("status"), finality
        )
    return output.read().drop("topic", "record_value")


def _start_aggregate_join(
    run: Run,
    records: DataFrame,
    finality: WatermarkPolicy | None,
    watch: BatchHandler | None = None,
) -> OuterJoinOutput:
    streams = _EntityStreams(run, records, [MEMBER, ADDRESS, TEAM], finality)
    member_address_log = TieredLog(
        run.spark, run.path("residents"), run.log("residents/new"), ["joined_ts"]
    )
    output = OuterJoinOutput(
        run, "topics", ["member_seq", "address_seq"], ["team_seq"], ["topic"]
    )

    def join_teams(batch: JoinBatch) -> None:
        teams = streams.side(TEAM).where("join_key IS NOT NULL")
        joined = batch.outer(
            member_address_log.read(batch.batch_id + 1), teams, TEAM_WINDOW
        )
        output.append(_to_aggregate_records(joined), batch)
        if watch:
            watch(output.log.read(batch.batch_id), batch.batch_id)

    def join_batch(batch: JoinBatch) -> None:
        adults = streams.side(MEMBER).where("member.age > 18")
        addresses = streams.side(ADDRESS).where("address.country = 'USA'")
        member_address_log.append(
            batch.inner(adults, addresses, ADDRESS_WINDOW), batch.batch_id
        )
        join_teams(batch)

    streams.start(join_batch)
    streams.at_end(join_teams)
    return output


def _to_aggregate_records(joined: DataFrame) -> DataFrame:
    """Build keyed JSON records, with source sequence numbers and main fields as extra columns."""
    return joined.selectExpr(
        f"{literal(AGGREGATE_TOPIC)} AS topic",
        f"{to_compact_json('struct(member, address, team)')} AS record_value",
        "member_seq",
        "address_seq",
        "team_seq",
        "join_key AS record_key",
        "joined_ts",
        "member.firstname",
        "member.lastname",
        "member.age",
        "address.city",
        "team.name AS team_name",
    )


def member_team_enrichment(
    spark: SparkSession, data_dir: str, options: RunOptions | None = None
) -> DataFrame:
    """Enrich each member change event with its team's name as of that event."""
    with Run(spark, "member_team_enrichment", options) as run:
        records = subscribe(
            run.stream(data_dir, "change_records"), MEMBER_CDC_TOPIC, TEAM_CDC_TOPIC
        )
        events = flatten_wrapped_events(
            records, {"id": "bigint", "name": "string", "team_id": "bigint"}
        )
        keyed_events = derive(events.drop("record_value"), record_key="string(id)")
        lookup = TemporalLookup(run, ["team_id"], ["team_name"])
        teams = run.table("teams", ["team_id"], order="seq")

        def enrich_batch(batch: DataFrame, batch_id: int) -> None:
            common_columns = ["seq", "record_ts", "record_key", "cdc_operation"]
            with cached(batch):
                members = subscribe(batch, MEMBER_CDC_TOPIC).selectExpr(
                    *common_columns, "id AS member_id", "name AS member_name", "team_id"
                )
                team_versions = subscribe(batch, TEAM_CDC_TOPIC).selectExpr(
                    *common_columns, "id AS team_id", "name AS team_name"
                )
                lookup.advance(members, team_versions, batch_id)
                teams.merge(team_versions.where("team_id IS NOT NULL"), batch_id)

        run.start("enrich", keyed_events, enrich_batch)
    return lookup.joined.read().drop("record_key")


def action_team_lookup(
    spark: SparkSession, data_dir: str, options: RunOptions | None = None
) -> DataFrame:
    """Enrich each member action with its team's name from the static team table dump."""
    with Run(spark, "action_team_lookup", options) as run:
        actions = parse_actions(
            subscribe(run.stream(data_dir, "json_records"), ACTION_TOPIC)
        )
        members = actions.where("status = 'ok' AND table_name = 'Member'").selectExpr(
            "seq",
            "operation",
            "id AS member_id",
            f"{field('teamId', 'bigint', 'object')} team_id",
        )
        teams = read_table(spark, data_dir, TEAM.dump).selectExpr(
            "id team_id", "name team_name"
        )
        output = run.log("enriched")

        def enrich_batch(batch: DataFrame, batch_id: int) -> None:
            output.append(lookup_join(batch, teams, ["team_id"], "left"), batch_id)

        run.start("lookup", members, enrich_batch)
    return output.read()
