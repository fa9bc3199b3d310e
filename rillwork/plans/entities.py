"""Jobs that process the keyed member, address and team topics."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from rillwork.domain import ENTITIES, MEMBER, TEAM
from rillwork.operators.keyed import PARTITION_KEYS, flag_one_per_key, rekey
from rillwork.operators.ordered import total
from rillwork.operators.rows import derive
from rillwork.sinks.upsert_table import UpsertTable
from rillwork.sources.json_topics import validate_entities, read_json, normalize_json
from rillwork.sources.tables import read_table
from rillwork.sources.topics import subscribe
from rillwork.storage import cached, materialize
from rillwork.streaming.catalog import StreamCatalog
from rillwork.streaming.profiles import MemberProfiles, lookup_rows_by_key
from rillwork.streaming.run import Run, RunOptions
from rillwork.streaming.state import RunningState
from rillwork.streaming.totals import LiveTotals

__all__ = [
    "continuous_sql_tables",
    "entity_current_table",
    "entity_json_publish",
    "entity_json_validation",
    "live_team_headcount",
    "member_profile_table",
    "members_rekeyed_by_team",
]

_ROW_KEYS = ["topic", "record_key"]


def _to_row_changes(records: DataFrame, columns: dict[str, str]) -> DataFrame:
    """Convert keyed records to upserts and tombstones to deletes, dropping malformed records."""
    parsed = read_json(records.where("record_key IS NOT NULL"), columns).where(
        "status <> 'rejected'"
    )
    return derive(parsed, is_deleted="status = 'tombstone'")


def entity_json_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the records that fail strict validation, flagging the first in each partition.

    `sources.json_topics.read_entity_strict` fails on these records with an error identifying
    the offending record.
    """
    validated = validate_entities(
        read_table(spark, data_dir, "entity_records"), ENTITIES
    )
    invalid = validated.where("reason IS NOT NULL")
    errors = materialize(invalid.select("seq", *PARTITION_KEYS, "log_offset", "reason"))
    return flag_one_per_key(
        errors, PARTITION_KEYS, "min_by(seq, log_offset)", "stops_reader"
    )


def entity_json_publish(
    spark: SparkSession, data_dir: str, options: RunOptions | None = None
) -> DataFrame:
    """Republish entities as normalized JSON, preserving keys, tombstones and explicit nulls."""
    with Run(spark, "entity_json_publish", options) as run:
        records = normalize_json(run.stream(data_dir, "entity_records"), ENTITIES)
        topics_log = run.log("topics", ["topic"])
        run.publish("publish", records.drop("partition_no", "log_offset"), topics_log)
    return topics_log.read().drop("record_ts")


def entity_current_table(
    spark: SparkSession, data_dir: str, options: RunOptions | None = None
) -> DataFrame:
    """Upsert the latest record per topic and key into a table. A tombstone deletes its key."""
    with Run(spark, "entity_current_table", options) as run:
        changes = _to_row_changes(run.stream(data_dir, "entity_records"), columns={})
        current_table = run.table(
            "current", _ROW_KEYS, order="seq", partition_by=["topic"]
        )
        rows = changes.select(
            *_ROW_KEYS, "seq", "record_ts", "record_value", "is_deleted"
        )
        run.start("upsert", rows, current_table.merge)
    return current_table.read()


def live_team_headcount(
    spark: SparkSession, data_dir: str, options: RunOptions | None = None
) -> DataFrame:
    """Incrementally update each team's headcount and age sum as members join, move and leave."""
    with Run(spark, "live_team_headcount", options) as run:
        records = subscribe(
            run.stream(data_dir, "entity_records"), MEMBER.name, TEAM.name
        )
        changes = _to_row_changes(
            records, {"teamId": "bigint", "age": "int", "name": "string"}
        )
        rows = changes.selectExpr(
            *_ROW_KEYS,
            "seq",
            "is_deleted",
            "IF(topic = 'Member', teamId, NULL) AS team_id",
            "age",
            "name",
        )
        current_table = run.table(
            "current", _ROW_KEYS, order="seq", partition_by=["topic"]
        )
        headcount = LiveTotals(
            run,
            "headcount",
            current_table,
            ["team_id"],
            age_sum="age",
            ages="int(age IS NOT NULL)",
        )
        teams_table = run.table("teams", ["team_id"])

        def process_batch(batch: DataFrame, batch_id: int) -> None:
            current_table.merge(batch, batch_id)
            headcount.follow(batch_id)
            teams_table.merge(
                _build_team_changes(current_table, headcount.totals, batch_id), batch_id
            )

        run.start("update", rows, process_batch)
    return teams_table.read()


def _build_team_changes(
    current_table: UpsertTable, totals: UpsertTable, batch_id: int
) -> DataFrame:
    """Build upserts for teams whose members or name changed in a batch, deletes for empty ones."""
    updated_team_keys = subscribe(
        current_table.changes.read(batch_id), TEAM.name
    ).select("record_key")
    affected_ids = (
        totals.changes.read(batch_id)
        .select("team_id")
        .union(updated_team_keys)
        .distinct()
    )
    team_names = lookup_rows_by_key(
        current_table, TEAM.name, affected_ids, "team_id", batch_id
    )
    team_totals = affected_ids.join(
        totals.read_before(batch_id + 1, keys_of=affected_ids), "team_id", "left"
    )
    enriched = team_totals.join(
        team_names.selectExpr("named_key AS team_id", "name"), "team_id", "left"
    )
    return enriched.selectExpr(
        "team_id",
        "name AS team_name",
        "row_count AS member_count",
        "IF(ages > 0, age_sum, NULL) AS age_sum",
        "row_count IS NULL AS is_deleted",
    )


def member_profile_table(
    spark: SparkSession, data_dir: str, options: RunOptions | None = None
) -> DataFrame:
    """Maintain a denormalized table of current members joined to their latest address and team."""
    string_columns = dict.fromkeys(
        ["firstname", "lastname", "city", "country", "name"], "string"
    )
    with Run(spark, "member_profile_table", options) as run:
        records = subscribe(
            run.stream(data_dir, "entity_records"), *[e.name for e in ENTITIES]
        )
        rows = _to_row_changes(
            records, string_columns | {"age": "int", "teamId": "bigint"}
        ).selectExpr(
            *_ROW_KEYS, "seq", "is_deleted", *string_columns, "age", "teamId AS team_id"
        )
        current_table = run.table(
            "current", _ROW_KEYS, order="seq", partition_by=["topic"]
        )
        profiles = MemberProfiles(run, current_table)

        def process_batch(batch: DataFrame, batch_id: int) -> None:
            current_table.merge(batch, batch_id)
            profiles.follow(batch_id)

        run.start("update", rows, process_batch)
    return profiles.rows.read()


def team_activity_queries(catalog: StreamCatalog, records: DataFrame) -> None:
    """Register an as-of join of member records to teams, and a count by team ID and name."""
    members = subscribe(records, MEMBER.name)
    teams = subscribe(records, TEAM.name)
    catalog.declare("members", members, {"teamId": "bigint"}, any_case=False)
    catalog.declare_table("teams", teams, {"name": "string"}, any_case=False)
    catalog.create_stream(
        "joined",
        """SELECT seq, member.teamId AS team_id, team.name AS team_name
        FROM {members} AS member LEFT JOIN {teams:members.teamId} AS team USING (seq)""",
    )
    catalog.create_table(
        "activity",
        ["team_id", "team_name"],
        """SELECT team_id, team_name, count(*) AS record_count,
            min(seq) AS first_seq, max(seq) AS last_seq
        FROM {joined} GROUP BY team_id, team_name""",
    )


def continuous_sql_tables(
    spark: SparkSession,
    data_dir: str,
    options: RunOptions | None = None,
    define_queries: Callable[[StreamCatalog, DataFrame], None] = team_activity_queries,
    result_query: str = "SELECT * FROM {activity}",
) -> DataFrame:
    """Run chained continuous SQL queries over the entity topics, then query their output.

    `define_queries` receives the catalog and the record stream, and registers the queries.
    """
    with Run(spark, "continuous_sql_tables", options, in_order=True) as run:
        catalog = StreamCatalog(run)
        define_queries(catalog, run.stream(data_dir, "entity_records"))
    return catalog.query(result_query)


def members_rekeyed_by_team(
    spark: SparkSession,
    data_dir: str,
    options: RunOptions | None = None,
    num_partitions: int = 4,
) -> DataFrame:
    """Rekey the member topic by team so each team's records stay ordered in one partition."""
    with Run(spark, "members_rekeyed_by_team", options, in_order=True) as run:
        members = subscribe(run.stream(data_dir, "entity_records"), MEMBER.name)
        valid_members = read_json(members, {"teamId": "bigint"}).where("status = 'ok'")
        records = rekey(valid_members, "teamId", num_partitions).select(
            "seq", "partition_no", "record_ts", "record_key", "record_value"
        )
        running_count = total("IF(record_key IS NULL, NULL, 1L)")
        position_state = RunningState(
            run, "positions", ["record_key"], "seq", key_position=running_count
        )
        output_log = run.log("members_by_team", ["partition_no"], order_by=["seq"])

        def write_batch(batch: DataFrame, batch_id: int) -> None:
            with cached(batch):
                output_log.append(position_state.advance(batch, batch_id), batch_id)

        run.start("rekey", records, write_batch)
    return output_log.read().selectExpr(
        "seq",
        "record_key AS rowkey",
        "key_position",
        "partition_no AS out_partition",
        "record_value",
    )
