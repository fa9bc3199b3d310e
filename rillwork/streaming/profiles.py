"""An incrementally maintained join of members with their addresses and teams."""

from __future__ import annotations

from pyspark.sql import DataFrame

from rillwork.domain import ADDRESS, MEMBER, TEAM
from rillwork.functions.sql import literal
from rillwork.operators.joins import lookup_join
from rillwork.operators.rows import derive, union_all
from rillwork.sinks.upsert_table import UpsertTable
from rillwork.sources.topics import subscribe
from rillwork.storage import cached
from rillwork.streaming.run import Run


def lookup_rows_by_key(
    latest_table: UpsertTable,
    topic: str,
    keys_df: DataFrame,
    key_column: str,
    batch_id: int,
) -> DataFrame:
    """Return a topic's rows as of `batch_id` whose `record_key` is in `keys_df[key_column]`."""
    lookup_keys_df = keys_df.selectExpr(
        f"{literal(topic)} AS topic", f"{key_column} AS record_key"
    )
    matched_df = subscribe(
        latest_table.read_before(batch_id + 1, keys_of=lookup_keys_df), topic
    )
    return matched_df.withColumnRenamed("record_key", "named_key")


class MemberProfiles:
    """Recomputes profiles only for members whose own row, address or team changed in a batch.

    `latest_table` holds the latest row per topic and key. An index of each team's past and present
    members is used to find the members of a changed team without a full scan.
    """

    def __init__(self, run: Run, latest_table: UpsertTable):
        self.rows = run.table("profiles", ["member_id"])
        self._in_team = run.table(
            "in_team", ["team_id", "member_id"], lookup_by=["team_id"]
        )
        self._current = latest_table

    def follow(self, batch_id: int) -> None:
        """Update the profiles for a batch that has already been merged into `latest_table`."""
        with cached(self._touched_members(batch_id)) as affected_ids_df:
            members_df = lookup_rows_by_key(
                self._current, MEMBER.name, affected_ids_df, "member_id", batch_id
            )
            members_df = members_df.selectExpr(
                "named_key member_id",
                "seq member_seq",
                "firstname",
                "lastname",
                "age",
                "team_id",
            )
            addresses_df = lookup_rows_by_key(
                self._current, ADDRESS.name, affected_ids_df, "member_id", batch_id
            )
            addresses_df = addresses_df.selectExpr(
                "named_key member_id", "seq address_seq", "city", "country"
            )
            joined_df = affected_ids_df.join(members_df, "member_id", "left").join(
                addresses_df, "member_id", "left"
            )
            with cached(joined_df):
                teams_df = lookup_rows_by_key(
                    self._current, TEAM.name, joined_df, "team_id", batch_id
                )
                teams_df = teams_df.selectExpr(
                    "named_key team_id", "seq team_seq", "name team_name"
                )
                profiles_df = lookup_join(
                    joined_df, teams_df, ["team_id"], "left", spread_by="member_id"
                )
                self.rows.merge(
                    derive(profiles_df, is_deleted="member_seq IS NULL"), batch_id
                )

    def _touched_members(self, batch_id: int) -> DataFrame:
        changes_df = self._current.changes.read(batch_id)
        memberships_df = subscribe(changes_df, MEMBER.name).selectExpr(
            "team_id", "record_key AS member_id"
        )
        self._in_team.merge(memberships_df.dropna(), batch_id)
        changed_teams_df = subscribe(changes_df, TEAM.name).selectExpr(
            "record_key AS team_id"
        )
        changed_members_df = subscribe(
            changes_df, MEMBER.name, ADDRESS.name
        ).selectExpr("record_key AS member_id")
        team_members_df = self._in_team.read_before(batch_id, keys_of=changed_teams_df)
        return (
            union_all(changed_members_df, team_members_df)
            .select("member_id")
            .distinct()
        )
