"""Tests for the reads and stored state of action capture. All rows and actions are synthetic."""

import json

import pyarrow.parquet as pq
import pytest

from rillwork.domain import ACTION_TOPIC
from rillwork.operators.ordered import previous, total
from rillwork.plans.actions import actions_to_metric_store, change_activity
from rillwork.sinks import tiered_log
from rillwork.streaming.run import Run, RunOptions
from rillwork.streaming.state import RunningState
from tests.build import make_df, append_to_table, record, collect_sorted
from tests.compare import get_physical_plan, capture_writes

WRITES_SCHEMA = "seq bigint, key string, value bigint"


def write_teams_dump(data_dir, teams: list[tuple]) -> None:
    for table, rows in (("db_members", []), ("db_addresses", []), ("db_teams", teams)):
        append_to_table(data_dir, table, rows)


def make_action_record(
    seq: int, row_id, name=None, operation="NEW_TEAM", clazz="Team"
) -> tuple:
    value = {
        "operation": operation,
        "clazz": clazz,
        "object": {"id": row_id, "name": name},
    }
    return record(seq, ACTION_TOPIC, value)


def test_each_batch_reads_stored_rows_once(spark, tmp_path, monkeypatch):
    write_teams_dump(tmp_path, [(1, "dumped")])
    written_dfs = capture_writes(monkeypatch)
    for seq in (1, 2):
        written_dfs.clear()
        data_dir = append_to_table(
            tmp_path, "json_records", [make_action_record(seq, 1, f"name {seq}")]
        )
        totals = change_activity(spark, data_dir, RunOptions(f"{tmp_path}/job"))
        assert collect_sorted(totals, "operation", "change_count") == [("update", seq)]
        assert sum("/job/rows/" in " ".join(df.inputFiles()) for df in written_dfs) == 1


def test_ignores_malformed_and_no_op_actions_and_empty_batches(spark, tmp_path):
    def run_batch(*actions) -> list[tuple]:
        data_dir = append_to_table(tmp_path, "json_records", list(actions))
        totals = change_activity(spark, data_dir, RunOptions(f"{tmp_path}/job"))
        return collect_sorted(totals, "operation", "change_count", "changed_fields")

    write_teams_dump(tmp_path, [(1, "twice"), (1, "twice"), (2, None), (None, "no id")])
    malformed_records = [
        record(1, ACTION_TOPIC, None),
        record(2, ACTION_TOPIC, "{cut"),
        make_action_record(3, None),
    ]
    assert run_batch(
        *malformed_records,
        make_action_record(4, 2),
        make_action_record(5, 1),
        make_action_record(5, 1),
    ) == [("update", 1, 1)]
    assert run_batch() == [("update", 1, 1)]
    final_totals = run_batch(
        make_action_record(6, 1),
        make_action_record(7, 2, operation="DELETE_TEAM"),
        make_action_record(8, 2, ""),
    )
    assert final_totals == [("delete", 1, None), ("insert", 1, None), ("update", 1, 1)]


def test_events_are_serialized_only_after_sorting(spark, tmp_path, monkeypatch):
    write_teams_dump(tmp_path, [])
    written_dfs = capture_writes(monkeypatch)
    actions_to_metric_store(
        spark, append_to_table(tmp_path, "json_records", [make_action_record(1, 1)])
    )
    [plan] = [
        plan_text
        for plan_text in map(get_physical_plan, written_dfs)
        if "rangepartitioning" in plan_text
    ]
    after_sort, before_sort = plan.split("Sort [topic")
    assert '{"before":' in after_sort and '{"before":' not in before_sort


def test_change_topics_stay_ordered_with_duplicate_and_malformed_actions(
    spark, tmp_path
):
    session = spark.newSession()
    options = RunOptions(f"{tmp_path}/job")
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    write_teams_dump(tmp_path, [(None, "no id")])
    actions = [record(-2, ACTION_TOPIC, None), make_action_record(-1, None)]
    expected = {}
    for row_id in range(60):
        seq, clazz = 3 * (60 - row_id), ("Team", "Member")[row_id % 2]
        actions += [
            make_action_record(delivery_seq, row_id, clazz=clazz)
            for delivery_seq in (seq, seq, seq + 1)
        ]
        actions.append(
            make_action_record(seq + 2, row_id, operation="DELETE_TEAM", clazz=clazz)
        )
        expected[clazz] = [
            (seq, "c"),
            (seq + 2, "d"),
            (seq + 2, None),
            *expected.get(clazz, []),
        ]
    for batch in (actions, []):
        points = actions_to_metric_store(
            session, append_to_table(tmp_path, "json_records", batch), options
        )
    assert points.count() == 120
    for clazz, events in expected.items():
        files = sorted(tmp_path.glob(f"job/change_topics/*/topic=*.{clazz}/*.parquet"))
        stored_rows = [
            row for file in files for row in pq.ParquetFile(file).read().to_pylist()
        ]
        actual = [
            (row["seq"], json.loads(row["record_value"] or "{}").get("op"))
            for row in stored_rows
        ]
        assert len(files) > 1 and actual == events


@pytest.mark.parametrize(
    ("fold", "kept"),
    [(previous("ifnull(value, 0)"), 0), (previous("value"), 5), (total(), 2)],
)
def test_state_is_overwritten_only_by_non_null_values(spark, fold, kept):
    state = RunningState(Run(spark, "kept"), "state", ["key"], "seq", kept=fold)
    for batch_id, value in enumerate((5, None)):
        state.advance(make_df([(batch_id, None, value)], WRITES_SCHEMA), batch_id)
    assert collect_sorted(state.after(1)) == [(None, kept)]


@pytest.mark.parametrize("snapshot_every", [1, 16])
def test_rejects_batch_only_when_out_of_order_within_a_key(
    spark, monkeypatch, snapshot_every
):
    monkeypatch.setattr(tiered_log, "SNAPSHOT_EVERY", snapshot_every)
    state = RunningState(
        Run(spark, "back"), "state", ["key"], "seq", was=previous("struct(value)")
    )
    state.advance(make_df([(1, "a", 10), (5, None, 50)], WRITES_SCHEMA), 0)
    with pytest.raises(Exception, match="must arrive in the order of seq"):
        state.advance(make_df([(5, None, 51)], WRITES_SCHEMA), 1)
    assert collect_sorted(
        state.advance(make_df([(2, "a", 20)], WRITES_SCHEMA), 1), "was.value"
    ) == [(10,)]
    assert collect_sorted(state.after(1), "key", "was.value") == [(None, 50), ("a", 20)]
