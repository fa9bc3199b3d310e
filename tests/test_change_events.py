"""All records are synthetic; values such as "{cut" are intentionally malformed."""

import random

from rillwork.plans import changes
from rillwork.plans.archives import archive_point_in_time_restore
from rillwork.streaming.run import Run, RunOptions
from tests.build import (
    BASE_TIME,
    event,
    append_to_table,
    record,
    records,
    collect_sorted,
    to_json,
    wrap_in_envelope,
)

TEAMS_TOPIC = "dbserver1.mydb.Team"
MEMBERS_TOPIC = "dbserver1.mydb.member"


def team(team_id, name="a", **extra_fields) -> dict:
    return {"id": team_id, "name": name, **extra_fields}


def without(mapping: dict, key: str) -> dict:
    return {name: value for name, value in mapping.items() if name != key}


def test_metric_lines_include_table_operation_id_and_changed_fields(spark, tmp_path):
    cases = {
        "update,id=60,name=updated nbChanges=1,found=1 1520202662784000000": event(
            "u", team(60, "Old otters"), team(60, "New newts"), 1520202662784
        ),
        "delete,id=46 found=1 1520202505258000000": event(
            "d", team(46), None, 1520202505258
        ),
        "insert,id=57 found=1 1520202543833000000": event(
            "c", None, team(57), 1520202543833
        ),
        "insert,id=x y found=1 7000000": event("r", 5, team("x y"), "7"),
        "insert found=1 1000000000": event(None, None, {"code": "a"}),
        "update,id=1 nbChanges=0,found=1 1000000000": event(
            "u", team(1), team("1", extra=2)
        ),
        "update,id=2,name=updated,id=updated nbChanges=2,found=1 1000000000": event(
            "u", {"name": None, "id": 1}, team(2, "null")
        ),
    }
    valid_event = event("c", None, team(1))
    quarantined = [
        event("u", team(1), {"id": 1}),
        event("u", None, team(1)),
        event("c", None, to_json(team(1))),
        event("c", None, team(1), ts_ms=1.5),
        event("c", None, team(1), table=None),
    ]
    dropped = [
        None,
        "{cut",
        wrap_in_envelope(valid_event),
        without(valid_event, "before"),
        without(valid_event, "op"),
    ]
    append_to_table(
        tmp_path,
        "change_records",
        records(TEAMS_TOPIC, *cases.values(), *quarantined, *dropped),
    )

    batch_counts = []
    options = RunOptions(str(tmp_path / "job"))
    result = changes.change_metric_lines(
        spark,
        str(tmp_path),
        options,
        watch=lambda batch_df, _: batch_counts.append(batch_df.count()),
    )
    assert [line for _, line in collect_sorted(result, "seq", "line")] == [
        f"cdc,table=Team,operation={suffix}" for suffix in cases
    ]
    assert batch_counts == [len(cases)]
    quarantined_df = (
        Run(spark, "", options).checked_log("topics", ["topic"]).quarantined()
    )
    assert collect_sorted(quarantined_df, "record_value") == sorted(
        (to_json(value),) for value in quarantined
    )


def test_outline_classifies_tombstones_malformed_values_and_events(spark, tmp_path):
    create_event = event("c", None, team(1))
    escaped = to_json(wrap_in_envelope(create_event)).replace(
        "payload", r"\u0070ayload"
    )
    null_fields = (None, None, None)
    cases = [
        (None, ("tombstone", *null_fields)),
        ('{ "payload": null, "schema": null }', ("tombstone", *null_fields)),
        ({"schema": 5, "payload": None}, ("event", *null_fields)),
        ({"payload": create_event}, ("event", *null_fields)),
        (wrap_in_envelope(" " + to_json(create_event)), ("event", *null_fields)),
        ({"schema": None, "payload": create_event}, ("event", 1000, "c", "Team")),
        (f" {escaped}", ("event", 1000, "c", "Team")),
        ({"op": 1.5, "ts_ms": "soon", "source": [1]}, ("event", None, "1.5", None)),
        (to_json(wrap_in_envelope(create_event)) + "}", ("malformed", *null_fields)),
        ("[]", ("malformed", *null_fields)),
    ]
    append_to_table(
        tmp_path, "change_records", records(TEAMS_TOPIC, *[value for value, _ in cases])
    )
    actual = collect_sorted(changes.change_outline(spark, str(tmp_path)))
    assert [row[2:] for row in actual] == [expected for _, expected in cases]


def test_field_diff_compares_values_as_text(spark, tmp_path):
    before = '{"price":1.50,"tiny":0.12345678901234567890,"spot":{"x": 1,"y":"\\u00e9"},"l":[1]}'
    after = (
        '{"l":[2],"spot":{"x":1,"y":"é"},"tiny":0.12345678901234567891,"price":"1.50"}'
    )
    value = (
        to_json(wrap_in_envelope(event("u", "B", "A")))
        .replace('"B"', before)
        .replace('"A"', after)
    )
    append_to_table(
        tmp_path,
        "change_records",
        records(TEAMS_TOPIC, value, event("u", team(1), {"id": 1})),
    )
    assert collect_sorted(changes.change_field_diff(spark, str(tmp_path))) == [
        (1, "Team", ["tiny", "l"], 2),
        (2, "Team", None, None),
    ]


def test_replica_merge_applies_deletes_and_primary_key_changes(spark, tmp_path):
    append_to_table(
        tmp_path, "db_teams", [(1, "one"), (2, "two"), (3, "three"), (4, "four")]
    )
    append_to_table(tmp_path, "db_members", [])
    append_to_table(tmp_path, "db_addresses", [])
    values = [
        event("u", team(1), team(9, "moved")),
        event("d", team(2), None),
        None,
        event("u", team(3), team("n/a")),
        wrap_in_envelope(event("d", team(3), None)),
        event("u", {}, {"id": "4"}),
    ]
    result = changes.change_replica_merge(
        spark,
        append_to_table(tmp_path, "change_records", records(TEAMS_TOPIC, *values)),
    )
    assert collect_sorted(result, "id", "name") == [
        (3, "three"),
        (4, None),
        (9, "moved"),
    ]


def test_version_history_and_flatten_handle_delete_and_reinsert(spark, tmp_path):
    events = [
        event("c", None, team(1, "a"), 10),
        event("u", team(1, "a"), team(1, "b"), 10),
        event("d", team(1, "b"), None, 30),
        event("c", None, team(1, "c"), 20),
        event("d", team(2), None, 40),
    ]
    data_dir = append_to_table(
        tmp_path,
        "change_records",
        records(MEMBERS_TOPIC, *map(wrap_in_envelope, events), events[0]),
    )
    history_df = changes.member_version_history(spark, data_dir)
    validity_columns = [
        "unix_millis(valid_from)",
        "unix_millis(valid_to)",
        "end_reason",
    ]
    assert collect_sorted(history_df, "version_no", "name", *validity_columns) == [
        (1, "a", 10, 10, "replaced"),
        (2, "b", 10, 30, "deleted"),
        (3, "c", 20, None, None),
    ]
    assert collect_sorted(
        changes.change_flatten(spark, data_dir), "seq", "rowkey", "is_current"
    ) == [
        (1, "1", False),
        (2, "1", False),
        (3, None, False),
        (4, "1", True),
        (5, None, False),
    ]


def test_chain_audit_detects_each_inconsistency_type(spark, tmp_path):
    events = [
        event("u", team(1, "unseen"), team(1, "a")),
        event("u", team("1", "a", extra=1), team(1, "b")),
        event("u", team(1, None), team(1, "c")),
        event("r", None, team(1, "c")),
        event("d", team(1, "c"), None),
        event("d", team(1, "c"), None),
        event("c", None, team(1)),
    ]
    rows = [
        record(seq, TEAMS_TOPIC, value, key="k")
        for seq, value in enumerate(events, start=1)
    ]
    result = changes.change_chain_audit(
        spark, append_to_table(tmp_path, "change_records", rows)
    )
    assert collect_sorted(result, "seq", "previous_seq", "finding") == [
        (3, 2, "before_mismatch"),
        (4, 3, "insert_over_row"),
        (6, 5, "change_without_row"),
    ]


def test_deduplicates_redeliveries_by_key_operation_and_position(spark, tmp_path):
    options = RunOptions(str(tmp_path / "job"))
    first_batch = [
        record(2, TEAMS_TOPIC, event("c", None, team(1, "again"), 9, pos=4)),
        record(1, TEAMS_TOPIC, event("c", None, team(1), pos=4)),
        record(3, TEAMS_TOPIC, event("c", None, team(2), pos=4), key="2"),
    ]
    changes.change_redelivery_removal(
        spark, append_to_table(tmp_path, "change_records", first_batch), options
    )
    second_batch = [
        record(4, TEAMS_TOPIC, wrap_in_envelope(event("c", None, team(1), pos="4"))),
        record(5, TEAMS_TOPIC, event("d", team(1), None, pos=4)),
    ]
    result = changes.change_redelivery_removal(
        spark, append_to_table(tmp_path, "change_records", second_batch), options
    )
    assert collect_sorted(result, "seq") == [(1,), (3,), (5,)]


def test_lineage_matches_brute_force_on_long_merging_and_cyclic_chains(spark, tmp_path):
    rng = random.Random(2)
    id_changes = [(n, n + 1) for n in range(100, 170)] + [
        rng.sample(range(6), 2) for _ in range(80)
    ]
    expected = []
    for seq, (old_id, new_id) in enumerate(id_changes, start=1):
        final_id, hops = new_id, 1
        for later_old_id, later_new_id in id_changes[seq:]:
            if later_old_id == final_id:
                final_id, hops = later_new_id, hops + 1
        expected.append((seq, TEAMS_TOPIC, old_id, new_id, final_id, hops))
    values = [
        event("u", team(old_id), team(new_id))
        for old_id, new_id in [*id_changes, (7, "07"), (8, None)]
    ]
    result = changes.row_id_lineage(
        spark,
        append_to_table(tmp_path, "change_records", records(TEAMS_TOPIC, *values)),
    )
    assert collect_sorted(result) == expected


def test_point_in_time_restore_uses_last_event_before_cutoff(spark, tmp_path):
    cutoff_ms = int(BASE_TIME.timestamp() * 1000)
    rows = [
        record(
            1, TEAMS_TOPIC, event("c", None, team(1, "old"), cutoff_ms - 1), key="1"
        ),
        record(
            2,
            TEAMS_TOPIC,
            wrap_in_envelope(event("u", {}, team(1, '🦊 "new"'), cutoff_ms - 9)),
            key="1",
        ),
        record(3, TEAMS_TOPIC, event("d", team(1), None, cutoff_ms), key="1"),
        record(4, TEAMS_TOPIC, None, key="1"),
        record(5, TEAMS_TOPIC, event("c", None, team(2), 5), key="2"),
        record(6, TEAMS_TOPIC, event("d", team(2), None, 6), key="2"),
    ]
    result = archive_point_in_time_restore(
        spark, append_to_table(tmp_path, "change_records", rows)
    )
    assert collect_sorted(result) == [
        (TEAMS_TOPIC, "1", 2, cutoff_ms - 9, to_json(team(1, '🦊 "new"')))
    ]
