"""All records are synthetic; values such as "{cut" are intentionally malformed."""

import json

import pytest

from rillwork.domain import MEMBER
from rillwork.plans import actions, entities, json_streams, topics, user_logic
from rillwork.sources.json_topics import read_entity_strict
from rillwork.streaming.run import Run, RunOptions
from tests.build import (
    timestamp_at,
    make_df,
    append_to_table,
    record,
    records,
    collect_sorted,
)


def test_even_number_sum_publishes_each_update(spark, tmp_path):
    def run_job(*values) -> list:
        data_dir = append_to_table(
            tmp_path, "json_records", records("numbers", *values)
        )
        return collect_sorted(json_streams.even_number_sum(spark, data_dir, options))

    options = RunOptions(str(tmp_path / "job"))
    assert run_job("1", " 2", "2.0", "2147483648", "", None) == []
    assert run_job(*map(str, range(1, 11))) == [(1, 30)]
    assert run_job("2147483646", "2147483646", "-2", "-3") == [(1, 4294967320)]
    changelog_df = Run(spark, "", options).table("sums", ["sum_key"]).changes.read()
    assert collect_sorted(changelog_df, "total") == [(30,), (4294967320,)]


def test_average_age_divides_by_record_count_and_truncates_toward_zero(spark, tmp_path):
    ages_by_name = {
        "many": [50, 50, 50, 50, 50, "50", 48],
        "minus": [-7, "n/a"],
        "none": [None],
    }
    values = [
        {"NAME": name, "age": age}
        for name, ages in ages_by_name.items()
        for age in ages
    ]
    append_to_table(
        tmp_path, "json_records", records("heroes", *values, {"age": 1}, "[]", None)
    )
    assert collect_sorted(json_streams.hero_age_table(spark, str(tmp_path))) == [
        ("many", 49, 348, 7, 50, 48),
        ("minus", -3, -7, 2, -7, -7),
        ("none", None, None, 1, None, None),
    ]


def test_window_end_is_exclusive(spark, tmp_path):
    seconds = [0, 19.9999, 20]
    heroes = [
        record(n, "heroes", {"name": 'random "x"'}, second=s)
        for n, s in enumerate(seconds)
    ]
    action = record(9, "RandomProducerAction", {"operation": ""}, second=20)
    data_dir = append_to_table(tmp_path, "json_records", [*heroes, action])
    assert collect_sorted(
        json_streams.hero_window_counts(spark, data_dir), "rowkey", "record_count"
    ) == [
        ('random "x" : Window{start=1741046400000 end=-}', 2),
        ('random "x" : Window{start=1741046420000 end=-}', 1),
    ]
    assert collect_sorted(actions.overlapping_action_counts(spark, data_dir)) == [
        ("", timestamp_at(start), timestamp_at(start + 60), 1) for start in (-20, 0, 20)
    ]


def test_special_characters_in_operation_names_round_trip_through_metric_store(
    spark, tmp_path
):
    names = ["", "a b,c=d", "ends\\", "a\\,b", "line\nbreak", '{"x":1.50}', "7"]
    values = [{"operation": name} for name in names]
    append_to_table(tmp_path, "json_records", records("RandomProducerAction", *values))
    result = actions.action_counts_to_metrics(spark, str(tmp_path))
    assert collect_sorted(result, "tag_value", "reading") == [
        (name, 1.0) for name in sorted(names)
    ]


def test_counts_nested_fields_in_objects_and_json_strings(spark, tmp_path):
    objects = [
        {"subField": 1},
        '{"subField":""}',
        {"subField": None},
        {"subfield": 1},
        "{cut",
    ]
    values = [{"name": "one", "OBJ": obj} for obj in objects] + [{"name": "two"}]
    append_to_table(tmp_path, "json_records", records("nested", *values))
    assert collect_sorted(json_streams.nested_field_count(spark, str(tmp_path))) == [
        ("one", 2),
        ("two", 0),
    ]


def test_flattens_numbers_at_any_depth_into_metric_points(spark, tmp_path):
    deeply_nested = '{"a":' * 40 + "2.5e1" + "}" * 40
    mixed_types = {
        "name": 7,
        "NAME": 1,
        "l": [0, "1", [True, -2], {"x": 3}],
        "s": "[4]",
        "n": None,
    }
    append_to_table(
        tmp_path, "json_records", records("nested", mixed_types, deeply_nested, "5")
    )
    result = json_streams.json_rows_to_points(spark, str(tmp_path))
    assert collect_sorted(result, "tag_name", "field", "reading") == [
        (None, "_".join("a" * 40), 25.0),
        ("7", "NAME", 1.0),
        ("7", "l_0", 0.0),
        ("7", "l_2_1", -2.0),
        ("7", "l_3_x", 3.0),
    ]


def test_schema_discovery_widens_types_across_messages(spark, tmp_path):
    first_message = {
        "n": 1,
        "x": 1,
        "mixed": "1",
        "o": {"b": True, "l": [{"z": 1}]},
        "void": None,
    }
    second_message = {
        "n": -(2**63),
        "x": 2**63,
        "mixed": 1,
        "o": None,
        "text": '{"z":1}',
    }
    append_to_table(
        tmp_path, "json_records", records("t", first_message, second_message, "[]")
    )
    result = topics.topic_schema_discovery(
        spark, append_to_table(tmp_path, "entity_records", [])
    )
    assert [row[2:] for row in collect_sorted(result)] == [
        ("mixed", "string", 2, 0),
        ("n", "bigint", 2, 0),
        ("o", "struct", 2, 1),
        ("o.b", "boolean", 1, 0),
        ("o.l", "array", 1, 0),
        ("text", "string", 1, 0),
        ("void", "string", 1, 1),
        ("x", "double", 2, 0),
    ]


def test_validation_reports_first_error_and_strict_read_identifies_invalid_record(
    spark, tmp_path
):
    valid_values = [{"id": "7", "role": None}, None]
    invalid_values = [
        {"Age": 1, "age": "x"},
        {"age": 2**31, "role": "qa"},
        {"gender": 1},
        "{cut",
    ]
    rows = records("Member", *valid_values, *invalid_values)
    result = entities.entity_json_validation(
        spark, append_to_table(tmp_path, "entity_records", rows)
    )
    assert collect_sorted(result, "seq", "reason", "stops_reader") == [
        (3, "unknown_field", True),
        (4, "bad_integer", False),
        (5, "bad_enum", False),
        (6, "malformed", False),
    ]
    valid_df = read_entity_strict(make_df(rows[:2], "entity_records"), MEMBER)
    assert collect_sorted(valid_df, "seq", "row.id") == [(1, 7), (2, None)]
    with pytest.raises(
        Exception, match="unknown_field record in topic Member, partition 0, offset 3"
    ):
        read_entity_strict(make_df(rows[:3], "entity_records"), MEMBER).count()


def test_publish_normalizes_json_and_is_idempotent(spark, tmp_path):
    values = [
        '{ "remark": 1, "name": "\\u00e9\\/", "id": "7" }',
        {"id": 1.0},
        None,
        "{cut",
    ]
    published = ['{"id":7,"name":"é/"}', '{"id":null,"name":null}', None]
    for subdir, input_values in (("first", values), ("second", published)):
        data_dir = append_to_table(
            tmp_path / subdir, "entity_records", records("Team", *input_values)
        )
        assert [
            row[3]
            for row in collect_sorted(entities.entity_json_publish(spark, data_dir))
        ] == published


def test_tables_ignore_stale_out_of_order_records(spark, tmp_path):
    first_batch = [
        record(5, "Member", {"teamId": 2}, key=1),
        record(6, "Member", None, key=2),
        record(7, "Member", {"teamId": 3, "age": 30}, key=3),
        record(8, "Member", {"teamId": 2, "age": 40}, key=4),
    ]
    out_of_order_batch = [
        record(1, "Member", {"teamId": 1, "age": 9}, key=1),
        record(2, "Member", {"teamId": 1, "age": 9}, key=2),
        record(9, "Member", "{cut", key=1),
        record(10, "Member", {"teamId": None}, key=3),
        record(11, "Member", None, key=4),
        record(12, "Team", {"name": "two"}, key=2),
    ]
    for rows in (first_batch, out_of_order_batch):
        data_dir = append_to_table(tmp_path, "entity_records", rows)
        current_df = entities.entity_current_table(
            spark, data_dir, RunOptions(str(tmp_path / "a"))
        )
        headcount_df = entities.live_team_headcount(
            spark, data_dir, RunOptions(str(tmp_path / "b"))
        )
    assert collect_sorted(current_df, "seq") == [(5,), (10,), (12,)]
    assert collect_sorted(headcount_df) == [(2, "two", 1, None)]


def test_rekeying_normalizes_keys_and_distributes_null_keys_across_partitions(
    spark, tmp_path
):
    team_ids = [7, "007", 8, 7, *[None, "n/a"] * 20]
    values = [{"teamId": team_id} for team_id in team_ids]
    append_to_table(
        tmp_path, "entity_records", records("Member", *values, None, "{cut")[::-1]
    )
    rekeyed = collect_sorted(entities.members_rekeyed_by_team(spark, str(tmp_path)))
    expected_keyed_rows = [("7", 1), ("7", 2), ("8", 1), ("7", 3)]
    assert [row[1:3] for row in rekeyed] == expected_keyed_rows + [(None, None)] * 40
    assert len({row[3] for row in rekeyed if row[1] == "7"}) == 1
    assert {row[3] for row in rekeyed if row[1] is None} == {0, 1, 2, 3}


def test_routing_preserves_payloads_and_quarantines_invalid_actions(spark, tmp_path):
    action_with_whitespace = '{"operation":"NEW_MEMBER","clazz":"Address","object":{ "z": [1.50], "id": "3" }}'
    delete_action = {"operation": "DELETE_TEAM", "clazz": "Member", "object": {"id": 4}}
    invalid_actions = [
        delete_action | override
        for override in ({"operation": "NO_OP"}, {"clazz": "x"}, {"object": 4})
    ]
    append_to_table(
        tmp_path,
        "json_records",
        records(
            "RandomProducerAction",
            action_with_whitespace,
            delete_action,
            *invalid_actions
        ),
    )
    options = RunOptions(str(tmp_path / "job"))
    assert collect_sorted(actions.route_actions(spark, str(tmp_path), options))[:3] == [
        (1, "Address", 3, '{"z":[1.50],"id":"3"}'),
        (1, "RandomProducerAction", None, action_with_whitespace),
        (2, "Member", 4, None),
    ]
    quarantined_df = (
        Run(spark, "", options).checked_log("topics", ["topic"]).quarantined()
    )
    assert collect_sorted(quarantined_df, "seq") == [(3,), (4,), (5,)]


def test_udf_failures_are_isolated_per_record(spark, tmp_path):
    values = [
        '{"phone":1, "a":{"phone":1.50}, "b":null}',
        None,
        "[]",
        '{"a":NaN}',
        r'{"a":"\ud83e"}',
    ]
    data_dir = append_to_table(tmp_path, "entity_records", records("Member", *values))
    assert [
        row[3:] for row in collect_sorted(user_logic.user_value_mapper(spark, data_dir))
    ] == [
        ('{"a":{"phone":1.50},"b":null}', False),
        (None, False),
        *[(None, True)] * 3,
    ]
    lengths_df = user_logic.user_value_mapper(spark, data_dir, function=len)
    assert collect_sorted(lengths_df.where("NOT failed"), "seq") == [(2,)]
