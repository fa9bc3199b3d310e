"""All records are synthetic; values such as "{cut" are intentionally malformed."""

import random
from datetime import timedelta

import pytest
from pyspark.errors import StreamingQueryException

from rillwork.operators import joins
from rillwork.operators.joins import as_of_join, interval_outer_join, lookup_join
from rillwork.plans import stream_joins
from rillwork.streaming.joins import WatermarkPolicy
from rillwork.streaming.run import Run, RunOptions
from tests.build import (
    HOUR,
    timestamp_at,
    event,
    make_df,
    append_to_table,
    record,
    collect_sorted,
    wrap_in_envelope,
)


@pytest.mark.parametrize("fits", [True, False])
def test_lookup_join_broadcasts_small_tables_and_salts_large_ones(
    spark, monkeypatch, fits
):
    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", 1000 if fits else 10)
    names_by_key = {1: "hot", 2: None, None: "no key", 99: "unused"}
    rows = [(seq, [1, 1, 1, 2, 3, None][seq % 6]) for seq in range(3000)] + [(0, 1)]
    lookup_df = make_df(list(names_by_key.items()), "key int, name string")
    joined_df = lookup_join(
        make_df(rows, "seq bigint, key int"), lookup_df, ["key"], "left"
    )
    assert collect_sorted(joined_df) == [
        (seq, key, names_by_key.get(key)) for seq, key in sorted(rows)
    ]
    assert ("_salt" in joined_df._jdf.queryExecution().analyzed().toString()) != fits


@pytest.mark.parametrize("reach", [0, 1, 7])
def test_interval_join_matches_brute_force(spark, reach):
    rng = random.Random(reach)
    left, right = (
        [
            (n, rng.choice([1, 1, 2, 3, None]), rng.randrange(-150, 150))
            for n in range(120)
        ]
        for _ in range(2)
    )
    pairs = [
        (a, b, max(a_time, b_time))
        for a, a_key, a_time in left
        for b, b_key, b_time in right
        if a_key is not None and a_key == b_key and abs(a_time - b_time) <= reach
    ]
    expected = set(pairs)
    expected |= {
        (a, None, time) for a, _, time in left if all(a != pair[0] for pair in pairs)
    }
    expected |= {
        (None, b, time) for b, _, time in right if all(b != pair[1] for pair in pairs)
    }

    input_dfs = [
        make_df(rows, f"{name} int, join_key int, time long").selectExpr(
            name, "join_key", "timestamp_micros(time) AS joined_ts"
        )
        for name, rows in (("a", left), ("b", right))
    ]
    joined_df = interval_outer_join(*input_dfs, timedelta(microseconds=reach))
    actual = collect_sorted(joined_df, "a", "b", "unix_micros(joined_ts)")
    assert set(actual) == expected and len(actual) == len(expected)


def test_as_of_join_matches_brute_force_with_skewed_keys(spark):
    rng = random.Random(4)
    keys = [1] * 6 + [2, 3, None]
    events = [(seq, rng.choice([*keys, 4]), rng.randrange(40)) for seq in range(9000)]
    versions = [
        (seq, rng.choice(keys), rng.randrange(3, 40), rng.choice([None, seq]))
        for seq in range(9000, 9060)
    ]
    expected = []
    for seq, key, time in events:
        candidates = [
            (t, s, name) for s, k, t, name in versions if key and k == key and t <= time
        ]
        expected.append((seq, max(candidates)[2] if candidates else None))
    schema = "seq bigint, key int, time bigint"
    joined_df = as_of_join(
        make_df(events, schema),
        make_df(versions, f"{schema}, name int"),
        ["key"],
        "time",
        ["name"],
    )
    assert collect_sorted(joined_df, "seq", "name") == expected


def make_entity_record(
    seq: int, topic: str, key, offset_seconds: float, partition: int = 0, **fields
) -> tuple:
    defaults = {
        "Member": {"age": 19, "teamId": 1},
        "Address": {"country": "USA"},
        "Team": {},
    }
    return record(
        seq,
        topic,
        {"id": key} | defaults[topic] | fields,
        key,
        offset_seconds,
        partition,
    )


def test_three_way_join_boundary_conditions(spark, tmp_path):
    rows = [
        make_entity_record(1, "Member", 1, 0),
        make_entity_record(2, "Address", 1, 30),
        make_entity_record(3, "Team", 1, 80, name="reached"),
        make_entity_record(4, "Team", 1, 80.001),
        make_entity_record(5, "Address", 1, 30.001),
        make_entity_record(6, "Member", 2, 0, age=18),
        make_entity_record(7, "Member", 2, 0, age="19"),
        make_entity_record(8, "Address", 2, -30),
        make_entity_record(9, "Address", 2, 0, country="usa"),
        record(10, "Team", None, key=2),
        record(11, "Team", "{cut", key=2),
        make_entity_record(12, "Team", None, 4 * HOUR + 1),
        make_entity_record(13, "Team", 2, 0.999),
        make_entity_record(14, "Team", 3, 1),
    ]
    emitted_rows = []
    options = RunOptions(str(tmp_path / "job"), final=True)
    result = stream_joins.member_address_team_join(
        spark,
        append_to_table(tmp_path, "entity_records", rows),
        options,
        watch=lambda batch_df, _: emitted_rows.extend(
            collect_sorted(batch_df, "team_seq", "record_value")
        ),
    )
    assert collect_sorted(
        result, "member_seq", "address_seq", "team_seq", "joined_ts"
    ) == [
        (None, None, 4, timestamp_at(80.001)),
        (None, None, 14, timestamp_at(1)),
        (1, 2, 3, timestamp_at(80)),
        (7, 8, None, timestamp_at(0)),
    ]
    assert (
        dict(emitted_rows)[14]
        == '{"member":null,"address":null,"team":{"id":3,"name":null}}'
    )
    record_log = Run(spark, "", options).checked_log("records", ["topic"])
    assert collect_sorted(record_log.read().where("status = 'too_late'"), "seq") == [
        (13,)
    ]
    assert collect_sorted(record_log.quarantined(), "seq") == [(11,)]


def test_unmatched_rows_are_emitted_only_after_watermark_passes(spark, tmp_path):
    def run_job(*rows, final=False) -> list:
        options = RunOptions(str(tmp_path / "job"), final=final)
        data_dir = append_to_table(tmp_path, "entity_records", list(rows))
        return collect_sorted(
            stream_joins.member_team_outer_join(spark, data_dir, options),
            "member_seq",
            "team_seq",
        )

    boundary = 4 * HOUR + 50
    pending_members = [
        make_entity_record(1, "Member", 7, 0),
        make_entity_record(2, "Member", 8, 0, teamId=None),
    ]
    assert (
        run_job(
            *pending_members,
            record(3, "Member", None, 9, boundary),
            record(4, "Team", None, 9, boundary),
        )
        == []
    )

    on_time_team = make_entity_record(5, "Team", 1, 50)
    past_boundary_records = [
        record(6, "Member", None, 9, boundary + 1),
        make_entity_record(7, "Team", 2, boundary + 1),
    ]
    assert run_job(on_time_team, *past_boundary_records) == [(1, 5), (2, None)]

    new_partition_team = make_entity_record(8, "Team", 3, -HOUR, partition=1)
    assert run_job(new_partition_team, final=True) == [
        (None, 7),
        (None, 8),
        (1, 5),
        (2, None),
    ]
    with pytest.raises(StreamingQueryException, match="after its final run"):
        run_job(make_entity_record(9, "Team", 1, boundary))


@pytest.mark.parametrize(
    ("finality", "early"),
    [(None, [(1, None)]), (WatermarkPolicy(partitions={"Team": 2}), [])],
)
@pytest.mark.parametrize(
    "job", [stream_joins.member_team_outer_join, stream_joins.member_address_team_join]
)
def test_match_from_new_partition_supersedes_unmatched_row(
    spark, tmp_path, job, finality, early
):
    def run_job(*rows, final=False) -> list:
        options = RunOptions(str(tmp_path / "job"), final=final)
        data_dir = append_to_table(tmp_path, "entity_records", list(rows))
        return collect_sorted(
            job(spark, data_dir, options, finality=finality), "member_seq", "team_seq"
        )

    topics = enumerate(["Member", "Address", "Team"], start=3)
    later_records = [record(seq, topic, None, 9, 5 * HOUR) for seq, topic in topics]
    assert (
        run_job(
            make_entity_record(1, "Member", 1, 0),
            make_entity_record(2, "Address", 1, 0),
            *later_records,
        )
        == early
    )
    assert run_job(make_entity_record(6, "Team", 1, 10, partition=1), final=True) == [
        (1, 6)
    ]


def test_idle_timeout_lets_watermark_advance_past_idle_partition(spark, tmp_path):
    later_record = record(3, "Member", None, 9, 6 * HOUR)
    rows = [
        make_entity_record(1, "Member", 1, 0),
        record(2, "Team", None),
        later_record,
    ]
    data_dir = append_to_table(tmp_path, "entity_records", rows)
    options = RunOptions(str(tmp_path / "job"))
    watermark_policy = WatermarkPolicy(idle_after=timedelta(hours=1))
    result = stream_joins.member_team_outer_join(
        spark, data_dir, options, finality=watermark_policy
    )
    assert collect_sorted(result, "member_seq", "team_seq") == [(1, None)]


def test_watermark_join_logs_late_records(spark, tmp_path):
    options = RunOptions(str(tmp_path / "job"))
    first_batch = [
        make_entity_record(1, "Member", 1, 0),
        make_entity_record(2, "Member", 2, 4 * HOUR),
    ]
    last_batch = [
        make_entity_record(4, "Address", 1, 0),
        make_entity_record(5, "Address", 1, -1),
    ]
    for rows in (
        first_batch,
        [make_entity_record(3, "Address", 3, 4 * HOUR)],
        last_batch,
    ):
        data_dir = append_to_table(tmp_path, "entity_records", rows)
        result = stream_joins.member_address_watermark_join(spark, data_dir, options)
    assert collect_sorted(result, "member_seq", "address_seq") == [(1, 4)]
    log_df = Run(spark, "", options).checked_log("records", ["topic"]).read()
    assert collect_sorted(log_df.where("status = 'too_late'"), "seq") == [(5,)]


def test_enrichment_uses_version_as_of_event_time_even_if_it_arrives_late(
    spark, tmp_path
):
    def make_change_record(seq, table, offset_seconds, after) -> tuple:
        value = wrap_in_envelope(event("u" if after else "d", {"id": 1}, after))
        return record(seq, f"dbserver1.mydb.{table}", value, second=offset_seconds)

    def run_job(*rows) -> list:
        data_dir = append_to_table(tmp_path, "change_records", list(rows))
        result = stream_joins.member_team_enrichment(
            spark, data_dir, RunOptions(str(tmp_path / "j"))
        )
        return [name for _, name in collect_sorted(result, "seq", "team_name")]

    members = [
        make_change_record(n, "member", 10 * n, {"id": 5, "team_id": 1})
        for n in range(4)
    ]
    assert run_job(
        *members, make_change_record(4, "team", 10, {"id": 1, "name": "a"})
    ) == [None, "a", "a", "a"]
    late_changes = [
        make_change_record(5, "team", 20, {"id": 1, "name": "b"}),
        make_change_record(6, "team", 25, None),
    ]
    assert run_job(*late_changes, make_change_record(7, "member", 99, None)) == [
        None,
        "a",
        "b",
        "b",
        None,
    ]
