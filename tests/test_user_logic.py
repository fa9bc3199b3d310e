"""Tests for user-defined functions, stateful logic and SQL. All records are synthetic."""

from collections import defaultdict
from datetime import timedelta

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from rillwork.plans.entities import continuous_sql_tables
from rillwork.plans.user_logic import user_ordered_reducer, user_sequential_processor
from rillwork.sources.topics import subscribe
from rillwork.streaming.run import Run, RunOptions
from rillwork.streaming.sequential import SequentialLogic, SequentialProcessor
from tests.build import (
    timestamp_at,
    append_to_table,
    make_metric_point,
    record,
    collect_sorted,
)
from tests.compare import get_shuffle_column_types, capture_writes


def test_reducer_accepts_plain_function(spark, tmp_path):
    numbers = [
        record(seq, "numbers", str(n), "meter") for seq, n in enumerate([10, 3, 2])
    ]
    data_dir = append_to_table(tmp_path, "json_records", numbers)
    assert collect_sorted(
        user_ordered_reducer(spark, data_dir, lambda a, b: a - b)
    ) == [("meter", 3, 5)]


def test_change_detection_matches_reference_implementation(spark, data_dir):
    series, expected = defaultdict(list), []
    for row in (
        pq.read_table(f"{data_dir}/metric_points.parquet").sort_by("seq").to_pylist()
    ):
        if row["reading"] is not None:
            series[
                row["measurement"], row["host"], str(row["tags"]), row["field"]
            ].append(row)
    for points in series.values():
        expected.append((points[0]["seq"], "first", 0))
        last_emitted = points[0]["reading"]
        pending = []
        minute = points[0]["point_ts"].timestamp() // 60
        for row in [*points[1:], None]:
            if pending and (row is None or row["point_ts"].timestamp() // 60 > minute):
                expected.append((pending[-1]["seq"], "timer", len(pending) - 1))
                last_emitted, pending = pending[-1]["reading"], []
            if row is not None:
                minute = max(minute, row["point_ts"].timestamp() // 60)
                pending.append(row)
                if 10 * abs(row["reading"] - last_emitted) > abs(last_emitted):
                    expected.append((row["seq"], "change", len(pending) - 1))
                    last_emitted, pending = row["reading"], []
    actual = collect_sorted(
        user_sequential_processor(spark, data_dir), "seq", "reason", "skipped_count"
    )
    assert actual == sorted(expected) and len({reason for _, reason, _ in actual}) == 3


def test_state_and_timer_survive_a_restart(spark, tmp_path):
    def accumulate_seq(seen, record):
        seen.append(record["seq"])
        return []

    logic = SequentialLogic(
        list,
        accumulate_seq,
        lambda seen: [{"seen": list(seen)}],
        timedelta(seconds=10),
        "seen array<int>",
    )

    def append_and_run(*points, final=False) -> list:
        data_dir = append_to_table(tmp_path, "metric_points", list(points))
        options = RunOptions(str(tmp_path / "job"), final=final)
        forwarded_df = user_sequential_processor(spark, data_dir, options, logic)
        return [seen for (seen,) in collect_sorted(forwarded_df)]

    assert (
        append_and_run(make_metric_point(2, 19, 0), make_metric_point(1, 10, 0)) == []
    )
    assert append_and_run(
        make_metric_point(3, 5, 0),
        make_metric_point(4, 15, 0),
        make_metric_point(5, 20, 0),
    ) == [[1, 2, 3, 4]]
    assert append_and_run(make_metric_point(6, 0, 0, host=None), final=True) == [
        [1, 2, 3, 4],
        [1, 2, 3, 4, 5],
        [6],
    ]


def test_shuffle_includes_series_key_only_once(spark, tmp_path, monkeypatch):
    written_dfs = capture_writes(monkeypatch)
    user_sequential_processor(
        spark,
        append_to_table(
            tmp_path, "metric_points", [make_metric_point(1, 0, 5, cpu="0")]
        ),
    )
    assert [types for df in written_dfs for types in get_shuffle_column_types(df)] == [
        ["struct<point_ts:timestamp,reading:double>", "string", "bigint"]
    ]


def test_backlog_is_processed_in_multiple_batches(spark, tmp_path):
    for seq in (2, 1):
        data_dir = append_to_table(
            tmp_path, "metric_points", [make_metric_point(seq, 0, seq)]
        )
    options = RunOptions(str(tmp_path / "job"), files_per_batch=1)
    forwarded_df = user_sequential_processor(spark, data_dir, options)
    assert collect_sorted(forwarded_df, "seq", "reason") == [
        (1, "first"),
        (2, "change"),
    ]
    assert Run(spark, "job", options).log("results").batch_ids() == [0, 1]


def test_edge_case_series_keys_stay_distinct_and_round_trip(spark, tmp_path):
    # Synthetic names that require JSON escaping or could be mistaken for other values.
    names = [None, "", "null", "7", ' "a",\\u0041\n\x00\u2028', "é😀", "e\u0301😀"]
    tag_lists = [
        None,
        [],
        [None],
        *[[{"tag_name": "t", "tag_value": name}] for name in names],
    ]
    series_keys = [(name, name, [], name) for name in names] + [
        ("m", "h", tags, "f") for tags in tag_lists
    ]
    options = RunOptions(str(tmp_path / "job"))
    expected = []
    for first_seq, point_ts, reading, reason in (
        (0, None, 1.0, "first"),
        (100, timestamp_at(0), 2.0, "change"),
    ):
        points = [
            (seq, *key, point_ts, reading)
            for seq, key in enumerate(series_keys, first_seq)
        ]
        skipped_count = int(reason == "change")
        expected += [(*row[:3], *row[4:], reason, skipped_count) for row in points]
        for batch in (points * 2, []):
            data_dir = append_to_table(tmp_path, "metric_points", batch)
            assert (
                collect_sorted(user_sequential_processor(spark, data_dir, options))
                == expected
            )


@pytest.mark.parametrize(
    "key",
    [
        "array(struct(9223372036854775807L AS n, true AS flag, string(NULL) AS text))",
        "array(struct(double('NaN') AS x, 1.50 AS price, X'00FF' AS raw, DATE'2025-03-04' AS day))",
        "map(1, 'a')",
        "timestamp_micros(1)",
    ],
)
def test_logic_receives_full_record_copy_for_any_key_type(spark, tmp_path, key):
    def repr_and_mutate_record(state, record):
        record_repr = repr(record)
        if isinstance(record["key"], list):
            record["key"].clear()
        return [{"seq": record["seq"], "shown": record_repr}]

    def repr_records(batches):
        for batch in batches:
            yield pa.record_batch(
                {"seq": batch["seq"], "shown": [*map(repr, batch.to_pylist())]}
            )

    input_df = spark.range(3).selectExpr(
        "id AS seq", f"{key} AS key", "timestamp(id) AS period"
    )
    input_df.write.parquet(f"{tmp_path}/rows")
    logic = SequentialLogic(
        dict,
        repr_and_mutate_record,
        lambda state: [],
        timedelta(hours=1),
        "seq bigint, shown string",
    )
    with Run(spark, "shown", in_order=True) as run:
        processor = SequentialProcessor(run, ["key"], "period", logic)
        processor.start(
            spark.readStream.schema(input_df.schema).parquet(f"{tmp_path}/rows")
        )
    assert collect_sorted(processor.forwarded()) == collect_sorted(
        input_df.mapInArrow(repr_records, logic.output)
    )


def test_sql_joins_derived_stream_to_table_and_streams_table_changes(spark, tmp_path):
    def define_catalog(catalog, records):
        catalog.declare(
            "members", subscribe(records, "Member"), {"team": "int", "age": "int"}
        )
        catalog.declare_table("teams", subscribe(records, "Team"), {"name": "string"})
        catalog.create_stream("adults", "SELECT * FROM {members} WHERE age >= 18")
        catalog.create_stream(
            "placed",
            "SELECT seq, name FROM {adults} JOIN {teams:adults.team} USING (seq)",
        )
        catalog.create_table(
            "sizes", ["name"], "SELECT name, count(*) n FROM {placed} GROUP BY 1"
        )
        catalog.create_stream("crowded", "SELECT name, n FROM {sizes} WHERE n > 1")

    def append_and_run(*values, first_seq, query) -> list:
        rows = [
            record(seq, *value, key=1) for seq, value in enumerate(values, first_seq)
        ]
        data_dir = append_to_table(tmp_path, "entity_records", rows)
        options = RunOptions(f"{tmp_path}/job")
        return collect_sorted(
            continuous_sql_tables(spark, data_dir, options, define_catalog, query)
        )

    adult = ("Member", {"team": 1, "age": 30})
    child = ("Member", {"team": 1, "age": 9})
    old_team = ("Team", {"name": "old"})
    new_team = ("Team", {"name": "new"})
    actual = append_and_run(
        adult, old_team, adult, child, first_seq=0, query="SELECT name FROM {teams}"
    )
    assert actual == [("old",)]
    join_query = "SELECT * FROM {sizes} LEFT JOIN {crowded} USING (name)"
    actual = append_and_run(
        adult, new_team, adult, ("Team", None), adult, first_seq=4, query=join_query
    )
    assert actual == [("new", 1, None), ("old", 2, 2)]
