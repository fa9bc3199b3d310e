"""Check that batch I/O scales with the affected data rather than the job's full history."""

import re
from datetime import timedelta

import pytest

from rillwork.functions.sql import in_ranges
from rillwork.operators import joins
from rillwork.operators.change_history import first_deliveries
from rillwork.plans import changes, stream_joins, topics
from rillwork.sinks.upsert_table import UpsertTable
from rillwork.streaming.run import RunOptions
from tests.build import (
    HOUR,
    timestamp_at,
    evaluate,
    event,
    make_df,
    append_to_table,
    record,
    collect_sorted,
)
from tests.compare import (
    get_pushed_filters,
    count_scanned_rows,
    measure_stored_bytes,
    capture_writes,
)


def test_in_ranges_handles_overlapping_and_unsorted_ranges(spark):
    ranges = [(20, 20), (-3, 1), (5, 9), (0, 2), (6, 7), (12, 15)]
    expected = [any(low <= n <= high for low, high in ranges) for n in range(-5, 23)]
    assert (
        evaluate(in_ranges("value", ranges), list(range(-5, 23)), "bigint") == expected
    )


def test_large_old_snapshot_is_not_rewritten_or_fully_scanned(spark, tmp_path):
    table = UpsertTable(spark, str(tmp_path), ["id"], snapshot_every=1)
    table.merge(spark.range(2_000_000).selectExpr("id", "0L AS value"), 0)
    for batch_id in range(1, 7):
        table.merge(
            make_df([(batch_id, batch_id)], "id bigint, value bigint"), batch_id
        )
    later_snapshots = spark.read.parquet(str(tmp_path / "snapshots")).where(
        "batch_id > 0"
    )
    assert later_snapshots.count() < 20

    result = table.read_before(
        7, keys_of=make_df([(3,), (1_999_999,), (-1,)], "id int")
    )
    assert sorted(result.collect()) == [(3, 3), (1_999_999, 0)]
    assert count_scanned_rows(result) < 100_000
    assert len({path.split("/")[-2] for path in result.inputFiles()}) <= 3
    assert (
        count_scanned_rows(
            table.read_before(7, keys_of=spark.range(2_000_000, 2_050_000))
        )
        == 0
    )


def test_window_join_batch_scans_only_relevant_time_range(spark, tmp_path, monkeypatch):
    def run_batch(*rows):
        data_dir = append_to_table(tmp_path, "entity_records", list(rows))
        return stream_joins.member_address_window_join(
            spark, data_dir, RunOptions(f"{tmp_path}/j")
        )

    run_batch(*[record(seq, "Member", {}, seq, second=seq) for seq in range(5_000)])
    run_batch(record(5_000, "Member", {}, 1, second=3 * HOUR))
    written_dfs = capture_writes(monkeypatch)
    joined = run_batch(record(5_001, "Address", {}, 1, second=3 * HOUR + 30))
    assert collect_sorted(joined, "member_seq", "address_seq") == [(5_000, 5_001)]
    assert count_scanned_rows(written_dfs[-1]) < 100


def test_interval_join_spreads_skewed_key_across_partitions(spark, monkeypatch):
    monkeypatch.setattr(joins, "TILE_ROWS", 20)
    columns = "join_key int, joined_ts timestamp"
    left, right = (
        make_df(
            [(n, min(n, 1), timestamp_at(n / 100)) for n in range(size)],
            f"{name} int, {columns}",
        )
        for name, size in (("a", 301), ("b", 201))
    )
    pairs = joins.interval_inner_join(left, right, timedelta(seconds=30))
    actual = collect_sorted(pairs, "a", "b", "spark_partition_id()")
    expected = [(0, 0), *[(a, b) for a in range(1, 301) for b in range(1, 201)]]
    assert [row[:2] for row in actual] == expected
    partition_ids = [row[2] for row in actual]
    assert max(map(partition_ids.count, set(partition_ids))) < len(partition_ids) / 3


def test_large_changes_are_stored_compressed_and_cleaned_up_after_each_batch(
    spark, tmp_path, monkeypatch, scratch_tables
):
    def measure_and_deduplicate(batch, delivered):
        stored_sizes.append(measure_stored_bytes(batch))
        return first_deliveries(batch, delivered)

    monkeypatch.setattr(changes, "first_deliveries", measure_and_deduplicate)
    # Synthetic data: 300 changes, each delivered twice, all sharing the same long text.
    row = {"id": 1, "note": "the same words " * 1_000}
    rows = [
        record(seq, "dbserver1.mydb.Team", event("c", None, row, seq, pos=seq // 2))
        for seq in range(600)
    ]
    stored_sizes, tables_before = [], scratch_tables()
    for batch_rows in (rows[:301], rows[301:]):
        data_dir = append_to_table(tmp_path, "change_records", batch_rows)
        result = changes.change_redelivery_removal(
            spark, data_dir, RunOptions(f"{tmp_path}/j")
        )
    assert collect_sorted(result, "seq", "record_value") == [
        (change[0], change[-1]) for change in rows[::2]
    ]
    assert len(stored_sizes) == 2
    assert max(stored_sizes) < 300 * len(row["note"]) / 5
    assert scratch_tables() == tables_before


@pytest.mark.parametrize(
    "job", [topics.topic_replay_from_position, topics.topic_copy_resume]
)
def test_start_offset_filter_is_pushed_down_to_scan(spark, data_dir, monkeypatch, job):
    written_dfs = capture_writes(monkeypatch)
    pushed_filters = " ".join(
        map(get_pushed_filters, [job(spark, data_dir), *written_dfs])
    )
    assert re.search(r"GreaterThanOrEqual\(log_offset,[1-9]", pushed_filters)
