"""Compare each job with its reference SQL, or with exact values if the job is approximate."""

import bisect
import math
import time

import pytest
from pyspark.sql.streaming import DataStreamWriter

from rillwork.plans import (
    discover_jobs,
    changes_sql,
    entities_sql,
    logs_sql,
    metric_streams_sql,
    monitoring_sql,
)
from tests.build import collect_sorted
from tests.compare import (
    assert_same_rows,
    get_physical_plan,
    run_sql,
    sorted_rows,
    load_reference_sql,
    capture_writes,
)

JOBS = discover_jobs()
PYTHON_UDF_JOBS = {"user_value_mapper", "user_ordered_reducer"}


@pytest.mark.parametrize("name", [name for name in JOBS if load_reference_sql(name)])
def test_job_matches_reference_sql_and_avoids_expensive_operators(
    spark, data_dir, monkeypatch, name
):
    written_dfs = capture_writes(monkeypatch)
    queries = []
    original_start = DataStreamWriter.start

    def start_and_capture(writer, **options):
        queries.append(original_start(writer, **options))
        return queries[-1]

    monkeypatch.setattr(DataStreamWriter, "start", start_and_capture)
    result = JOBS[name](spark, data_dir)
    expected = run_sql(load_reference_sql(name), data_dir)
    assert expected.num_rows > 0
    assert_same_rows(result, expected)

    streaming_plans = [query._jsq.explainInternal(False) for query in queries]
    plan = "\n".join(
        [*streaming_plans, *map(get_physical_plan, [*written_dfs, result])]
    )
    assert data_dir in plan
    for forbidden_operator in (
        "CartesianProduct",
        "BroadcastNestedLoopJoin",
        "BatchEvalPython",
    ):
        assert forbidden_operator not in plan
    assert name in PYTHON_UDF_JOBS or "Arrow" not in plan


def _pair_rows_by_key(result, exact, key_length: int):
    exact_by_key = {row[:key_length]: row[key_length:] for row in sorted_rows(exact)}
    actual_by_key = {
        row[:key_length]: row[key_length:] for row in sorted_rows(result.toArrow())
    }
    assert actual_by_key and actual_by_key.keys() == exact_by_key.keys()
    return [(actual_by_key[key], exact_by_key[key]) for key in actual_by_key]


def test_median_rank_error_is_within_one_percent(spark, data_dir):
    exact = run_sql(monitoring_sql.HOURLY_READINGS, data_dir)
    result = JOBS["approx_bucket_median"](spark, data_dir)
    for (count, median), (readings,) in _pair_rows_by_key(result, exact, 3):
        count_below = bisect.bisect_left(readings, median)
        count_above = count - bisect.bisect_right(readings, median)
        assert count == len(readings)
        assert max(count_below, count_above) <= math.ceil(0.51 * count)


def test_cardinalities_are_within_five_percent(spark, data_dir):
    exact = run_sql(metric_streams_sql.SERIES_CARDINALITY, data_dir)
    result = JOBS["approx_series_cardinality"](spark, data_dir)
    for (line_count, *estimates), (
        exact_line_count,
        *exact_counts,
    ) in _pair_rows_by_key(result, exact, 2):
        assert line_count == exact_line_count
        assert estimates == pytest.approx(exact_counts, rel=0.05, abs=2)


def test_delay_percentiles_are_observed_values_within_rank_tolerance(spark, data_dir):
    exact = run_sql(changes_sql.CAPTURE_DELAYS, data_dir)
    result = JOBS["capture_delay_percentiles"](spark, data_dir)
    for (count, max_delay, *percentiles), (delays,) in _pair_rows_by_key(
        result, exact, 2
    ):
        assert (count, max_delay) == (len(delays), delays[-1])
        for quantile, value in zip((0.5, 0.95, 0.99), percentiles):
            ranks = [
                rank for rank, delay in enumerate(delays, start=1) if delay == value
            ]
            assert (
                min(abs(rank - quantile * count) for rank in ranks) <= 0.005 * count + 1
            )


def test_rekeying_preserves_order_and_assigns_one_partition_per_key(spark, data_dir):
    result = JOBS["members_rekeyed_by_team"](spark, data_dir)
    expected = run_sql(entities_sql.MEMBER_POSITIONS_BY_TEAM, data_dir)
    assert_same_rows(result.drop("out_partition"), expected)
    key_partitions = set(
        collect_sorted(result.where("rowkey IS NOT NULL"), "rowkey", "out_partition")
    )
    assert len(key_partitions) == len({key for key, _ in key_partitions})
    assert {partition for _, partition in key_partitions} == {0, 1, 2, 3}


def test_processing_time_windows_count_all_lines_at_wall_clock_time(spark, data_dir):
    started_at = time.time()
    result = JOBS["processing_time_counts"](spark, data_dir)
    totals_df = result.groupBy("word").sum("record_count").toDF("word", "record_count")
    assert_same_rows(totals_df, run_sql(metric_streams_sql.WORD_COUNTS, data_dir))
    for start, end in set(
        collect_sorted(result, "double(window_start)", "double(window_end)")
    ):
        assert start % 10 == 0 and end == start + 10
        assert started_at < end and start <= time.time()


def test_log_patterns_cover_every_message_with_few_patterns(spark, data_dir):
    result = JOBS["log_message_patterns"](spark, data_dir)
    totals_df = result.groupBy("image").sum("log_count").toDF("image", "log_count")
    assert_same_rows(totals_df, run_sql(logs_sql.MESSAGE_COUNTS, data_dir))
    assert 5 <= len(set(collect_sorted(result, "pattern"))) <= 30
