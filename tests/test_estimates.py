"""Compare sketch estimates with exact values, using groups large enough to trigger compression."""

import bisect
import random

import pytest

from rillwork.plans.changes import capture_delay_percentiles
from rillwork.plans.metric_streams import approx_series_cardinality
from rillwork.plans.monitoring import approx_bucket_median
from tests.build import (
    HOUR,
    timestamp_at,
    event,
    append_to_table,
    make_metric_point,
    record,
    records,
    collect_sorted,
    wrap_in_envelope,
)


def test_approx_median_of_skewed_bucket_across_multiple_files(spark, tmp_path):
    rng = random.Random(8)
    readings = sorted(
        rng.choice([0.0, -1.0, rng.paretovariate(0.5)]) for _ in range(10_000)
    )
    readings += [rng.expovariate(1e-6) for _ in range(30_000)]
    for start in range(0, len(readings), 5000):
        chunk = readings[start : start + 5000]
        append_to_table(
            tmp_path,
            "metric_points",
            [
                make_metric_point(0, 0, reading, rng.choice(["a", None]))
                for reading in chunk
            ],
        )
    edge_cases = [
        make_metric_point(0, -0.000001, 7.0),
        make_metric_point(0, 0, None),
        make_metric_point(0, HOUR, None),
    ]
    small_bucket, large_bucket = collect_sorted(
        approx_bucket_median(
            spark, append_to_table(tmp_path, "metric_points", edge_cases)
        )
    )
    assert small_bucket[2:] == (timestamp_at(-HOUR), 1, 7.0)
    assert large_bucket[2:4] == (timestamp_at(0), len(readings))
    rank = bisect.bisect_left(sorted(readings), large_bucket[4])
    assert rank == pytest.approx(len(readings) / 2, abs=0.01 * len(readings))


def test_cardinalities_ignore_tag_order_duplicates_and_invalid_lines(spark, tmp_path):
    distinct_lines = [f"big,id={n},zone=z{n % 7} f=1 1" for n in range(40_000)]
    same_series = [r"m\ 1,a=x\,y,b=2 f=1 1", r"m\ 1,b=2,a=x\,y,a=other f=1 2"]
    # Synthetic edge cases: a line without tags, a truncated line and a null value.
    ignored_lines = ["bare f=1 1", "big,id=cut f=", None]
    append_to_table(
        tmp_path,
        "metric_lines",
        records(
            "telegraf",
            *distinct_lines,
            *distinct_lines[:5000],
            *same_series,
            *ignored_lines,
        ),
    )
    id_row, zone_row, *low_cardinality_rows = collect_sorted(
        approx_series_cardinality(spark, str(tmp_path))
    )
    expected_cardinality = pytest.approx(40_000, rel=0.05)
    assert id_row == ("big", "id", 45_000, expected_cardinality, expected_cardinality)
    assert zone_row == ("big", "zone", 45_000, 7, expected_cardinality)
    assert low_cardinality_rows == [("m 1", "a", 2, 1, 1), ("m 1", "b", 2, 1, 1)]


def test_delay_percentiles_exclude_snapshots_and_keep_negative_delays(spark, tmp_path):
    delays = random.Random(9).sample(range(-500, 19_500), 20_000)
    valid_events = [event("c", None, {}, 50_000 + delay, ts_sec=50) for delay in delays]
    excluded_events = [
        event("c", None, {}, 10**9, ts_sec=ts_sec) for ts_sec in (0, None, 1.5, "soon")
    ]
    append_to_table(
        tmp_path,
        "change_records",
        records("dbserver1.a", *valid_events, *excluded_events, None),
    )
    negative_delay_record = record(
        0,
        "dbserver1.b",
        wrap_in_envelope(event("d", {}, None, 990, ts_sec="1")),
        second=HOUR,
    )
    other_topic_records = [
        negative_delay_record,
        record(0, "elsewhere", valid_events[0]),
    ]
    large_group, small_group = collect_sorted(
        capture_delay_percentiles(
            spark, append_to_table(tmp_path, "change_records", other_topic_records)
        )
    )
    assert small_group == ("dbserver1.b", timestamp_at(HOUR), 1, -10, -10, -10, -10)
    assert large_group[:4] == ("dbserver1.a", timestamp_at(0), 20_000, 19_499)
    assert large_group[4:] == pytest.approx((9_500, 18_500, 19_300), abs=100)
