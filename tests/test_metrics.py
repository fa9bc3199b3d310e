from datetime import date, timedelta

import pytest

from rillwork.functions.tags import tag_equals
from rillwork.operators.alerts import AlertRule
from rillwork.operators.panels import Panel, build_time_series_panels
from rillwork.operators.series import TimeRange
from rillwork.plans import dashboards, metric_streams, monitoring
from rillwork.sinks.metric_store import MetricStore
from rillwork.sources.metric_points import validate_lines, get_rejected_lines
from rillwork.streaming.run import RunOptions
from tests.build import (
    timestamp_at,
    make_df,
    append_to_table,
    make_metric_point,
    records,
    collect_sorted,
)

TEN_SECONDS = timedelta(seconds=10)


def test_line_protocol_is_validated_strictly(spark):
    # Synthetic lines, each malformed in one way.
    invalid_lines = [
        *("m f=1", "m  f=1 1", " m f=1 1", "m f=1 1\n\n", "m f=1 1 "),
        *("m,t= f=1 1", "m,t=a=b f=1 1", "m,t f=1 1", ",t=a f=1 1"),
        *(
            "m f=1i5 1",
            "m f=1.5i 1",
            "m f=.5 1",
            "m f=NaN 1",
            "m f=1e999 1",
            "m f=true 1",
        ),
        *('m f="open 1', r'm f="a\" 1', 'm f="a\nb" 1', "m\\ f=1 1", "m f=1, 1"),
        *("m f=9223372036854775808i,f=1 1", "m f=1 9223372036854775808"),
        *(
            "m f\n1\n 1",
            "m f=1\n 1",
            "m f=1 1\r\n",
            "m f=1g=2 1",
            "m f=1,g 1",
            "m  1",
            "m f=1 +1",
        ),
    ]
    valid_lines = [
        "m f=1 1\n",
        "m f=-1E+2 -5",
        f'm f="{"a,b " * 50_000}" 1',
        "m,t=" + "\\ " * 50_000 + " f=1 1",
    ]
    lines_df = make_df(
        records("telegraf", *invalid_lines, *valid_lines, None, "", " \n"),
        "metric_lines",
    )
    statuses = [
        status
        for _, status in collect_sorted(validate_lines(lines_df), "seq", "status")
    ]
    assert (
        statuses
        == ["rejected"] * len(invalid_lines) + ["ok"] * len(valid_lines) + ["blank"] * 3
    )
    assert [
        value
        for _, value in collect_sorted(
            get_rejected_lines(lines_df), "seq", "record_value"
        )
    ] == invalid_lines


def test_metric_store_unescapes_and_keeps_last_write_per_field(spark, tmp_path):
    lines = [
        r'a\ b,z=1,a\,=x\=y\z,z=2,a!=p\\,q n\ 1=9223372036854771712i,s="\"x\", y=\\ \n" -1',
        "m,b=2,a=1 f=1,g=2,f=3 0",
        'm,a=1,b=2 g="now text" 0',
        "é" * 300 + ' f="" 0',
    ]
    append_to_table(tmp_path, "metric_lines", records("telegraf", *lines))
    tags = r"a!=p\\,q,a\,=x\=y\z,z=1"
    day = date(1970, 1, 1)
    assert collect_sorted(metric_streams.metric_store_load(spark, str(tmp_path))) == [
        ("a b", tags, "n 1", -1, date(1969, 12, 31), 9223372036854771712, None, None),
        ("a b", tags, "s", -1, date(1969, 12, 31), None, None, r'"x", y=\ \n'),
        ("m", "a=1,b=2", "f", 0, day, None, 3.0, None),
        ("m", "a=1,b=2", "g", 0, day, None, None, "now text"),
        ("é" * 300, "", "f", 0, day, None, None, ""),
    ]


def test_time_range_query_prunes_partitions_by_measurement_and_day(spark, tmp_path):
    lines = [
        "cpu,host=h,core=0 used=2i 1741046400000001999",
        "cpu used=1 0",
        "mem used=1 1",
    ]
    append_to_table(tmp_path, "metric_lines", records("telegraf", *lines))
    metric_streams.metric_store_load(
        spark, str(tmp_path), RunOptions(str(tmp_path / "job"))
    )
    store = MetricStore(spark, str(tmp_path / "job/metrics"))
    readings_df = store.readings("cpu", TimeRange(timestamp_at(0), timestamp_at(1)))
    assert collect_sorted(readings_df) == [
        make_metric_point(1, 0.000001, 2.0, "h", ("cpu", "used"), core="0")
    ]
    scan = readings_df._jdf.queryExecution().sparkPlan().collectLeaves().head()
    assert scan.selectedPartitions().partitionCount() == 1


def test_panel_aggregations_and_fill_strategies(spark):
    readings = [
        (10, 4.0),
        (19, 1.0),
        (19, 2.0),
        (12, 9.0),
        (19.5, None),
        (30, 5.0),
        (51, 7.0),
    ]
    points_df = make_df(
        [make_metric_point(seq, *sample) for seq, sample in enumerate(readings)],
        "metric_points",
    )
    expected = {
        ("mean", "null"): [None, 4.0, None, 5.0, None, None],
        ("sum", "zero"): [0.0, 16.0, 0.0, 5.0, 0.0, 0.0],
        ("median", "previous"): [None, 3.0, 3.0, 5.0, 5.0, 5.0],
        ("last", "previous"): [None, 2.0, 2.0, 5.0, 5.0, 5.0],
        ("min", "null"): [None, 1.0, None, 5.0, None, None],
        ("max", "null"): [None, 9.0, None, 5.0, None, None],
    }
    panels = [
        Panel(name, "cpu", "usage_user", name, fill=fill) for name, fill in expected
    ]
    panels.append(Panel("empty", "cpu", "usage_user", where=tag_equals("absent", "x")))
    panel_rows = build_time_series_panels(
        points_df, panels, TEN_SECONDS, TimeRange(timestamp_at(5), timestamp_at(50))
    ).collect()
    assert len(panel_rows) == 36
    for (name, _), expected_readings in expected.items():
        assert [
            row.reading for row in panel_rows if row.panel == name
        ] == expected_readings


def test_client_id_matches_literally_and_share_is_null_for_zero_total(spark, tmp_path):
    metric = ("kafka_streams_stream_metrics", "process-rate")
    points = [
        make_metric_point(1, 0, 2.0, metric=metric, **{"client-id": "a.b"}),
        make_metric_point(2, 60, -3.0, metric=metric, **{"client-id": "axb"}),
        make_metric_point(3, 60, 1.0, metric=metric),
    ]
    data_dir = append_to_table(tmp_path, "metric_points", points)
    client_df = dashboards.client_dashboards(
        spark, data_dir, dashboard="streams", client_id="a.b"
    )
    assert collect_sorted(client_df, "bucket_start", "reading") == [
        (timestamp_at(0), 2.0),
        (timestamp_at(60), None),
    ]
    assert dashboards.client_dashboards(spark, data_dir, dashboard="producer").isEmpty()
    shares_df = dashboards.client_current_share(spark, data_dir)
    assert collect_sorted(shares_df, "client_id", "share") == [
        ("", None),
        ("a.b", None),
        ("axb", None),
    ]


def test_gap_fill_spans_long_gaps_and_distinguishes_similar_series(spark, tmp_path):
    points = [
        make_metric_point(1, 0, None, host=None, **{"a b": "c,d"}),
        make_metric_point(2, 10, 2.0, host=None, **{"a b": "c,d"}),
        make_metric_point(3, 90_000, None, host=None, **{"a b": "c,d"}),
        make_metric_point(4, 0, 1.0, host=None),
        make_metric_point(5, 0, 3.0, host=""),
    ]
    filled_df = monitoring.series_gap_fill(
        spark, append_to_table(tmp_path, "metric_points", points)
    )
    actual = collect_sorted(
        filled_df,
        "tag_set",
        "host",
        "bucket_start",
        "fill_null",
        "fill_zero",
        "fill_previous",
    )
    assert actual[:2] == [
        ("", None, timestamp_at(0), 1.0, 1.0, 1.0),
        ("", "", timestamp_at(0), 3.0, 3.0, 3.0),
    ]
    assert {row[0] for row in actual[2:]} == {r"a\ b=c\,d"}
    assert [row[2:] for row in actual[2:]] == [
        (timestamp_at(0), None, 0.0, None),
        (timestamp_at(10), 2.0, 2.0, 2.0),
        *[(timestamp_at(second), None, 0.0, 2.0) for second in range(20, 90_001, 10)],
    ]


def test_alert_averages_bucket_means_and_threshold_is_exclusive(spark, tmp_path):
    readings = [(0, 0.0), (10, 20.0), (11, 20.0), (60, 13.0), (420, None)]
    points = [make_metric_point(seq, *sample) for seq, sample in enumerate(readings)]
    data_dir = append_to_table(tmp_path, "metric_points", points)
    assert [
        row[1:] for row in collect_sorted(monitoring.cpu_alert(spark, data_dir))
    ] == [
        (2, 10.0, "ok"),
        *[(3, 11.0, "alerting")] * 4,
        (1, 13.0, "alerting"),
        *[(0, None, "no_data")] * 2,
    ]
    assert collect_sorted(monitoring.host_alert_transitions(spark, data_dir)) == [
        ("a", timestamp_at(60), "no_data", "ok", 10.0),
        ("a", timestamp_at(120), "ok", "alerting", 11.0),
        ("a", timestamp_at(420), "alerting", "no_data", None),
    ]
    short_lookback_rule = AlertRule(
        "cpu", "usage_user", 19.5, look_back=timedelta(seconds=50)
    )
    evaluations_df = monitoring.cpu_alert(
        spark,
        data_dir,
        short_lookback_rule,
        TimeRange(timestamp_at(0), timestamp_at(60)),
    )
    assert collect_sorted(evaluations_df) == [
        (timestamp_at(60), 1, 20.0, "alerting"),
        (timestamp_at(120), 0, None, "no_data"),
    ]


def test_constant_baseline_value_does_not_breach_learned_threshold(spark, tmp_path):
    seconds = [-3, -2, -1, 0]
    points = [
        make_metric_point(seq, second, 0.1, host=None)
        for seq, second in enumerate(seconds)
    ]
    points += [
        make_metric_point(5, 1, 0.2, host=None),
        make_metric_point(6, -1, 1.0, host="once"),
        make_metric_point(7, 1, 9.0, "once"),
    ]
    result = monitoring.learned_alert_thresholds(
        spark, append_to_table(tmp_path, "metric_points", points)
    )
    assert collect_sorted(result) == [("cpu", "usage_user", None, 3, 0.1, 0.1, 2, 1)]


def test_trend_requires_two_distinct_timestamps(spark, tmp_path):
    series = {
        "rising": [(0, 1e9), (0.5, 1e9 + 1)],
        "flat": [(0, 7), (9, 7)],
        "one": [(0, 1), (0, 2)],
    }
    metric = ("java_lang_memory", "HeapMemoryUsage.used")
    points = [
        make_metric_point(
            0, second, float(reading), metric=metric, jolokia_agent_url=url
        )
        for url, readings in series.items()
        for second, reading in readings
    ]
    result = monitoring.heap_growth_trend(
        spark, append_to_table(tmp_path, "metric_points", points)
    )
    flat, single_timestamp, rising = collect_sorted(
        result, "agent_url", "bytes_per_second", "projected_bytes"
    )
    assert (flat, single_timestamp) == (("flat", 0.0, 7.0), ("one", None, None))
    assert rising[1:] == pytest.approx((2.0, 1e9 + 7201), rel=1e-12)
