"""All test records are synthetic; values such as "{cut" are intentionally malformed."""

import json
from datetime import timedelta

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import Observation
from pyspark.sql.functions import pandas_udf

from rillwork.functions.text import first_word, utf16_length
from rillwork.operators.keyed import compact_records
from rillwork.operators.routing import route_records, observe_metrics
from rillwork.plans import metric_streams, topics, user_logic
from rillwork.plans.archives import change_archive_json
from rillwork.sinks.upsert_table import UpsertTable
from rillwork.sources import kafka
from rillwork.sources.tables import read_table
from rillwork.sources.topics import (
    OffsetTrackingReader,
    replay_from_offsets,
    resolve_start_offsets,
)
from rillwork.streaming.archive import create_json_log
from rillwork.streaming.landing import start_landing
from rillwork.streaming.run import Run, RunOptions
from rillwork.streaming.timers import TimerLogic
from tests.build import (
    HOUR,
    timestamp_at,
    evaluate,
    make_df,
    append_to_table,
    record,
    records,
    collect_sorted,
)
from tests.compare import assert_same_rows


def test_first_word_and_utf16_length(spark):
    values = ["cpu,a b", "a b,c", " x", "", "🦊é\n"]
    assert evaluate(first_word("value"), values) == ["cpu", "a", "", "", "🦊é\n"]
    assert evaluate(utf16_length("value"), values) == [7, 5, 2, 0, 4]


def test_routes_to_first_matching_branch_and_observes_all_records(spark):
    lengths_df = make_df([(n,) for n in (3, 5, 15, 7, 0)], "n int")
    observation = Observation()
    routed_df = route_records(
        observe_metrics(lengths_df, observation, longest="max(n)"),
        {"3": "n % 3 = 0", "5": "n % 5 = 0"},
    )
    assert sorted(routed_df.collect()) == [(0, "3"), (3, "3"), (5, "5"), (15, "3")]
    assert observation.get == {"record_count": 5, "longest": 15}


def test_replay_starts_from_earliest_latest_or_explicit_offsets(spark):
    initial_rows = [
        record(1, "t", "a"),
        record(2, "t", "b", partition=1),
        record(4, "t", "c"),
    ]
    initial_df = make_df(initial_rows, "json_records")
    current_df = make_df(
        [*initial_rows, record(5, "t", "d"), record(6, "t", "e", partition=2)],
        "json_records",
    )
    offsets_df = make_df(
        [("t", 0, 3), ("t", 1, 9)],
        "topic string, partition_no int, start_offset bigint",
    )
    assert (
        replay_from_offsets(
            current_df, resolve_start_offsets(initial_df, "earliest")
        ).count()
        == 5
    )
    assert collect_sorted(
        replay_from_offsets(current_df, resolve_start_offsets(initial_df, "latest")),
        "seq",
    ) == [(5,), (6,)]
    assert collect_sorted(
        replay_from_offsets(current_df, resolve_start_offsets(initial_df, offsets_df)),
        "seq",
    ) == [(4,), (5,), (6,)]


def test_offset_tracking_reader_copies_exactly_once_after_failure(spark, monkeypatch):
    run = Run(spark, "copy")
    output_log = run.log("copy", ["topic"])
    rows = records("t", "a", None, "", "a")
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(UpsertTable, "merge", lambda *_: 1 / 0)
        OffsetTrackingReader(run, "r", output_log).consume(
            make_df(rows[:2], "json_records")
        )
    assert OffsetTrackingReader(run, "r", output_log).consume(
        make_df(rows, "json_records")
    )
    assert not OffsetTrackingReader(run, "r", output_log).consume(
        make_df(rows, "json_records")
    )
    assert collect_sorted(output_log.read()) == rows


def test_compaction_keeps_latest_record_per_key_and_is_idempotent(spark):
    key_value_pairs = [
        ("a", "old"),
        ("a", "{cut"),
        ("b", "x"),
        ("b", None),
        (None, "unkeyed"),
    ]
    key_value_pairs.append(("c", '{"schema":null,"payload":null}'))
    rows = [
        record(seq, "t", value, key) for seq, (key, value) in enumerate(key_value_pairs)
    ]
    compacted_df = compact_records(make_df(rows, "change_records"))
    assert collect_sorted(compacted_df, "log_offset", "is_tombstone") == [
        (1, False),
        (3, True),
        (5, True),
    ]
    assert_same_rows(compact_records(compacted_df), compacted_df)
    assert collect_sorted(
        compact_records(compacted_df, keep_tombstones=False), "log_offset"
    ) == [(1,)]


def test_json_archive_round_trips_all_records_in_offset_order(
    spark, data_dir, tmp_path
):
    options = RunOptions(str(tmp_path))
    change_archive_json(spark, data_dir, options, pattern=".*")
    archived_df = create_json_log(Run(spark, "", options)).read()
    assert_same_rows(archived_df, read_table(spark, data_dir, "change_records"))
    partition_dirs = list(tmp_path.glob("archive/batch_id=0/topic=*/partition_no=*"))
    assert partition_dirs
    for partition_dir in partition_dirs:
        lines = [
            line
            for file in sorted(partition_dir.glob("*.json"))
            for line in file.open()
        ]
        offsets = [json.loads(line)["log_offset"] for line in lines]
        assert offsets == sorted(offsets)


def test_compacted_log_is_written_in_offset_order(spark, data_dir, tmp_path):
    topics.topic_compaction(spark, data_dir, RunOptions(str(tmp_path)))
    files = list(tmp_path.glob("compacted/*/topic=*/partition_no=*/*.parquet"))
    assert files
    for file in files:
        offsets = pq.ParquetFile(file).read()["log_offset"].to_pylist()
        assert offsets == sorted(offsets)


def test_lateness_is_tracked_per_partition_across_restarts(spark, tmp_path):
    def run_job(*rows) -> list:
        data_dir = append_to_table(tmp_path, "entity_records", list(rows))
        result = topics.late_record_split(
            spark, data_dir, RunOptions(str(tmp_path / "job"))
        )
        return [
            row[1:] for row in collect_sorted(result, "seq", "lateness_ms", "status")
        ]

    run_job(record(1, "Team", None, second=4 * HOUR))
    seconds = [4 * HOUR, 4 * HOUR - 0.0005, 0, -0.000001]
    second_batch = [
        record(seq, "Team", None, second=s) for seq, s in enumerate(seconds, start=2)
    ]
    assert run_job(
        *second_batch, record(6, "Team", None, second=-HOUR, partition=1)
    ) == [
        (0, "on_time"),
        (0, "on_time"),
        (0, "late"),
        (14_400_000, "late"),
        (14_400_000, "dropped"),
        (0, "on_time"),
    ]
    assert len(list(tmp_path.glob("job/records/batch_id=1/outcome=*"))) == 2
    with pytest.raises(
        StreamingQueryException, match="must arrive in the order of seq"
    ):
        run_job(record(0, "Team", None))


def test_processing_time_windows_ignore_event_time(spark, tmp_path):
    lines = [
        ("cpu,a", -(10**9)),
        ("cpu b", 10**9),
        ("", 0),
        (" x", 0),
        ("CPU", 0),
        (None, 0),
    ]
    rows = [
        record(seq, "t", line, second=second)
        for seq, (line, second) in enumerate(lines)
    ]
    counts_df = metric_streams.processing_time_counts(
        spark, append_to_table(tmp_path, "metric_lines", rows)
    )
    assert collect_sorted(counts_df, "word", "record_count") == [
        ("", 2),
        ("CPU", 1),
        ("cpu", 2),
    ]
    assert len(set(collect_sorted(counts_df, "window_start"))) == 1


def test_flush_batch_is_not_split_by_restart(spark, tmp_path):
    flushed_batches = []

    def run_job(*seconds, first_seq, final=False) -> list:
        rows = [
            record(seq, "t", f"v{seq}", second=s)
            for seq, s in enumerate(seconds, first_seq)
        ]
        report_df = metric_streams.periodic_flush_batches(
            spark,
            append_to_table(tmp_path, "metric_lines", rows),
            RunOptions(str(tmp_path / "job"), final=final),
            sink=lambda batch_df, _: flushed_batches.append(
                [v for (v,) in collect_sorted(batch_df, "record_value")]
            ),
        )
        return collect_sorted(report_df, "flush_ts", "batch_size")

    assert run_job(0, 9.999, first_seq=1) == []
    assert run_job(-500, 10, 3, first_seq=3, final=True) == [
        (timestamp_at(10), 3),
        (timestamp_at(20), 2),
    ]
    assert flushed_batches == [["v1", "v2", "v3"], ["v4", "v5"]]


def test_timers_fire_on_event_time_and_late_records_update_results(spark, tmp_path):
    def run_job(*seconds, final=False) -> list:
        rows = [record(0, "t", None, "host", second) for second in seconds]
        options = RunOptions(str(tmp_path / "job"), final=final)
        fired_df = user_logic.user_timer_processor(
            spark, append_to_table(tmp_path, "metric_lines", rows), options
        )
        return collect_sorted(fired_df, "first_ts", "fired_ts", "record_count")

    assert run_job(0, 60) == []
    assert run_job(120.001, 300) == [
        (timestamp_at(0), timestamp_at(120), 2),
        (timestamp_at(120.001), timestamp_at(180.001), 1),
    ]
    assert run_job(90) == [(timestamp_at(0), timestamp_at(180.001), 4)]
    assert run_job(360, final=True) == [
        (timestamp_at(0), timestamp_at(180.001), 4),
        (timestamp_at(300), timestamp_at(420), 2),
    ]


def test_timer_processor_accepts_custom_record_and_timer_logic(spark, tmp_path):
    uppercase_udf = pandas_udf(lambda values: values.str.upper(), "string")
    last_message_logic = TimerLogic(
        timeout=timedelta(seconds=5),
        on_record={"said": uppercase_udf("record_value")},
        merge={"said": "max_by(said, first_ts)"},
        on_timer=lambda df: df.where("said <> 'BYE'").select(
            "host", "fired_ts", "said"
        ),
    )
    messages = [(8, "disk full"), (4, "hello"), (20, "hello"), (21, "bye")]
    rows = [
        record(seq, "t", text, "a", second)
        for seq, (second, text) in enumerate(messages)
    ]
    data_dir = append_to_table(tmp_path, "metric_lines", rows)
    fired_df = user_logic.user_timer_processor(
        spark, data_dir, logic=last_message_logic
    )
    assert collect_sorted(fired_df) == [("a", timestamp_at(13), "DISK FULL")]


def test_landing_assigns_sequence_numbers_to_stream_records(spark, tmp_path):
    source_dir = tmp_path / "source"
    data_dir = str(tmp_path / "landed")
    first_batch = [
        record(n, "t", "a", second=n % 97, partition=n % 3) for n in range(9000)
    ]
    for rows in (first_batch, [record(9000, "t", "b", second=-5)]):
        with Run(spark, "landing", RunOptions(str(tmp_path / "landing"))) as run:
            stream_df = run.stream(
                append_to_table(source_dir, "metric_lines", rows), "metric_lines"
            ).drop("seq")
            start_landing(run, stream_df, data_dir, "metric_lines")
        options = RunOptions(str(tmp_path / "job"))
        counts_df = metric_streams.running_measurement_count(spark, data_dir, options)
    assert collect_sorted(counts_df) == [
        *[(n, "a", n) for n in range(1, 9001)],
        (9001, "b", 1),
    ]
    landed_df = read_table(spark, data_dir, "metric_lines")
    offsets_by_seq = [
        (p, offset)
        for p, _, offset in collect_sorted(
            landed_df, "partition_no", "seq", "log_offset"
        )
    ]
    assert offsets_by_seq == collect_sorted(landed_df, "partition_no", "log_offset")


def test_records_round_trip_through_kafka_schema(spark):
    for key_type in ("int", "bigint"):
        rows = [("t", -2, "é"), ("t", 7, None), ("t", None, "")]
        input_df = make_df(
            rows, f"topic string, record_key {key_type}, record_value string"
        )
        serialized_df = kafka.to_kafka_rows(input_df)
        key_size_bytes = 4 if key_type == "int" else 8
        assert ((-2).to_bytes(key_size_bytes, signed=True),) in collect_sorted(
            serialized_df, "key"
        )
        consumed_df = serialized_df.selectExpr(
            "*", "0 partition", "1L offset", "now() timestamp"
        )
        assert_same_rows(
            kafka.from_kafka_rows(consumed_df, key_type).select(input_df.columns),
            input_df,
        )

    assert kafka.reader_options("h:1", ["a.b"], "c.*", {"a.b": {0: 5}}) == {
        "kafka.bootstrap.servers": "h:1",
        "startingOffsets": '{"a.b": {"0": 5}}',
        "subscribePattern": r"\Qa.b\E|(?:c.*)",
    }


def test_fan_out_preserves_record_keys_and_reports_flushes(spark, tmp_path):
    lines = [
        record(1, "t", "abc", "a"),
        record(2, "t", "abcde"),
        record(3, "t", "x", "b", 0, 1),
    ]
    options = RunOptions(str(tmp_path / "job"))
    metric_streams.metric_topic_fan_out(
        spark, append_to_table(tmp_path, "metric_lines", lines), options
    )
    run = Run(spark, "", options)
    published_rows = collect_sorted(
        run.log("topics", ["topic"]).read(), "seq", "record_key"
    )
    assert published_rows == [(1, "a")] * 2 + [(2, None)] * 2 + [(3, "b")] * 2
    flushes = collect_sorted(
        run.log("flushes").read(), "partition_no", "batch_size", "last_offset"
    )
    assert flushes == [(0, 2, 2), (1, 1, 3)]
