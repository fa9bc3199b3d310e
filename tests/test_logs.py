"""All test records are synthetic; values such as "{cut" are intentionally malformed."""

import random
from datetime import date

from rillwork.operators.log_patterns import extract_log_patterns
from rillwork.plans import logs
from rillwork.streaming.run import RunOptions
from tests.build import timestamp_at, make_df, append_to_table, collect_sorted, to_json


def log(second: float, time=None, message="m", **docker) -> tuple:
    return (
        timestamp_at(second),
        "host",
        to_json({"@timestamp": time, "message": message, "docker": docker}),
    )


def test_logs_are_partitioned_by_utc_event_date(spark, tmp_path):
    invalid_timestamps = [
        "2025-02-30T00:00:00Z",
        "2025-03-01T24:00:00Z",
        "2025-03-01 00:00:00Z",
        5,
        "now",
    ]
    rows = [
        *[log(0, "2025-03-04T01:59:59.5+02:00", image="Logstash")] * 2,
        *[log(1, time) for time in invalid_timestamps],
        (timestamp_at(2), "host", "{cut"),
        (timestamp_at(3), "host", None),
        log(4, image="logstash:5"),
    ]
    options = RunOptions(str(tmp_path / "job"))
    stored_df = logs.log_store_load(
        spark, append_to_table(tmp_path, "container_logs", rows), options
    )
    assert collect_sorted(
        stored_df, "log_day", "log_ts", "image", "message", "parse_failed"
    ) == [
        *[(date(2025, 3, 3), timestamp_at(-0.5), "Logstash", "m", False)] * 2,
        *[(date(2025, 3, 4), timestamp_at(1), None, "m", False)]
        * len(invalid_timestamps),
        (date(2025, 3, 4), timestamp_at(2), None, "{cut", True),
    ]
    partitions = {
        partition_dir.name for partition_dir in tmp_path.glob("job/logs/*/log_day=*")
    }
    assert partitions == {"log_day=2025-03-03", "log_day=2025-03-04"}


def test_recent_logs_are_newest_first_with_nulls_last(spark, tmp_path):
    rows = [
        log(-300.001),
        log(-300, name="oldest"),
        log(0),
        log(0, name="b"),
        log(0, name="B", message=None),
        log(0, name="B"),
        log(0, "2025-03-04T00:00:01Z"),
    ]
    data_dir = append_to_table(tmp_path, "container_logs", rows)
    expected = [
        (1, "B", "m"),
        (2, "B", None),
        (3, "b", "m"),
        (4, None, "m"),
        (5, "oldest", "m"),
    ]
    for count in (500, 2):
        recent_df = logs.recent_logs(spark, data_dir, count=count)
        assert (
            collect_sorted(recent_df, "row_no", "container_name", "message")
            == expected[:count]
        )


def test_patterns_are_counted_per_image_ignoring_version(spark, tmp_path):
    rows = [
        *[log(1, message="took 12 ms", image="app:1")] * 2,
        log(5, message="took  7.5 ms\n", image="app:2"),
        log(2, message="took 1 ms"),
        log(3, message=" ", image="app"),
        log(4, message=None, image="app"),
        (timestamp_at(6), "host", "{cut"),
    ]
    assert collect_sorted(
        logs.log_message_patterns(
            spark, append_to_table(tmp_path, "container_logs", rows)
        )
    ) == [
        (None, "took <*> ms", 1, timestamp_at(2), timestamp_at(2), "took 1 ms"),
        ("app", "", 1, timestamp_at(3), timestamp_at(3), " "),
        ("app", "took <*> ms", 3, timestamp_at(1), timestamp_at(5), "took  7.5 ms\n"),
    ]


def test_extracted_patterns_match_source_templates(spark):
    rng = random.Random(1)
    templates = {
        "INFO user {} logged in": 400,
        "INFO cache {} was flushed": 90,
        "WARN disk {} is nearly full": 40,
        "moved {} from {} to the attic": 60,
        "shutting down": 3,
        "ERROR job failed\nat {} in the stack": 30,
        "": 5,
    }

    def render_template(template: str) -> str:
        first_line, _, stack_frame = template.partition("\n")
        text = (
            first_line + f"\n\t{stack_frame}" * rng.randrange(1, 30)
            if stack_frame
            else first_line
        )
        tokens = [
            "".join(rng.choices("abcdefgh12", k=3)) for _ in range(text.count("{}"))
        ]
        return text.format(*tokens)

    rows = [
        ("app", timestamp_at(0), render_template(template))
        for template, count in templates.items()
        for _ in range(count)
    ]
    patterns_df = extract_log_patterns(
        make_df(rows, "image string, log_ts timestamp, message string"), ["image"]
    )
    assert dict(collect_sorted(patterns_df, "pattern", "log_count")) == {
        template.replace("{}", "<*>"): count for template, count in templates.items()
    }
