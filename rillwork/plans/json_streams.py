"""Continuous queries over plain JSON and numeric topics."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession

from rillwork.functions.casts import strict_cast
from rillwork.functions.json_text import to_compact_json, member_at, parse_object
from rillwork.functions.sql import quoted, struct
from rillwork.functions.tags import tag_value
from rillwork.functions.text import window_start_label
from rillwork.operators.aggregates import integer_stats, window_counts
from rillwork.operators.routing import split_streams
from rillwork.operators.rows import aggregate, derive, derive_once
from rillwork.sinks.batch_log import BatchLog
from rillwork.sources.json_topics import clear_raw_unless_rejected, read_json
from rillwork.sources.metric_points import json_to_points
from rillwork.sources.tables import read_table
from rillwork.sources.topics import subscribe, with_system_columns
from rillwork.streaming.catalog import StreamCatalog
from rillwork.streaming.run import Run, RunOptions

__all__ = [
    "even_number_sum",
    "family_hourly_ages",
    "hero_age_table",
    "hero_derived_streams",
    "hero_json_ingest",
    "hero_window_counts",
    "json_rows_to_points",
    "nested_field_count",
]

HERO_COLUMNS = {"name": "string", "firstname": "string", "age": "bigint"}
HERO_STREAMS = {"family": "name = 'varnoth'", "random_heroes": "name LIKE 'random%'"}


def read_heroes(records: DataFrame) -> DataFrame:
    heroes = read_json(subscribe(records, "heroes"), HERO_COLUMNS, ignore_case=True)
    return with_system_columns(heroes)


def read_numbers(records: DataFrame) -> DataFrame:
    """Parse the `numbers` topic into a 32-bit integer `number` column, dropping invalid records."""
    numbers = derive_once(
        subscribe(records, "numbers"), number=strict_cast("record_value", "int")
    )
    return numbers.where("number IS NOT NULL")


def _start_hero_streams(run: Run, data_dir: str, *stream_names: str) -> BatchLog:
    heroes = read_heroes(run.stream(data_dir, "json_records"))
    streams = split_streams(heroes, {name: HERO_STREAMS[name] for name in stream_names})
    rows = streams.select("stream_name", "seq", "rowtime", "rowkey", *HERO_COLUMNS)
    return run.publish("derive", rows, run.log("streams", ["stream_name"]))


def hero_json_ingest(
    spark: SparkSession, data_dir: str, options: RunOptions | None = None
) -> DataFrame:
    """Ingest the hero topic into a typed table, retaining malformed records and their positions."""
    with Run(spark, "hero_json_ingest", options) as run:
        heroes = clear_raw_unless_rejected(
            read_heroes(run.stream(data_dir, "json_records"))
        )
        table = run.publish("load", heroes, run.checked_log("heroes"))
    return table.read().select("seq", "rowtime", "rowkey", "status", *HERO_COLUMNS)


def hero_derived_streams(
    spark: SparkSession, data_dir: str, options: RunOptions | None = None
) -> DataFrame:
    """Filter the hero topic into two named streams and consume them in a downstream query."""
    with Run(spark, "hero_derived_streams", options) as run:
        streams_log = _start_hero_streams(run, data_dir, *HERO_STREAMS)
        output_log = run.publish(
            "follow", run.follow(streams_log), run.log("delivered")
        )
    return output_log.read()


def hero_age_table(
    spark: SparkSession, data_dir: str, options: RunOptions | None = None
) -> DataFrame:
    """Maintain a queryable table of age statistics per hero name."""
    with Run(spark, "hero_age_table", options) as run:
        named_heroes = read_heroes(run.stream(data_dir, "json_records")).where(
            "name IS NOT NULL"
        )
        age_stats = run.table("ages", ["name"])
        run.start("ages", integer_stats(named_heroes, ["name"], "age"), age_stats.merge)
    return age_stats.read()


def hero_window_counts(
    spark: SparkSession,
    data_dir: str,
    options: RunOptions | None = None,
    window_size: timedelta = timedelta(seconds=20),
    slide: timedelta = timedelta(seconds=20),
) -> DataFrame:
    """Count `random_heroes` records per name and window, and publish the counts as JSON."""
    with Run(spark, "hero_window_counts", options) as run:
        heroes = run.follow(_start_hero_streams(run, data_dir, "random_heroes"))
        counts = window_counts(
            heroes, ["name"], window_size, slide, time="timestamp_millis(rowtime)"
        )
        records = counts.selectExpr(
            "window_start AS record_ts",
            f"{window_start_label('name', 'window_start')} AS record_key",
            f"{to_compact_json(struct({'NAME': 'name', 'COUNT': 'record_count'}))} AS record_value",
        )
        counts_table = run.table("counts", ["record_key"])
        run.start("count", records, counts_table.merge)
    parsed = read_json(
        with_system_columns(counts_table.read()), {"NAME": "string", "COUNT": "bigint"}
    )
    return parsed.selectExpr(
        "NAME AS name", "rowtime", "rowkey", "COUNT AS record_count"
    )


def family_hourly_ages(
    spark: SparkSession, data_dir: str, options: RunOptions | None = None
) -> DataFrame:
    """Maintain hourly age statistics for the `family` stream using two continuous SQL queries."""
    with Run(spark, "family_hourly_ages", options) as run:
        catalog = StreamCatalog(run)
        heroes = subscribe(run.stream(data_dir, "json_records"), "heroes")
        catalog.declare("heroes", heroes, HERO_COLUMNS)
        catalog.create_stream(
            "family", "SELECT * FROM {heroes} WHERE " + HERO_STREAMS["family"]
        )
        age_stats = catalog.create_table(
            "ages",
            ["window_start"],
            """SELECT window.start AS window_start, sum(age) div count(*) AS average,
                count(*) AS record_count, max(age) AS max_age, min(age) AS min_age
            FROM {family} GROUP BY window(timestamp_millis(rowtime), '1 hour')""",
        )
    return age_stats.read()


def nested_field_count(
    spark: SparkSession,
    data_dir: str,
    options: RunOptions | None = None,
    path: str = "subField",
) -> DataFrame:
    """Count records per name where the JSON string `obj` is non-null at the dotted `path`."""
    with Run(spark, "nested_field_count", options) as run:
        records = subscribe(run.stream(data_dir, "json_records"), "nested")
        rows = read_json(records, {"name": "string", "obj": "string"}, ignore_case=True)
        value_expr = member_at(parse_object("obj"), *path.split("."))
        counts = aggregate(
            rows.where("name IS NOT NULL"), ["name"], value_count=f"count({value_expr})"
        )
        counts_table = run.table("counts", ["name"])
        run.start("count", counts, counts_table.merge)
    return counts_table.read()


def even_number_sum(
    spark: SparkSession, data_dir: str, options: RunOptions | None = None
) -> DataFrame:
    """Maintain a running sum of even numbers under a single key, publishing each update."""
    with Run(spark, "even_number_sum", options) as run:
        even_numbers = read_numbers(run.stream(data_dir, "json_records")).where(
            "number % 2 = 0"
        )
        sums_table = run.table("sums", ["sum_key"])
        running_sum = aggregate(
            derive(even_numbers, sum_key="1"), ["sum_key"], total="sum(number)"
        )
        run.start("sum", running_sum, sums_table.merge)
    return sums_table.read()


def json_rows_to_points(
    spark: SparkSession,
    data_dir: str,
    tag_keys: Sequence[str] = ("name", "firstname"),
    name_suffix: str = "_ksql",
) -> DataFrame:
    """Flatten arbitrary JSON into metric points, with `tag_keys` as tags and numbers as fields."""
    records = subscribe(read_table(spark, data_dir, "json_records"), "heroes", "nested")
    return json_to_points(records, tag_keys, name_suffix).selectExpr(
        "seq",
        "field",
        "measurement",
        *[
            f"{tag_value(key, host_column=False)} AS {quoted(f'tag_{key}')}"
            for key in tag_keys
        ],
        "record_ts AS point_ts",
        "reading",
    )
