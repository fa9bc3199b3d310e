"""Test batch logs, table storage and job execution modes."""

import time
from concurrent.futures import ThreadPoolExecutor
from datetime import timedelta

import pyarrow.parquet as pq
import pytest

from rillwork.__main__ import main
from rillwork.plans import discover_jobs
from rillwork.plans.json_streams import even_number_sum, hero_derived_streams
from rillwork.plans.metric_streams import running_measurement_count
from rillwork.sinks.batch_log import BatchLog
from rillwork.sinks.upsert_table import UpsertTable
from rillwork.sources.tables import SCHEMAS, read_table
from rillwork.storage import materialize, scratch_path, temporary_tables
from rillwork.streaming.run import RunOptions
from tests.build import make_df, append_to_table, record, collect_sorted
from tests.compare import assert_same_rows, get_pushed_filters


def test_batch_append_is_atomic_and_idempotent(spark, tmp_path):
    log = BatchLog(spark, str(tmp_path), ["topic"])
    df = make_df([("007", 1)], "topic string, n int")
    with pytest.raises(Exception, match="broken"):
        log.append(
            df.repartition(2).selectExpr("topic", "int(raise_error('broken')) n"), 0
        )
    assert log.batch_ids() == [] and log.read().isEmpty()
    log.append(df, 0)
    log.append(df, 0)
    assert collect_sorted(BatchLog(spark, str(tmp_path), ["topic"]).read()) == [
        ("007", 1)
    ]


def test_schema_evolution_allows_new_fields_and_rejects_type_changes(spark, tmp_path):
    log = BatchLog(spark, str(tmp_path))
    log.add(make_df([({"a": 1},)], "row struct<a: int>"))
    log.add(
        make_df([({"a": 2, "b": 3}, "x")], "row struct<a: int, b: int>, note string")
    )
    reopened_log = BatchLog(spark, str(tmp_path))
    assert collect_sorted(reopened_log.read(), "row.*", "note") == [
        (1, None, None),
        (2, 3, "x"),
    ]
    with pytest.raises(ValueError, match="cannot become"):
        reopened_log.add(make_df([(1,)], "note int"))


def test_snapshots_limit_files_read_and_retain_tombstones(spark, tmp_path):
    table = UpsertTable(spark, str(tmp_path), ["key"], order="seq", snapshot_every=2)
    table.load(make_df([(None, "loaded"), ("a", "loaded")], "key string, value string"))
    batches = [
        [("a", None, 5, True), ("b", "first", 6, False)],
        [("b", "second", 8, False), ("b", "older", 7, False)],
        [("a", "older than its delete", 4, False), ("c", "third", 9, False)],
    ]
    for batch_id, rows in enumerate(batches):
        table.merge(
            make_df(rows, "key string, value string, seq long, is_deleted boolean"),
            batch_id,
        )
    assert collect_sorted(table.read(), "key", "value") == [
        (None, "loaded"),
        ("b", "second"),
        ("c", "third"),
    ]
    assert collect_sorted(table.read_before(1), "value") == [("first",), ("loaded",)]
    scanned_dirs = {
        "/".join(path.split("/")[-3:-1]) for path in table.read().inputFiles()
    }
    assert scanned_dirs == {"snapshots/batch_id=1", "changes/batch_id=2"}


def test_scratch_paths_are_unique_and_under_checkpoint_dir(spark):
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    assert scratch_path(spark, "a").startswith(checkpoint_dir)
    assert scratch_path(spark, "a") != scratch_path(spark, "a")


def test_temporary_tables_drops_only_tables_created_in_scope(spark, scratch_tables):
    existing_df = materialize(spark.range(3))
    tables_before = scratch_tables()
    with temporary_tables(spark) as retain_outer:
        with temporary_tables(spark) as retain_inner:
            inner_df = retain_inner(materialize(existing_df))
        result = retain_outer(inner_df)
    assert len(scratch_tables() - tables_before) == 1
    assert collect_sorted(result) == collect_sorted(existing_df) == [(0,), (1,), (2,)]


def test_reads_table_partitioned_by_topic(spark, data_dir, tmp_path):
    records_df = read_table(spark, data_dir, "json_records")
    records_df.write.partitionBy("topic").parquet(f"{tmp_path}/json_records.parquet")
    assert_same_rows(read_table(spark, str(tmp_path), "json_records"), records_df)
    assert_same_rows(
        even_number_sum(spark, str(tmp_path)), even_number_sum(spark, data_dir)
    )


@pytest.mark.parametrize(
    ("name", "pushed", "unread"),
    [
        ("change_field_diff", "StringStartsWith(topic,dbserver1.)", "record_key"),
        ("json_rows_to_points", "In(topic, [heroes,nested])", "log_offset"),
        ("cpu_alert", "EqualTo(measurement,cpu)", "tags"),
        ("cpu_dashboard", "GreaterThanOrEqual(point_ts", "host"),
    ],
)
def test_predicate_pushdown_and_column_pruning(spark, data_dir, name, pushed, unread):
    plan = discover_jobs()[name](spark, data_dir)._jdf.queryExecution().sparkPlan()
    scan_metadata = plan.collectLeaves().last().metadata()
    assert pushed in scan_metadata.apply("PushedFilters")
    assert unread not in scan_metadata.apply("ReadSchema")


def test_small_single_file_is_parallelized_and_keeps_predicate_pushdown(
    spark, data_root
):
    records_df = read_table(spark, str(data_root / "sf0.1"), "json_records").where(
        "topic = 'heroes'"
    )
    assert len(set(collect_sorted(records_df, "spark_partition_id()"))) > 1
    assert "EqualTo(topic,heroes)" in get_pushed_filters(records_df)


def test_files_per_batch_splits_input_into_micro_batches(spark, tmp_path):
    for seq in range(3):
        append_to_table(tmp_path, "metric_lines", [record(seq, "t", "cpu x")])
        time.sleep(0.02)
    options = RunOptions(str(tmp_path / "job"), files_per_batch=1)
    result = running_measurement_count(spark, str(tmp_path), options)
    assert collect_sorted(result) == [(0, "cpu", 1), (1, "cpu", 2), (2, "cpu", 3)]
    assert BatchLog(spark, str(tmp_path / "job/changelog")).batch_ids() == [0, 1, 2]


def test_chained_queries_keep_running_as_files_arrive(spark, tmp_path):
    (tmp_path / "json_records.parquet").mkdir()
    options = RunOptions(str(tmp_path / "job"), every=timedelta(milliseconds=100))
    output_log = BatchLog(spark, str(tmp_path / "job/delivered"))

    def wait_for(condition) -> None:
        deadline = time.monotonic() + 120
        while not condition():
            assert not future.done() or future.result() is None
            assert time.monotonic() < deadline
            time.sleep(0.1)

    with ThreadPoolExecutor(1) as pool:
        future = pool.submit(hero_derived_streams, spark, str(tmp_path), options)
        try:
            wait_for(lambda: len(spark.streams.active) == 2)
            for seq, name in enumerate(["varnoth", "random"]):
                append_to_table(
                    tmp_path / "draft",
                    "json_records",
                    [record(seq, "heroes", {"name": name})],
                )
                file = f"json_records.parquet/part-{seq:03}.parquet"
                (tmp_path / file).hardlink_to(tmp_path / "draft" / file)
                wait_for(
                    lambda expected_batches=seq + 1: len(output_log.batch_ids())
                    == expected_batches
                )
            for query in spark.streams.active:
                query.processAllAvailable()
        finally:
            for query in spark.streams.active:
                query.stop()
    assert collect_sorted(future.result(), "seq", "stream_name") == [
        (0, "family"),
        (1, "random_heroes"),
    ]


@pytest.fixture(scope="module")
def empty_dir(data_dir, tmp_path_factory) -> str:
    base_dir = tmp_path_factory.mktemp("empty")
    for table in SCHEMAS:
        if table.startswith("db_"):
            append_to_table(base_dir, table, [])
        (base_dir / f"{table}.parquet").mkdir(exist_ok=True)
    return append_to_table(
        base_dir, "avro_schemas", pq.read_table(f"{data_dir}/avro_schemas.parquet")
    )


@pytest.mark.parametrize("name", discover_jobs())
def test_job_returns_no_rows_for_empty_input(spark, empty_dir, name):
    assert discover_jobs()[name](spark, empty_dir).collect() == []


def test_cli_writes_job_output(spark, data_dir, tmp_path, monkeypatch, capsys):
    monkeypatch.setattr("rillwork.__main__.cluster_session", lambda name: spark)
    main(
        [
            "even_number_sum",
            data_dir,
            "--folder",
            f"{tmp_path}/job",
            "--output",
            f"{tmp_path}/out",
        ]
    )
    assert pq.read_table(tmp_path / "out").column_names == ["sum_key", "total"]
    with pytest.raises(SystemExit):
        main(["cpu_alert", data_dir, "--final"])
    assert "plain query" in capsys.readouterr().err
