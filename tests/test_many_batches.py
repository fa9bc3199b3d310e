"""Test stateful jobs over many micro-batches, with synthetic event times often on boundaries."""

import os
import random

import pyarrow.parquet as pq
import pytest

from rillwork.plans import discover_jobs
from rillwork.sinks import tiered_log
from rillwork.sources.tables import SCHEMAS
from rillwork.streaming.landing import start_landing
from rillwork.streaming.run import Run, RunOptions
from tests.build import HOUR, append_to_table, record
from tests.compare import assert_same_rows, run_sql, load_reference_sql
from tests.test_resume import STATIC_TABLES

TOPICS = ["Member", "Address", "Team"]
DELAYS = [0, 0, 0, 10, 30, 50, 60, 80, 4 * HOUR - 50, 4 * HOUR, 4 * HOUR + 10, 5 * HOUR]


@pytest.fixture(scope="module")
def stream_dir(spark, tmp_path_factory) -> str:
    base_dir = tmp_path_factory.mktemp("stream")
    rng = random.Random(5)
    entities, lines, arrival_time = [], [], 0
    for seq in range(600):
        arrival_time += (
            4 * HOUR if seq % 110 == 0 else rng.choice([0, 0, 10, 10, 20, 50])
        )
        event_time = arrival_time - rng.choice(DELAYS)
        fields = {"age": rng.choice([18, 19, 40]), "teamId": rng.choice([1, 2, None])}
        value = rng.choice(
            [None, "{cut", *[fields | {"country": "USA", "name": str(seq)}] * 8]
        )
        key = rng.choice([1, 1, 2, 3, None])
        entities.append(
            record(seq, TOPICS[seq % 3], value, key, event_time, partition=seq % 2)
        )
        lines.append(
            record(
                seq, "telegraf", None, rng.choice(["a", "b", None]), event_time, seq % 2
            )
        )
    for table, rows in (("entity_records", entities), ("metric_lines", lines)):
        for start, end in ((0, 150), (150, 300), (300, 300), (300, 450), (450, 600)):
            append_to_table(base_dir, table, rows[start:end])
    for mtime, file in enumerate(sorted(base_dir.glob("*/*.parquet"))):
        os.utime(file, (mtime, mtime))
    return str(base_dir)


def run_one_file_per_batch(
    side_by_side, test_func, input_dir: str, snapshot_every: int
) -> dict:
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(tiered_log, "SNAPSHOT_EVERY", snapshot_every)
        options = RunOptions(files_per_batch=1)
        return side_by_side(
            test_func,
            lambda spark, name: discover_jobs()[name](spark, input_dir, options),
        )


@pytest.fixture(scope="module")
def on_the_stream(side_by_side, stream_dir):
    test_func = test_batches_and_snapshots_do_not_change_the_result
    return run_one_file_per_batch(side_by_side, test_func, stream_dir, snapshot_every=2)


@pytest.mark.parametrize(
    "name",
    [
        "live_team_headcount",
        "member_address_team_join",
        "member_profile_table",
        "periodic_flush_batches",
        "user_timer_processor",
    ],
)
def test_batches_and_snapshots_do_not_change_the_result(
    stream_dir, on_the_stream, name
):
    result = on_the_stream[name].result()
    expected = run_sql(load_reference_sql(name), stream_dir)
    assert expected.num_rows > 0
    assert_same_rows(result, expected)


@pytest.fixture(scope="module")
def interleaved_dir(data_dir, tmp_path_factory) -> str:
    """Copy the input tables, splitting each non-static table round-robin into two files."""
    base_dir = tmp_path_factory.mktemp("interleaved")
    for name in SCHEMAS:
        table = pq.read_table(f"{data_dir}/{name}.parquet")
        for part in [table] if name in STATIC_TABLES else [table[::2], table[1::2]]:
            append_to_table(base_dir, name, part)
    return str(base_dir)


@pytest.fixture(scope="module")
def on_interleaved_files(side_by_side, interleaved_dir):
    test_func = test_small_batches_of_interleaved_files
    return run_one_file_per_batch(
        side_by_side, test_func, interleaved_dir, snapshot_every=1
    )


@pytest.mark.parametrize(
    "name",
    [
        "change_archive_avro",
        "change_archive_json",
        "change_redelivery_removal",
        "continuous_sql_tables",
        "late_record_split",
        "member_address_team_join",
        "member_address_window_join",
        "member_team_enrichment",
        "member_team_outer_join",
        "periodic_flush_batches",
        "routed_action_join",
        "running_measurement_count",
    ],
)
def test_small_batches_of_interleaved_files(
    spark, data_dir, on_interleaved_files, name
):
    job = discover_jobs()[name]
    sql = load_reference_sql(name)
    result = on_interleaved_files[name].result()
    assert_same_rows(result, run_sql(sql, data_dir) if sql else job(spark, data_dir))


def test_small_batches_of_landing_table(spark, data_dir, tmp_path):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    with Run(session, "landing") as run:
        start_landing(
            run, run.stream(data_dir, "metric_lines"), str(tmp_path), "metric_lines"
        )
    job = discover_jobs()["running_measurement_count"]
    options = RunOptions(f"{tmp_path}/job", None, 3)
    assert_same_rows(job(spark, str(tmp_path), options), job(spark, str(tmp_path)))
    assert Run(spark, "", options).log("changelog").batch_ids() == [0, 1, 2]
