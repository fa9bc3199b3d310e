"""Test that streaming results are consistent across batch boundaries, restarts and batch replays."""

import pyarrow.parquet as pq
import pytest
from pyspark.sql import SparkSession

from rillwork.plans import discover_jobs
from rillwork.session import CLUSTER_SPARK_CONF
from rillwork.sources.tables import SCHEMAS
from rillwork.streaming.run import Run, RunOptions
from tests.build import append_to_table
from tests.compare import assert_same_rows, run_sql, load_reference_sql

STATIC_TABLES = ("avro_schemas", "db_members", "db_addresses", "db_teams")


def append_next_third(data_dir: str, landing_dir, chunk_index: int) -> str:
    """Append the next third of each non-static table, in arrival order."""
    for name in SCHEMAS:
        table = pq.read_table(f"{data_dir}/{name}.parquet")
        if name not in STATIC_TABLES:
            chunk_size = -(-table.num_rows // 3)
            append_to_table(
                landing_dir,
                name,
                table.sort_by(table.column_names[0]).slice(
                    chunk_index * chunk_size, chunk_size
                ),
            )
        elif chunk_index == 0:
            append_to_table(landing_dir, name, table)
    return str(landing_dir)


def inject_failure_before_commit(patch, failing_sessions: set[SparkSession]) -> None:
    """Make queries in the given sessions fail after processing a batch but before committing it."""
    original_start = Run.start

    def start_with_failure(run, name, stream, handler, **options):
        def handle_and_fail(batch_df, batch_id):
            handler(batch_df, batch_id)
            raise RuntimeError("lost before the commit")

        original_start(
            run,
            name,
            stream,
            handle_and_fail if run.spark in failing_sessions else handler,
            **options,
        )

    patch.setattr(Run, "start", start_with_failure)


@pytest.mark.parametrize("name", ["topic_copy_resume"])
def test_polling_jobs_resume_as_input_grows(spark, data_dir, tmp_path, name):
    for chunk_index in range(3):
        options = RunOptions(str(tmp_path / "job"), final=chunk_index == 2)
        result = discover_jobs()[name](
            spark,
            append_next_third(data_dir, tmp_path / "landed", chunk_index),
            options,
        )
    assert_same_rows(result, run_sql(load_reference_sql(name), data_dir))


@pytest.mark.parametrize("name", ["entity_json_publish"])
def test_publishing_to_topics_is_idempotent(spark, data_dir, tmp_path, name):
    options = RunOptions(str(tmp_path))
    for _ in range(2):
        discover_jobs()[name](spark, data_dir, options)
    stored_df = Run(spark, name, options).log("topics", ["topic"]).read()
    assert stored_df.count() == run_sql(load_reference_sql(name), data_dir).num_rows


def test_stored_headcount_is_complete_after_every_batch(spark, data_dir, tmp_path):
    name = "live_team_headcount"
    options = RunOptions(str(tmp_path / "job"))
    for chunk_index in range(2):
        landing_dir = append_next_third(data_dir, tmp_path / "landed", chunk_index)
        discover_jobs()[name](spark, landing_dir, options)
        stored_df = Run(spark, name, options).table("teams", ["team_id"]).read()
        assert_same_rows(stored_df, run_sql(load_reference_sql(name), landing_dir))


def test_rocksdb_state_is_restored_on_restart(spark, data_dir, tmp_path):
    session = spark.newSession()
    options = RunOptions(str(tmp_path / "job"))
    for key, value in CLUSTER_SPARK_CONF.items():
        session.conf.set(key, value)
    for chunk_index in range(3):
        landing_dir = append_next_third(data_dir, tmp_path / "landed", chunk_index)
        result = discover_jobs()["hero_age_table"](session, landing_dir, options)
    assert_same_rows(result, run_sql(load_reference_sql("hero_age_table"), data_dir))
    assert list(tmp_path.glob("job/checkpoints/**/*.changelog"))
