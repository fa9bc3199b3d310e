"""Helpers for comparing Spark results with DuckDB or each other, and for inspecting query plans."""

import importlib
import math
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, DataFrameWriter

from rillwork.plans import discover_jobs
from rillwork.sources.tables import SCHEMAS


def load_reference_sql(job_name: str) -> str | None:
    """Return the reference SQL for a job's full result from its `_sql` module, or None if undefined."""
    sql_module = importlib.import_module(f"{discover_jobs()[job_name].__module__}_sql")
    return getattr(sql_module, job_name.upper(), None)


def run_sql(sql: str, data_dir, tables=SCHEMAS) -> pa.Table:
    with duckdb.connect(config={"threads": 2}) as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for table in tables:
            path = Path(data_dir) / f"{table}.parquet"
            if path.exists():
                file_pattern = path / "*.parquet" if path.is_dir() else path
                connection.execute(
                    f"CREATE VIEW {table} AS FROM read_parquet('{file_pattern}')"
                )
        return pa.table(connection.sql(sql))


def _sort_key(row: tuple) -> tuple:
    non_floats = [repr(value) for value in row if not isinstance(value, float)]
    return non_floats, [value for value in row if isinstance(value, float)]


def sorted_rows(table: pa.Table) -> list[tuple]:
    columns = [
        (
            column.cast(pa.int64()) if pa.types.is_timestamp(column.type) else column
        ).to_pylist()
        for column in table.columns
    ]
    return sorted(zip(*columns, strict=True), key=_sort_key)


def _close(left, right) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-9)
    return left == right


def _columns(table: pa.Table) -> list[tuple]:
    return [(field.name, field.type.id) for field in table.schema]


def assert_same_rows(actual, expected) -> None:
    """Assert equal column names, types and rows, ignoring row order. Accepts DataFrames or Arrow tables."""
    actual, expected = (
        t if isinstance(t, pa.Table) else t.toArrow() for t in (actual, expected)
    )
    assert _columns(actual) == _columns(
        expected
    ), f"{actual.schema}\n!=\n{expected.schema}"
    for left, right in zip(sorted_rows(actual), sorted_rows(expected), strict=False):
        assert left == right or all(map(_close, left, right)), f"{left} != {right}"
    assert (
        actual.num_rows == expected.num_rows
    ), f"{actual.num_rows} != {expected.num_rows} rows"


def capture_writes(monkeypatch) -> list[DataFrame]:
    """Patch `DataFrameWriter` and return a list that records every DataFrame written afterwards."""
    written_dfs = []
    original_init = DataFrameWriter.__init__

    def recording_init(writer, rows):
        written_dfs.append(rows)
        original_init(writer, rows)

    monkeypatch.setattr(DataFrameWriter, "__init__", recording_init)
    return written_dfs


def get_physical_plan(rows: DataFrame) -> str:
    return rows._jdf.queryExecution().executedPlan().toString()


def measure_stored_bytes(rows: DataFrame) -> int:
    """Materialize the DataFrame and return the size in bytes of the files or cache it reads from."""
    rows.count()
    leaves = rows.select("*")._jdf.queryExecution().optimizedPlan().collectLeaves()
    return sum(
        int(str(leaves.apply(i).stats().sizeInBytes())) for i in range(leaves.size())
    )


def get_shuffle_column_types(rows: DataFrame) -> list[list[str]]:
    """Return the column types shuffled by each repartition in the plan."""
    column_types = []
    nodes = [rows._jdf.queryExecution().sparkPlan()]
    while nodes:
        node = nodes.pop()
        if node.getClass().getSimpleName() == "ShuffleExchangeExec":
            column_types.append(
                [field.dataType().simpleString() for field in node.schema().fields()]
            )
        nodes += [node.children().apply(i) for i in range(node.children().size())]
    return column_types


def _find_file_scans(node) -> list:
    """Return a plan's file scan nodes, including those inside adaptive query stages."""
    class_name = node.getClass().getSimpleName()
    if class_name == "AdaptiveSparkPlanExec":
        return _find_file_scans(node.executedPlan())
    if class_name.endswith("QueryStageExec"):
        return _find_file_scans(node.plan())
    children = [node.children().apply(i) for i in range(node.children().size())]
    return (
        [node]
        if class_name == "FileSourceScanExec"
        else sum(map(_find_file_scans, children), [])
    )


def get_pushed_filters(rows: DataFrame) -> str:
    scans = _find_file_scans(rows._jdf.queryExecution().sparkPlan())
    return " ".join(scan.metadata().apply("PushedFilters") for scan in scans)


def count_scanned_rows(rows: DataFrame) -> int:
    """Execute the query and return the total number of rows output by its file scans."""
    rows.collect()
    scans = _find_file_scans(rows._jdf.queryExecution().executedPlan())
    assert scans
    return sum(scan.metrics().apply("numOutputRows").value() for scan in scans)
