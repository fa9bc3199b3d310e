"""Helpers for building small test tables. All data is synthetic."""

import json
from datetime import UTC, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from rillwork.sources.tables import SCHEMAS

BASE_TIME = datetime(2025, 3, 4, tzinfo=UTC)
HOUR = 3600


def timestamp_at(seconds: float) -> datetime:
    return BASE_TIME + timedelta(seconds=seconds)


def to_json(value) -> str:
    return json.dumps(value, separators=(",", ":"), ensure_ascii=False)


def _to_arrow_table(rows: list, columns: str) -> pa.Table:
    schema = to_arrow_schema(StructType.fromDDL(columns))
    row_dicts = [
        row if isinstance(row, dict) else dict(zip(schema.names, row)) for row in rows
    ]
    return pa.Table.from_pylist(row_dicts, schema)


def make_df(rows: list, columns: str) -> DataFrame:
    """Create a DataFrame from tuples or dicts; `columns` is a DDL schema or a source table name."""
    return SparkSession.active().createDataFrame(
        _to_arrow_table(rows, SCHEMAS.get(columns, columns))
    )


def append_to_table(data_dir: Path, table: str, rows: list | pa.Table) -> str:
    """Append one Parquet file to a table in `data_dir` and return `data_dir` as a string."""
    table_dir = data_dir / f"{table}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    arrow_table = (
        rows if isinstance(rows, pa.Table) else _to_arrow_table(rows, SCHEMAS[table])
    )
    pq.write_table(
        arrow_table, table_dir / f"part-{len(list(table_dir.iterdir())):03}.parquet"
    )
    return str(data_dir)


def record(
    seq: int, topic: str, value, key=None, second: float = 0, partition: int = 0
) -> tuple:
    serialized = to_json(value) if isinstance(value, dict) else value
    return seq, topic, partition, seq, timestamp_at(second), key, serialized


def records(topic: str, *values) -> list[tuple]:
    return [record(seq, topic, value) for seq, value in enumerate(values, start=1)]


def event(op, before, after, ts_ms=1000, table="Team", **source) -> dict:
    source_metadata = {"table": table, **source}
    return {
        "before": before,
        "after": after,
        "source": source_metadata,
        "op": op,
        "ts_ms": ts_ms,
    }


def wrap_in_envelope(payload) -> dict:
    return {"schema": {"type": "struct", "fields": []}, "payload": payload}


def make_metric_point(
    seq, second, reading, host="a", metric=("cpu", "usage_user"), **tags
) -> tuple:
    tag_structs = [
        {"tag_name": name, "tag_value": value} for name, value in sorted(tags.items())
    ]
    return seq, metric[0], host, tag_structs, metric[1], timestamp_at(second), reading


def collect_sorted(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the selected columns as tuples, sorted ascending with nulls first. Timestamps are UTC."""
    table = (df.selectExpr(*columns) if columns else df).toArrow()
    rows = zip(*[column.to_pylist() for column in table.columns])
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


def evaluate(expression: str, values: list, type_name: str = "string") -> list:
    """Evaluate a SQL expression for each of `values`, exposed as the column `value`."""
    df = make_df(list(enumerate(values)), f"n int, value {type_name}").repartition(1)
    return [result for _, result in collect_sorted(df, "n", f"{expression} AS result")]
