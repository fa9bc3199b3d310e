"""Read corpus tables, each stored as a `<name>.parquet` file or directory in a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

# Columns required by the jobs. Extra columns are allowed.
TABLE_COLUMNS = {
    "documents": ("doc_id", "text", "source"),
    "labels": ("doc_id", "quality", "toxic"),
    "benchmark": ("item_id", "text"),
    "pages": ("page_id", "url", "html"),
}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    df = spark.read.parquet(f"{data_dir}/{name}.parquet")
    if missing := [
        column for column in TABLE_COLUMNS[name] if column not in df.columns
    ]:
        raise ValueError(f"the table {name} lacks the columns {missing}")
    return df
