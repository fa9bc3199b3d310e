"""Table readers for JDBC databases and Parquet dumps, and bulk loads from tables into topics."""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructField, StructType

from rillwork.domain import Entity
from rillwork.functions.sql import literal
from rillwork.operators.rows import union_all
from rillwork.sources.envelopes import row_json
from rillwork.sources.tables import read_table
from rillwork.storage import Folder


class Database(Protocol):
    def table(self, name: str) -> DataFrame:
        """Read a full table with its source schema. Raise LookupError if it does not exist."""


class ParquetDump:
    """A Parquet database dump. `files` maps each table to its `<file>.parquet` in `folder`."""

    def __init__(self, spark: SparkSession, folder: str, files: Mapping[str, str]):
        self._spark = spark
        self._folder = Folder(spark, folder)
        self._files = dict(files)

    def table(self, name: str) -> DataFrame:
        file_name = f"{self._files.get(name, name)}.parquet"
        if not self._folder.has(file_name):
            raise LookupError(f"table {name} does not exist in {self._folder.path}")
        return self._spark.read.parquet(f"{self._folder.path}/{file_name}")


class JdbcDatabase:
    """A JDBC database. Reads are partitioned into `connections` ranges of an integer key."""

    def __init__(
        self,
        spark: SparkSession,
        url: str,
        properties: Mapping[str, str] | None = None,
        key: str = "id",
        connections: int = 8,
    ):
        self.spark = spark
        self.url = url
        self.properties = dict(properties or {})
        self.key, self.connections = key, connections
        self._dialect = spark._jvm.org.apache.spark.sql.jdbc.JdbcDialects.get(url)

    def quoted(self, name: str) -> str:
        return self._dialect.quoteIdentifier(name)

    @contextmanager
    def transaction(self) -> Iterator:
        """Yield a JDBC connection for running statements directly in a database transaction."""
        java = self.spark._jvm.java
        properties = java.util.Properties()
        for name, value in self.properties.items():
            properties.setProperty(name, value)
        connection = java.sql.DriverManager.getConnection(self.url, properties)
        try:
            connection.setAutoCommit(False)
            yield connection
            connection.commit()
        finally:
            connection.rollback()
            connection.close()

    def declared_schema(self, name: str) -> StructType:
        """Return a table's schema, including the NOT NULL constraints that Spark's reader omits."""
        with self.transaction() as connection:
            result_set = connection.getMetaData().getColumns(
                connection.getCatalog(), None, name, None
            )
            nullable = {}
            while result_set.next():
                if result_set.getString("TABLE_NAME") == name:
                    nullable[result_set.getString("COLUMN_NAME")] = (
                        result_set.getInt("NULLABLE") != 0
                    )
        if not nullable:
            raise LookupError(f"table {name} does not exist")
        schema = self._read(self.quoted(name)).schema
        return StructType(
            [StructField(c.name, c.dataType, nullable[c.name]) for c in schema]
        )

    def table(self, name: str) -> DataFrame:
        if self.key not in self.declared_schema(name).names:
            raise ValueError(
                f"table {name} has no column {self.key} to divide the read by"
            )
        table = self.quoted(name)
        key = self.quoted(self.key)
        min_key, max_key = self._read(
            f"(SELECT MIN({key}) lo, MAX({key}) hi FROM {table}) bounds"
        ).first()
        return self._read(
            table,
            column=self.key,
            lowerBound=min_key or 0,
            upperBound=max_key or 0,
            numPartitions=self.connections,
        )

    def _read(self, relation: str, **partition_options) -> DataFrame:
        return self.spark.read.jdbc(
            self.url, relation, properties=self.properties, **partition_options
        )


def read_dump(
    spark: SparkSession, data_dir: str, entities: Sequence[Entity]
) -> DataFrame:
    """Union the dumps of all entities and add `table_name`. Columns a table lacks are null."""
    return union_all(
        *[
            read_table(spark, data_dir, entity.dump).selectExpr(
                f"{literal(entity.name)} AS table_name", "*"
            )
            for entity in entities
        ]
    )


def read_tables_as_records(
    database: Database, tables: Sequence[str], topic_prefix: str
) -> DataFrame:
    """Read each row of `tables` as a JSON record with a null key and topic `<prefix><table>`."""
    record_dfs = []
    for name in tables:
        table_df = database.table(name)
        record_dfs.append(
            table_df.selectExpr(
                f"{literal(topic_prefix + name)} AS topic",
                "string(NULL) AS record_key",
                f"{row_json(table_df.schema)} AS record_value",
            )
        )
    return union_all(*record_dfs)
