"""JDBC sink that merges upserts and deletes into a database table."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame

from rillwork.operators.keyed import latest_by_key
from rillwork.operators.rows import derive
from rillwork.sinks.upsert_table import DELETED_COLUMN
from rillwork.sources.databases import JdbcDatabase

_STAGING_COPY = "staged_copy"


def merge_into_database(changes: DataFrame, database: JdbcDatabase, table: str) -> None:
    """Merge `changes`, which must have `seq`, `is_deleted` and the table's columns, into `table`.

    Spark deduplicates to the latest change per key, and the executors write the result to a
    staging table in parallel. The database then replaces the rows in one transaction, so the
    merge is idempotent.
    """
    column_names = database.declared_schema(table).names
    latest = latest_by_key(
        changes.select("seq", DELETED_COLUMN, *column_names), [database.key]
    ).drop("seq")
    # A task lost after its commit is retried and stages duplicates. nanoTime tells them apart.
    nano_time_expr = "bigint(reflect('java.lang.System', 'nanoTime'))"
    staged = derive(
        latest,
        **{DELETED_COLUMN: f"int({DELETED_COLUMN})", _STAGING_COPY: nano_time_expr},
    )

    target, key, deleted, copy_id = map(
        database.quoted, (table, database.key, DELETED_COLUMN, _STAGING_COPY)
    )
    staging = database.quoted(f"staging_{uuid.uuid4().hex}")
    columns = ", ".join(map(database.quoted, column_names))
    staged.limit(0).write.jdbc(database.url, staging, "error", database.properties)
    try:
        writer = staged.write.option("numPartitions", database.connections)
        writer.jdbc(database.url, staging, "append", database.properties)
        with database.transaction() as connection:
            statement = connection.createStatement()
            statement.execute(
                f"DELETE FROM {target} WHERE {key} IN (SELECT {key} FROM {staging})"
            )
            statement.execute(
                f"""INSERT INTO {target} ({columns}) SELECT {columns} FROM {staging} JOIN
                    (SELECT {key} AS kept_key, MIN({copy_id}) AS kept_copy FROM {staging}
                    GROUP BY {key}) kept ON {key} = kept_key AND {copy_id} = kept_copy
                WHERE {deleted} = 0"""
            )
    finally:
        with database.transaction() as connection:
            connection.createStatement().execute(f"DROP TABLE {staging}")
