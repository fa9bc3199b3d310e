"""Test the JDBC source and sink against Spark's bundled Derby database, embedded in the test JVM."""

import uuid

import pytest

from rillwork.domain import ENTITIES
from rillwork.plans import actions_sql
from rillwork.plans.actions import actions_to_database
from rillwork.sinks.database import merge_into_database
from rillwork.sources.databases import JdbcDatabase
from rillwork.sources.tables import read_table
from tests.build import timestamp_at, make_df, collect_sorted
from tests.compare import assert_same_rows, run_sql


def execute(database: JdbcDatabase, statement: str) -> None:
    with database.transaction() as connection:
        connection.createStatement().execute(statement)


@pytest.fixture
def database(spark) -> JdbcDatabase:
    return JdbcDatabase(
        spark, f"jdbc:derby:memory:{uuid.uuid4().hex};create=true", connections=3
    )


@pytest.fixture
def loaded(spark, data_root, database) -> str:
    """Load the smallest dump into the database and return its data directory."""
    data_dir = str(data_root / "sf0.001")
    for entity in ENTITIES:
        column_types = {
            field.column: field.type.replace("string", "varchar(600)")
            for field in entity.fields
        }
        columns = ", ".join(
            f'"{name}" {sql_type}' for name, sql_type in column_types.items()
        )
        execute(
            database, f'CREATE TABLE "{entity.name}" ({columns}, PRIMARY KEY ("id"))'
        )
        read_table(spark, data_dir, entity.dump).write.jdbc(
            database.url, f'"{entity.name}"', "append"
        )
    return data_dir


def test_actions_keep_database_in_sync(spark, database, loaded):
    actions_to_database(spark, loaded, database=database)
    for entity in ENTITIES:
        columns = ", ".join(field.column for field in entity.fields)
        expected_sql = f"""SELECT {columns} FROM ({actions_sql.ACTIONS_TO_DATABASE})
            WHERE table_name = '{entity.name}'"""
        assert_same_rows(database.table(entity.name), run_sql(expected_sql, loaded))


def test_merge_is_idempotent_and_rolls_back_on_failure(spark, database):
    execute(
        database,
        'CREATE TABLE "Team" ("id" bigint PRIMARY KEY, "name" varchar(9) NOT NULL)',
    )
    execute(
        database, """INSERT INTO "Team" VALUES (1, 'kept'), (2, 'gone'), (3, 'old')"""
    )
    schema = "seq bigint, is_deleted boolean, id bigint, name string"
    changes = [
        (1, True, 2, None),
        (2, True, 3, None),
        (3, False, 3, "back"),
        (4, True, 9, None),
    ]
    for _ in range(2):
        merge_into_database(make_df(changes, schema), database, "Team")
    with pytest.raises(Exception, match="cannot accept a NULL"):
        merge_into_database(make_df([(5, False, 1, None)], schema), database, "Team")
    assert collect_sorted(database.table("Team")) == [(1, "kept"), (3, "back")]
