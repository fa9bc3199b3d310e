"""Continuous queries written in Spark SQL."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from string import Formatter

from pyspark.sql import DataFrame

from rillwork.functions.sql import literal, quoted
from rillwork.operators.joins import as_of_join
from rillwork.operators.rows import union_all
from rillwork.sinks.batch_log import BatchLog
from rillwork.sinks.upsert_table import DELETED_COLUMN, UpsertTable
from rillwork.sources.json_topics import read_json
from rillwork.sources.topics import with_system_columns
from rillwork.storage import cached
from rillwork.streaming.run import Run

_SYSTEM_COLUMNS = ("seq", "rowtime", "rowkey")


class StreamCatalog:
    """Registry of a run's streams and tables, which queries reference as `{name}` placeholders.

    `{heroes}` resolves to a stream, or to a table's changelog stream, which includes `is_deleted`.

    `{teams:members.teamId}` is a point-in-time lookup. For each record of the stream `members`, it
    holds the record's `seq` and the row of the declared table `teams` whose key equals the record's
    `teamId`, after applying all changes with a lower `seq`. This makes
    `FROM {members} LEFT JOIN {teams:members.teamId} AS team USING (seq)` a stream-table join
    that never sends all of a hot key's records to one task. Lookups require an `in_order` run.
    """

    def __init__(self, run: Run):
        self._run = run
        self._declared: dict[str, DataFrame] = {}
        self._stored: dict[str, BatchLog | UpsertTable] = {}

    def declare(
        self,
        name: str,
        records_df: DataFrame,
        columns: Mapping[str, str],
        any_case: bool = True,
    ) -> None:
        """Register a JSON topic as a stream with seq, rowtime, rowkey and the given `columns`."""
        parsed_df = _parse_records(records_df, columns, any_case).where("status = 'ok'")
        self._declared[name] = parsed_df.select(*_SYSTEM_COLUMNS, *map(quoted, columns))

    def declare_table(
        self,
        name: str,
        records_df: DataFrame,
        columns: Mapping[str, str],
        any_case: bool = True,
    ) -> UpsertTable:
        """Materialize a JSON topic as the latest row per `rowkey`. A tombstone deletes its key."""
        keyed_df = records_df.where("record_key IS NOT NULL")
        parsed_df = _parse_records(keyed_df, columns, any_case).where(
            "status <> 'rejected'"
        )
        self._declared[name] = changes_df = parsed_df.selectExpr(
            *_SYSTEM_COLUMNS,
            *map(quoted, columns),
            f"status = 'tombstone' AS {DELETED_COLUMN}",
        )
        return self._keep(
            name, self._run.table(name, ["rowkey"], order="seq"), changes_df
        )

    def create_stream(self, name: str, query: str) -> BatchLog:
        """Start a continuous query that appends its results to a new named stream."""
        self._stored[name] = log = self._run.log(name)
        if any(lookup_key for _, lookup_key in _parse_placeholders(query)):
            self._start_lookups(name, query, log)
        else:
            self._run.publish(name, self._continuous(query), log)
        return log

    def create_table(self, name: str, keys: Sequence[str], query: str) -> UpsertTable:
        """Continuously upsert the results of a query grouped by `keys` into a readable table."""
        return self._keep(name, self._run.table(name, keys), self._continuous(query))

    def query(self, query: str) -> DataFrame:
        """Run a batch query over the current contents of the tables and created streams."""
        return self._sql(
            query,
            {ref: self._stored[ref[0]].read() for ref in _parse_placeholders(query)},
        )

    def _keep(
        self, name: str, table: UpsertTable, changes_df: DataFrame
    ) -> UpsertTable:
        self._stored[name] = table
        table.declare(changes_df)
        self._run.start(name, changes_df, table.merge)
        return table

    def _stream(self, name: str) -> DataFrame:
        if name in self._declared:
            return self._declared[name]
        sink = self._stored[name]
        return self._run.follow(sink.changes if isinstance(sink, UpsertTable) else sink)

    def _continuous(self, query: str) -> DataFrame:
        return self._sql(
            query, {ref: self._stream(ref[0]) for ref in _parse_placeholders(query)}
        )

    def _sql(
        self, query: str, relations: Mapping[tuple[str, str], DataFrame]
    ) -> DataFrame:
        aliases = {ref: f"relation{i}" for i, ref in enumerate(relations)}
        sql_text = "".join(
            literal_text.replace("{", "{{").replace("}", "}}")
            + (f"{{{aliases[name, lookup_key]}}}" if name else "")
            for literal_text, name, lookup_key, _ in Formatter().parse(query)
        )
        # Use the DataFrames' session, because a micro-batch has its own SparkSession.
        session = next(iter(relations.values())).sparkSession
        return session.sql(
            sql_text, **{aliases[ref]: df for ref, df in relations.items()}
        )

    def _start_lookups(self, name: str, query: str, log: BatchLog) -> None:
        """Start one query that unions the stream with its tables' changes and joins per batch."""
        lookups = [
            (table, lookup_key)
            for table, lookup_key in _parse_placeholders(query)
            if lookup_key
        ]
        stream_names = {
            lookup_key.partition(".")[0] or source
            for source, lookup_key in _parse_placeholders(query)
        }
        if len(stream_names) != 1:
            raise ValueError(
                f"a query that joins tables reads one stream, not {sorted(stream_names)}"
            )
        (stream_name,) = stream_names
        version_tables = {
            table: self._run.table(
                f"versions/{name}/{table}", ["rowkey", "seq"], lookup_by=["rowkey"]
            )
            for table, _ in lookups
        }
        inputs = {stream_name: self._stream(stream_name)} | {
            table: self._declared[table] for table in version_tables
        }
        union_df = union_all(
            *[
                df.selectExpr(
                    "seq",
                    f"{literal(source)} AS _input",
                    f"struct(*) AS {quoted(source)}",
                )
                for source, df in inputs.items()
            ]
        )

        def join_batch(batch_df: DataFrame, batch_id: int) -> None:
            def select_input(source: str) -> DataFrame:
                return batch_df.where(f"_input = {literal(source)}").select(
                    f"{quoted(source)}.*"
                )

            with cached(batch_df):
                for table, version_table in version_tables.items():
                    version_table.merge(
                        select_input(table).withColumnRenamed(
                            DELETED_COLUMN, "_is_gone"
                        ),
                        batch_id,
                    )
                records_df = select_input(stream_name)
                relations = {
                    (table, lookup_key): _lookup_as_of_seq(
                        records_df,
                        lookup_key.partition(".")[2],
                        version_tables[table],
                        batch_id,
                    )
                    for table, lookup_key in lookups
                }
                log.append(
                    self._sql(query, relations | {(stream_name, ""): records_df}),
                    batch_id,
                )

        schemas = {
            (source, lookup_key): inputs[source].drop(DELETED_COLUMN).schema
            for source, lookup_key in _parse_placeholders(query)
        }
        empty_relations = {
            ref: self._run.spark.createDataFrame([], schema)
            for ref, schema in schemas.items()
        }
        log.declare(self._sql(query, empty_relations).schema)
        self._run.start(name, union_df, join_batch)


def _parse_records(
    records_df: DataFrame, columns: Mapping[str, str], any_case: bool
) -> DataFrame:
    return with_system_columns(read_json(records_df, columns, ignore_case=any_case))


def _parse_placeholders(query: str) -> list[tuple[str, str]]:
    """Return the distinct (name, lookup key) pairs of the `{name:lookup_key}` placeholders."""
    return list(
        dict.fromkeys(
            (name, lookup_key)
            for _, name, lookup_key, _ in Formatter().parse(query)
            if name
        )
    )


def _lookup_as_of_seq(
    records_df: DataFrame, join_key: str, version_table: UpsertTable, batch_id: int
) -> DataFrame:
    """Return the table row matching each record's `join_key` as of its `seq`, with that `seq`."""
    keys_df = records_df.selectExpr("seq", f"string({join_key}) AS rowkey")
    versions_df = version_table.read_before(batch_id + 1, keys_of=keys_df)
    value_columns = [
        column for column in versions_df.columns if column not in keys_df.columns
    ]
    joined_df = as_of_join(
        keys_df, versions_df, ["rowkey"], "seq", value_columns
    ).where("NOT _is_gone")
    return joined_df.select(*[quoted(column) for column in versions_df.columns]).drop(
        "_is_gone"
    )
