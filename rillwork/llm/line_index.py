"""An LSM-style index of previously seen line hashes, stored as levelled sorted runs.

A run is a Parquet table of `line_hash` and `owner`, bucketed and sorted by hash. Each batch is
checked against every run with a bucketed sort-merge anti join, so stored hashes are never
shuffled. The remaining hashes are written as a level 0 run. Once a level has `fan_in` runs, they
are compacted into one run at the next level. After n batches there are O(log n) runs, and each
hash has been written O(log n) times.

Each batch commits by writing a manifest that lists the runs, so a failed batch leaves the index
unchanged. Files are never deleted automatically. Runs missing from the latest manifest can be
removed once the results of their batches have been written.
"""

from __future__ import annotations

import json
import uuid
from dataclasses import asdict, dataclass

from pyspark.sql import DataFrame, SparkSession

from rillwork.functions.sql import literal
from rillwork.operators.rows import union_all
from rillwork.storage import Folder

_MANIFEST_PREFIX = "manifest-"


@dataclass(frozen=True)
class SortedRun:
    name: str
    level: int


class LineIndex:
    """A line hash index stored in `folder`. An existing index keeps its original bucket count."""

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        buckets: int | None = None,
        fan_in: int = 3,
    ):
        if fan_in < 2:
            raise ValueError("fan_in must be at least 2")
        self._spark = spark
        self._folder = Folder(spark, folder)
        self._fan_in = fan_in
        self.n_batches = max(self._folder.numbers(_MANIFEST_PREFIX), default=0)
        self.buckets = buckets or int(spark.conf.get("spark.sql.shuffle.partitions"))
        self.runs: list[SortedRun] = []
        if self.n_batches:
            self.buckets, self.runs = self._after(self.n_batches)

    def add(self, batch_df: DataFrame, batch_id: int) -> DataFrame:
        """Insert and return the hashes in a deduplicated batch that are not yet indexed.

        Idempotent: replaying a committed batch returns its stored result without writing again.
        """
        if not 0 <= batch_id <= self.n_batches:
            raise ValueError(
                f"the next batch is number {self.n_batches}, not {batch_id}"
            )
        if batch_id < self.n_batches:
            _, runs = self._after(batch_id + 1)
            return self.read(runs[-1])
        runs = self._compacted()
        new_hashes = batch_df.repartition(self.buckets, "line_hash")
        for run in runs:
            new_hashes = new_hashes.join(
                self.read(run).hint("merge"), "line_hash", "left_anti"
            )
        runs.append(self._write(new_hashes, level=0))

        manifest = {"buckets": self.buckets, "runs": [asdict(run) for run in runs]}
        self._folder.write_text(
            f"{_MANIFEST_PREFIX}{self.n_batches + 1}", json.dumps(manifest)
        )
        self.runs, self.n_batches = runs, self.n_batches + 1
        return self.read(runs[-1])

    def read(self, run: SortedRun) -> DataFrame:
        # Spark only reads bucketing metadata from the catalog, so register an external table.
        # Dropping it afterwards leaves the data files in place.
        table_name = f"line_run_{uuid.uuid4().hex}"
        self._spark.sql(
            f"""CREATE TABLE {table_name} (line_hash binary, owner bigint) USING parquet
            CLUSTERED BY (line_hash) SORTED BY (line_hash) INTO {self.buckets} BUCKETS
            LOCATION {literal(self._path(run))}"""
        )
        df = self._spark.table(table_name)
        self._spark.sql(f"DROP TABLE {table_name}")
        return df

    def _after(self, n_batches: int) -> tuple[int, list[SortedRun]]:
        manifest = json.loads(self._folder.read_text(f"{_MANIFEST_PREFIX}{n_batches}"))
        return manifest["buckets"], [SortedRun(**run) for run in manifest["runs"]]

    def _compacted(self) -> list[SortedRun]:
        """Compact full levels and return the resulting runs, in descending order of level."""
        runs = list(self.runs)
        while len(runs) >= self._fan_in and runs[-self._fan_in].level == runs[-1].level:
            level_runs = [run for run in runs if run.level == runs[-1].level]
            merged = union_all(*map(self.read, level_runs)).repartition(
                self.buckets, "line_hash"
            )
            runs[-len(level_runs) :] = [self._write(merged, level_runs[0].level + 1)]
        return runs

    def _write(self, df: DataFrame, level: int) -> SortedRun:
        run = SortedRun(f"line_run_{uuid.uuid4().hex}", level)
        writer = df.write.format("parquet").bucketBy(self.buckets, "line_hash")
        writer.sortBy("line_hash").option("path", self._path(run)).saveAsTable(run.name)
        self._spark.sql(f"DROP TABLE {run.name}")
        return run

    def _path(self, run: SortedRun) -> str:
        return f"{self._folder.path}/{run.name}"
