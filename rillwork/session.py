"""SparkSession factories and configuration tuned for these jobs."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import SparkSession

_STREAMING = "org.apache.spark.sql.execution.streaming"

COMMON_SPARK_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "128k",
    "spark.sql.maxConcurrentOutputFileWriters": "8",
    "spark.sql.codegen.cache.maxEntries": "1000",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
}

# Use RocksDB because aggregations that accept arbitrarily late data keep more state than fits
# on the heap.
CLUSTER_SPARK_CONF = {
    "spark.sql.streaming.stateStore.providerClass": f"{_STREAMING}.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

# On local disk, checksum files and Hadoop's default rename cost more than processing a small batch.
LOCAL_SPARK_CONF = {
    "spark.hadoop.fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
    "spark.sql.streaming.checkpoint.fileChecksum.enabled": "false",
    "spark.sql.streaming.checkpointFileManagerClass": (
        f"{_STREAMING}.checkpointing.FileSystemBasedCheckpointFileManager"
    ),
    "spark.ui.showConsoleProgress": "false",
}


def cluster_session(name: str = "rillwork") -> SparkSession:
    """Get or create a session on the master set by `spark-submit`."""
    settings = COMMON_SPARK_CONF | CLUSTER_SPARK_CONF
    return SparkSession.builder.appName(name).config(map=settings).getOrCreate()


def create_local_session(
    cores: int = 8, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a local session with one shuffle partition per core."""
    shuffle_settings = {"spark.sql.shuffle.partitions": str(cores)}
    builder = SparkSession.builder.master(f"local[{cores}]").appName("rillwork")
    all_settings = (
        COMMON_SPARK_CONF | LOCAL_SPARK_CONF | shuffle_settings | dict(settings or {})
    )
    return builder.config(map=all_settings).getOrCreate()
