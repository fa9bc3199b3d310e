"""Per-key operators: deduplication, top-N, log compaction and re-keying."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from rillwork.functions.json_text import is_tombstone, parse_object
from rillwork.functions.sql import quoted
from rillwork.operators.ordered import with_running_aggregates, total
from rillwork.operators.rows import aggregate, derive, derive_once

PARTITION_KEYS = ("topic", "partition_no")


def _deduplicate_by_key(
    df: DataFrame, keys: Sequence[str], agg_function: str, order: str
) -> DataFrame:
    value_columns = ", ".join(quoted(name) for name in df.columns if name not in keys)
    deduplicated = aggregate(
        df, keys, _row=f"{agg_function}(struct({value_columns}), {order})"
    )
    return deduplicated.selectExpr(
        *[
            quoted(name) if name in keys else f"_row.{quoted(name)}"
            for name in df.columns
        ]
    )


def latest_by_key(df: DataFrame, keys: Sequence[str], order: str = "seq") -> DataFrame:
    """Return the row with the highest `order` per key. Each task shuffles only one row per key."""
    return _deduplicate_by_key(df, keys, "max_by", order)


def earliest_by_key(
    df: DataFrame, keys: Sequence[str], order: str = "seq"
) -> DataFrame:
    """Return the row with the lowest `order` per key. Each task shuffles only one row per key."""
    return _deduplicate_by_key(df, keys, "min_by", order)


def flag_one_per_key(
    df: DataFrame, keys: Sequence[str], seq_agg: str, flag_col: str
) -> DataFrame:
    """Add a boolean `flag_col` marking the row per key whose `seq` equals the aggregate `seq_agg`."""
    selected = aggregate(df, keys, seq=seq_agg).selectExpr(
        "seq", f"true AS {quoted(flag_col)}"
    )
    # Join back on the unique seq column so that a hot key does not skew the join.
    return df.join(selected, "seq", "left").fillna(False, [flag_col])


def first_n_by_key(
    df: DataFrame, keys: Sequence[str], order: Sequence[str], n: int
) -> DataFrame:
    """Return the first `n` rows per key, numbered from 1 in `row_no`."""
    # Up to this threshold Spark applies the limit before the shuffle, which mitigates skew.
    group_limit_threshold = df.sparkSession.conf.get(
        "spark.sql.optimizer.windowGroupLimitThreshold"
    )
    if n <= int(group_limit_threshold):
        window = (
            f"PARTITION BY {', '.join(map(quoted, keys))} ORDER BY {', '.join(order)}"
        )
        return derive(df, row_no=f"row_number() OVER ({window})").where(
            f"row_no <= {n}"
        )
    numbered = with_running_aggregates(df, keys, order, row_no=total()).where(
        f"row_no <= {n}"
    )
    return derive(numbered, row_no="int(row_no)")


def compact_records(records: DataFrame, keep_tombstones: bool = True) -> DataFrame:
    """Keep the latest record per key and topic partition, add `is_tombstone` and drop null keys."""
    keyed = records.where("record_key IS NOT NULL")
    latest_records = latest_by_key(keyed, [*PARTITION_KEYS, "record_key"], "log_offset")
    parsed = derive_once(latest_records, _value=parse_object("record_value"))
    flagged = derive(parsed, is_tombstone=is_tombstone("record_value", "_value")).drop(
        "_value"
    )
    return flagged if keep_tombstones else flagged.where("NOT is_tombstone")


def rekey(records: DataFrame, key: str, num_partitions: int) -> DataFrame:
    """Set `record_key` to `key` cast to string, and assign `partition_no` by hashing it.

    Records with a null key are distributed across all partitions.
    """
    keyed = derive(records, record_key=f"string({key})")
    partition_hash = "IF(record_key IS NULL, xxhash64(seq), xxhash64(record_key))"
    return derive(keyed, partition_no=f"int(pmod({partition_hash}, {num_partitions}))")
