"""Skew-aware equi-joins, interval joins and as-of joins.

Each input of an interval join must have `join_key` and `joined_ts` columns, and all other column
names must be distinct between the inputs. The output follows the same convention, so joins can
be chained.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, expr

from rillwork.functions.json_text import to_compact_json
from rillwork.functions.sql import quoted, struct
from rillwork.functions.times import format_duration, floor_div, to_micros
from rillwork.operators.ordered import latest, with_running_aggregates
from rillwork.operators.rows import aggregate, derive, null_safe_join, union_all
from rillwork.storage import materialize

MAX_BROADCAST_BYTES = 32 * 2**20
# Approximate rows per side in one tile (a pair of left and right salts) of a skewed join key.
TILE_ROWS = 1_000

_SALTS = 1024
_TIME = "unix_micros(joined_ts)"


def can_broadcast(table: DataFrame) -> bool:
    """Return whether the table's estimated size is within the broadcast limit. Scans it once."""
    (size_bytes,) = table.selectExpr(
        f"sum(octet_length({to_compact_json('struct(*)')}))"
    ).first()
    return (size_bytes or 0) <= MAX_BROADCAST_BYTES


def broadcast_if_small(table: DataFrame) -> DataFrame:
    """Add a broadcast hint if the table is small enough; otherwise return it unchanged."""
    return broadcast(table) if can_broadcast(table) else table


def lookup_join(
    rows: DataFrame,
    table: DataFrame,
    keys: Sequence[str],
    how: str,
    spread_by: str = "seq",
) -> DataFrame:
    """Join possibly skewed rows to a lookup table with unique keys.

    The table is broadcast if it is small enough. Otherwise `rows` is salted by the `spread_by`
    column, and each lookup row is replicated only to the salts that occur for its key.
    The join is null-safe. Both sides may be scanned twice, and `rows` must not be streaming.
    """
    if can_broadcast(table):
        return null_safe_join(rows, broadcast(table), keys, how)
    salted = derive(rows, _salt=f"pmod(xxhash64({quoted(spread_by)}), {_SALTS})")
    replicated = null_safe_join(
        salted.select(*keys, "_salt").distinct(), table, keys, "inner"
    )
    return null_safe_join(salted, replicated, [*keys, "_salt"], how).drop("_salt")


def skew_join(
    left: DataFrame, right: DataFrame, keys: Mapping[str, str], condition: str = "true"
) -> DataFrame:
    """Inner join two DataFrames that may both be skewed. Their column names must not overlap.

    `keys` maps left columns to right columns. Keys with more than `TILE_ROWS**2` row pairs are
    salted on both sides, and each pair of salts is joined as a separate tile. Both sides are
    scanned twice. Streaming inputs are joined without salting.
    """
    key_condition = " AND ".join(
        f"{quoted(left_key)} = {quoted(right_key)}"
        for left_key, right_key in keys.items()
    )
    skewed_keys = None if left.isStreaming else _find_skewed_keys(left, right, keys)
    if skewed_keys is not None:
        left = _salt_and_replicate(left, list(keys), skewed_keys, "_left", "_right")
        right = _salt_and_replicate(
            right, list(keys.values()), skewed_keys, "_right", "_left"
        )
        key_condition += " AND _left_tile = _right_tile"
    return left.join(right, expr(f"{key_condition} AND ({condition})")).drop(
        "_left_tile", "_right_tile"
    )


def _join_key_struct(columns: Iterable[str]) -> str:
    return struct({f"part{i}": quoted(name) for i, name in enumerate(columns)})


def _find_skewed_keys(
    left: DataFrame, right: DataFrame, keys: Mapping[str, str]
) -> DataFrame | None:
    """Return the keys too large for one tile and their salt counts per side, or None if none are."""
    all_keys = union_all(
        left.dropna(subset=list(keys)).selectExpr(
            f"{_join_key_struct(keys)} AS _key", "1 AS ours"
        ),
        right.selectExpr(f"{_join_key_struct(keys.values())} AS _key", "1 AS theirs"),
    )
    key_counts = aggregate(
        all_keys, ["_key"], ours="count(ours)", theirs="count(theirs)"
    )
    skewed_keys = key_counts.where(
        f"double(ours) * theirs > {TILE_ROWS**2}"
    ).selectExpr(
        "_key",
        f"ceil(ours / {TILE_ROWS}) AS _left_strips",
        f"ceil(theirs / {TILE_ROWS}) AS _right_strips",
    )
    return (
        None if skewed_keys.isEmpty() else broadcast_if_small(materialize(skewed_keys))
    )


def _salt_and_replicate(
    side: DataFrame,
    keys: list[str],
    skewed_keys: DataFrame,
    prefix: str,
    other_prefix: str,
) -> DataFrame:
    """Assign each row a salt and replicate it once for every salt of the other join side."""
    with_salt_counts = side.join(
        skewed_keys, expr(f"{_join_key_struct(keys)} = _key"), "left"
    )
    replicated = with_salt_counts.selectExpr(
        *map(quoted, side.columns),
        f"pmod(xxhash64({_join_key_struct(side.columns)}), coalesce({prefix}_strips, 1)) AS {prefix}_strip",
        f"explode(sequence(0, coalesce({other_prefix}_strips, 1) - 1)) AS {other_prefix}_strip",
    )
    tiled = derive(
        replicated, **{f"{prefix}_tile": "shiftleft(_left_strip, 32) + _right_strip"}
    )
    # Tiles have small inputs but large outputs, so fix the partition count to stop AQE coalescing.
    num_partitions = int(side.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return tiled.drop("_left_strip", "_right_strip").repartition(
        num_partitions, *keys, f"{prefix}_tile"
    )


def interval_inner_join(
    left: DataFrame, right: DataFrame, within: timedelta
) -> DataFrame:
    """Join rows with equal, non-null keys at most `within` apart, keeping the later timestamp.

    Joining on key and time bucket spreads a hot key across tasks and limits comparisons to rows
    that are close in time. Bursts within a single bucket are salted by `skew_join`. Also supports
    two watermarked streams, without salting.
    """
    within_micros = to_micros(within)
    bucket_width = 2 * within_micros or 1
    first_bucket = floor_div(f"({_TIME} - {within_micros}L)", bucket_width)
    left_bucketed = derive(left, _cell=floor_div(_TIME, bucket_width))
    right_bucketed = right.selectExpr(
        "*", f"explode(array({first_bucket}, {first_bucket} + 1)) AS _right_cell"
    ).withColumnsRenamed({"join_key": "_right_key", "joined_ts": "_right_ts"})
    interval = f"INTERVAL {format_duration(within)}"
    time_condition = (
        f"_right_ts >= joined_ts - {interval} AND _right_ts <= joined_ts + {interval}"
    )
    joined = skew_join(
        left_bucketed,
        right_bucketed,
        {"join_key": "_right_key", "_cell": "_right_cell"},
        time_condition,
    )
    timestamped = derive(joined, joined_ts="greatest(joined_ts, _right_ts)")
    return timestamped.drop("_cell", "_right_cell", "_right_key", "_right_ts")


def interval_anti_join(
    rows: DataFrame, others: DataFrame, within: timedelta
) -> DataFrame:
    """Return the rows with no row in `others` that has the same key and is at most `within` away.

    `others` is pre-aggregated to one covered time range per key and time bucket, so each row is
    compared with at most three ranges regardless of skew.
    """
    within_micros = to_micros(within)
    bucket_expr = floor_div(_TIME, within_micros or 1)
    covered_ranges = aggregate(
        derive(others, _cell=bucket_expr),
        ["join_key", "_cell"],
        _from=f"min({_TIME}) - {within_micros}L",
        _to=f"max({_TIME}) + {within_micros}L",
    )
    replicated_ranges = covered_ranges.selectExpr(
        "join_key AS _other_key",
        "explode(sequence(_cell - 1, _cell + 1)) AS _near",
        "_from",
        "_to",
    )
    condition = f"join_key = _other_key AND {bucket_expr} = _near AND {_TIME} >= _from AND {_TIME} <= _to"
    return rows.join(replicated_ranges, expr(condition), "left_anti")


def interval_outer_join(
    left: DataFrame, right: DataFrame, within: timedelta
) -> DataFrame:
    """Return all interval matches plus the unmatched rows of both sides, padded with nulls."""
    return union_all(
        interval_inner_join(left, right, within),
        interval_anti_join(left, right, within),
        interval_anti_join(right, left, within),
    )


def as_of_join(
    events: DataFrame,
    versions: DataFrame,
    keys: Sequence[str],
    time: str,
    columns: Sequence[str],
) -> DataFrame:
    """Enrich each event with `columns` from its key's latest version at or before its `time`.

    `time` is an integer expression valid on both sides. Ties between versions go to the highest
    `seq`. The columns are null if no version matches or the key is null. The inputs are unioned
    and forward-filled per key, so the cost is a sort regardless of the number of versions per key.
    """
    version_struct = f"struct({', '.join(map(quoted, columns))}) AS _version"
    unioned = union_all(
        events.selectExpr("*", f"{time} AS _time", "1 AS _is_event"),
        versions.dropna(subset=list(keys)).selectExpr(
            *map(quoted, keys),
            "seq",
            f"{time} AS _time",
            "0 AS _is_event",
            version_struct,
        ),
    )
    forward_filled = with_running_aggregates(
        unioned, keys, ["_time", "_is_event", "seq"], _current=latest("_version")
    )
    return forward_filled.where("_is_event = 1").selectExpr(
        *map(quoted, events.columns), *[f"_current.{quoted(name)}" for name in columns]
    )
