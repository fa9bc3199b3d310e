"""Reduce each distinct shingle set to the shingles it shares with at least one other set.

Most shingles in a corpus occur in only one text. They contribute nothing to any intersection, and
a set with many of them cannot be similar to another. Finding them takes one shuffle of all
shingles, serialized as packed arrays in buckets of bounded size. The most frequent shingles are
counted up front and broadcast instead, so a passage shared by many texts does not skew a bucket.

Packing only pays off while a batch is split into few arrays. With more than `MAX_FAN_OUT` buckets,
entries are therefore shuffled to coarse buckets first and then to finer ones, as in a radix sort.
Each extra level also merges the entries of duplicate texts, which may come from many batches.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from fractions import Fraction
from itertools import pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql.functions import desc

from rillwork.llm.arrays import (
    groups,
    mix64,
    lengths_to_offsets,
    pack_int64,
    concat_ranges,
    run_offsets,
    unpack_int64,
)
from rillwork.llm.batches import BATCH_BYTES, Columns, map_groups, map_texts
from rillwork.llm.documents import TEXT_KEY, select_id_and_text, nest_row_with_text_key
from rillwork.llm.words import Words
from rillwork.operators.rows import aggregate, derive

MAX_COMMON_SHINGLES = 1_000_000
ENTRIES_PER_BUCKET = 1_000_000
MAX_FAN_OUT = 5_000

_TEXT_BYTES = 4 * BATCH_BYTES
_MIN_REPEATS = 3
_IDENTIFIED = (
    "doc_id bigint, text_hash bigint, n_shingles bigint, set_id bigint, "
    "repeated array<struct<shingle: bigint, n_sets: bigint>>"
)
_PACKED = "bucket bigint, sender bigint, set_ids binary, runs binary, shingles binary, counts binary"
_SETS = "set_id bigint, n_shingles bigint, n_rows bigint, anchor bigint, shared binary"


def ceil_fraction(share: Fraction, sizes: np.ndarray) -> np.ndarray:
    """Return `ceil(share * size)` for each size, using exact integer arithmetic."""
    return -(-sizes * share.numerator // share.denominator)


@dataclass(frozen=True)
class _ShingleEntries:
    """(set, shingle) pairs, each with the number of sets containing the shingle (0 if unknown).

    An entry with a negative count is a set's *header*: its shingle field holds the set size, and
    its count is the negated number of rows with that set.
    """

    set_ids: np.ndarray
    shingles: np.ndarray
    counts: np.ndarray

    def __getitem__(self, index: np.ndarray) -> _ShingleEntries:
        return _ShingleEntries(
            self.set_ids[index], self.shingles[index], self.counts[index]
        )

    def __add__(self, other: _ShingleEntries) -> _ShingleEntries:
        return _ShingleEntries(
            *map(np.append, vars(self).values(), vars(other).values())
        )

    def distinct(self) -> _ShingleEntries:
        """Drop duplicate entries. Duplicates must be adjacent."""
        return self[run_offsets(self.set_ids, self.shingles)[:-1]]

    def headers(self) -> _ShingleEntries:
        """Return one header per set with its row counts summed, sorted by set id."""
        headers = self[self.counts < 0]
        set_ids, first_idx, set_idx = np.unique(
            headers.set_ids, return_index=True, return_inverse=True
        )
        counts = np.bincount(set_idx, headers.counts).astype(np.int64)
        return _ShingleEntries(set_ids, headers.shingles[first_idx], counts)

    def merged(self) -> _ShingleEntries:
        """Merge the headers of each set and deduplicate the remaining entries."""
        entries = self[self.counts >= 0]
        return (
            self.headers()
            + entries[np.lexsort((entries.shingles, entries.set_ids))].distinct()
        )

    def packed(self, n_buckets: int, sender: int) -> Columns:
        """Serialize to one row per bucket, keyed by shingle if uncounted and by set id otherwise."""
        keys = np.where(self.counts == 0, self.shingles, self.set_ids).view(np.uint64)
        buckets = ((keys >> 32) * n_buckets >> 32).astype(np.min_scalar_type(n_buckets))
        columns = {
            name: [] for name in ("bucket", "set_ids", "runs", "shingles", "counts")
        }
        for bucket, indices in groups(buckets):
            entries = self[indices]
            runs = run_offsets(entries.set_ids)
            columns["bucket"].append(bucket)
            columns["set_ids"].append(pack_int64(entries.set_ids[runs[:-1]]))
            columns["runs"].append(pack_int64(np.diff(runs)))
            columns["shingles"].append(pack_int64(entries.shingles))
            columns["counts"].append(pack_int64(entries.counts))
        return columns | {"sender": [sender] * len(columns["bucket"])}

    @classmethod
    def unpacked(cls, rows: pa.Table) -> _ShingleEntries:
        set_ids, runs, shingles, counts = (
            np.concatenate([unpack_int64(packed) for packed in rows[name].to_pylist()])
            for name in ("set_ids", "runs", "shingles", "counts")
        )
        return cls(np.repeat(set_ids, runs), shingles, counts)


@dataclass(frozen=True)
class _ShingleSets:
    """The shingle sets of a batch. Identical sets get the same id across batches."""

    ids: np.ndarray
    offsets: np.ndarray
    shingles: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, shingle_size: int) -> _ShingleSets:
        shingles, offsets = Words.between_spaces(texts).shingle_sets(shingle_size)
        shingles = shingles.view(np.int64)
        return cls(
            mix64(np.diff(lengths_to_offsets(shingles)[offsets])).view(np.int64),
            offsets,
            shingles,
        )

    def entries(self) -> tuple[_ShingleEntries, _ShingleEntries]:
        """Return the headers and uncounted entries of the distinct non-empty sets."""
        sizes = np.diff(self.offsets)
        non_empty = np.flatnonzero(sizes)
        ids, first_idx, n_rows = np.unique(
            self.ids[non_empty], return_index=True, return_counts=True
        )
        starts = self.offsets[non_empty[first_idx]]
        sizes = sizes[non_empty[first_idx]]
        shingles = self.shingles[concat_ranges(starts, sizes)]
        uncounted = _ShingleEntries(
            np.repeat(ids, sizes), shingles, np.zeros_like(shingles)
        )
        return _ShingleEntries(ids, sizes, -n_rows), uncounted


def assign_set_ids(docs: DataFrame, shingle_size: int) -> DataFrame:
    """Return each row's key, `n_shingles` and `set_id` (null for an empty set).

    The first row of each batch also lists, in `repeated`, the shingles that occur in at least
    `_MIN_REPEATS` distinct sets of that batch.
    """

    def assign_batch_ids(batch: pa.RecordBatch) -> Columns:
        sets = _ShingleSets.of(batch["text"], shingle_size)
        shingles, n_sets = np.unique(sets.entries()[1].shingles, return_counts=True)
        is_frequent = n_sets >= _MIN_REPEATS
        repeated = pa.StructArray.from_arrays(
            [shingles[is_frequent], n_sets[is_frequent]], ["shingle", "n_sets"]
        )
        sizes = np.diff(sets.offsets)
        return {name: batch[name] for name in TEXT_KEY} | {
            "n_shingles": sizes,
            "set_id": pa.array(sets.ids, mask=sizes == 0),
            "repeated": pa.ListArray.from_arrays(
                [0] + [len(repeated)] * len(batch), repeated
            ),
        }

    texts = nest_row_with_text_key(docs).select(*TEXT_KEY, "text")
    return map_texts(texts, assign_batch_ids, _IDENTIFIED, _TEXT_BYTES)


def find_candidate_sets(
    docs: DataFrame, doc_sets: DataFrame, shingle_size: int, threshold: Fraction
) -> DataFrame:
    """Return the sets that share at least `threshold` of their shingles with other sets.

    `shared` holds those shingles, packed in a global order with the rarest first. Similar sets
    tend to have the same `anchor`.
    """
    spark = docs.sparkSession
    (n_entries,) = doc_sets.selectExpr("coalesce(sum(n_shingles + 1), 0)").first()
    n_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    levels = bucket_levels(max(n_partitions, -(-n_entries // ENTRIES_PER_BUCKET)))

    shingle_counts = aggregate(
        doc_sets.selectExpr("inline(repeated)"), ["shingle"], n_sets="sum(n_sets)"
    )
    top_shingles = (
        shingle_counts.orderBy(desc("n_sets")).limit(MAX_COMMON_SHINGLES).toArrow()
    )
    common_bc = spark.sparkContext.broadcast(
        (
            pd.Index(top_shingles["shingle"].to_numpy()),
            np.append(top_shingles["n_sets"].to_numpy(), 0),
        )
    )

    def pack_entries(batch: pa.RecordBatch) -> Columns:
        headers, entries = _ShingleSets.of(batch["text"], shingle_size).entries()
        shingles, counts = common_bc.value
        entries.counts[:] = counts[shingles.get_indexer(entries.shingles)]
        return (headers + entries).packed(levels[0], TaskContext.get().partitionId())

    bucketed = _multilevel_shuffle(
        map_texts(select_id_and_text(docs), pack_entries, _PACKED, _TEXT_BYTES), levels
    )
    counted = _multilevel_shuffle(
        _apply_and_rebucket(bucketed, _count_shared_shingles, levels[0]), levels
    )
    return map_groups(
        counted, "bucket", lambda rows: _collect_candidate_sets(rows, threshold), _SETS
    )


def bucket_levels(n_buckets: int) -> list[int]:
    """Return the bucket count per shuffle level, up to at least `n_buckets`; each divides the next."""
    levels = [min(n_buckets, MAX_FAN_OUT)]
    while levels[-1] < n_buckets:
        levels.append(levels[-1] * min(-(-n_buckets // levels[-1]), MAX_FAN_OUT))
    return levels


def _multilevel_shuffle(packed: DataFrame, levels: list[int]) -> DataFrame:
    """Shuffle entries from the first level's buckets to the last level's.

    Each coarse bucket is processed in splits the size of a final bucket. Splits are assigned by
    sender rather than by row order, so a retried task routes every entry the same way.
    """
    for n_coarse, n_fine in pairwise(levels):
        n_splits = levels[-1] // n_coarse
        splits = derive(packed, bucket=f"bucket * {n_splits} + sender % {n_splits}")
        packed = _apply_and_rebucket(splits, _ShingleEntries.merged, n_fine)
    return packed


def _apply_and_rebucket(
    packed: DataFrame,
    transform: Callable[[_ShingleEntries], _ShingleEntries],
    n_buckets: int,
) -> DataFrame:
    """Apply `transform` to each bucket's entries and repartition the result into `n_buckets`."""

    def process_bucket(bucket: pa.Table) -> Columns:
        return transform(_ShingleEntries.unpacked(bucket)).packed(
            n_buckets, bucket["bucket"][0].as_py()
        )

    return map_groups(packed, "bucket", process_bucket, _PACKED)


def _count_shared_shingles(entries: _ShingleEntries) -> _ShingleEntries:
    """Count the sets containing each shingle and drop shingles that occur in only one."""
    is_uncounted = entries.counts == 0
    sorted_shingles = np.sort(entries.shingles[is_uncounted])
    repeated = pd.Index(
        sorted_shingles[1:][sorted_shingles[1:] == sorted_shingles[:-1]]
    ).unique()
    shared = entries[is_uncounted & (repeated.get_indexer(entries.shingles) >= 0)]
    shared = shared[np.lexsort((shared.set_ids, shared.shingles))].distinct()
    n_sets = np.diff(run_offsets(shared.shingles))
    shared.counts[:] = np.repeat(n_sets, n_sets)
    counted = shared[shared.counts > 1] + entries[~is_uncounted]
    return counted[np.argsort(counted.set_ids, kind="stable")]


def _collect_candidate_sets(bucket: pa.Table, threshold: Fraction) -> Columns:
    entries = _ShingleEntries.unpacked(bucket)
    headers, entries = entries.headers(), entries[entries.counts > 0]
    set_ids = headers.set_ids
    sizes = headers.shingles
    n_rows = -headers.counts

    entries = entries[
        np.lexsort((entries.shingles, entries.counts, entries.set_ids))
    ].distinct()
    starts = np.searchsorted(entries.set_ids, set_ids)
    ends = np.searchsorted(entries.set_ids, set_ids, side="right")
    is_candidate = ends - starts >= ceil_fraction(threshold, sizes)
    candidates = [
        entries[span] for span in map(slice, starts[is_candidate], ends[is_candidate])
    ]
    return {
        "set_id": set_ids[is_candidate],
        "n_shingles": sizes[is_candidate],
        "n_rows": n_rows[is_candidate],
        "anchor": [_anchor_shingle(candidate) for candidate in candidates],
        "shared": [candidate.shingles.tobytes() for candidate in candidates],
    }


def _anchor_shingle(entries: _ShingleEntries) -> int:
    """Return a set's minimum shingle, ignoring boilerplate (over twice its median frequency)."""
    return int(
        entries.shingles[
            entries.counts <= 2 * entries.counts[len(entries.counts) // 2]
        ].min()
    )
