"""A Bloom filter for detecting digests that may be duplicates.

Each digest sets a few bits in one 64-bit word. A bit is *repeated* if at least two rows set it, and
a digest can be a duplicate only if all its bits are repeated. Tasks build partial filters that
track the bits seen at least once and at least twice. These can be merged in any order, one filter
segment at a time.

The full filter grows with the row count and is never held on a single machine. Repeated bits are
sparse, so it is *folded* to a broadcastable size by ORing adjacent words. The fill ratio of the
folded filter depends mostly on the number of distinct duplicated digests.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame

from rillwork.llm.arrays import groups, mix64, pack_int64, run_offsets, unpack_int64
from rillwork.llm.batches import arrow_schema, record_batch

BITS_PER_ROW = 256
FOLDED_BITS_PER_ROW = 16
MAX_SEGMENT_WORDS = 2**21

_BITS_PER_DIGEST = 4
_ROWS_PER_PARTIAL_FILTER = 2**21
_PARTIAL_FILTER_SCHEMA = "stretch int, words binary, seen binary, twice binary"
_SEGMENT_SCHEMA = "stretch int, twice binary"


def _leading_bits(digests: list[bytes]) -> np.ndarray:
    return np.frombuffer(b"".join(digest[:8] for digest in digests), "<i8")


def _bit_positions(hashes: np.ndarray, n_words: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the word index and bitmask for each hash."""
    mixed_hashes = mix64(hashes)
    masks = np.zeros(len(hashes), np.uint64)
    for i in range(_BITS_PER_DIGEST):
        masks |= np.uint64(1) << (mixed_hashes >> 6 * i & 63)
    return hashes % n_words, masks


def _build_partial_filter(
    word_idx: np.ndarray, masks: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the distinct word indices and masks of the bits set at least once and at least twice."""
    order = np.argsort(word_idx)
    word_idx, masks = word_idx[order], masks[order]
    starts = run_offsets(word_idx)[:-1]
    repeated = np.zeros(len(starts), np.uint64)
    for bit in range(64):
        repeated |= (np.add.reduceat(masks >> bit & 1, starts) > 1).astype(
            np.uint64
        ) << bit
    return word_idx[starts], np.bitwise_or.reduceat(masks, starts), repeated


def _merge_partial_filters(partials: Iterable[dict], segment_width: int) -> np.ndarray:
    """Merge the partial filters for a segment of `segment_width` words and return its repeated bits."""
    seen, repeated = np.zeros((2, segment_width), np.uint64)
    for partial in partials:
        idx = unpack_int64(partial["words"])
        partial_seen = unpack_int64(partial["seen"], np.uint64)
        repeated[idx] |= (
            unpack_int64(partial["twice"], np.uint64) | seen[idx] & partial_seen
        )
        seen[idx] |= partial_seen
    return repeated


def _buffer_hashes(batches: Iterable[list[bytes]]) -> Iterator[np.ndarray]:
    buffer: list[np.ndarray] = []
    for digests in batches:
        buffer.append(_leading_bits(digests))
        if sum(map(len, buffer)) >= _ROWS_PER_PARTIAL_FILTER:
            yield np.concatenate(buffer)
            buffer = []
    if buffer:
        yield np.concatenate(buffer)


@dataclass(frozen=True)
class DuplicateBloomFilter:
    repeated_bits: Broadcast
    folds: int

    @classmethod
    def build(
        cls, df: DataFrame, digest_fn: Callable[[pa.Array], list[bytes]], max_bytes: int
    ) -> DuplicateBloomFilter:
        """Build a filter over one column, using `FOLDED_BITS_PER_ROW` bits per row up to `max_bytes`."""
        spark = df.sparkSession
        n_rows = max(1, df.count())
        n_words = n_rows * BITS_PER_ROW // 64
        n_folded_words = max(1, min(n_rows * FOLDED_BITS_PER_ROW // 64, max_bytes // 8))
        n_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
        n_segments = min(
            n_folded_words, max(n_partitions, -(-n_words // MAX_SEGMENT_WORDS))
        )
        folded_width = n_folded_words // n_segments
        folds = n_words // (n_segments * folded_width)
        width = folded_width * folds
        partial_schema = arrow_schema(_PARTIAL_FILTER_SCHEMA)
        segment_schema = arrow_schema(_SEGMENT_SCHEMA)

        def build_partials(
            batches: Iterable[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for hashes in _buffer_hashes(digest_fn(batch[0]) for batch in batches):
                word_idx, seen, repeated = _build_partial_filter(
                    *_bit_positions(hashes, n_segments * width)
                )
                partials = [
                    (
                        segment,
                        pack_int64(word_idx[idx] % width),
                        pack_int64(seen[idx]),
                        pack_int64(repeated[idx]),
                    )
                    for segment, idx in groups(word_idx // width)
                ]
                yield pa.record_batch(list(zip(*partials, strict=True)), partial_schema)

        def merge_partials(
            batches: Iterable[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            partials = (partial for batch in batches for partial in batch.to_pylist())
            for segment, group in groupby(partials, itemgetter("stretch")):
                repeated = np.bitwise_or.reduce(
                    _merge_partial_filters(group, width).reshape(-1, folds), axis=1
                )
                yield record_batch(
                    {"stretch": [segment], "twice": [pack_int64(repeated)]},
                    segment_schema,
                )

        partials_df = df.mapInArrow(build_partials, _PARTIAL_FILTER_SCHEMA).repartition(
            "stretch"
        )
        segments_df = partials_df.sortWithinPartitions("stretch").mapInArrow(
            merge_partials, _SEGMENT_SCHEMA
        )
        bits = np.zeros((n_segments, folded_width), np.uint64)
        for segment, repeated in segments_df.collect():
            bits[segment] = unpack_int64(repeated, np.uint64)
        return cls(spark.sparkContext.broadcast(bits.ravel()), folds)

    def may_repeat(self, digests: list[bytes]) -> np.ndarray:
        """Return a mask of possible duplicates. False guarantees that a digest occurs only once."""
        folded_bits = self.repeated_bits.value
        word_idx, masks = _bit_positions(
            _leading_bits(digests), len(folded_bits) * self.folds
        )
        return folded_bits[word_idx // self.folds] & masks == masks
