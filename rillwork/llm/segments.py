"""Find all maximal scoring segments in sequences of scores (Ruzzo and Tompa, 1999)."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

from rillwork.llm.arrays import run_offsets

# Sum scores as fixed-point integers so that results do not depend on other sequences in the batch.
_SCORE_SCALE = 1024


class Segments(NamedTuple):
    first: np.ndarray
    last: np.ndarray
    score: np.ndarray


def maximal_segments(scores: np.ndarray, offsets: np.ndarray) -> Segments:
    """Find the maximal segments of each sequence `scores[offsets[i]:offsets[i + 1]]`.

    These are the highest-scoring segment and, recursively, the highest-scoring segments to its
    left and right. Runs in linear time.
    """
    scaled_scores = np.rint(scores * _SCORE_SCALE).astype(np.int64)
    positive_idx = np.flatnonzero(scaled_scores > 0)
    prefix_sums = np.cumsum(scaled_scores)[positive_idx]
    positives = np.column_stack(
        [positive_idx, prefix_sums - scaled_scores[positive_idx], prefix_sums]
    ).tolist()
    bounds = run_offsets(np.searchsorted(offsets, positive_idx, side="right"))
    segments = [
        row
        for start, end in zip(bounds[:-1], bounds[1:], strict=True)
        for row in _scan_segments(positives[start:end])
    ]
    first, last, total = np.array(segments, np.int64).reshape(-1, 3).T
    return Segments(first, last, total / _SCORE_SCALE)


class _CandidateSegment(NamedTuple):
    """A segment with its starting (`low`) and ending (`high`) prefix sums.

    `lower` is the index of the nearest earlier candidate with a smaller `low`, or -1 if none.
    """

    first: int
    last: int
    low: int
    high: int
    lower: int


def _scan_segments(positives: list[list[int]]) -> list[tuple[int, int, int]]:
    """Return (first, last, score) for each maximal segment of one sequence.

    `positives` holds the index of each positive score and the prefix sums before and after it.
    """
    stack: list[_CandidateSegment] = []
    for last, low, high in positives:
        first, lower = last, len(stack) - 1
        while True:
            while lower >= 0 and stack[lower].low >= low:
                lower = stack[lower].lower
            if lower < 0 or stack[lower].high >= high:
                break
            to_merge = stack[lower]
            del stack[lower:]
            first = to_merge.first
            low = to_merge.low
            lower = to_merge.lower
        stack.append(_CandidateSegment(first, last, low, high, lower))
    return [
        (segment.first, segment.last, segment.high - segment.low) for segment in stack
    ]
