"""Longest common subsequence (LCS) in linear space (Hirschberg, 1975)."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np


def longest_common_subsequence(
    source: Sequence[int], target: Sequence[int]
) -> list[int]:
    """Return the ascending indices in `source` of a longest common subsequence with `target`."""
    common = set(source) & set(target)
    indices = [index for index, value in enumerate(source) if value in common]
    aligned = _align(
        [source[index] for index in indices], [v for v in target if v in common]
    )
    return [indices[i] for i in aligned]


def _align(source: list[int], target: list[int]) -> list[int]:
    prefix_len = _common_prefix_length(source, target)
    suffix_len = _common_prefix_length(
        source[prefix_len:][::-1], target[prefix_len:][::-1]
    )
    left = source[prefix_len : len(source) - suffix_len]
    right = target[prefix_len : len(target) - suffix_len]
    if len(left) < 2 or not right:
        middle = [0] if left and left[0] in right else []
    else:
        half = len(left) // 2
        lengths = (
            _lcs_lengths(left[:half], right)
            + _lcs_lengths(left[half:][::-1], right[::-1])[::-1]
        )
        split = int(lengths.argmax())
        middle = _align(left[:half], right[:split])
        middle += [half + i for i in _align(left[half:], right[split:])]
    return [
        *range(prefix_len),
        *[prefix_len + i for i in middle],
        *range(len(source) - suffix_len, len(source)),
    ]


def _common_prefix_length(source: list[int], target: list[int]) -> int:
    mismatches = (
        i for i, (a, b) in enumerate(zip(source, target, strict=False)) if a != b
    )
    return next(mismatches, min(len(source), len(target)))


def _lcs_lengths(source: list[int], target: list[int]) -> np.ndarray:
    """Return the LCS length between `source` and each prefix of `target`."""
    target_array = np.array(target, np.int64)
    lengths = np.zeros(len(target) + 1, np.int32)
    for value in source:
        extended = lengths[:-1] + (target_array == value)
        lengths[1:] = np.maximum.accumulate(np.maximum(extended, lengths[1:]))
    return lengths
