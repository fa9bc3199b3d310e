"""Word-level edit distance: an embedding for candidate search, and exact distance computation."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np

SAMPLES_PER_WALK = 4
SAMPLED_STEPS = 4


@dataclass(frozen=True)
class RandomWalks:
    """Locality-sensitive hash keys for fixed-width windows (Chakraborty et al., 2016).

    At each step, a walk emits the word at its pointer, and a random bit that depends only on the
    step and the word decides whether the pointer advances. Two walks diverge after an edit and
    later resynchronise, so a small edit distance maps to a small Hamming distance. Each key hashes
    a few sampled steps of one walk.
    """

    coins: np.ndarray
    sampled: np.ndarray
    weights: np.ndarray

    @classmethod
    def draw(cls, width: int, n_walks: int, seed: int) -> RandomWalks:
        rng = np.random.default_rng([seed, width])
        n_steps = 2 * width
        permutations = rng.random((n_walks, SAMPLES_PER_WALK, n_steps)).argsort()
        sampled_steps = permutations[..., :SAMPLED_STEPS]
        multipliers = (
            rng.integers(2**64, size=(n_steps, n_walks, 1), dtype=np.uint64) | 1
        )
        weights = rng.integers(2**64, size=sampled_steps.shape, dtype=np.uint64) | 1
        return cls(multipliers, sampled_steps, weights)

    def embed(self, windows: np.ndarray) -> np.ndarray:
        """Return the emitted words by (step, walk, window), padded with 0 past a window's end."""
        n_windows, width = windows.shape
        words = np.pad(windows, ((0, 0), (0, 1))).ravel()
        n_steps, n_walks, _ = self.coins.shape
        pointers = np.tile(np.arange(n_windows) * (width + 1), (n_walks, 1))
        embedding = np.empty((n_steps, n_walks, n_windows), np.uint64)
        for multiplier, step_words in zip(self.coins, embedding, strict=True):
            words.take(pointers, out=step_words, mode="clip")
            pointers += (step_words * multiplier >> 63).view(np.int64)
        return embedding

    def keys(self, windows: np.ndarray) -> np.ndarray:
        """Return one row of LSH keys per window."""
        walk_idx = np.arange(len(self.sampled))[:, None, None]
        sampled_words = self.embed(windows)[self.sampled, walk_idx]
        return (
            (sampled_words * self.weights[..., None])
            .sum(axis=2)
            .reshape(-1, len(windows))
            .T
        )


def _best_match_end(pattern: Sequence[int], text: Sequence[int]) -> tuple[int, int]:
    """Return the edit distance and earliest end of the best match of `pattern` in `text` (Myers, 1999)."""
    position_masks: dict[int, int] = {}
    for pos, word in enumerate(pattern):
        position_masks[word] = position_masks.get(word, 0) | 1 << pos
    full_mask = (1 << len(pattern)) - 1
    last_bit = len(pattern) - 1
    vert_pos = full_mask
    vert_neg = 0
    distance = len(pattern)
    best = (distance, 0)
    for end, word in enumerate(text, start=1):
        match_mask = position_masks.get(word, 0)
        diag_zero = (
            ((match_mask & vert_pos) + vert_pos ^ vert_pos) | match_mask | vert_neg
        )
        horiz_pos = vert_neg | ~(diag_zero | vert_pos)
        horiz_neg = vert_pos & diag_zero
        distance += (horiz_pos >> last_bit & 1) - (horiz_neg >> last_bit & 1)
        vert_pos = (horiz_neg << 1 | ~(diag_zero | horiz_pos << 1)) & full_mask
        vert_neg = horiz_pos << 1 & diag_zero & full_mask
        best = min(best, (distance, end))
    return best


def find_approximate_matches(
    pattern: Sequence[int], text: Sequence[int], max_edits: int
) -> list[tuple[int, int, int]]:
    """Return (start, end, distance) for spans within `max_edits` of `pattern`, best match first.

    Matches do not overlap. `max_edits` must be less than the pattern length.
    """
    matches, pending_ranges = [], [(0, len(text))]
    while pending_ranges:
        low, high = pending_ranges.pop()
        if high - low < len(pattern) - max_edits:
            continue
        edits, end_offset = _best_match_end(pattern, text[low:high])
        if edits <= max_edits:
            end = low + end_offset
            window = text[max(low, end - len(pattern) - edits) : end]
            start = end - _best_match_end(pattern[::-1], window[::-1])[1]
            matches.append((start, end, edits))
            pending_ranges += [(low, start), (end, high)]
    return matches
