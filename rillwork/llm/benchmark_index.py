"""An index of benchmark items, which a task searches its texts against.

Items are grouped by length, and each group has a window width of nearly that length. A text's
windows get the same random-walk keys as the items' own; a shared key makes a candidate, and the
exact edit distance decides. Each group takes as many walks as it needs to find edited copies of
its items at the target rate.

An edit spoils at most two pairs of adjacent words, so a window with too few pairs that occur
anywhere in the benchmark cannot be part of a match. Such windows are not embedded.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa

from rillwork.llm.arrays import GOLDEN_RATIO_64, lengths_to_offsets, concat_ranges
from rillwork.llm.edit_distance import RandomWalks, find_approximate_matches
from rillwork.llm.words import Words

# Walks over longer windows rarely meet again, so longer items are indexed in several parts.
MAX_WINDOW_WORDS = 64
MAX_WALKS = 512
# A few words that are shorter than this together, such as "yes", occur in texts by chance.
MIN_CHARS = 10

_WIDTH_RATIO = 1.25
_RECALL_TRIALS = 400
_STEPS_PER_CHUNK = 2**19
_PAIR_TABLE_BITS = 25


@dataclass(frozen=True)
class BenchmarkItem:
    item_id: int | None
    words: np.ndarray
    max_edits: int

    @property
    def n_parts(self) -> int:
        return -(-len(self.words) // MAX_WINDOW_WORDS)

    @property
    def width(self) -> int:
        """The greatest of a geometric series of widths that fits into a part."""
        steps = math.floor(math.log(len(self.words) // self.n_parts, _WIDTH_RATIO))
        return math.ceil(_WIDTH_RATIO**steps)

    def windows(self) -> list[np.ndarray]:
        """The first and the last window of each part, which together cover the item."""
        bounds = np.arange(self.n_parts + 1) * len(self.words) // self.n_parts
        starts = np.union1d(bounds[:-1], bounds[1:] - self.width)
        return [self.words[start : start + self.width] for start in starts]

    def edited(self, random: np.random.Generator) -> np.ndarray:
        """A copy with as many words replaced, inserted or removed as still count as a match."""
        words = [[word] for word in self.words.tolist()]
        for place in random.choice(len(words), self.max_edits, replace=False):
            foreign = [int(random.integers(1, 2**63))]
            words[place] = [foreign, foreign + words[place], []][random.integers(3)]
        return np.array([word for some in words for word in some], np.uint64)


@dataclass(frozen=True)
class _HashedTexts:
    """Word hashes, the texts' offsets, and the running count of pairs that the benchmark has."""

    words: np.ndarray
    offsets: np.ndarray
    known_before: np.ndarray

    @classmethod
    def of(
        cls, words: np.ndarray, offsets: np.ndarray, known_pairs: np.ndarray
    ) -> _HashedTexts:
        known = np.zeros(len(words) + MAX_WINDOW_WORDS, np.int32)
        known[1 : len(words)] = known_pairs[_pair_slots(words, len(known_pairs))]
        return cls(words, offsets, np.cumsum(known, dtype=np.int32))


def _pair_slots(words: np.ndarray, table_size: int) -> np.ndarray:
    return ((words[:-1] * GOLDEN_RATIO_64 + words[1:]) & (table_size - 1)).view(
        np.int64
    )


def _count_chars(words: Words) -> np.ndarray:
    """The code points of each text's words, with one space between them."""
    each = np.arange(len(words.starts))
    starts, ends = words.character_spans(each, each)
    return (np.diff(lengths_to_offsets(ends - starts + 1)[words.offsets]) - 1).clip(
        min=0
    )


def _chunk_slices(count: int, walks: RandomWalks) -> Iterator[slice]:
    size = max(1, _STEPS_PER_CHUNK // walks.coins.size)
    return (slice(start, start + size) for start in range(0, count, size))


@dataclass(frozen=True)
class _KeyTable:
    """The sorted keys of the items of one window width, and the item of each key."""

    width: int
    min_known_pairs: int
    walks: RandomWalks
    keys: np.ndarray
    item_nos: np.ndarray

    @classmethod
    def of(
        cls, items: dict[int, BenchmarkItem], width: int, walks: RandomWalks
    ) -> _KeyTable:
        numbered = [
            (no, window) for no, item in items.items() for window in item.windows()
        ]
        windows = np.array([window for _, window in numbered])
        keys = np.concatenate(
            [walks.keys(windows[some]) for some in _chunk_slices(len(windows), walks)]
        )
        item_nos = np.repeat(
            np.array([no for no, _ in numbered], np.int32), keys.shape[1]
        )
        order = np.argsort(keys, axis=None)
        edits = max(item.max_edits // item.n_parts for item in items.values())
        return cls(
            width, width - 1 - 2 * edits, walks, keys.ravel()[order], item_nos[order]
        )

    def candidates(self, texts: _HashedTexts) -> Iterator[tuple[int, int]]:
        """The item and the window's start, wherever the two share a key."""
        known = texts.known_before
        n_words = len(texts.words)
        in_window = known[self.width - 1 :][:n_words] - known[:n_words]
        starts = np.flatnonzero(in_window >= self.min_known_pairs)
        text_ends = texts.offsets[np.searchsorted(texts.offsets, starts, side="right")]
        ends = np.minimum(starts + self.width, text_ends)
        within_text = known[ends - 1] - known[starts] >= self.min_known_pairs
        starts = starts[within_text]
        ends = ends[within_text]

        for some in _chunk_slices(len(starts), self.walks):
            places = starts[some, None] + np.arange(self.width)
            windows = texts.words.take(places, mode="clip") * (
                places < ends[some, None]
            )
            keys = self.walks.keys(windows)
            first = np.searchsorted(self.keys, keys)
            shared = self.keys.take(first, mode="clip") == keys
            counts = (
                np.searchsorted(self.keys, keys[shared], side="right") - first[shared]
            )
            item_nos = self.item_nos[concat_ranges(first[shared], counts)].astype(
                np.int64
            )
            pairs = item_nos * n_words + np.repeat(
                starts[some][shared.nonzero()[0]], counts
            )
            yield from (divmod(pair, n_words) for pair in np.unique(pairs).tolist())


def _fit_walks_to_recall(
    items: Sequence[BenchmarkItem],
    width: int,
    known_pairs: np.ndarray,
    recall: float,
    seed: int,
) -> RandomWalks:
    """Add walks until the share `recall` of trial copies, edited to the limit, are candidates."""
    random = np.random.default_rng([seed, width])
    tried = random.integers(len(items), size=_RECALL_TRIALS).tolist()
    copies = [items[no].edited(random) for no in tried]
    offsets = lengths_to_offsets([len(copy) for copy in copies])
    texts = _HashedTexts.of(np.concatenate(copies), offsets, known_pairs)
    trial_at = np.repeat(np.arange(_RECALL_TRIALS), np.diff(offsets)).tolist()

    n_walks = 2
    while n_walks <= MAX_WALKS:
        walks = RandomWalks.draw(width, n_walks, seed)
        table = _KeyTable.of({no: items[no] for no in tried}, width, walks)
        found = {
            trial_at[at]
            for no, at in table.candidates(texts)
            if tried[trial_at[at]] == no
        }
        if len(found) >= recall * _RECALL_TRIALS:
            return walks
        n_walks *= 2
    raise ValueError(
        f"{MAX_WALKS} walks do not reach a recall of {recall}; allow fewer edits"
    )


@dataclass(frozen=True)
class BenchmarkIndex:
    items: list[BenchmarkItem]
    known_pairs: np.ndarray
    tables: list[_KeyTable]

    @classmethod
    def build(
        cls,
        benchmark: pa.Table,
        edit_share: float,
        recall: float,
        min_words: int,
        seed: int,
        min_chars: int = MIN_CHARS,
    ) -> BenchmarkIndex:
        words = Words.segmented(benchmark["text"].combine_chunks())
        sequences = np.split(words.hashes(), words.offsets[1:])[:-1]
        share = Fraction(str(edit_share))
        given = zip(
            benchmark["item_id"].to_pylist(),
            sequences,
            _count_chars(words),
            strict=True,
        )
        items = [
            BenchmarkItem(
                item_id,
                hashes,
                math.floor(share * len(hashes)) * (len(hashes) >= min_words),
            )
            for item_id, hashes, n_chars in given
            if len(hashes) >= max(min_words, 1) or n_chars >= max(min_chars, 1)
        ]
        table_bits = min((64 * len(words.starts)).bit_length(), _PAIR_TABLE_BITS)
        known_pairs = np.zeros(1 << table_bits, bool)
        by_width: dict[int, dict[int, BenchmarkItem]] = defaultdict(dict)
        for no, item in enumerate(items):
            known_pairs[_pair_slots(item.words, len(known_pairs))] = True
            by_width[item.width][no] = item

        tables = []
        for width, group in by_width.items():
            walks = _fit_walks_to_recall(
                list(group.values()), width, known_pairs, recall, seed
            )
            tables.append(_KeyTable.of(group, width, walks))
        return cls(items, known_pairs, tables)

    def search(self, texts: pa.Array) -> list[list[tuple[int | None, int, int, int]]]:
        """Per text: item, start, end (in code points) and edit distance of each verified match."""
        words = Words.segmented(texts)
        hashed = _HashedTexts.of(words.hashes(), words.offsets, self.known_pairs)
        candidates = sorted(
            found for table in self.tables for found in table.candidates(hashed)
        )
        matches = sorted(
            (low + start, low + end - 1, no, edits)
            for no, low, high in self._surroundings(candidates, words)
            for start, end, edits in find_approximate_matches(
                self.items[no].words.tolist(),
                hashed.words[low:high].tolist(),
                self.items[no].max_edits,
            )
        )
        first, last, nos, edits = np.array(matches, np.int64).reshape(-1, 4).T
        spans = words.character_spans(first, last)
        found = np.column_stack([words.text_of(first), nos, *spans, edits])
        leaks: list[list[tuple]] = [[] for _ in range(len(texts))]
        for text, no, *match in found.tolist():
            leaks[text].append((self.items[no].item_id, *match))
        return leaks

    def _surroundings(
        self, candidates: list[tuple[int, int]], words: Words
    ) -> list[list[int]]:
        """Item, start and end of the stretches that hold any match around the candidates."""
        texts = words.text_of(np.array([start for _, start in candidates], np.int64))
        bounds = zip(
            words.offsets[texts].tolist(),
            words.offsets[texts + 1].tolist(),
            strict=True,
        )
        stretches: list[list[int]] = []
        for (no, start), (text_start, text_end) in zip(candidates, bounds, strict=True):
            reach = len(self.items[no].words) + self.items[no].max_edits
            low = max(text_start, start - reach)
            high = min(text_end, start + 2 * reach)
            if stretches and stretches[-1][0] == no and low < stretches[-1][2]:
                stretches[-1][2] = high
            else:
                stretches.append([no, low, high])
        return stretches
