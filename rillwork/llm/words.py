"""Vectorized tokenization, hashing and shingling of texts, with no Python object per word."""

from __future__ import annotations

import string
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from rillwork.llm.arrays import (
    GOLDEN_RATIO_64,
    mix64,
    lengths_to_offsets,
    concat_ranges,
)

_SPACE = ord(" ")
_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


def _build_translation_table(separators: str) -> bytes:
    """Build a byte translation table that lowercases A-Z and maps the separators to spaces."""
    from_chars = string.ascii_uppercase + separators
    return bytes.maketrans(
        from_chars.encode(), string.ascii_lowercase.ljust(len(from_chars)).encode()
    )


_WHITESPACE_TABLE = _build_translation_table(string.whitespace)
_SYMBOL_TABLE = _build_translation_table(
    "".join(chr(code) for code in range(128) if not chr(code).isalnum())
)
_NON_ASCII_SYMBOLS = r"[^\x00-\x7F\pL\pM\pN]"
# Flattened [start, end) code point ranges of scripts written without spaces between words.
_UNSPACED_SCRIPT_RANGES = np.ravel(
    [
        (0x0E00, 0x0F00),  # Thai, Lao
        (0x1000, 0x10A0),  # Myanmar
        (0x1780, 0x1800),  # Khmer
        (0x1950, 0x1AB0),  # Tai scripts, Buginese
        (0x1B00, 0x1B80),  # Balinese
        (0x3000, 0x3130),  # Kana, Bopomofo
        (0x31A0, 0xA4D0),  # Han, Yi
        (0xA980, 0xAA00),  # Javanese
        (0xF900, 0xFB00),  # Han compatibility forms
        (0xFF66, 0xFFA0),  # Half-width kana
        (0x20000, 0x40000),  # Rare Han
    ]
)


def to_utf8_bytes(texts: pa.Array) -> list[bytes]:
    """Return the UTF-8 bytes of each text, treating nulls as empty strings."""
    return texts.cast(pa.large_binary()).fill_null(b"").to_pylist()


@dataclass(frozen=True)
class Words:
    """Flattened words of a batch of texts. Text `i` spans words `offsets[i]:offsets[i + 1]`."""

    data: np.ndarray
    text_starts: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray

    @classmethod
    def between_spaces(cls, texts: pa.Array) -> Words:
        """Tokenize on ASCII whitespace, lowercasing A-Z."""
        return cls._split(texts, _WHITESPACE_TABLE)

    @classmethod
    def alphanumeric(cls, texts: pa.Array) -> Words:
        """Tokenize into lowercased runs of letters and digits in any script."""
        normalized = pc.replace_substring_regex(
            pc.utf8_lower(texts), _NON_ASCII_SYMBOLS, " "
        )
        return cls._split(normalized, _SYMBOL_TABLE)

    @classmethod
    def segmented(cls, texts: pa.Array) -> Words:
        """Tokenize like `alphanumeric`, but split scripts without spaces into single characters."""
        words = cls.alphanumeric(texts)
        data = words.data
        lead_indices = np.flatnonzero(data >= 0xE0)
        byte1, byte2, byte3, byte4 = (
            data[lead_indices + i].astype(np.int32) for i in range(4)
        )
        is_four_byte = byte1 >= 0xF0
        code_points = (byte1 & 0x0F) << 12 | (byte2 & 0x3F) << 6 | byte3 & 0x3F
        code_points = np.where(
            is_four_byte, code_points << 6 | byte4 & 0x3F, code_points
        )
        is_unspaced = (
            np.searchsorted(_UNSPACED_SCRIPT_RANGES, code_points, side="right") % 2 == 1
        )
        if not is_unspaced.any():
            return words

        is_boundary = np.zeros(len(data), bool)
        is_boundary[lead_indices[is_unspaced]] = is_boundary[
            (lead_indices + 3 + is_four_byte)[is_unspaced]
        ] = True
        splits = np.flatnonzero(is_boundary)
        splits = splits[(data[splits - 1] != _SPACE) & (data[splits] != _SPACE)]
        starts, ends = (
            np.sort(np.append(bounds, splits), kind="stable")
            for bounds in (words.starts, words.ends)
        )
        offsets = np.searchsorted(starts, words.text_starts)
        return replace(words, starts=starts, ends=ends, offsets=offsets)

    @classmethod
    def _split(cls, texts: pa.Array, translation_table: bytes) -> Words:
        encoded = to_utf8_bytes(texts)
        # Pad the buffer so that an 8-byte read from any position in a word stays in bounds.
        data = np.frombuffer(
            b" ".join([b"", *encoded, b" " * 8]).translate(translation_table), np.uint8
        )
        in_word = data != _SPACE
        boundaries = np.flatnonzero(in_word[1:] != in_word[:-1]) + 1
        starts = boundaries[::2].copy()
        ends = boundaries[1::2].copy()
        text_starts = lengths_to_offsets([len(text) + 1 for text in encoded]) + 1
        return cls(
            data, text_starts, starts, ends, np.searchsorted(starts, text_starts)
        )

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.offsets)

    def text_of(self, word_indices: np.ndarray) -> np.ndarray:
        """Return the index of the text that contains each given word."""
        return np.searchsorted(self.offsets, word_indices, side="right") - 1

    def hashes(self, max_bytes: int | None = None) -> np.ndarray:
        """Return a 64-bit hash of each word, using only its first `max_bytes` bytes if set."""
        uint64_view = np.ndarray(len(self.data) - 7, "<u8", self.data, strides=(1,))
        lengths = (self.ends - self.starts).clip(max=max_bytes)
        first_blocks = (
            uint64_view[self.starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)]
        )
        hashes = mix64(first_blocks + lengths.view(np.uint64) * GOLDEN_RATIO_64)

        long_words = np.flatnonzero(lengths > 8)
        tail_counts = (lengths[long_words] - 1) // 8
        word_indices = np.repeat(long_words, tail_counts)
        byte_offsets = 8 * concat_ranges(1, tail_counts)
        tail_blocks = uint64_view[self.starts[word_indices] + byte_offsets]
        tail_blocks &= _LOW_BYTE_MASKS[
            np.minimum(lengths[word_indices] - byte_offsets, 8)
        ]
        np.add.at(hashes, word_indices, mix64(tail_blocks ^ mix64(byte_offsets)))
        return hashes

    def character_spans(
        self, first: np.ndarray, last: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the start and end code point offsets of words `first` to `last` in their text."""
        continuation_indices = np.flatnonzero(self.data & 0xC0 == 0x80)
        text_starts = self.text_starts[self.text_of(first)]
        origin, start, end = (
            byte_offsets - np.searchsorted(continuation_indices, byte_offsets)
            for byte_offsets in (text_starts, self.starts[first], self.ends[last])
        )
        return start - origin, end - origin

    def shingle_sets(self, width: int) -> tuple[np.ndarray, np.ndarray]:
        """Return each text's sorted, distinct `width`-word shingle hashes, and their offsets.

        A text with fewer than `width` words yields one shingle; a text with no words yields none.
        """
        counts = self.counts
        padded_starts = self.offsets[:-1] + (width - 1) * np.arange(len(counts))
        padded_hashes = np.zeros(
            self.offsets[-1] + (width - 1) * (len(counts) + 1), np.uint64
        )
        padded_hashes[concat_ranges(padded_starts, counts)] = self.hashes()
        rolling_hashes = np.zeros(len(padded_hashes) - width + 1, np.uint64)
        for shift in range(width):
            rolling_hashes *= GOLDEN_RATIO_64
            rolling_hashes += padded_hashes[shift : shift + len(rolling_hashes)]

        sizes = np.where(counts > 0, np.maximum(counts - width + 1, 1), 0)
        shingles = mix64(rolling_hashes[concat_ranges(padded_starts, sizes)])
        offsets = lengths_to_offsets(sizes)
        for text_shingles in np.split(shingles, offsets[1:-1]):
            text_shingles.sort()
        is_first = np.ones(len(shingles) + 1, bool)
        is_first[1:-1] = shingles[1:] != shingles[:-1]
        is_first[offsets] = True
        return shingles[is_first[:-1]], offsets - np.searchsorted(
            np.flatnonzero(~is_first), offsets
        )
