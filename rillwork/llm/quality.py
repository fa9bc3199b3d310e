"""Score text quality using dictionary compression.

One zstandard dictionary is trained on good text and another on bad text. A text compresses better
with the dictionary of the class it resembles. The bytes saved per input byte are calibrated on
held-out texts to give the probability that the text is good.

On longer inputs, the compressor relies on the text's own history more than the dictionary, so
texts are compressed in short chunks. Scoring takes a single pass with no shuffle.
"""

from __future__ import annotations

import random
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql.functions import xxhash64

from rillwork.llm.batches import Columns, with_text_columns
from rillwork.llm.training import Calibration, sample_labelled_texts
from rillwork.llm.words import to_utf8_bytes

SCORE_SCHEMA = "score double, saving double"

CHUNK_BYTES = 1024
DICTIONARY_BYTES = 2**15
TRAINING_CHUNKS_PER_TEXT = 3

_COMPRESSION_LEVEL = 3
_NUM_FOLDS = 3
_PRIOR_BYTES = 64
_SEGMENT_BYTES = 200
_MATCH_BYTES = 6


def _pieces(text: bytes) -> list[bytes]:
    """Split the text into evenly sized chunks of at most `CHUNK_BYTES`."""
    n_chunks = -(-len(text) // CHUNK_BYTES)
    return [
        text[i * len(text) // n_chunks : (i + 1) * len(text) // n_chunks]
        for i in range(n_chunks)
    ]


def _train_dictionary(chunks: list[bytes], dict_size: int) -> bytes:
    try:
        dictionary = zstandard.train_dictionary(
            dict_size,
            chunks,
            k=_SEGMENT_BYTES,
            d=_MATCH_BYTES,
            level=_COMPRESSION_LEVEL,
        )
    except zstandard.ZstdError:
        # A sample that is too small to train on can be used directly as a raw dictionary.
        return b"".join(chunks)[:DICTIONARY_BYTES]
    return dictionary.as_bytes()


@dataclass(frozen=True)
class CompressionDictionaries:
    bad: bytes
    good: bytes

    @classmethod
    def train(
        cls, texts: Sequence[list[bytes]], labels: np.ndarray
    ) -> CompressionDictionaries:
        """Train one dictionary per class, sizing both for the smaller class to avoid size bias."""
        chunks_by_class = [
            [chunk for i in np.flatnonzero(labels == label) for chunk in texts[i]]
            for label in (0, 1)
        ]
        dict_size = min(
            DICTIONARY_BYTES,
            *[sum(map(len, chunks)) // 2 for chunks in chunks_by_class],
        )
        return cls(
            *[_train_dictionary(chunks, dict_size) for chunks in chunks_by_class]
        )

    def bytes_saved(self, texts: Sequence[list[bytes]]) -> np.ndarray:
        """Return the bytes saved on each text by the good dictionary relative to the bad one."""
        compressed_sizes = []
        for dict_bytes in (self.bad, self.good):
            dictionary = zstandard.ZstdCompressionDict(dict_bytes)
            compress = zstandard.ZstdCompressor(
                _COMPRESSION_LEVEL, dictionary, write_dict_id=False
            ).compress
            compressed_sizes.append(
                [sum(len(compress(chunk)) for chunk in chunks) for chunks in texts]
            )
        return np.subtract(*compressed_sizes)


def _smoothed_savings_per_byte(
    bytes_saved: np.ndarray, texts: Sequence[list[bytes]], prior: float
) -> np.ndarray:
    """Return savings per byte, shrunk towards `prior` as short texts are noisy, or 0 if empty."""
    lengths = np.array([sum(map(len, chunks)) for chunks in texts])
    return np.where(
        lengths > 0,
        (bytes_saved + prior * _PRIOR_BYTES) / (lengths + _PRIOR_BYTES),
        0.0,
    )


@dataclass(frozen=True)
class QualityModel:
    dictionaries: CompressionDictionaries
    usual_saving: float
    calibration: Calibration

    def assess(self, texts: pa.Array) -> Columns:
        chunked = [_pieces(text) for text in to_utf8_bytes(texts)]
        savings = _smoothed_savings_per_byte(
            self.dictionaries.bytes_saved(chunked), chunked, self.usual_saving
        )
        return {"score": self.calibration.probability(savings), "saving": savings}


def fit_quality(
    docs: DataFrame,
    labels: DataFrame,
    label: str = "quality",
    max_training_rows: int = 10_000,
) -> QualityModel:
    """Fit a model on at most `max_training_rows` documents labelled 1 (good) or 0 (bad).

    At most `TRAINING_CHUNKS_PER_TEXT` chunks are randomly sampled from each document, so long
    texts do not dominate. By default, the sample is at most 30 MB. Null IDs and labels are
    skipped, and rows and texts are deduplicated. If there are no labels, every score is 0.5.
    """
    sample = sample_labelled_texts(docs, labels, label, max_training_rows)
    chunked = with_text_columns(sample, _sample_chunks, "pieces array<binary>")
    deduplicated = chunked.select(
        xxhash64("text").alias("key"), "label", "pieces"
    ).distinct()
    train_table = (
        deduplicated.orderBy("key", "label").limit(max_training_rows).toArrow()
    )
    texts = train_table["pieces"].to_pylist()
    targets = train_table["label"].to_numpy()

    folds = np.arange(len(texts)) % _NUM_FOLDS
    bytes_saved = np.zeros(len(texts))
    for fold in range(_NUM_FOLDS):
        held_out = np.flatnonzero(folds == fold)
        fold_dictionaries = CompressionDictionaries.train(
            texts, np.where(folds == fold, -1, targets)
        )
        bytes_saved[held_out] = fold_dictionaries.bytes_saved(
            [texts[i] for i in held_out]
        )
    prior = (
        float(np.median(_smoothed_savings_per_byte(bytes_saved, texts, 0.0)))
        if texts
        else 0.0
    )
    calibration = Calibration.fit(
        _smoothed_savings_per_byte(bytes_saved, texts, prior), targets
    )
    return QualityModel(
        CompressionDictionaries.train(texts, targets), prior, calibration
    )


def score_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """Add `score`, the probability that `text` is good, and `saving`, the feature it is based on.

    Texts are never truncated and rows are scored independently, so duplicate rows get identical
    results. Null or empty text has a saving of 0 and is scored like any other text with that
    saving. Other columns pass through unchanged, including nulls. Existing `score` and `saving`
    columns are overwritten.
    """
    return with_text_columns(docs, model.assess, SCORE_SCHEMA)


def _sample_chunks(texts: pa.Array) -> Columns:
    samples = []
    for text in to_utf8_bytes(texts):
        chunks = _pieces(text)
        sample_size = min(len(chunks), TRAINING_CHUNKS_PER_TEXT)
        samples.append(random.Random(len(text)).sample(chunks, sample_size))
    return {"pieces": samples}
