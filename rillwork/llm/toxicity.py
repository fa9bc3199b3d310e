"""Detect toxic passages and use them to score documents.

Each word is scored by its log-odds of occurring in a toxic document, with a Dirichlet prior based
on its stem. A linear scan finds all maximal scoring segments of a text. In clean text, segment
scores follow an extreme value distribution (Karlin and Altschul, 1990), which gives a significance
test for any text length. The significant segments are summed to produce the document's score.

Counting is a Spark aggregation over a bounded sample; scoring is a single pass with no shuffle.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, col, desc

from rillwork.llm.arrays import mix64, lengths_to_offsets
from rillwork.llm.batches import (
    BATCH_BYTES,
    Columns,
    map_texts,
    share,
    with_text_columns,
)
from rillwork.llm.documents import nest_row_with_text
from rillwork.llm.segments import Segments, maximal_segments
from rillwork.llm.training import Calibration, sample_labelled_texts
from rillwork.llm.words import Words
from rillwork.operators.rows import aggregate
from rillwork.storage import materialize, temporary_tables

SCORE_SCHEMA = (
    "score double, passages array<struct<start: bigint, end: bigint, p_value: double>>"
)

STEM_BYTES = 5
# Weight of the prior, as a pseudo-count of documents.
PRIOR_STRENGTH = 2.0
# Log-odds within this many standard errors of zero are treated as noise and set to zero.
MIN_Z_SCORE = 3.0
# Per-word penalty on a segment's score, so a passage ends after a few dozen neutral words.
WORD_COST = 0.05
SIGNIFICANCE = 0.05

_SKETCH_WORDS = 5


def _logit(prob: np.ndarray | float) -> np.ndarray:
    return np.log(prob / (1 - prob))


def _hash_words_and_stems(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """Return word hashes and stem hashes, which differ even when a word equals its stem."""
    return words.hashes().view(np.int64), ~words.hashes(STEM_BYTES).view(np.int64)


@dataclass(frozen=True)
class WordOdds:
    """Toxic and total document frequencies for each word and stem.

    Both count arrays end with a zero, used for out-of-vocabulary tokens.
    """

    tokens: pd.Index
    toxic: np.ndarray
    seen: np.ndarray
    toxic_share: float

    def segments(
        self, words: Words, training_labels: np.ndarray | None = None
    ) -> Segments:
        """Find maximal scoring segments. Pass `training_labels` for leave-one-out scoring."""
        word_idx, stem_idx = map(self.tokens.get_indexer, _hash_words_and_stems(words))
        prob, log_odds = self.toxic_share, 0.0
        is_significant = np.zeros(len(word_idx), bool)
        for token_idx in (stem_idx, word_idx):
            n_toxic = self.toxic[token_idx]
            n_docs = self.seen[token_idx]
            if training_labels is not None:
                n_toxic = np.maximum(
                    n_toxic - np.repeat(training_labels, words.counts), 0
                )
                n_docs = np.maximum(n_docs - 1, 0)
            prob = (n_toxic + PRIOR_STRENGTH * prob) / (n_docs + PRIOR_STRENGTH)
            log_odds = _logit(prob) - _logit(self.toxic_share)
            precision = (
                (n_docs + PRIOR_STRENGTH) * self.toxic_share * (1 - self.toxic_share)
            )
            is_significant |= log_odds**2 * precision >= MIN_Z_SCORE**2
        return maximal_segments(log_odds * is_significant - WORD_COST, words.offsets)


@dataclass(frozen=True)
class ExtremeValueDistribution:
    """Null distribution of segment scores.

    A clean text of n words is expected to have `rate * n * exp(-decay * s)` segments scoring >= s.
    """

    rate: float
    decay: float

    @classmethod
    def fit(
        cls, n_words: int, n_segments: int, total_score: float
    ) -> ExtremeValueDistribution:
        """Fit by maximum likelihood, adding one pseudo-segment in case the clean texts have none."""
        return cls(
            (n_segments + 1) / (n_words + 1000), (n_segments + 1) / (total_score + 1)
        )

    def judge(
        self, scores: np.ndarray, texts: np.ndarray, n_words: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each segment's p-value and each text's evidence from its significant segments."""
        normalized_scores = self.decay * scores - np.log(self.rate * n_words[texts])
        p_values = -np.expm1(-np.exp(-normalized_scores))
        totals = np.bincount(
            texts, normalized_scores * (p_values <= SIGNIFICANCE), len(n_words)
        )
        return p_values, np.log1p(totals)


@dataclass(frozen=True)
class ToxicityModel:
    odds: WordOdds
    law: ExtremeValueDistribution
    calibration: Calibration

    def assess(self, texts: pa.Array) -> Columns:
        words = Words.alphanumeric(texts)
        segments = self.odds.segments(words)
        text_idx = words.text_of(segments.first)
        p_values, evidence = self.law.judge(segments.score, text_idx, words.counts)
        is_significant = p_values <= SIGNIFICANCE
        spans = words.character_spans(
            segments.first[is_significant], segments.last[is_significant]
        )
        passages = pa.StructArray.from_arrays(
            [*spans, p_values[is_significant]], ["start", "end", "p_value"]
        )
        offsets = lengths_to_offsets(
            np.bincount(text_idx[is_significant], minlength=len(texts))
        )
        return {
            "score": self.calibration.probability(evidence),
            "passages": pa.ListArray.from_arrays(offsets, passages),
        }


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    label: str = "toxic",
    max_training_rows: int = 50_000,
    max_vocabulary: int = 500_000,
) -> ToxicityModel:
    """Train on at most `max_training_rows` documents marked 1 (toxic) or 0 in `labels`.

    The model keeps the `max_vocabulary` most frequent words and stems, which bounds its size. Null
    ids and labels are ignored. Repeated rows, duplicate texts and most near-duplicates count once,
    so their neutral words are not learned as toxic. With no labels, every score is 0.5.
    """
    sample = sample_labelled_texts(docs, labels, label, max_training_rows)
    sketched = with_text_columns(sample, _minhash_sketch, "sketch bigint")
    with temporary_tables(docs.sparkSession):
        training_data = materialize(
            aggregate(sketched, ["sketch", "label"], text="min(text)")
        )
        odds = _count_tokens(training_data, max_vocabulary)
        return _calibrate_model(
            odds, materialize(_score_leave_one_out(training_data, odds))
        )


def _calibrate_model(odds: WordOdds, segment_scores: DataFrame) -> ToxicityModel:
    clean_totals = segment_scores.where("label = 0").selectExpr(
        "sum(n_words)",
        "sum(size(scores))",
        "sum(aggregate(scores, 0D, (a, b) -> a + b))",
    )
    distribution = ExtremeValueDistribution.fit(
        *[total or 0 for total in clean_totals.first()]
    )

    @arrow_udf("double")
    def compute_evidence(scores, n_words):
        text_idx = scores.value_parent_indices().to_numpy()
        return pa.array(
            distribution.judge(
                scores.flatten().to_numpy(), text_idx, n_words.to_numpy()
            )[1]
        )

    calibration_data = segment_scores.select(
        compute_evidence("scores", "n_words").alias("evidence"), "label"
    ).toArrow()
    calibration_data = calibration_data.sort_by(
        [("evidence", "ascending"), ("label", "ascending")]
    )
    calibration = Calibration.fit(
        calibration_data["evidence"].to_numpy(), calibration_data["label"].to_numpy()
    )
    return ToxicityModel(odds, distribution, calibration)


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add `score`, the probability that `text` is toxic, and its significant `passages`.

    A passage is a code point range with a p-value: the probability that clean text of the same
    length contains one scoring at least as high. Texts of any length are scanned in full, and rows
    are scored independently, so duplicate rows get identical results. A null or empty text has no
    passages and gets the same score as any other text without passages. Other columns pass through
    unchanged, including nulls; existing `score` or `passages` columns are replaced.
    """
    model_bc = share(docs.sparkSession, model)
    return with_text_columns(
        docs, lambda texts: model_bc.value.assess(texts), SCORE_SCHEMA
    )


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = 0.7
) -> DataFrame:
    """Return the rows that score below `threshold`, with their original columns unchanged."""
    scored = score_toxicity(nest_row_with_text(docs), model)
    return scored.where(col("score") < threshold).select("row.*")


def _minhash_sketch(texts: pa.Array) -> Columns:
    shingles, offsets = Words.between_spaces(texts).shingle_sets(_SKETCH_WORDS)
    min_hashes = np.append(shingles.view(np.int64), 0)[offsets[:-1]]
    return {"sketch": min_hashes * (np.diff(offsets) > 0)}


def _count_tokens(training_data: DataFrame, max_vocabulary: int) -> WordOdds:
    def count_batch(batch: pa.RecordBatch) -> Columns:
        words = Words.alphanumeric(batch["text"])
        tokens = np.concatenate(_hash_words_and_stems(words))
        text_idx = np.tile(np.repeat(np.arange(len(batch)), words.counts), 2)
        is_first_in_text = ~pd.Index(
            tokens ^ mix64(text_idx).view(np.int64)
        ).duplicated()
        codes, distinct_tokens = pd.factorize(tokens[is_first_in_text])
        is_toxic = batch["label"].to_numpy()[text_idx[is_first_in_text]] == 1
        return {
            "token": distinct_tokens,
            "toxic": np.bincount(codes[is_toxic], minlength=len(distinct_tokens)),
            "seen": np.bincount(codes),
        }

    partial_counts = map_texts(
        training_data,
        count_batch,
        "token bigint, toxic bigint, seen bigint",
        4 * BATCH_BYTES,
    )
    counts = materialize(
        aggregate(partial_counts, ["token"], toxic="sum(toxic)", seen="sum(seen)")
    )
    toxic_count, total_count = (
        total or 0 for total in counts.selectExpr("sum(toxic)", "sum(seen)").first()
    )
    vocabulary = (
        counts.where("seen > 1")
        .orderBy(desc("seen"), "token")
        .limit(max_vocabulary)
        .toArrow()
    )
    return WordOdds(
        pd.Index(vocabulary["token"].to_numpy()),
        np.append(vocabulary["toxic"].to_numpy(), 0),
        np.append(vocabulary["seen"].to_numpy(), 0),
        (toxic_count + 1) / (total_count + 2),
    )


def _score_leave_one_out(training_data: DataFrame, odds: WordOdds) -> DataFrame:
    """Return each training text's segment scores, using counts from all the other texts."""
    odds_bc = share(training_data.sparkSession, odds)

    def score_batch(batch: pa.RecordBatch) -> Columns:
        words = Words.alphanumeric(batch["text"])
        segments = odds_bc.value.segments(words, batch["label"].to_numpy())
        offsets = np.searchsorted(segments.first, words.offsets)
        scores = pa.ListArray.from_arrays(offsets, segments.score)
        return {"label": batch["label"], "n_words": words.counts, "scores": scores}

    return map_texts(
        training_data, score_batch, "label int, n_words bigint, scores array<double>"
    )
