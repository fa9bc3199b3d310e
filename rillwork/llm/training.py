"""Shared classifier utilities: bounded sampling of labelled texts and probability calibration."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col, xxhash64

from rillwork.llm.documents import select_id_and_text
from rillwork.operators.rows import aggregate

_LABEL_NOISE_RATE = 0.002
_RIDGE_PENALTY = 1e-2
_NEWTON_STEPS = 100


def sample_labelled_texts(
    docs: DataFrame, labels: DataFrame, label_col: str, max_rows: int
) -> DataFrame:
    """Return `text` and `label` for at most `max_rows` labelled documents, sampled by id hash.

    Labels other than 0 and 1 are ignored, and a document with both is labelled 1.
    """
    int_labels = labels.select("doc_id", col(label_col).cast("int").alias("label"))
    doc_labels = aggregate(
        int_labels.where("doc_id IS NOT NULL AND label IN (0, 1)"),
        ["doc_id"],
        label="max(label)",
    )
    sampled_labels = doc_labels.orderBy(xxhash64("doc_id"), "doc_id").limit(max_rows)
    return (
        select_id_and_text(docs)
        .join(broadcast(sampled_labels), "doc_id")
        .select("text", "label")
    )


def _sigmoid(values: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(values / 2)


@dataclass(frozen=True)
class Calibration:
    """Logistic calibration that maps a raw score to the probability of label 1."""

    intercept: float
    slope: float
    lowest: float = 0.0
    highest: float = 1.0

    @classmethod
    def fit(cls, scores: np.ndarray, labels: np.ndarray) -> Calibration:
        """Fit a logistic regression, bounding its output away from 0 and 1 based on class counts.

        Label noise is modelled so that a few mislabelled examples do not flatten the curve.
        """
        likelihood_if_positive = np.where(
            labels == 1, 1 - _LABEL_NOISE_RATE, _LABEL_NOISE_RATE
        )
        mean, std = (scores.mean(), scores.std()) if len(labels) else (0.0, 0.0)
        std = max(std, 1e-6)
        features = np.column_stack([np.ones(len(labels)), (scores - mean) / std])
        weights = np.zeros(2)
        for _ in range(_NEWTON_STEPS):
            probs = _sigmoid(features @ weights)
            posteriors = (
                probs
                * likelihood_if_positive
                / (
                    probs * likelihood_if_positive
                    + (1 - probs) * (1 - likelihood_if_positive)
                )
            )
            hessian = features.T * (
                probs * (1 - probs)
            ) @ features + _RIDGE_PENALTY * np.eye(2)
            step = np.linalg.solve(
                hessian, features.T @ (posteriors - probs) - _RIDGE_PENALTY * weights
            )
            weights += step / max(1.0, np.abs(step).max())
        slope = float(weights[1] / std)
        n_positive = int(labels.sum())
        min_prob = 1 / (len(labels) - n_positive + 2)
        max_prob = (n_positive + 1) / (n_positive + 2)
        return cls(float(weights[0] - slope * mean), slope, min_prob, max_prob)

    def probability(self, scores: np.ndarray) -> np.ndarray:
        unscaled_probs = _sigmoid(self.intercept + self.slope * scores)
        return self.lowest + (self.highest - self.lowest) * unscaled_probs
