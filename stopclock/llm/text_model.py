"""A lightweight text quality classifier: logistic regression on a piecewise linear expansion of a few features.

The features describe a text's structure, not its vocabulary, so one model serves all languages that have labels.
"""

import math
import string
from dataclasses import dataclass
from typing import Self

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stopclock.llm.tasks import ngram_hashes, arrow_row_udf, word_hashes
from stopclock.llm.texts import sanitize_text

# Character classes whose frequencies are used as features: uppercase, digits, newlines and groups of punctuation.
_CHARACTER_CLASSES = (
    string.ascii_uppercase,
    string.digits,
    "\n",
    ".,;:",
    "!?",
    "\"'()-",
    "|/\\<>[]{}",
    "#$%&*+=@^_`~",
)
_BYTE_CLASS_MATRIX = np.array(
    [
        [chr(byte) in char_class for byte in range(256)]
        for char_class in _CHARACTER_CLASSES
    ],
    float,
)
# Knots of the piecewise linear basis. All features lie between 0 and 1.
_KNOTS = np.arange(0, 1, 0.2)
_NEWTON_STEPS = 50


def statistics(text: bytes) -> np.ndarray | None:
    """Extract character class, repetition and length features. Return ``None`` if the text has no words."""
    words = word_hashes(text.lower().split())
    if not len(words):
        return None
    word_counts = np.unique(words, return_counts=True)[1]
    trigrams = np.sort(ngram_hashes(words, 3))
    repeat_counts = (
        len(words) - len(word_counts),
        word_counts.max() - 1,
        np.count_nonzero(words[1:] == words[:-1]),
        np.count_nonzero(trigrams[1:] == trigrams[:-1]),
    )
    char_ratios = (
        _BYTE_CLASS_MATRIX
        @ np.bincount(np.frombuffer(text, np.uint8), minlength=256)
        / len(text)
    )
    ratios = np.concatenate(
        [
            char_ratios,
            np.array(repeat_counts) / len(words),
            [len(words) / len(text), 1 / len(words)],
        ]
    )
    # The square root spreads out small ratios, where texts differ the most.
    return np.sqrt(ratios)


def _hinge_basis(features: np.ndarray) -> np.ndarray:
    return np.maximum(features[..., None] - _KNOTS, 0).reshape(*features.shape[:-1], -1)


@dataclass(frozen=True)
class TextModel:
    """``prior`` is the smoothed fraction of good training texts. Without ``weights`` the model predicts the prior."""

    prior: float
    weights: np.ndarray | None = None
    intercept: float = 0.0

    @classmethod
    def fit(cls, features: np.ndarray, labels: np.ndarray, ridge: float = 0.01) -> Self:
        """Fit to rows of ``statistics`` by Newton's method. Unless both classes are present, fit only the prior."""
        prior = float(labels.sum() + 1) / (len(labels) + 2)
        if labels.all() or not labels.any():
            return cls(prior)
        design = np.column_stack([np.ones(len(labels)), _hinge_basis(features)])
        penalty = np.diag([1e-6, *[ridge] * (design.shape[1] - 1)])
        weights = np.zeros(design.shape[1])
        for _ in range(_NEWTON_STEPS):
            probabilities = (1 + np.tanh(design @ weights / 2)) / 2
            hessian = (
                design.T * (probabilities * (1 - probabilities))
            ) @ design + penalty
            step = np.linalg.solve(
                hessian, design.T @ (labels - probabilities) - penalty @ weights
            )
            weights += step
            if np.abs(step).max() < 1e-8:
                break
        return cls(prior, weights[1:], float(weights[0]))

    @property
    def prior_log_odds(self) -> float:
        return math.log(self.prior / (1 - self.prior))

    def evidence(self, text: bytes) -> float | None:
        """Return the log-likelihood ratio of good versus bad quality, or ``None`` if the text has no words."""
        if (features := statistics(text)) is None:
            return None
        if self.weights is None:
            return 0.0
        return (
            float(_hinge_basis(features) @ self.weights)
            + self.intercept
            - self.prior_log_odds
        )


def train_text_model(
    documents: DataFrame, labels: DataFrame, max_examples: int = 50_000
) -> TextModel:
    """Train on a deterministic sample of at most ``max_examples`` labelled documents.

    ``labels`` has ``doc_id`` and ``quality``, 1 for good and 0 for bad. Other label values, null ids, ids with
    conflicting labels and texts without words are ignored. Examples are deduplicated by ``doc_id``.
    """
    sample = (
        labels.filter(F.col("quality").isin(0, 1) & F.col("doc_id").isNotNull())
        .groupBy("doc_id")
        .agg(F.avg("quality").alias("good"))
        .filter(F.col("good").isin(0, 1))
        .join(documents.select("doc_id").distinct(), "doc_id", "semi")
        .orderBy(F.xxhash64("doc_id"), "doc_id")
        .limit(max_examples)
    )
    features = arrow_row_udf(
        lambda: statistics, "array<double>", sanitize_text().cast("binary")
    )
    examples = (
        documents.select("doc_id", "text")
        .join(F.broadcast(sample), "doc_id")
        .select("doc_id", "good", features.alias("values"))
        .groupBy("doc_id", "good")
        .agg(F.min("values").alias("values"))
        .dropna()
        .toArrow()
        .sort_by("doc_id")
    )
    return TextModel.fit(
        np.array(list(examples["values"].to_numpy())), examples["good"].to_numpy()
    )
