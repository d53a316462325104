"""Score text quality using logistic regression over hashed word n-grams.

The weights are learned with FTRL-Proximal (McMahan et al., "Ad click prediction", 2013), whose L1 term
leaves most of them at exactly zero. Each word contributes both lexical and word-shape features, so
low-quality text is detected even when it consists of unseen words.

Null text is scored as empty, and long text is not truncated. Scores depend only on the text, so duplicate
rows and rows without an id are also scored. Other columns are preserved, and empty input produces empty
output.
"""

import string
from dataclasses import dataclass, replace
from zlib import crc32

import numpy as np
from pyspark.sql import DataFrame

from tracelake.llm.batches import make_text_udf
from tracelake.llm.training import (
    SampleLimits,
    SparseRows,
    collect_training_data,
    sigmoid,
)
from tracelake.session import work_tables

HASH_BITS = 20
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)
_IS_SPACE = np.isin(np.arange(256), list(string.whitespace.encode()))
# Maps each byte to its character class for word-shape features. Punctuation maps to itself.
_BYTE_CLASS = np.frombuffer(
    bytes.maketrans(
        (string.ascii_uppercase + string.digits + string.ascii_lowercase).encode()
        + bytes(range(128, 256)),
        b"A" * 26 + b"0" * 10 + b"a" * (26 + 128),
    ),
    np.uint8,
).astype(np.uint32)


@dataclass(frozen=True)
class QualityModel:
    """A logistic regression model with one weight per hash bucket and an intercept."""

    weights: np.ndarray
    intercept: float

    def score(self, docs: DataFrame) -> DataFrame:
        """Add ``score``, the probability of label 1. Text with no words is scored by the intercept alone."""
        broadcast_model = docs.sparkSession.sparkContext.broadcast(
            (self.weights, self.intercept)
        )

        def score_batch(texts: list[bytes]) -> np.ndarray:
            weights, intercept = broadcast_model.value
            return sigmoid(ngram_features(texts).dot(weights) + intercept)

        return docs.withColumn("score", make_text_udf(score_batch, "double")("text"))


@dataclass(frozen=True)
class QualityTrainer:
    """Fits a ``QualityModel`` with one follow-the-regularized-leader (FTRL) update per example per epoch.

    Attributes:
        alpha: scales the per-weight learning rate, ``alpha / (beta + sqrt(sum of squared gradients))``.
    """

    sample: SampleLimits = SampleLimits(examples=8_000, text_bytes=32 << 20)
    epochs: int = 5
    alpha: float = 2.0
    beta: float = 0.1
    l1: float = 0.05
    l2: float = 0.001

    def fit(self, docs: DataFrame, labels_df: DataFrame) -> QualityModel:
        """Fit a model on a bounded sample of ``labels_df``. With no labels, every score is 0.5."""
        with work_tables(docs.sparkSession) as materialize:
            return self.fit_features(
                *collect_training_data(
                    self.sample.draw(docs, labels_df, materialize), ngram_features
                )
            )

    def fit_features(self, features: SparseRows, labels: np.ndarray) -> QualityModel:
        """Fit a model on precomputed features, applying updates in example order."""
        intercept_index = 1 << HASH_BITS
        linear_terms, squared_grads = np.zeros((2, intercept_index + 1))
        for row in np.tile(np.arange(len(labels)), self.epochs):
            row_slice = slice(*features.offsets[row : row + 2])
            indices = np.append(features.columns[row_slice], intercept_index)
            values = np.append(features.values[row_slice], 1)
            old_squared = squared_grads[indices]
            weights = self._leader(linear_terms[indices], old_squared)
            gradient = (sigmoid(weights @ values) - labels[row]) * values
            squared_grads[indices] = new_squared = old_squared + gradient**2
            linear_terms[indices] += (
                gradient
                - (np.sqrt(new_squared) - np.sqrt(old_squared)) / self.alpha * weights
            )
        weights = self._leader(linear_terms, squared_grads)
        return QualityModel(
            weights[:intercept_index].astype(np.float32),
            float(weights[intercept_index]),
        )

    def _leader(
        self, linear_terms: np.ndarray, squared_grads: np.ndarray
    ) -> np.ndarray:
        """Return the weights that minimize the regularized cumulative linearized loss."""
        soft_thresholded = np.sign(linear_terms) * np.maximum(
            np.abs(linear_terms) - self.l1, 0
        )
        return -soft_thresholded / (
            (self.beta + np.sqrt(squared_grads)) / self.alpha + self.l2
        )


def ngram_features(texts: list[bytes]) -> SparseRows:
    """Return hashed unigrams and bigrams of words and word shapes, weighted by ``sqrt(count / word count)``."""
    joined = b" " + b" ".join(texts) + b" "
    data = np.frombuffer(joined, np.uint8)
    word_boundaries = np.flatnonzero(np.diff(_IS_SPACE[data])) + 1
    starts = word_boundaries[::2]
    ends = word_boundaries[1::2]
    doc_indices = np.searchsorted(np.cumsum([len(text) + 1 for text in texts]), starts)
    bigram_ends = np.flatnonzero(doc_indices[1:] == doc_indices[:-1]) + 1

    word_hashes = np.fromiter(
        map(crc32, joined.lower().split()), np.uint32, len(starts)
    )
    length_buckets = np.minimum(np.log2(ends - starts), 5).astype(np.uint32)
    shapes = (
        _BYTE_CLASS[data[starts]] << 16
        | _BYTE_CLASS[data[ends - 1]] << 8
        | length_buckets << 1
    )
    shapes[bigram_ends] |= word_hashes[bigram_ends] == word_hashes[bigram_ends - 1]

    ngrams = [
        ngram
        for codes in (word_hashes, shapes)
        for ngram in (
            codes,
            codes[bigram_ends - 1] * _HASH_MULTIPLIER + codes[bigram_ends],
        )
    ]
    buckets = np.concatenate(ngrams) * _HASH_MULTIPLIER >> (32 - HASH_BITS)
    counts = SparseRows.counting(
        np.concatenate([doc_indices, doc_indices[bigram_ends]] * 2), buckets, len(texts)
    )
    return replace(
        counts, values=np.sqrt(counts.values / np.bincount(doc_indices)[counts.rows()])
    )
