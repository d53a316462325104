"""Toxicity classifier based on a bag of subwords (Joulin et al., "Bag of tricks", 2016).

Each text is represented by the mean embedding of its words' character n-grams and classified by a linear
softmax layer. The embeddings and the softmax layer are trained jointly. A misspelled or inflected insult
shares most of its n-grams with the forms seen in training, so it gets a similar score.

Only n-grams that are overrepresented in toxic texts get an embedding; all others map to zero. Without this
feature selection, noise from the many irrelevant words would dominate the few informative ones.

Null text is scored as empty, and long text is not truncated. Scores depend only on the text, so duplicate
rows and rows with a null id are scored too. Other columns pass through, and empty input gives empty output.
"""

import unicodedata
from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tracelake.functions.values import sum_or_zero
from tracelake.llm.batches import encode_utf8, iter_chunks, make_text_udf
from tracelake.llm.training import SampleLimits, SparseRows, collect_training_data
from tracelake.session import work_tables

HASH_BITS = 22
SHORTEST, LONGEST = 3, 6
BLOCK_CHARACTERS = 1 << 19
# Long texts contain almost any n-gram once, so document frequency is weighted. A text counts fully only if the
# discounted count reaches this fraction of its n-grams (about one word in 200), and proportionally below that.
WITNESS_SHARE, DISCOUNT = 1 / 4_000, 0.9
# Document frequencies use fixed-point integers so that their sums do not depend on row order.
_PARTS = 100
_COUNT_COLUMNS = ("clean_count", "toxic_count", "clean_parts", "toxic_parts")
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)
_BOUNDARY = ord(" ")
# Code point lookup up to CJK punctuation. Everything except letters, marks and digits maps to a word boundary.
_NORMALIZED_CODE_POINTS = np.array(
    [
        code_point if unicodedata.category(chr(code_point))[0] in "LMN" else _BOUNDARY
        for code_point in range(0x3040)
    ],
    np.uint32,
)


@dataclass(frozen=True)
class ToxicityModel:
    """An embedding for each hashed n-gram in ``vocabulary``, and a softmax layer for labels 0 and 1."""

    vocabulary: np.ndarray
    embeddings: np.ndarray
    output: np.ndarray
    bias: np.ndarray

    def score(self, docs: DataFrame) -> DataFrame:
        """Add ``score``, the probability of label 1. Text with no words is scored from the bias alone."""
        broadcast_model = docs.sparkSession.sparkContext.broadcast(
            (self.vocabulary, self.embeddings @ self.output, self.bias)
        )

        def score_texts(texts: list[bytes]) -> np.ndarray:
            vocabulary, logits, bias = broadcast_model.value
            return _predict_probabilities(
                build_subword_bags(texts, vocabulary), logits, bias
            )[:, 1]

        return docs.withColumn("score", make_text_udf(score_texts, "double")("text"))


@dataclass(frozen=True)
class ToxicityTrainer:
    """Fits a ``ToxicityModel`` on a bounded sample, minimizing cross-entropy with Adam.

    Attributes:
        min_evidence: minimum G statistic, computed on weighted document frequencies, for an n-gram to enter
            the vocabulary. The default is the 5% significance level.
        min_lift: minimum ratio of an n-gram's frequency in toxic text to its frequency in clean text.
        sparsity: penalty on the L2 norm of each embedding, relative to the loss of one example.
        embedding_scale: scale factor for the embeddings, needed because mean pooling divides them by hundreds.
    """

    sample: SampleLimits = SampleLimits(examples=20_000, text_bytes=128 << 20)
    vocabulary_size: int = 1_024
    min_evidence: float = 3.84
    min_lift: float = 5.0
    dimensions: int = 16
    steps: int = 300
    learning_rate: float = 0.05
    sparsity: float = 0.1
    embedding_scale: float = 300.0

    def fit(self, docs: DataFrame, labels: DataFrame) -> ToxicityModel:
        """Train on a bounded sample of ``labels``. With no labels, no text is classified as toxic."""
        with work_tables(docs.sparkSession) as materialize:
            sample = self.sample.draw(docs, labels, materialize)
            vocabulary = self._vocabulary(sample)
            return self.fit_bags(
                vocabulary,
                *collect_training_data(
                    sample, lambda texts: build_subword_bags(texts, vocabulary)
                ),
            )

    def fit_bags(
        self, vocabulary: np.ndarray, bags: SparseRows, labels: np.ndarray
    ) -> ToxicityModel:
        """Train the embeddings and softmax layer jointly on the given subword bags."""
        rng = np.random.default_rng(0)
        embeddings = rng.normal(0, 0.01, (len(vocabulary), self.dimensions))
        output_weights = rng.normal(0, self.dimensions**-0.5, (self.dimensions, 2))
        bias = np.array([1.0, -1.0])
        optimizers = [
            _AdamOptimizer(parameters)
            for parameters in (embeddings, output_weights, bias)
        ]
        bags, rows = (
            replace(bags, values=bags.values * self.embedding_scale),
            bags.rows(),
        )
        for step in range(self.steps):
            errors = (
                _predict_probabilities(bags, embeddings @ output_weights, bias)
                - np.eye(2)[labels]
            )
            subword_gradients = np.column_stack(
                [
                    np.bincount(
                        bags.columns, bags.values * error[rows], len(vocabulary)
                    )
                    for error in errors.T
                ]
            )
            unit_embeddings = embeddings / (
                np.linalg.norm(embeddings, axis=1, keepdims=True) + 1e-9
            )
            gradients = (
                subword_gradients @ output_weights.T + self.sparsity * unit_embeddings,
                embeddings.T @ subword_gradients + self.sparsity * output_weights,
                errors.sum(axis=0),
            )
            for optimizer, gradient in zip(optimizers, gradients):
                optimizer.step(gradient, self.learning_rate * (1 - step / self.steps))
        return ToxicityModel(
            vocabulary, embeddings * self.embedding_scale, output_weights, bias
        )

    def _vocabulary(self, sample: DataFrame) -> np.ndarray:
        """Return the hashes of the n-grams most strongly associated with label 1, in ascending order."""
        label_filters = [F.col("label") == label for label in (0, 1)]
        length_sums = [
            sum_or_zero(F.when(condition, F.length("text")))
            for condition in label_filters
        ]
        clean_length, toxic_length, *doc_counts = sample.agg(
            *length_sums, *map(F.count_if, label_filters)
        ).first()
        doc_freqs = [F.col("clean_parts") / _PARTS, F.col("toxic_parts") / _PARTS]
        min_count_ratio = self.min_lift * toxic_length / max(clean_length, 1)
        candidates = (
            sample.mapInArrow(
                _count_ngrams,
                ", ".join(f"{name} bigint" for name in ("subword", *_COUNT_COLUMNS)),
            )
            .groupBy("subword")
            .agg(*[F.sum(name).alias(name) for name in _COUNT_COLUMNS])
            .filter(F.col("toxic_count") >= min_count_ratio * F.col("clean_count"))
            .select("subword", _g_statistic(doc_freqs, doc_counts).alias("evidence"))
        )
        ranked = candidates.filter(F.col("evidence") >= self.min_evidence).orderBy(
            F.desc("evidence"), "subword"
        )
        return np.sort(
            ranked.limit(self.vocabulary_size).toArrow()["subword"].to_numpy()
        )


def build_subword_bags(texts: list[bytes], vocabulary: np.ndarray) -> SparseRows:
    """Return the relative frequency of each vocabulary n-gram per text. ``vocabulary`` must be sorted."""
    in_vocabulary = np.zeros(1 << HASH_BITS, bool)
    in_vocabulary[vocabulary] = True
    totals = np.zeros(len(texts))
    rows = []
    columns = []
    for text_indices, subwords in _hash_subwords(texts):
        matches = np.flatnonzero(in_vocabulary[subwords])
        totals += np.diff(
            np.searchsorted(
                text_indices, np.arange(len(texts) + 1, dtype=text_indices.dtype)
            )
        )
        rows.append(text_indices[matches])
        columns.append(np.searchsorted(vocabulary, subwords[matches]))
    counts = SparseRows.counting(
        np.concatenate(rows), np.concatenate(columns), len(texts)
    )
    return replace(counts, values=counts.values / totals[counts.rows()])


def _hash_subwords(texts: list[bytes]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield text indices and hashes for the n-grams of each lowercased word, including both word boundaries."""
    lowercased = [" " + text.decode(errors="replace").lower() for text in texts]
    code_points = np.frombuffer(
        ("".join(lowercased) + " " * LONGEST).encode("utf-32-le"), "<u4"
    )
    text_indices = np.repeat(
        np.arange(len(texts), dtype=np.int32), [len(text) for text in lowercased]
    )
    for offset in range(0, len(text_indices) + 1, BLOCK_CHARACTERS):
        block_rows = text_indices[offset : offset + BLOCK_CHARACTERS]
        block = code_points[offset : offset + len(block_rows) + LONGEST]
        block = np.where(
            block < len(_NORMALIZED_CODE_POINTS),
            _NORMALIZED_CODE_POINTS.take(block, mode="clip"),
            block,
        )
        in_word = block != _BOUNDARY
        hashes = (
            block[: len(block_rows)] * _HASH_MULTIPLIER + block[1 : len(block_rows) + 1]
        ) * _HASH_MULTIPLIER
        is_valid_ngram = np.ones(len(block_rows), bool)
        for last in range(SHORTEST - 1, LONGEST):
            is_valid_ngram &= in_word[last - 1 : last - 1 + len(block_rows)]
            hashes = (hashes + block[last : last + len(block_rows)]) * _HASH_MULTIPLIER
            starts = np.flatnonzero(is_valid_ngram)
            yield block_rows[starts], hashes[starts] >> (32 - HASH_BITS)


def _count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Compute each n-gram's count and weighted document frequency per label within a partition."""
    counts, doc_freqs = np.zeros((2, 2 << HASH_BITS), np.uint32)
    for batch in batches:
        for chunk in iter_chunks(batch["text"]):
            texts = encode_utf8(batch["text"][chunk])
            labels = batch["label"][chunk].to_numpy()
            bags = SparseRows.counting(
                *map(np.concatenate, zip(*_hash_subwords(texts))), len(texts)
            )
            rows = bags.rows()
            term_freqs = (bags.values - DISCOUNT) / np.bincount(rows, bags.values)[rows]
            flat_indices = 2 * bags.columns + labels[rows]
            np.add.at(counts, flat_indices, bags.values.astype(np.uint32))
            np.add.at(
                doc_freqs,
                flat_indices,
                (_PARTS * np.minimum(term_freqs / WITNESS_SHARE, 1)).astype(np.uint32),
            )
    subwords = np.flatnonzero(counts[::2] | counts[1::2])
    count_arrays = [
        stat[2 * subwords + label].astype(np.int64)
        for stat in (counts, doc_freqs)
        for label in (0, 1)
    ]
    yield pa.record_batch([subwords, *count_arrays], ["subword", *_COUNT_COLUMNS])


def _g_statistic(present: list[Column], totals: list[int]) -> Column:
    """Return the G-test statistic for the null hypothesis that ``present / totals`` is equal across groups."""
    absent = [total - count for count, total in zip(present, totals)]
    terms = [
        F.when(
            count > 0, count * F.log(count * sum(totals) / (sum(row) * total))
        ).otherwise(0.0)
        for row in (present, absent)
        for count, total in zip(row, totals)
    ]
    return 2 * sum(terms)


def _predict_probabilities(
    bags: SparseRows, subword_logits: np.ndarray, bias: np.ndarray
) -> np.ndarray:
    """Return softmax probabilities per bag. The output layer is linear, so it is applied before mean pooling."""
    logits = np.column_stack([bags.dot(column) for column in subword_logits.T]) + bias
    exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=1, keepdims=True)


class _AdamOptimizer:
    """Adam optimizer that updates a parameter array in place (Kingma and Ba, 2015)."""

    def __init__(self, parameters: np.ndarray) -> None:
        self.parameters, self.steps = parameters, 0
        self.mean, self.square = np.zeros((2, *parameters.shape))

    def step(self, gradient: np.ndarray, learning_rate: float) -> None:
        self.steps += 1
        self.mean += 0.1 * (gradient - self.mean)
        self.square += 0.01 * (gradient**2 - self.square)
        rms = np.sqrt(self.square / (1 - 0.99**self.steps)) + 1e-8
        self.parameters -= learning_rate * self.mean / (1 - 0.9**self.steps) / rms
