"""Tests for the quality and toxicity classifiers, based on their accuracy on held-out texts."""

import zlib
from collections import Counter
from random import Random

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.comparison import assert_rows, collect_sorted_rows
from tests.llm.documents import (
    EDGE_CASE_ROWS,
    assert_conflicting_columns_preserved,
    generate_text,
    read_rows,
    table,
    write_corpus,
)
from tracelake.llm import jobs, toxicity
from tracelake.llm.corpus import Corpus
from tracelake.llm.quality_classifier import QualityTrainer, ngram_features
from tracelake.llm.toxicity import ToxicityTrainer
from tracelake.llm.training import Fold, SampleLimits
from tracelake.session import work_tables

LABELS_SCHEMA = "doc_id bigint, label int"
# Synthetic words used as placeholders for insults.
INSULTS = ["grobnitz", "wexlurk", "snarvish"]


@pytest.mark.parametrize(
    ("job", "label", "fold", "threshold", "rare", "least_f1"),
    [
        (jobs.quality_scores, "quality", (4, 2), 0.7, 0, 0.97),
        (jobs.toxicity_scores, "toxic", (5, 0), 0.5, 1, 0.9),
    ],
)
def test_held_out_f1_meets_minimum(
    spark, data_root, job, label, fold, threshold, rare, least_f1
):
    sf_dir = str(data_root / "sf0.1")
    predictions = {row.doc_id: row for row in job(spark, sf_dir).collect()}
    assert len(predictions) == len(read_rows(sf_dir, "documents", "doc_id"))
    for doc_id, row in predictions.items():
        assert row.held_out == (zlib.crc32(str(doc_id).encode()) % fold[0] == fold[1])
        assert 0 <= row.score <= 1 and row.predicted == (row.score >= threshold)
    held_out_labels = [
        label_row
        for label_row in read_rows(sf_dir, "labels", "doc_id", label)
        if predictions[label_row[0]].held_out
    ]
    actual, predicted = (
        np.array(
            [
                (value, predictions[doc_id].predicted)
                for doc_id, value in held_out_labels
            ]
        ).T
        == rare
    )
    assert 2 * (actual & predicted).sum() / (actual.sum() + predicted.sum()) >= least_f1


@pytest.mark.parametrize(
    ("job", "fold"),
    [
        (jobs.quality_scores, jobs.QUALITY_HELD_OUT),
        (jobs.toxicity_scores, jobs.TOXICITY_HELD_OUT),
    ],
)
def test_scores_are_independent_of_held_out_labels_and_row_order(
    spark, data_dir, sample_rows, tmp_path, job, fold
):
    def flip_if_held_out(doc_id, *values):
        is_held_out = zlib.crc32(str(doc_id).encode()) % fold.modulus == fold.remainder
        return doc_id, *[value ^ is_held_out for value in values]

    labels = [
        flip_if_held_out(*row)
        for row in read_rows(data_dir, "labels", "doc_id", "quality", "toxic")
    ]
    assert_rows(
        job(spark, write_corpus(tmp_path, sample_rows[::-1], labels)),
        collect_sorted_rows(job(spark, data_dir)),
    )


@pytest.mark.parametrize("trainer", [QualityTrainer(), ToxicityTrainer()])
def test_handles_edge_cases_and_empty_input(spark, odd, nothing, trainer):
    labels = table(
        spark,
        [(1, 1), (2, 0), (4, None), (5, 0), (5, 1), (6, 1), (6, 1), (7, 0), (None, 1)],
        LABELS_SCHEMA,
    )
    for model in (trainer.fit(odd, labels), trainer.fit(nothing, labels)):
        scored_df = model.score(odd.withColumn("score", F.lit("stale")))
        scores = [row.score for row in scored_df.select("score").collect()]
        assert len(scores) == len(EDGE_CASE_ROWS) and all(
            0 <= score <= 1 for score in scores
        )
        assert scores[0] == scores[1] == scores[2]
    assert_conflicting_columns_preserved(scored_df)
    assert model.score(nothing).isEmpty()


def test_training_sample_respects_row_and_byte_limits(spark):
    docs = table(spark, [(n, f"{n:010}") for n in range(100)] + [(100, "x" * 999)])
    labels = table(spark, [(n, n % 2) for n in range(-50, 101)], LABELS_SCHEMA)
    with work_tables(spark) as materialize:
        assert (
            SampleLimits(examples=30, text_bytes=9_999)
            .draw(docs, labels, materialize)
            .count()
            == 30
        )
        assert (
            SampleLimits(examples=999, text_bytes=205)
            .draw(docs, labels, materialize)
            .count()
            == 20
        )


def test_unseen_misspelled_insults_are_classified_as_toxic(spark):
    rng = Random(0)

    def generate_toxic_text(seed, insults):
        return " ".join(
            rng.sample(
                [*generate_text(60, seed).split(), *rng.choices(insults, k=3)], 63
            )
        )

    texts = [
        generate_toxic_text(n, INSULTS) if n % 4 == 0 else generate_text(60, n)
        for n in range(400)
    ]
    labels = table(spark, [(n, int(n % 4 == 0)) for n in range(400)], LABELS_SCHEMA)
    model = ToxicityTrainer().fit(table(spark, enumerate(texts)), labels)
    misspelled_texts = [
        generate_toxic_text(-n, ["GROBNITZZ", "wexlurks", "ssnarvish"])
        for n in range(500, 520)
    ]
    held_out_df = table(
        spark,
        enumerate(misspelled_texts + [generate_text(60, n) for n in range(600, 620)]),
    )
    assert_rows(
        model.score(held_out_df).selectExpr("doc_id", "score >= 0.5"),
        [(n, n < 20) for n in range(40)],
    )


def test_toxicity_model_learns_from_few_positive_examples(spark, data_dir):
    corpus = Corpus(spark, data_dir)
    confusion_matrix = Counter()
    docs = corpus.documents
    labels = corpus.labels("toxic")
    for fold_index in range(5):
        is_held_out = Fold(5, fold_index).holds()
        scored_df = (
            ToxicityTrainer()
            .fit(docs, labels.filter(~is_held_out))
            .score(docs.filter(is_held_out))
        )
        confusion_matrix.update(
            (row.label, row.score >= 0.5)
            for row in scored_df.join(labels, "doc_id").collect()
        )
    assert confusion_matrix[1, True] >= 4 * confusion_matrix[1, False]
    assert confusion_matrix[0, False] >= 50 * confusion_matrix[0, True]


def test_detects_single_insult_in_short_text(spark):
    texts = [
        f"{generate_text(8, n)} {INSULTS[n % 3] if n % 4 == 0 else ''}"
        for n in range(240)
    ]
    labels = table(spark, [(n, int(n % 4 == 0)) for n in range(200)], LABELS_SCHEMA)
    docs = table(spark, enumerate(texts))
    scored_df = ToxicityTrainer().fit(docs, labels).score(docs.filter("doc_id >= 200"))
    assert_rows(
        scored_df.selectExpr("doc_id", "score >= 0.5"),
        [(n, n % 4 == 0) for n in range(200, 240)],
    )


def test_subwords_are_hashed_per_word_regardless_of_block_size(monkeypatch):
    def get_sorted_hashes(texts):
        return sorted(
            np.concatenate([hashes for _, hashes in toxicity._hash_subwords(texts)])
        )

    text = generate_text(200).encode()
    expected = get_sorted_hashes([word.strip(b".,") for word in text.split()])
    monkeypatch.setattr(toxicity, "BLOCK_CHARACTERS", 7)
    assert get_sorted_hashes([text]) == expected
    assert len(get_sorted_hashes(["Ñab".encode()])) == len(
        [" ña", "ñab", "ab ", " ñab", "ñab ", " ñab "]
    )


def test_ngrams_do_not_cross_documents_and_weights_are_sparse():
    texts = [
        (generate_text(50, n).upper() if n % 2 else generate_text(50, n)).encode()
        for n in range(200)
    ]
    features = ngram_features(texts)
    model = QualityTrainer().fit_features(features, np.arange(200) % 2)
    unbatched_scores = [ngram_features([text]).dot(model.weights)[0] for text in texts]
    assert features.dot(model.weights) == pytest.approx(unbatched_scores)
    assert 0 < np.count_nonzero(model.weights) < 0.2 * len(np.unique(features.columns))
