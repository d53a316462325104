"""Test PII detection and redaction. All addresses, numbers, names and keys are synthetic."""

from random import Random

import numpy as np
import pytest

from tests.comparison import assert_rows
from tests.llm import brute_force
from tests.llm.documents import (
    EDGE_CASE_ROWS,
    assert_conflicting_columns_preserved,
    generate_text,
    table,
)
from tracelake.llm import jobs
from tracelake.llm.pii import PiiDetector
from tracelake.llm.weak_supervision import LabelModel, fit_logistic

REDACTIONS = {
    "🤔 Mail jo.81@mail.example.com\ufeff now": "🤔 Mail [EMAIL]\ufeff now",
    "Write to jo [at] example [dot] org today": "Write to [EMAIL] today",
    "host 192.0.2.17 and 2001:db8:0:0:0:0:0:1": "host [IP] and [IP]",
    "Pay with 4111 1111 1111 1111.": "Pay with [CARD].",
    "My card 4111-1111-1111-1112 has a typo": "My card [CARD] has a typo",
    "Call +1 (202) 555-0143 or phone (202) 555-0199": "Call [PHONE] or phone [PHONE]",
    "her ssn is 123-45-6789": "her ssn is [NATIONAL_ID]",
    'token = "04dbebab91ab85687d33eeaaf9ac699e"': 'token = "[SECRET]"',
    "ask Dr. Alice Smith about it": "ask Dr. [PERSON] about it",
    "a@10.0.0.1 overlaps": "[EMAIL] overlaps",
}
NON_PII_TEXTS = [
    "version 300.1.2.3 is out",
    "order 9780306406158 has shipped",
    "commit 9b0b3c6a43eb78aa99cbd7049c572391524f37a8 fixes it",
    "the General Assembly met on Baker Street",
    "see how-to-cook-rice-in-10-minutes",
    generate_text(300),
]


@pytest.fixture(scope="module")
def detector(spark):
    return PiiDetector.fit(table(spark, enumerate([*REDACTIONS, *NON_PII_TEXTS] * 5)))


def select_strict_spans(df):
    return df.selectExpr(
        "doc_id",
        "transform(filter(pii_spans, x -> x.certain), x -> (x.kind, x.start, x.end))",
    )


def test_redacts_strict_and_predicted_spans_and_preserves_non_pii(spark, detector):
    expected = {**REDACTIONS, **{text: text for text in NON_PII_TEXTS}}
    assert_rows(
        detector.redact(table(spark, enumerate(expected))), enumerate(expected.values())
    )


def test_strict_spans_match_reference_regexes_on_random_input(spark, detector):
    rng = Random(0)
    parts = [
        *"@..-+ (a🤔",
        "0",
        "25",
        "256",
        "1.2.3.4",
        "b@c.d",
        "4111111111111111",
        "+49 30 1234",
        "0007",
    ]
    texts = ["".join(rng.choices(parts, k=rng.randrange(60))) for _ in range(500)]
    for doc_id, spans in select_strict_spans(
        detector.find(table(spark, enumerate(texts)))
    ).collect():
        assert list(map(tuple, spans)) == brute_force.find_strict_pii_spans(
            texts[doc_id]
        ), texts[doc_id]


def test_handles_long_runs_and_many_spans_without_truncation(spark, detector):
    texts = [
        "7" * 300_000,
        "a" * 300_000 + " @",
        "x@y" + ".z" * 100_000,
        "1 " * 100_000,
        "é a@b.cd" * 20_000,
    ]
    lengths = detector.redact(table(spark, enumerate(texts))).selectExpr(
        "doc_id", "length(text)"
    )
    assert_rows(
        lengths,
        enumerate(
            [300_000, 300_002, len("[EMAIL]"), 200_000, len("é [EMAIL]") * 20_000]
        ),
    )


def test_handles_edge_cases_and_empty_training_data(spark, odd, nothing):
    untrained = PiiDetector.fit(nothing)
    redacted = untrained.redact(odd)
    assert_rows(redacted.select("doc_id", "text"), EDGE_CASE_ROWS)
    assert_conflicting_columns_preserved(redacted)
    assert untrained.find(nothing).isEmpty()
    assert_rows(
        untrained.redact(table(spark, [(1, "a@b.cd Alice Smith")])),
        [(1, "[EMAIL] Alice Smith")],
    )


def test_expectation_maximization_recovers_label_model_parameters():
    rng = np.random.default_rng(0)
    polarity = np.array([True, True, True, False])
    hit_rates = np.array([0.9, 0.6, 0.3, 0.7])
    error_rates = np.array([0.02, 0.08, 0.01, 0.05])
    y_true = rng.random((50_000, 1)) < 0.3
    votes = rng.random((50_000, 4)) < np.where(
        y_true == polarity, hit_rates, error_rates
    )
    patterns, counts = np.unique(votes, axis=0, return_counts=True)
    model = LabelModel.fit(polarity, patterns, counts)
    assert [model.prevalence, *model.hit_rates] == pytest.approx(
        [0.3, *hit_rates], abs=0.02
    )
    assert model.misfire_rates == pytest.approx(error_rates, abs=0.02)

    weights = fit_logistic(
        np.column_stack([patterns, np.ones(len(counts))]),
        model.posterior(patterns),
        counts,
    )
    assert np.mean((votes @ weights[:-1] + weights[-1] > 0) == y_true[:, 0]) > 0.94


def test_personal_data_job_on_sample_data(spark, data_dir, sample_rows):
    results_by_id = {
        row.doc_id: row for row in jobs.personal_data(spark, data_dir).collect()
    }
    assert len(results_by_id) == len(sample_rows)
    for doc_id, text in sample_rows:
        spans, row = brute_force.find_strict_pii_spans(text), results_by_id[doc_id]
        serialized_spans = [":".join(map(str, span)) for span in spans]
        assert row.base_sha256 == brute_force.sha256(",".join(serialized_spans))
        assert row[1:5] == tuple(
            sum(span[0] == kind for span in spans) for kind in brute_force.STRICT_CHECKS
        )
        assert set(serialized_spans) <= set(row.spans.split(","))
        assert not row.spans or any(map(str.isdigit, text))
