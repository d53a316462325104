"""Test that the pipeline removes injected bad data, retains clean documents and handles edge cases."""

import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from tests.comparison import assert_rows
from tests.llm import brute_force
from tests.llm.documents import (
    assert_conflicting_columns_preserved,
    generate_text,
    write_corpus,
)
from tracelake.llm import jobs
from tracelake.llm.corpus import Corpus
from tracelake.llm.tokenization import get_tokenizer_path
from tracelake.session import checkpoint

# A synthetic toxic term and email address.
INSULT = " grobnitz"
ADDRESS = " jo@mail.example.com"
CLEAN_DOCS = [(n, generate_text(60, n)) for n in range(100, 200)] + [
    (200, generate_text(4_000, 200))
]
TOXIC_DOCS = [(n, generate_text(60, n) + INSULT * 3) for n in range(300, 340)]
DUPLICATE_DOCS = [(400, CLEAN_DOCS[0][1]), (401, CLEAN_DOCS[-1][1] + " more")]
BENCHMARK_ITEM = generate_text(20, 500)
LEAKED = (500, f"{generate_text(60, 501)} {BENCHMARK_ITEM}")
BARELY_TOUCHED = (501, f"{generate_text(900, 502)} {BENCHMARK_ITEM}")
PII_DOC = (600, generate_text(60, 600) + ADDRESS)


@pytest.fixture(scope="module")
def folder(tmp_path_factory):
    rows = [*CLEAN_DOCS, *TOXIC_DOCS, *DUPLICATE_DOCS, LEAKED, BARELY_TOUCHED, PII_DOC]
    documents = [(doc_id, text, "en", "web", len(text)) for doc_id, text in rows]
    labels = [(n, 1, 0) for n, _ in CLEAN_DOCS[:80]] + [
        (n, 1, 1) for n, _ in TOXIC_DOCS[:30]
    ]
    return write_corpus(
        tmp_path_factory.mktemp("corpus"), documents, labels, [(1, BENCHMARK_ITEM)]
    )


def test_pipeline_applies_all_stages(spark, folder):
    expected_docs = [
        *CLEAN_DOCS,
        BARELY_TOUCHED,
        (PII_DOC[0], PII_DOC[1].replace(ADDRESS, " [EMAIL]")),
    ]
    expected = brute_force.pieces(
        expected_docs, Tokenizer.from_file(get_tokenizer_path(jobs.TOKENIZER)), 2_048
    )
    packed = corpus_pipeline.run(spark, folder)
    assert_rows(
        packed.selectExpr("doc_id", "piece", "start", "length", "crc32(token_ids)"),
        expected,
    )


def test_redaction_updates_n_chars(spark, folder):
    redacted = corpus_pipeline.redact_personal_data(
        spark, Corpus(spark, folder).documents, folder
    )
    assert redacted.filter("n_chars != length(text)").isEmpty()


def test_filter_stages_preserve_schema(spark, folder, odd):
    docs = odd
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = checkpoint(stage(spark, docs, folder))
        assert docs.dtypes == odd.dtypes
    assert_rows(
        docs.select("doc_id"), [(n,) for n in (1, 4, 5, 6, 7, -(2**63), 2**63 - 1)]
    )
    assert_conflicting_columns_preserved(docs)


def test_empty_input_produces_empty_output(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_corpus(tmp_path, [])).isEmpty()
