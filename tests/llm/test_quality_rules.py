"""Test the quality rule cascade: exact metrics, ordering by cost and selectivity, and short-circuiting."""

from random import Random

from pyspark.sql import functions as F

from tests.comparison import assert_rows
from tests.llm import brute_force
from tests.llm.documents import (
    EDGE_CASE_ROWS,
    assert_conflicting_columns_preserved,
    generate_text,
    read_rows,
    table,
)
from tracelake.llm import jobs
from tracelake.llm.quality_rules import (
    REPETITIVE,
    STANDARD_RULES,
    TOO_SHORT,
    Cascade,
    RuleProfile,
    Rule,
)

BASE_METRICS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]


def test_metrics_handle_edge_cases_and_empty_input(odd, nothing):
    result = Cascade(reported=BASE_METRICS).tuned_to(odd).apply(odd)
    expected = [
        (doc_id, *brute_force.compute_quality_metrics(text))
        for doc_id, text in EDGE_CASE_ROWS
    ]
    assert_rows(result.select("doc_id", *BASE_METRICS), expected)
    assert_conflicting_columns_preserved(result)
    assert Cascade().tuned_to(nothing).apply(nothing).isEmpty()


def test_metrics_match_brute_force_on_repetitive_text(spark):
    rng = Random(0)
    parts = ["a ", "a ", "b ", "b\n", "<\r\n", " \n"]
    rows = [(n, "".join(rng.choices(parts, k=rng.randrange(90)))) for n in range(300)]
    result = Cascade(reported=BASE_METRICS).apply(table(spark, rows))
    assert_rows(
        result.select("doc_id", *BASE_METRICS),
        [(n, *brute_force.compute_quality_metrics(text)) for n, text in rows],
    )


def test_each_rule_rejects_matching_text_regardless_of_order(spark):
    words = generate_text(100).split()
    # Deliberately corrupted text, keyed by the rule expected to reject it.
    texts_by_rule = {
        None: " ".join(words),
        "too_short": " ".join(words[:19]),
        "repetitive": " ".join(words + words[:20]),
        "symbols": "### ".join(words),
        "repeated_lines": "".join(
            f"{word}\nmenu\nhome\n" for word in dict.fromkeys(words)
        ),
        "echoed_words": " ".join(f"{word} {word}" for word in words),
        "shouting": " ".join(words).upper(),
        "overlong_words": " ".join(word * 5 for word in words),
    }
    docs = table(spark, enumerate(texts_by_rule.values()))
    for rules in (STANDARD_RULES, STANDARD_RULES[::-1]):
        result = Cascade(rules).apply(docs).select("doc_id", "rejected_by", "kept")
        assert_rows(
            result, [(n, name, name is None) for n, name in enumerate(texts_by_rule)]
        )


def test_cascade_short_circuits_after_first_rejection(spark):
    raising_rule = Rule(
        "trap",
        lambda metric: F.raise_error(metric("n_symbols").cast("string")).cast(
            "boolean"
        ),
    )
    result = Cascade([TOO_SHORT, raising_rule]).apply(
        table(spark, [(1, "short")]).repartition(1)
    )
    assert_rows(result.select("rejected_by"), [("too_short",)])


def test_rule_ordering_ignores_already_rejected_rows():
    outcomes = {
        frozenset({"cheap", "redundant"}): 50,
        frozenset({"dear"}): 30,
        frozenset(): 20,
    }
    assert RuleProfile(
        {"redundant": 2, "dear": 9, "cheap": 1}, outcomes
    ).best_order() == ["cheap", "dear", "redundant"]


def test_rule_ordering_adapts_to_corpus(spark):
    def get_rule_order(texts):
        docs = table(spark, enumerate(texts)).repartition(2)
        return list(Cascade([REPETITIVE, TOO_SHORT]).tuned_to(docs).rules)

    repetitive_texts = [generate_text(2_000, seed) * 2 for seed in range(20)]
    assert get_rule_order(repetitive_texts) == [REPETITIVE, TOO_SHORT]
    assert get_rule_order(repetitive_texts + ["short"] * 15) == [TOO_SHORT, REPETITIVE]


def test_quality_rules_job_on_sample_data(spark, data_dir, sample_rows):
    results_by_id = {
        row.doc_id: row for row in jobs.quality_rules(spark, data_dir).collect()
    }
    for doc_id, text in sample_rows:
        n_words, *_, n_repeat_words = metrics = brute_force.compute_quality_metrics(
            text
        )
        assert results_by_id[doc_id][1:7] == (
            *metrics,
            n_words < 20 or 100 * n_repeat_words > 30 * n_words,
        )
    for doc_id, quality in read_rows(data_dir, "labels", "doc_id", "quality"):
        assert results_by_id[doc_id].kept == (
            quality == 1 and not results_by_id[doc_id].base_failed
        )
