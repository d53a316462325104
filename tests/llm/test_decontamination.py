"""Tests for benchmark overlap detection, checked against a brute-force n-gram search."""

from random import Random

import pytest

from tests.comparison import assert_rows
from tests.llm import brute_force
from tests.llm.documents import (
    BENCHMARK_SCHEMA,
    EDGE_CASE_ROWS,
    assert_conflicting_columns_preserved,
    generate_text,
    read_rows,
    table,
)
from tracelake.llm import jobs
from tracelake.llm.decontamination import Decontaminator
from tracelake.operators import keyed

RESULT_COLUMNS = ["doc_id", "n_words", "n_hit", "item_ids"]


@pytest.mark.parametrize(
    "broadcast_bytes", [keyed.MAX_BROADCAST_BYTES, 0], ids=["broadcast", "shuffled"]
)
def test_finds_all_overlaps_for_items_of_any_length(
    spark, configure, monkeypatch, broadcast_bytes
):
    monkeypatch.setattr(keyed, "MAX_BROADCAST_BYTES", broadcast_bytes)
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    rng = Random(0)

    def generate_repetitive_text(num_words):
        return "".join(
            rng.choice("aAaAéÉ") + rng.choice([" ", "_", ",\n"])
            for _ in range(num_words)
        )

    items = [(n % 17, generate_repetitive_text(n)) for n in range(5, 25)] + [
        (30, None),
        (31, "?!"),
        (None, generate_repetitive_text(4)),
    ]
    docs = [(n, generate_repetitive_text(rng.randrange(200))) for n in range(150)]
    overlaps_df = Decontaminator(table(spark, items, BENCHMARK_SCHEMA)).scan(
        table(spark, docs)
    )
    assert_rows(
        overlaps_df.select(RESULT_COLUMNS),
        brute_force.find_benchmark_overlaps(docs, items),
    )


def test_removes_matched_spans_and_drops_documents_at_five_percent_overlap(spark):
    decontaminator = Decontaminator(
        table(spark, [(1, "secret"), (2, "The answer is 42")], BENCHMARK_SCHEMA)
    )
    expected_by_input = {
        "Secret! " + "word " * 19: "word " * 19,
        "word " * 20 + "(secret)": "word " * 20 + "(",
        "- so the ANSWER, is: 42. Voilà 🤔 secret secret end": "- so Voilà 🤔 end",
        "secrets stay": "secrets stay",
        None: None,
    }
    docs = table(spark, enumerate(expected_by_input))
    assert_rows(
        decontaminator.remove_spans(docs), enumerate(expected_by_input.values())
    )
    assert_rows(
        decontaminator.drop_documents(docs),
        [row for row in enumerate(expected_by_input) if row[0] in (1, 3, 4)],
    )


@pytest.mark.parametrize(
    "items", [[], [(1, "la la"), (2, generate_text(80, 6)), (3, "one")]]
)
def test_handles_edge_cases_and_empty_input(spark, odd, nothing, items):
    decontaminator = Decontaminator(table(spark, items, BENCHMARK_SCHEMA))
    overlaps_df = decontaminator.scan(odd)
    assert_rows(
        overlaps_df.select(RESULT_COLUMNS),
        brute_force.find_benchmark_overlaps(EDGE_CASE_ROWS, items),
    )
    assert_conflicting_columns_preserved(overlaps_df)
    assert decontaminator.scan(nothing).isEmpty()


def test_overlap_job_matches_brute_force_on_sample_data(spark, data_dir, sample_rows):
    def hash_item_ids(item_ids):
        return brute_force.sha256(",".join(sorted(map(str, item_ids))))

    items = read_rows(data_dir, "benchmark", "item_id", "text")
    expected = [
        (
            doc_id,
            num_words,
            num_matched,
            len(item_ids),
            hash_item_ids(item_ids),
            0 < num_words <= 20 * num_matched,
        )
        for doc_id, num_words, num_matched, item_ids in brute_force.find_benchmark_overlaps(
            sample_rows, items
        )
    ]
    assert any(row[-1] for row in expected)
    assert_rows(jobs.benchmark_overlap(spark, data_dir), expected)
