"""Compare suffix sorting with Python's sort, and passage removal with a brute-force sliding window."""

from random import Random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.comparison import assert_rows
from tests.llm import brute_force
from tests.llm.documents import (
    EDGE_CASE_ROWS,
    assert_conflicting_columns_preserved,
    generate_text,
    table,
)
from tracelake.llm import jobs, piles, repeated_passages
from tracelake.llm.repeated_passages import RepeatedPassageRemover
from tracelake.llm.suffix_sort import compute_suffix_ranks


@settings(max_examples=150, deadline=None, database=None, derandomize=True)
@given(
    st.lists(
        st.sampled_from([b"a" * 17, b"ab" * 12, b"a", b"\x00", b"\xff", b"b"]),
        min_size=1,
        max_size=60,
    ),
    st.sampled_from([8, 13, 16, 17, 50, 64]),
)
def test_suffixes_are_ranked_in_lexicographic_order(parts, depth):
    data = b"".join(parts) * 2 + b"a" * depth
    starts = np.arange(len(data) - depth + 1)
    keys = [(start % 2, data[start : start + depth]) for start in starts]
    sorted_keys = sorted(keys)
    assert compute_suffix_ranks(data, starts, starts % 2, depth).tolist() == list(
        map(sorted_keys.index, keys)
    )


def assert_equals_brute_force(cleaned, rows, min_bytes):
    ranges_expr = "transform(removed, run -> array(run.start, run.end))"
    expected = brute_force.remove_repeated_passages(rows, min_bytes)
    assert_rows(
        cleaned.selectExpr("doc_id", ranges_expr, "kept"),
        [(n, list(map(list, r)), k) for n, r, k in expected],
    )


def test_match_boundary_conditions(spark):
    shared = (
        generate_text(40, 1)
        .encode()[:50]
        .decode(errors="ignore")
        .ljust(50, "_")
        .encode()[:50]
        .decode()
    )
    rows = [
        (5, f"<{shared}>"),
        (6, f"({shared})"),
        (7, f"[{shared[:-1]}]"),
        (8, shared[:20]),
        (9, shared[20:]),
        (3, "ä" + "é" * 30),
        (4, "Ĥ" + "é" * 30 + " only here, " * 20),
        (10, generate_text(20_000, 2)),
        (11, "shifted " + generate_text(20_000, 2)),
    ]
    assert_equals_brute_force(
        RepeatedPassageRemover().remove(table(spark, rows)), rows, 50
    )


@pytest.mark.parametrize(
    ("min_bytes", "segments_per_sort"), [(50, 4_096), (50, 64), (9, 512)]
)
def test_matches_brute_force_with_skewed_buckets(spark, min_bytes, segments_per_sort):
    rng = Random(min_bytes)
    passages = [generate_text(30, 1), generate_text(5, 2), "=" * 300, "é" * 20]
    rows = [
        (
            rng.randrange(400),
            "".join(
                rng.choice(passages) + generate_text(2, rng.random()) for _ in range(3)
            ),
        )
        for _ in range(300)
    ]
    cleaned = RepeatedPassageRemover(min_bytes, segments_per_sort).remove(
        table(spark, rows).repartition(3)
    )
    assert_equals_brute_force(cleaned, rows, min_bytes)


def test_multi_stage_shuffle_colocates_matching_anchors(
    spark, monkeypatch, sample_rows
):
    monkeypatch.setattr(piles, "MAX_FAN_OUT", 4)
    monkeypatch.setattr(repeated_passages, "TEXT_BYTES_PER_PILE", 20_000)
    rows = sample_rows[:300]
    assert_equals_brute_force(
        RepeatedPassageRemover().remove(table(spark, rows).repartition(5)), rows, 50
    )


def test_handles_edge_cases_and_empty_input(odd, nothing):
    cleaned = RepeatedPassageRemover().remove(odd)
    assert_equals_brute_force(cleaned, EDGE_CASE_ROWS, 50)
    assert_conflicting_columns_preserved(cleaned)
    assert RepeatedPassageRemover().remove(nothing).isEmpty()


def test_repeated_passages_job_on_sample_data(spark, data_dir, sample_rows):
    expected = [
        (
            doc_id,
            len(text.encode()),
            len(text.encode()) - len(cleaned),
            len(ranges),
            brute_force.sha256(cleaned),
        )
        for (_, text), (doc_id, ranges, cleaned) in zip(
            sample_rows, brute_force.remove_repeated_passages(sample_rows, 50)
        )
    ]
    assert_rows(jobs.repeated_passages(spark, data_dir), expected)
