"""Tests for trace trees of any depth and shape, on both the regular and oversized-trace code paths."""

import pytest

from tests.awkward import generate_edge_case_tables
from tests.builders import make_df, span
from tests.comparison import assert_rows, collect_sorted_rows
from tracelake import schemas
from tracelake.operators import failures, trees

REPORTS = [
    trees.span_tree,
    trees.critical_path,
    trees.subtree_tokens,
    trees.span_call_graph,
    trees.span_self_time,
    failures.trace_integrity_audit,
]
parametrize_trace_size = pytest.mark.parametrize(
    "max_rows", [1, 10_000], ids=["giant", "ordinary"]
)


@pytest.mark.parametrize("report", REPORTS)
def test_result_is_independent_of_oversized_trace_threshold(spark, configure, report):
    spans = make_df(
        spark, schemas.SPANS, generate_edge_case_tables(seed=1)["otel_spans"]
    )
    expected = collect_sorted_rows(report(spans))
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": "3"})
    assert_rows(report(spans, max_rows_in_task=5), expected)


@parametrize_trace_size
def test_cycles_and_missing_parents_make_descendants_unreachable(spark, max_rows):
    parents = {"r": None, "s": "", "a": "r", "b": "a"}
    parents |= {"x": "y", "y": "x", "z": "y", "m": "m", "o": "?", "p": "o"}
    rows = [span("t", name, parent) for name, parent in parents.items()] + [
        span("u", "?")
    ]
    assert_rows(
        trees.span_tree(make_df(spark, schemas.SPANS, rows), max_rows).drop("trace_id"),
        [
            ("r", None, "r", 0, "r", False),
            ("s", None, "s", 0, "s", False),
            ("a", "r", "r", 1, "r > a", False),
            ("b", "a", "r", 2, "r > a > b", False),
            ("?", None, "?", 0, "?", False),
            ("o", None, None, None, None, True),
            *[(name, parents[name], None, None, None, True) for name in "xyzmp"],
        ],
    )


@parametrize_trace_size
def test_tree_depth_is_unlimited(spark, max_rows):
    length = 129
    attributes = {"span.type": "CHAIN", "tokens.input": "2"}
    rows = [
        span("t", str(n), str(n - 1) if n else None, attributes=attributes)
        for n in range(length)
    ]
    spans = make_df(spark, schemas.SPANS, rows)
    assert_rows(
        trees.subtree_tokens(spans, max_rows).select(
            "span_id", "subtree_spans", "input_tokens"
        ),
        [(str(n), length - n, 2 * (length - n)) for n in range(length)],
    )
    steps = trees.critical_path(spans, max_rows).select("span_id", "step")
    assert_rows(steps, [(str(n), n) for n in range(length)])


@parametrize_trace_size
def test_self_time_subtracts_overlapping_children_once(spark, max_rows):
    child_intervals = [
        (-20, 10),
        (20, 60),
        (20, 30),
        (40, 50),
        (55, 70),
        (95, 300),
        (400, 500),
        (80, 75),
    ]
    rows = [span("t", "root", None, 0, 100)]
    rows += [
        span("t", f"c{n}", "root", start, end)
        for n, (start, end) in enumerate(child_intervals)
    ]
    result = trees.span_self_time(make_df(spark, schemas.SPANS, rows), max_rows)
    assert_rows(result.filter("span_id = 'root'"), [("t", "root", "root", 100, 35, 7)])


@parametrize_trace_size
def test_span_with_null_name_stays_in_tree(spark, max_rows):
    unnamed_span = span("t", "b", "a", name=None, attributes={"span.type": "CHAIN"})
    spans = make_df(
        spark, schemas.SPANS, [span("t", "a"), unnamed_span, span("t", "c", "b")]
    )
    assert_rows(
        trees.span_tree(spans, max_rows).select("span_id", "parent_name", "path"),
        [("a", None, "a"), ("b", "a", "a > "), ("c", None, "a >  > c")],
    )
    assert_rows(trees.subtree_tokens(spans, max_rows), [("t", "b", None, 2, 0, 0)])
