"""Tests comparing each built-in job with an independent SQL or pure-Python reference implementation."""

import json
import re
from collections import defaultdict

import pytest

from tests import by_hand
from tests.awkward import generate_edge_case_tables, write_tables
from tests.comparison import assert_matches_sql, assert_rows, collect_dicts
from tracelake.cli import get_jobs
from tracelake.conventions import FALLBACK_TEXT
from tracelake.plans import sql
from tracelake.sources.inputs import Inputs

JOBS = get_jobs()
STATEMENTS = sql.get_sql_statements()
JOBS_WITHOUT_SQL = [
    name for name in JOBS if name not in STATEMENTS and "hosted" not in name
]


@pytest.fixture(scope="module", params=["sample", "awkward"])
def folder(request, spark, data_dir, tmp_path_factory):
    if request.param == "sample":
        return data_dir
    return write_tables(tmp_path_factory.mktemp("awkward"), generate_edge_case_tables())


@pytest.mark.parametrize("name", STATEMENTS)
def test_job_matches_reference_sql(spark, folder, name):
    assert_matches_sql(JOBS[name](spark, folder), STATEMENTS[name], folder)


@pytest.mark.parametrize(
    "name", [*JOBS_WITHOUT_SQL, "trace_eval_loop", "span_tree", "merge_late_spans"]
)
def test_empty_input_returns_empty_result(spark, tmp_path, name):
    assert JOBS[name](spark, write_tables(tmp_path, {})).collect() == []


def test_eval_dataset(spark, folder):
    expected = []
    for root in by_hand.get_root_spans(Inputs(spark, folder)):
        request, response = (
            root["attributes"].get(key) for key in ("span.inputs", "span.outputs")
        )
        expected.append(
            (root["trace_id"], by_hand.extract_query(request), str(response))
        )
    assert_rows(JOBS["eval_dataset"](spark, folder), expected)


def test_evaluate_traces(spark, folder):
    inputs = Inputs(spark, folder)
    contexts = defaultdict(str)
    for span in by_hand.deduplicate_spans(inputs):
        outputs = by_hand.parse_strict_json(span["attributes"].get("span.outputs"))
        if span["attributes"].get("span.type") == "RETRIEVER" and isinstance(
            outputs, list
        ):
            texts = [
                passage.get("text") for passage in outputs if isinstance(passage, dict)
            ]
            contexts[span["trace_id"]] += "".join(f" {text}" for text in texts)
    expected = [
        (root["trace_id"], scorer, value, value is None)
        for root in by_hand.get_root_spans(inputs)
        for scorer, value in by_hand.compute_expected_scores(
            root, contexts[root["trace_id"]]
        ).items()
    ]
    scores = JOBS["evaluate_traces"](spark, folder)
    assert_rows(
        scores.selectExpr("trace_id", "scorer", "value", "error IS NOT NULL"), expected
    )


def test_stream_evaluate(spark, folder):
    expected = [
        (root["trace_id"], root["span_id"], scorer, value, value is None)
        for root in by_hand.requests(Inputs(spark, folder))
        for scorer, value in by_hand.compute_expected_scores(root).items()
        if scorer != "grounded_in_context"
    ]
    assert_rows(JOBS["stream_evaluate"](spark, folder), expected)


def test_replay_model_calls(spark, folder):
    def get_expected_outcome(inputs):
        match by_hand.parse_strict_json(inputs):
            case {"messages": [*_, {"content": last_content}]} if (
                len(last_content) > 500
            ):
                return "failed", None
            case {"messages": [{"content": first_content}, *_]}:
                line_match = re.search("Context:\n- ([^\n]*)", first_content)
                return "answered", (
                    line_match[1]
                    if line_match and line_match[1] != FALLBACK_TEXT
                    else "I do not know."
                )
        return "bad_request", None

    expected = [
        (
            span["trace_id"],
            span["span_id"],
            *get_expected_outcome(span["attributes"].get("span.inputs")),
        )
        for span in by_hand.deduplicate_spans(Inputs(spark, folder))
        if span["attributes"].get("span.type") == "LLM"
    ]
    assert_rows(JOBS["replay_model_calls"](spark, folder), expected)


def test_approximate_retrieval_recall_is_at_least_90_percent(spark, folder):
    exact, approximate = (
        {
            (row.question_id, row.rank): row.similarity
            for row in JOBS[name](spark, folder).collect()
        }
        for name in ("vector_retrieve", "vector_retrieve_approx")
    )
    assert approximate.keys() == exact.keys()
    assert all((approximate[key] is None) == (exact[key] is None) for key in exact)
    in_top_k = [
        similarity >= exact.get((question_id, 2), -1) - 1e-6
        for (question_id, _), similarity in approximate.items()
        if similarity is not None
    ]
    assert sum(in_top_k) >= 0.9 * len(in_top_k)


def test_export_spans_is_lossless(spark, folder):
    def drop_nulls(**fields):
        return {name: value for name, value in fields.items() if value is not None}

    def map_or_none(items, convert):
        return None if items is None else [convert(item) for item in items]

    def str_or_none(number):
        return None if number is None else str(number)

    def encode_attributes(attributes):
        return map_or_none(
            attributes,
            lambda key: {"key": key, "value": drop_nulls(stringValue=attributes[key])},
        )

    def encode_event(event):
        time = str_or_none(event["time_unix_nano"])
        attributes = encode_attributes(event["attributes"])
        return drop_nulls(timeUnixNano=time, name=event["name"], attributes=attributes)

    expected = defaultdict(dict)
    for span in collect_dicts(Inputs(spark, folder).spans):
        expected[span["experiment_id"], span["trace_id"]][span["span_id"]] = drop_nulls(
            traceId=span["trace_id"],
            spanId=span["span_id"],
            parentSpanId=span["parent_span_id"],
            name=span["name"],
            kind=span["kind"],
            startTimeUnixNano=str_or_none(span["start_time_unix_nano"]),
            endTimeUnixNano=str_or_none(span["end_time_unix_nano"]),
            status=span["status"] and drop_nulls(**span["status"]),
            attributes=encode_attributes(span["attributes"]),
            events=map_or_none(span["events"], encode_event),
        )

    exported = JOBS["export_spans"](spark, folder).collect()
    assert len(exported) == len(expected)
    for row in exported:
        records = json.loads(row.payload)["resourceSpans"][0]["scopeSpans"][0]["spans"]
        expected_spans = expected[row.experiment_id, row.trace_id]
        assert row.span_count == len(records) == len(expected_spans)
        assert {record["spanId"]: record for record in records} == expected_spans
