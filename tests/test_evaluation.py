"""Tests for datasets, scorers and score logging, using synthetic requests, responses and verdicts."""

import json

import pytest

from tests.builders import DAY, make_annotation, at, make_root_span, make_df, span
from tests.comparison import assert_rows
from tracelake import schemas
from tracelake.models.chat import ChatModel
from tracelake.models.scorers import (
    Example,
    Guideline,
    ModelJudge,
    Score,
    Scorer,
    make_judge_scorers,
)
from tracelake.operators import datasets
from tracelake.operators.scoring import score
from tracelake.store import evaluations

POLITE = Guideline("polite", "The response is polite.")
BRIEF = Guideline("brief", "The response is brief.")


def make_eval_dataset(spark, *roots, **options):
    return datasets.eval_dataset(
        datasets.trace_exchanges(make_df(spark, schemas.SPANS, roots)), **options
    )


def make_stub_model(text, requests=None):
    def client(request):
        if requests is not None:
            requests.append(request)
        return {"choices": [{"message": {"content": text}}]}

    return ChatModel("m", client)


def test_eval_dataset_keeps_missing_values_unless_drop_missing(spark):
    roots = [
        make_root_span("a", '{"q": "x"}', '"y"'),
        make_root_span("b", None, "y"),
        make_root_span("c", "x", None),
    ]
    columns = ["trace_id", "inputs.query", "outputs"]
    unfiltered_df = make_eval_dataset(spark, *roots)
    assert_rows(
        unfiltered_df.select(columns),
        [("a", "x", '"y"'), ("b", "None", "y"), ("c", "x", "None")],
    )
    filtered_df = make_eval_dataset(
        spark, *roots, drop_missing=True, decode_outputs=True
    )
    assert_rows(filtered_df.select(columns), [("a", "x", "y")])


def test_score_casts_numeric_results_and_isolates_scorer_errors(spark):
    scorers = [
        Scorer("echo", lambda example: example.inputs["query"] == example.outputs),
        Scorer("inverse", lambda example: Score(1 / len(example.outputs), "because")),
        Scorer("wordy", lambda example: "good"),
    ]
    scores = score(
        make_eval_dataset(
            spark, make_root_span("a", "hi", "hi"), make_root_span("b", "hi", "")
        ),
        scorers,
    )
    assert_rows(
        scores.selectExpr(
            "trace_id", "scorer", "value", "rationale", "split_part(error, ':', 1)"
        ),
        [
            ("a", "echo", 1.0, None, None),
            ("a", "inverse", 0.5, "because", None),
            ("a", "wordy", None, None, "ValueError"),
            ("b", "echo", 0.0, None, None),
            ("b", "inverse", None, None, "ZeroDivisionError"),
            ("b", "wordy", None, None, "ValueError"),
        ],
    )


def test_duplicate_scorer_names_are_rejected(spark):
    with pytest.raises(ValueError, match="name"):
        score(make_eval_dataset(spark), [Scorer("same", len), Scorer("same", len)])


def test_model_judge_prompt_includes_rule_and_example():
    requests = []
    reply = 'Well:\n```json\n{"verdict": "FAIL", "rationale": "Curt."}\n```'
    judge = ModelJudge(make_stub_model(reply, requests))
    assert judge(POLITE, Example({"query": "q"}, "r", "c")) == Score(0.0, "Curt.")
    system, user = requests[0]["messages"]
    assert POLITE.rule in system["content"]
    assert json.loads(user["content"]) == {
        "query": "q",
        "context": "c",
        "response": "r",
    }


@pytest.mark.parametrize(
    "text", ["pass", "{", "{}", '{"verdict": "maybe"}', '{"verdict": null}']
)
def test_model_judge_raises_on_unparseable_verdict(text):
    with pytest.raises(ValueError, match="Unreadable"):
        ModelJudge(make_stub_model(text))(POLITE, Example({}, ""))


def test_resumed_run_calls_judge_only_for_missing_scores(spark, store, tables):
    calls = spark.sparkContext.accumulator(0)

    def judge(guideline, example):
        calls.add(1)
        return Score({"yes": 1, "no": 0}[example.outputs])

    def run(run_id, roots, *guidelines):
        examples = make_eval_dataset(spark, *roots)
        scorers = make_judge_scorers(judge, *guidelines)
        return evaluations.evaluate(
            examples, scorers, tables.annotations, store.eval_runs, run_id
        )

    roots = [
        make_root_span("a", "q", "yes"),
        make_root_span("b", "q", "no", start=50_000 * DAY),
        make_root_span("c", "q", "?"),
    ]
    assert (run("first", roots[:2], POLITE).count(), calls.value) == (2, 2)
    assert (run("first", roots, POLITE, BRIEF).count(), calls.value) == (6, 6)
    assert (run("first", roots[1:2], POLITE, BRIEF).count(), calls.value) == (6, 6)
    assert (run("second", roots[:1], POLITE).count(), calls.value) == (1, 7)
    assert tables.annotations.read().select("annotation_id").distinct().count() == 7
    assert_rows(
        store.eval_runs.read().drop("experiment_id", "finished_at"),
        [
            ("first", "polite", 2, 1, 0.5),
            ("first", "brief", 2, 1, 0.5),
            ("second", "polite", 1, 0, 1.0),
        ],
    )


def test_log_eval_runs_overwrites_only_matching_experiment_and_run(spark, store):
    def log_runs(*rows):
        evaluations.log_eval_runs(
            make_df(spark, schemas.ANNOTATIONS, rows), store.eval_runs
        )

    log_runs(
        make_annotation("1", "t", run_id="r"),
        make_annotation("2", "t", run_id="r", scorer="dropped"),
        make_annotation("3", "t", run_id="r", experiment_id="other"),
    )
    log_runs(make_annotation("4", "t", 0.0, run_id="r"))
    runs = store.eval_runs.read().select("experiment_id", "scorer", "pass_rate")
    assert_rows(runs, [("e", "safety", 0.0), ("other", "safety", 1.0)])


def test_assessments_are_deduplicated_and_held_until_trace_arrives(spark, tables):
    annotations = [
        make_annotation("1", "a"),
        make_annotation("2", "a", None, time=at(DAY)),
        make_annotation("3", "late"),
        make_annotation("4", "a", experiment_id="other"),
    ]
    spans = make_df(spark, schemas.SPANS, [span("a", "child", "root")])
    for batch in (annotations[:1], annotations * 2, annotations[1:]):
        evaluations.log_assessments(
            make_df(spark, schemas.ANNOTATIONS, batch), spans, tables
        )
    assert_rows(tables.annotations.read().select("annotation_id"), [("1",), ("2",)])
    assert_rows(
        tables.held_annotations.read().select("annotation_id"), [("3",), ("4",)]
    )

    late_spans = make_df(spark, schemas.SPANS, [span("late", "root")])
    evaluations.log_assessments(tables.held_annotations.read(), late_spans, tables)
    assert_rows(
        tables.annotations.read().select("annotation_id"), [("1",), ("2",), ("3",)]
    )
    assert_rows(tables.held_annotations.read().select("annotation_id"), [("4",)])


def test_sample_traces_is_independent_of_hash_range_size(inputs, monkeypatch):
    expected = [
        tuple(row) for row in datasets.sample_traces(inputs.spans, 0.3).collect()
    ]
    monkeypatch.setattr(datasets, "RANGE_DIGITS", 1)
    assert_rows(datasets.sample_traces(inputs.spans, 0.3), expected)
