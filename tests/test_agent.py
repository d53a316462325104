"""Test the traced agent and its model calls. Questions, chat messages and the API token are synthetic."""

import io
import json
import re
import urllib.error
import urllib.request
from collections import defaultdict
from urllib.parse import quote

import pytest

from tests.builders import MS, make_df, make_passage, question, span
from tests.comparison import assert_rows
from tracelake import schemas
from tracelake.models import chat, hosted
from tracelake.models.chat import ChatModel, HttpChatClient
from tracelake.models.pacing import NO_RATE_LIMIT, Pacing
from tracelake.models.stand_ins import ECHO_MODEL
from tracelake.operators import agent, retrieval
from tracelake.plans import answering, evaluation


def make_chat_response(*contents):
    return {"choices": [{"message": {"content": content}} for content in contents]}


def answer(spark, texts, model, rate_limit=NO_RATE_LIMIT):
    questions = make_df(
        spark,
        schemas.QUESTIONS,
        [question(*args, topic="x") for args in enumerate(texts)],
    )
    passages = make_df(spark, schemas.PASSAGES, [make_passage(1, "Note", topic="x")])
    return agent.answer_questions(
        questions, retrieval.lookup_retrieve(questions, passages), model, rate_limit
    )


def test_sends_system_and_user_messages_and_returns_first_choice(spark):
    model = ChatModel(
        "m", lambda request: make_chat_response(json.dumps(request), "second choice")
    )
    assert json.loads(answer(spark, ["Why?"], model).first().answer) == {
        "model": "m",
        "messages": [
            {"role": "system", "content": agent.INSTRUCTION + "- Note"},
            {"role": "user", "content": "Why?"},
        ],
        "max_tokens": 200,
        "temperature": 0.2,
    }


def test_call_failures_are_isolated_per_row(spark):
    responses = {
        "fine": make_chat_response("ok"),
        "no choice": make_chat_response(),
        "no text": make_chat_response(None),
        "half": make_chat_response("a\ud83e"),
    }
    model = ChatModel("m", lambda request: responses[request["messages"][1]["content"]])
    assert_rows(
        answer(spark, [*responses, "unheard of"], model).select(
            "question", "answer", "error_type"
        ),
        [
            ("fine", "ok", None),
            ("half", "a?", None),
            ("no choice", None, "IndexError"),
            ("no text", None, "ValueError"),
            ("unheard of", None, "KeyError"),
        ],
    )


def test_model_is_called_once_per_question_across_actions(spark):
    call_count = spark.sparkContext.accumulator(0)
    answers = answer(
        spark,
        ["same"] * 5,
        ChatModel("m", lambda _: call_count.add(1) or make_chat_response("ok")),
    )
    assert agent.build_agent_spans(answers, "run", "m").count() == 15
    assert_rows(agent.summarize_run(answers), [("e", 5, 5, 0)])
    assert call_count.value == 5


def test_rate_limit_is_enforced_across_tasks(spark):
    answers = answer(
        spark, ["x"] * 12, ECHO_MODEL, Pacing(tasks=2, calls_per_second=20)
    )
    start_times = sorted(row.started_ns for row in answers.collect())
    assert all(
        later - earlier >= 95 * MS
        for earlier, later in zip(start_times, start_times[2:])
    )


@pytest.mark.parametrize(("tasks", "calls_per_second"), [(None, 5), (0, None), (1, 0)])
def test_rejects_invalid_rate_limit(tasks, calls_per_second):
    with pytest.raises(ValueError):
        Pacing(tasks, calls_per_second)


def test_emits_one_well_formed_trace_per_question(spark, inputs, data_dir):
    questions = {row.question_id: row for row in inputs.questions.collect()}
    traces = defaultdict(dict)
    for row in answering.emit_agent_spans(spark, data_dir).collect():
        assert traces[row.question_id].setdefault(row.name, row) is row
    assert traces.keys() == questions.keys()
    assert len({trace["retrieve"].trace_id for trace in traces.values()}) == len(
        questions
    )

    for question_id, trace in traces.items():
        question_row = questions[question_id]
        root, retriever, llm = spans = [
            trace[name] for name in ("answer_question", "retrieve", "call_llm")
        ]
        assert [s.span_type for s in spans] == ["AGENT", "RETRIEVER", "LLM"]
        assert {s.trace_id for s in spans} == {root.trace_id}
        assert {s.experiment_id for s in spans} == {question_row.experiment_id}
        assert re.fullmatch("[0-9a-f]{32}", root.trace_id)
        assert len({re.fullmatch("[0-9a-f]{16}", s.span_id)[0] for s in spans}) == 3
        assert [s.parent_span_id for s in spans] == [None, root.span_id, root.span_id]
        child_times = [
            s[f"{boundary}_time_unix_nano"]
            for s in (retriever, llm)
            for boundary in ("start", "end")
        ]
        timestamps = [root.start_time_unix_nano, *child_times, root.end_time_unix_nano]
        assert timestamps == sorted(timestamps)

        assert json.loads(root.inputs) == {"question": question_row.question}
        assert json.loads(retriever.inputs) == {"query": question_row.question}
        assert json.loads(llm.inputs)["messages"][1]["content"] == question_row.question
        assert [set(doc) for doc in json.loads(retriever.outputs)] in (
            [{"id", "text"}],
            [{"id", "text"}] * 2,
        )
        should_fail = len(question_row.question) > 500
        expected_status = "STATUS_CODE_ERROR" if should_fail else "STATUS_CODE_OK"
        assert [s.status_code for s in spans] == [
            expected_status,
            "STATUS_CODE_OK",
            expected_status,
        ]
        assert root.outputs == llm.outputs
        assert (
            root.outputs is None
            if should_fail
            else isinstance(json.loads(root.outputs), str)
        )


def test_replay_sends_each_valid_prompt_once(spark):
    def make_prompt(*contents):
        return json.dumps(
            {"messages": [{"role": "user", "content": text} for text in contents]}
        )

    expected = {
        make_prompt("Intro\nContext:\n- first\n- second", "Why?"): (
            "answered",
            "first",
        ),
        make_prompt("Context:\n- (no relevant context found)"): (
            "answered",
            "I do not know.",
        ),
        make_prompt("no marker", "🤔" * 500): ("answered", "I do not know."),
        make_prompt("Context:\n- x", "x" * 501): ("failed", None),
        make_prompt(): ("bad_request", None),
        make_prompt("cut off")[:-1]: ("bad_request", None),
        None: ("bad_request", None),
    }
    rows = [
        span("t", str(i), attributes={"span.type": "LLM", "span.inputs": inputs})
        for i, inputs in enumerate(expected)
    ]
    call_count = spark.sparkContext.accumulator(0)
    model = ChatModel(
        "m", lambda request: call_count.add(1) or ECHO_MODEL.client(request)
    )
    result = agent.replay_model_calls(
        make_df(spark, schemas.SPANS, [*rows, *rows, span("t", "other")]), model
    )
    assert_rows(
        result, [("t", str(i), *outcome) for i, outcome in enumerate(expected.values())]
    )
    assert call_count.value == 4


@pytest.fixture
def endpoint(monkeypatch):
    """Mock the HTTP endpoint: replay queued ``responses`` and record requests and sleep durations."""
    state = {"responses": [], "requests": [], "pauses": []}

    def fake_urlopen(request, timeout):
        state["requests"].append(request)
        response = state["responses"].pop(0)
        if isinstance(response, Exception):
            raise response
        return io.BytesIO(json.dumps(response).encode())

    monkeypatch.setattr(urllib.request, "urlopen", fake_urlopen)
    monkeypatch.setattr(chat.time, "sleep", state["pauses"].append)
    return state


def make_http_error(status, **headers):
    return urllib.error.HTTPError(
        "https://model.invalid", status, "refused", headers, None
    )


def test_http_client_retries_with_backoff(endpoint, monkeypatch):
    monkeypatch.setenv("MODEL_TOKEN", "made-up")
    endpoint["responses"] += [
        make_http_error(429, **{"Retry-After": "7"}),
        make_http_error(503),
        TimeoutError(),
        make_chat_response("ok"),
    ]
    assert HttpChatClient("https://model.invalid", "MODEL_TOKEN")(
        {"model": "m"}
    ) == make_chat_response("ok")
    assert endpoint["pauses"] == [7, 2, 4]
    assert endpoint["requests"][-1].get_header("Authorization") == "Bearer made-up"
    assert json.loads(endpoint["requests"][-1].data) == {"model": "m"}


@pytest.mark.parametrize(("status", "attempts"), [(400, 1), (500, 3)])
def test_http_client_raises_on_non_retryable_error_or_exhausted_retries(
    endpoint, status, attempts
):
    endpoint["responses"] += [make_http_error(status)] * 9
    with pytest.raises(urllib.error.HTTPError):
        HttpChatClient("https://model.invalid", retries=2)({})
    assert len(endpoint["requests"]) == attempts


def test_hosted_jobs_use_configured_endpoint(spark, configure, data_root):
    input_dir = str(data_root / "sf0.001")
    with pytest.raises(ValueError, match=hosted.URL_SETTING):
        answering.answer_with_hosted_model(spark, input_dir)

    # A data URL embeds the response body, so the real client runs without network access.
    verdict = '{"verdict": "pass", "rationale": "Fine."}'
    url = "data:application/json," + quote(json.dumps(make_chat_response(verdict)))
    configure(
        {
            hosted.URL_SETTING: url,
            hosted.NAME_SETTING: "m",
            hosted.CALLS_PER_SECOND_SETTING: "5000",
        }
    )
    assert_rows(
        answering.answer_with_hosted_model(spark, input_dir)
        .select("answer")
        .distinct(),
        [(verdict,)],
    )
    scores = evaluation.judge_with_hosted_model(spark, input_dir)
    assert_rows(
        scores.select("value", "rationale", "error").distinct(), [(1.0, "Fine.", None)]
    )
