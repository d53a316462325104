"""End-to-end tests for the evaluation loop and the CLI, using synthetic questions and passages."""

from dataclasses import replace
from types import SimpleNamespace

import pytest

from tests.awkward import write_tables
from tests.builders import (
    make_export_batch,
    make_binding_request,
    make_df,
    make_otlp_attribute,
    make_passage,
    question,
    make_otlp_span,
    make_trace_export,
)
from tests.comparison import assert_rows
from tests.inbox import StreamingSource
from tests.interruptions import Stopped, stop_at_call
from tracelake import cli, loop, schemas, session
from tracelake.loop import AgentVersion, LoopSettings, run_loop
from tracelake.models.chat import ChatModel
from tracelake.models.scorers import STANDARD_GUIDELINES, make_judge_scorers
from tracelake.models.stand_ins import ECHO_MODEL, WORD_OVERLAP_JUDGE
from tracelake.operators import (
    agent,
    assessments,
    datasets,
    enrichment,
    latency,
    retrieval,
    spans,
)
from tracelake.sources.inputs import Inputs
from tracelake.store.bindings import bind_experiment
from tracelake.store.evaluations import evaluate
from tracelake.store.trace_store import Location

QUESTION_TEXTS = ["Which invoices are due?", "zzz", "invoices " * 60]
TABLES = {
    "experiment_bindings": [
        make_binding_request(1, "e", "agent"),
        make_binding_request(2, "f", "other"),
    ],
    "kb_passages": [make_passage(1, "Pay\tinvoices in a week.\nOr sooner.")],
    "questions": [
        *[question(*item) for item in enumerate(QUESTION_TEXTS * 2)],
        question(10, QUESTION_TEXTS[0], experiment_id="f"),
        question(11, QUESTION_TEXTS[0], experiment_id="unbound"),
    ],
}
EXPECTED_SUMMARY = [("e", 6, 4, 18, 4, 18, 1 / 3), ("f", 1, 1, 3, 0, 3, 1.0)]


@pytest.mark.parametrize(
    "missing", [{"store_root": " "}, {"run_id": ""}, {"model": None}]
)
def test_loop_settings_reject_missing_values(missing):
    with pytest.raises(ValueError, match=next(iter(missing))):
        replace(LoopSettings("store", "run", ECHO_MODEL, WORD_OVERLAP_JUDGE), **missing)


def test_restart_completes_run_without_reprocessing(spark, store, tmp_path):
    inputs = Inputs(spark, write_tables(tmp_path, TABLES))
    model_calls, judge_calls = (spark.sparkContext.accumulator(0) for _ in range(2))
    settings = LoopSettings(
        store.root,
        "run",
        ChatModel(
            "m", lambda request: model_calls.add(1) or ECHO_MODEL.client(request)
        ),
        lambda *args: judge_calls.add(1) or WORD_OVERLAP_JUDGE(*args),
    )

    def run(run_id="run"):
        tables = inputs.binding_requests, inputs.questions, inputs.passages
        return run_loop(*tables, replace(settings, run_id=run_id))

    with stop_at_call(loop, "evaluate", 1), pytest.raises(Stopped):
        run()
    # Simulate a failure during file commit that leaves one trace missing a span.
    other_tables = store.at(Location("main", "traces", "other"))
    other_tables.spans.delete(
        other_tables.spans.read().filter("name = 'call_llm'").select("span_id")
    )

    for _ in range(2):
        assert_rows(run(), EXPECTED_SUMMARY)
        assert (model_calls.value, judge_calls.value) == (7 + 1, 21)
    assert (
        other_tables.spans.read().count(),
        other_tables.annotations.read().count(),
    ) == (3, 3)
    assert store.eval_runs.read().count() == 6
    report_counts = {
        name: spark.table(f"{store.system.name}.report_{name}").count()
        for name in loop.REPORTS
    }
    assert report_counts == {
        "recent_root_spans": 7,
        "span_latency": 3,
        "recent_errors": 4,
    }

    assert_rows(run("another"), EXPECTED_SUMMARY)
    assert (other_tables.spans.read().count(), store.eval_runs.read().count()) == (
        6,
        12,
    )


def test_loop_publishes_traces_for_promotion_gate_and_cost_report(
    spark, store, tmp_path
):
    inputs = Inputs(spark, write_tables(tmp_path, TABLES))
    settings = LoopSettings(
        store.root,
        "run",
        ECHO_MODEL,
        WORD_OVERLAP_JUDGE,
        version=AgentVersion("v2", feature_flag="on"),
    )
    run_loop(inputs.binding_requests, inputs.questions, inputs.passages, settings)

    tables = store.at(Location("main", "traces", "agent"))
    for name in ("agent_trace_metadata", "agent_trace_unified"):
        assert name in tables.schema.table_names()
        assert spark.table(f"{tables.schema.name}.{name}").count() == 6
    gate_df = assessments.evaluate_promotion_gate(
        tables.spans.read(), tables.annotations.read(), {"relevance_to_query": 0.3}
    )
    assert_rows(gate_df, [("e", "v2", 6, 1 / 3, True)])
    prices = make_df(
        spark,
        schemas.MODEL_REGISTRY,
        [{"model": "stand-in", "input_micros": 1, "output_micros": 10}],
    )
    cost_df = enrichment.cost_by_attribute(tables.spans.read(), prices, "feature.flag")
    assert_rows(cost_df, [("on", 6, 2, 2 * (4 + 1), 2 * (5 + 4), 190)])


def test_loop_steps_can_be_composed_manually(spark, store):
    tables = bind_experiment(store, "e", Location("main", "traces", "agent"), "w")
    questions = make_df(
        spark,
        schemas.QUESTIONS,
        [question(*item) for item in enumerate(QUESTION_TEXTS[:2] * 10)],
    )
    hits = retrieval.keyword_retrieve(
        questions, make_df(spark, schemas.PASSAGES, TABLES["kb_passages"])
    )
    tables.spans.append(
        agent.build_agent_spans(
            agent.answer_questions(questions, hits, ECHO_MODEL), "run", "m"
        )
    )

    stored_spans = tables.spans.read()
    assert_rows(
        spans.recent_root_spans(stored_spans).select("name"),
        [("answer_question",)] * 10,
    )
    assert_rows(latency.span_latency(stored_spans).select("span_count"), [(20,)] * 3)
    assert spans.recent_errors(stored_spans).isEmpty()

    traces = spans.search_traces(stored_spans, ["e"])
    examples = datasets.with_context(
        datasets.eval_dataset(traces, decode_outputs=True), stored_spans
    )
    scorers = make_judge_scorers(WORD_OVERLAP_JUDGE, *STANDARD_GUIDELINES)
    assert (
        evaluate(examples, scorers, tables.annotations, store.eval_runs, "run").count()
        == 30
    )
    assert (
        store.eval_runs.read()
        .filter("scorer = 'grounded_in_context'")
        .first()
        .pass_rate
        == 1
    )


@pytest.fixture
def command_line(spark, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda settings: spark)
    return lambda *args: cli.main([str(arg) for arg in args])


def test_cli_lists_and_runs_jobs(command_line, data_dir, capsys):
    command_line("list")
    assert len(capsys.readouterr().out.splitlines()) == len(cli.get_jobs())
    command_line("run", "span_latency", "--data", data_dir)
    assert "p95_ms" in capsys.readouterr().out


def test_cli_runs_loop(spark, command_line, tmp_path):
    options = [
        "--data",
        write_tables(tmp_path, TABLES),
        "--store",
        tmp_path / "store",
        "--run-id",
        "r",
    ]
    with pytest.raises(ValueError, match="hosted model"):
        command_line("loop", *options)
    assert not (tmp_path / "store").exists()
    command_line("loop", *options, "--stand-ins", "--output", tmp_path / "summary")
    assert_rows(spark.read.parquet(str(tmp_path / "summary")), EXPECTED_SUMMARY)


def test_cli_ingests_erases_and_compacts(spark, command_line, store, tables, tmp_path):
    user_span = make_otlp_span(
        "a", "root", attributes=[make_otlp_attribute("user.id", stringValue="u")]
    )
    data = {
        "export_batches": [
            make_export_batch(
                1,
                make_trace_export(
                    user_span, make_otlp_span("b", "root"), make_otlp_span("c", "root")
                ),
            )
        ],
        "deletion_requests": [
            {"request_id": 1, "user_id": "u"},
            {"request_id": 2, "trace_id": "b"},
        ],
    }
    source_args = ["--data", write_tables(tmp_path, data)]
    store_args = ["--store", store.root, "--location", "main.traces.agent"]
    with pytest.raises(SystemExit, match="no spans"):
        command_line("erase", *source_args, *store_args)
    command_line("ingest", *source_args, *store_args)
    command_line("erase", *source_args, *store_args)
    command_line("compact", *store_args)
    for table in (tables.spans, tables.metadata):
        assert_rows(table.read().select("trace_id"), [("c",)])


def test_cli_routes_ingestion_by_binding_and_runs_store_commands(
    spark, command_line, store, tmp_path
):
    source = StreamingSource(spark, tmp_path / "inbox")
    store_args = ["--store", store.root]
    common_args = ["--data", source.folder, *store_args]

    def deliver_batch(batch_id, experiment_id):
        export = make_trace_export(
            make_otlp_span(f"t{batch_id}", "root", status={"code": 2}),
            make_otlp_span("t0", "root"),
        )
        source.deliver(
            export_batches=[
                make_export_batch(batch_id, export, experiment_id=experiment_id)
            ]
        )

    source.deliver(experiment_bindings=TABLES["experiment_bindings"])
    for batch_args in enumerate(["e", "f", "stray"]):
        deliver_batch(*batch_args)
    command_line("bind", *common_args)
    command_line("ingest", *common_args, "--name-numbers")
    command_line("run", "recent_errors", *store_args, "--output", tmp_path / "errors")
    assert spark.read.parquet(str(tmp_path / "errors")).count() == 3
    command_line("evaluate", *store_args, "--run-id", "r", "--stand-ins")
    other_tables = store.at(Location("main", "traces", "other"))
    assert_rows(other_tables.annotations.read().select("trace_id"), [("t1",)] * 3)

    for batch_id in (3, 4):
        deliver_batch(batch_id, "f")
        command_line(
            "stream-ingest", *common_args, "--checkpoint", tmp_path / "ingesting"
        )
    command_line(
        "stream-evaluate",
        *store_args,
        "--run-id",
        "r",
        "--stand-ins",
        "--checkpoint",
        tmp_path / "judging",
    )
    assert_rows(
        other_tables.spans.read().select("trace_id"), [("t1",), ("t3",), ("t4",)]
    )
    assert_rows(
        other_tables.annotations.read().groupBy("trace_id").count(),
        [("t1", 3), ("t3", 2), ("t4", 2)],
    )

    command_line("drop", *store_args, "--catalog", "main", "--schema", "traces")
    assert other_tables.schema.table_names() == []


def test_shared_folder_has_no_local_fallback_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    cluster_session = SimpleNamespace(conf={}, sparkContext=context)
    with pytest.raises(ValueError, match=session.SHARED_FOLDER_SETTING):
        session.get_shared_folder(cluster_session)
