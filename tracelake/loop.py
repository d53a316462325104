"""End-to-end evaluation loop: bind experiments, run a traced agent, then report on and score its traces."""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tracelake.conventions import AGENT_VERSION, FEATURE_FLAG, RELEVANCE, RUN_ID
from tracelake.functions.spans import attribute, is_failed, is_root
from tracelake.functions.values import alias_columns
from tracelake.models.chat import ChatModel
from tracelake.models.pacing import NO_RATE_LIMIT, Pacing
from tracelake.models.scorers import (
    STANDARD_GUIDELINES,
    Guideline,
    Judge,
    Scorer,
    make_judge_scorers,
)
from tracelake.operators import agent, datasets
from tracelake.operators.keyed import join_skewed
from tracelake.operators.latency import span_latency
from tracelake.operators.retrieval import Retriever, keyword_retrieve
from tracelake.operators.spans import SPAN_KEY, recent_errors, recent_root_spans
from tracelake.session import checkpoint, run_concurrently
from tracelake.store import layouts
from tracelake.store.bindings import Routing, bind_experiments
from tracelake.store.evaluations import evaluate
from tracelake.store.ingest import publish_views, refresh_metadata
from tracelake.store.maintenance import exclude_erased
from tracelake.store.trace_store import TableSet, TraceStore

REPORTS = {
    "recent_root_spans": recent_root_spans,
    "span_latency": span_latency,
    "recent_errors": recent_errors,
}


@dataclass(frozen=True)
class AgentVersion:
    """An agent configuration. Its traces are tagged with its name and feature flag."""

    name: str = "initial"
    retriever: Retriever = keyword_retrieve
    feature_flag: str = "default"


@dataclass(frozen=True)
class LoopSettings:
    """Settings for one run of the loop. Reusing a ``run_id`` on the same store resumes that run."""

    store_root: str
    run_id: str
    model: ChatModel
    judge: Judge
    guidelines: Sequence[Guideline] = STANDARD_GUIDELINES
    version: AgentVersion = AgentVersion()
    pacing: Pacing = NO_RATE_LIMIT
    store_name: str | None = None

    def __post_init__(self) -> None:
        required = ("store_root", "run_id", "model", "judge")
        if missing := [
            name for name in required if not str(getattr(self, name) or "").strip()
        ]:
            raise ValueError(f"Required settings are missing: {', '.join(missing)}.")


def run_loop(
    binding_requests: DataFrame,
    questions: DataFrame,
    passages: DataFrame,
    settings: LoopSettings,
) -> DataFrame:
    """Run the loop on the questions of all bound experiments and return a summary per experiment.

    Steps are incremental: each reads the previous step's stored output and writes only what is missing.
    """
    store = TraceStore(questions.sparkSession, settings.store_root, settings.store_name)
    bind_experiments(store, binding_requests)
    router, run_id = Routing(store), settings.run_id

    has_history = router.spans.exists()
    bound_questions = router.only_bound(questions)
    trace_ids = record_answer_traces(
        bound_questions,
        passages,
        router,
        run_id,
        settings.model,
        settings.version,
        settings.pacing,
    )
    if has_history:
        spans = router.spans.near(trace_ids).filter(attribute(RUN_ID) == run_id)
    else:
        spans = router.spans.read()
    scorers = make_judge_scorers(settings.judge, *settings.guidelines)
    eval_job = partial(
        report_and_judge,
        router,
        spans,
        scorers,
        run_id,
        settings.pacing,
        decode_outputs=True,
    )
    scores, _ = run_concurrently(
        store.spark, [eval_job, partial(refresh_metadata, router, trace_ids)]
    )
    publish_views(router)
    return _summarize_experiments(spans, scores)


def record_answer_traces(
    questions: DataFrame,
    passages: DataFrame,
    tables: TableSet,
    run_id: str,
    model: ChatModel,
    version: AgentVersion,
    pacing: Pacing = NO_RATE_LIMIT,
) -> DataFrame:
    """Write a trace for each question not yet answered in this run; return new and existing ``trace_id`` values."""
    spans_table = tables.spans
    questions = exclude_erased(
        questions.withColumn("trace_id", agent.question_trace_id(run_id)), tables
    )
    trace_ids = questions.select("trace_id")
    is_new_run = False
    if spans_table.exists():
        spans_table.recover()
        existing_spans = join_skewed(
            spans_table.read(), trace_ids, ["trace_id"], "left_semi"
        )
        span_counts = checkpoint(existing_spans.groupBy("trace_id").count())
        if not (is_new_run := span_counts.isEmpty()):
            complete_traces = span_counts.filter(
                F.col("count") >= len(agent.SPAN_TYPES)
            )
            questions = checkpoint(
                questions.join(complete_traces, "trace_id", "left_anti")
            )
    answers = agent.answer_questions(
        questions, version.retriever(questions, passages), model, pacing
    )
    root_attributes = {AGENT_VERSION: version.name, FEATURE_FLAG: version.feature_flag}
    agent_spans = agent.build_agent_spans(answers, run_id, model.name, root_attributes)
    spans_table.append(
        agent_spans if is_new_run else spans_table.unseen(agent_spans, SPAN_KEY),
        by_day=True,
    )
    return trace_ids


def report_and_judge(
    tables: TableSet,
    spans: DataFrame,
    scorers: Sequence[Scorer],
    run_id: str,
    pacing: Pacing = NO_RATE_LIMIT,
    decode_outputs: bool = False,
) -> DataFrame:
    """Score the traces in the given stored ``spans`` as one run per experiment and return the scores.

    Also writes the three reports, covering all stored spans, to the store's system schema as ``report_<name>``.
    """
    store = tables.store
    all_spans = tables.spans.read()
    dataset = datasets.eval_dataset(
        datasets.experiment_exchanges(spans), decode_outputs=decode_outputs
    )
    examples = datasets.with_context(dataset, spans)
    eval_job = partial(
        evaluate, examples, scorers, tables.annotations, store.eval_runs, run_id, pacing
    )
    report_jobs = [
        partial(_save_report, store, name, report_fn(all_spans))
        for name, report_fn in REPORTS.items()
    ]
    return run_concurrently(store.spark, [eval_job, *report_jobs])[0]


def _save_report(store: TraceStore, name: str, rows: DataFrame) -> None:
    store.system_table(
        layouts.TableLayout(name, rows.schema.toDDL()), "report_"
    ).overwrite(rows)


def _summarize_experiments(spans: DataFrame, scores: DataFrame) -> DataFrame:
    span_counts = spans.groupBy("experiment_id").agg(
        *alias_columns(
            attempts=F.count_if(is_root()),
            successes=F.count_if(is_root() & ~is_failed()),
        ),
        *alias_columns(spans=F.count("*"), error_spans=F.count_if(is_failed())),
    )
    is_relevant = (F.col("scorer") == RELEVANCE) & (F.col("value") == 1)
    score_counts = scores.groupBy("experiment_id").agg(
        *alias_columns(scores=F.count("*"), relevant=F.count_if(is_relevant))
    )
    return (
        span_counts.join(score_counts, "experiment_id")
        .withColumn("relevance_rate", F.try_divide("relevant", "attempts"))
        .drop("relevant")
    )
