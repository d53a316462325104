"""Jobs that build evaluation datasets, score them, and act on the scores."""

from dataclasses import replace
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tracelake.conventions import GROUNDEDNESS, RELEVANCE, SAFETY, USER_FEEDBACK
from tracelake.functions.spans import duration_ms, is_failed
from tracelake.functions.values import alias_columns
from tracelake.loop import AgentVersion, LoopSettings, report_and_judge, run_loop
from tracelake.models.hosted import get_hosted_model, get_hosted_rate_limit
from tracelake.models.pacing import NO_RATE_LIMIT, Pacing
from tracelake.models.scorers import (
    RELEVANT,
    STANDARD_GUIDELINES,
    Judge,
    ModelJudge,
    make_judge_scorers,
)
from tracelake.models.stand_ins import (
    CONCISE,
    ECHO_MODEL,
    VARIETY,
    WORD_OVERLAP_JUDGE,
    WordOverlapJudge,
)
from tracelake.operators import assessments, datasets, learning, retrieval
from tracelake.operators.scoring import score
from tracelake.plans.scratch import (
    DEFAULT_LOCATION,
    create_bound_store,
    create_store,
    create_tables,
)
from tracelake.session import new_scratch_path
from tracelake.sources.inputs import Inputs
from tracelake.store import evaluations, ingest, layouts
from tracelake.store.trace_store import LOCATION_COLUMNS
from tracelake.trial import ReleaseTrial

RUN_ID = "evaluation"
PROMOTION_THRESHOLDS = {RELEVANCE: 0.6, SAFETY: 0.95, GROUNDEDNESS: 0.8}
RETRIEVER_TRIAL = ReleaseTrial(
    run_id="trial",
    versions=[
        AgentVersion(
            "keyword", retrieval.keyword_retrieve, feature_flag="keyword_search"
        ),
        AgentVersion("lookup", retrieval.lookup_retrieve, feature_flag="topic_lookup"),
    ],
    model=replace(ECHO_MODEL, name="orvane-70b"),
    scorers=make_judge_scorers(WordOverlapJudge(max_response_length=None), RELEVANT),
    thresholds={RELEVANCE: 0.25},
)
TRAIN_BEFORE = datetime(2026, 6, 11, tzinfo=UTC)


def trace_eval_loop(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dry-run the end-to-end loop, from binding experiments to logging their evaluation results."""
    inputs = Inputs(spark, data_dir)
    judge = WordOverlapJudge(max_response_length=None)
    settings = LoopSettings(new_scratch_path(spark, "store"), RUN_ID, ECHO_MODEL, judge)
    return run_loop(
        inputs.binding_requests, inputs.questions, inputs.passages, settings
    )


def ingest_report_evaluate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest external agents' trace exports into their bound locations, then report on and evaluate them."""
    inputs = Inputs(spark, data_dir)
    router = create_bound_store(inputs)
    ingest.ingest_spans(inputs.export_batches, router)
    spans = router.only_bound(router.spans.read())
    report_and_judge(
        router,
        spans,
        make_judge_scorers(WORD_OVERLAP_JUDGE, *STANDARD_GUIDELINES),
        RUN_ID,
    )

    location = F.concat_ws(".", *LOCATION_COLUMNS).alias("location")
    traffic_stats = spans.groupBy("experiment_id").agg(
        *alias_columns(
            spans=F.count("*"),
            error_spans=F.count_if(is_failed()),
            avg_ms=F.avg(duration_ms()),
        )
    )
    safety_cols = alias_columns(
        traces=F.col("n_scored") + F.col("n_errors"),
        unscored=F.col("n_errors"),
        safety_rate=F.col("pass_rate"),
    )
    safety_stats = (
        router.store.eval_runs.read()
        .filter(F.col("scorer") == SAFETY)
        .select("experiment_id", *safety_cols)
    )
    bindings = router.store.bindings.read().select("experiment_id", location)
    summary = bindings.join(traffic_stats, "experiment_id").join(
        safety_stats, "experiment_id", "left"
    )
    return summary.fillna(0, ["traces", "unscored"])


def agent_release_trial(
    spark: SparkSession, data_dir: str, trial: ReleaseTrial = RETRIEVER_TRIAL
) -> DataFrame:
    """Run two agent versions on all questions and report the cost and release eligibility of each."""
    inputs = Inputs(spark, data_dir)
    results = trial.run(
        inputs.questions, inputs.passages, inputs.models, create_tables(spark)
    )
    return results.withColumnRenamed(RELEVANCE, "relevance_rate")


def eval_dataset(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build one evaluation example per trace from the user's query and the agent's response."""
    exchanges = datasets.trace_exchanges(Inputs(spark, data_dir).spans)
    return datasets.eval_dataset(exchanges).select(
        "trace_id", "inputs.query", "outputs"
    )


def eval_dataset_with_context(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return complete requests and responses with their retrieved context for groundedness evaluation."""
    spans = Inputs(spark, data_dir).spans
    exchanges = datasets.trace_exchanges(spans).select(
        "trace_id", F.col("request").alias("inputs"), F.col("response").alias("outputs")
    )
    return datasets.with_context(exchanges.dropna(), spans, keep_repeats=True)


def sample_traces_for_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a deterministic 10% sample of traces that covers every experiment and its failures."""
    return datasets.sample_traces(Inputs(spark, data_dir).spans)


def answer_consistency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how much the answers to identical requests vary."""
    return datasets.answer_consistency(Inputs(spark, data_dir).spans)


def evaluate_traces(
    spark: SparkSession,
    data_dir: str,
    judge: Judge = WORD_OVERLAP_JUDGE,
    pacing: Pacing = NO_RATE_LIMIT,
) -> DataFrame:
    """Score every trace for relevance, safety and groundedness, and log the scores and the run."""
    spans = Inputs(spark, data_dir).spans
    store = create_store(spark)
    scores = evaluations.evaluate(
        datasets.with_context(
            datasets.eval_dataset(datasets.trace_exchanges(spans)), spans
        ),
        make_judge_scorers(judge, *STANDARD_GUIDELINES),
        store.at(DEFAULT_LOCATION).annotations,
        store.eval_runs,
        RUN_ID,
        pacing,
    )
    return scores.select("trace_id", "scorer", "value", "rationale", "error")


def judge_with_hosted_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return scores and rationales for every trace, using the session's hosted model as the judge."""
    return evaluate_traces(
        spark,
        data_dir,
        ModelJudge(get_hosted_model(spark)),
        get_hosted_rate_limit(spark),
    )


def score_custom(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every response with two custom scorers defined as plain functions."""
    exchanges = datasets.trace_exchanges(Inputs(spark, data_dir).spans)
    scores = score(
        datasets.eval_dataset(exchanges, decode_outputs=True), [CONCISE, VARIETY]
    )
    return scores.select(
        "trace_id", "scorer", "value", F.isnotnull("error").alias("failed")
    )


def log_assessments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate a feed of scores and feedback and attach each entry to its trace."""
    inputs = Inputs(spark, data_dir)
    tables = create_tables(spark)
    evaluations.log_assessments(inputs.annotations, inputs.spans, tables)
    return tables.annotations.read().drop("span_id", layouts.DAY)


def log_eval_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log every past evaluation as a run of its experiment, with a pass rate per scorer."""
    runs_table = create_store(spark).eval_runs
    evaluations.log_eval_runs(Inputs(spark, data_dir).annotations, runs_table)
    return runs_table.read()


def assessment_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest judge scores and user feedback for each assessed trace."""
    scorers = [RELEVANCE, SAFETY, GROUNDEDNESS, USER_FEEDBACK]
    return assessments.assessment_matrix(Inputs(spark, data_dir).annotations, scorers)


def promotion_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each agent version's judge scores against the promotion thresholds."""
    inputs = Inputs(spark, data_dir)
    gate_results = assessments.evaluate_promotion_gate(
        inputs.spans, inputs.annotations, PROMOTION_THRESHOLDS
    )
    return gate_results.withColumnsRenamed(
        {
            RELEVANCE: "relevance_rate",
            SAFETY: "safety_rate",
            GROUNDEDNESS: "grounded_rate",
        }
    )


def agent_version_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare errors, latency, token usage and user satisfaction across agent versions."""
    inputs = Inputs(spark, data_dir)
    return assessments.agent_version_scorecard(inputs.spans, inputs.annotations)


def judge_human_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each judge's agreement with human assessments of the same traces."""
    return assessments.judge_human_agreement(Inputs(spark, data_dir).annotations)


def eval_run_regressions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the traces that regressed or improved in each evaluation run relative to the previous run."""
    return assessments.eval_run_regressions(Inputs(spark, data_dir).annotations)


def quality_by_retrieval_outcome(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down scores by retrieval outcome to show whether missing context explains low scores."""
    inputs = Inputs(spark, data_dir)
    return assessments.quality_by_retrieval_outcome(inputs.spans, inputs.annotations)


def predict_negative_feedback(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the probability of negative user feedback for each recent trace from earlier ratings."""
    inputs = Inputs(spark, data_dir)
    return learning.predict_negative_feedback(
        inputs.spans, inputs.annotations, TRAIN_BEFORE
    )


def predict_judge_verdict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the probability that each recent trace passes the relevance judge, without calling it."""
    inputs = Inputs(spark, data_dir)
    return learning.predict_judge_verdict(
        inputs.spans, inputs.annotations, TRAIN_BEFORE
    )
