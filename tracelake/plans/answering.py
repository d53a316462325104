"""Jobs that retrieve context and run the agent. Those that call a model take it as an argument."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tracelake.conventions import INPUTS, OUTPUTS, QUESTION_ID, SPAN_TYPE
from tracelake.functions.spans import attribute
from tracelake.functions.values import alias_columns
from tracelake.models.chat import ChatModel
from tracelake.models.hosted import get_hosted_model, get_hosted_rate_limit
from tracelake.models.pacing import NO_RATE_LIMIT, Pacing
from tracelake.models.stand_ins import ECHO_MODEL
from tracelake.operators import agent, learning, retrieval
from tracelake.plans.scratch import create_tables
from tracelake.session import checkpoint
from tracelake.sources.inputs import Inputs

RUN_ID = "batch"
ERROR_PREVIEW_LENGTH = 60

logger = logging.getLogger(__name__)


def keyword_retrieve(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each question, retrieve the first two passages that contain one of its tokens."""
    inputs = Inputs(spark, data_dir)
    return retrieval.keyword_retrieve(inputs.questions, inputs.passages)


def lookup_retrieve(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each question, retrieve the first two passages that match its topic."""
    inputs = Inputs(spark, data_dir)
    return retrieval.lookup_retrieve(inputs.questions, inputs.passages)


def vector_retrieve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Retrieve the top two passages per question using exact vector search."""
    inputs = Inputs(spark, data_dir)
    return retrieval.vector_retrieve(inputs.questions, inputs.passages).drop("text")


def vector_retrieve_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Retrieve the top two passages per question using approximate search, which scales to large corpora."""
    inputs = Inputs(spark, data_dir)
    return retrieval.vector_retrieve_approx(inputs.questions, inputs.passages).drop(
        "text"
    )


def compare_retrievers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the overlap between keyword and vector search results for each knowledge base."""
    inputs = Inputs(spark, data_dir)
    return retrieval.compare_retrievers(inputs.questions, inputs.passages)


def passage_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report passage usage in production traffic, including passages that are never retrieved."""
    inputs = Inputs(spark, data_dir)
    return retrieval.passage_usage(inputs.passages, inputs.spans)


def question_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster the questions into twenty topics to show what the knowledge bases should cover."""
    return learning.question_clusters(Inputs(spark, data_dir).questions)


def build_prompts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the system and user messages that the model would receive for each question."""
    questions = Inputs(spark, data_dir).questions
    return (
        agent.build_prompts(questions, keyword_retrieve(spark, data_dir))
        .select("question_id", F.posexplode("messages").alias("index", "message"))
        .select("question_id", (F.col("index") + 1).alias("position"), "message.*")
    )


def answer_questions(
    spark: SparkSession,
    data_dir: str,
    model: ChatModel = ECHO_MODEL,
    pacing: Pacing = NO_RATE_LIMIT,
) -> DataFrame:
    """Run the traced agent on all questions and return the answer or error for each."""
    answers, _ = _run_agent(spark, data_dir, model, pacing)
    error_preview = F.substring("error_message", 1, ERROR_PREVIEW_LENGTH).alias(
        "error_message"
    )
    return answers.select("question_id", "answer", "error_type", error_preview)


def answer_with_hosted_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Answer all questions with the hosted model configured on the session, respecting its rate limit."""
    return answer_questions(
        spark, data_dir, get_hosted_model(spark), get_hosted_rate_limit(spark)
    )


def agent_run_summary(
    spark: SparkSession,
    data_dir: str,
    model: ChatModel = ECHO_MODEL,
    pacing: Pacing = NO_RATE_LIMIT,
) -> DataFrame:
    """Run the traced agent on all questions and count attempts and successes per experiment."""
    answers, _ = _run_agent(spark, data_dir, model, pacing)
    return agent.summarize_run(answers)


def emit_agent_spans(
    spark: SparkSession,
    data_dir: str,
    model: ChatModel = ECHO_MODEL,
    pacing: Pacing = NO_RATE_LIMIT,
) -> DataFrame:
    """Run the traced agent on all questions and return the three spans stored for each."""
    _, spans = _run_agent(spark, data_dir, model, pacing)
    return spans.select(
        attribute(QUESTION_ID).cast("bigint").alias("question_id"),
        "name",
        attribute(SPAN_TYPE).alias("span_type"),
        "experiment_id",
        "kind",
        F.col("status.code").alias("status_code"),
        "trace_id",
        "span_id",
        "parent_span_id",
        "start_time_unix_nano",
        "end_time_unix_nano",
        *alias_columns(inputs=attribute(INPUTS), outputs=attribute(OUTPUTS)),
    )


def replay_model_calls(
    spark: SparkSession,
    data_dir: str,
    model: ChatModel = ECHO_MODEL,
    pacing: Pacing = NO_RATE_LIMIT,
) -> DataFrame:
    """Replay every stored prompt against another model to test it on real traffic before switching."""
    return checkpoint(
        agent.replay_model_calls(Inputs(spark, data_dir).spans, model, pacing)
    )


def _run_agent(
    spark: SparkSession, data_dir: str, model: ChatModel, pacing: Pacing
) -> tuple[DataFrame, DataFrame]:
    questions = Inputs(spark, data_dir).questions
    answers = agent.answer_questions(
        questions, keyword_retrieve(spark, data_dir), model, pacing
    )
    spans_table = create_tables(spark).spans
    spans_table.append(
        agent.build_agent_spans(answers, RUN_ID, model.name), by_day=True
    )
    successes, attempts = answers.agg(F.count("answer"), F.count("*")).first()
    logger.info(
        "Answered %d of %d questions; traces are in %s.",
        successes,
        attempts,
        spans_table.folder,
    )
    return answers, spans_table.read()
