"""A retrieval-augmented agent that answers a whole table of questions and traces itself."""

import time
from collections.abc import Iterator, Mapping

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from tracelake import conventions as c
from tracelake.functions.json_text import encode_string
from tracelake.functions.payloads import chat_messages
from tracelake.functions.spans import attribute, has_type
from tracelake.functions.text import format_bullet_list
from tracelake.functions.times import timestamp_nanos
from tracelake.functions.values import prevent_inlining, alias_columns
from tracelake.models.chat import ChatModel, sanitize_surrogates
from tracelake.models.pacing import NO_RATE_LIMIT, Pacing, RateLimiter
from tracelake.operators.spans import SPAN_KEY, deduplicate_spans
from tracelake.session import checkpoint

# The system message, up to where the retrieved passages follow.
INSTRUCTION = (
    "Answer the user's question using only the context provided. "
    "If the context does not cover the question, say you do not know.\n\nContext:\n"
)

# The spans that each question gives.
SPAN_TYPES = (c.AGENT, c.RETRIEVER, c.LLM)

_CALL_RESULT_TYPE = pa.struct(
    {
        "answer": pa.string(),
        "input_tokens": pa.int64(),
        "output_tokens": pa.int64(),
        "error_type": pa.string(),
        "error_message": pa.string(),
        "started_ns": pa.int64(),
        "ended_ns": pa.int64(),
    }
)


def build_prompts(
    questions: DataFrame, hits: DataFrame, instruction: str = INSTRUCTION
) -> DataFrame:
    """Adds to each question the ``passages`` that a retriever found and the chat ``messages``."""
    passage = F.struct(F.col("passage_id").alias("id"), "text").alias("passage")
    ranked = F.sort_array(F.collect_list(F.struct("rank", passage)))
    retrieved = hits.groupBy("question_id").agg(ranked["passage"].alias("passages"))
    placeholder = F.array(
        F.struct(*alias_columns(id=F.lit(c.FALLBACK_ID), text=F.lit(c.FALLBACK_TEXT)))
    )
    system = F.concat(F.lit(instruction), format_bullet_list(F.col("passages.text")))
    messages = F.array(
        F.struct(*alias_columns(role=F.lit("system"), content=system)),
        F.struct(*alias_columns(role=F.lit("user"), content=F.col("question"))),
    )
    return (
        questions.select("question_id", "experiment_id", "question")
        .join(retrieved, "question_id", "left")
        .withColumn("passages", F.coalesce("passages", placeholder))
        .withColumn("messages", messages)
    )


def call_model(
    prompts: DataFrame, model: ChatModel, pacing: Pacing = NO_RATE_LIMIT
) -> DataFrame:
    """Sends each row's ``messages`` to the model; null messages are not sent.

    Adds the fields of a ``Reply``, or ``error_type`` and ``error_message`` if that call failed, and the
    call's ``started_ns`` and ``ended_ns``. Every action on the result calls the model again.
    """

    @F.arrow_udf(from_arrow_type(_CALL_RESULT_TYPE))
    def call(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        throttle = pacing.throttle()
        for batch in batches:
            yield pa.array(
                [_timed_call(model, each, throttle) for each in batch.to_pylist()],
                _CALL_RESULT_TYPE,
            )

    ready = pacing.spread(prompts).withColumn(
        "messages", prevent_inlining(F.col("messages"))
    )
    called = ready.withColumn("call", call.asNondeterministic()("messages"))
    return called.select(*prompts.columns, "call.*")


def answer_questions(
    questions: DataFrame,
    hits: DataFrame,
    model: ChatModel,
    pacing: Pacing = NO_RATE_LIMIT,
) -> DataFrame:
    """Prompts the model with every question and its retrieved passages.

    The calls are made now and their results kept, so reading the answers repeats none.
    """
    return checkpoint(call_model(build_prompts(questions, hits), model, pacing))


def summarize_run(answers: DataFrame) -> DataFrame:
    """Per experiment: attempts, successes, and the questions for which nothing was retrieved."""
    return answers.groupBy("experiment_id").agg(
        F.count("*").alias("attempts"),
        F.count("answer").alias("successes"),
        F.count_if(F.col("passages")[0]["id"] == c.FALLBACK_ID).alias(
            "without_context"
        ),
    )


def question_trace_id(run_id: str) -> Column:
    """The id of a question's trace in a run. A restart of the run arrives at the same id."""
    return F.substring(
        F.sha2(F.concat_ws("/", F.lit(run_id), "question_id"), 256), 1, 32
    )


def build_agent_spans(
    answers: DataFrame,
    run_id: str,
    model_name: str,
    labels: Mapping[str, str] | None = None,
) -> DataFrame:
    """Three spans for each answer: the agent's, and below it the retrieval and the model call.

    The model call has its measured times and token counts. Retrieval is one join for all questions, so
    its span marks the moment when the passages were handed to the model and has no duration.

    Args:
        labels: further attributes of every root, such as the agent's version.
    """
    trace_id = F.col("trace_id")
    started = F.col("started_ns")
    ended = F.col("ended_ns")
    call_failed = F.col("error_type").isNotNull()
    exception = F.struct(
        *alias_columns(time_unix_nano=ended, name=F.lit(c.EXCEPTION_EVENT)),
        _build_attributes_map(
            {
                c.EXCEPTION_TYPE: F.col("error_type"),
                c.EXCEPTION_MESSAGE: F.col("error_message"),
            }
        ),
    )

    def span_id(span_type: str) -> Column:
        return F.concat(
            F.substring(trace_id, 1, 15), F.lit(str(SPAN_TYPES.index(span_type) + 1))
        )

    def span(
        name: str, span_type: str, end: Column, failed: Column, attributes: dict
    ) -> Column:
        status = F.struct(
            F.when(failed, c.STATUS_ERROR).otherwise(c.STATUS_OK).alias("code"),
            F.when(failed, F.concat_ws(": ", "error_type", "error_message")).alias(
                "message"
            ),
        )
        origin = {c.QUESTION_ID: F.col("question_id").cast("string"), c.RUN_ID: run_id}
        return F.struct(
            *alias_columns(
                trace_id=trace_id,
                span_id=span_id(span_type),
                parent_span_id=(
                    F.lit(None) if span_type == c.AGENT else span_id(c.AGENT)
                ),
                experiment_id=F.col("experiment_id"),
                name=F.lit(name),
                kind=F.lit(c.KIND_INTERNAL),
                start_time_unix_nano=started,
                end_time_unix_nano=end,
                time=timestamp_nanos(started),
                status=status,
                attributes=_build_attributes_map(
                    {c.SPAN_TYPE: span_type, **attributes, **origin}
                ),
                events=F.when(failed, F.array(exception)).otherwise(F.array()),
            )
        )

    def inputs(**arguments: Column) -> Column:
        return F.to_json(F.struct(*alias_columns(**arguments)))

    question = F.col("question")
    answer = F.col("answer")
    of_agent = {
        c.INPUTS: inputs(question=question),
        c.OUTPUTS: answer,
        **(labels or {}),
    }
    of_retriever = {c.INPUTS: inputs(query=question), c.OUTPUTS: F.to_json("passages")}
    of_model = {
        c.INPUTS: inputs(messages=F.col("messages")),
        c.OUTPUTS: answer,
        c.MODEL: model_name,
        c.INPUT_TOKENS: F.col("input_tokens").cast("string"),
        c.OUTPUT_TOKENS: F.col("output_tokens").cast("string"),
    }
    spans = F.array(
        span("answer_question", c.AGENT, ended, call_failed, of_agent),
        span("retrieve", c.RETRIEVER, started, F.lit(False), of_retriever),
        span("call_llm", c.LLM, ended, call_failed, of_model),
    )
    shared = {"trace_id": question_trace_id(run_id), "answer": encode_string(answer)}
    return (
        answers.withColumns(shared)
        .select(spans.alias("spans"))
        .select(F.inline_outer("spans"))
    )


def replay_model_calls(
    spans: DataFrame, model: ChatModel, pacing: Pacing = NO_RATE_LIMIT
) -> DataFrame:
    """Sends every stored prompt to another model. A prompt that cannot be read is not sent."""
    recorded = deduplicate_spans(
        spans.where(has_type(c.LLM)), inputs=attribute(c.INPUTS)
    )
    prompts = recorded.select(
        *SPAN_KEY, chat_messages(F.col("inputs")).alias("messages")
    )
    outcome = (
        F.when(F.col("answer").isNotNull(), "answered")
        .when(F.col("error_type").isNotNull(), "failed")
        .otherwise("bad_request")
    )
    return call_model(prompts, model, pacing).select(
        *SPAN_KEY, outcome.alias("outcome"), "answer"
    )


def _timed_call(
    model: ChatModel, messages: list[dict] | None, throttle: RateLimiter
) -> dict:
    if messages is None:
        return {}
    throttle.wait()
    started = time.time_ns()
    stopwatch = time.monotonic_ns()
    try:
        outcome = model.complete(messages)._asdict()
    except Exception as error:
        outcome = {
            "error_type": type(error).__name__,
            "error_message": sanitize_surrogates(str(error)),
        }
    return {
        **outcome,
        "started_ns": started,
        "ended_ns": started + time.monotonic_ns() - stopwatch,
    }


def _build_attributes_map(entries: dict[str, Column | str]) -> Column:
    return F.create_map(
        *[F.lit(part) for entry in entries.items() for part in entry]
    ).alias("attributes")
