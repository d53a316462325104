"""Run agent versions on the same questions and derive scores, costs and promotion decisions from their traces."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tracelake.conventions import (
    AGENT_VERSION,
    INPUT_TOKENS,
    INPUTS,
    LLM,
    MODEL,
    OUTPUT_TOKENS,
    OUTPUTS,
    RETRIEVER,
    RUN_ID,
    SPAN_TYPE,
)
from tracelake.functions.spans import attribute, has_type, is_root, token_count
from tracelake.functions.values import sum_or_zero
from tracelake.loop import AgentVersion, record_answer_traces, report_and_judge
from tracelake.models.chat import ChatModel
from tracelake.models.pacing import NO_RATE_LIMIT, Pacing
from tracelake.models.scorers import Scorer
from tracelake.operators.assessments import evaluate_promotion_gate
from tracelake.operators.keyed import join_skewed
from tracelake.operators.spans import SPAN_KEY, deduplicate_spans, get_trace_roots
from tracelake.session import checkpoint
from tracelake.store.trace_store import TableSet

_VERSION_KEY = ["experiment_id", "agent_version"]


@dataclass(frozen=True)
class ReleaseTrial:
    """A comparison of agent versions. Rerunning with the same ``run_id`` and tables resumes it.

    Attributes:
        thresholds: the minimum pass rate required for promotion, by scorer name.
    """

    run_id: str
    versions: Sequence[AgentVersion]
    model: ChatModel
    scorers: Sequence[Scorer]
    thresholds: Mapping[str, float]
    pacing: Pacing = NO_RATE_LIMIT

    def run(
        self,
        questions: DataFrame,
        passages: DataFrame,
        prices: DataFrame,
        tables: TableSet,
    ) -> DataFrame:
        """Run the trial and return trace count, tokens, cost, pass rates and ``promote`` per experiment and version."""
        runs = {f"{self.run_id}/{version.name}": version for version in self.versions}
        for run_id, version in runs.items():
            record_answer_traces(
                questions, passages, tables, run_id, self.model, version, self.pacing
            )
        # Filtering spans by run ID scans every stored prompt, so checkpoint the result for all later steps.
        spans = checkpoint(
            _select_trial_columns(
                tables.spans.read().filter(attribute(RUN_ID).isin(*runs))
            )
        )
        scores = report_and_judge(
            tables, spans, self.scorers, self.run_id, self.pacing, decode_outputs=True
        )
        gate = evaluate_promotion_gate(spans, scores, self.thresholds)
        usage = _aggregate_token_usage(spans, prices)
        usage_cols = usage.drop(*_VERSION_KEY).columns
        return gate.join(usage, _VERSION_KEY).select(
            *_VERSION_KEY, "traces", *usage_cols, *self.thresholds, "promote"
        )


def _select_trial_columns(spans: DataFrame) -> DataFrame:
    """Select only the span columns and attributes needed for scoring, cost and the promotion gate."""

    def is_required_attribute(key: Column, _: Column) -> Column:
        return (
            F.when(key == INPUTS, is_root())
            .when(key == OUTPUTS, is_root() | has_type(RETRIEVER))
            .otherwise(
                key.isin(SPAN_TYPE, AGENT_VERSION, MODEL, INPUT_TOKENS, OUTPUT_TOKENS)
            )
        )

    columns = [
        *SPAN_KEY,
        "parent_span_id",
        "experiment_id",
        "time",
        "start_time_unix_nano",
    ]
    return spans.select(
        *columns, F.map_filter("attributes", is_required_attribute).alias("attributes")
    )


def _aggregate_token_usage(spans: DataFrame, prices: DataFrame) -> DataFrame:
    """Sum tokens and cost per version. Failed calls add no tokens, and cost is null if any price is missing."""
    token_cols = {
        "input_tokens": token_count(INPUT_TOKENS),
        "output_tokens": token_count(OUTPUT_TOKENS),
    }
    llm_calls = deduplicate_spans(
        spans.filter(has_type(LLM)), model=attribute(MODEL), **token_cols
    )
    root_spans = get_trace_roots(
        spans, "experiment_id", agent_version=attribute(AGENT_VERSION)
    ).drop("span_id")
    token_sums = [sum_or_zero(name).alias(name) for name in token_cols]
    usage_by_model = (
        join_skewed(llm_calls, root_spans, ["trace_id"])
        .groupBy(*_VERSION_KEY, "model")
        .agg(*token_sums)
    )
    cost = F.col("input_tokens") * F.col("input_micros") + F.col(
        "output_tokens"
    ) * F.col("output_micros")
    total_cost = F.when(F.bool_and(cost.isNotNull()), F.sum(cost)).alias("cost_micros")
    return (
        usage_by_model.join(prices, "model", "left")
        .groupBy(*_VERSION_KEY)
        .agg(*token_sums, total_cost)
    )
