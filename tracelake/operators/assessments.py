"""Reports on LLM judge scores and human feedback.

A trace can be assessed multiple times. When a single verdict is needed, the latest one is used,
with ties broken by the highest annotation ID.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tracelake import conventions as c
from tracelake.functions.payloads import retrieved_passages
from tracelake.functions.spans import (
    attribute,
    duration_ns,
    has_type,
    is_failed,
    token_count,
)
from tracelake.functions.times import to_ms
from tracelake.functions.values import alias_columns, fraction_true, sum_or_zero
from tracelake.operators.keyed import join_skewed
from tracelake.operators.quantiles import aggregate_with_quantiles
from tracelake.operators.spans import deduplicate_spans, get_trace_roots


def get_latest_verdicts(
    annotations: DataFrame, keys: Sequence[str], **conditions: Column
) -> DataFrame:
    """Return the latest pass/fail verdict per key, as one boolean column per filter condition.

    Annotations with a null value are ignored. A column is null if the key has no matching verdict.
    """
    passed = F.col("value") == 1
    verdict_cols = [
        _latest_value(passed, condition).alias(name)
        for name, condition in conditions.items()
    ]
    matches_any = F.array_max(F.array(*conditions.values()))
    return (
        annotations.filter(passed.isNotNull() & matches_any)
        .groupBy(*keys)
        .agg(*verdict_cols)
    )


def matches_scorer(name: str, source: str | None = None) -> Column:
    """Return a condition that matches annotations by scorer and, optionally, by source."""
    condition = F.col("scorer") == name
    return condition & (F.col("source") == source) if source else condition


def run_metrics(annotations: DataFrame) -> DataFrame:
    """Compute the pass rate per evaluation run and scorer, counting failed judge calls separately."""
    keys = ["experiment_id", "run_id", "scorer"]
    scores = annotations.dropna(subset="run_id").select(
        "annotation_id", *keys, "value", "time"
    )
    return (
        scores.distinct()
        .groupBy(*keys)
        .agg(
            F.count("value").alias("n_scored"),
            F.count_if(F.col("value").isNull()).alias("n_errors"),
            fraction_true(F.col("value") == 1).alias("pass_rate"),
            F.max("time").alias("finished_at"),
        )
    )


def assessment_matrix(annotations: DataFrame, scorers: Sequence[str]) -> DataFrame:
    """Pivot to one row per trace with each scorer's latest value, even if that value is null."""
    latest_cols = [
        _latest_value(F.col("value"), matches_scorer(name)).alias(name)
        for name in scorers
    ]
    deduplicated = annotations.select(
        "annotation_id", "trace_id", "scorer", "value", "time"
    ).distinct()
    return deduplicated.groupBy("trace_id").agg(
        *latest_cols, F.count("*").alias("assessments")
    )


def evaluate_promotion_gate(
    spans: DataFrame, annotations: DataFrame, thresholds: Mapping[str, float]
) -> DataFrame:
    """Compute judge pass rates per agent version and check that every scorer meets its threshold.

    A version is not promoted if any scorer has no verdicts for it.
    """
    verdicts = get_latest_verdicts(
        annotations,
        ["trace_id"],
        **{name: matches_scorer(name, c.JUDGE) for name in thresholds},
    )
    pass_rates = {name: fraction_true(F.col(name)) for name in thresholds}
    checks = [
        F.coalesce(pass_rates[name] >= threshold, F.lit(False))
        for name, threshold in thresholds.items()
    ]
    return (
        _get_versioned_traces(spans)
        .join(verdicts, "trace_id", "left")
        .groupBy("experiment_id", "agent_version")
        .agg(
            F.count("*").alias("traces"),
            *alias_columns(**pass_rates),
            F.array_min(F.array(*checks)).alias("promote"),
        )
    )


def agent_version_scorecard(spans: DataFrame, annotations: DataFrame) -> DataFrame:
    """Compute error rate, exact p95 latency, token usage and user satisfaction per agent version."""
    token_counts = [
        F.coalesce(token_count(key), F.lit(0))
        for key in (c.INPUT_TOKENS, c.OUTPUT_TOKENS)
    ]
    span_tokens = deduplicate_spans(
        spans, tokens=token_counts[0] + token_counts[1]
    ).filter(F.col("tokens") > 0)
    trace_tokens = span_tokens.groupBy("trace_id").agg(F.sum("tokens").alias("tokens"))
    ratings = get_latest_verdicts(
        annotations, ["trace_id"], satisfied=matches_scorer(c.USER_FEEDBACK)
    )
    traces = _get_versioned_traces(spans, failed=is_failed(), nanos=duration_ns())
    keys = ["experiment_id", "agent_version"]
    scorecard = aggregate_with_quantiles(
        traces.join(trace_tokens, "trace_id", "left").join(ratings, "trace_id", "left"),
        keys,
        alias_columns(
            traces=F.count("*"),
            error_rate=fraction_true(F.col("failed")),
            tokens_per_trace=sum_or_zero("tokens") / F.count("*"),
            rated=F.count("satisfied"),
            satisfaction=fraction_true(F.col("satisfied")),
        ),
        "nanos",
        {"p95": 0.95},
    )
    p95_ms = to_ms("p95").alias("p95_ms")
    return scorecard.select(
        *keys,
        "traces",
        "error_rate",
        p95_ms,
        "tokens_per_trace",
        "rated",
        "satisfaction",
    )


def judge_human_agreement(annotations: DataFrame) -> DataFrame:
    """Compute judge-human agreement and Cohen's kappa per scorer, on traces assessed by both."""
    source_filters = {
        source: F.col("source") == source for source in (c.JUDGE, c.HUMAN)
    }
    pairs = get_latest_verdicts(
        annotations, ["trace_id", "scorer"], **source_filters
    ).dropna()
    judge, human = F.col(c.JUDGE), F.col(c.HUMAN)
    agreement = fraction_true(judge == human)
    chance_agreement = fraction_true(judge) * fraction_true(human) + fraction_true(
        ~judge
    ) * fraction_true(~human)
    return pairs.groupBy("scorer").agg(
        *alias_columns(
            pairs=F.count("*"),
            both_pass=F.count_if(judge & human),
            both_fail=F.count_if(~judge & ~human),
            judge_only=F.count_if(judge & ~human),
            human_only=F.count_if(~judge & human),
            agreement=agreement,
            kappa=F.round(
                F.try_divide(agreement - chance_agreement, 1 - chance_agreement), 6
            ),
        )
    )


def eval_run_regressions(annotations: DataFrame) -> DataFrame:
    """Compare each evaluation run with the experiment's previous run, on traces scored by both."""
    run_keys = ["experiment_id", "run_id"]
    run_annotations = annotations.dropna(subset="run_id")
    run_window = Window.partitionBy("experiment_id").orderBy("began_at", "run_id")
    run_pairs = (
        run_annotations.groupBy(*run_keys)
        .agg(F.min("time").alias("began_at"))
        .select(*run_keys, F.lag("run_id").over(run_window).alias("previous_run_id"))
    )
    verdicts = get_latest_verdicts(
        run_annotations, [*run_keys, "trace_id", "scorer"], now=F.lit(True)
    )
    previous_verdicts = verdicts.withColumnsRenamed(
        {"run_id": "previous_run_id", "now": "before"}
    )
    regressed = F.count_if(F.col("before") & ~F.col("now"))
    improved = F.count_if(~F.col("before") & F.col("now"))
    return (
        join_skewed(verdicts, run_pairs, run_keys)
        .join(
            previous_verdicts,
            ["experiment_id", "previous_run_id", "trace_id", "scorer"],
        )
        .groupBy(*run_keys, "scorer", "previous_run_id")
        .agg(
            *alias_columns(
                common_traces=F.count("*"), regressed=regressed, improved=improved
            ),
            ((improved - regressed) / F.count("*")).alias("pass_rate_change"),
        )
    )


def quality_by_retrieval_outcome(spans: DataFrame, annotations: DataFrame) -> DataFrame:
    """Compute pass rates per scorer and retrieval outcome: hit, fallback or no parsable result."""
    outcome = (
        F.when(F.col("hit"), "hit").when(~F.col("hit"), "fallback").otherwise("none")
    )
    outcomes = spans.groupBy("trace_id").agg(F.max(is_retrieval_hit()).alias("hit"))
    verdicts = get_latest_verdicts(
        annotations, ["trace_id", "scorer"], passed=F.lit(True)
    )
    return (
        verdicts.join(outcomes, "trace_id")
        .groupBy(outcome.alias("outcome"), "scorer")
        .agg(
            *alias_columns(
                traces=F.count("*"),
                passed=F.count_if("passed"),
                pass_rate=fraction_true(F.col("passed")),
            )
        )
    )


def is_retrieval_hit() -> Column:
    """Check for a non-fallback passage; null unless the span is a retrieval with passage IDs."""
    passage_ids = retrieved_passages(attribute(c.OUTPUTS))["id"]
    return F.when(
        has_type(c.RETRIEVER),
        F.array_max(F.transform(passage_ids, lambda id_: id_ != c.FALLBACK_ID)),
    )


def _latest_value(value: Column, condition: Column) -> Column:
    return F.max_by(value, F.when(condition, F.struct("time", "annotation_id")))


def _get_versioned_traces(spans: DataFrame, **derived: Column) -> DataFrame:
    roots = get_trace_roots(
        spans, "experiment_id", agent_version=attribute(c.AGENT_VERSION), **derived
    )
    return roots.dropna(subset="agent_version")
