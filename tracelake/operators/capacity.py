"""Capacity planning metrics for model endpoints and the collector."""

import math
from fractions import Fraction
from itertools import combinations_with_replacement

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from tracelake.conventions import INPUT_TOKENS, LLM, MODEL, OUTPUT_TOKENS
from tracelake.functions.spans import (
    attribute,
    duration_ns,
    has_type,
    is_failed,
    has_valid_duration,
    token_count,
)
from tracelake.functions.times import MINUTE, period_start, to_ms, utc_date
from tracelake.functions.values import alias_columns, sum_or_zero
from tracelake.operators.keyed import first_per_key
from tracelake.operators.quantiles import aggregate_with_quantiles
from tracelake.operators.running import with_running_aggregate
from tracelake.operators.spans import SPAN_KEY, deduplicate_spans

NANOS_PER_MINUTE = MINUTE * 10**9

_FIT_COLUMNS = ("base_ms", "ms_per_input_token", "ms_per_output_token", "rmse_ms")
_FIT_RESULT_TYPE = pa.struct(dict.fromkeys(_FIT_COLUMNS, pa.float64()))


def model_call_concurrency(spans: DataFrame) -> DataFrame:
    """Compute each model's daily peak concurrency and the time it was first reached.

    Each call emits +1 at its start and -1 at its end; concurrency is the running sum.
    """
    calls = deduplicate_spans(
        spans.where(has_type(LLM) & attribute(MODEL).isNotNull() & (duration_ns() > 0)),
        "time",
        "start_time_unix_nano",
        "end_time_unix_nano",
        model=attribute(MODEL),
    )
    start_event = alias_columns(
        at=F.col("start_time_unix_nano"), time=F.col("time"), change=F.lit(1)
    )
    end_event = alias_columns(
        at=F.col("end_time_unix_nano"), time=F.lit(None), change=F.lit(-1)
    )
    deltas = (
        calls.select(
            "model", F.inline(F.array(F.struct(*start_event), F.struct(*end_event)))
        )
        .groupBy("model", "at", "time")
        .agg(F.sum("change").alias("change"))
    )
    concurrency = with_running_aggregate(
        deltas,
        "load",
        F.sum,
        F.col("change"),
        keys=["model"],
        order="at",
        block=F.floor(F.col("at") / NANOS_PER_MINUTE),
        inclusive=True,
    )
    return (
        concurrency.dropna(subset="time")
        .groupBy("model", utc_date("time").alias("day"))
        .agg(
            F.sum("change").alias("calls"),
            F.max("load").alias("peak_load"),
            F.min_by("time", F.struct(-F.col("load"), "time")).alias("peak_at"),
        )
    )


def fit_model_latency(spans: DataFrame, min_calls: int = 10) -> DataFrame:
    """Fit a least-squares regression of latency on input and output token counts for each model.

    Spark aggregates successful calls into ten integer sums per model. Solving with exact arithmetic
    prevents outliers from masking collinear token counts or making them falsely appear collinear.
    """
    calls = deduplicate_spans(
        spans.where(has_type(LLM) & has_valid_duration() & ~is_failed()),
        model=attribute(MODEL),
        x=token_count(INPUT_TOKENS),
        y=token_count(OUTPUT_TOKENS),
        t=duration_ns(),
    ).dropna()
    terms = {name: F.col(name).cast("decimal(19, 0)") for name in "xyt"}
    terms |= {
        a + b: terms[a] * terms[b] for a, b in combinations_with_replacement("xyt", 2)
    }
    # Decimal sums overflow only for durations of many years, where a double is precise enough.
    sums = {
        name: F.coalesce(
            F.try_sum(term).cast("string"), F.sum(term.cast("double")).cast("string")
        )
        for name, term in terms.items()
    }

    @F.arrow_udf(from_arrow_type(_FIT_RESULT_TYPE))
    def solve(model_sums: pa.Array) -> pa.Array:
        fits = [
            _solve_normal_equations(row) if row["n"] >= min_calls else None
            for row in model_sums.to_pylist()
        ]
        return pa.array(fits, _FIT_RESULT_TYPE)

    return (
        calls.groupBy("model")
        .agg(F.struct(*alias_columns(n=F.count("*"), **sums)).alias("sums"))
        .select("model", F.col("sums.n").alias("calls"), solve("sums").alias("fit"))
        .select("model", "calls", "fit.*")
    )


def _solve_normal_equations(row: dict) -> tuple[float, float, float, float] | None:
    """Solve the normal equations for t = base + a x + b y; return None if there is no unique solution."""
    sums = {name: Fraction(value) for name, value in row.items()}
    xx, xy, xt, yy, yt, tt = (
        sums[a + b] - sums[a] * sums[b] / row["n"]
        for a, b in combinations_with_replacement("xyt", 2)
    )
    determinant = xx * yy - xy * xy
    if determinant == 0:
        return None
    input_coef = (xt * yy - yt * xy) / determinant
    output_coef = (yt * xx - xt * xy) / determinant
    intercept = (sums["t"] - input_coef * sums["x"] - output_coef * sums["y"]) / row[
        "n"
    ]
    rmse = math.sqrt(max(tt - input_coef * xt - output_coef * yt, 0) / row["n"])
    return intercept / 1e6, input_coef / 1e6, output_coef / 1e6, rmse / 1e6


def ingest_lag(deliveries: DataFrame) -> DataFrame:
    """Summarize the lag from span end to first arrival at the collector, per workspace and day.

    ``deliveries`` holds the accepted records from ``sources.otlp.decode_spans``.
    """
    lag = F.try_subtract(F.unix_micros("received_at") * 1_000, "end_time_unix_nano")
    arrival_order = ["received_at", "batch_id", "record_index"]
    lags = deliveries.select(
        *SPAN_KEY, *arrival_order, "workspace_id", lag.alias("lag")
    )
    summary = aggregate_with_quantiles(
        first_per_key(lags, SPAN_KEY, arrival_order).withColumn(
            "day", utc_date("received_at")
        ),
        ["workspace_id", "day"],
        alias_columns(
            spans=F.count("*"),
            over_a_minute=F.count_if(F.col("lag") > NANOS_PER_MINUTE),
        ),
        "lag",
        {"p50": 0.5, "p95": 0.95},
    )
    percentiles = alias_columns(p50_ms=to_ms("p50"), p95_ms=to_ms("p95"))
    return summary.select("workspace_id", "day", "spans", *percentiles, "over_a_minute")


def ingest_usage(
    batches: DataFrame, limit_per_second: int = 200, dollars_per_gb: float = 0.10
) -> DataFrame:
    """Summarize collector requests, rate limit violations and cost per workspace and day."""
    per_second = batches.groupBy(
        "workspace_id", period_start("received_at", 1).alias("second")
    ).agg(
        *alias_columns(
            requests=F.count("*"), size=sum_or_zero(F.octet_length("payload"))
        )
    )
    return per_second.groupBy("workspace_id", utc_date("second").alias("day")).agg(
        F.sum("requests").alias("requests"),
        F.max("requests").alias("peak_per_second"),
        F.count_if(F.col("requests") > limit_per_second).alias("seconds_over_limit"),
        F.sum("size").alias("payload_bytes"),
        (F.sum("size") / 1e9 * dollars_per_gb).alias("cost_dollars"),
    )
