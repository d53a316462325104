"""Jobs that report on latency, errors, volume, cost and capacity."""

from pyspark.sql import DataFrame, SparkSession

from tracelake.conventions import FEATURE_FLAG, LLM, RETRIEVER
from tracelake.operators import (
    capacity,
    enrichment,
    failures,
    latency,
    metrics,
    sketches,
    spans,
)
from tracelake.plans.scratch import create_tables
from tracelake.sources import otlp
from tracelake.sources.inputs import Inputs
from tracelake.store import layouts


def recent_root_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten most recent agent calls with their status and duration."""
    return spans.recent_root_spans(Inputs(spark, data_dir).spans)


def recent_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the twenty most recent failed spans with their error messages."""
    return spans.recent_errors(Inputs(spark, data_dir).spans)


def spans_by_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all retriever and LLM spans, with the span type as a column."""
    return spans.spans_by_type(Inputs(spark, data_dir).spans, [RETRIEVER, LLM])


def span_latency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return an overview of span count, mean latency and approximate p95 latency per operation."""
    return latency.span_latency(Inputs(spark, data_dir).spans)


def latency_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact latency percentiles per operation for service-level reports."""
    return latency.latency_percentiles(Inputs(spark, data_dir).spans)


def latency_rollup_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert a compact latency sketch per operation and day, then merge them into a weekly rollup."""
    sketch_table = create_tables(spark).table(layouts.LATENCY_SKETCHES)
    sketch_table.upsert(
        sketches.daily_latency_sketches(Inputs(spark, data_dir).spans),
        ["span_name", "day"],
    )
    return sketches.weekly_latency(sketch_table.read())


def latency_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return spans whose latency is far above the baseline for their operation."""
    return latency.latency_anomalies(Inputs(spark, data_dir).spans)


def slowest_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five slowest traces per experiment and day, with their retrieval, model and tool time."""
    return latency.slowest_requests(Inputs(spark, data_dir).spans)


def traffic_over_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate hourly requests, errors and latency per experiment for dashboards."""
    traffic = latency.traffic_over_time(Inputs(spark, data_dir).spans)
    return traffic.withColumnRenamed("period_start", "hour_start")


def active_users_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate daily and rolling seven-day distinct users per experiment."""
    return sketches.active_users(Inputs(spark, data_dir).spans)


def frequent_requests_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find requests that account for at least 0.5% of traffic, as candidates for caching."""
    return sketches.frequent_requests(Inputs(spark, data_dir).spans)


def error_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute error rates for requests and child spans by experiment and operation."""
    return failures.error_rate(Inputs(spark, data_dir).spans)


def error_origins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group failures by originating operation and exception type."""
    return failures.error_origins(Inputs(spark, data_dir).spans)


def failed_span_logs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each failed span with its logs."""
    inputs = Inputs(spark, data_dir)
    return failures.failed_span_logs(inputs.spans, inputs.logs)


def enrich_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich each span with customer tier, customer region and model provider."""
    inputs = Inputs(spark, data_dir)
    return enrichment.enrich_spans(inputs.spans, inputs.users, inputs.models)


def latency_by_customer_tier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare latency across customer tiers."""
    inputs = Inputs(spark, data_dir)
    return enrichment.latency_by_customer(inputs.spans, inputs.users, "tier")


def cost_by_feature_flag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the token usage and cost of model calls by feature flag."""
    inputs = Inputs(spark, data_dir)
    return enrichment.cost_by_attribute(inputs.spans, inputs.models, FEATURE_FLAG)


def join_user_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add user features to each request with a point-in-time join."""
    inputs = Inputs(spark, data_dir)
    return enrichment.join_user_features(inputs.spans, inputs.user_features)


def model_call_concurrency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's daily peak call concurrency, for setting rate limits."""
    return capacity.model_call_concurrency(Inputs(spark, data_dir).spans)


def model_latency_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each model's base latency and milliseconds per input and output token."""
    return capacity.fit_model_latency(Inputs(spark, data_dir).spans)


def ingest_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how long spans take to reach the collector, per workspace and day."""
    records = otlp.decode_spans(Inputs(spark, data_dir).export_batches)
    return capacity.ingest_lag(otlp.filter_accepted(records))


def ingest_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report daily ingestion volume, bursts over the limit and cost per workspace."""
    return capacity.ingest_usage(Inputs(spark, data_dir).export_batches)


def counter_increase(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the hourly increase of each counter, accounting for counter resets."""
    return metrics.counter_increase(Inputs(spark, data_dir).metrics)


def gauge_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the hourly range, mean and fleet-wide total of each gauge."""
    return metrics.gauge_rollup(Inputs(spark, data_dir).metrics)


def histogram_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up histograms by day and find the p95 bucket of each."""
    return metrics.histogram_rollup(Inputs(spark, data_dir).metrics)
