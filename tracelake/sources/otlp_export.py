"""Export stored spans as OpenTelemetry (OTLP) JSON."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tracelake.conventions import EXPERIMENT_ID
from tracelake.functions.values import alias_columns
from tracelake.operators.keyed import join_skewed

_IGNORE_NULLS_OPTIONS = {"ignoreNullFields": "true"}


def encode_spans(spans: DataFrame, spans_per_payload: int | None = None) -> DataFrame:
    """Encode deduplicated spans as one OTLP ``payload`` per experiment and trace.

    If ``spans_per_payload`` is set, larger traces are split into payloads of roughly that many spans.
    Use it if the receiver limits request size, or if a trace may not fit in a single row.
    """
    keys = ["experiment_id", "trace_id"]
    resource_attributes = _encode_attributes(
        F.create_map(F.lit(EXPERIMENT_ID), "experiment_id")
    )
    payload = F.concat(
        F.lit('{"resourceSpans":[{"resource":{"attributes":'),
        F.to_json(resource_attributes),
        F.lit('},"scopeSpans":[{"spans":['),
        F.array_join("records", ","),
        F.lit("]}]}]}"),
    )
    records = spans.select(
        *keys,
        "span_id",
        F.to_json(_encode_span(), _IGNORE_NULLS_OPTIONS).alias("record")
    )
    bucket_cols = []
    if spans_per_payload:
        num_buckets = F.ceil(F.count_distinct("span_id") / spans_per_payload).alias(
            "parts"
        )
        large_traces = spans.groupBy(*keys).agg(num_buckets).filter(F.col("parts") > 1)
        records = join_skewed(records, large_traces, keys, "left")
        bucket_cols = [F.pmod(F.xxhash64("span_id"), "parts")]
    traces = records.groupBy(*keys, *bucket_cols).agg(
        F.sort_array(F.collect_set("record")).alias("records")
    )
    return traces.select(
        *keys,
        *alias_columns(span_count=F.size("records").cast("bigint"), payload=payload)
    )


def write_payloads(payloads: DataFrame, output_dir: str) -> None:
    """Write payloads to a new directory, one per line."""
    payloads.select("payload").write.text(output_dir)


def _encode_span() -> Column:
    def encode_event(event: Column) -> Column:
        time = event["time_unix_nano"].cast("string")
        attributes = _encode_attributes(event["attributes"])
        return F.struct(
            *alias_columns(timeUnixNano=time, name=event["name"], attributes=attributes)
        )

    return F.struct(
        *alias_columns(
            traceId=F.col("trace_id"),
            spanId=F.col("span_id"),
            parentSpanId=F.col("parent_span_id"),
            name=F.col("name"),
            kind=F.col("kind"),
            startTimeUnixNano=F.col("start_time_unix_nano").cast("string"),
            endTimeUnixNano=F.col("end_time_unix_nano").cast("string"),
            status=F.col("status"),
            attributes=_encode_attributes(F.col("attributes")),
            events=F.transform(F.array_compact("events"), encode_event),
        )
    )


def _encode_attributes(attributes: Column) -> Column:
    def encode_key_value(entry: Column) -> Column:
        return F.struct(
            *alias_columns(
                key=entry["key"], value=F.struct(entry["value"].alias("stringValue"))
            )
        )

    return F.transform(F.map_entries(attributes), encode_key_value)
