"""Flatten and validate OpenTelemetry JSON exports.

Each decoder takes raw export batches and returns one row per record, with the columns of the
signal's table plus:

- ``batch_id``, ``workspace_id``, ``signal_type`` and ``received_at`` from its batch;
- ``payload_digest``, for logs and metric data points, which have no IDs of their own;
- ``record_index``, its zero-based position in the payload;
- ``content``, the record as a JSON string;
- ``reject_reason``, null if the record is valid.

A payload that is not a JSON object produces a single rejected row with index -1. Decoders never
fail on malformed input.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tracelake.conventions import INSTANCE_ID, SPAN_TYPE
from tracelake.functions.json_text import parse_json
from tracelake.functions.times import timestamp_nanos
from tracelake.functions.values import (
    prevent_inlining,
    flatten_null_safe,
    let,
    alias_columns,
)
from tracelake.session import ensure_min_partitions

BATCH_COLUMNS = (
    "batch_id",
    "workspace_id",
    "experiment_id",
    "signal_type",
    "received_at",
)

# Span kind and status code names, indexed by enum value.
SPAN_KINDS = [
    f"SPAN_KIND_{name}"
    for name in ("UNSPECIFIED", "INTERNAL", "SERVER", "CLIENT", "PRODUCER", "CONSUMER")
]
STATUS_CODES = [f"STATUS_CODE_{name}" for name in ("UNSET", "OK", "ERROR")]

# The typed fields of an attribute value (OTLP AnyValue). All are stored as strings.
_VALUE_TYPES = (
    "stringValue",
    "intValue",
    "boolValue",
    "doubleValue",
    "bytesValue",
    "arrayValue",
    "kvlistValue",
)
# Attributes that are only meaningful as strings.
_NAME_ATTRIBUTE_KEYS = (SPAN_TYPE, INSTANCE_ID)
_METRIC_TYPES = {"sum": "counter", "gauge": "gauge", "histogram": "histogram"}
_UNSUPPORTED_METRICS = ("exponentialHistogram", "summary")

_VALUE_SCHEMA = f"struct<{', '.join(f'{name}: string' for name in _VALUE_TYPES)}>"
_ATTRIBUTES_SCHEMA = f"array<struct<key: string, value: {_VALUE_SCHEMA}>>"

# The export schemas leave records as JSON strings, which are then parsed individually. This way a
# malformed record cannot affect the others and is quarantined unchanged. Numeric fields are declared
# as strings because exporters send them as either numbers or strings.
_TRACE_EXPORT_SCHEMA = "struct<resourceSpans: array<struct<scopeSpans: array<struct<spans: array<string>>>>>>"
_SPAN_SCHEMA = f"""struct<
    traceId: string, spanId: string, parentSpanId: string, name: string, kind: string,
    startTimeUnixNano: string, endTimeUnixNano: string, attributes: {_ATTRIBUTES_SCHEMA},
    events: array<struct<timeUnixNano: string, name: string, attributes: {_ATTRIBUTES_SCHEMA}>>,
    status: struct<code: string, message: string>>"""

_LOG_EXPORT_SCHEMA = "struct<resourceLogs: array<struct<scopeLogs: array<struct<logRecords: array<string>>>>>>"
_LOG_SCHEMA = f"""struct<
    timeUnixNano: string, severityText: string, body: struct<stringValue: string>,
    attributes: {_ATTRIBUTES_SCHEMA}, traceId: string, spanId: string>"""

_METRIC_DATA_FIELDS = ", ".join(
    f"{field}: struct<dataPoints: array<string>>"
    for field in (*_METRIC_TYPES, *_UNSUPPORTED_METRICS)
)
_METRIC_EXPORT_SCHEMA = f"""struct<resourceMetrics: array<struct<
    resource: struct<attributes: {_ATTRIBUTES_SCHEMA}>,
    scopeMetrics: array<struct<metrics: array<struct<name: string, {_METRIC_DATA_FIELDS}>>>>>>>"""
_DATA_POINT_SCHEMA = f"""struct<
    timeUnixNano: string, asDouble: string, asInt: string, count: string, sum: string,
    explicitBounds: array<string>, bucketCounts: array<string>, attributes: {_ATTRIBUTES_SCHEMA}>"""


def decode_spans(batches: DataFrame, name_numbers: bool = False) -> DataFrame:
    """Decode trace exports into one row per span.

    Args:
        name_numbers: Convert numeric span kinds and status codes to the enum names used by the
            reports. If false, they are kept as received.
    """

    def extract_records(export: Column) -> Column:
        return _to_record_structs(
            _descend(export["resourceSpans"], "scopeSpans", "spans")
        )

    def parse_event(event: Column) -> Column:
        time = _parse_integer(event["timeUnixNano"])
        attributes = _parse_attributes(event["attributes"])
        return F.struct(
            *alias_columns(
                time_unix_nano=time, name=event["name"], attributes=attributes
            )
        )

    span = F.col("record")
    start = _parse_integer(span["startTimeUnixNano"])
    end = _parse_integer(span["endTimeUnixNano"])
    kind, status = span["kind"], span["status"]
    if name_numbers:
        kind = resolve_enum_name(kind, SPAN_KINDS)
        status = status.withField(
            "code", resolve_enum_name(status["code"], STATUS_CODES)
        )
    return _finalize_records(
        _explode_records(
            batches, "traces", _TRACE_EXPORT_SCHEMA, extract_records, _SPAN_SCHEMA
        ),
        span_rejection_reason(),
        trace_id=span["traceId"],
        span_id=span["spanId"],
        parent_span_id=span["parentSpanId"],
        name=span["name"],
        kind=kind,
        start_time_unix_nano=start,
        end_time_unix_nano=end,
        time=timestamp_nanos(start),
        status=status,
        attributes=_parse_attributes(span["attributes"]),
        events=F.transform(F.coalesce(span["events"], F.array()), parse_event),
    ).drop("payload_digest")


def decode_logs(batches: DataFrame) -> DataFrame:
    """Decode log exports into one row per log record."""

    def extract_records(export: Column) -> Column:
        return _to_record_structs(
            _descend(export["resourceLogs"], "scopeLogs", "logRecords")
        )

    log = F.col("record")
    time = _parse_integer(log["timeUnixNano"])
    return _finalize_records(
        _explode_records(
            batches, "logs", _LOG_EXPORT_SCHEMA, extract_records, _LOG_SCHEMA
        ),
        F.when(time.isNull(), "missing_time"),
        trace_id=_null_if_empty(log["traceId"]),
        span_id=_null_if_empty(log["spanId"]),
        time=timestamp_nanos(time),
        severity=log["severityText"],
        body=log["body"]["stringValue"],
        attributes=_parse_attributes(log["attributes"]),
    )


def decode_metrics(batches: DataFrame) -> DataFrame:
    """Decode metric exports into one row per counter, gauge or histogram data point."""

    def extract_data_points(metric: Column, instance_id: Column, field: str) -> Column:
        metric_type = F.lit(_METRIC_TYPES.get(field)).cast("string")
        series_columns = alias_columns(
            instance_id=instance_id, name=metric["name"], metric_type=metric_type
        )
        return _to_record_structs(metric[field]["dataPoints"], *series_columns)

    def flatten_metric(metric: Column, instance_id: Column) -> Column:
        fields = (*_METRIC_TYPES, *_UNSUPPORTED_METRICS)
        return flatten_null_safe(
            F.array(
                *[extract_data_points(metric, instance_id, field) for field in fields]
            )
        )

    def flatten_resource(resource: Column) -> Column:
        metrics = _descend(resource["scopeMetrics"], "metrics")
        return let(
            _parse_attributes(resource["resource"]["attributes"])[INSTANCE_ID],
            lambda instance_id: flatten_null_safe(
                F.transform(metrics, lambda metric: flatten_metric(metric, instance_id))
            ),
        )

    def extract_records(export: Column) -> Column:
        return flatten_null_safe(
            F.transform(export["resourceMetrics"], flatten_resource)
        )

    point = F.col("record")
    time = _parse_integer(point["timeUnixNano"])
    is_histogram = F.col("metric_type") == "histogram"
    point_value = F.coalesce(
        point["asDouble"].try_cast("double"), _parse_integer(point["asInt"])
    )
    return _finalize_records(
        _explode_records(
            batches,
            "metrics",
            _METRIC_EXPORT_SCHEMA,
            extract_records,
            _DATA_POINT_SCHEMA,
        ),
        F.when(F.col("metric_type").isNull(), "unsupported_type").when(
            time.isNull(), "missing_time"
        ),
        time=timestamp_nanos(time),
        value=F.when(~is_histogram, point_value),
        count=F.when(is_histogram, _parse_integer(point["count"])),
        sum=F.when(is_histogram, point["sum"].try_cast("double")),
        bounds=F.when(is_histogram, point["explicitBounds"].try_cast("array<double>")),
        bucket_counts=F.when(
            is_histogram, F.transform(point["bucketCounts"], _parse_integer)
        ),
        attributes=_parse_attributes(point["attributes"]),
    )


def span_rejection_reason() -> Column:
    """Return the reason a decoded span fails validation, or null if it is valid."""
    start = F.col("start_time_unix_nano")
    end = F.col("end_time_unix_nano")
    is_missing_id = (
        _null_if_empty(F.col("trace_id")).isNull()
        | _null_if_empty(F.col("span_id")).isNull()
    )
    return (
        F.when(is_missing_id, "missing_id")
        .when(start.isNull() | end.isNull(), "missing_time")
        .when(end < start, "end_before_start")
        .when(F.col("parent_span_id") == F.col("span_id"), "self_parent")
    )


def resolve_enum_name(value: Column, names: list[str]) -> Column:
    """Map a numeric enum value to its name. Unrecognized values pass through as strings."""
    return F.coalesce(F.get(F.lit(names), value.try_cast("int")), value.cast("string"))


def build_attribute_entry(
    key: Column, string_value: Column, coerced_value: Column
) -> Column:
    """Build a key-value struct, using ``string_value`` for string-only keys and ``coerced_value`` otherwise."""
    return F.struct(
        *alias_columns(
            key=key,
            value=F.when(key.isin(*_NAME_ATTRIBUTE_KEYS), string_value).otherwise(
                coerced_value
            ),
        )
    )


def build_attribute_map(entries: Column) -> Column:
    """Convert an array of ``build_attribute_entry`` structs to a map, keeping the last value per key."""

    def deduplicate_keys(valid_entries: Column) -> Column:
        def is_last_occurrence(entry: Column, index: Column) -> Column:
            return F.array_position(F.reverse(keys), entry["key"]) == count - index

        keys = valid_entries["key"]
        count = F.size(valid_entries)
        has_duplicates = F.size(F.array_distinct(keys)) < count
        return F.when(
            has_duplicates, F.filter(valid_entries, is_last_occurrence)
        ).otherwise(valid_entries)

    valid_entries = F.filter(
        F.coalesce(entries, F.array()), lambda entry: entry["key"].isNotNull()
    )
    return F.map_from_entries(let(valid_entries, deduplicate_keys))


def filter_accepted(records: DataFrame) -> DataFrame:
    """Return the records that passed validation."""
    return records.filter(F.col("reject_reason").isNull())


def filter_rejected(records: DataFrame) -> DataFrame:
    """Return the records and payloads that failed validation."""
    return records.filter(F.col("reject_reason").isNotNull())


def _explode_records(
    batches: DataFrame,
    signal_type: str,
    export_schema: str,
    extract_records: Callable[[Column], Column],
    record_schema: str,
) -> DataFrame:
    """Explode batches into one row per parsed ``record`` and one per malformed payload."""
    exports = ensure_min_partitions(
        batches.filter(F.col("signal_type") == signal_type)
    ).withColumn(
        "export", prevent_inlining(parse_json(F.col("payload"), export_schema))
    )
    is_malformed = F.col("export").isNull()
    return (
        exports.select(
            *BATCH_COLUMNS,
            F.unhex(F.sha2("payload", 224)).alias("payload_digest"),
            F.when(is_malformed, F.struct("payload")).alias("bad"),
            prevent_inlining(extract_records(F.col("export"))).alias("entries"),
        )
        .select("*", F.posexplode_outer("entries").alias("record_index", "entry"))
        .filter(F.col("bad").isNotNull() | F.col("record_index").isNotNull())
        .select(
            "*",
            "entry.*",
            prevent_inlining(parse_json(F.col("entry.text"), record_schema)).alias(
                "record"
            ),
        )
        .drop("entries", "entry")
    )


def _finalize_records(
    records: DataFrame, reject_reason: Column, /, **columns: Column
) -> DataFrame:
    validation_columns = {
        "record_index": F.coalesce("record_index", F.lit(-1)),
        "content": F.coalesce("text", "bad.payload"),
        "reject_reason": F.when(F.col("bad").isNotNull(), "bad_payload").otherwise(
            reject_reason
        ),
    }
    return (
        records.withColumns(columns)
        .withColumns(validation_columns)
        .drop("bad", "text", "record")
    )


def _descend(elements: Column, *fields: str) -> Column:
    """Flatten the nested arrays along ``fields`` in document order, treating missing arrays as empty."""
    for field in fields:
        elements = flatten_null_safe(elements[field])
    return elements


def _to_record_structs(json_records: Column, *context_columns: Column) -> Column:
    return F.transform(
        json_records, lambda text: F.struct(text.alias("text"), *context_columns)
    )


def _parse_integer(text: Column) -> Column:
    return F.when(text.rlike(r"\A-?[0-9]+\z"), text.try_cast("bigint"))


def _null_if_empty(text: Column) -> Column:
    return F.when(text != "", text)


def _parse_attributes(pairs: Column) -> Column:
    def parse_entry(pair: Column) -> Column:
        values = [pair["value"][field] for field in _VALUE_TYPES]
        return build_attribute_entry(
            pair["key"], pair["value"]["stringValue"], F.coalesce(*values)
        )

    return build_attribute_map(F.transform(pairs, parse_entry))
