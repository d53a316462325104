"""Flatten and validate trace exports in OpenTelemetry's protobuf wire format.

The output has the columns of ``otlp.decode_spans``, with rejected content hex-encoded. Each export is exploded
into one row per span and the spans are parsed individually, so a malformed span cannot affect the others.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tracelake.functions.times import timestamp_nanos
from tracelake.functions.values import prevent_inlining, let, alias_columns
from tracelake.functions.wire import (
    FIXED64,
    VARINT,
    decode_double,
    get_repeated_field,
    parse_fields,
    get_singular_field,
    text,
    decode_int64,
)
from tracelake.session import ensure_min_partitions
from tracelake.sources import otlp

# Protobuf field numbers, limited to the fields that are stored.
_RESOURCE_SPANS, _SCOPE_SPANS, _SPANS = 1, 2, 2
_TRACE_ID = 1
_SPAN_ID = 2
_PARENT_ID = 4
_NAME = 5
_KIND = 6
_START = 7
_END = 8
_ATTRIBUTES = 9
_EVENTS, _STATUS = 11, 15
_EVENT_TIME = 1
_EVENT_NAME = 2
_EVENT_ATTRIBUTES = 3
_MESSAGE, _CODE = 2, 3
_KEY, _VALUE = 1, 2
_STRING, _BOOL, _INT, _DOUBLE, _ARRAY, _KEY_VALUE_LIST, _BYTES = range(1, 8)


def decode_spans(batches: DataFrame) -> DataFrame:
    """Decode spans from protobuf exports. Timestamps that are 0 or exceed 63 bits are treated as missing."""
    messages = F.aggregate(
        F.lit([_RESOURCE_SPANS, _SCOPE_SPANS, _SPANS]),
        F.array("payload"),
        _flatten_repeated_field,
    )
    records = (
        ensure_min_partitions(batches.withColumn("signal_type", F.lit("traces")))
        .withColumn("spans", prevent_inlining(messages))
        .withColumn("bad", F.when(F.col("spans").isNull(), F.struct("payload")))
        .select(
            *otlp.BATCH_COLUMNS,
            "bad",
            F.posexplode_outer("spans").alias("record_index", "message")
        )
        .filter(F.col("bad").isNotNull() | F.col("record_index").isNotNull())
        .withColumn("span", prevent_inlining(parse_fields(F.col("message"))))
    )
    span = F.col("span")
    spans = records.withColumns(
        {
            "trace_id": _to_hex(get_singular_field(span, _TRACE_ID)),
            "span_id": _to_hex(get_singular_field(span, _SPAN_ID)),
            "parent_span_id": _to_hex(get_singular_field(span, _PARENT_ID)),
            "name": text(get_singular_field(span, _NAME)),
            "kind": _decode_enum(span, _KIND, otlp.SPAN_KINDS),
            "start_time_unix_nano": _decode_unix_nanos(span, _START),
            "end_time_unix_nano": _decode_unix_nanos(span, _END),
            "status": let(
                parse_fields(get_singular_field(span, _STATUS)), _decode_status
            ),
            "attributes": _decode_attributes(get_repeated_field(span, _ATTRIBUTES)),
            "events": F.transform(
                get_repeated_field(span, _EVENTS),
                lambda event: let(parse_fields(event), _decode_event),
            ),
        }
    )
    reject_reason = F.when(F.col("bad").isNotNull(), "bad_payload").when(
        span.isNull(), "bad_record"
    )
    return spans.withColumns(
        {
            "time": timestamp_nanos(F.col("start_time_unix_nano")),
            "record_index": F.coalesce("record_index", F.lit(-1)),
            "content": _to_hex(F.coalesce("message", "bad.payload")),
            "reject_reason": reject_reason.otherwise(otlp.span_rejection_reason()),
        }
    ).drop("bad", "message", "span")


def _flatten_repeated_field(messages: Column, number: Column) -> Column:
    """Concatenate a repeated field across all messages, or return null if any message is malformed."""
    return F.flatten(
        F.transform(
            messages, lambda message: get_repeated_field(parse_fields(message), number)
        )
    )


def _decode_status(status: Column) -> Column:
    fields = alias_columns(
        code=_decode_enum(status, _CODE, otlp.STATUS_CODES),
        message=text(get_singular_field(status, _MESSAGE)),
    )
    return F.when(status.isNotNull(), F.struct(*fields)).cast(
        "struct<code: string, message: string>"
    )


def _decode_event(event: Column) -> Column:
    time = _decode_unix_nanos(event, _EVENT_TIME)
    attributes = _decode_attributes(get_repeated_field(event, _EVENT_ATTRIBUTES))
    return F.struct(
        *alias_columns(
            time_unix_nano=time,
            name=text(get_singular_field(event, _EVENT_NAME)),
            attributes=attributes,
        )
    )


def _decode_attributes(pairs: Column) -> Column:
    """Decode attributes to a map, casting scalars to strings and hex-encoding bytes, arrays and nested maps."""

    def build_entry(pair: Column, value: Column) -> Column:
        string_value = text(get_singular_field(value, _STRING))
        scalars = [
            decode_int64(get_singular_field(value, _BOOL, VARINT)) != 0,
            decode_int64(get_singular_field(value, _INT, VARINT)),
            decode_double(get_singular_field(value, _DOUBLE, FIXED64)),
        ]
        hex_value = _to_hex(
            F.coalesce(
                *[
                    get_singular_field(value, number)
                    for number in (_ARRAY, _KEY_VALUE_LIST, _BYTES)
                ]
            )
        )
        coerced_value = F.coalesce(
            string_value, *[scalar.cast("string") for scalar in scalars], hex_value
        )
        return otlp.build_attribute_entry(
            text(get_singular_field(pair, _KEY)), string_value, coerced_value
        )

    def decode_entry(pair: Column) -> Column:
        return let(
            parse_fields(get_singular_field(pair, _VALUE)),
            lambda value: build_entry(pair, value),
        )

    return otlp.build_attribute_map(
        F.transform(pairs, lambda message: let(parse_fields(message), decode_entry))
    )


def _decode_enum(message: Column, number: int, names: list[str]) -> Column:
    return otlp.resolve_enum_name(
        F.coalesce(decode_int64(get_singular_field(message, number, VARINT)), F.lit(0)),
        names,
    )


def _decode_unix_nanos(message: Column, number: int) -> Column:
    return let(
        decode_int64(get_singular_field(message, number, FIXED64), 8),
        lambda nanos: F.when(nanos > 0, nanos),
    )


def _to_hex(content: Column) -> Column:
    return F.lower(F.hex(content))
