"""Tests for protobuf wire format parsing. Both the valid and the corrupt messages are synthetic."""

import struct
from threading import Timer

from pyspark.sql import functions as F

from tests.builders import BASE_TIME_NS, make_export_batch, make_df
from tests.comparison import assert_rows
from tracelake import schemas
from tracelake.functions import wire
from tracelake.sources import otlp_binary


def encode_varint(value):
    return (
        bytes([value])
        if value < 128
        else bytes([value % 128 + 128]) + encode_varint(value // 128)
    )


def encode_delimited_field(field_number, *parts):
    body = b"".join(parts)
    return (
        encode_varint(field_number << 3 | wire.DELIMITED)
        + encode_varint(len(body))
        + body
    )


def decode_messages(spark, messages):
    messages_df = spark.createDataFrame(
        [(message,) for message in messages], "message binary"
    )
    parsed_rows = messages_df.select(
        "message", wire.parse_fields(F.col("message"))
    ).collect()
    return {
        message: fields and [tuple(field) for field in fields]
        for message, fields in parsed_rows
    }


def test_decodes_multi_megabyte_export_within_one_minute(spark):
    time_fields = b"".join(
        struct.pack("<BQ", number << 3 | wire.FIXED64, BASE_TIME_NS)
        for number in (7, 8)
    )
    span_ids = [number.to_bytes(8) for number in range(8_000)]
    name = "n" * 1_000
    spans = [
        encode_delimited_field(
            2,
            encode_delimited_field(1, b"\x01"),
            encode_delimited_field(2, span_id),
            encode_delimited_field(5, name.encode()),
            time_fields,
        )
        for span_id in span_ids
    ]
    batches = make_df(
        spark,
        schemas.BINARY_EXPORT_BATCHES,
        [
            make_export_batch(
                1, encode_delimited_field(1, encode_delimited_field(2, *spans))
            )
        ],
    )
    decoded = otlp_binary.decode_spans(batches).select(
        "record_index", "span_id", "name", "reject_reason"
    )

    timeout_timer = Timer(60, spark.sparkContext.cancelAllJobs)
    timeout_timer.start()
    try:
        assert_rows(
            decoded,
            [
                (index, span_id.hex(), name, None)
                for index, span_id in enumerate(span_ids)
            ],
        )
    finally:
        timeout_timer.cancel()


def test_fully_parses_message_of_minimum_size_fields(spark):
    expected = {
        b"".join(bytes([8, value]) for value in range(count)): [
            (8, bytes([value])) for value in range(count)
        ]
        for count in range(128)
    }
    assert decode_messages(spark, expected) == expected


def test_parses_varints_of_any_width_and_returns_null_for_malformed_messages(spark):
    max_varint = b"\xff" * 9 + b"\x01"
    valid_cases = {
        b"\x08" + max_varint: [(8, max_varint)],
        b"\x8a\x80\x00\x81\x80\x80\x00x": [(10, b"x")],
        b"\x85\x01abcd\x09abcdefgh": [(133, b"abcd"), (9, b"abcdefgh")],
        encode_delimited_field(2**29 - 1): [(2**32 - 6, b"")],
        **{
            encode_delimited_field(1, b"\xff" * size): [(10, b"\xff" * size)]
            for size in (0, 127, 128, 16_383, 16_384)
        },
    }
    truncated = [
        b"\x08",
        b"\x0a",
        b"\x88",
        b"\x08\x80",
        b"\x0a\x80",
        b"\x0a\x80\x80",
        b"\x0a\x02x",
        b"\x0dabc",
    ]
    too_long = [
        b"\x08\xff" + max_varint,
        *[b"\x0a" + encode_varint(size) for size in (2**31 - 1, 2**32, 2**64 - 1)],
    ]
    invalid_tags = [
        b"\x00\x00",
        b"\x0b\x0c",
        b"\x0f\x00",
        encode_varint(2**63) + b"\x00",
    ]
    malformed = [
        prefix + field
        for field in truncated + too_long + invalid_tags
        for prefix in (b"", b"\x08\x01")
    ]
    expected = valid_cases | dict.fromkeys([None, *malformed])
    assert decode_messages(spark, expected) == expected
