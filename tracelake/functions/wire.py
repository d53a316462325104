"""Column expressions that parse one nesting level of a message in the protobuf wire format."""

from collections.abc import Callable
from functools import partial

from pyspark.sql import Column
from pyspark.sql import functions as F

from tracelake.functions.values import alias_columns

# Protobuf wire types, which determine how the length of a field's content is encoded.
VARINT, FIXED64, DELIMITED, FIXED32 = 0, 1, 2, 5
_MAX_VARINT_BYTES = 10
# A varint ends at the first byte that does not have this bit set.
_CONTINUATION_BIT = b"\x80"
_FIELD_SCHEMA = "struct<tag: bigint, content: binary>"


def parse_fields(message: Column) -> Column:
    """Return the ``tag`` and ``content`` of each field in order, or null unless they consume the message exactly.

    ``aggregate`` cannot exit early and copies its accumulator on every step. Fields are therefore parsed in
    chunks with nested aggregates, so that a whole chunk past the end of the message costs a single step.
    """

    def parse_message(data: Column) -> Column:
        size = F.length(data)
        # A field takes at least two bytes, so sqrt(size / 2) + 1 chunks of that many fields cover the message.
        steps = F.array_repeat(F.lit(0), F.sqrt(F.shiftright(size, 1)).cast("int") + 1)

        def iterate(
            advance: Callable[[Column], Column], offset: Column, element_type: str
        ) -> Column:
            return F.aggregate(
                steps,
                _make_parser_state(offset, F.array().cast(f"array<{element_type}>")),
                lambda state, _: F.when(
                    state["offset"] < size, advance(state)
                ).otherwise(state),
            )

        def parse_next_chunk(state: Column) -> Column:
            return _let(
                iterate(
                    partial(_parse_next_field, data), state["offset"], _FIELD_SCHEMA
                ),
                lambda chunk: _make_parser_state(
                    chunk["offset"], F.array_append(state["found"], chunk["found"])
                ),
            )

        return _let(
            iterate(parse_next_chunk, F.lit(0), f"array<{_FIELD_SCHEMA}>"),
            lambda chunks: F.when(chunks["offset"] == size, F.flatten(chunks["found"])),
        )

    return _let(message, parse_message)


def get_repeated_field(
    fields: Column, field_number: Column | int, wire_type: int = DELIMITED
) -> Column:
    """Return the content of every occurrence of a repeated field."""
    return F.filter(fields, lambda field: field["tag"] == field_number * 8 + wire_type)[
        "content"
    ]


def get_singular_field(
    fields: Column, field_number: int, wire_type: int = DELIMITED
) -> Column:
    """Return the content of a singular field's last occurrence, or null if it is absent."""
    return F.try_element_at(
        get_repeated_field(fields, field_number, wire_type), F.lit(-1)
    )


def decode_int64(content: Column, bits_per_byte: int = 7) -> Column:
    """Decode a signed 64-bit integer from a varint, or from a fixed-width value if ``bits_per_byte`` is 8."""

    def decode(raw_bytes: Column) -> Column:
        def accumulate_byte(acc: Column, position: Column) -> Column:
            byte = F.conv(F.hex(F.substring(raw_bytes, position, 1)), 16, 10).cast(
                "bigint"
            )
            return F.shiftleft(acc, bits_per_byte).bitwiseOR(
                byte.bitwiseAND((1 << bits_per_byte) - 1)
            )

        # Fast path: nearly all tags and most lengths are a single byte whose value equals its ASCII code.
        is_single_byte = (F.length(raw_bytes) <= 1) & (
            raw_bytes < F.lit(_CONTINUATION_BIT)
        )
        return F.when(
            is_single_byte, F.ascii(raw_bytes.cast("string")).cast("bigint")
        ).otherwise(
            F.aggregate(
                F.sequence(F.length(raw_bytes), F.lit(1)),
                F.lit(0).cast("bigint"),
                accumulate_byte,
            )
        )

    return _let(content, decode)


def decode_double(content: Column) -> Column:
    """Decode eight bytes as an IEEE 754 double."""

    def from_bits(bits: Column) -> Column:
        exponent = F.shiftright(bits, 52).bitwiseAND(0x7FF)
        fraction = bits.bitwiseAND((1 << 52) - 1)
        magnitude = (
            F.when(
                exponent == 0x7FF,
                F.when(fraction == 0, float("inf")).otherwise(float("nan")),
            )
            .when(exponent == 0, fraction * 2.0**-1074)
            .otherwise((fraction + (1 << 52)) * F.pow(2, exponent - 1075))
        )
        return F.when(bits < 0, -magnitude).otherwise(magnitude)

    return _let(decode_int64(content, 8), from_bits)


def text(content: Column) -> Column:
    """Decode UTF-8 bytes to a string, replacing invalid sequences."""
    return F.make_valid_utf8(content.cast("string"))


def _parse_next_field(data: Column, state: Column) -> Column:
    """Parse the next field. If it is malformed, the new offset is null or past the end of the data."""
    offset = state["offset"]

    def parse_content(tag: Column, tag_end: Column, varint_end: Column) -> Column:
        wire_type = tag.bitwiseAND(7)
        is_delimited = wire_type == DELIMITED
        start = F.when(is_delimited, varint_end).otherwise(tag_end)

        def append_field(length: Column) -> Column:
            field = F.struct(
                *alias_columns(tag=tag, content=F.substring(data, start + 1, length))
            )
            end = F.when((tag >= 8) & (length >= 0), F.try_add(start, length))
            return _make_parser_state(end, F.array_append(state["found"], field))

        return _let(
            F.when(
                is_delimited, _decode_varint(data, tag_end, varint_end).try_cast("int")
            )
            .when(wire_type == VARINT, varint_end - tag_end)
            .when(wire_type == FIXED64, 8)
            .when(wire_type == FIXED32, 4),
            append_field,
        )

    def parse_tag_and_content(tag_end: Column) -> Column:
        return _let(
            _decode_varint(data, offset, tag_end),
            lambda tag: _let(
                _find_varint_end(data, tag_end),
                lambda varint_end: parse_content(tag, tag_end, varint_end),
            ),
        )

    return _let(_find_varint_end(data, offset), parse_tag_and_content)


def _find_varint_end(data: Column, offset: Column) -> Column:
    """Return the offset after a varint: null if it is too long, null or out of bounds if it is truncated."""
    ends_at_first, ends_at_second = [
        F.substring(data, offset + position, 1) < F.lit(_CONTINUATION_BIT)
        for position in (1, 2)
    ]
    lookahead_hex = F.hex(F.substring(data, offset + 1, _MAX_VARINT_BYTES))
    hex_length = F.length(
        F.regexp_substr(lookahead_hex, F.lit(r"\A(?:[89A-F].)*[0-7]."))
    )
    return offset + F.when(ends_at_first, 1).when(ends_at_second, 2).otherwise(
        F.shiftright(hex_length, 1)
    )


def _decode_varint(data: Column, start: Column, end: Column) -> Column:
    return decode_int64(F.substring(data, start + 1, end - start))


def _make_parser_state(offset: Column, parsed: Column) -> Column:
    return F.struct(*alias_columns(offset=offset, found=parsed))


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Variant of ``values.let`` for inner loops that aggregates over an empty array to avoid allocating arrays."""
    return F.aggregate(F.array(), value, lambda bound, _: bound, body)
