"""Strict JSON parsing on top of Spark's permissive parser."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, StringType, StructField, StructType

from tracelake.functions.values import let

STRING_MARKER = "_"

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "unread",
    **dict.fromkeys(["maxStringLen", "maxNumLen", "maxNestingDepth"], str(2**31 - 1)),
}

# Matches the rest of a JSON string after its opening quote. The closing quote is optional, which
# keeps matching linear-time on truncated input.
_STRING_TAIL_PATTERN = r'((?:[^"\\]++|\\.)*+"?)'
_SURROGATE_PAIR = r"\\uD[89AB]..\\uD[C-F].."


def parse_json(text: Column, schema: str) -> Column:
    """Parse ``text`` with ``schema``, returning null unless it is exactly one well-formed JSON value.

    A nested value that does not match its declared type becomes null without affecting its siblings.

    ``from_json`` alone would accept trailing text and partially parse a truncated document.
    To detect this, the text is wrapped in an array and followed by its checksum. It was fully
    consumed only if the array has one element and the parsed checksum matches.
    """
    return let(text, lambda bound: _parse_with_fallback(bound, schema))


def mark_strings(text: Column) -> Column:
    """Prefix every string in a JSON document with ``STRING_MARKER``, including object keys.

    The marker distinguishes ``"0"`` from ``0``, which are otherwise identical when parsed as strings.
    """
    return F.regexp_replace(text, f'"{_STRING_TAIL_PATTERN}', f'"{STRING_MARKER}$1')


def unmark_string(value: Column) -> Column:
    """Return the original string for a value parsed from marked JSON, or null for any other type."""
    return F.when(
        value.startswith(STRING_MARKER), F.substr(value, F.lit(len(STRING_MARKER) + 1))
    )


def marked_text(value: Column) -> Column:
    """Return the original string for a value parsed from marked JSON, or compact JSON for any other type."""
    unmarked = F.regexp_replace(value, f'"{STRING_MARKER}{_STRING_TAIL_PATTERN}', '"$1')
    return F.coalesce(unmark_string(value), _unescape_surrogate_pairs(unmarked))


def decode_string(text: Column) -> Column:
    """Decode a JSON string literal, returning null for any other input."""
    return F.when(text.rlike(r'\A\s*"'), parse_json(text, "string"))


def encode_string(text: Column) -> Column:
    """Encode ``text`` as a JSON string literal, preserving nulls."""
    return F.when(text.isNotNull(), F.btrim(F.to_json(F.array(text)), F.lit("[]")))


def _parse_with_fallback(text: Column, schema: str) -> Column:
    checksum = F.xxhash64(text)
    wrapped = F.concat(
        F.lit('{"list":['),
        text,
        F.lit('],"seal":'),
        checksum.cast("string"),
        F.lit("}"),
    )

    def parse_as(element_type: str) -> Column:
        return F.from_json(
            wrapped,
            f"struct<list: array<{element_type}>, seal: bigint, unread: string>",
            _STRICT_JSON_OPTIONS,
        )

    def unwrap(parsed: Column) -> Column:
        return F.when(
            (parsed["seal"] == checksum) & (F.size(parsed["list"]) == 1),
            parsed["list"][0],
        )

    def unwrap_or_fall_back(parsed: Column) -> Column:
        raw_json = let(parse_as("string"), unwrap)
        data_type = DataType.fromDDL(schema)
        fallback = let(raw_json, lambda value: _parse_by_level(value, data_type))
        return F.when(parsed["unread"].isNull(), unwrap(parsed)).when(
            text.rlike(r"\A\s*[\[{]"), fallback
        )

    return let(parse_as(schema), unwrap_or_fall_back)


def _parse_by_level(text: Column, data_type: DataType) -> Column:
    """Parse well-formed JSON one nesting level at a time, so a type mismatch cannot affect sibling values."""
    if isinstance(data_type, StringType):
        return text
    if isinstance(data_type, ArrayType):
        elements = F.from_json(text, "array<string>", _STRICT_JSON_OPTIONS)
        typed_elements = F.transform(
            elements, lambda element: _parse_by_level(element, data_type.elementType)
        )
        return F.when(text.startswith("["), typed_elements)
    if not isinstance(data_type, StructType):
        return F.when(
            text.startswith("{"), F.from_json(text, data_type, _STRICT_JSON_OPTIONS)
        )

    def parse_nested_fields(raw_struct: Column) -> Column:
        result = raw_struct
        for field in data_type:
            if field.dataType != StringType():
                result = result.withField(
                    field.name, _parse_by_level(raw_struct[field.name], field.dataType)
                )
        return result

    string_schema = StructType(
        [StructField(name, StringType()) for name in data_type.names]
    )
    return F.when(
        text.startswith("{"),
        let(
            F.from_json(text, string_schema, _STRICT_JSON_OPTIONS), parse_nested_fields
        ),
    )


def _unescape_surrogate_pairs(json_text: Column) -> Column:
    """Unescape surrogate pairs (e.g. emoji), the only printable characters that the parser emits escaped."""

    def unescape(token: Column) -> Column:
        character = F.decode(F.unhex(F.replace(token, F.lit("\\u"))), "UTF-16BE")
        return F.when(token.rlike(_SURROGATE_PAIR), character).otherwise(token)

    tokens = F.regexp_extract_all(json_text, F.lit(rf"{_SURROGATE_PAIR}|\\.|[^\\]+"), 0)
    return F.array_join(F.transform(tokens, unescape), "")
