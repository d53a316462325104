"""Parsers for the JSON payloads that agents record as span inputs and outputs."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from tracelake.conventions import MISSING_VALUE_TEXT
from tracelake.functions.json_text import (
    STRING_MARKER,
    decode_string,
    mark_strings,
    unmark_string,
    marked_text,
    parse_json,
)
from tracelake.functions.values import let

# Argument names under which agents receive the user's query, in priority order.
QUERY_FIELDS = ("question", "q", "query")


def request_query(request: Column) -> Column:
    """Extract the user's query from a request of any shape.

    For a JSON object, use the first of ``QUERY_FIELDS`` that is not null, false, zero or empty,
    falling back to the object's first value. Any other request is used as the query unchanged.
    """

    def extract_query(entries: Column) -> Column:
        def get_value(key: Column) -> Column:
            matches = F.filter(entries, lambda entry: entry["key"] == key)
            return F.try_element_at(matches, F.lit(-1))["value"]

        candidates = F.transform(
            F.lit([STRING_MARKER + name for name in QUERY_FIELDS]), get_value
        )
        query = F.coalesce(
            F.get(F.filter(candidates, _is_truthy), 0), get_value(entries[0]["key"])
        )
        raw_request = F.coalesce(request, F.lit(MISSING_VALUE_TEXT))
        return F.when(F.size(entries) > 0, let(query, marked_text)).otherwise(
            raw_request
        )

    parsed = parse_json(mark_strings(request), "map<string, string>")
    return let(F.map_entries(parsed), extract_query)


def response_text(response: Column) -> Column:
    """Return the response as plain text: decoded if it is a JSON string, empty if it is null."""
    return F.coalesce(decode_string(response), response, F.lit(""))


def retrieved_passages(outputs: Column) -> Column:
    """Parse retriever outputs as ``array<struct<id, text>>``, returning null unless they are a JSON array.

    Element positions are preserved. Missing or non-string fields become null.
    """
    elements = parse_json(
        mark_strings(outputs), _build_marked_array_schema("id", "text")
    )
    return _extract_string_fields(elements, "id", "text")


def chat_messages(inputs: Column) -> Column:
    """Parse a model call's prompt as ``array<struct<role, content>>``, returning null if empty or incomplete."""

    def null_if_incomplete(messages: Column) -> Column:
        is_complete = F.forall(
            messages, lambda m: m["role"].isNotNull() & m["content"].isNotNull()
        )
        return F.when((F.size(messages) > 0) & is_complete, messages)

    schema = f"struct<{STRING_MARKER}messages: {_build_marked_array_schema('role', 'content')}>"
    elements = parse_json(mark_strings(inputs), schema)[f"{STRING_MARKER}messages"]
    return let(_extract_string_fields(elements, "role", "content"), null_if_incomplete)


def _is_truthy(value: Column) -> Column:
    return ~value.isin(STRING_MARKER, "false", "[]", "{}") & ~value.try_cast(
        "double"
    ).eqNullSafe(0.0)


def _build_marked_array_schema(*field_names: str) -> str:
    fields = ", ".join(f"{STRING_MARKER}{name}: string" for name in field_names)
    return f"array<struct<{fields}>>"


def _extract_string_fields(elements: Column, *field_names: str) -> Column:
    def unmark_fields(element: Column) -> Column:
        return F.struct(
            *[
                unmark_string(element[STRING_MARKER + name]).alias(name)
                for name in field_names
            ]
        )

    return F.transform(elements, unmark_fields)
