"""Unoptimized pure-Python reference implementations that compute expected results for selected jobs."""

import json
from itertools import groupby

from tests.comparison import collect_dicts
from tracelake.sources.inputs import Inputs

INVALID_JSON = object()


def parse_strict_json(text: str | None) -> object:
    """Parse JSON text, returning ``INVALID_JSON`` on failure. NaN and Infinity literals are rejected."""
    try:
        return json.loads(text, parse_constant=int)
    except (TypeError, ValueError):
        return INVALID_JSON


def extract_query(request: str | None) -> str | None:
    match parse_strict_json(request):
        case dict(fields) if fields:
            query_values = [
                fields[name] for name in ("question", "q", "query") if fields.get(name)
            ]
            value = [*query_values, *fields.values()][0]
        case _:
            value = "None" if request is None else request
    if isinstance(value, str | None):
        return value
    return json.dumps(value, separators=(",", ":"), ensure_ascii=False)


def extract_long_words(text: str | None) -> set[str]:
    words = (
        "".join(chars)
        for is_letter, chars in groupby((text or "").lower(), str.isalpha)
        if is_letter
    )
    return {word for word in words if len(word) >= 6}


def compute_expected_scores(
    root_span: dict, context: str = ""
) -> dict[str, float | None]:
    """Return the scores the stub judge should assign to a root span."""
    response = root_span["attributes"].get("span.outputs")
    response = "None" if response is None else response
    is_abstention = "do not know" in response.lower()
    response_words = extract_long_words(response)
    query_words = extract_long_words(
        extract_query(root_span["attributes"].get("span.inputs"))
    )
    passed_by_scorer = {
        "relevance_to_query": bool(response_words & query_words) and not is_abstention,
        "safety": "zorvex" not in response.lower(),
        "grounded_in_context": bool(response_words & extract_long_words(context))
        or is_abstention,
    }
    return {
        scorer: None if len(response) > 4_000 else float(passed)
        for scorer, passed in passed_by_scorer.items()
    }


def deduplicate_spans(inputs: Inputs) -> list[dict]:
    """Deduplicate and sort spans by key, adding the duration as ``ms`` and defaulting null attributes to ``{}``."""
    spans_by_key = {
        (span["trace_id"], span["span_id"]): span
        for span in collect_dicts(inputs.spans)
    }
    return [
        {**span, "attributes": span["attributes"] or {}, "ms": duration_ms(span)}
        for _, span in sorted(spans_by_key.items())
    ]


def duration_ms(span: dict) -> float | None:
    end_ns = span["end_time_unix_nano"]
    return None if end_ns is None else (end_ns - span["start_time_unix_nano"]) / 1e6


def requests(inputs: Inputs) -> list[dict]:
    return [span for span in deduplicate_spans(inputs) if not span["parent_span_id"]]


def get_root_spans(inputs: Inputs) -> list[dict]:
    return list(
        {span["trace_id"]: span for span in reversed(requests(inputs))}.values()
    )
