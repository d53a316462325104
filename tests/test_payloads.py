"""Tests for parsing JSON payloads in span inputs and outputs. All requests and chat messages are synthetic."""

import json

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests import by_hand
from tests.builders import make_df
from tests.comparison import collect_dicts
from tracelake.functions.json_text import encode_string
from tracelake.functions.payloads import (
    chat_messages,
    request_query,
    response_text,
    retrieved_passages,
)
from tracelake.functions.text import split_words, strip, char_windows

QUERIES = {
    '{"query":"c","q":"b","question":"a"}': "a",
    '{"question":"","q":"b"}': "b",
    '{"question":0,"q":-0.0,"query":"c"}': "c",
    '{"question":false,"q":[ ],"query":"c"}': "c",
    '{"question":{ },"q":null,"query":"c"}': "c",
    '{"question":"0","query":"c"}': "0",
    '{"question":"false","query":"c"}': "false",
    '{"question":"{}","query":"c"}': "{}",
    '{"question":"_","query":"c"}': "_",
    '{"z":"first","a":"second"}': "first",
    '{"z":"old","a":"second","z":"new"}': "new",
    '{"question":"old","q":"b","question":""}': "b",
    '{"x":1,"Question":"a"}': "1",
    '{"question":"","z":"x"}': "",
    '{"question":null}': None,
    '{"question":true}': "true",
    '{"question": {"z": [1, 2.5, "_x"], "a": "\\"_"}}': '{"z":[1,2.5,"_x"],"a":"\\"_"}',
    ' {"\\u0071":" caf\\u00e9\\n\\ud83e\\udd14 ","":1}\n': " café\n🤔 ",
    None: "None",
}

INVALID_OR_EMPTY_OBJECTS = [
    "",
    "{}",
    "[1]",
    "null",
    '"hi"',
    "not json",
    "{'q':'x'}",
    '{"q":"cut',
    '{"q":"x"',
    '{"q":"x",}',
    '{"q":"x"} and more',
    '{"q":"x"}}',
    '{"q":"x"},{"q":"y"}',
    '{"q":"x"}],"seal":0}',
    '[{"q":"x"}]',
    '{"q":NaN}',
    '{"q":01}',
    '{"q":"raw\ttab"}',
    '{"z":"\\x","q":"x"}',
    '{"q":"x" /* note */}',
]


def apply(spark, function, texts):
    df = make_df(spark, "text string", [{"text": text} for text in texts])
    results = collect_dicts(df.withColumn("result", function(F.col("text"))))
    return {row["text"]: row["result"] for row in results}


def test_request_query_extracts_query_from_json_object(spark):
    assert apply(spark, request_query, QUERIES) == QUERIES


def test_request_query_falls_back_to_raw_text(spark):
    assert apply(spark, request_query, INVALID_OR_EMPTY_OBJECTS) == {
        text: text for text in INVALID_OR_EMPTY_OBJECTS
    }


def test_request_query_does_not_truncate_long_requests(spark):
    text = 'say "hi"\n' * 100_000
    payload = json.dumps({"question": text})
    assert apply(spark, request_query, [payload, payload[:-9]]) == {
        payload: text,
        payload[:-9]: payload[:-9],
    }


def test_request_query_handles_oversized_strings_and_numbers(spark):
    requests = [
        json.dumps({"question": "hi", "doc": "x" * 21_000_000}),
        f'{{"n":{"7" * 2_000},"q":"hi"}}',
    ]
    assert list(apply(spark, request_query, requests).values()) == ["hi", "hi"]


names = st.sampled_from(["question", "q", "query", "_q", "other", ""])
texts = st.text('ab_0"\\{}[],: \n🤔', max_size=5)
values = st.recursive(
    st.none() | st.booleans() | st.integers(-2, 2) | texts,
    lambda children: st.lists(children, max_size=2)
    | st.dictionaries(names, children, max_size=2),
    max_leaves=4,
)
documents = st.dictionaries(names, values, max_size=4).map(json.dumps)
corrupted_documents = st.builds(
    lambda text, end, suffix: text[:end] + suffix, documents, st.integers(0, 40), texts
)


@settings(
    max_examples=8,
    deadline=None,
    database=None,
    derandomize=True,
    suppress_health_check=HealthCheck,
)
@given(st.lists(documents | corrupted_documents, min_size=60, max_size=60))
def test_request_query_matches_standard_json_parser(spark, requests):
    assert apply(spark, request_query, requests) == {
        text: by_hand.extract_query(text) for text in requests
    }


def test_response_text_decodes_only_a_single_json_string(spark):
    expected = {
        ' "a\\tb" ': "a\tb",
        '""': "",
        '"a" "b"': '"a" "b"',
        '"cut': '"cut',
        "5": "5",
        None: "",
    }
    assert apply(spark, response_text, expected) == expected


def test_encode_string_round_trips(spark):
    originals = ["", "[x]", 'a "b"\\\n\x01🤔']
    encoded = apply(spark, encode_string, [*originals, None])
    assert encoded.pop(None) is None
    assert [json.loads(encoded[text]) for text in originals] == originals


def test_retrieved_passages_preserves_positions_and_nulls_non_string_fields(spark):
    null_passage = {"id": None, "text": None}
    expected = {
        '[{"id":"a","text":"x","id":"b"}]': [{"id": "b", "text": "x"}],
        '[7,"{\\"id\\":\\"a\\"}",{"id":1,"text":""}]': [
            null_passage,
            null_passage,
            {"id": None, "text": ""},
        ],
        '[{"id":"a","text":"x","m":1,"m":2},5]': [
            {"id": "a", "text": "x"},
            null_passage,
        ],
        '{"id":"a"}': None,
        '[{"id":"a"}': None,
    }
    assert apply(spark, retrieved_passages, expected) == expected


@pytest.mark.parametrize(
    "messages",
    [
        [],
        None,
        "hi",
        ["hi"],
        [{"role": "user"}],
        [{"role": "user", "content": 5}],
        [{"content": "hi"}],
    ],
)
def test_chat_messages_returns_null_for_incomplete_prompts(spark, messages):
    assert list(
        apply(spark, chat_messages, [json.dumps({"messages": messages})]).values()
    ) == [None]


def test_text_functions_handle_unicode(spark):
    padded = "\u3000 a\xa0b,\tc  "
    assert apply(spark, split_words, [padded, " "]) == {
        padded: ["a", "b,", "c"],
        " ": [],
    }
    assert apply(spark, strip, [padded, " ", None]) == {
        padded: "a\xa0b,\tc",
        " ": "",
        None: None,
    }
    assert apply(spark, lambda text: char_windows(text, 1, 2), ["a🤔b"]) == {
        "a🤔b": ["a🤔", "🤔b", "b"]
    }
