"""Edge-case input tables. Small value domains make ties, duplicates, nulls, cycles and malformed text common.

All data here, including the corrupted text, is synthetic.
"""

import json
from pathlib import Path
from random import Random

import pyarrow.parquet as pq

from tests import builders as b
from tracelake.sources.inputs import TABLE_SCHEMAS

TRACES = [f"t{i:02}" for i in range(60)]
SPAN_IDS = list("abcdefgh")
EXPERIMENTS = ["1001", "1002", "1003"]
USERS = ["u1", "u2", "u3", "U1", ""]
SCORERS = [
    "relevance_to_query",
    "safety",
    "grounded_in_context",
    "user_feedback",
    "Safety",
]
TIME_OFFSETS_NS = [
    day * b.DAY + offset
    for day in (2, 3, 11)
    for offset in (-1_000, 0, 100, b.HOUR, 12 * b.HOUR)
]
WORDS = [
    "Red",
    "apples",
    "apple",
    "pears?",
    "élan",
    "ÉLAN",
    "a",
    "P1",
    "%",
    ".*",
    "日本語",
    "🤔",
]
REQUESTS = [
    '{"question": "apples"}',
    '{"q":"x"}',
    "{}",
    '{"question": "cut',
    "plain",
    "",
    None,
]
RESPONSES = [
    '"apples and Apples"',
    '"I do not know"',
    '""',
    '"a\\u00a0b"',
    "raw  text",
    "",
    None,
]
RETRIEVALS = [
    '[{"id": "P1", "text": "one"}, {"id": "P1", "text": "one"}]',
    '[5, {"id": "P2", "text": ""}, null, {"id": 3, "text": 4}, "P3"]',
    '[{"id": "fallback", "text": "(none)"}]',
    '[{"text": "no id\\n"}]',
    '{"id": "P1", "text": "no list"}',
    '[{"id": "P1", "te',
    '[{"id": "P4"}] and more',
    "[]",
    None,
]


def write_tables(output_dir: Path, tables: dict[str, list[dict]]) -> str:
    """Write every input table as Parquet. Tables missing from ``tables`` are written empty."""
    for name, ddl in TABLE_SCHEMAS.items():
        pq.write_table(
            b.make_arrow_table(ddl, tables.get(name, [])),
            output_dir / f"{name}.parquet",
        )
    return str(output_dir)


def generate_edge_case_tables(seed: int = 0) -> dict[str, list[dict]]:
    rng = Random(seed)
    choice = rng.choice
    return {
        "otel_spans": _shuffle_with_duplicates(rng, _generate_spans(rng)),
        "otel_logs": _shuffle_with_duplicates(
            rng, [_generate_log(rng) for _ in range(300)]
        ),
        "otel_metrics": _shuffle_with_duplicates(rng, _generate_metric_points(rng)),
        "otel_annotations": _shuffle_with_duplicates(
            rng, [_generate_annotation(rng, n) for n in range(900)]
        ),
        "export_batches": _generate_export_batches(rng),
        "questions": [
            b.question(n, **_generate_search_fields(rng, kb_ids=4)) for n in range(80)
        ],
        "kb_passages": [
            b.make_passage(n, **_generate_search_fields(rng, kb_ids=3))
            for n in rng.sample(range(40), 40)
        ],
        "app_users": [
            {"user_id": "u1", "tier": "gold"},
            {"user_id": "u2"},
            {"user_id": "", "tier": " gold"},
        ],
        "user_features": [
            {
                "user_id": user_id,
                "computed_at": b.at(offset_ns),
                "churn_risk": choice([None, rng.random()]),
            }
            for user_id in USERS[:2]
            for offset_ns in TIME_OFFSETS_NS[1::5] + TIME_OFFSETS_NS[3::5]
        ],
        "deletion_requests": [
            {
                "request_id": n,
                "trace_id": choice(TRACES[:5] + ["", None, "x"]),
                "user_id": user_id,
            }
            for n, user_id in enumerate(
                ["u1", "u2", "u1", "nobody", None, None, None, None]
            )
        ],
        "experiment_bindings": [
            b.make_binding_request(5, "1001", "Live"),
            b.make_binding_request(3, "1001", " "),
            b.make_binding_request(7, "1001", "live"),
            b.make_binding_request(8, "1001", " Live", warehouse_id="other"),
            b.make_binding_request(1, "1002", "live"),
            b.make_binding_request(2, "e", "../x y", catalog_name="a.b"),
            b.make_binding_request(4, "1003", "live", warehouse_id=None),
        ],
        "model_registry": [
            {"model": "m1", "provider": "p", "input_micros": 3, "output_micros": 0},
            {"model": "m2", "input_micros": 1},
        ],
    }


def _shuffle_with_duplicates(rng: Random, rows: list[dict]) -> list[dict]:
    rows = rows + rng.choices(rows, k=len(rows) // 4)
    return rng.sample(rows, len(rows))


def _generate_spans(rng: Random) -> list[dict]:
    choice, spans = rng.choice, []
    for trace_id in TRACES:
        span_ids = rng.sample(SPAN_IDS, rng.randint(1, len(SPAN_IDS)))
        for span_id in span_ids:
            span_type = choice(
                ["AGENT", "CHAIN", "LLM", "LLM", "RETRIEVER", "TOOL", "llm", None]
            )
            attributes = {
                "span.type": span_type,
                "span.inputs": choice(REQUESTS),
                "span.outputs": choice(
                    RETRIEVALS if span_type == "RETRIEVER" else RESPONSES
                ),
                "user.id": choice(USERS + [None] * 8),
                "feature.flag": choice(["on", "", None]),
                "agent.version": choice(["1", "2", None]),
                "model": choice(["m1", "m1", "m2", "m3", None]),
                "tokens.input": choice(
                    ["7", "007", "999999999", "1234567890", "-1", "5\n", "٣", None]
                ),
                "tokens.output": choice(["0", "12", "12", "n/a"]),
            }
            events = [
                {
                    "name": choice(["exception", "other"]),
                    "attributes": choice([{"exception.type": exc_type}, None]),
                }
                for exc_type in rng.sample("ABC", rng.randint(0, 3))
            ]
            start_ns = choice(TIME_OFFSETS_NS)
            duration_ns = choice([0, 100, 150, 200, 250, b.MS, 2 * b.HOUR, -b.MS, None])
            spans.append(
                b.span(
                    trace_id,
                    span_id,
                    choice(span_ids + [None, "", choice([" ", "missing"])]),
                    start_ns,
                    None if duration_ns is None else start_ns + duration_ns,
                    experiment_id=choice(EXPERIMENTS),
                    name=choice(["plan", "Plan", "call"]),
                    status=choice([b.OK, b.OK, b.FAILED, b.FAILED, {}, None]),
                    attributes=choice([attributes] * 9 + [None]),
                    events=choice([events, events, None]),
                )
            )
    return spans


def _generate_log(rng: Random) -> dict:
    return {
        "experiment_id": rng.choice(EXPERIMENTS),
        "trace_id": rng.choice(TRACES[:12] + ["", None, "x"]),
        "span_id": rng.choice(SPAN_IDS + [None]),
        "time": b.at(rng.choice(TIME_OFFSETS_NS[:4])),
        "severity": rng.choice(["ERROR", "fatal", "Error ", "INFO", None]),
        "body": rng.choice(["b", "B", "ｚ", "🤔", "", None]),
    }


def _generate_metric_points(rng: Random) -> list[dict]:
    return [
        {
            "experiment_id": experiment_id,
            "instance_id": instance_id,
            "name": metric_type,
            "metric_type": metric_type,
            "time": b.at(minute * 60 * b.SECOND),
            "value": rng.choice(
                [0.0, 1.5, 2.0, 7.0, -3.0, float("nan"), float("inf"), None]
            ),
            "bounds": rng.choice(
                [[1.0, 2.0], [1.0, 2.0], [5.0, 9.0], [], [1.0, None], None]
            ),
            "bucket_counts": rng.choice(
                [
                    [19, 0, 1],
                    [0, 0, 0],
                    [0, 1, 0],
                    [0, 0, 4],
                    [3],
                    [1, -1, 1],
                    [1, None, 1],
                    None,
                ]
            ),
        }
        for experiment_id in EXPERIMENTS
        for instance_id in ("i1", "i2")
        for metric_type in ("counter", "gauge", "histogram")
        for minute in rng.sample(range(-90, 90, 5), 16)
    ]


def _generate_annotation(rng: Random, index: int) -> dict:
    return b.make_annotation(
        f"a{index}",
        rng.choice(TRACES[:30] + ["x"]),
        rng.choice([1.0, 1.0, 0.0, 0.5, None]),
        experiment_id=rng.choice(EXPERIMENTS[:2]),
        run_id=rng.choice(["r1", "r2", "r3", None]),
        scorer=rng.choice(SCORERS),
        source=rng.choice(["judge", "human", "code"]),
        time=b.at(rng.choice(TIME_OFFSETS_NS)),
    )


def _generate_export_batches(rng: Random) -> list[dict]:
    choice = rng.choice

    def generate_timestamp() -> object:
        return choice(
            [
                b.BASE_TIME_NS + 1_999,
                str(b.BASE_TIME_NS + b.DAY),
                "soon",
                "1e9",
                1.5,
                "9" * 19,
                None,
            ]
        )

    def generate_attributes(*keys: str) -> list[dict]:
        values = [
            {"stringValue": "LLM"},
            {"stringValue": ""},
            {"intValue": "4"},
            {"boolValue": True},
        ]
        return [
            b.make_otlp_attribute(choice(keys), **choice(values))
            for _ in range(rng.randint(0, 3))
        ]

    def generate_list(factory) -> list:
        return [factory() for _ in range(rng.randint(0, 3))]

    def generate_span() -> dict:
        ids = choice(TRACES[:8] + ["n1", "n2", "", None]), choice(SPAN_IDS + [""])
        time_override = choice(
            [
                {},
                {},
                {},
                {"endTimeUnixNano": generate_timestamp()},
                {"startTimeUnixNano": generate_timestamp()},
            ]
        )
        fields = {
            "parentSpanId": choice(["a", "", None]),
            "status": choice([b.OK, b.FAILED, None]),
        }
        return b.make_otlp_span(
            *ids,
            attributes=generate_attributes("span.type", "k"),
            **fields,
            **time_override,
        )

    def generate_log_record() -> dict:
        return {
            "timeUnixNano": generate_timestamp(),
            "traceId": choice(["t", ""]),
            "attributes": generate_attributes("a", "b"),
        }

    def generate_metric() -> dict:
        metric_type, value_fields = choice(
            [
                ("sum", {"asInt": "-5"}),
                ("gauge", {"asDouble": 2, "asInt": 1}),
                ("gauge", {}),
                (
                    "histogram",
                    {
                        "count": "3",
                        "explicitBounds": [1, 2.5],
                        "bucketCounts": ["1", 2],
                    },
                ),
            ]
        )
        return {
            "name": metric_type,
            metric_type: {
                "dataPoints": generate_list(
                    lambda: {"timeUnixNano": generate_timestamp(), **value_fields}
                )
            },
        }

    def generate_payload(
        key_suffix: str, records_key: str, record_factory
    ) -> str | None:
        def generate_resource() -> dict:
            scopes = generate_list(
                lambda: choice(
                    [{records_key: generate_list(record_factory)}] * 4 + [{}]
                )
            )
            resource = {"attributes": generate_attributes("service.instance.id")}
            return choice(
                [{"resource": resource, f"scope{key_suffix}": scopes}] * 4 + [{}]
            )

        payload = json.dumps(
            {f"resource{key_suffix}": generate_list(generate_resource)}
        )
        return choice(
            [payload] * 15
            + [payload[:-1], payload + "}", f"[{payload}]", "{}", "null", "", None]
        )

    signal_specs = {
        "traces": ("Spans", "spans", generate_span),
        "logs": ("Logs", "logRecords", generate_log_record),
        "metrics": ("Metrics", "metrics", generate_metric),
    }
    exports = [
        {"payload": generate_payload(*spec), "signal": signal}
        for signal, spec in signal_specs.items()
        for _ in range(60)
    ]
    return [
        b.make_export_batch(
            batch_id,
            **export,
            experiment_id=choice(EXPERIMENTS[:2]),
            received_at=b.at(choice(TIME_OFFSETS_NS)),
        )
        for batch_id, export in enumerate(_shuffle_with_duplicates(rng, exports))
    ]


def _generate_search_fields(rng: Random, kb_ids: int) -> dict:
    vector = [rng.choice([-1.0, 1.0]) for _ in range(3)] + [0.0] * 29
    scaled_vector = [value * rng.choice([1, 1, 4]) for value in vector]
    invalid_vectors = [
        None,
        vector[:31],
        [0.0] * 32,
        [float("nan")] + vector[1:],
        [None] + vector[1:],
    ]
    return {
        "text": rng.choice([" ", "\t", "\xa0", "\u3000", "\n"]).join(
            rng.choices(WORDS + [""], k=rng.randint(0, 3))
        ),
        "kb_id": rng.randrange(kb_ids),
        "topic": rng.choice(["x", "X", "y", None]),
        "embedding": rng.choice([vector, scaled_vector] * 6 + invalid_vectors),
    }
