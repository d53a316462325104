"""Tests for export ingestion. All payloads, including the malformed ones, are synthetic."""

import json
import struct

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from tests.builders import (
    DAY,
    FAILED,
    MS,
    BASE_TIME_NS,
    at,
    make_export_batch,
    make_df,
    make_otlp_attribute,
    make_otlp_span,
    span,
    make_trace_export,
)
from tests.comparison import assert_rows, collect_dicts, collect_sorted_rows
from tests.interruptions import Stopped, stop_at_call
from tracelake import schemas
from tracelake.operators.spans import recent_errors
from tracelake.operators.traces import trace_metadata
from tracelake.sources import otlp, otlp_binary, otlp_export
from tracelake.sources.relational import RelationalTraces
from tracelake.store import ingest, maintenance

EVENT = {
    "time_unix_nano": 5,
    "name": "exception",
    "attributes": {"exception.type": "Timeout"},
}
FULL_SPAN = span(
    "ab", "cd", "ef", status=FAILED, attributes={"n": "4", "ok": "true"}, events=[EVENT]
)


def make_batches_df(spark, *rows):
    return make_df(spark, schemas.EXPORT_BATCHES, rows)


def test_ingest_preserves_span_status_attributes_and_events(spark, tables):
    exception_type = make_otlp_attribute("exception.type", stringValue="Timeout")
    otlp_span = make_otlp_span(
        "ab",
        "cd",
        parentSpanId="ef",
        kind="SPAN_KIND_INTERNAL",
        status=FAILED,
        attributes=[
            make_otlp_attribute("ok", stringValue="old"),
            make_otlp_attribute("n", intValue=4),
            {},
            make_otlp_attribute("ok", boolValue=True),
        ],
        events=[
            {"timeUnixNano": "5", "name": "exception", "attributes": [exception_type]}
        ],
    )
    ingest.ingest_spans(
        make_batches_df(spark, make_export_batch(1, make_trace_export(otlp_span))),
        tables,
    )
    assert collect_dicts(tables.spans.read().drop("day")) == [FULL_SPAN]


def test_type_mismatches_do_not_affect_other_fields_or_records(spark):
    malformed_span = make_otlp_span(
        "t",
        "odd",
        status="fine",
        attributes=[7, make_otlp_attribute("k", stringValue="v")],
        events={},
    )
    export = make_trace_export(make_otlp_span("t", "first"), 5, None, malformed_span)
    export["resourceSpans"] += [
        "junk",
        {"scopeSpans": 1},
        {"scopeSpans": [{"spans": [make_otlp_span("t", "last")]}]},
    ]
    decoded_df = otlp.decode_spans(
        make_batches_df(
            spark,
            make_export_batch(1, export),
            make_export_batch(2, {"resourceSpans": "none"}),
        )
    )
    assert_rows(
        decoded_df.selectExpr(
            "record_index", "span_id", "reject_reason", "attributes['k']"
        ),
        [
            (0, "first", None, None),
            (1, None, "missing_id", None),
            (2, None, "missing_id", None),
            (3, "odd", None, "v"),
            (4, "last", None, None),
        ],
    )


def test_ingest_is_idempotent_and_quarantine_preserves_raw_content(spark, tables):
    invalid_span = make_otlp_span("t", "b", endTimeUnixNano="soon", note="undeclared")
    initial_batches = [
        make_export_batch(1, make_trace_export(make_otlp_span("t", "a"), invalid_span)),
        make_export_batch(2, "not json"),
    ]
    later_batch = make_export_batch(
        3,
        make_trace_export(
            make_otlp_span("t", "a", start=30 * DAY), make_otlp_span("t", "b")
        ),
    )
    for batches in (initial_batches, [*initial_batches, later_batch]):
        ingest.ingest_spans(make_batches_df(spark, *batches), tables)
    assert_rows(
        tables.spans.read().select("span_id", "time"), [("a", at(0)), ("b", at(0))]
    )
    assert_rows(
        tables.quarantine.read().select("reject_reason", "content"),
        [
            ("bad_payload", "not json"),
            ("missing_time", json.dumps(invalid_span, separators=(",", ":"))),
        ],
    )


@pytest.mark.parametrize("signal", ["logs", "metrics"])
def test_retry_with_new_batch_id_is_deduplicated_across_loads(spark, tables, signal):
    records = [
        {"timeUnixNano": BASE_TIME_NS},
        {"timeUnixNano": "never"},
        {"timeUnixNano": BASE_TIME_NS},
    ]
    export = {
        "resourceLogs": [{"scopeLogs": [{"logRecords": records}]}],
        "resourceMetrics": [
            {"scopeMetrics": [{"metrics": [{"gauge": {"dataPoints": records}}]}]}
        ],
    }
    ingest_fn = getattr(ingest, f"ingest_{signal}")
    first_batch = make_export_batch(1, export, signal)
    ingest_fn(make_batches_df(spark, first_batch), tables)
    ingest_fn(
        make_batches_df(
            spark,
            first_batch,
            make_export_batch(2, export, signal),
            make_export_batch(3, export, signal, experiment_id="f"),
        ),
        tables,
    )
    key_columns = ["batch_id", "record_index"]
    assert_rows(
        getattr(tables, signal).read().select(key_columns),
        [(1, 0), (1, 2), (3, 0), (3, 2)],
    )
    assert_rows(tables.quarantine.read().select(key_columns), [(1, 1), (2, 1), (3, 1)])


def test_unsupported_metric_types_are_quarantined(spark):
    metrics = [{"summary": {"dataPoints": [{"timeUnixNano": 1}]}}]
    batch = make_export_batch(
        1, {"resourceMetrics": [{"scopeMetrics": [{"metrics": metrics}]}]}, "metrics"
    )
    assert_rows(
        otlp.decode_metrics(make_batches_df(spark, batch)).select("reject_reason"),
        [("unsupported_type",)],
    )


def test_merge_late_spans_keeps_metadata_consistent_after_failure_and_rerun(
    spark, tables
):
    child = span("open", "child", "root", DAY, DAY + MS)
    existing_spans = make_df(spark, schemas.SPANS, [child, span("other", "root")])
    tables.spans.append(existing_spans)
    tables.metadata.append(trace_metadata(existing_spans))
    # The late root span starts a day before its child, so the metadata row moves to another day partition.
    roots = [make_otlp_span(trace_id, "root") for trace_id in ("open", "new", "other")]
    late_batches = make_batches_df(
        spark, make_export_batch(1, make_trace_export(*roots))
    )

    with stop_at_call(tables.spans, "append", 1), pytest.raises(Stopped):
        ingest.merge_late_spans(late_batches, tables)
    expected_changes = [
        ("open", "updated", 1, 2, "INCOMPLETE", "OK"),
        ("new", "inserted", 1, 1, None, "OK"),
    ]
    assert_rows(ingest.merge_late_spans(late_batches, tables), expected_changes)
    assert_rows(ingest.merge_late_spans(late_batches, tables), [])
    assert tables.spans.read().count() == 4
    assert_rows(
        tables.metadata.read().drop("day"),
        collect_sorted_rows(trace_metadata(tables.spans.read())),
    )


def test_spans_round_trip_through_json_lines_export(spark, tables, tmp_path):
    rows = [FULL_SPAN, *[span("big", str(i), name='line\n"break"') for i in range(200)]]
    spans = make_df(spark, schemas.SPANS, rows)
    export_dir = str(tmp_path / "export")
    payloads = otlp_export.encode_spans(spans.union(spans), spans_per_payload=50)
    otlp_export.write_payloads(payloads, export_dir)
    with pytest.raises(AnalysisException, match="already exists"):
        otlp_export.write_payloads(payloads, export_dir)

    lines = [row.value for row in spark.read.text(export_dir).collect()]
    assert len(lines) == 5
    ingest.ingest_spans(
        make_batches_df(
            spark, *[make_export_batch(*line) for line in enumerate(lines)]
        ),
        tables,
    )
    assert_rows(tables.spans.read().drop("day"), collect_sorted_rows(spans))


def test_protobuf_exports_decode_to_same_spans_as_json(spark, tables):
    def encode_bytes(field_number, *parts):
        body = b"".join(parts)
        return (
            bytes([field_number << 3 | 2, len(body) % 128 + 128, len(body) // 128])
            + body
        )

    def encode_varint(field_number, value):
        return bytes([field_number << 3, value])

    def encode_fixed64(field_number, value):
        return bytes([field_number << 3 | 1]) + struct.pack("<Q", value)

    exception_type = encode_bytes(
        3,
        encode_bytes(1, b"exception.type"),
        encode_bytes(2, encode_bytes(1, b"Timeout")),
    )
    fields = [
        encode_bytes(1, b"\xab")
        + encode_bytes(2, b"\xcd")
        + encode_bytes(3, b"not stored")
        + encode_bytes(4, b"\xef"),
        encode_bytes(5, b"cd")
        + encode_varint(6, 1)
        + encode_fixed64(7, BASE_TIME_NS)
        + encode_fixed64(8, BASE_TIME_NS + MS),
        encode_bytes(9, encode_bytes(1, b"n"), encode_bytes(2, encode_varint(3, 4))),
        encode_bytes(9, encode_bytes(1, b"ok"), encode_bytes(2, encode_varint(2, 1))),
        encode_bytes(
            11, encode_fixed64(1, 5), encode_bytes(2, b"exception"), exception_type
        ),
        encode_bytes(15, encode_bytes(2, b"timed out"), encode_varint(3, 2)),
    ]
    numeric_attributes = [
        encode_bytes(
            9,
            encode_bytes(1, b"ratio"),
            encode_bytes(2, bytes([4 << 3 | 1]) + struct.pack("<d", -0.1)),
        ),
        encode_bytes(
            9,
            encode_bytes(1, b"below"),
            encode_bytes(2, bytes([3 << 3]) + b"\xff" * 9 + b"\x01"),
        ),
    ]
    timestamps = encode_fixed64(8, BASE_TIME_NS) + encode_fixed64(7, BASE_TIME_NS)
    reordered_span = encode_bytes(
        2,
        *numeric_attributes,
        timestamps,
        encode_varint(6, 77),
        encode_bytes(2, b"\x02"),
        encode_bytes(1, b"\x01"),
    )
    overflow_span = encode_bytes(
        2,
        encode_bytes(1, b"\x01"),
        encode_bytes(2, b"\x03"),
        timestamps,
        encode_fixed64(8, 2**64 - 1),
    )
    valid_payload = encode_bytes(1, encode_bytes(2, encode_bytes(2, *fields)))
    mixed_payload = encode_bytes(
        1, encode_bytes(2, encode_bytes(2, b"\x0a\x7f"), reordered_span, overflow_span)
    )
    payloads = [
        valid_payload,
        valid_payload[:-3],
        b"",
        None,
        valid_payload + b"\x00",
        mixed_payload,
    ]
    batches = make_df(
        spark,
        schemas.BINARY_EXPORT_BATCHES,
        [make_export_batch(*item) for item in enumerate(payloads)],
    )

    ingest.store_spans(otlp_binary.decode_spans(batches), tables)
    reordered_row, full_row = collect_dicts(
        tables.spans.read().drop("day").orderBy("trace_id")
    )
    assert full_row == FULL_SPAN
    assert (
        reordered_row["kind"],
        reordered_row["status"],
        reordered_row["attributes"],
    ) == ("77", None, {"ratio": "-0.1", "below": "-1"})
    assert_rows(
        tables.quarantine.read().select(
            "batch_id", "reject_reason", F.unhex("content")
        ),
        [
            *[(batch_id, "bad_payload", payloads[batch_id]) for batch_id in (1, 3, 4)],
            (5, "bad_record", b"\x0a\x7f"),
            (5, "missing_time", overflow_span[3:]),
        ],
    )


def test_migrate_traces_rebuilds_nested_spans_idempotently(spark, tables):
    def make_source_df(*rows):
        return spark.createDataFrame([{"trace_id": "ab", **row} for row in rows])

    flat_span = {
        name: value for name, value in FULL_SPAN.items() if isinstance(value, str | int)
    }
    event = {**EVENT, "span_id": "cd", "attributes": json.dumps(EVENT["attributes"])}
    attributes = FULL_SPAN["attributes"].items()
    experiment_id = flat_span.pop("experiment_id")
    minimal_span = {**flat_span, "span_id": "bare"}
    source = RelationalTraces(
        make_source_df({"experiment_id": experiment_id}),
        make_source_df(
            {
                **flat_span,
                "status_code": FAILED["code"],
                "status_message": FAILED["message"],
            },
            minimal_span,
        ),
        make_source_df(
            *[
                {"span_id": "cd", "key": key, "value": value}
                for key, value in attributes
            ]
        ),
        make_source_df(
            {**event, "position": 2, "name": "after"}, {**event, "position": 1}
        ),
    )
    for _ in range(2):
        ingest.migrate_traces(source, tables)
    expected_full = {**FULL_SPAN, "events": [EVENT, {**EVENT, "name": "after"}]}
    expected_minimal = {
        **FULL_SPAN,
        "span_id": "bare",
        "status": None,
        "attributes": {},
        "events": [],
    }
    assert collect_dicts(tables.spans.read().drop("day").orderBy("span_id")) == [
        expected_minimal,
        expected_full,
    ]


def test_decode_spans_handles_large_attribute_and_duplicate_key_with_type_mismatch(
    spark,
):
    large_span = make_otlp_span(
        "t", "huge", attributes=[make_otlp_attribute("k", stringValue="x" * 21_000_000)]
    )
    type_mismatch_json = json.dumps(
        make_trace_export(make_otlp_span("t", "odd", status="fine"))
    )
    duplicate_key_json = type_mismatch_json.replace('"name"', '"name":1,"name"')
    batches = make_batches_df(
        spark,
        make_export_batch(
            1, make_trace_export(large_span, make_otlp_span("t", "small"))
        ),
        make_export_batch(2, duplicate_key_json),
    )
    assert_rows(
        otlp.decode_spans(batches).selectExpr(
            "name", "reject_reason", "length(attributes['k'])"
        ),
        [("huge", None, 21_000_000), ("small", None, None), ("odd", None, None)],
    )


def test_decode_spans_optionally_maps_enum_numbers_to_names(spark):
    batches = make_batches_df(
        spark,
        make_export_batch(
            1,
            make_trace_export(
                make_otlp_span("t", "a", kind=3, status={"code": 2}),
                make_otlp_span("t", "b"),
            ),
        ),
    )
    assert recent_errors(otlp.decode_spans(batches)).isEmpty()
    decoded_df = otlp.decode_spans(batches, name_numbers=True)
    assert_rows(recent_errors(decoded_df).select("name"), [("a",)])
    assert_rows(decoded_df.select("kind"), [("SPAN_KIND_CLIENT",), (None,)])


def test_erased_users_and_traces_are_not_reingested(spark, tables):
    user_attributes = [make_otlp_attribute("user.id", stringValue="u")]
    first_batch = [
        make_otlp_span("known", "root", attributes=user_attributes),
        make_otlp_span("named", "a"),
        make_otlp_span("unclaimed", "child"),
    ]
    first_batch = make_export_batch(
        1, make_trace_export(*first_batch, make_otlp_span("kept", "a"))
    )
    ingest.ingest_spans(make_batches_df(spark, first_batch), tables)
    maintenance.process_erasure_requests(
        make_df(
            spark, schemas.DELETION_REQUESTS, [{"user_id": "u"}, {"trace_id": "named"}]
        ),
        tables,
    )

    later_batch = [
        make_otlp_span(trace_id, "root", attributes=user_attributes)
        for trace_id in ("unclaimed", "new", None)
    ]
    later_batch = make_export_batch(
        2,
        make_trace_export(
            *later_batch, make_otlp_span("new", "child"), make_otlp_span("named", "")
        ),
    )
    log_records = [
        {"timeUnixNano": BASE_TIME_NS, "traceId": trace_id}
        for trace_id in ("new", "kept")
    ]
    log_batch = make_export_batch(
        3, {"resourceLogs": [{"scopeLogs": [{"logRecords": log_records}]}]}, "logs"
    )
    ingest.ingest_spans(make_batches_df(spark, first_batch, later_batch), tables)
    ingest.merge_late_spans(
        make_batches_df(
            spark,
            first_batch,
            make_export_batch(4, make_trace_export(make_otlp_span("new", "last"))),
        ),
        tables,
    )
    ingest.ingest_logs(make_batches_df(spark, log_batch), tables)
    for table in (tables.spans, tables.logs):
        assert_rows(table.read().select("trace_id"), [("kept",)])
    assert tables.quarantine.read().isEmpty()
