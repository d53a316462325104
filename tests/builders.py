"""Builders for small test input rows. All IDs, questions and answers here are synthetic."""

import json
from collections.abc import Iterable
from datetime import UTC, datetime, timedelta

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

BASE_TIME = datetime(2026, 6, 1, tzinfo=UTC)
BASE_TIME_NS = int(BASE_TIME.timestamp()) * 10**9
MS = 10**6
SECOND = 10**9
HOUR = 3_600 * SECOND
DAY = 24 * HOUR

OK = {"code": "STATUS_CODE_OK", "message": None}
FAILED = {"code": "STATUS_CODE_ERROR", "message": "timed out"}


def at(offset_ns: int) -> datetime:
    """Return the timestamp ``offset_ns`` nanoseconds after ``BASE_TIME``."""
    return BASE_TIME + timedelta(microseconds=offset_ns // 1_000)


def make_arrow_table(ddl: str, rows: Iterable[dict]) -> pa.Table:
    """Build an Arrow table with the given DDL schema. Missing fields are set to null."""
    return pa.Table.from_pylist(list(rows), to_arrow_schema(StructType.fromDDL(ddl)))


def make_df(spark: SparkSession, ddl: str, rows: Iterable[dict]) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(ddl, rows), StructType.fromDDL(ddl))


def span(
    trace_id: str,
    span_id: str,
    parent: str | None = None,
    start: int = 0,
    end: int | None = MS,
    **columns: object,
) -> dict:
    return {
        "trace_id": trace_id,
        "span_id": span_id,
        "parent_span_id": parent,
        "experiment_id": "e",
        "name": span_id,
        "kind": "SPAN_KIND_INTERNAL",
        "start_time_unix_nano": BASE_TIME_NS + start,
        "end_time_unix_nano": None if end is None else BASE_TIME_NS + end,
        "time": at(start),
        "status": OK,
        "attributes": {},
        "events": [],
        **columns,
    }


def make_root_span(
    trace_id: str, request: str | None, response: str | None, **columns: object
) -> dict:
    """Build a root span with the given inputs and outputs."""
    return span(
        trace_id,
        "root",
        attributes={"span.inputs": request, "span.outputs": response},
        **columns,
    )


def make_annotation(
    annotation_id: str, trace_id: str, value: float | None = 1.0, **columns: object
) -> dict:
    return {
        "annotation_id": annotation_id,
        "experiment_id": "e",
        "trace_id": trace_id,
        "scorer": "safety",
        "source": "judge",
        "value": value,
        "time": BASE_TIME,
        **columns,
    }


def question(question_id: int, text: str = "", **columns: object) -> dict:
    defaults = {"experiment_id": "e", "kb_id": 1, "asked_at": BASE_TIME}
    return {"question_id": question_id, "question": text, **defaults, **columns}


def make_passage(pos: int, text: str = "", **columns: object) -> dict:
    return {"pos": pos, "kb_id": 1, "passage_id": f"P{pos}", "text": text, **columns}


def make_binding_request(
    request_id: int, experiment_id: str, table_prefix: str | None, **columns: object
) -> dict:
    return {
        "request_id": request_id,
        "experiment_id": experiment_id,
        "experiment_name": experiment_id,
        "catalog_name": "main",
        "schema_name": "traces",
        "table_prefix": table_prefix,
        "warehouse_id": "w",
        "requested_at": BASE_TIME,
        **columns,
    }


def make_export_batch(
    batch_id: int, payload: object, signal: str = "traces", **columns: object
) -> dict:
    return {
        "batch_id": batch_id,
        "workspace_id": "w",
        "experiment_id": "e",
        "signal_type": signal,
        "received_at": BASE_TIME,
        "payload": json.dumps(payload) if isinstance(payload, dict) else payload,
        **columns,
    }


def make_otlp_span(
    trace_id: str | None, span_id: str | None, start: int = 0, **fields: object
) -> dict:
    """Build a span in OTLP/JSON format."""
    timestamps = {
        "startTimeUnixNano": str(BASE_TIME_NS + start),
        "endTimeUnixNano": BASE_TIME_NS + start + MS,
    }
    return {
        "traceId": trace_id,
        "spanId": span_id,
        "name": span_id,
        **timestamps,
        **fields,
    }


def make_trace_export(*spans: object) -> dict:
    return {"resourceSpans": [{"scopeSpans": [{"spans": list(spans)}]}]}


def make_otlp_attribute(key: str, **value: object) -> dict:
    """Build an attribute in OTLP/JSON format."""
    return {"key": key, "value": value}
