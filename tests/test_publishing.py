"""Tests that trace metadata is refreshed incrementally without rescanning day partitions."""

import pytest

from tests.awkward import write_tables
from tests.builders import DAY, at, make_binding_request, make_df, span
from tests.comparison import assert_rows
from tests.metering import count_rows_read
from tracelake import schemas
from tracelake.operators import keyed
from tracelake.plans import storage
from tracelake.store import ingest


def test_publish_does_not_rescan_written_partitions(spark, tmp_path):
    roots = [span(f"t{n}", "root", start=n % 2 * DAY) for n in range(100)]
    children = [
        {**root, "span_id": span_id, "parent_span_id": "root"}
        for root in roots
        for span_id in "abc"
    ]
    spans = roots + children
    data = {
        "experiment_bindings": [make_binding_request(1, "e", "agent")],
        "otel_spans": spans,
    }
    input_dir = write_tables(tmp_path, data)

    rows_read = count_rows_read(
        spark, lambda: storage.publish_trace_locations(spark, input_dir).collect()
    )
    read_budget = {
        "two loads": 2 * 400,
        "two summaries": 300 + 400,
        "ids of the changed traces": 100,
        "summaries to replace": 100,
        "metadata and view read back": 100 + 400,
        "bindings and journal": 4 + 1,
    }
    assert len(spans) < rows_read <= sum(read_budget.values())


@pytest.mark.parametrize(
    ("columns", "max_bytes"), [(["trace_id"], 1 << 20), (["trace_id", "day"], 0)]
)
def test_refresh_metadata_includes_spans_from_other_partitions(
    spark, tables, monkeypatch, columns, max_bytes
):
    monkeypatch.setattr(keyed, "MAX_BROADCAST_BYTES", max_bytes)
    early_spans = [
        span("long", "a", "root"),
        span("moved", "a", "root", start=2 * DAY),
        span("idle", "a", "root"),
    ]
    tables.spans.append(
        make_df(
            spark, schemas.SPANS, [*early_spans, *early_spans, span(None, "a", "root")]
        )
    )
    ingest.refresh_metadata(tables)

    late_spans = [
        span(trace_id, "root", start=DAY)
        for trace_id in ("long", "long", "moved", "", None)
    ]
    tables.spans.append(make_df(spark, schemas.SPANS, late_spans))
    changed_traces_df = tables.spans.read().filter("span_id = 'root'").select(*columns)
    for trace_ids_df in (changed_traces_df.limit(0), changed_traces_df):
        ingest.refresh_metadata(tables, trace_ids_df)
    assert_rows(
        tables.metadata.read().select("trace_id", "started_at", "state", "span_count"),
        [
            ("long", at(0), "OK", 2),
            ("moved", at(DAY), "OK", 2),
            ("", at(DAY), "OK", 1),
            ("idle", at(0), "INCOMPLETE", 1),
            (None, at(0), "INCOMPLETE", 1),
        ],
    )
