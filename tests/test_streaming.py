"""Tests that streaming results match batch results regardless of micro-batching, ordering and restarts."""

from contextlib import contextmanager
from pathlib import Path

import pytest

from tests import by_hand
from tests.awkward import generate_edge_case_tables
from tests.builders import (
    DAY,
    HOUR,
    make_annotation,
    at,
    make_export_batch,
    make_df,
    make_otlp_span,
    span,
    make_trace_export,
)
from tests.comparison import assert_matches_sql, assert_rows
from tests.inbox import StreamingSource
from tracelake.models.scorers import SAFE, make_judge_scorers
from tracelake.models.stand_ins import WORD_OVERLAP_JUDGE
from tracelake.plans import sql
from tracelake.sources.inputs import TABLE_SCHEMAS
from tracelake.store import layouts
from tracelake.streaming import feeds, monitors
from tracelake.streaming.live_table import LiveTable
from tracelake.streaming.runner import StreamSettings


@pytest.fixture
def inbox(spark, tmp_path):
    return StreamingSource(spark, tmp_path / "inbox")


@pytest.fixture
def settings(tmp_path):
    return StreamSettings(str(tmp_path / "checkpoint"))


def get_edge_case_tables(*names):
    tables = generate_edge_case_tables(seed=2)
    return {name: tables[name] for name in names}


@pytest.mark.parametrize(
    ("monitor", "layout", "source"),
    [
        (monitors.stream_traffic, layouts.LIVE_TRAFFIC, "otel_spans"),
        (monitors.stream_error_alerts, layouts.LIVE_ERROR_ALERTS, "otel_spans"),
        (monitors.stream_trace_metadata, layouts.LIVE_TRACES, "otel_spans"),
        (
            monitors.stream_latest_assessments,
            layouts.LIVE_ASSESSMENTS,
            "otel_annotations",
        ),
    ],
)
def test_live_tables_match_batch_sql(
    spark, inbox, tables, settings, monitor, layout, source
):
    table = LiveTable(tables, layout)
    inbox.deliver_roughly(
        lambda: monitor(inbox.inputs.stream(source), table, settings),
        table.versions,
        **get_edge_case_tables(source),
    )
    view_df = spark.table(f"{tables.schema.name}.agent_{layout.layout.name}")
    for df in (view_df, table.read()):
        assert_matches_sql(df, sql.get_sql_statements()[monitor.__name__], inbox.folder)


def test_review_queue_matches_batch_sql_and_excludes_payloads_from_state(
    inbox, tables, settings, capsys
):
    queue = tables.table(layouts.REVIEW_QUEUE)
    source_names = ["otel_spans", "otel_annotations"]
    queries = []

    def start_query():
        streams = map(inbox.inputs.stream, source_names)
        queries.append(
            feeds.stream_review_queue(
                *streams, lambda: inbox.inputs.spans, queue, settings
            )
        )
        return queries[-1]

    inbox.deliver_roughly(start_query, queue, **get_edge_case_tables(*source_names))
    queries[0].explain()
    stateful_plan = capsys.readouterr().out
    assert (
        "StreamingSymmetricHashJoin" in stateful_plan
        and "span.inputs" not in stateful_plan
    )
    assert_matches_sql(
        queue.read().drop("day"),
        sql.get_sql_statements()["stream_review_queue"],
        inbox.folder,
    )


def test_each_request_is_scored_exactly_once(spark, inbox, tables, settings):
    judge_calls = spark.sparkContext.accumulator(0)
    scorers = make_judge_scorers(
        lambda *args: judge_calls.add(1) or WORD_OVERLAP_JUDGE(*args), SAFE
    )
    spans_df = inbox.inputs.stream("otel_spans")
    inbox.deliver_roughly(
        lambda: feeds.stream_evaluate(spans_df, scorers, tables.annotations, settings),
        tables.annotations,
        **get_edge_case_tables("otel_spans"),
    )
    expected = [
        (root["trace_id"], root["span_id"], 1.0)
        for root in by_hand.requests(inbox.inputs)
    ]
    assert_rows(
        tables.annotations.read().select("trace_id", "span_id", "value"), expected
    )
    assert judge_calls.value == len(expected)


def test_each_span_is_ingested_exactly_once(inbox, tables, settings):
    exports = [
        make_trace_export(make_otlp_span("t", "a", 9 * DAY)),
        make_trace_export(make_otlp_span("t", "late"), make_otlp_span("t", "a")),
        "not json",
        make_trace_export(make_otlp_span("t", "late"), make_otlp_span("t", "")),
    ]
    inbox.deliver_roughly(
        lambda: feeds.stream_ingest(
            inbox.inputs.stream("export_batches"), tables, settings
        ),
        tables.spans,
        export_batches=[make_export_batch(*args) for args in enumerate(exports)],
    )
    assert_rows(
        tables.spans.read().select("span_id", "time"),
        [("a", at(9 * DAY)), ("late", at(0))],
    )
    assert_rows(
        tables.quarantine.read().select("batch_id", "record_index"), [(2, -1), (3, 1)]
    )


@contextmanager
def unreadable(table):
    """Temporarily corrupt the table's existing data files so that any attempt to read them fails."""
    files = Path(table.folder.removeprefix("file:")).rglob("*.parquet")
    original_contents = {file: file.read_bytes() for file in files}
    assert original_contents
    for file, content in original_contents.items():
        file.write_bytes(bytes(len(content)))
    yield
    for file, content in original_contents.items():
        file.write_bytes(content)


def test_ingestion_deduplicates_without_rescanning_existing_files(
    spark, inbox, tables, settings
):
    def ingest(batch_id):
        export = make_trace_export(
            make_otlp_span("t", str(batch_id), 30 * DAY),
            make_otlp_span("t", f"late {batch_id}", -90 * DAY),
        )
        inbox.deliver(export_batches=[make_export_batch(batch_id, export)])
        feeds.stream_ingest(
            inbox.inputs.stream("export_batches"), tables, settings
        ).awaitTermination()

    tables.spans.append(
        make_df(
            spark, TABLE_SCHEMAS["otel_spans"], [span("t", str(n)) for n in range(500)]
        )
    )
    ingest(0)
    with unreadable(tables.spans):
        ingest(1)
    tables.spans.append(make_df(spark, TABLE_SCHEMAS["otel_spans"], [span("t", "500")]))
    ingest(500)
    assert tables.spans.read().count() == 501 + 3


def test_scoring_does_not_read_earlier_scores(inbox, tables, settings):
    def score(*trace_ids):
        inbox.deliver(otel_spans=[span(trace_id, "root") for trace_id in trace_ids])
        spans_df = inbox.inputs.stream("otel_spans")
        scorers = make_judge_scorers(WORD_OVERLAP_JUDGE, SAFE)
        feeds.stream_evaluate(
            spans_df, scorers, tables.annotations, settings
        ).awaitTermination()

    score("a")
    with unreadable(tables.annotations):
        score("a", "b")
    assert_rows(tables.annotations.read().select("trace_id"), [("a",), ("b",)])


def test_live_table_updates_while_stream_is_running(spark, inbox, tables, tmp_path):
    table = LiveTable(tables, layouts.LIVE_TRAFFIC, compact_every=2)
    original_conf = spark.conf.getAll
    settings = StreamSettings(str(tmp_path / "checkpoint"), interval="100 milliseconds")
    inbox.deliver(otel_spans=[span("first", "root")])
    query = monitors.stream_traffic(inbox.inputs.stream("otel_spans"), table, settings)
    try:
        assert spark.conf.getAll == original_conf
        query.processAllAvailable()
        assert_rows(table.read().select("requests"), [(1,)])
        inbox.deliver(otel_spans=[span("second", "root")])
        query.processAllAvailable()
        assert_rows(table.versions.read().select("requests"), [(2,)])
    finally:
        query.stop()


@pytest.mark.parametrize(("file_size", "is_split"), [("64m", False), ("1k", True)])
def test_micro_batch_writes_one_file_per_partition_unless_oversized(
    configure, inbox, tables, settings, file_size, is_split
):
    configure({"spark.sql.adaptive.advisoryPartitionSizeInBytes": file_size})
    table = LiveTable(tables, layouts.LIVE_TRACES)
    inbox.deliver(otel_spans=[span(str(n), "root") for n in range(2_000)])
    monitors.stream_trace_metadata(
        inbox.inputs.stream("otel_spans"), table, settings
    ).awaitTermination()
    assert table.read().count() == 2_000
    assert (len(table.versions.read().inputFiles()) > 1) == is_split


def test_compaction_keeps_only_latest_version_per_key(spark, tables):
    table = LiveTable(tables, layouts.LIVE_ASSESSMENTS)
    rows = [
        make_annotation("new", "t", time=at(DAY)),
        make_annotation("old", "t"),
        make_annotation("only", "u"),
    ]
    table.upsert(make_df(spark, TABLE_SCHEMAS["otel_annotations"], rows))
    table.compact()
    assert_rows(table.versions.read().select("annotation_id"), [("new",), ("only",)])


def test_watermark_evicts_expired_state(inbox, tables, tmp_path):
    table = LiveTable(tables, layouts.LIVE_TRAFFIC)
    settings = StreamSettings(str(tmp_path / "checkpoint"), max_delay="1 day")
    inbox.deliver(
        otel_spans=[span(str(day), "root", start=day * DAY) for day in (0, 1, 2, 9)]
    )
    query = monitors.stream_traffic(inbox.inputs.stream("otel_spans"), table, settings)
    query.awaitTermination()
    assert table.read().count() == 4
    assert [
        operator.numRowsTotal for operator in query.lastProgress.stateOperators
    ] == [1, 1]


def test_max_delay_bounds_feedback_join_time_range(inbox, tables, tmp_path):
    queue = tables.table(layouts.REVIEW_QUEUE)
    settings = StreamSettings(str(tmp_path / "checkpoint"), max_delay="1 day")
    negative_feedback = [
        make_annotation(annotation_id, "t", 0.0, scorer="user_feedback", time=at(delay))
        for annotation_id, delay in {"soon": HOUR, "much later": 5 * DAY}.items()
    ]
    inbox.deliver(otel_spans=[span("t", "root")], otel_annotations=negative_feedback)
    streams = map(inbox.inputs.stream, ["otel_spans", "otel_annotations"])
    feeds.stream_review_queue(
        *streams, lambda: inbox.inputs.spans, queue, settings
    ).awaitTermination()
    assert_rows(queue.read().select("annotation_id"), [("soon",)])
