"""Tests for tables, experiment bindings and recovery from interrupted rewrites."""

import shutil
from datetime import date
from pathlib import Path

import pytest

from tests.builders import (
    DAY,
    HOUR,
    make_annotation,
    at,
    make_binding_request,
    make_df,
    span,
)
from tests.comparison import assert_rows, get_executed_plan, collect_sorted_rows
from tests.interruptions import Stopped, stop_at_call
from tracelake import folders, schemas
from tracelake.operators.traces import trace_metadata, trace_unified
from tracelake.store import layouts, maintenance
from tracelake.store.bindings import (
    BindingError,
    Routing,
    bind_experiment,
    bind_experiments,
)
from tracelake.store.layouts import SchemaMismatchError
from tracelake.store.tables import Table
from tracelake.store.trace_store import Location, TraceStore, to_safe_identifier

DEFAULT_LOCATION = Location("main", "traces", "agent")


def make_spans_df(spark, *rows):
    return make_df(spark, schemas.SPANS, rows)


def reopen_store(store):
    """Reopen the store under another name to simulate a new session with no tables in its catalog."""
    return TraceStore(store.spark, store.root, name=f"{store.name}_again")


def list_data_files(folder):
    return set(Path(folder.removeprefix("file:")).rglob("*.parquet"))


def test_table_is_created_on_first_write(spark, store, tables):
    assert tables.spans.read().count() == 0
    assert tables.schema.table_names() == []
    df = make_spans_df(
        spark, span("t", "a", attributes={"k": "v"}, events=[{"name": "e"}])
    )
    tables.spans.append(df)
    tables.spans.append(df.select(df.columns[::-1]))
    assert tables.schema.table_names() == ["agent_otel_spans"]
    assert_rows(
        spark.table(tables.spans.full_name).drop("day"), collect_sorted_rows(df) * 2
    )
    assert reopen_store(store).at(DEFAULT_LOCATION).schema.table_names() == [
        "agent_otel_spans"
    ]
    assert_rows(
        reopen_store(store).at(DEFAULT_LOCATION).spans.read().drop("day"),
        collect_sorted_rows(df) * 2,
    )


@pytest.mark.parametrize(
    "columns",
    [["* EXCEPT (kind)"], ["*", "1 AS extra"], ["* EXCEPT (kind)", "1 AS kind"]],
)
def test_append_rejects_schema_mismatch(spark, store, tables, columns):
    df = make_spans_df(spark, span("t", "a")).selectExpr(*columns)
    for table in (tables.spans, Routing(store).table(layouts.SPANS)):
        with pytest.raises(SchemaMismatchError):
            table.append(df)
        assert not table.exists()


def test_drop_schema_removes_only_its_own_tables(spark, store, tables):
    other_tables = store.at(Location("main", "other", "agent"))
    for table_set in (tables, other_tables):
        table_set.spans.append(make_spans_df(spark, span("t", "a")))
    files = list_data_files(store.root)
    tables.schema.drop()
    for table_set in (tables, reopen_store(store).at(DEFAULT_LOCATION)):
        assert (table_set.schema.table_names(), table_set.spans.read().count()) == (
            [],
            0,
        )
        assert not spark.catalog.databaseExists(table_set.schema.name)
    assert other_tables.spans.read().count() == 1
    assert list_data_files(store.root) == files
    store.schema("main", "never made").drop()


def test_rebinding_recreates_dropped_schema_empty(spark, store):
    other_session_spans = reopen_store(store).at(DEFAULT_LOCATION).spans
    for span_id in ("first", "second", "third"):
        tables = bind_experiment(store, "e", DEFAULT_LOCATION, "w")
        assert spark.catalog.databaseExists(tables.schema.name)
        assert tables.schema.table_names() == []
        routed_table = Routing(store).spans
        routed_table.append(make_spans_df(spark, span("t", span_id)))
        assert_rows(
            routed_table.read().select("table_name", "span_id"),
            [("main.traces.agent_otel_spans", span_id)],
        )
        assert_rows(other_session_spans.read().select("span_id"), [(span_id,)])
        tables.schema.drop()


def test_two_stores_cannot_share_a_name(spark, store, tables, tmp_path):
    tables.schema.create()
    conflicting_store = TraceStore(spark, str(tmp_path / "elsewhere"), store.name)
    with pytest.raises(ValueError, match="another folder"):
        conflicting_store.at(DEFAULT_LOCATION).spans.append(
            make_spans_df(spark, span("t", "a"))
        )


def test_scan_uses_half_open_range_and_prunes_partitions(spark, tables):
    starts = {
        "early": DAY + HOUR - 1_000,
        "first": DAY + HOUR,
        "end": 2 * DAY + HOUR,
        "far": 9 * DAY,
    }
    tables.spans.append(
        make_spans_df(
            spark,
            *[span("t", span_id, start=start) for span_id, start in starts.items()],
        )
    )
    result_df = tables.spans.scan(at(starts["first"]), at(starts["end"])).select(
        "span_id"
    )
    assert_rows(result_df, [("first",)])
    assert "(2 paths)" in get_executed_plan(result_df)


def test_unified_view_has_full_records_and_reflects_later_writes(spark, tables):
    tables.publish_unified()
    late_span = span("t", "a", start=5_000, attributes={"k": "v"})
    early_span = span("t", "b")
    tables.spans.append(make_spans_df(spark, late_span, early_span, late_span))
    tables.annotations.append(
        make_df(spark, schemas.ANNOTATIONS, [make_annotation("1", "t", 0.0)] * 2)
    )
    (trace,) = spark.table(f"{tables.schema.name}.agent_trace_unified").collect()
    assert [(row.span_id, row.attributes) for row in trace.spans] == [
        ("b", {}),
        ("a", {"k": "v"}),
    ]
    assert ([row.value for row in trace.annotations], trace.logs) == ([0.0], [])
    assert (
        trace_unified(
            tables.spans.read(), tables.logs.read(), tables.annotations.read()
        ).first()
        == trace
    )


def test_to_safe_identifier_returns_distinct_valid_identifiers():
    names = [
        "live",
        "Live",
        "li-ve",
        "li_ve",
        "li__ve",
        "../live",
        "`; --",
        "日本",
        "x" * 99,
        "x" * 98,
    ]
    identifiers = [to_safe_identifier(name) for name in names]
    assert identifiers[0] == "live"
    assert len(set(identifiers)) == len(names)
    assert all(
        f"a{ident}".isidentifier() and ident.isascii() and "__" not in ident
        for ident in identifiers
    )


def test_bindings_persist_across_sessions(spark, store):
    def bind(store, *requests):
        return bind_experiments(
            store, make_df(spark, schemas.BINDING_REQUESTS, requests)
        ).drop("experiment_id")

    bind(store, make_binding_request(5, "e", "agent"))
    schema = store.at(DEFAULT_LOCATION).schema
    assert spark.catalog.databaseExists(schema.name)
    assert schema.table_names() == []
    later_requests = [
        make_binding_request(1, "e", "other"),
        make_binding_request(9, "e", "\tagent\xa0"),
        make_binding_request(2, "f", "x"),
    ]
    assert_rows(
        bind(reopen_store(store), *later_requests),
        [
            (1, "refused", "main.traces.agent_otel_spans"),
            (9, "reused", "main.traces.agent_otel_spans"),
            (2, "created", "main.traces.x_otel_spans"),
        ],
    )


def test_bind_experiment_raises_on_invalid_or_conflicting_request(store):
    with pytest.raises(BindingError, match="blank"):
        bind_experiment(store, "e", DEFAULT_LOCATION, " ")
    assert (
        bind_experiment(store, "e", DEFAULT_LOCATION, "w").spans.folder
        == store.at(DEFAULT_LOCATION).spans.folder
    )
    with pytest.raises(BindingError, match="main.traces.agent"):
        bind_experiment(store, "e", Location("main", "traces", "other"), "w")


def test_routed_rows_are_written_to_and_deletable_from_bound_location(spark, store):
    tables = bind_experiment(store, "e", DEFAULT_LOCATION, "w")
    idle_tables = bind_experiment(
        store, "idle", Location("main", "traces", "idle"), "w"
    )
    df = make_spans_df(
        spark, span("t", "a"), span("u", "b"), span("t", "c", experiment_id="stray")
    )
    routed_table = Routing(store).table(layouts.SPANS)
    routed_table.append(df)
    assert not idle_tables.spans.exists()
    tables.spans.delete(df.filter("span_id = 'b'").select("trace_id"))
    assert_rows(
        routed_table.read().select("table_name", "span_id"),
        [("main.traces.agent_otel_spans", "a"), ("unbound_otel_spans", "c")],
    )


@pytest.mark.parametrize("routed", [False, True])
def test_orphan_files_from_killed_write_are_not_committed(spark, store, routed):
    spans = bind_experiment(store, "e", DEFAULT_LOCATION, "w").spans
    target, base_dir = (
        (Routing(store).table(layouts.SPANS), store.root)
        if routed
        else (spans, spans.folder)
    )
    target.append(make_spans_df(spark, span("t", "a")))
    (file,), base_dir = list_data_files(spans.folder), Path(
        base_dir.removeprefix("file:")
    )
    orphan_path = (
        base_dir
        / "_temporary"
        / "0"
        / "task_1_0001_m_000000"
        / file.relative_to(base_dir)
    )
    orphan_path.parent.mkdir(parents=True)
    shutil.copy(file, orphan_path.with_name("part-leftover.parquet"))

    target.append(make_spans_df(spark, span("t", "b")))
    assert_rows(spans.read().select("span_id"), [("a",), ("b",)])


@pytest.fixture
def filled(spark, tables):
    """Populate spans for two users: both on day 1, the one to delete on day 2 and the other on day 3."""
    rows = [
        span(
            trace_id,
            f"s{day}",
            start=day * DAY,
            attributes={"user.id": f"{trace_id} user"},
        )
        for trace_id, day in [
            ("gone", 0),
            ("kept", 0),
            ("kept", 0),
            ("gone", 1),
            ("kept", 2),
        ]
    ]
    tables.spans.append(make_spans_df(spark, *rows))
    return tables


RETAINED_SPANS = [("kept", "s0"), ("kept", "s0"), ("kept", "s2")]


def make_trace_ids_df(spark, *trace_ids):
    return make_df(
        spark, "trace_id string", [{"trace_id": trace_id} for trace_id in trace_ids]
    )


def test_delete_traces_removes_all_copies_and_skips_unaffected_partitions(
    spark, store, filled
):
    logs = [
        {"experiment_id": "e", "trace_id": trace_id, "time": at(0)}
        for trace_id in ("gone", "", None)
    ]
    filled.logs.append(make_df(spark, schemas.LOGS, logs))
    filled.metadata.append(trace_metadata(filled.spans.read()))
    review_df = make_df(
        spark, layouts.REVIEW_QUEUE.ddl, [{"trace_id": "gone", "feedback_at": at(0)}]
    )
    filled.table(layouts.REVIEW_QUEUE).append(review_df)
    unaffected_files = list_data_files(f"{filled.spans.folder}/day={date(2026, 6, 3)}")

    maintenance.delete_traces(
        make_trace_ids_df(spark, "gone", "", None, "unknown"), filled
    )

    assert_rows(filled.spans.read().select("trace_id", "span_id"), RETAINED_SPANS)
    assert_rows(filled.logs.read().select("trace_id"), [("",), (None,)])
    assert unaffected_files and unaffected_files <= list_data_files(store.root)
    data_files = list_data_files(store.root) - list_data_files(
        store.erased_traces.folder
    )
    remaining_df = spark.read.schema("trace_id string").parquet(*map(str, data_files))
    assert remaining_df.filter("trace_id = 'gone'").isEmpty()


@pytest.mark.parametrize("write", range(1, 6))
def test_delete_interrupted_at_any_write_completes_on_retry(
    spark, store, filled, write
):
    with stop_at_call(Table, "_insert", write), pytest.raises(Stopped):
        maintenance.delete_traces(make_trace_ids_df(spark, "gone"), filled)
    tables = reopen_store(store).at(DEFAULT_LOCATION)
    maintenance.delete_traces(make_trace_ids_df(spark, "gone"), tables)
    assert_rows(tables.spans.read().select("trace_id", "span_id"), RETAINED_SPANS)


def test_recover_moves_staged_files_without_rewriting(spark, filled):
    with stop_at_call(Table, "_swap_in", 1), pytest.raises(Stopped):
        filled.spans.delete(make_trace_ids_df(spark, "gone"))
    old_files = list_data_files(filled.spans.folder)
    staged_inodes = {
        file.stat().st_ino for file in list_data_files(f"{filled.spans.folder}__staged")
    }
    filled.spans.recover()
    assert staged_inodes and staged_inodes == {
        file.stat().st_ino for file in list_data_files(filled.spans.folder) - old_files
    }
    assert_rows(
        spark.table(filled.spans.full_name).select("trace_id", "span_id"),
        RETAINED_SPANS,
    )


@pytest.mark.parametrize(
    ("step", "call"), [("touch", 1), ("move", 1), ("move", 2), ("touch", 2)]
)
def test_interrupted_swap_recovers_without_data_loss_or_duplicates(
    spark, store, filled, step, call
):
    filled.spans.append(make_spans_df(spark, span("kept", "in a second file")))
    with stop_at_call(folders, step, call), pytest.raises(Stopped):
        filled.spans.delete(make_trace_ids_df(spark, "gone"))
    spans = reopen_store(store).at(DEFAULT_LOCATION).spans
    spans.recover()
    assert_rows(
        spans.read().select("trace_id", "span_id"),
        [*RETAINED_SPANS, ("kept", "in a second file")],
    )


def test_rewrite_ignores_stale_state_from_interrupted_cleanup(spark, filled):
    with stop_at_call(Table, "_insert", 4), pytest.raises(Stopped):
        filled.spans.delete(make_trace_ids_df(spark, "gone"))
    maintenance.compact_spans(filled.spans)
    assert_rows(filled.spans.read().select("trace_id", "span_id"), set(RETAINED_SPANS))


def test_partition_is_restored_after_interrupted_overwrite(spark, store, filled):
    with stop_at_call(Table, "_swap_in", 1), pytest.raises(Stopped):
        maintenance.compact_spans(filled.spans)
    # Simulate a crash after the partition's old files are deleted but before the new ones are moved in.
    for file in list_data_files(f"{filled.spans.folder}/day={date(2026, 6, 1)}"):
        file.unlink()

    spans = reopen_store(store).at(DEFAULT_LOCATION).spans
    spans.append(make_spans_df(spark, span("new", "s0")))
    expected = [
        ("gone", "s0"),
        ("kept", "s0"),
        ("gone", "s1"),
        ("kept", "s2"),
        ("new", "s0"),
    ]
    assert_rows(spans.read().select("trace_id", "span_id"), expected)


def test_user_erasure_interrupted_after_span_delete_returns_same_receipt_on_retry(
    spark, store, filled
):
    annotations = [make_annotation("1", "gone"), make_annotation("2", "kept")]
    filled.annotations.append(make_df(spark, schemas.ANNOTATIONS, annotations))
    users_df = make_df(
        spark, "user_id string", [{"user_id": "gone user"}, {"user_id": "nobody"}]
    )
    with stop_at_call(filled.annotations, "delete", 1), pytest.raises(Stopped):
        maintenance.delete_user_traces(users_df, filled)
    assert_rows(filled.spans.read().select("trace_id", "span_id"), RETAINED_SPANS)

    tables = reopen_store(store).at(DEFAULT_LOCATION)
    receipts_df = maintenance.delete_user_traces(users_df, tables)
    assert_rows(receipts_df, [("gone user", 1, 2, 0, 1), ("nobody", 0, 0, 0, 0)])
    assert_rows(tables.annotations.read().select("trace_id"), [("kept",)])
