"""Test that erasure looks up its target traces only once. All users and traces are synthetic."""

from tests.builders import DAY, make_annotation, at, make_df, span
from tests.comparison import assert_rows
from tests.metering import count_rows_read
from tests.test_store import DEFAULT_LOCATION, list_data_files
from tracelake import schemas
from tracelake.operators import keyed
from tracelake.store import maintenance
from tracelake.store.bindings import Routing, bind_experiment


def test_erasure_reuses_lookup_for_receipts_and_delete(spark, tables):
    spans = [
        span(f"t{n}", "root", attributes={"user.id": f"u{n}"}) for n in range(1_000)
    ]
    tables.spans.append(make_df(spark, schemas.SPANS, spans))
    requests = make_df(
        spark, schemas.DELETION_REQUESTS, [{"user_id": "u1"}, {"trace_id": "t2"}]
    )

    scan_count = count_rows_read(
        spark, lambda: maintenance.process_erasure_requests(requests, tables)
    ) // len(spans)
    # One scan each to find the users' traces, locate all target rows and rewrite their day partition.
    assert scan_count == 3
    assert tables.spans.read().count() == 998


def test_erasure_handles_edge_cases_and_rewrites_only_affected_partitions(
    spark, store, monkeypatch
):
    monkeypatch.setattr(keyed, "MAX_BROADCAST_BYTES", 0)
    bound_tables = bind_experiment(store, "e", DEFAULT_LOCATION, "w")
    router = Routing(store)
    user_spans = [
        span(trace_id, "a", attributes={"user.id": "u"})
        for trace_id in ("owned", "owned", None)
    ]
    unbound_spans = [
        span(trace_id, "b", start=DAY, experiment_id="stray")
        for trace_id in ("owned", "named")
    ]
    unrelated_spans = [span("", "a", attributes=None), span("kept", "a", start=DAY)]
    router.spans.append(
        make_df(spark, schemas.SPANS, user_spans + unbound_spans + unrelated_spans)
    )
    logs = [
        {"experiment_id": "e", "trace_id": trace_id, "time": at(2 * DAY)}
        for trace_id in ("owned", "", None)
    ]
    router.logs.append(make_df(spark, schemas.LOGS, logs))
    router.annotations.append(
        make_df(spark, schemas.ANNOTATIONS, [make_annotation("1", "kept")])
    )
    unaffected_files = list_data_files(
        f"{bound_tables.spans.folder}/day={at(DAY).date()}"
    ) | list_data_files(bound_tables.annotations.folder)

    requests = [
        {"user_id": "u"},
        {"user_id": "nobody"},
        {"trace_id": "named"},
        {"trace_id": ""},
        {},
    ] * 2
    receipts = maintenance.process_erasure_requests(
        make_df(spark, schemas.DELETION_REQUESTS, requests), router
    )

    assert_rows(receipts, [("u", 1, 3, 1, 0), ("nobody", 0, 0, 0, 0)])
    assert_rows(
        maintenance.process_erasure_requests(
            make_df(spark, schemas.DELETION_REQUESTS, []), router
        ),
        [],
    )
    assert_rows(router.spans.read().select("trace_id"), [(None,), ("",), ("kept",)])
    assert_rows(router.logs.read().select("trace_id"), [(None,), ("",)])
    assert_rows(store.erased_traces.read(), [("owned",), ("named",)])
    assert len(unaffected_files) == 2 and unaffected_files <= list_data_files(
        store.root
    )
