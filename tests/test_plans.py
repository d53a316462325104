"""Tests that physical plans avoid unnecessary scans, shuffles and Python UDFs."""

import re

import pytest

from tests.comparison import get_executed_plan
from tracelake.plans import answering, evaluation, monitoring, tracing
from tracelake.sources import otlp_export


@pytest.fixture(autouse=True)
def plan_as_for_large_tables(configure):
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.maxMetadataStringLength": "999",
        }
    )


def count_shuffles(plan):
    return len(re.findall(r"\bExchange \w+", plan))


def test_recent_errors_pushes_down_filter_and_avoids_global_sort(spark, data_dir):
    plan = get_executed_plan(monitoring.recent_errors(spark, data_dir))
    assert "EqualNullSafe(status.code,STATUS_CODE_ERROR)" in plan
    assert "TakeOrderedAndProject" in plan
    assert count_shuffles(plan) == 0


def test_span_latency_prunes_unused_columns(spark, data_dir):
    plan = get_executed_plan(monitoring.span_latency(spark, data_dir))
    assert (
        "struct<name:string,start_time_unix_nano:bigint,end_time_unix_nano:bigint>"
        in plan
    )


@pytest.mark.parametrize(
    "job", [monitoring.latency_percentiles, monitoring.traffic_over_time]
)
def test_exact_quantiles_scan_the_table_once(spark, data_dir, job):
    assert get_executed_plan(job(spark, data_dir)).count("FileScan") == 1


@pytest.mark.parametrize(
    "job",
    [
        tracing.span_tree,
        tracing.critical_path,
        tracing.span_self_time,
        tracing.trace_integrity_audit,
    ],
)
def test_typical_traces_are_shuffled_once(spark, data_dir, job):
    assert count_shuffles(get_executed_plan(job(spark, data_dir))) == 1


def test_lookup_retrieve_applies_window_group_limit_before_shuffle(spark, data_dir):
    assert re.search(
        r"WindowGroupLimit .*Partial",
        get_executed_plan(answering.lookup_retrieve(spark, data_dir)),
    )


def test_exports_are_parsed_once_per_nesting_level(spark, data_dir):
    plan = get_executed_plan(monitoring.ingest_lag(spark, data_dir))
    assert plan.count("from_json(StructField(list,ArrayType(StructType") == 2


def test_keyword_retrieve_avoids_substring_shuffles_and_cross_joins(spark, data_dir):
    plan = get_executed_plan(answering.keyword_retrieve(spark, data_dir))
    generators = re.findall(r"Generate explode\((\w+)", plan)
    assert set(generators) == {"array_distinct", "sequence"}
    assert all(
        "_strips" in line for line in re.findall(r"Generate explode\(sequence.*", plan)
    )
    assert not re.search("BatchEvalPython|Cartesian|NestedLoop|SinglePartition", plan)


def test_search_traces_pushes_experiment_filter_into_payload_scan(spark, data_dir):
    scans = re.findall(
        "FileScan.*", get_executed_plan(tracing.search_traces(spark, data_dir))
    )
    (payload_scan,) = [scan for scan in scans if "attributes" in scan]
    assert "In(experiment_id" in payload_scan
    assert len(scans) == 2


def test_trace_unified_scans_each_table_once_and_prunes_payloads(spark, data_dir):
    plan = get_executed_plan(tracing.trace_unified(spark, data_dir))
    assert (
        plan.count("FileScan"),
        count_shuffles(plan) - plan.count("ReusedExchange"),
    ) == (3, 5)
    assert "attributes" not in plan


def test_otlp_export_scans_and_shuffles_once(inputs):
    plan = get_executed_plan(otlp_export.encode_spans(inputs.spans))
    assert (plan.count("FileScan"), count_shuffles(plan)) == (1, 1)


@pytest.mark.parametrize(
    "job",
    [
        answering.passage_usage,
        evaluation.eval_dataset,
        evaluation.sample_traces_for_scoring,
        monitoring.join_user_features,
        monitoring.model_call_concurrency,
    ],
)
def test_plan_avoids_python_udfs_cross_joins_and_single_partition(spark, data_dir, job):
    plan = get_executed_plan(job(spark, data_dir))
    assert not re.search("Python|Arrow|Cartesian|NestedLoop|SinglePartition", plan)
