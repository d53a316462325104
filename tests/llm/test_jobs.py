"""Compare jobs with reference SQL and check the physical plans of JVM-only jobs."""

import re

import duckdb
import pyarrow as pa
import pytest
from pyspark.sql.pandas.types import from_arrow_schema

from tests.comparison import assert_rows, get_executed_plan, collect_sorted_rows
from tracelake.llm import jobs, reference_sql
from tracelake.llm.__main__ import main


@pytest.mark.parametrize(
    ("job", "statement"),
    [
        (jobs.benchmark_overlap, reference_sql.BENCHMARK_OVERLAP),
        (jobs.repeated_passages, reference_sql.REPEATED_PASSAGES),
    ],
    ids=["benchmark overlap", "repeated passages"],
)
def test_job_matches_reference_sql(spark, data_root, job, statement):
    input_dir = str(data_root / "sf0.001")
    with duckdb.connect() as conn:
        for name in ("documents", "benchmark"):
            conn.read_parquet(f"{input_dir}/{name}.parquet").create_view(name)
        expected = pa.table(conn.sql(statement))
    result = job(spark, input_dir)
    assert (
        result.schema.simpleString()
        == from_arrow_schema(expected.schema).simpleString()
    )
    assert_rows(result, collect_sorted_rows(expected))


@pytest.mark.parametrize(
    "job", [jobs.personal_data, jobs.quality_rules, jobs.benchmark_overlap]
)
def test_plan_prunes_columns_and_avoids_shuffles_and_python_udfs(
    spark, configure, data_dir, job
):
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.maxMetadataStringLength": "999",
        }
    )
    plan = get_executed_plan(job(spark, data_dir))
    assert not re.search(
        "Python|Arrow|Cartesian|NestedLoop|hashpartitioning|SinglePartition", plan
    )
    assert "struct<doc_id:bigint,text:string>" in plan


def test_cli_writes_one_row_per_document(
    spark, data_dir, sample_rows, tmp_path, monkeypatch
):
    monkeypatch.setattr("tracelake.llm.__main__.build_session", lambda: spark)
    output_dir = str(tmp_path / "shards")
    main(["shuffled_shards", "--data", data_dir, "--output", output_dir])
    assert_rows(
        spark.read.parquet(output_dir).select("doc_id"),
        [(doc_id,) for doc_id, _ in sample_rows],
    )
