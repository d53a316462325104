"""Test that the Feistel shuffle is an invertible permutation that yields balanced, reproducible shards."""

import zlib
from pathlib import Path

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tests.comparison import assert_rows, collect_sorted_rows
from tests.llm.documents import (
    EDGE_CASE_ROWS,
    assert_conflicting_columns_preserved,
    table,
)
from tracelake.llm import jobs
from tracelake.llm.sharding import (
    FeistelPermutation,
    assign_shards,
    row_number_at,
    write_shards,
)


@pytest.mark.parametrize("size", [1, 2, 5, 16, 17, 962, 5_000])
def test_permutation_is_bijective_and_round_trips(spark, size):
    permutation = FeistelPermutation(size, seed=7)
    permuted = spark.range(size).withColumn("to", permutation.forward(F.col("id")))
    ids, positions, restored_ids = zip(
        *permuted.withColumn("back", permutation.backward(F.col("to"))).collect()
    )
    assert sorted(positions) == list(range(size))
    assert restored_ids == ids
    assert size < 900 or abs(np.corrcoef(ids, positions)[0, 1]) < 0.1


def test_permutation_is_exact_beyond_double_precision(spark):
    permutation = FeistelPermutation(2**60 + 3, seed=0)
    round_trip = permutation.backward(permutation.forward(F.col("id")))
    assert (
        spark.range(2**60 - 50, 2**60 + 3).filter(round_trip != F.col("id")).isEmpty()
    )


def test_shard_assignment_is_deterministic_per_seed_and_invertible(spark):
    docs = table(spark, [(3 * n, str(n)) for n in range(500)])
    sharded = assign_shards(docs, 7, seed=1)
    assert_rows(
        assign_shards(docs.orderBy(F.desc("text")).repartition(5), 7, seed=1),
        collect_sorted_rows(sharded),
    )
    assert collect_sorted_rows(assign_shards(docs, 7, seed=2)) != collect_sorted_rows(
        sharded
    )
    row_number_expr = row_number_at(
        F.col("shard"), F.col("slot"), rows=500, shards=7, seed=1
    )
    assert_rows(
        sharded.select("doc_id", "row_number", row_number_expr),
        [(3 * n, n, n) for n in range(500)],
    )


def test_written_shards_contain_all_rows_in_slot_order(spark, configure, tmp_path):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    rows = [(n % 150, str(n % 150)) for n in range(200)] + [(0, "0")] * 100
    write_shards(
        assign_shards(table(spark, rows).repartition(4), 3), str(tmp_path / "shards")
    )
    written_rows = []
    for shard in range(3):
        files = sorted(Path(tmp_path, "shards", f"shard={shard}").glob("*.parquet"))
        records = [
            record for file in files for record in pq.read_table(file).to_pylist()
        ]
        assert [record["slot"] for record in records] == list(range(100))
        written_rows += [(record["doc_id"], record["text"]) for record in records]
    assert sorted(written_rows) == sorted(rows)


def test_handles_edge_cases_and_empty_input(odd, nothing):
    sharded = assign_shards(odd.withColumn("Shard", F.lit("stale")), 4)
    assert_rows(sharded.select("doc_id", "text"), EDGE_CASE_ROWS)
    assert_rows(
        sharded.select("slot", "shard"),
        [divmod(n, 4) for n in range(len(EDGE_CASE_ROWS))],
    )
    assert_conflicting_columns_preserved(sharded)
    assert assign_shards(nothing, 4).isEmpty()


def test_shuffled_shards_job_on_sample_data(spark, data_dir, sample_rows):
    sharded = jobs.shuffled_shards(spark, data_dir)
    expected = [
        (n, len(text.encode()) + 1, zlib.crc32(text.encode()), "rows", None)
        for n, text in sample_rows
    ]
    assert_rows(sharded.drop("shard", "slot"), expected)
    assert_rows(
        sharded.select("slot", "shard"), [divmod(n, 8) for n in range(len(sample_rows))]
    )
