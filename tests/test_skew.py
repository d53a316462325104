"""Tests that skew-handling operators spread hot keys across tasks and return exact results."""

import math
from collections import defaultdict
from fractions import Fraction
from random import Random

import pytest
from pyspark.sql import functions as F

from tests.builders import make_df, span
from tests.comparison import assert_rows, get_executed_plan
from tracelake import schemas
from tracelake.operators import keyed
from tracelake.operators.enrichment import join_on_attribute
from tracelake.operators.quantiles import aggregate_with_quantiles
from tracelake.operators.running import with_running_aggregate

QUANTILE_LEVELS = {
    "low": 0.0,
    "p7": 0.07,
    "p50": 0.5,
    "p95": 0.95,
    "p99": 0.99,
    "high": 1.0,
}


@pytest.mark.parametrize("accuracy", [10, 200, 10_000])
def test_quantiles_are_exact_for_any_sketch_accuracy(spark, configure, accuracy):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    rng = Random(accuracy)
    groups = {
        "long tail": [int(rng.lognormvariate(20, 2)) for _ in range(60_000)],
        "narrow": [10**15 + rng.randrange(5_000) for _ in range(20_000)],
        "ties": rng.choices([-1, 0, 7], [50, 45, 5], k=10_000),
        "ascending": list(range(30_000)),
        "hundred": list(range(100)),
        "sparse": [None, 3, None],
        "blank": [None],
        None: [2, 1],
    }
    df = make_df(
        spark,
        "g string, v bigint",
        [{"g": g, "v": v} for g in groups for v in groups[g]],
    )
    expected = []
    for group, values in groups.items():
        ordered = sorted(value for value in values if value is not None)
        ranks = [
            max(1, math.ceil(Fraction(str(p)) * len(ordered)))
            for p in QUANTILE_LEVELS.values()
        ]
        expected.append(
            (
                group,
                len(values),
                *[ordered[rank - 1] if ordered else None for rank in ranks],
            )
        )
    aggregations = [F.count("*").alias("n")]
    assert_rows(
        aggregate_with_quantiles(
            df, ["g"], aggregations, "v", QUANTILE_LEVELS, accuracy
        ),
        expected,
    )


@pytest.mark.parametrize("block_size", [1, 7, 1_000])
def test_running_aggregates_are_independent_of_block_size(spark, block_size):
    rng = Random(block_size)
    rows = [
        {"k": k, "t": t, "v": rng.randint(-5, 9)}
        for k in "ab"
        for t in rng.sample(range(99), 50)
    ]
    options = {"keys": ["k"], "order": "t", "block": F.floor(F.col("t") / block_size)}

    def get_window_values(rows, key, max_time):
        return [row["v"] for row in rows if row["k"] == key and row["t"] <= max_time]

    unique_df = make_df(spark, "k string, t int, v int", rows)
    assert_rows(
        with_running_aggregate(
            unique_df, "best", F.max, F.col("v"), inclusive=False, **options
        ),
        [
            (
                *row.values(),
                max(get_window_values(rows, row["k"], row["t"] - 1), default=None),
            )
            for row in rows
        ],
    )
    rows += rows[::3]
    tied_df = make_df(spark, "k string, t int, v int", rows)
    assert_rows(
        with_running_aggregate(
            tied_df, "total", F.sum, F.col("v"), inclusive=True, **options
        ),
        [
            (*row.values(), sum(get_window_values(rows, row["k"], row["t"])))
            for row in rows
        ],
    )


def test_hot_key_is_split_when_joined_to_its_own_aggregate(spark, configure):
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
            "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
        }
    )
    ids_df = spark.range(30_000, numPartitions=10)
    skewed_df = ids_df.selectExpr("if(id % 3 = 0, 0, id) AS k", "md5(string(id)) AS v")
    counts_df = skewed_df.groupBy("k").count()

    def get_max_hot_rows_per_task(joined_df):
        hot_rows_by_task = defaultdict(int)
        for row in joined_df.withColumn("task", F.spark_partition_id()).collect():
            hot_rows_by_task[row.task] += row.k == 0
        assert sum(hot_rows_by_task.values()) == 10_000
        return max(hot_rows_by_task.values())

    assert get_max_hot_rows_per_task(skewed_df.join(counts_df, "k")) == 10_000
    assert (
        get_max_hot_rows_per_task(keyed.join_skewed(skewed_df, counts_df, ["k"]))
        <= 2_000
    )
    assert (
        get_max_hot_rows_per_task(
            keyed.join_salted(skewed_df, counts_df, ["k"], "left", spread_by="v")
        )
        <= 2_000
    )
    regrouped_df = (
        keyed.join_skewed(skewed_df, counts_df, ["k"])
        .groupBy("k")
        .agg(F.max("v"), F.max("count"))
    )
    assert "skew=true" in get_executed_plan(regrouped_df)


def test_table_is_broadcast_only_when_measured_size_is_within_limit(
    spark, configure, monkeypatch
):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    monkeypatch.setattr(keyed, "MAX_BROADCAST_BYTES", 700)

    def get_join_plan(row_count):
        lookup_df = keyed.broadcast_if_small(spark.range(row_count))
        return get_executed_plan(keyed.join_skewed(spark.range(99), lookup_df, ["id"]))

    assert "BroadcastHashJoin" in get_join_plan(10)
    assert "Broadcast" not in get_join_plan(11)


def test_join_on_attribute_casts_attribute_to_join_key_type(spark):
    rows = [
        span("t", order_id, attributes={"order.id": order_id})
        for order_id in ("7", "8", "n/a")
    ]
    orders_df = make_df(
        spark, "order_id bigint, item string", [{"order_id": 7, "item": "lamp"}]
    )
    joined_df = join_on_attribute(
        make_df(spark, schemas.SPANS, rows), orders_df, "order.id", "order_id"
    )
    assert_rows(
        joined_df.select("span_id", "item"), [("7", "lamp"), ("8", None), ("n/a", None)]
    )
