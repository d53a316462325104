"""Accuracy tests for sketch-based aggregations and ML models."""

import math
from collections import Counter, defaultdict
from datetime import timedelta
from decimal import ROUND_HALF_UP, Decimal

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests import by_hand
from tests.builders import (
    DAY,
    MS,
    BASE_TIME_NS,
    make_annotation,
    at,
    make_root_span,
    make_df,
    question,
    span,
)
from tests.comparison import assert_rows, collect_dicts, collect_sorted_rows
from tracelake import schemas
from tracelake.operators import capacity, latency, learning, sketches
from tracelake.plans import evaluation, monitoring


def make_requests_df(spark, count, **attributes):
    """Build root spans spread over ten days, with durations and attributes derived from the row ID."""
    entries = [
        col for key, value in attributes.items() for col in (F.lit(key), F.expr(value))
    ]
    return spark.range(count).select(
        F.col("id").cast("string").alias("trace_id"),
        *[
            F.lit(value).alias(name)
            for name, value in {"span_id": "s", "parent_span_id": ""}.items()
        ],
        *[F.lit("x").alias(name) for name in ("experiment_id", "name")],
        F.expr(f"timestamp_seconds({BASE_TIME_NS // 10**9} + id % 10 * 86400) AS time"),
        F.lit(0).alias("start_time_unix_nano"),
        (F.col("id") * MS).alias("end_time_unix_nano"),
        F.create_map(*entries).alias("attributes"),
    )


def one_decimal(value):
    return float(Decimal(str(value)).quantize(Decimal("0.1"), ROUND_HALF_UP))


def test_span_latency_counts_all_rows_and_sorts_by_count(inputs):
    durations = defaultdict(list)
    for row in collect_dicts(inputs.spans):
        durations[row["name"]].append(by_hand.duration_ms(row))
    report = latency.span_latency(inputs.spans).collect()
    assert [row.span_name for row in report] == sorted(
        durations, key=lambda n: (-len(durations[n]), n)
    )
    for row in report:
        sorted_ms = sorted(
            value for value in durations[row.span_name] if value is not None
        )
        rank = math.ceil(0.95 * len(sorted_ms))
        tolerance = len(sorted_ms) // 1_000 + 1
        assert row.span_count == len(durations[row.span_name])
        assert row.avg_ms == one_decimal(math.fsum(sorted_ms) / len(sorted_ms))
        assert row.p95_ms in map(
            one_decimal, sorted_ms[max(0, rank - 1 - tolerance) : rank + tolerance]
        )


def test_span_latency_rounds_half_away_from_zero(spark):
    ends = {"up": [100_000, 200_000], "down": [-1_050_000], "open": [None]}
    spans = make_df(
        spark,
        schemas.SPANS,
        [span("t", name, end=end) for name in ends for end in ends[name]],
    )
    expected = [("up", 2, 0.2, 0.2), ("down", 1, -1.1, -1.1), ("open", 1, None, None)]
    assert_rows(latency.span_latency(spans), expected)


def test_active_users_within_tolerance_on_sample_data(inputs):
    users = defaultdict(list)
    for root in by_hand.requests(inputs):
        users[root["experiment_id"], root["time"].date()].append(
            root["attributes"].get("user.id")
        )
    result = sketches.active_users(inputs.spans).collect()
    assert len(result) == len(users)
    for row in result:
        daily_users = [
            users[row.experiment_id, row.day - timedelta(days_ago)]
            for days_ago in range(7)
        ]
        assert row.requests == len(daily_users[0])
        assert row.users_1d == pytest.approx(
            len(set(daily_users[0]) - {None}), rel=0.05
        )
        assert row.users_7d == pytest.approx(
            len(set().union(*daily_users) - {None}), rel=0.05
        )


def test_active_users_within_tolerance_at_high_cardinality(spark):
    result = sketches.active_users(
        make_requests_df(spark, 300_000, **{"user.id": "string(id)"})
    )
    for day_index, row in enumerate(result.orderBy("day").collect()):
        assert row.users_1d == pytest.approx(30_000, rel=0.03)
        assert row.users_7d == pytest.approx(30_000 * min(7, day_index + 1), rel=0.03)


def assert_heavy_hitters(result, counts):
    total = sum(counts.values())
    heavy_hitters = {row.request: row for row in result.collect()}
    assert {
        text for text, count in counts.items() if count >= 0.005 * total
    } <= heavy_hitters.keys()
    for text, row in heavy_hitters.items():
        assert counts[text] >= 0.004 * total
        assert abs(row.estimated_count - counts[text]) <= 0.001 * total
        assert row.total_requests == total


def test_frequent_requests_within_tolerance_on_sample_data(inputs):
    counts = Counter(
        root["attributes"].get("span.inputs") for root in by_hand.requests(inputs)
    )
    del counts[None]
    assert_heavy_hitters(sketches.frequent_requests(inputs.spans), counts)


def test_frequent_requests_within_tolerance_at_high_cardinality(spark):
    request_expr = """CASE WHEN id % 1000 < 5 THEN 'at the bar' WHEN id % 1000 < 8 THEN 'below'
                   WHEN id % 1000 < 340 THEN '' ELSE string(id) END"""
    spans = make_requests_df(spark, 300_000, **{"span.inputs": request_expr})
    counts = Counter(
        row[0]
        for row in collect_sorted_rows(spans.select(F.col("attributes")["span.inputs"]))
    )
    assert_heavy_hitters(sketches.frequent_requests(spans), counts)


def assert_percentiles(weekly_df, durations):
    rows = weekly_df.collect()
    assert len(rows) == len(durations)
    for row in rows:
        sorted_ms = sorted(durations[row.span_name, row.week_start])
        assert row.span_count == len(sorted_ms)
        for column, quantile in latency.PERCENTILES.items():
            low, high = (
                math.ceil(min(1, quantile + offset) * len(sorted_ms))
                for offset in (-0.02, 0.02)
            )
            assert sorted_ms[low - 1] <= row[column] <= sorted_ms[high - 1]


def get_week_start(timestamp):
    return timestamp.date() - timedelta(timestamp.weekday())


def test_weekly_latency_within_tolerance_on_sample_data(spark, inputs, data_dir):
    durations = defaultdict(list)
    for row in by_hand.deduplicate_spans(inputs):
        if row["ms"] is not None and row["ms"] >= 0:
            durations[row["name"], get_week_start(row["time"])].append(row["ms"])
    assert_percentiles(monitoring.latency_rollup_approx(spark, data_dir), durations)


def test_daily_latency_sketch_size_is_bounded(spark):
    durations = defaultdict(list)
    for day in range(10):
        durations["x", get_week_start(at(day * DAY))] += range(day, 300_000, 10)
    daily_df = sketches.daily_latency_sketches(make_requests_df(spark, 300_000))
    assert daily_df.agg(F.max(F.length("sketch"))).first()[0] < 25_000
    assert_percentiles(sketches.weekly_latency(daily_df), durations)


def make_model_calls_df(spark, **calls_by_model):
    rows = []
    for model, points in calls_by_model.items():
        for i, (x, y, duration_ns) in enumerate(points):
            attributes = {
                "span.type": "LLM",
                "model": model,
                "tokens.input": str(x),
                "tokens.output": str(y),
            }
            rows.append(
                span(model, str(i), start=-duration_ns, end=0, attributes=attributes)
            )
    return make_df(spark, schemas.SPANS, rows * 2)


def test_latency_fit_matches_ordinary_least_squares(spark):
    points = np.random.default_rng(0).integers(1, 900, (200, 3))
    points[:, 2] = (points @ [2, 7, 1]) * MS
    # An exporter that leaves the start time at zero produces decades-long durations.
    extreme_points = points * [1, 1, 10**7] + [0, 0, 10**18]
    expected = []
    for model, data in {"usual": points, "decades": extreme_points}.items():
        coefs, residual, *_ = np.linalg.lstsq(
            np.column_stack([np.ones(200), data[:, :2]]), data[:, 2] / 1e6
        )
        expected.append((model, 200, *coefs.tolist(), math.sqrt(residual[0] / 200)))
    invalid_points = [("n/a", 1, MS), (1, -1, MS), (1, 1, -MS)]
    spans = make_model_calls_df(
        spark, usual=points.tolist() + invalid_points, decades=extreme_points.tolist()
    )
    assert_rows(capacity.fit_model_latency(spans), expected)


def test_latency_fit_is_null_only_for_insufficient_or_collinear_data(spark):
    token_counts = [(x, x * x % 7) for x in range(11)] + [(999_999_999, 999_999_999)]
    spans = make_model_calls_df(
        spark,
        few=[(x, x * x, MS) for x in range(9)],
        constant=[(x, 5, x * MS) for x in range(10)],
        dependent=[(x * 11_111_111, x * 33_333_333 + 1, x * MS) for x in range(10)],
        outlier=[(x, y, (5 + 2 * x + 3 * y) * MS) for x, y in token_counts],
    )
    call_counts = {"few": 9, "constant": 10, "dependent": 10}
    null_fits = [(*item, None, None, None, None) for item in call_counts.items()]
    assert_rows(
        capacity.fit_model_latency(spans),
        [*null_fits, ("outlier", 12, 5.0, 2.0, 3.0, 0.0)],
    )


def test_question_clusters_are_compact_and_consistent(inputs):
    rows = (
        learning.question_clusters(inputs.questions)
        .join(inputs.questions, "question_id")
        .collect()
    )
    assert len(rows) == inputs.questions.count()
    valid_rows = [
        row for row in rows if len(row.embedding or []) == 32 and any(row.embedding)
    ]
    assert [
        row for row in rows if row.cluster is not None or row.distance is not None
    ] == valid_rows

    points = np.array([row.embedding for row in valid_rows])
    points /= np.linalg.norm(points, axis=1, keepdims=True)
    cluster_ids, labels = np.unique(
        [row.cluster for row in valid_rows], return_inverse=True
    )
    centroids = np.array(
        [points[labels == index].mean(axis=0) for index in range(len(cluster_ids))]
    )
    distances = np.linalg.norm(points[:, None] - centroids, axis=2)
    assigned_distances = distances[np.arange(len(points)), labels]
    assert set(cluster_ids) <= set(range(20))
    assert [row.distance for row in valid_rows] == pytest.approx(assigned_distances)
    assert np.mean(distances.argmin(axis=1) == labels) >= 0.95
    assert (assigned_distances**2).sum() <= (
        (points - points.mean(axis=0)) ** 2
    ).sum() / 2


def test_question_clusters_with_fewer_distinct_vectors_than_clusters(spark):
    rows = [question(n, embedding=[float(n)] + [0.0] * 31) for n in range(3)]
    clusters = learning.question_clusters(make_df(spark, schemas.QUESTIONS, rows))
    assert_rows(clusters, [(0, None, None), (1, 0, 0.0), (2, 0, 0.0)])


@pytest.mark.parametrize(
    ("job", "least_auc"),
    [
        (evaluation.predict_negative_feedback, 0.68),
        (evaluation.predict_judge_verdict, 0.78),
    ],
)
def test_predictions_meet_auc_and_calibration_targets_on_holdout(
    spark, data_root, job, least_auc
):
    predictions = job(spark, str(data_root / "sf0.1")).toPandas()
    assert predictions.probability.between(0, 1).all()
    held_out = predictions.dropna()
    positive, negative = (
        held_out.probability[held_out.label == label].to_numpy() for label in (1, 0)
    )
    assert np.mean(np.sign(positive[:, None] - negative) + 1) / 2 >= least_auc
    assert held_out.probability.mean() == pytest.approx(held_out.label.mean(), abs=0.08)


@pytest.mark.parametrize(
    "predict", [learning.predict_negative_feedback, learning.predict_judge_verdict]
)
def test_holdout_labels_do_not_leak_into_training(inputs, predict):
    baseline_df = predict(inputs.spans, inputs.annotations, evaluation.TRAIN_BEFORE)
    train_annotations = inputs.annotations.join(baseline_df, "trace_id", "left_anti")
    unlabeled_df = predict(inputs.spans, train_annotations, evaluation.TRAIN_BEFORE)
    assert baseline_df.dropna().count() > 0 == unlabeled_df.dropna().count()
    assert_rows(
        unlabeled_df.drop("label"), collect_sorted_rows(baseline_df.drop("label"))
    )


def test_single_class_training_data_predicts_smoothed_base_rate(spark):
    spans = make_df(
        spark,
        schemas.SPANS,
        [make_root_span("old", "q", "r"), make_root_span("new", None, None, start=DAY)],
    )
    positive_feedback = make_df(
        spark,
        schemas.ANNOTATIONS,
        [make_annotation("1", "old", scorer="user_feedback")],
    )
    assert_rows(
        learning.predict_negative_feedback(spans, positive_feedback, at(DAY)),
        [("new", None, 1 / 3)],
    )
