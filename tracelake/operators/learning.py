"""Spark ML models trained on stored traces."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import HashingTF, VectorAssembler
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tracelake import conventions as c
from tracelake.functions.payloads import request_query, response_text
from tracelake.functions.spans import attribute, duration_ms, is_failed
from tracelake.functions.values import alias_columns
from tracelake.functions.vectors import (
    EMBEDDING_SIZE,
    distance,
    is_valid_embedding,
    mean_vector,
    unit_vector,
)
from tracelake.operators.assessments import (
    matches_scorer,
    get_latest_verdicts,
    is_retrieval_hit,
)
from tracelake.operators.spans import get_trace_roots
from tracelake.session import checkpoint

# Latency thresholds at which user satisfaction tends to drop.
SLOW_THRESHOLDS_MS = (2_000, 4_000, 8_000)
CONTENT_WORD_PATTERN = r"\p{L}{5,}"
NUM_WORD_FEATURES = 256
REG_PARAM = 0.005


def question_clusters(
    questions: DataFrame,
    k: int = 20,
    embedding_size: int = EMBEDDING_SIZE,
    seed: int = 0,
) -> DataFrame:
    """Group questions into at most ``k`` clusters using k-means on their normalised embeddings.

    ``distance`` is the distance to the cluster centroid. Both ``cluster`` and ``distance`` are null
    for questions without a valid embedding.
    """
    embedding = F.col("embedding")
    direction = F.when(
        is_valid_embedding(embedding, embedding_size), unit_vector(embedding)
    ).alias("direction")
    normalised = checkpoint(questions.select("question_id", direction))
    points = normalised.dropna().withColumn("features", array_to_vector("direction"))
    if not points.agg(F.min("direction") != F.max("direction")).first()[0]:
        # k-means requires at least two distinct points.
        assignments = points.withColumn("cluster", F.lit(0))
    else:
        assignments = (
            KMeans(k=k, seed=seed, predictionCol="cluster")
            .fit(points)
            .transform(points)
        )
    # There are at most k centroids, so they are safe to broadcast.
    centroids = assignments.groupBy("cluster").agg(
        mean_vector("direction", embedding_size).alias("mean")
    )
    clustered = assignments.join(F.broadcast(centroids), "cluster").select(
        "question_id",
        "cluster",
        distance(F.col("direction"), F.col("mean")).alias("distance"),
    )
    unclustered = normalised.filter(F.col("direction").isNull()).select("question_id")
    return clustered.unionByName(unclustered, allowMissingColumns=True)


def predict_negative_feedback(
    spans: DataFrame, annotations: DataFrame, train_before: datetime
) -> DataFrame:
    """Predict the probability of negative user feedback for traces at or after ``train_before``.

    Trains on rated traces before the cutoff. Features come only from span data: failures, latency,
    missing context, response size and abstentions.
    """
    response = F.col("response")
    roots = get_trace_roots(
        spans,
        "time",
        failed=is_failed(),
        waited=duration_ms(),
        response=attribute(c.OUTPUTS),
    )
    step_flags = spans.groupBy("trace_id").agg(
        *alias_columns(
            step_failed=F.max(is_failed()), retrieval_hit=F.max(is_retrieval_hit())
        )
    )
    features = {
        "failed": F.col("failed"),
        "step_failed": F.col("step_failed"),
        "no_context": ~F.col("retrieval_hit"),
        "no_response": response.isNull(),
        "admits": _is_abstention(response),
        "response_size": F.log1p(F.length(response)),
        **{
            f"over_{threshold}_ms": F.col("waited") > threshold
            for threshold in SLOW_THRESHOLDS_MS
        },
    }
    ratings = get_latest_verdicts(
        annotations, ["trace_id"], satisfied=matches_scorer(c.USER_FEEDBACK)
    )
    examples = (
        roots.join(step_flags, "trace_id")
        .join(ratings, "trace_id", "left")
        .select("trace_id", "time", _label(~F.col("satisfied")), *_numbers(features))
    )
    return _classify(examples, list(features), train_before)


def predict_judge_verdict(
    spans: DataFrame,
    annotations: DataFrame,
    train_before: datetime,
    scorer: str = c.RELEVANCE,
) -> DataFrame:
    """Predict the probability of a passing judge verdict for traces at or after ``train_before``.

    Trains on judged traces before the cutoff. Features come only from the request and response
    text: the words in the response and their overlap with the query.
    """

    def tokenize(text: Column) -> Column:
        pattern = F.lit(CONTENT_WORD_PATTERN)
        return F.array_distinct(
            F.regexp_extract_all(F.lower(F.coalesce(text, F.lit(""))), pattern, 0)
        )

    roots = get_trace_roots(
        spans, "time", request=attribute(c.INPUTS), response=attribute(c.OUTPUTS)
    )
    verdicts = get_latest_verdicts(
        annotations, ["trace_id"], passed=matches_scorer(scorer, c.JUDGE)
    )
    tokenized = roots.join(verdicts, "trace_id", "left").withColumns(
        {
            "key_words": tokenize(request_query(F.coalesce("request", F.lit("")))),
            "words": tokenize(response_text(F.col("response"))),
        }
    )
    overlap_count = F.size(F.array_intersect("key_words", "words"))
    features = {
        "shares_a_word": overlap_count > 0,
        "query_covered": F.try_divide(overlap_count, F.size("key_words")),
        "no_content": F.size("words") == 0,
        "admits": _is_abstention(F.col("response")),
        "response_size": F.log1p(F.size("words")),
    }
    hashing_tf = HashingTF(
        inputCol="words", outputCol="wording", numFeatures=NUM_WORD_FEATURES
    )
    examples = hashing_tf.transform(tokenized).select(
        "trace_id", "time", _label(F.col("passed")), "wording", *_numbers(features)
    )
    return _classify(examples, ["wording", *features], train_before)


def _classify(
    examples: DataFrame, feature_cols: Sequence[str], train_before: datetime
) -> DataFrame:
    """Fit a logistic regression on labelled examples before ``train_before`` and score later ones.

    Uses iteratively reweighted least squares (IRLS), which needs only a few passes over the data.
    """
    assembled = VectorAssembler(
        inputCols=list(feature_cols), outputCol="features"
    ).transform(examples)
    examples = checkpoint(assembled.select("trace_id", "time", "label", "features"))
    is_past = F.col("time") < F.lit(train_before)
    training = examples.filter(is_past & F.col("label").isNotNull())
    holdout = examples.filter(~is_past)
    training = checkpoint(training.select("label", "features"))
    num_labelled, num_positive = training.agg(
        F.count("*"), F.count_if(F.col("label") == 1)
    ).first()
    if 0 < num_positive < num_labelled:
        estimator = GeneralizedLinearRegression(
            family="binomial", regParam=REG_PARAM, tol=1e-3
        )
        holdout = estimator.fit(training).transform(holdout)
        probability = F.col("prediction")
    else:
        # Fitting requires both classes, so fall back to the Laplace-smoothed base rate.
        probability = F.lit((num_positive + 1) / (num_labelled + 2))
    return holdout.select("trace_id", "label", probability.alias("probability"))


def _is_abstention(response: Column) -> Column:
    return response.rlike(f"(?i){c.ABSTENTION_PHRASE}")


def _label(condition: Column) -> Column:
    return condition.cast("int").alias("label")


def _numbers(features: dict[str, Column]) -> list[Column]:
    return [
        F.coalesce(value.cast("double"), F.lit(0.0)).alias(name)
        for name, value in features.items()
    ]
