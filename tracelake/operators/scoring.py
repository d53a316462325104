"""Applies scorers to an evaluation dataset."""

from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from tracelake.conventions import JUDGE
from tracelake.functions.values import prevent_inlining, alias_columns
from tracelake.models.chat import sanitize_surrogates
from tracelake.models.pacing import NO_RATE_LIMIT, Pacing, RateLimiter
from tracelake.models.scorers import Example, Score, Scorer
from tracelake.operators.spans import SPAN_KEY

_SCORES_TYPE = pa.list_(
    pa.struct(
        {
            "scorer": pa.string(),
            "source": pa.string(),
            "value": pa.float64(),
            "rationale": pa.string(),
            "error": pa.string(),
        }
    )
)


def score(
    dataset: DataFrame, scorers: Sequence[Scorer], rate_limit: Pacing = NO_RATE_LIMIT
) -> DataFrame:
    """Return one row per example and scorer, with ``source``, ``value``, ``rationale`` and ``error``.

    If a scorer raises, its row holds a null value and the error message. Scorers listed in the
    optional ``scored`` column are skipped for that row. Only judges are rate limited.
    """
    if len({scorer.name for scorer in scorers}) < len(scorers):
        raise ValueError("Every scorer needs a name of its own.")

    @F.arrow_udf(from_arrow_type(_SCORES_TYPE))
    def grade(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        limiter = rate_limit.throttle()
        for batch in batches:
            yield pa.array(
                [_grade_row(row, scorers, limiter) for row in batch.to_pylist()],
                _SCORES_TYPE,
            )

    input_cols = [
        name for name in (*Example._fields, "scored") if name in dataset.columns
    ]
    passthrough_cols = [name for name in dataset.columns if name not in input_cols]
    examples = rate_limit.spread(dataset).withColumn(
        "example", prevent_inlining(F.struct(*input_cols))
    )
    graded = examples.withColumn("scores", grade.asNondeterministic()("example"))
    return graded.select(*passthrough_cols, F.inline("scores"))


def scores_to_annotations(scores: DataFrame, run_id: str) -> DataFrame:
    """Convert scores to trace annotations, with a deterministic id per run, request and scorer.

    An annotation's timestamp is never earlier than its request's, even with clock skew.
    """
    natural_key = F.to_json(F.array(F.lit(run_id), *SPAN_KEY, "scorer"))
    return scores.select(
        *alias_columns(
            annotation_id=F.substring(F.sha2(natural_key, 256), 1, 32),
            run_id=F.lit(run_id),
        ),
        "experiment_id",
        *SPAN_KEY,
        *_SCORES_TYPE.value_type.names,
        F.greatest(F.current_timestamp(), "started_at").alias("time"),
    )


def _grade_row(
    row: dict, scorers: Sequence[Scorer], limiter: RateLimiter
) -> list[tuple]:
    already_scored = row.pop("scored", None) or ()
    example = Example(**row)
    return [
        _grade(scorer, example, limiter)
        for scorer in scorers
        if scorer.name not in already_scored
    ]


def _grade(scorer: Scorer, example: Example, limiter: RateLimiter) -> tuple:
    if scorer.source == JUDGE:
        limiter.wait()
    try:
        result = scorer.grade(example)
        value, rationale = result if isinstance(result, tuple) else Score(result)
        sanitized_rationale = (
            None if rationale is None else sanitize_surrogates(str(rationale))
        )
        return scorer.name, scorer.source, float(value), sanitized_rationale, None
    except Exception as error:
        return (
            scorer.name,
            scorer.source,
            None,
            None,
            sanitize_surrogates(f"{type(error).__name__}: {error}"),
        )
