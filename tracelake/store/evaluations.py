"""Record assessments and evaluation runs."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tracelake.functions.times import utc_date
from tracelake.models.pacing import NO_RATE_LIMIT, Pacing
from tracelake.models.scorers import Scorer
from tracelake.operators.assessments import run_metrics
from tracelake.operators.keyed import broadcast_if_small, join_skewed
from tracelake.operators.scoring import scores_to_annotations, score
from tracelake.operators.spans import SPAN_KEY
from tracelake.session import checkpoint, run_concurrently
from tracelake.store.layouts import DAY, HELD_ANNOTATIONS
from tracelake.store.maintenance import exclude_erased
from tracelake.store.tables import Appendable, Table
from tracelake.store.trace_store import TableSet


def log_assessments(assessments: DataFrame, spans: DataFrame, tables: TableSet) -> None:
    """Append new assessments as trace annotations, deduplicated by ``annotation_id``.

    Assessments with no matching experiment and trace in ``spans`` go to the held annotations table.
    Each later call retries them and removes those whose spans have since arrived.
    """
    join_keys = ["experiment_id", "trace_id"]
    held_table = tables.held_annotations
    assessments = exclude_erased(assessments, tables)
    if held_table_existed := held_table.exists():
        held_table.recover()
        assessments = assessments.unionByName(
            held_table.read().select(*HELD_ANNOTATIONS.columns),
            allowMissingColumns=True,
        )
    known_traces = spans.select(*join_keys, F.lit(True).alias("known")).distinct()
    joined_df = checkpoint(
        join_skewed(
            assessments.dropDuplicates(["annotation_id"]),
            known_traces,
            join_keys,
            "left",
        )
    )

    def append_where(table: Appendable, condition: str) -> None:
        table.append_new(
            joined_df.filter(condition).drop("known"), ["annotation_id"], within_days=0
        )

    jobs = [
        lambda: append_where(tables.annotations, "known"),
        lambda: append_where(held_table, "known IS NULL"),
    ]
    run_concurrently(assessments.sparkSession, jobs)
    if held_table_existed:
        held_table.delete(joined_df.filter("known").select("annotation_id"))


def log_eval_runs(annotations: DataFrame, runs: Table) -> None:
    """Compute pass rates for each run in ``annotations`` and upsert them into ``runs``."""
    runs.upsert(run_metrics(annotations), ["experiment_id", "run_id"])


def log_scores(
    dataset: DataFrame,
    scorers: Sequence[Scorer],
    annotations: Appendable,
    run_id: str,
    pacing: Pacing = NO_RATE_LIMIT,
) -> None:
    """Compute the scores still missing from this run and append them as annotations."""
    if annotations.exists():
        annotations.recover()
        dataset = checkpoint(dataset)
        # An annotation never predates its request, so earlier partitions can be pruned.
        first_day = dataset.agg(F.min(utc_date("started_at"))).first()[0]
        existing_df = annotations.read().filter(
            (F.col("run_id") == run_id) & (F.col(DAY) >= first_day)
        )
        existing_df = join_skewed(
            existing_df,
            broadcast_if_small(dataset.select(*SPAN_KEY)),
            SPAN_KEY,
            "left_semi",
        )
        completed_scorers = existing_df.groupBy(*SPAN_KEY).agg(
            F.collect_set("scorer").alias("scored")
        )
        dataset = dataset.join(completed_scorers, list(SPAN_KEY), "left")
    append_scores(dataset, scorers, annotations, run_id, pacing)


def append_scores(
    dataset: DataFrame,
    scorers: Sequence[Scorer],
    annotations: Appendable,
    run_id: str,
    pacing: Pacing,
) -> None:
    """Append scores for examples known to be new. Unlike ``log_scores``, this does not read the table."""
    # Judge calls cost money. Checkpoint the scores so executor loss during the write does not repeat them.
    scores = checkpoint(scores_to_annotations(score(dataset, scorers, pacing), run_id))
    annotations.append(scores, by_day=True)


def evaluate(
    dataset: DataFrame,
    scorers: Sequence[Scorer],
    annotations: Appendable,
    runs: Table,
    run_id: str,
    pacing: Pacing = NO_RATE_LIMIT,
) -> DataFrame:
    """Score a dataset, write the scores and run metrics, and return the run's annotations.

    Calling it again with the same ``run_id`` resumes that run.
    """
    log_scores(dataset, scorers, annotations, run_id, pacing)
    scores = annotations.read().filter(F.col("run_id") == run_id)
    log_eval_runs(scores, runs)
    return scores
