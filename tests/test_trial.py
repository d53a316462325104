"""Tests that a release trial scans its spans once for all verdicts. Questions and passages are synthetic."""

from dataclasses import replace

from tests.builders import make_df, make_passage, question
from tests.comparison import assert_rows
from tests.metering import count_rows_read
from tracelake import schemas
from tracelake.models.scorers import Scorer
from tracelake.plans.evaluation import RETRIEVER_TRIAL


def run(spark, tables, questions, trial=RETRIEVER_TRIAL):
    passages = make_df(
        spark,
        schemas.PASSAGES,
        [make_passage(1, "Pay invoices weekly.", topic="bills")],
    )
    price = {"model": trial.model.name, "input_micros": 1, "output_micros": 10}
    prices = make_df(spark, schemas.MODEL_REGISTRY, [price])
    return trial.run(
        make_df(spark, schemas.QUESTIONS, questions), passages, prices, tables
    )


def test_judging_pricing_and_gating_share_one_scan(spark, tables):
    questions = [
        question(number, "Which invoices?", topic="bills") for number in range(10)
    ]
    read_budget = {
        "search for earlier answers": 30,
        "three reports": 3 * 60,
        "verdicts": 60,
        "scores": 2 * 20,
    }
    assert (
        0
        < count_rows_read(spark, lambda: run(spark, tables, questions).collect())
        <= sum(read_budget.values())
    )


def test_scorers_get_full_examples_with_edge_case_questions_and_rerun_is_idempotent(
    spark, tables
):
    echo_scorer = Scorer(
        "shown",
        lambda example: (1, f"{example.inputs}|{example.outputs}|{example.context}"),
    )
    scorers = [*RETRIEVER_TRIAL.scorers, echo_scorer]
    trial = replace(
        RETRIEVER_TRIAL, versions=RETRIEVER_TRIAL.versions[1:], scorers=scorers
    )
    edge_cases = [question(2, ""), question(2, ""), question(3, "x" * 501)]
    questions = [question(1, "Which invoices?", topic="bills"), *edge_cases]

    assert_rows(run(spark, tables, [], trial), [])
    row_counts = set()
    for _ in range(2):
        assert_rows(
            run(spark, tables, questions, trial),
            [("e", "lookup", 3, 2, 7, 72, 1 / 3, True)],
        )
        row_counts.add((tables.spans.read().count(), tables.annotations.read().count()))
    assert len(row_counts) == 1
    has_full_example = (
        "rationale LIKE '%Which invoices?%|Pay invoices weekly.|- Pay invoices weekly.'"
    )
    assert tables.annotations.read().filter(has_full_example).count() == 1
