"""Passage retrievers and retrieval reports.

A retriever takes questions and the passages of their knowledge bases. It returns ``question_id``,
``rank``, ``passage_id`` and ``text``: up to ``k`` rows per question, or one fallback row if no
passage matches.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tracelake.conventions import FALLBACK_ID, FALLBACK_TEXT, OUTPUTS, RETRIEVER
from tracelake.functions.payloads import retrieved_passages
from tracelake.functions.spans import attribute, has_type
from tracelake.functions.text import split_words
from tracelake.functions.values import alias_columns
from tracelake.functions.vectors import EMBEDDING_SIZE, is_valid_embedding
from tracelake.operators.keyed import join_skewed, top_per_key
from tracelake.operators.spans import SPAN_KEY
from tracelake.operators.substring_search import find_first_matches
from tracelake.operators.vector_search import CellIndex, nearest

Retriever = Callable[[DataFrame, DataFrame], DataFrame]

PASSAGES_PER_QUESTION = 2


def keyword_retrieve(
    questions: DataFrame, passages: DataFrame, k: int = PASSAGES_PER_QUESTION
) -> DataFrame:
    """Return the first ``k`` passages, in insertion order, that contain any token of the question.

    Tokens are matched as substrings of the lower-cased text or of the passage id in its original
    case. There is no relevance score.
    """
    hits = _find_keyword_positions(questions, passages, k).select(
        "question_id", F.posexplode_outer("positions").alias("index", "pos")
    )
    return _join_passages(hits.withColumn("rank", F.col("index") + 1), passages)


def lookup_retrieve(
    questions: DataFrame,
    passages: DataFrame,
    k: int = PASSAGES_PER_QUESTION,
    on: Sequence[str] = ("kb_id", "topic"),
) -> DataFrame:
    """Return the first ``k`` passages, in insertion order, that match the question's join keys ``on``."""
    top_passages = top_per_key(
        passages.select(*on, "pos", "passage_id", "text"), on, ["pos"], k
    )
    return _fill_fallback_passage(
        join_skewed(questions.select("question_id", *on), top_passages, on, "left")
    )


def vector_retrieve(
    questions: DataFrame,
    passages: DataFrame,
    k: int = PASSAGES_PER_QUESTION,
    size: int = EMBEDDING_SIZE,
) -> DataFrame:
    """Return each question's ``k`` nearest passages by embedding, with their ``similarity``."""
    neighbours = nearest(*_prepare_embeddings(questions, passages, size), "kb_id", k)
    return _neighbours_as_hits(neighbours, questions, passages)


def vector_retrieve_approx(
    questions: DataFrame,
    passages: DataFrame,
    k: int = PASSAGES_PER_QUESTION,
    size: int = EMBEDDING_SIZE,
    recall: float = 0.96,
) -> DataFrame:
    """Approximate ``vector_retrieve`` using a nearest-neighbour index with a target ``recall``."""
    queries, items = _prepare_embeddings(questions, passages, size)
    neighbours = CellIndex.build(items, "kb_id", size).nearest(queries, k, recall)
    return _neighbours_as_hits(neighbours, questions, passages)


def compare_retrievers(
    questions: DataFrame, passages: DataFrame, size: int = EMBEDDING_SIZE
) -> DataFrame:
    """Report how often keyword search returns the top vector search result, per knowledge base."""
    top_hits = nearest(*_prepare_embeddings(questions, passages, size), "kb_id", 1)
    compared = F.count("item")
    agreed = F.count_if(F.array_contains("positions", F.col("item")))
    return (
        _find_keyword_positions(questions, passages, PASSAGES_PER_QUESTION)
        .join(top_hits.withColumnRenamed("query", "question_id"), "question_id", "left")
        .groupBy("kb_id")
        .agg(
            *alias_columns(
                questions=F.count("*"),
                keyword_misses=F.count_if(F.size("positions") == 0),
            ),
            *alias_columns(
                compared=compared,
                agreed=agreed,
                agreement=F.try_divide(agreed, compared),
            ),
        )
    )


def passage_usage(passages: DataFrame, spans: DataFrame) -> DataFrame:
    """Count production retrievals per passage, including passages that were never retrieved."""
    retrieved_ids = retrieved_passages(attribute(OUTPUTS))["id"]
    usage = (
        spans.filter(has_type(RETRIEVER))
        .select(
            *SPAN_KEY, "time", F.posexplode(retrieved_ids).alias("place", "passage_id")
        )
        .groupBy(*SPAN_KEY, "time", "passage_id")
        .agg(F.min("place").alias("place"))
        .groupBy("passage_id")
        .agg(
            F.count("*").alias("retrievals"),
            F.count_if(F.col("place") == 0).alias("first_place"),
            F.count_distinct("trace_id").alias("traces"),
            F.max("time").alias("last_retrieved_at"),
        )
    )
    passage_ids = passages.select("passage_id").distinct()
    return passage_ids.join(usage, "passage_id", "left").fillna(
        0, ["retrievals", "first_place", "traces"]
    )


def _find_keyword_positions(
    questions: DataFrame, passages: DataFrame, k: int
) -> DataFrame:
    """Return the positions of the first ``k`` matching passages for each question.

    These are always among the first ``k`` matches of its tokens, so only those need to be merged.
    """
    words = F.array_distinct(split_words(F.lower("question")))
    tokens = questions.select(
        "question_id", "kb_id", F.explode_outer(words).alias("token")
    )
    searchable = passages.withColumn(
        "text", F.concat_ws(" ", F.lower("text"), "passage_id")
    )
    token_matches = find_first_matches(
        tokens.select("kb_id", "token").distinct(), searchable, k
    )
    positions = F.sort_array(F.array_distinct(F.flatten(F.collect_list("positions"))))
    return (
        join_skewed(tokens, token_matches, ["kb_id", "token"], "left")
        .groupBy("question_id", "kb_id")
        .agg(F.slice(positions, 1, k).alias("positions"))
    )


def _prepare_embeddings(
    questions: DataFrame, passages: DataFrame, size: int
) -> tuple[DataFrame, DataFrame]:
    vector = F.col("embedding")
    is_valid = is_valid_embedding(vector, size)
    return (
        questions.filter(is_valid).select(
            "kb_id", *alias_columns(query=F.col("question_id"), vector=vector)
        ),
        passages.filter(is_valid).select(
            "kb_id", *alias_columns(item=F.col("pos"), vector=vector)
        ),
    )


def _neighbours_as_hits(
    neighbours: DataFrame, questions: DataFrame, passages: DataFrame
) -> DataFrame:
    hits = neighbours.withColumnsRenamed({"query": "question_id", "item": "pos"})
    question_hits = questions.select("question_id").join(hits, "question_id", "left")
    return _join_passages(question_hits, passages, "similarity")


def _join_passages(hits: DataFrame, passages: DataFrame, *extra_cols: str) -> DataFrame:
    texts = passages.select("pos", "passage_id", "text")
    return _fill_fallback_passage(
        join_skewed(hits, texts, ["pos"], "left"), *extra_cols
    )


def _fill_fallback_passage(hits: DataFrame, *extra_cols: str) -> DataFrame:
    return hits.select("question_id", "rank", "passage_id", "text", *extra_cols).fillna(
        {"rank": 1, "passage_id": FALLBACK_ID, "text": FALLBACK_TEXT}
    )
