"""Tests comparing keyword and vector retrieval with brute-force search."""

from random import Random

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.builders import make_df, make_passage, question
from tests.comparison import assert_rows, collect_sorted_rows
from tracelake import schemas
from tracelake.functions.vectors import EMBEDDING_SIZE, is_valid_embedding
from tracelake.operators import retrieval, vector_search
from tracelake.operators.substring_search import find_first_matches
from tracelake.sources.inputs import Inputs


def run_retriever(spark, retriever, questions, passages, **options):
    input_dfs = make_df(spark, schemas.QUESTIONS, questions), make_df(
        spark, schemas.PASSAGES, passages
    )
    return retriever(*input_dfs, **options)


def test_keywords_match_as_substrings_in_insertion_order(spark):
    passages = [
        make_passage(3, "Red grapes", passage_id="Gamma"),
        make_passage(1, "Red apples", passage_id="alpha"),
        make_passage(2, "Green pears", passage_id="beta"),
        make_passage(0, "red elsewhere", kb_id=2),
    ]
    expected = {
        "RED": ["alpha", "Gamma"],
        "e": ["alpha", "beta"],
        "grapes red green": ["alpha", "beta"],
        "bet": ["beta"],
        "gamma": ["fallback"],
        "pears?": ["fallback"],
        "applesalpha": ["fallback"],
        " \xa0": ["fallback"],
    }
    hits_df = run_retriever(
        spark,
        retrieval.keyword_retrieve,
        [question(*q) for q in enumerate(expected)],
        passages,
    )
    assert_rows(
        hits_df.drop("text"),
        [
            (n, *hit)
            for n, ids in enumerate(expected.values())
            for hit in enumerate(ids, 1)
        ],
    )


@pytest.mark.parametrize("k", [1, 3])
def test_keywords_match_for_any_token_and_word_length(spark, k):
    rng = Random(k)
    words = [
        "".join(rng.choices("ab🤔", k=rng.choice([3, 12, 13, 40, 600])))
        for _ in range(60)
    ]
    texts = [" ".join(rng.choices(words, k=3)) for _ in range(80)]

    def generate_token():
        word = rng.choice(words)
        length = rng.choice([7, 11, 12, 13, 14, 30, 500])
        start = rng.randrange(max(1, len(word) - length + 1))
        return word[start : start + length - 1] + rng.choice("ab🤔")

    queries = [f"{generate_token()} {generate_token()}" for _ in range(200)]
    expected = []
    for question_id, query in enumerate(queries):
        matches = [
            f"P{pos}"
            for pos in range(len(texts))
            if any(map(texts[pos].count, query.split()))
        ]
        expected += [
            (question_id, *hit) for hit in enumerate(matches[:k] or ["fallback"], 1)
        ]
    questions = [question(*q) for q in enumerate(queries)]
    passages = [make_passage(*p) for p in enumerate(texts)]
    assert_rows(
        run_retriever(spark, retrieval.keyword_retrieve, questions, passages, k=k).drop(
            "text"
        ),
        expected,
    )


def test_substring_search_matches_brute_force_across_multiple_tiles(spark):
    rng = Random(0)
    texts = [
        " ".join("".join(rng.choices("abc", k=6)) for _ in range(3)) for _ in range(100)
    ]
    tokens = {"".join(rng.choices("abc", k=rng.randint(1, 6))) for _ in range(100)}
    tokens_df = make_df(
        spark,
        "kb_id bigint, token string",
        [{"kb_id": 1, "token": token} for token in tokens],
    )
    passages_df = make_df(
        spark, schemas.PASSAGES, [make_passage(*p) for p in enumerate(texts)]
    )
    expected = [
        (1, token, [pos for pos, text in enumerate(texts) if token in text][:2])
        for token in tokens
    ]
    assert_rows(
        find_first_matches(tokens_df, passages_df, 2, tile_side=20),
        [row for row in expected if row[2]],
    )


def normalize_vectors(vectors):
    vectors = vectors.astype(np.float64)
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def make_vectors_df(spark, id_column, vectors):
    rows = [
        {"key": 1, id_column: i, "vector": vector} for i, vector in enumerate(vectors)
    ]
    return make_df(spark, f"key int, {id_column} bigint, vector array<float>", rows)


@pytest.mark.parametrize("tile_side", [2, 25, 1_000])
def test_nearest_is_exact_for_any_tile_size_and_breaks_ties_by_item_id(
    spark, tile_side
):
    rng = np.random.default_rng(0)
    queries, base_vectors = rng.normal(size=(2, 20, 8)).astype(np.float32)
    items = np.concatenate([base_vectors, 4 * base_vectors[:10], base_vectors[:5]])
    similarities = normalize_vectors(queries) @ normalize_vectors(items).T
    top_items = np.argsort(-similarities.round(9), axis=1, kind="stable")[
        :, :3
    ].tolist()
    result_df = vector_search.nearest(
        make_vectors_df(spark, "query", queries),
        make_vectors_df(spark, "item", items),
        "key",
        3,
        tile_side,
    )
    ranked = [
        (q, item, rank) for q in range(20) for rank, item in enumerate(top_items[q], 1)
    ]
    assert_rows(
        result_df,
        [(q, item, float(similarities[q, item]), rank) for q, item, rank in ranked],
    )


def test_nearest_ranks_in_double_precision_rounded_to_nine_decimals(spark):
    items = np.array(
        [[1, 3e-4], [1, 2e-4], [1, 2e-5], [1, 1e-5], [1, 1e-4]], np.float32
    )
    queries_df = make_vectors_df(spark, "query", np.array([[1, 0]], np.float32))
    result_df = vector_search.nearest(
        queries_df, make_vectors_df(spark, "item", items), "key", 3
    )
    assert_rows(result_df.select("rank", "item"), [(1, 2), (2, 3), (3, 4)])


@pytest.mark.parametrize("theme_strength", [0.0, 1.5], ids=["no structure", "themes"])
def test_index_meets_recall_target_on_clustered_and_unclustered_data(
    spark, theme_strength
):
    rng = np.random.default_rng(1)
    centroids = theme_strength * rng.normal(size=(12, 32))
    query_vectors, passage_vectors = (
        (rng.choice(centroids, count) + rng.normal(size=(count, 32))).astype(np.float32)
        for count in (1_000, 3_000)
    )
    questions = [
        question(n, embedding=vector) for n, vector in enumerate(query_vectors)
    ]
    passages = [
        make_passage(n, embedding=vector) for n, vector in enumerate(passage_vectors)
    ]
    questions += [
        question(-1, kb_id=2, embedding=query_vectors[0]),
        question(-2, embedding=[0.0] * 32),
    ]
    passages += [make_passage(-1, kb_id=2, embedding=-query_vectors[0])]

    hits_df = run_retriever(
        spark, retrieval.vector_retrieve_approx, questions, passages
    )
    small_kb_hit, zero_vector_hit, *indexed_hits = collect_sorted_rows(
        hits_df.drop("text")
    )

    assert small_kb_hit == (-1, 1, "P-1", pytest.approx(-1))
    assert zero_vector_hit == (-2, 1, "fallback", None)
    assert (
        len({(row[0], row[2]) for row in indexed_hits})
        == len(indexed_hits)
        == 2 * len(query_vectors)
    )
    similarities = (
        normalize_vectors(query_vectors) @ normalize_vectors(passage_vectors).T
    )
    second_best = np.sort(similarities, axis=1)[:, -2]
    assert all(
        score == pytest.approx(similarities[q, int(hit_id[1:])])
        for q, _, hit_id, score in indexed_hits
    )
    recall = np.mean(
        [score >= second_best[q] - 1e-9 for q, _, _, score in indexed_hits]
    )
    assert 0.92 <= recall < 1


def test_index_compares_fewer_pairs_than_exact_search(spark, data_root):
    def select_valid_vectors(df, alias, id_column):
        valid_df = df.filter(is_valid_embedding(F.col("embedding"), EMBEDDING_SIZE))
        return valid_df.select(
            "kb_id", F.col(id_column).alias(alias), F.col("embedding").alias("vector")
        )

    def count_pairs(left_df, right_df, join_key="kb_id"):
        return (
            left_df.select(join_key).join(right_df.select(join_key), join_key).count()
        )

    inputs = Inputs(spark, str(data_root / "sf0.1"))
    queries_df = select_valid_vectors(inputs.questions, "query", "question_id")
    items_df = select_valid_vectors(inputs.passages, "item", "pos")
    index = vector_search.CellIndex.build(items_df, "kb_id", EMBEDDING_SIZE)
    probes_df = index.visits(queries_df, k=2, recall=0.96)
    calibration_pairs = count_pairs(index.calibration_sample(queries_df), items_df)
    search_pairs = count_pairs(queries_df, index.centres) + count_pairs(
        probes_df, index.members, "cell"
    )
    assert calibration_pairs + search_pairs < count_pairs(queries_df, items_df)

    approx_hits = vector_search.nearest(probes_df, index.members, "cell", 2).collect()
    exact_df = vector_search.nearest(queries_df, items_df, "kb_id", 2).orderBy("rank")
    second_best = {row.query: row.similarity for row in exact_df.collect()}
    assert (
        np.mean(
            [row.similarity >= second_best[row.query] - 1e-6 for row in approx_hits]
        )
        >= 0.9
    )
