"""Substring search that avoids comparing every token with every passage.

Tokens contain no whitespace, so a token occurs in a passage if and only if it occurs in one of its
words. The search therefore matches each knowledge base's distinct tokens against an inverted index
of its distinct words. The index keeps only the first ``k`` passages per word, so a stop word costs
no more than a rare one. Each tile builds an Aho-Corasick automaton from its tokens and scans its
words in a single pass.
"""

from collections import defaultdict
from functools import partial

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tracelake.functions.text import split_words
from tracelake.operators.keyed import top_per_key
from tracelake.operators.tiles import search_in_tiles
from tracelake.session import ensure_min_partitions, checkpoint, run_concurrently

# Approximate number of rows per side (tokens and words) in each tile.
TILE_SIZE = 100_000

_MATCHES_SCHEMA = pa.schema(
    {"kb_id": pa.int64(), "token": pa.string(), "positions": pa.list_(pa.int64())}
)


def find_first_matches(
    tokens: DataFrame, passages: DataFrame, k: int, tile_side: int = TILE_SIZE
) -> DataFrame:
    """Return the first ``k`` matching passage ``positions`` for each token found in its knowledge base.

    Args:
        tokens: distinct ``kb_id`` and ``token`` pairs.
        passages: ``kb_id``, ``pos`` and the ``text`` to search.
    """
    exploded_words = F.explode(F.array_distinct(split_words("text"))).alias("item")
    postings = ensure_min_partitions(passages).select("kb_id", "pos", exploded_words)
    words = top_per_key(postings, ["kb_id", "item"], ["pos"], k).drop("rank")
    queries = tokens.select("kb_id", F.col("token").alias("query")).dropna()
    checkpoint_jobs = [partial(checkpoint, queries), partial(checkpoint, words)]
    queries, words = run_concurrently(tokens.sparkSession, checkpoint_jobs)
    matches = search_in_tiles(
        queries, words, "kb_id", tile_side, partial(_match_tokens, k=k), _MATCHES_SCHEMA
    )
    positions = F.sort_array(F.array_distinct(F.flatten(F.collect_list("positions"))))
    return matches.groupBy("kb_id", "token").agg(
        F.slice(positions, 1, k).alias("positions")
    )


def _match_tokens(tokens: pa.Table, words: pa.Table, k: int) -> pa.Table:
    automaton = ahocorasick.Automaton()
    for token in tokens["query"].to_pylist():
        automaton.add_word(token, token)
    automaton.make_automaton()
    words = words.sort_by("pos")
    matches = defaultdict(list)
    for word, pos in zip(words["item"].to_pylist(), words["pos"].to_pylist()):
        for _, token in automaton.iter(word):
            if len(positions := matches[token]) < k and pos not in positions:
                positions.append(pos)
    columns = [
        [tokens["kb_id"][0].as_py()] * len(matches),
        list(matches),
        list(matches.values()),
    ]
    return pa.table(columns, schema=_MATCHES_SCHEMA)
