"""Nearest neighbour search by cosine similarity, either exact or through an inverted file (IVF) index.

Queries have the columns ``query`` and ``vector``; items have ``item`` and ``vector``. Both ids are
unique bigints, and a query is only compared with the items that share its key.
"""

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tracelake.functions.values import alias_columns
from tracelake.functions.vectors import is_valid_embedding, mean_vector, unit_vector
from tracelake.operators.keyed import join_skewed, top_per_key
from tracelake.operators.tiles import search_in_tiles
from tracelake.session import checkpoint

# Similarities are rounded to this many decimals for ranking. Ties are broken by the smaller item id.
TIE_DECIMALS = 9
# A task compares about this many queries with this many items at a time.
TILE_SIZE = 8_192
# Scores computed per batch within a tile, sized to fit in the CPU cache.
SCORES_PER_BATCH = 1 << 19

# Largest k for which top-k selection uses repeated argmax. Above this, sorting is faster.
MAX_PICKS = 32

# Fraction and maximum number of queries sampled per key to measure the recall of the index.
CALIBRATION_SHARE, CALIBRATION_QUERIES = 0.1, 400
# Probe enough cells to cover about this many items, as a small sample may underestimate the probe count.
MIN_CANDIDATES = 48

_TOP_K_SCHEMA = pa.schema(
    {
        "query": pa.int64(),
        "item": pa.int64(),
        "similarity": pa.float64(),
        "score": pa.float64(),
    }
)


def nearest(
    queries: DataFrame, items: DataFrame, key: str, k: int, tile_size: int = TILE_SIZE
) -> DataFrame:
    """Return each query's ``k`` most similar items as ``query``, ``item``, ``similarity`` and ``rank``.

    The query-item pairs for each key are split into tiles of bounded size. Each tile is scored by
    matrix multiplication and emits only its top ``k`` items per query.
    """
    query_vectors = queries.select(key, "query", "vector")
    item_vectors = items.select(key, "item", "vector")
    candidates = search_in_tiles(
        query_vectors,
        item_vectors,
        key,
        tile_size,
        partial(_top_k_in_tile, k=k),
        _TOP_K_SCHEMA,
    )
    return top_per_key(candidates, ["query"], [F.desc("score"), "item"], k).drop(
        "score"
    )


@dataclass(frozen=True)
class CellIndex:
    """IVF index that clusters each key's n items into about sqrt(n) cells. Queries probe only the closest.

    Attributes:
        centres: the centroids of the non-empty cells, in the item schema.
        members: all items, each with its assigned ``cell``.
    """

    key: str
    centres: DataFrame
    members: DataFrame

    @classmethod
    def build(cls, items: DataFrame, key: str, dim: int) -> "CellIndex":
        """Build the index by seeding centroids from a hash-based sample and running one k-means iteration."""

        def assign_cells(centroids: DataFrame) -> DataFrame:
            closest = nearest(
                items.withColumnRenamed("item", "query"), centroids, key, 1
            )
            return items.join(
                closest.select(*alias_columns(item=F.col("query"), cell=F.col("item"))),
                "item",
            )

        counts = items.groupBy(key).agg(
            *alias_columns(count=F.count("*"), first=F.min("item"))
        )
        is_seed = (
            F.pmod(_deterministic_random("item"), F.ceil(F.sqrt("count"))) == 0
        ) | (F.col("item") == F.col("first"))
        seeds = join_skewed(items, counts, [key]).filter(is_seed)
        means = (
            assign_cells(seeds)
            .withColumn("vector", unit_vector(F.col("vector")))
            .groupBy(key, "cell")
            .agg(
                *alias_columns(
                    mean=mean_vector("vector", dim), example=F.min_by("vector", "item")
                )
            )
        )
        # If the vectors cancel out, the mean has no direction, so fall back to a member vector.
        centroid = F.when(
            is_valid_embedding(F.col("mean"), dim), F.col("mean")
        ).otherwise(F.col("example"))
        centroids = checkpoint(means).select(
            key, *alias_columns(item=F.col("cell"), vector=centroid)
        )
        members = checkpoint(
            assign_cells(centroids).select(key, "cell", "item", "vector")
        )
        non_empty_cells = members.select(F.col("cell").alias("item")).distinct()
        return cls(
            key,
            checkpoint(centroids.join(non_empty_cells, "item", "left_semi")),
            members,
        )

    def nearest(self, queries: DataFrame, k: int, recall: float) -> DataFrame:
        """Approximate the module-level ``nearest``, targeting the given ``recall``."""
        return nearest(self.visits(queries, k, recall), self.members, "cell", k)

    def visits(self, queries: DataFrame, k: int, recall: float) -> DataFrame:
        """Return one row per query and ``cell`` to probe."""
        probe_counts = checkpoint(self._probes(queries, k, recall))
        max_probes = probe_counts.agg(F.max("probes")).first()[0] or 1
        return checkpoint(
            nearest(queries, self.centres, self.key, max_probes)
            .join(join_skewed(queries, probe_counts, [self.key]), "query")
            .filter(F.col("rank") <= F.col("probes"))
            .select(F.col("item").alias("cell"), "query", "vector")
        )

    def calibration_sample(self, queries: DataFrame) -> DataFrame:
        """Sample the queries used to calibrate recall against exact search, at least one per key."""
        quotas = queries.groupBy(self.key).agg(
            F.ceil(F.count("*") * CALIBRATION_SHARE).alias("quota")
        )
        sampled = top_per_key(
            queries,
            [self.key],
            [_deterministic_random("query"), "query"],
            CALIBRATION_QUERIES,
        )
        return (
            sampled.join(quotas, self.key)
            .filter(F.col("rank") <= F.col("quota"))
            .select(queries.columns)
        )

    def _probes(self, queries: DataFrame, k: int, recall: float) -> DataFrame:
        """Estimate, per key, how many cells a query must probe to reach the target ``recall``.

        Keys with similar cell counts pool their samples; a key with a full sample is calibrated alone.
        """
        key = self.key
        sample = checkpoint(self.calibration_sample(queries))
        key_stats = self.members.groupBy(key).agg(
            *alias_columns(items=F.count("*"), cells=F.count_distinct("cell"))
        )
        pool_key = F.struct(
            F.floor(F.log2("cells")),
            F.when(F.col("count") == CALIBRATION_QUERIES, F.col(key)),
        )
        key_stats = checkpoint(
            key_stats.join(sample.groupBy(key).count(), key).withColumn(
                "pool", pool_key
            )
        )
        max_cells = key_stats.agg(F.max("cells")).first()[0] or 1
        neighbour_cells = (
            nearest(sample, self.members, key, k)
            .join(self.members, "item")
            .select(key, "query", "cell")
        )
        probe_order = nearest(sample, self.centres, key, max_cells).withColumnRenamed(
            "item", "cell"
        )
        measured_probes = (
            neighbour_cells.join(probe_order, ["query", "cell"])
            .join(key_stats, key)
            .groupBy("pool")
            .agg(F.percentile_approx("rank", recall).alias("measured"))
        )
        probes = F.greatest(
            "measured",
            F.lit(k),
            F.ceil(MIN_CANDIDATES * F.col("cells") / F.col("items")),
        )
        return join_skewed(key_stats, measured_probes, ["pool"]).select(
            key, F.least(probes, "cells").alias("probes")
        )


def _deterministic_random(id_column: str) -> Column:
    """Return a deterministic pseudorandom number, independent of the hash that assigns rows to tiles."""
    return F.xxhash64(id_column, F.lit("draw"))


def _top_k_in_tile(queries: pa.Table, items: pa.Table, k: int) -> pa.Table:
    items = items.sort_by("item")
    query_vectors = _normalize_vectors(queries)
    item_vectors = _normalize_vectors(items)
    k = min(k, len(item_vectors))

    # Score in float32 for speed, then rescore in float64 where ranks k and k + 1 are nearly tied.
    top_indices, approx_scores = _top_k_dot_products(
        query_vectors.astype(np.float32), item_vectors.astype(np.float32), k + 1
    )
    is_near_tie = (
        approx_scores[:, k - 1] - approx_scores[:, k]
        < 4 * query_vectors.shape[1] * np.finfo(np.float32).eps
    )
    top_indices = top_indices[:, :k]
    top_indices[is_near_tie], _ = _top_k_dot_products(
        query_vectors[is_near_tie], item_vectors, k, TIE_DECIMALS
    )

    similarity = np.column_stack(
        [
            (query_vectors * item_vectors[indices]).sum(axis=1)
            for indices in top_indices.T
        ]
    ).ravel()
    pairs = [
        np.repeat(queries["query"].to_numpy(), k),
        items["item"].to_numpy()[top_indices.ravel()],
    ]
    return pa.table(
        [*pairs, similarity, similarity.round(TIE_DECIMALS)], schema=_TOP_K_SCHEMA
    )


def _top_k_dot_products(
    query_vectors: np.ndarray,
    item_vectors: np.ndarray,
    k: int,
    decimals: int | None = None,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the item indices and values of the ``k`` largest dot products for each query vector."""
    top_indices = np.empty((len(query_vectors), k), np.int64)
    top_scores = np.empty((len(query_vectors), k))
    items_transposed = np.ascontiguousarray(item_vectors.T)
    batch_size = max(16, SCORES_PER_BATCH // len(item_vectors))
    buffer = np.empty((batch_size, len(item_vectors)), item_vectors.dtype)
    for start in range(0, len(query_vectors), batch_size):
        batch = slice(start, start + batch_size)
        rows = np.arange(len(query_vectors[batch]))
        products = np.matmul(
            query_vectors[batch], items_transposed, out=buffer[: len(rows)]
        )
        if decimals:
            products.round(decimals, out=products)
        if k > MAX_PICKS:
            padded = np.pad(products, [(0, 0), (0, 1)], constant_values=-np.inf)
            top_indices[batch] = np.argsort(-padded, axis=1, kind="stable")[:, :k]
            top_scores[batch] = np.take_along_axis(padded, top_indices[batch], axis=1)
            continue
        for rank in range(k):
            max_indices = products.argmax(axis=1)
            top_indices[batch, rank], top_scores[batch, rank] = (
                max_indices,
                products[rows, max_indices],
            )
            products[rows, max_indices] = -np.inf
    return top_indices, top_scores


def _normalize_vectors(table: pa.Table) -> np.ndarray:
    values = table["vector"].combine_chunks().flatten().to_numpy()
    vectors = values.reshape(table.num_rows, -1).astype(np.float64)
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
