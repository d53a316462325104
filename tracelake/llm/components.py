"""Distributed connected components using randomised contraction.

Each iteration merges every node into the lowest-hashed node among itself and its neighbours, using a new
seed. A constant fraction of the nodes remains on average, so the iteration count is logarithmic even for
long chains (Bögeholz, Brand and Todor, "In-database connected component analysis", 2020).
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tracelake.operators.keyed import broadcast_if_fits, join_skewed
from tracelake.session import Materializer


def connected_components(
    input_edges: DataFrame, materialize: Materializer
) -> DataFrame:
    """Return ``node`` and ``component`` for the endpoints of all edges ``a``, ``b``, ignoring self-loops.

    Each component is identified by one of its nodes.
    """
    leader_maps: list[DataFrame] = []
    edges = materialize(_normalize_edges(input_edges))
    while not edges.isEmpty():
        leader_maps.append(materialize(_select_leaders(edges, seed=len(leader_maps))))
        leaders = broadcast_if_fits(leader_maps[-1])
        edges = materialize(
            _normalize_edges(
                _relabel_nodes(_relabel_nodes(edges, "a", leaders), "b", leaders)
            )
        )
    labels = leader_maps.pop() if leader_maps else edges.toDF("node", "component")
    for leader_map in reversed(leader_maps):
        labels = materialize(
            _relabel_nodes(leader_map, "component", broadcast_if_fits(labels)).select(
                "node", "component"
            )
        )
    return labels


def _normalize_edges(edges: DataFrame) -> DataFrame:
    ordered = edges.select(
        F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")
    )
    return ordered.filter(F.col("a") != F.col("b")).distinct()


def _select_leaders(edges: DataFrame, seed: int) -> DataFrame:
    a_has_lower_hash = F.xxhash64(F.lit(seed), "a") < F.xxhash64(F.lit(seed), "b")
    edge_leader = (
        F.when(a_has_lower_hash, F.col("a")).otherwise(F.col("b")).alias("winner")
    )
    candidates = edges.select(edge_leader, F.explode(F.array("a", "b")).alias("node"))
    leader = F.min_by("winner", F.xxhash64(F.lit(seed), "winner"))
    return candidates.groupBy("node").agg(leader.alias("component"))


def _relabel_nodes(df: DataFrame, column: str, labels: DataFrame) -> DataFrame:
    joined = join_skewed(df, labels.toDF(column, "label"), [column], "left")
    return joined.withColumn(column, F.coalesce("label", column)).drop("label")
