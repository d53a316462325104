"""Cycle-safe traversals of span trees of any depth.

Spans must have a ``parent`` column that is null for roots. Both traversals use pointer doubling:
each iteration replaces a span's ancestor pointer with that ancestor's pointer, so depth d takes
about log2(d) iterations. Ordinary traces run all iterations within one task; oversized traces use
a join per iteration.
"""

from collections.abc import Callable, Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tracelake.functions.values import alias_columns
from tracelake.operators.by_trace import SplitTraces, join_in_trace
from tracelake.operators.keyed import union_all
from tracelake.operators.spans import SPAN_KEY
from tracelake.session import checkpoint_as_table

PATH_SEPARATOR = " > "


def with_ancestry(traces: SplitTraces, label: str | None = None) -> DataFrame:
    """Add ``root_span_id`` and ``depth``, both null for spans not connected to a root.

    If a ``label`` column is given, also add ``parent_label`` and the ``path`` of labels from the
    root to the span. Null labels become empty strings in the path.
    """
    added_fields = ["root_span_id string", "depth int"]
    if label:
        added_fields += ["path string", "parent_label string"]
    compute_in_task = partial(
        _map_traces_in_partition,
        walk=partial(_compute_ancestry_in_task, label=label),
        added=added_fields,
    )
    return traces.then(
        compute_in_task, partial(_compute_ancestry_by_joins, label=label)
    ).rows()


def with_subtree_sums(traces: SplitTraces, measures: Sequence[str]) -> DataFrame:
    """Sum each bigint measure over every span's subtree, dropping spans not connected to a root."""
    sum_in_task = partial(
        _map_traces_in_partition,
        walk=partial(_sum_subtrees_in_task, measures=measures),
        added=[],
    )
    return traces.then(
        sum_in_task, partial(_sum_subtrees_by_joins, measures=measures)
    ).rows()


def _compute_ancestry_by_joins(nodes: DataFrame, label: str | None) -> DataFrame:
    resolved = _resolve_span_roots(
        nodes, F.coalesce(label, F.lit("")) if label else F.lit(None).cast("string")
    )
    if not label:
        return nodes.join(resolved.drop("path"), list(SPAN_KEY), "left")
    parents = nodes.select(
        "trace_id", *alias_columns(parent=F.col("span_id"), parent_label=F.col(label))
    )
    return join_in_trace(nodes, parents, "parent", "left").join(
        resolved, list(SPAN_KEY), "left"
    )


def _resolve_span_roots(nodes: DataFrame, label: Column) -> DataFrame:
    """Resolve root, depth and path for spans that reach a root, iterating only over pending spans."""
    is_root = F.isnull("parent")
    is_resolved = F.isnull("up")
    current = nodes.select(
        *SPAN_KEY,
        *alias_columns(
            up=F.col("parent"), root_span_id=F.when(is_root, F.col("span_id"))
        ),
        *alias_columns(depth=F.when(is_root, 0).otherwise(1), path=label),
    )
    resolved = current.limit(0)
    while True:
        resolved = resolved.unionByName(current.filter(is_resolved))
        pending = current.filter(~is_resolved)
        # Depths in a tree are contiguous, so if an iteration resolves no spans, only cycles and
        # their descendants remain.
        if not all(
            current.agg(F.count_if(is_resolved), F.count_if(~is_resolved)).first()
        ):
            return resolved.drop("up")
        ancestor = F.struct("up", "root_span_id", "depth", "path")
        ancestors = resolved.unionByName(pending).select(
            "trace_id", *alias_columns(up=F.col("span_id"), ancestor=ancestor)
        )
        current = checkpoint_as_table(
            join_in_trace(pending, ancestors, "up", "inner").select(
                *SPAN_KEY,
                "ancestor.up",
                "ancestor.root_span_id",
                (F.col("depth") + F.col("ancestor.depth")).alias("depth"),
                F.concat("ancestor.path", F.lit(PATH_SEPARATOR), "path").alias("path"),
            )
        )


def _sum_subtrees_by_joins(nodes: DataFrame, measures: Sequence[str]) -> DataFrame:
    """Sum subtrees with joins. After n iterations, a span covers 2^n levels and points 2^n levels up."""
    sums = [F.sum(name).alias(name) for name in measures]
    nodes = checkpoint_as_table(
        _compute_ancestry_by_joins(nodes, None)
        .dropna(subset="depth")
        .select(nodes.columns)
    )
    current = nodes.select(*SPAN_KEY, F.col("parent").alias("up"), *measures)
    partial_sums = []
    while True:
        # Spans with no ancestor at this distance stop propagating. Later contributions are added at the end.
        partial_sums.append(current.filter(F.isnull("up")))
        pending = current.filter(F.isnotnull("up"))
        if pending.isEmpty():
            break
        contributions = pending.select(
            "trace_id", F.col("up").alias("span_id"), *measures
        )
        pointers = pending.select(
            "trace_id", *alias_columns(up=F.col("span_id"), further=F.col("up"))
        )
        combined = union_all(
            [join_in_trace(pending, pointers, "up", "left"), contributions]
        )
        current = checkpoint_as_table(
            combined.groupBy(*SPAN_KEY).agg(F.max("further").alias("up"), *sums)
        )
    return nodes.drop(*measures).join(
        union_all(partial_sums).groupBy(*SPAN_KEY).agg(*sums), list(SPAN_KEY)
    )


def _map_traces_in_partition(
    nodes: DataFrame, walk: Callable[[pa.Table], pa.Table], added: Sequence[str]
) -> DataFrame:
    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for traces in _rebatch_by_trace(batches):
            yield from walk(traces).to_batches()

    schema = ", ".join([nodes.schema.toNullable().toDDL(), *added])
    return nodes.sortWithinPartitions("trace_id").mapInArrow(process_partition, schema)


def _rebatch_by_trace(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Regroup batches sorted by trace ID into tables that contain only complete traces."""
    buffered: list[pa.RecordBatch] = []
    for batch in batches:
        table = pa.Table.from_batches([*buffered, batch])
        last_trace_start = pc.index(table["trace_id"], table["trace_id"][-1]).as_py()
        buffered = table.slice(last_trace_start).to_batches()
        if last_trace_start:
            yield table.slice(0, last_trace_start)
    if buffered:
        yield pa.Table.from_batches(buffered)


def _resolve_ancestors(traces: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each row's parent index, root index and depth. A missing parent or root is -1."""
    trace_idx = pc.index_in(traces["trace_id"], traces["trace_id"].unique()).cast(
        pa.string()
    )
    span_key, parent_key = (
        pc.binary_join_element_wise(trace_idx, traces[name].cast(pa.string()), ":")
        for name in ("span_id", "parent")
    )
    parent_idx = (
        pc.index_in(parent_key, span_key.combine_chunks()).fill_null(-1).to_numpy()
    )

    ancestor_idx = np.where(parent_idx < 0, np.arange(len(parent_idx)), parent_idx)
    depth = (parent_idx >= 0).astype(np.int32)
    for _ in range(len(parent_idx).bit_length()):
        depth = depth + depth[ancestor_idx]
        ancestor_idx = ancestor_idx[ancestor_idx]
    reaches_root = traces["parent"].is_null().to_numpy()[ancestor_idx]
    return parent_idx, np.where(reaches_root, ancestor_idx, -1), depth


def _compute_ancestry_in_task(traces: pa.Table, label: str | None) -> pa.Table:
    parent_idx, root_idx, depth = _resolve_ancestors(traces)
    added_cols = {
        "root_span_id": traces["span_id"].take(pa.array(root_idx, mask=root_idx < 0)),
        "depth": pa.array(depth, mask=root_idx < 0),
    }
    if label:
        paths = _build_paths(
            traces[label].combine_chunks(), np.where(root_idx < 0, -1, parent_idx)
        )
        added_cols["path"] = paths.take(
            pa.array(np.arange(len(root_idx)), mask=root_idx < 0)
        )
        added_cols["parent_label"] = traces[label].take(
            pa.array(parent_idx, mask=parent_idx < 0)
        )
    return pa.table({**dict(zip(traces.column_names, traces.columns)), **added_cols})


def _build_paths(labels: pa.Array, ancestor_idx: np.ndarray) -> pa.Array:
    """Build label paths by pointer doubling, prepending the ancestor's path on each iteration."""
    paths = labels.fill_null("")
    separator = pa.scalar(PATH_SEPARATOR, labels.type)
    while (has_ancestor := ancestor_idx >= 0).any():
        ancestor_paths = paths.take(pa.array(ancestor_idx, mask=~has_ancestor))
        paths = pc.coalesce(
            pc.binary_join_element_wise(ancestor_paths, paths, separator), paths
        )
        ancestor_idx = np.where(has_ancestor, ancestor_idx[ancestor_idx], -1)
    return paths


def _sum_subtrees_in_task(traces: pa.Table, measures: Sequence[str]) -> pa.Table:
    parent_idx, root_idx, _ = _resolve_ancestors(traces)
    sums = np.column_stack([traces[name].to_numpy() for name in measures])
    ancestor_idx = np.where(root_idx < 0, -1, parent_idx)
    while (has_ancestor := ancestor_idx >= 0).any():
        np.add.at(sums, ancestor_idx[has_ancestor], sums[has_ancestor])
        ancestor_idx = np.where(has_ancestor, ancestor_idx[ancestor_idx], -1)
    columns = {
        **dict(zip(traces.column_names, traces.columns)),
        **dict(zip(measures, sums.T)),
    }
    return pa.table(columns).filter(root_idx >= 0)
