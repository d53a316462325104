"""Per-trace operations that do not assume a trace fits in a single task.

Almost all traces are small. They are partitioned once by trace ID, so later aggregations and sorts
within a trace need no further shuffle. Oversized traces are processed separately, across tasks.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tracelake.functions.values import alias_columns
from tracelake.operators.keyed import broadcast_if_small, join_salted, join_skewed
from tracelake.operators.spans import SPAN_KEY
from tracelake.session import checkpoint

MAX_ROWS_IN_TASK = 10_000

Transform = Callable[[DataFrame], DataFrame]


@dataclass(frozen=True)
class SplitTraces:
    """Rows split into ordinary traces, partitioned by trace ID, and oversized traces, if any."""

    ordinary: DataFrame
    giant: DataFrame | None

    def then(
        self, transform: Transform, oversized_transform: Transform | None = None
    ) -> "SplitTraces":
        """Apply a per-trace transform, optionally using an equivalent one for oversized traces."""
        oversized = (
            None
            if self.giant is None
            else (oversized_transform or transform)(self.giant)
        )
        return SplitTraces(transform(self.ordinary), oversized)

    def rows(self) -> DataFrame:
        """Return the union of ordinary and oversized traces."""
        return (
            self.ordinary
            if self.giant is None
            else self.ordinary.unionByName(self.giant)
        )


def split_traces(
    spans: DataFrame, max_rows: int, /, *columns: str, **derived: Column
) -> SplitTraces:
    """Split spans by trace size and deduplicate, keeping the given columns and a ``copies`` count.

    A trace is oversized if it has more than ``max_rows`` rows before deduplication. Detecting this
    requires a scan of the trace IDs.
    """

    def project(df: DataFrame) -> DataFrame:
        return df.select(*SPAN_KEY, *columns, *alias_columns(**derived))

    def deduplicate(df: DataFrame) -> DataFrame:
        return df.groupBy(*df.columns).agg(F.count("*").alias("copies"))

    oversized = None
    oversized_ids = (
        spans.groupBy("trace_id")
        .count()
        .filter(F.col("count") > max_rows)
        .drop("count")
    )
    if not oversized_ids.isEmpty():
        oversized_ids = broadcast_if_small(oversized_ids)
        oversized_spans = join_skewed(spans, oversized_ids, ["trace_id"], "left_semi")
        oversized = checkpoint(deduplicate(project(oversized_spans)))
        spans = join_skewed(spans, oversized_ids, ["trace_id"], "left_anti")
    return SplitTraces(deduplicate(project(spans).repartition("trace_id")), oversized)


def join_in_trace(
    spans: DataFrame, lookup: DataFrame, join_key: str, how: str
) -> DataFrame:
    """Join on ``join_key`` within oversized traces, salted because most spans may share a parent."""
    return join_salted(spans, lookup, ["trace_id", join_key], how, spread_by="span_id")


def families(traces: SplitTraces, *head_columns: str) -> SplitTraces:
    """Group each span with its children. Requires a ``parent`` column that is null for roots.

    A span appears once in its own ``family``, with ``is_head`` true, and once in its parent's.
    The ``head`` struct holds the head span's ID and ``head_columns``, or null if that span is missing.
    """
    head = F.struct("span_id", *head_columns)

    def explode_roles(spans: DataFrame) -> DataFrame:
        return (
            spans.withColumn("is_head", F.explode(F.lit([True, False])))
            .withColumn(
                "family",
                F.when(F.col("is_head"), F.col("span_id")).otherwise(F.col("parent")),
            )
            .dropna(subset="family")
        )

    def add_head_by_window(spans: DataFrame) -> DataFrame:
        family_head = F.first(F.when(F.col("is_head"), head), ignorenulls=True)
        family_window = Window.partitionBy("trace_id", "family")
        return explode_roles(spans).withColumn("head", family_head.over(family_window))

    def add_head_by_join(spans: DataFrame) -> DataFrame:
        heads = spans.select(
            "trace_id", *alias_columns(family=F.col("span_id"), head=head)
        )
        return join_in_trace(explode_roles(spans), heads, "family", "left")

    return traces.then(add_head_by_window, add_head_by_join)
