"""Bind experiments to trace locations and route their rows accordingly."""

from collections.abc import Sequence
from dataclasses import astuple
from datetime import date
from functools import partial
from threading import Lock

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tracelake.functions.text import strip
from tracelake.operators.keyed import (
    broadcast_if_small,
    first_per_key,
    join_skewed,
    union_all,
)
from tracelake.session import checkpoint, run_concurrently
from tracelake.store import layouts
from tracelake.store.layouts import DAY, TableLayout
from tracelake.store.tables import (
    ATTEMPT_OPTION,
    Appendable,
    Table,
    rebalance_for_write,
    generate_attempt_id,
)
from tracelake.store.trace_store import (
    LOCATION_COLUMNS,
    Location,
    TableSet,
    TraceStore,
    TraceTables,
)

REQUIRED_SETTINGS = (*LOCATION_COLUMNS, "warehouse_id")
UNBOUND = "unbound"
TABLE_NAME = "table_name"
_TABLE_ID_COLUMNS = ("schema", "table")


class BindingError(ValueError):
    """Raised when a binding request is invalid or conflicts with an existing binding."""


def bind_experiments(store: TraceStore, requests: DataFrame) -> DataFrame:
    """Permanently bind each experiment using its first valid request and return every request's outcome.

    The ``outcome`` is 'invalid' if a setting is blank, 'created' for the request that bound the
    experiment, 'reused' for a later request with the same location and 'refused' otherwise.
    Existing bindings are preserved. Missing schemas are created immediately, tables on first write.
    """
    settings = [strip(name).alias(name) for name in REQUIRED_SETTINGS]
    requests = requests.select("experiment_id", "request_id", *settings)
    is_valid = F.coalesce(
        F.forall(F.array(*REQUIRED_SETTINGS), lambda s: s != ""), F.lit(False)
    )
    first_requests = first_per_key(
        requests.filter(is_valid), ["experiment_id"], ["request_id"]
    )
    store.bindings.append_new(first_requests, ["experiment_id"])
    for catalog, schema in {
        (location.catalog, location.schema) for location in store.locations()
    }:
        store.schema(catalog, schema).create()

    location = F.array(*LOCATION_COLUMNS)
    bindings = store.bindings.read().select(
        "experiment_id",
        F.col("request_id").alias("bound_by"),
        location.alias("bound_to"),
    )
    outcome = (
        F.when(~is_valid, "invalid")
        .when(location != F.col("bound_to"), "refused")
        .when(F.col("request_id") == F.col("bound_by"), "created")
        .otherwise("reused")
    )
    spans_table = F.concat(
        F.array_join("bound_to", "."), F.lit(f"_{layouts.SPANS.name}")
    )
    return join_skewed(requests, bindings, ["experiment_id"], "left").select(
        "request_id",
        "experiment_id",
        outcome.alias("outcome"),
        spans_table.alias("spans_table"),
    )


def bind_experiment(
    store: TraceStore, experiment_id: str, location: Location, warehouse_id: str
) -> TraceTables:
    """Bind one experiment to ``location`` and return its tables, or raise ``BindingError``."""
    request = [(experiment_id, 0, *astuple(location), warehouse_id)]
    result = bind_experiments(
        store, store.spark.createDataFrame(request, layouts.BINDINGS.ddl)
    ).first()
    if result.outcome == "invalid":
        raise BindingError(f"None of {', '.join(REQUIRED_SETTINGS)} may be blank.")
    if result.outcome == "refused":
        raise BindingError(
            f"Experiment {experiment_id} already writes to {result.spans_table}."
        )
    return store.at(Location(*(part.strip() for part in astuple(location))))


class Routing(TableSet):
    """Routes rows to a store's locations, or to its unbound tables, using a snapshot of its bindings."""

    origin = (TABLE_NAME,)

    def __init__(self, store: TraceStore) -> None:
        self.store = store
        self.receipts = store.system_table(layouts.ERASURES)
        self.locations = store.locations()
        self.members = [
            TraceTables(store, store.system, UNBOUND),
            *map(store.at, self.locations),
        ]
        self.names = [UNBOUND, *map(str, self.locations)]
        self.write_lock = Lock()
        self._tables: dict[TableLayout, RoutedTable] = {}
        schema = pa.schema(
            {**dict.fromkeys(LOCATION_COLUMNS, pa.string()), "member": pa.int32()}
        )
        location_rows = [
            dict(zip(schema.names, [*astuple(loc), i]))
            for i, loc in enumerate(self.locations, 1)
        ]
        member_lookup = store.spark.createDataFrame(
            pa.Table.from_pylist(location_rows, schema)
        )
        routes = join_skewed(store.bindings.read(), member_lookup, LOCATION_COLUMNS)
        self.routes = broadcast_if_small(routes.select("experiment_id", "member"))

    def only_bound(self, df: DataFrame) -> DataFrame:
        """Filter to rows whose experiment is bound to a location."""
        return join_skewed(df, self.routes, ["experiment_id"], "left_semi")

    def table(self, layout: TableLayout) -> "RoutedTable":
        """Return a single logical table for this layout across all locations."""
        return self._tables.setdefault(layout, RoutedTable(self, layout))


class RoutedTable(Appendable):
    """Writes each row to its experiment's location, falling back to ``unbound_<layout>``.

    A single partitioned write covers all locations, with the store's directories as its partitions.
    It commits through the store's root, so only one routed write per store can run at a time.
    """

    def __init__(self, router: Routing, layout: TableLayout) -> None:
        self.layout = layout
        self._routing = router
        self._spark = router.store.spark
        self._tables = [member.table(layout) for member in router.members]
        self._names = dict(zip(self._tables, router.names))

    def exists(self) -> bool:
        return any(table.exists() for table in self._tables)

    def appended_since(self, timestamp_ms: int) -> bool:
        return any(table.appended_since(timestamp_ms) for table in self._tables)

    def read(self) -> DataFrame:
        """Union the rows from all locations, adding the source table as ``table_name``."""

        def read_with_table_name(table: Table) -> DataFrame:
            return table.read().withColumn(
                TABLE_NAME, F.lit(f"{self._names[table]}_{self.layout.name}")
            )

        read_jobs = [
            partial(read_with_table_name, table)
            for table in self._written() or self._tables[:1]
        ]
        return union_all(run_concurrently(self._spark, read_jobs))

    def append(self, df: DataFrame, by_day: bool = False) -> None:
        routed_df = self._routed(df)
        self.recover()
        partition_values = zip(
            *[(table.schema.generation, table.name) for table in self._tables]
        )
        routed_df = routed_df.withColumns(
            {
                column: F.lit(list(values))[F.col("member")]
                for column, values in zip(_TABLE_ID_COLUMNS, partition_values)
            }
        ).drop("member")
        if not by_day:
            routed_df = rebalance_for_write(routed_df, self.layout, *_TABLE_ID_COLUMNS)
        writer = routed_df.write.mode("append").option(
            ATTEMPT_OPTION, generate_attempt_id()
        )
        with self._routing.write_lock:
            writer.partitionBy(*_TABLE_ID_COLUMNS, DAY).parquet(
                self._routing.store.root
            )
        run_concurrently(self._spark, [table.register for table in self._written()])

    def delete(self, keys: DataFrame, partitions: DataFrame | None = None) -> None:
        def delete_from(table: Table) -> None:
            matches_table = (
                F.col(TABLE_NAME) == f"{self._names[table]}_{self.layout.name}"
            )
            table.delete(
                keys, None if partitions is None else partitions.filter(matches_table)
            )

        run_concurrently(
            self._spark, [partial(delete_from, table) for table in self._written()]
        )

    def upsert(self, df: DataFrame, key_cols: Sequence[str]) -> None:
        """Upsert each row at its routed location, leaving matching keys at other locations unchanged."""
        if not self.exists():
            self.append(df)
            return
        routed_df = checkpoint(self._routed(df))

        def upsert_member(member: int, days: list[date]) -> None:
            self._tables[member].upsert(
                routed_df.filter(F.col("member") == member).drop("member"),
                key_cols,
                days,
            )

        member_days = routed_df.groupBy("member").agg(F.collect_set(DAY)).collect()
        run_concurrently(
            self._spark,
            [partial(upsert_member, member, days) for member, days in member_days],
        )

    def file_pattern(self) -> str:
        """Return a glob matching every day partition at every location, for use as a streaming source."""
        table_paths = ",".join(
            table.folder.removeprefix(f"{self._routing.store.root}/")
            for table in self._tables
        )
        return f"{self._routing.store.root}/{{{table_paths}}}/{DAY}=*"

    def recover(self) -> None:
        for table in self._tables:
            table.recover()

    def _routed(self, df: DataFrame) -> DataFrame:
        routed_df = join_skewed(
            self.layout.conform(df), self._routing.routes, ["experiment_id"], "left"
        )
        return routed_df.fillna(0, "member")

    def _written(self) -> list[Table]:
        return [table for table in self._tables if table.exists()]
