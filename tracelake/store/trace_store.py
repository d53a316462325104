"""Trace locations and their tables."""

import hashlib
import re
from abc import ABC, abstractmethod
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from tracelake import folders
from tracelake.operators.traces import UNIFIED_SQL
from tracelake.store import layouts
from tracelake.store.layouts import TableLayout
from tracelake.store.tables import Appendable, Schema, Table

SYSTEM_SCHEMA = "system"
LOCATION_COLUMNS = ("catalog_name", "schema_name", "table_prefix")
MAX_PLAIN_NAME_LENGTH = 32


@dataclass(frozen=True, order=True)
class Location:
    """The catalog, schema and table prefix under which an experiment's traces are stored."""

    catalog: str
    schema: str
    prefix: str

    def __str__(self) -> str:
        return f"{self.catalog}.{self.schema}.{self.prefix}"

    @property
    def schema_key(self) -> str:
        """The catalog and schema as one identifier, since the session catalog has a single-level namespace."""
        return f"{to_safe_identifier(self.catalog)}__{to_safe_identifier(self.schema)}"


def _make_table_property(layout: TableLayout) -> property:
    return property(
        lambda tables: tables.table(layout), doc=f"The table {layout.name}."
    )


class TableSet(ABC):
    """The telemetry tables of one location, or of all locations in a store, routed by experiment.

    Attributes:
        members: the locations in this set.
        origin: the columns, if any, that identify each row's source location on read.
        receipts: the number of rows this set held for each trace of an erased user.
    """

    store: "TraceStore"
    members: Sequence["TraceTables"]
    origin: Sequence[str] = ()
    receipts: Table

    spans = _make_table_property(layouts.SPANS)
    logs = _make_table_property(layouts.LOGS)
    metrics = _make_table_property(layouts.METRICS)
    annotations = _make_table_property(layouts.ANNOTATIONS)
    metadata = _make_table_property(layouts.TRACE_METADATA)
    quarantine = _make_table_property(layouts.QUARANTINE)
    held_annotations = _make_table_property(layouts.HELD_ANNOTATIONS)

    @abstractmethod
    def table(self, layout: TableLayout) -> Appendable:
        """Return the table for the given layout."""


class TraceTables(TableSet):
    """The tables of one location."""

    def __init__(self, store: "TraceStore", schema: Schema, prefix: str) -> None:
        self.store = store
        self.schema = schema
        self.prefix = prefix
        self.members = [self]
        self._tables: dict[TableLayout, Table] = {}
        self.receipts = self.table(layouts.ERASURES)

    def table(self, layout: TableLayout) -> Table:
        """Return this location's table for the given layout, named ``<prefix>_<layout name>``."""
        return self._tables.setdefault(
            layout, Table(self.schema, f"{self.prefix}_{layout.name}", layout)
        )

    def publish_view(self, name: str, query: str) -> DataFrame:
        """Create or replace the view ``<prefix>_<name>`` and return it as a DataFrame."""
        return self.schema.publish_view(f"{self.prefix}_{name}", query)

    def publish_unified(self) -> DataFrame:
        """Publish the view that combines each trace's spans, logs and annotations into one row."""
        sources = {
            "spans": self.spans,
            "logs": self.logs,
            "annotations": self.annotations,
        }
        for table in sources.values():
            table.ensure_registered()
        table_names = {
            placeholder: table.full_name for placeholder, table in sources.items()
        }
        return self.publish_view("trace_unified", UNIFIED_SQL.format(**table_names))


class TraceStore:
    """All locations under one root folder, plus the bindings, evaluation runs and erasure records.

    In SQL, the spans of the location ``prod.helpdesk.live`` in a store named ``traces`` are in the table
    ``traces__prod__helpdesk.live_otel_spans``. The default store name is derived from the root path.
    """

    def __init__(self, spark: SparkSession, root: str, name: str | None = None) -> None:
        self.spark = spark
        self.root = folders.qualify_path(spark, root)
        self.name = to_safe_identifier(name) if name else f"traces_{_digest(self.root)}"
        self.system = self._schema(SYSTEM_SCHEMA)
        self.bindings = self.system_table(layouts.BINDINGS)
        self.eval_runs = self.system_table(layouts.EVAL_RUNS)
        self.erased_traces = self.system_table(layouts.ERASED_TRACES)
        self.erased_users = self.system_table(layouts.ERASED_USERS)

    def at(self, location: Location) -> TraceTables:
        """Return the tables of a location, whether or not they exist yet."""
        return TraceTables(
            self, self._schema(location.schema_key), to_safe_identifier(location.prefix)
        )

    def schema(self, catalog: str, name: str) -> Schema:
        """Return the schema shared by all of its table prefixes, whether or not it exists yet."""
        return self._schema(Location(catalog, name, prefix="").schema_key)

    def system_table(self, layout: TableLayout, prefix: str = "") -> Table:
        """Return a table in the system schema, which is independent of any location."""
        return Table(self.system, prefix + layout.name, layout)

    def locations(self) -> list[Location]:
        """List the distinct bound locations. Bindings persist after their schema is dropped."""
        locations_df = self.bindings.read().select(*LOCATION_COLUMNS).distinct()
        return sorted(Location(*row) for row in locations_df.collect())

    def _schema(self, key: str) -> Schema:
        return Schema(self.spark, f"{self.name}__{key}", self.root, key)


def to_safe_identifier(name: str) -> str:
    """Sanitize a name for SQL and file paths. Distinct names stay distinct, even if they differ only in case."""
    words = re.findall("[a-z0-9]+", name.lower()[:MAX_PLAIN_NAME_LENGTH])
    return (
        name if words and name == "_".join(words) else "_".join([*words, _digest(name)])
    )


def _digest(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()[:12]
