"""Readers for a directory of input tables, each a Parquet file or directory named ``<table>.parquet``.

If the session config ``spark.tracelake.store`` points to a trace store, spans, logs, metrics and annotations
are read from all of its locations instead, so any job can run on ingested data.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tracelake import schemas
from tracelake.store import layouts
from tracelake.store.bindings import RoutedTable, Routing
from tracelake.store.trace_store import TraceStore

STORE_SETTING = "spark.tracelake.store"

TABLE_SCHEMAS = {
    "otel_spans": schemas.SPANS,
    "otel_logs": schemas.LOGS,
    "otel_metrics": schemas.METRICS,
    "otel_annotations": schemas.ANNOTATIONS,
    "export_batches": schemas.EXPORT_BATCHES,
    "binary_export_batches": schemas.BINARY_EXPORT_BATCHES,
    "questions": schemas.QUESTIONS,
    "kb_passages": schemas.PASSAGES,
    "app_users": schemas.USERS,
    "user_features": schemas.USER_FEATURES,
    "deletion_requests": schemas.DELETION_REQUESTS,
    "experiment_bindings": schemas.BINDING_REQUESTS,
    "model_registry": schemas.MODEL_REGISTRY,
}

# Approximate micro-batch input size per core when a stream is processing a backlog.
STREAM_BYTES_PER_CORE = 256 << 20


def _table_property(name: str) -> property:
    return property(lambda inputs: inputs.read(name), doc=f"The table {name}.")


@dataclass(frozen=True)
class Inputs:
    """Reader that loads the tables in a directory using their declared schemas."""

    spark: SparkSession
    folder: str

    spans = _table_property("otel_spans")
    logs = _table_property("otel_logs")
    metrics = _table_property("otel_metrics")
    annotations = _table_property("otel_annotations")
    export_batches = _table_property("export_batches")
    binary_export_batches = _table_property("binary_export_batches")
    questions = _table_property("questions")
    passages = _table_property("kb_passages")
    users = _table_property("app_users")
    user_features = _table_property("user_features")
    deletion_requests = _table_property("deletion_requests")
    binding_requests = _table_property("experiment_bindings")
    models = _table_property("model_registry")

    def path(self, name: str) -> str:
        """Return the path of a table in the input directory."""
        return f"{self.folder}/{name}.parquet"

    def read(self, name: str) -> DataFrame:
        """Read a table's current contents as a batch DataFrame."""
        if store_table := self._stored(name):
            return store_table.read().select(
                *StructType.fromDDL(TABLE_SCHEMAS[name]).names
            )
        return self.spark.read.schema(TABLE_SCHEMAS[name]).parquet(self.path(name))

    def stream(self, name: str) -> DataFrame:
        """Read a table as a streaming DataFrame that picks up files as they arrive."""
        batch_bytes = STREAM_BYTES_PER_CORE * self.spark.sparkContext.defaultParallelism
        reader = self.spark.readStream.schema(TABLE_SCHEMAS[name]).option(
            "maxBytesPerTrigger", batch_bytes
        )
        if store_table := self._stored(name):
            # Files removed by a rewrite are safe to skip: their rows are redelivered in the replacement files.
            return reader.option("ignoreMissingFiles", True).parquet(
                store_table.file_pattern()
            )
        # The braces turn the path into a glob, the only way a streaming source accepts a single file.
        return reader.parquet(self.path(f"{{{name}}}"))

    def _stored(self, name: str) -> RoutedTable | None:
        layout = {
            table_layout.name: table_layout
            for table_layout in layouts.TELEMETRY_LAYOUTS
        }.get(name)
        store_root = layout and self.spark.conf.get(STORE_SETTING, None)
        return (
            Routing(TraceStore(self.spark, store_root)).table(layout)
            if store_root
            else None
        )
