"""Schema and partitioning definitions for the store's tables."""

from dataclasses import dataclass, replace
from functools import cache

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tracelake import schemas
from tracelake.functions.times import utc_date

DAY = "day"


class SchemaMismatchError(ValueError):
    """Raised when a DataFrame does not match the target table's schema."""


@dataclass(frozen=True)
class TableLayout:
    """The fixed schema and partitioning of a table type.

    Attributes:
        time_column: the table is partitioned by ``day``, the UTC date of this column. ``None`` for
            small, unpartitioned tables.
        optional: DDL for the columns that a writer may omit.
    """

    name: str
    required: str
    time_column: str | None = None
    optional: str | None = None

    @property
    def ddl(self) -> str:
        """The schema as a DDL string, excluding the ``day`` partition column."""
        return ", ".join(filter(None, [self.required, self.optional]))

    @property
    def columns(self) -> list[str]:
        """The column names, excluding the ``day`` partition column."""
        return list(_parse_ddl_types(self.ddl))

    def conform(self, df: DataFrame) -> DataFrame:
        """Select columns in table order, adding ``day`` if partitioned. Raise on a schema mismatch."""
        expected_types = _parse_ddl_types(self.ddl)
        actual_types = _get_column_types(
            df.drop(DAY).schema if self.time_column else df.schema
        )
        missing = [
            name for name in _parse_ddl_types(self.required) if name not in actual_types
        ]
        unexpected = [
            f"{name} {dtype}"
            for name, dtype in actual_types.items()
            if expected_types.get(name) != dtype
        ]
        if missing or unexpected:
            raise SchemaMismatchError(
                f"Not rows of {self.name}: missing {missing}, unexpected {unexpected}."
            )
        columns = [
            name if name in actual_types else F.lit(None).cast(dtype).alias(name)
            for name, dtype in expected_types.items()
        ]
        partition_cols = (
            [utc_date(self.time_column).alias(DAY)] if self.time_column else []
        )
        return df.select(*columns, *partition_cols)


@dataclass(frozen=True)
class LiveTableLayout:
    """A versioned layout where the current row for each ``key`` is the one with the highest ``version``."""

    layout: TableLayout
    key: tuple[str, ...]
    version: tuple[str, ...]

    @property
    def versions(self) -> TableLayout:
        """The layout of the backing table, which holds current rows and old versions awaiting cleanup."""
        return replace(self.layout, name=f"{self.layout.name}_versions")


def _get_column_types(schema: StructType) -> dict[str, str]:
    return {field.name: field.dataType.simpleString() for field in schema}


@cache
def _parse_ddl_types(ddl: str) -> dict[str, str]:
    return _get_column_types(StructType.fromDDL(ddl))


# Identifies an ingested row's source export and its position within it.
_LINEAGE_COLUMNS_DDL = "batch_id bigint, record_index int, payload_digest binary"

SPANS = TableLayout("otel_spans", schemas.SPANS, "time")
LOGS = TableLayout("otel_logs", schemas.LOGS, "time", _LINEAGE_COLUMNS_DDL)
METRICS = TableLayout("otel_metrics", schemas.METRICS, "time", _LINEAGE_COLUMNS_DDL)
ANNOTATIONS = TableLayout(
    "otel_annotations", schemas.ANNOTATIONS, "time", "span_id string"
)
TELEMETRY_LAYOUTS = (SPANS, LOGS, METRICS, ANNOTATIONS)

TRACE_METADATA = TableLayout(
    "trace_metadata",
    """trace_id string, experiment_id string, root_name string, started_at timestamp,
       duration_ms double, state string, span_count bigint, error_count bigint,
       request string, response string""",
    "started_at",
)

QUARANTINE = TableLayout(
    "quarantine",
    """batch_id bigint, record_index int, workspace_id string, experiment_id string,
       signal_type string, received_at timestamp, reject_reason string, content string""",
    "received_at",
    "trace_id string, span_id string",
)

HELD_ANNOTATIONS = TableLayout(
    "held_annotations", schemas.ANNOTATIONS, "time", "span_id string"
)

ERASURES = TableLayout(
    "erasures",
    "user_id string, trace_id string, span_rows bigint, log_rows bigint, annotation_rows bigint",
)

ERASED_TRACES = TableLayout("erased_traces", "trace_id string")
ERASED_USERS = TableLayout("erased_users", "user_id string")

LATENCY_SKETCHES = TableLayout(
    "latency_sketches", "span_name string, day date, span_count bigint, sketch binary"
)

BINDINGS = TableLayout(
    "bindings",
    """experiment_id string, request_id bigint, catalog_name string, schema_name string,
       table_prefix string, warehouse_id string""",
)

EVAL_RUNS = TableLayout(
    "eval_runs",
    """experiment_id string, run_id string, scorer string, n_scored bigint, n_errors bigint,
       pass_rate double, finished_at timestamp""",
)

REVIEW_QUEUE = TableLayout(
    "review_queue",
    """annotation_id string, span_id string, trace_id string, experiment_id string,
       started_at timestamp, feedback_at timestamp, request string, response string,
       rationale string""",
    "feedback_at",
)

LIVE_TRAFFIC = LiveTableLayout(
    TableLayout(
        "live_traffic",
        """experiment_id string, window_start timestamp, requests bigint, errors bigint,
           avg_ms double, max_ms double""",
        "window_start",
    ),
    key=("experiment_id", "window_start"),
    version=("requests",),
)

LIVE_ERROR_ALERTS = LiveTableLayout(
    TableLayout(
        "live_error_alerts",
        """model string, window_start timestamp, calls bigint, errors bigint,
           error_rate double, alert boolean""",
        "window_start",
    ),
    key=("model", "window_start"),
    version=("calls",),
)

LIVE_TRACES = LiveTableLayout(
    TableLayout(
        "live_traces",
        """trace_id string, root_name string, started_at timestamp, duration_ms double,
           state string, span_count bigint, error_count bigint""",
        "started_at",
    ),
    key=("trace_id",),
    version=("span_count",),
)

LIVE_ASSESSMENTS = LiveTableLayout(
    TableLayout(
        "live_assessments",
        """trace_id string, scorer string, source string, annotation_id string, run_id string,
           value double, time timestamp""",
        "time",
    ),
    key=("trace_id", "scorer", "source"),
    version=("time", "annotation_id"),
)

# All tables at a location that a deleted trace must be purged from.
TRACE_DATA_LAYOUTS = (
    SPANS,
    LOGS,
    ANNOTATIONS,
    TRACE_METADATA,
    QUARANTINE,
    HELD_ANNOTATIONS,
    REVIEW_QUEUE,
    LIVE_TRACES.versions,
    LIVE_ASSESSMENTS.versions,
)
