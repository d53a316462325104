"""Read traces from a relational schema: flat tables with no map or array columns."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tracelake.functions.times import timestamp_nanos
from tracelake.functions.values import alias_columns
from tracelake.operators.keyed import join_skewed
from tracelake.operators.spans import SPAN_KEY


@dataclass(frozen=True)
class RelationalTraces:
    """The tables of a relational trace backend, read over JDBC or from a dump.

    Each table's unique key is listed before the semicolon.

    Attributes:
        traces: ``trace_id``; ``experiment_id``.
        spans: ``trace_id``, ``span_id``; ``parent_span_id``, ``name``, ``kind``,
            ``start_time_unix_nano``, ``end_time_unix_nano``, ``status_code``, ``status_message``.
        attributes: ``trace_id``, ``span_id``, ``key``; ``value``.
        events: ``trace_id``, ``span_id``, ``position``; ``time_unix_nano``, ``name`` and
            ``attributes`` as a JSON object.
    """

    traces: DataFrame
    spans: DataFrame
    attributes: DataFrame
    events: DataFrame

    def as_spans(self) -> DataFrame:
        """Denormalize the tables into span rows. Spans with no matching trace get a null ``experiment_id``.

        As in OTLP ingestion, missing attributes and events are empty, and a missing status is null.
        """
        attributes = self.attributes.groupBy(*SPAN_KEY).agg(
            F.map_from_entries(F.collect_list(F.struct("key", "value"))).alias(
                "attributes"
            )
        )
        event_attributes = F.from_json("attributes", "map<string, string>").alias(
            "attributes"
        )
        event = F.struct("time_unix_nano", "name", event_attributes).alias("event")
        # Map types are not orderable, so use a comparator that sorts events by position only.
        sorted_events = F.array_sort(
            F.collect_list(F.struct("position", event)),
            lambda left, right: F.signum(left["position"] - right["position"]).cast(
                "int"
            ),
        )
        events = self.events.groupBy(*SPAN_KEY).agg(
            sorted_events["event"].alias("events")
        )
        status = F.struct(
            *alias_columns(code=F.col("status_code"), message=F.col("status_message"))
        )
        status = F.when(F.coalesce("status_code", "status_message").isNotNull(), status)
        collection_cols = {
            "attributes": F.coalesce("attributes", F.create_map()),
            "events": F.coalesce("events", F.array()),
        }
        return (
            join_skewed(self.spans, self.traces, ["trace_id"], "left")
            .join(attributes, list(SPAN_KEY), "left")
            .join(events, list(SPAN_KEY), "left")
            .withColumns(
                {
                    "time": timestamp_nanos(F.col("start_time_unix_nano")),
                    "status": status,
                    **collection_cols,
                }
            )
            .drop("status_code", "status_message")
        )
