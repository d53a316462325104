"""DDL schemas for the telemetry tables and the tables joined to them."""

EVENTS = "array<struct<time_unix_nano: bigint, name: string, attributes: map<string, string>>>"

SPANS = f"""
    trace_id string, span_id string, parent_span_id string, experiment_id string,
    name string, kind string, start_time_unix_nano bigint, end_time_unix_nano bigint,
    time timestamp, status struct<code: string, message: string>,
    attributes map<string, string>, events {EVENTS}
"""

LOGS = """
    experiment_id string, trace_id string, span_id string, time timestamp,
    severity string, body string, attributes map<string, string>
"""

METRICS = """
    experiment_id string, instance_id string, name string, metric_type string, time timestamp,
    value double, count bigint, sum double, bounds array<double>, bucket_counts array<bigint>,
    attributes map<string, string>
"""

ANNOTATIONS = """
    annotation_id string, experiment_id string, trace_id string, run_id string, scorer string,
    source string, value double, rationale string, error string, time timestamp
"""

EXPORT_BATCHES = """
    batch_id bigint, workspace_id string, experiment_id string, signal_type string,
    received_at timestamp, payload string
"""

BINARY_EXPORT_BATCHES = """
    batch_id bigint, workspace_id string, experiment_id string, received_at timestamp, payload binary
"""

QUESTIONS = """
    question_id bigint, experiment_id string, kb_id bigint, asked_at timestamp,
    topic string, question string, embedding array<float>
"""

PASSAGES = """
    pos bigint, kb_id bigint, passage_id string, topic string, text string, embedding array<float>
"""

USERS = "user_id string, tier string, sales_region string, signed_up_at timestamp"

USER_FEATURES = (
    "user_id string, computed_at timestamp, churn_risk double, open_tickets int"
)

DELETION_REQUESTS = (
    "request_id bigint, trace_id string, user_id string, requested_at timestamp"
)

BINDING_REQUESTS = """
    request_id bigint, experiment_id string, experiment_name string, catalog_name string,
    schema_name string, table_prefix string, warehouse_id string, requested_at timestamp
"""

MODEL_REGISTRY = """
    model string, provider string, input_micros bigint, output_micros bigint,
    registered_at timestamp
"""
