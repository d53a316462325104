WITH telemetry AS (
    SELECT 'otel_spans' AS kind, experiment_id, time FROM otel_spans
    UNION ALL SELECT 'otel_logs', experiment_id, time FROM otel_logs
    UNION ALL SELECT 'otel_metrics', experiment_id, time FROM otel_metrics
    UNION ALL SELECT 'otel_annotations', experiment_id, time FROM otel_annotations
), routed AS (
    SELECT coalesce(array_to_string(location, '.'), 'unbound') || '_' || kind AS table_name, experiment_id,
           time < TIMESTAMPTZ '2026-06-08 00:00:00+00' AS early,
           coalesce(location[1] = 'prod' AND location[2] = 'helpdesk', false) AS dropped
    FROM telemetry LEFT JOIN bindings USING (experiment_id)
)
SELECT table_name, experiment_id,
       count(*) FILTER (early) AS rows_before_drop,
       count(*) FILTER (early AND NOT dropped) AS rows_after_drop,
       count(*) FILTER (NOT (early AND dropped)) AS rows_at_end
FROM routed GROUP BY ALL
