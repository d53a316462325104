WITH telemetry AS (
    SELECT 'otel_spans' AS kind, experiment_id, time FROM otel_spans
    UNION ALL SELECT 'otel_logs', experiment_id, time FROM otel_logs
    UNION ALL SELECT 'otel_metrics', experiment_id, time FROM otel_metrics
    UNION ALL SELECT 'otel_annotations', experiment_id, time FROM otel_annotations
)
SELECT coalesce(array_to_string(location, '.'), 'unbound') || '_' || kind AS table_name,
       experiment_id, time::DATE AS day, count(*) AS row_count
FROM telemetry LEFT JOIN bindings USING (experiment_id) GROUP BY 1, 2, 3
