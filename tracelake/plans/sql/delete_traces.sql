WITH kept AS (
    SELECT 'otel_spans' AS table_name, experiment_id, time, trace_id FROM otel_spans
    UNION ALL SELECT 'otel_logs', experiment_id, time, trace_id FROM otel_logs
    UNION ALL SELECT 'otel_annotations', experiment_id, time, trace_id FROM otel_annotations
),
targets AS (SELECT DISTINCT trace_id AS target FROM deletion_requests WHERE trace_id <> '')
SELECT table_name, experiment_id, time::DATE AS day, count(target) AS rows_deleted,
       count(*) - count(target) AS rows_left
FROM kept LEFT JOIN targets ON target = trace_id GROUP BY ALL
