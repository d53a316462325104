WITH traces AS (
    SELECT location, trace_id, min(time) AS started_at, count(*) AS spans,
           arg_min(CASE WHEN ns IS NULL THEN 'INCOMPLETE' WHEN failed THEN 'ERROR' ELSE 'OK' END, span_id)
               FILTER (is_root) AS state
    FROM spans JOIN bindings USING (experiment_id) GROUP BY ALL
), log_counts AS (
    SELECT location, trace_id, count(*) AS logs FROM otel_logs JOIN bindings USING (experiment_id) GROUP BY ALL
), annotation_counts AS (
    SELECT location, trace_id, count(*) AS annotations
    FROM annotations JOIN bindings USING (experiment_id) GROUP BY ALL
)
SELECT array_to_string(location, '.') AS location, trace_id, started_at,
       coalesce(state, 'INCOMPLETE') AS state, spans,
       coalesce(logs, 0) AS logs, coalesce(annotations, 0) AS annotations
FROM traces
LEFT JOIN log_counts USING (location, trace_id)
LEFT JOIN annotation_counts USING (location, trace_id)
