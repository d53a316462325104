SELECT s.trace_id, s.span_id, name, status.message AS status_message, count(l.time) AS log_count,
       count(*) FILTER (severe) AS severe_count,
       first(body ORDER BY l.time, body) FILTER (severe AND body IS NOT NULL) AS first_severe_body
FROM spans s
LEFT JOIN (SELECT *, upper(severity) IN ('ERROR', 'FATAL') AS severe FROM otel_logs) l
    USING (trace_id, span_id)
WHERE failed GROUP BY ALL
