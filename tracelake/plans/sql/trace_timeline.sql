WITH records AS (
    SELECT trace_id, time, 'span' AS record_type, span_id, name AS title, status.code AS detail,
           NULL::DOUBLE AS value, NULL::VARCHAR AS annotation_id
    FROM spans
    UNION ALL SELECT trace_id, time, 'log', span_id, severity, body, NULL, NULL FROM otel_logs
    UNION ALL SELECT trace_id, time, 'annotation', NULL, scorer, coalesce(error, rationale), value,
                     annotation_id
    FROM annotations
)
SELECT trace_id, time, (epoch_us(time) - epoch_us(started_at)) / 1e3 AS offset_ms,
       record_type, span_id, annotation_id, title, detail, value
FROM records JOIN (SELECT trace_id, min(time) AS started_at FROM spans GROUP BY ALL) USING (trace_id)
