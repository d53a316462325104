SELECT trace_id, span_id, experiment_id, span_type, name, time AS started_at,
       status.code AS status_code, ms AS duration_ms
FROM spans WHERE span_type IN ('RETRIEVER', 'LLM')
