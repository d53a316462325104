SELECT name, kind, status.code AS status, ms AS duration_ms, time AS started_at
FROM span_rows WHERE is_root
ORDER BY time DESC, trace_id, span_id LIMIT 10
