SELECT trace_id, span_id, experiment_id, name, time, status.code AS status_code, ms AS duration_ms
FROM span_rows
WHERE time >= TIMESTAMPTZ '2026-06-03 12:00:00+00' AND time < TIMESTAMPTZ '2026-06-05 06:00:00+00'
