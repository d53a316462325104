WITH RECURSIVE steps AS (
    SELECT trace_id, 0 AS step, span_id, name, ms AS duration_ms FROM roots
    UNION ALL
    SELECT s.trace_id, step + 1, s.span_id, s.name, ms
    FROM steps p JOIN spans s ON s.trace_id = p.trace_id AND s.parent_span_id = p.span_id
    WHERE NOT is_root AND ns IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY s.trace_id ORDER BY end_time_unix_nano DESC, s.span_id) = 1
)
FROM steps
