WITH RECURSIVE placed AS (
    SELECT trace_id, span_id, span_id AS root_span_id, 0 AS depth, name AS path FROM spans WHERE is_root
    UNION ALL
    SELECT s.trace_id, s.span_id, root_span_id, depth + 1, path || ' > ' || name
    FROM placed p JOIN spans s ON s.trace_id = p.trace_id AND s.parent_span_id = p.span_id
    WHERE NOT is_root
)
SELECT s.trace_id, s.span_id, p.name AS parent_name, root_span_id, depth, path, depth IS NULL AS orphan
FROM spans s
LEFT JOIN placed USING (trace_id, span_id)
LEFT JOIN spans p ON p.trace_id = s.trace_id AND p.span_id = nullif(s.parent_span_id, '')
