WITH findings AS (
    SELECT trace_id, 'repeated' AS problem FROM otel_spans
        QUALIFY row_number() OVER (PARTITION BY trace_id, span_id) > 1
    UNION ALL SELECT trace_id, 'no_end' FROM spans WHERE ns IS NULL
    UNION ALL SELECT trace_id, 'end_before_start' FROM spans WHERE ns < 0
    UNION ALL SELECT trace_id, 'self_parent' FROM spans WHERE NOT is_root AND parent_span_id = span_id
    UNION ALL SELECT trace_id, 'orphan' FROM spans s WHERE NOT is_root AND NOT EXISTS (
        FROM spans p WHERE p.trace_id = s.trace_id AND p.span_id = s.parent_span_id)
    UNION ALL SELECT trace_id, 'no_root' FROM spans ANTI JOIN roots USING (trace_id)
    UNION ALL SELECT trace_id, 'several_roots' FROM spans WHERE is_root
        QUALIFY count(*) OVER (PARTITION BY trace_id) > 1
)
SELECT trace_id, problem, count(*) AS affected FROM findings GROUP BY ALL
