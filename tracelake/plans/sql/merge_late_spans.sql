WITH merged AS (
    SELECT trace_id, span_id, is_root, false AS added,
           CASE WHEN ns IS NULL THEN 'INCOMPLETE' WHEN failed THEN 'ERROR' ELSE 'OK' END AS own_state
    FROM spans
    UNION ALL
    SELECT trace_id, span_id, coalesce(parent_span_id, '') = '', true,
           CASE WHEN (record ->> '$.status.code') = 'STATUS_CODE_ERROR' THEN 'ERROR' ELSE 'OK' END
    FROM first_records ANTI JOIN otel_spans USING (trace_id, span_id)
)
SELECT trace_id, CASE WHEN bool_and(added) THEN 'inserted' ELSE 'updated' END AS change,
       count(*) FILTER (added) AS spans_added, count(*) AS span_count,
       CASE WHEN change = 'updated' THEN
           coalesce(arg_min(own_state, span_id) FILTER (is_root AND NOT added), 'INCOMPLETE')
       END AS previous_state,
       coalesce(arg_min(own_state, span_id) FILTER (is_root), 'INCOMPLETE') AS state
FROM merged GROUP BY trace_id HAVING spans_added > 0
