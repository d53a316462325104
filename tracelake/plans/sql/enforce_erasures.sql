WITH known AS (
    SELECT trace_id, span_id, attributes['user.id'] AS user_id, true AS is_stored FROM spans
    UNION ALL
    SELECT trace_id, span_id,
           list_filter(json_extract(record, '$.attributes[*]'), lambda a: (a ->> 'key') = 'user.id')[-1]
               ->> '$.value.stringValue',
           false
    FROM span_records WHERE reject_reason IS NULL
), traces AS (
    SELECT trace_id,
           coalesce(bool_or(user_id IN (SELECT user_id FROM deletion_requests)
                            OR trace_id IN (SELECT nullif(trace_id, '') FROM deletion_requests)),
                    false) AS erased,
           count(DISTINCT span_id) FILTER (is_stored) AS n_stored,
           count(DISTINCT span_id) FILTER (NOT is_stored) AS n_incoming,
           count(DISTINCT span_id) AS n_all
    FROM known GROUP BY trace_id
)
SELECT trace_id, erased, if(erased, n_stored, 0) AS spans_deleted,
       if(erased, n_incoming, 0) AS spans_blocked, if(erased, 0, n_all) AS spans_left
FROM traces
