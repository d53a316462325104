SELECT DISTINCT ON (trace_id, span_id)
       trace_id, span_id, attributes['user.id'] AS user_id, time AS started_at,
       computed_at, churn_risk, open_tickets
FROM spans LEFT JOIN user_features f ON f.user_id = attributes['user.id'] AND computed_at <= time
WHERE is_root
ORDER BY trace_id, span_id, computed_at DESC
