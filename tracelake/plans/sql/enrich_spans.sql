SELECT s.trace_id, s.span_id, s.name, r.attributes['user.id'] AS user_id, tier, sales_region,
       s.attributes['model'] AS model, provider
FROM spans s
LEFT JOIN roots r USING (trace_id)
LEFT JOIN app_users u ON u.user_id = r.attributes['user.id']
LEFT JOIN model_registry m ON m.model = s.attributes['model']
