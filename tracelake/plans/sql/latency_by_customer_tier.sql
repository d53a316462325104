SELECT coalesce(tier, 'unknown') AS tier, count(*) AS requests, avg(ns::DOUBLE) / 1e6 AS avg_ms,
       list(ms ORDER BY ms)[ceil(0.95 * count(ms))::INT] AS p95_ms
FROM spans LEFT JOIN app_users ON user_id = attributes['user.id']
WHERE is_root GROUP BY 1
