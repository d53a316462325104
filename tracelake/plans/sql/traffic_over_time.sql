SELECT experiment_id, date_trunc('hour', time) AS hour_start, count(*) AS requests,
       count(*) FILTER (failed) AS errors, avg(ns::DOUBLE) / 1e6 AS avg_ms,
       list(ms ORDER BY ms)[ceil(0.95 * count(ms))::INT] AS p95_ms
FROM spans WHERE is_root GROUP BY ALL
