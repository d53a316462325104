SELECT experiment_id, time_bucket(INTERVAL 5 MINUTE, time) AS window_start, count(*) AS requests,
       count(*) FILTER (failed) AS errors, avg(ns::DOUBLE) / 1e6 AS avg_ms, max(ms) AS max_ms
FROM spans WHERE is_root GROUP BY ALL
