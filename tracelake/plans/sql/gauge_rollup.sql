WITH readings AS (
    SELECT *, date_trunc('hour', time) AS hour_start,
           time = max(time) OVER (PARTITION BY experiment_id, instance_id, name, hour_start) AS is_last
    FROM points WHERE metric_type = 'gauge' AND isfinite(value)
)
SELECT experiment_id, name, hour_start, count(DISTINCT instance_id) AS instances,
       min(value) AS min_value, max(value) AS max_value, avg(value) AS avg_value,
       sum(value) FILTER (is_last) AS last_total
FROM readings GROUP BY ALL
