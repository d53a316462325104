WITH steps AS (
    SELECT *, lag(value) OVER (PARTITION BY experiment_id, instance_id, name ORDER BY time) AS earlier
    FROM points WHERE metric_type = 'counter' AND isfinite(value)
)
SELECT experiment_id, name, date_trunc('hour', time) AS hour_start,
       sum(CASE WHEN earlier IS NULL THEN 0 WHEN value < earlier THEN value ELSE value - earlier END)
           AS increase,
       count(*) AS points, count(*) FILTER (value < earlier) AS resets
FROM steps GROUP BY ALL
