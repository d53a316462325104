SELECT attributes['model'] AS model,
       time_bucket(INTERVAL 15 MINUTE, time) - to_minutes(back) AS window_start,
       count(*) AS calls, count(*) FILTER (failed) AS errors, errors / calls AS error_rate,
       calls >= 5 AND error_rate > 0.25 AS alert
FROM spans, unnest([0, 15, 30, 45]) AS shifts(back)
WHERE span_type = 'LLM' AND model IS NOT NULL GROUP BY 1, 2
