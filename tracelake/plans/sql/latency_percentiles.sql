SELECT name AS span_name, count(ms) AS timed_spans,
       list(ms ORDER BY ms)[ceil(0.5 * count(ms))::INT] AS p50_ms,
       list(ms ORDER BY ms)[ceil(0.95 * count(ms))::INT] AS p95_ms,
       list(ms ORDER BY ms)[ceil(0.99 * count(ms))::INT] AS p99_ms,
       max(ms) AS max_ms
FROM spans GROUP BY name
