WITH ratings AS (
    SELECT DISTINCT ON (trace_id) trace_id, (value = 1)::INT AS satisfied
    FROM annotations WHERE scorer = 'user_feedback' AND value IS NOT NULL
    ORDER BY trace_id, time DESC, annotation_id DESC
),
spent AS (
    SELECT trace_id, sum(coalesce(tokens_in, 0) + coalesce(tokens_out, 0)) AS tokens FROM spans GROUP BY ALL
)
SELECT experiment_id, attributes['agent.version'] AS agent_version, count(*) AS traces,
       avg(failed::INT) AS error_rate, list(ms ORDER BY ms)[ceil(0.95 * count(ms))::INT] AS p95_ms,
       avg(tokens) AS tokens_per_trace, count(satisfied) AS rated, avg(satisfied) AS satisfaction
FROM roots JOIN spent USING (trace_id) LEFT JOIN ratings USING (trace_id)
WHERE agent_version IS NOT NULL GROUP BY 1, 2
