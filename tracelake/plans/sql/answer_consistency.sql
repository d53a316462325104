WITH responses AS (
    SELECT experiment_id, inputs AS request, outputs, count(*) AS n
    FROM roots WHERE inputs IS NOT NULL AND outputs IS NOT NULL GROUP BY ALL
)
SELECT experiment_id, request, sum(n)::BIGINT AS traces, count(*) AS distinct_responses,
       first(outputs ORDER BY n DESC, outputs) AS top_response, max(n) / sum(n) AS top_share
FROM responses GROUP BY experiment_id, request HAVING sum(n) >= 2
