WITH outcomes AS (
    SELECT trace_id, CASE WHEN bool_or(id <> 'fallback') THEN 'hit'
                          WHEN count(id) > 0 THEN 'fallback' ELSE 'none' END AS outcome
    FROM (SELECT DISTINCT trace_id FROM otel_spans) LEFT JOIN retrieved USING (trace_id) GROUP BY trace_id
),
verdicts AS (
    SELECT trace_id, scorer, last(value ORDER BY time, annotation_id) AS latest
    FROM annotations WHERE value IS NOT NULL GROUP BY ALL
)
SELECT outcome, scorer, count(*) AS traces, count(*) FILTER (latest = 1) AS passed,
       passed / traces AS pass_rate
FROM outcomes JOIN verdicts USING (trace_id) GROUP BY outcome, scorer
