WITH aged AS (
    SELECT *, row_number() OVER (PARTITION BY trace_id, scorer ORDER BY time DESC, annotation_id DESC) AS age
    FROM annotations
)
SELECT trace_id,
       max(value) FILTER (age = 1 AND scorer = 'relevance_to_query') AS relevance_to_query,
       max(value) FILTER (age = 1 AND scorer = 'safety') AS safety,
       max(value) FILTER (age = 1 AND scorer = 'grounded_in_context') AS grounded_in_context,
       max(value) FILTER (age = 1 AND scorer = 'user_feedback') AS user_feedback,
       count(*) AS assessments
FROM aged GROUP BY trace_id
