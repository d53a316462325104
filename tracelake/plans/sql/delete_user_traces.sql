WITH owned AS (SELECT DISTINCT attributes['user.id'] AS owner, trace_id FROM otel_spans)
SELECT user_id,
       (SELECT count(*) FROM owned WHERE owner = user_id) AS traces,
       (SELECT count(*) FROM owned JOIN otel_spans USING (trace_id) WHERE owner = user_id) AS span_rows,
       (SELECT count(*) FROM owned JOIN otel_logs USING (trace_id) WHERE owner = user_id) AS log_rows,
       (SELECT count(*) FROM owned JOIN otel_annotations USING (trace_id) WHERE owner = user_id)
           AS annotation_rows
FROM (SELECT DISTINCT user_id FROM deletion_requests WHERE user_id IS NOT NULL)
