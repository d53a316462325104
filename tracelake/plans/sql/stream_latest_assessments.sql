SELECT DISTINCT ON (trace_id, scorer, source) trace_id, scorer, source, annotation_id, run_id, value, time
FROM annotations ORDER BY trace_id, scorer, source, time DESC, annotation_id DESC
