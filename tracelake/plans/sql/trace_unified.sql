SELECT trace_id, min(time) AS started_at,
       list(span_id ORDER BY start_time_unix_nano, span_id) AS span_ids,
       list(name ORDER BY start_time_unix_nano, span_id) AS span_names,
       coalesce((SELECT list(body ORDER BY l.time, body NULLS FIRST)
                 FROM otel_logs l WHERE l.trace_id = s.trace_id), []) AS log_bodies,
       coalesce((SELECT list(annotation_id ORDER BY a.time, annotation_id)
                 FROM annotations a WHERE a.trace_id = s.trace_id), []) AS annotation_ids
FROM spans s GROUP BY trace_id
