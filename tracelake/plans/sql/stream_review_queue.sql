SELECT annotation_id, span_id, trace_id, s.experiment_id, s.time AS started_at, a.time AS feedback_at,
       inputs AS request, outputs AS response, rationale
FROM annotations a JOIN spans s USING (trace_id)
WHERE scorer = 'user_feedback' AND value = 0 AND is_root
