SELECT r.request_id, experiment_id,
       CASE WHEN NOT r.complete THEN 'invalid' WHEN r.request_id = b.request_id THEN 'created'
            WHEN r.location = b.location THEN 'reused' ELSE 'refused' END AS outcome,
       array_to_string(b.location, '.') || '_otel_spans' AS spans_table
FROM binding_requests r LEFT JOIN bindings b USING (experiment_id)
