FROM annotations SEMI JOIN otel_spans USING (experiment_id, trace_id)
