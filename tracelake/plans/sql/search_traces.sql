SELECT trace_id, experiment_id, time AS started_at, status.code AS status,
       inputs AS request, outputs AS response
FROM roots WHERE experiment_id IN ('1001', '1002')
ORDER BY time DESC, trace_id LIMIT 10
