SELECT batch_id, record_index, trace_id, span_id, reject_reason
FROM span_records WHERE reject_reason IS NOT NULL
UNION ALL
SELECT batch_id, -1, NULL, NULL, 'bad_payload' FROM export_batches
WHERE signal_type = 'traces' AND json_type(try_cast(payload AS JSON)) IS DISTINCT FROM 'OBJECT'
