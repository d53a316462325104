WITH exports AS (
    SELECT min(batch_id) AS batch_id, experiment_id,
           json_extract(try_cast(payload AS JSON), '$.resourceLogs[*].scopeLogs[*].logRecords[*]') AS sent
    FROM export_batches WHERE signal_type = 'logs' GROUP BY experiment_id, payload
),
records AS (
    SELECT batch_id, generate_subscripts(sent, 1)::INT - 1 AS record_index, experiment_id,
           unnest(sent) AS record
    FROM exports
)
SELECT * EXCLUDE (record),
       nullif(record ->> 'traceId', '') AS trace_id, nullif(record ->> 'spanId', '') AS span_id,
       make_timestamptz(try_cast(record ->> 'timeUnixNano' AS BIGINT) // 1000) AS time,
       record ->> 'severityText' AS severity, record ->> '$.body.stringValue' AS body,
       list_unique(record ->> '$.attributes[*].key')::INT AS n_attributes
FROM records WHERE regexp_full_match(record ->> 'timeUnixNano', '-?[0-9]+') AND time IS NOT NULL
