SELECT trace_id, span_id, parent_span_id, experiment_id, record ->> 'name' AS name,
       start_ns AS start_time_unix_nano, end_ns AS end_time_unix_nano,
       make_timestamptz(start_ns // 1000) AS time, record ->> '$.status.code' AS status_code
FROM first_records
