SELECT trace_id, span_id, parent_span_id, experiment_id, record ->> 'name' AS name,
       record ->> 'kind' AS kind, start_ns AS start_time_unix_nano, end_ns AS end_time_unix_nano,
       make_timestamptz(start_ns // 1000) AS time, record ->> '$.status.code' AS status_code,
       list_filter(json_extract(record, '$.attributes[*]'), lambda a: (a ->> 'key') = 'span.type')[-1]
           ->> '$.value.stringValue' AS span_type,
       list_unique(record ->> '$.attributes[*].key')::INT AS n_attributes,
       len(json_extract(record, '$.events[*]'))::INT AS n_events
FROM first_records
