SELECT name, status.code AS status_code, status.message AS status_message, time AS "at"
FROM span_rows WHERE failed
QUALIFY row_number() OVER (ORDER BY time DESC, trace_id, span_id) <= 20
