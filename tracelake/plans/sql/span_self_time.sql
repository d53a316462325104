-- A span opens a level of -1 and each child adds 1, so the span is alone while the level is -1.
WITH timed AS (FROM spans WHERE ns >= 0),
children AS (FROM timed WHERE NOT is_root AND parent_span_id <> span_id),
changes AS (
    SELECT trace_id, span_id, start_time_unix_nano AS instant, -1 AS change, 0 AS born FROM timed
    UNION ALL SELECT trace_id, span_id, end_time_unix_nano, 1, 0 FROM timed
    UNION ALL SELECT trace_id, parent_span_id, start_time_unix_nano, 1, 1 FROM children
    UNION ALL SELECT trace_id, parent_span_id, end_time_unix_nano, -1, 0 FROM children
),
stretches AS (
    SELECT *, sum(change) OVER in_order AS height, lead(instant) OVER in_order - instant AS width
    FROM changes WINDOW in_order AS (PARTITION BY trace_id, span_id ORDER BY instant)
)
SELECT trace_id, span_id, name, ns AS total_ns,
       coalesce(sum(width) FILTER (height = -1), 0)::BIGINT AS self_ns, sum(born)::BIGINT AS children
FROM timed JOIN stretches USING (trace_id, span_id) GROUP BY ALL
