WITH lags AS (
    SELECT DISTINCT ON (trace_id, span_id) *, (epoch_us(received_at) * 1000 - end_ns) / 1e6 AS ms
    FROM span_records WHERE reject_reason IS NULL
    ORDER BY trace_id, span_id, received_at, batch_id, record_index
)
SELECT workspace_id, received_at::DATE AS day, count(*) AS spans,
       list(ms ORDER BY ms)[ceil(0.5 * count(*))::INT] AS p50_ms,
       list(ms ORDER BY ms)[ceil(0.95 * count(*))::INT] AS p95_ms,
       count(*) FILTER (ms > 60000) AS over_a_minute
FROM lags GROUP BY ALL
