WITH slowest AS (
    SELECT experiment_id, time::DATE AS day,
           row_number() OVER (PARTITION BY experiment_id, time::DATE ORDER BY ns DESC, trace_id)::INT AS rank,
           trace_id, ms AS duration_ms
    FROM roots WHERE ns IS NOT NULL QUALIFY rank <= 5
)
SELECT slowest.*,
       coalesce(sum(ns) FILTER (span_type = 'RETRIEVER'), 0) / 1e6 AS retriever_ms,
       coalesce(sum(ns) FILTER (span_type = 'LLM'), 0) / 1e6 AS llm_ms,
       coalesce(sum(ns) FILTER (span_type = 'TOOL'), 0) / 1e6 AS tool_ms
FROM slowest JOIN spans USING (trace_id) GROUP BY ALL
