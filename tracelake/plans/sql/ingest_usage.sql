WITH seconds AS (
    SELECT workspace_id, date_trunc('second', received_at) AS tick, count(*) AS n,
           sum(coalesce(strlen(payload), 0)) AS size
    FROM export_batches GROUP BY ALL
)
SELECT workspace_id, tick::DATE AS day, sum(n)::BIGINT AS requests, max(n) AS peak_per_second,
       count(*) FILTER (n > 200) AS seconds_over_limit, sum(size)::BIGINT AS payload_bytes,
       sum(size) / 1e9 * 0.10 AS cost_dollars
FROM seconds GROUP BY ALL
