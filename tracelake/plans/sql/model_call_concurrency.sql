WITH calls AS (
    SELECT trace_id, span_id, time, attributes['model'] AS model,
           start_time_unix_nano AS opens, end_time_unix_nano AS closes
    FROM spans WHERE span_type = 'LLM' AND ns > 0
),
loads AS (
    SELECT a.trace_id, a.span_id, a.model, a.time, count(*) AS in_flight
    FROM calls a JOIN calls b ON a.model = b.model AND b.opens <= a.opens AND a.opens < b.closes
    GROUP BY ALL
)
SELECT model, time::DATE AS day, count(*) AS calls, max(in_flight) AS peak_load,
       first(time ORDER BY in_flight DESC, time) AS peak_at
FROM loads GROUP BY ALL
