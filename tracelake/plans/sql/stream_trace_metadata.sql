SELECT trace_id, r.name AS root_name, min(s.time) AS started_at,
       (max(s.end_time_unix_nano) - min(s.start_time_unix_nano)) / 1e6 AS duration_ms,
       CASE WHEN r.ns IS NULL THEN 'INCOMPLETE' WHEN r.failed THEN 'ERROR' ELSE 'OK' END AS state,
       count(*) AS span_count, count(*) FILTER (s.failed) AS error_count
FROM spans s LEFT JOIN roots r USING (trace_id) GROUP BY ALL
