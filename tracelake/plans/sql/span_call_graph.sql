SELECT c.experiment_id, p.name AS parent_name, c.name AS child_name, count(*) AS calls,
       count(DISTINCT c.trace_id) AS traces, count(*) FILTER (c.failed) AS errors,
       avg(c.ns::DOUBLE) / 1e6 AS avg_ms
FROM spans c JOIN spans p ON p.trace_id = c.trace_id AND p.span_id = c.parent_span_id
WHERE NOT c.is_root AND c.span_id <> p.span_id GROUP BY ALL
