WITH origins AS (
    SELECT *,
           list_filter(events, lambda e: e.name = 'exception')[-1].attributes['exception.type'] AS raised,
           trace_id IN (SELECT trace_id FROM spans WHERE failed AND is_root) AS request_failed
    FROM spans s
    WHERE failed AND NOT EXISTS (
        FROM spans child
        WHERE child.failed AND child.trace_id = s.trace_id
          AND child.parent_span_id = s.span_id AND child.span_id <> s.span_id)
)
SELECT name AS span_name, coalesce(raised, 'unknown') AS exception_type, count(*) AS origins,
       count(DISTINCT trace_id) AS traces,
       count(DISTINCT trace_id) FILTER (request_failed) AS failed_traces,
       min(time) AS first_seen, max(time) AS last_seen
FROM origins GROUP BY ALL
