SELECT experiment_id, day, sum(copies)::BIGINT AS rows_before, count(*) AS rows_after,
       count(*) FILTER (copies > 1) AS repeated_spans
FROM (SELECT trace_id, span_id, experiment_id, time::DATE AS day, count(*) AS copies
      FROM otel_spans GROUP BY ALL)
GROUP BY ALL
