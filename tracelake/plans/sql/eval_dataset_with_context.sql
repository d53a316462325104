SELECT trace_id, inputs, outputs,
       string_agg('- ' || text, chr(10) ORDER BY p.start_time_unix_nano, p.span_id, place) AS context,
       count(text)::INT AS passages
FROM roots LEFT JOIN retrieved p USING (trace_id)
WHERE inputs IS NOT NULL AND outputs IS NOT NULL GROUP BY ALL
