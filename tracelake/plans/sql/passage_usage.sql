SELECT passage_id, count(DISTINCT (trace_id, span_id)) FILTER (id IS NOT NULL) AS retrievals,
       count(*) FILTER (place = 1) AS first_place, count(DISTINCT trace_id) AS traces,
       max(time) AS last_retrieved_at
FROM (SELECT DISTINCT passage_id FROM kb_passages) LEFT JOIN retrieved ON id = passage_id
GROUP BY passage_id
