SELECT experiment_id, count(*) AS attempts, count(answer) AS successes, 3 * attempts AS spans,
       2 * (attempts - successes) AS error_spans, 3 * attempts AS scores,
       count(*) FILTER (NOT contains(lower(answer), 'do not know')
                        AND list_has_any(regexp_extract_all(lower(answer), '\pL{6,}'),
                                         regexp_extract_all(lower(question), '\pL{6,}')))
           / attempts AS relevance_rate
FROM stand_in_answers SEMI JOIN bindings USING (experiment_id) GROUP BY experiment_id
