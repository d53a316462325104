WITH attempts AS (
    SELECT experiment_id, 'keyword' AS agent_version, question, answer FROM stand_in_answers
    UNION ALL
    SELECT experiment_id, 'lookup', question,
           CASE WHEN length(question) <= 500 THEN coalesce(line, 'I do not know.') END
    FROM questions LEFT JOIN (
        SELECT kb_id, topic, split_part(arg_min(text, pos), chr(10), 1) AS line FROM kb_passages GROUP BY ALL
    ) USING (kb_id, topic)
), versions AS (
    SELECT experiment_id, agent_version, count(*) AS traces,
           sum(if(answer IS NULL, 0, len(regexp_extract_all(question, '[^\t-\r\x{85}\pZ]+'))))::BIGINT
               AS input_tokens,
           sum(coalesce(len(regexp_extract_all(answer, '[^\t-\r\x{85}\pZ]+')), 0))::BIGINT AS output_tokens,
           avg(coalesce(NOT contains(lower(answer), 'do not know')
                        AND list_has_any(regexp_extract_all(lower(answer), '\pL{6,}'),
                                         regexp_extract_all(lower(question), '\pL{6,}')),
                        false)::INT) AS relevance_rate
    FROM attempts GROUP BY ALL
)
SELECT experiment_id, agent_version, traces, input_tokens, output_tokens,
       input_tokens * input_micros + output_tokens * output_micros AS cost_micros,
       relevance_rate, relevance_rate >= 0.25 AS promote
FROM versions LEFT JOIN model_registry ON model = 'orvane-70b'
