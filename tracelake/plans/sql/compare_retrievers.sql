SELECT kb_id, count(*) AS questions, count(*) FILTER (found[1] IS NULL) AS keyword_misses,
       count(pos) AS compared, count(*) FILTER (list_contains(found, pos)) AS agreed,
       agreed / nullif(compared, 0) AS agreement
FROM questions
JOIN (SELECT question_id, list(pos) AS found FROM keyword_hits GROUP BY ALL) USING (question_id)
LEFT JOIN (FROM vector_hits WHERE rank = 1) USING (question_id)
GROUP BY kb_id
