SELECT question_id, 1 AS position, 'system' AS role,
       'Answer the user''s question using only the context provided. '
           || E'If the context does not cover the question, say you do not know.\n\nContext:\n'
           || string_agg('- ' || text, chr(10) ORDER BY rank) AS content
FROM keyword_hits GROUP BY question_id
UNION ALL SELECT question_id, 2, 'user', question FROM questions
