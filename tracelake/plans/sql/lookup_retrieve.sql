SELECT question_id, row_number() OVER (PARTITION BY question_id ORDER BY pos)::INT AS rank,
       coalesce(passage_id, 'fallback') AS passage_id,
       coalesce(text, '(no relevant context found)') AS text
FROM questions LEFT JOIN kb_passages USING (kb_id, topic)
QUALIFY rank <= 2
