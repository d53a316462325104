SELECT question_id, coalesce(rank, 1) AS rank, coalesce(passage_id, 'fallback') AS passage_id, similarity
FROM questions LEFT JOIN vector_hits USING (question_id)
