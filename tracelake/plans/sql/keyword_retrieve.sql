SELECT question_id, rank, passage_id, text FROM keyword_hits
