SELECT question_id, answer,
       CASE WHEN answer IS NULL THEN 'PromptTooLong' END AS error_type,
       CASE WHEN answer IS NULL THEN left('Prompt too long: ' || question, 60) END AS error_message
FROM stand_in_answers
