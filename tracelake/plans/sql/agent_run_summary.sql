SELECT experiment_id, count(*) AS attempts, count(answer) AS successes,
       count(*) FILTER (passage_id = 'fallback') AS without_context
FROM stand_in_answers GROUP BY experiment_id
