SELECT experiment_id, name AS span_name, is_root, count(*) AS span_count,
       count(*) FILTER (failed) AS error_count, error_count / span_count AS error_rate
FROM spans GROUP BY experiment_id, name, is_root
