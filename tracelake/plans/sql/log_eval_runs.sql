SELECT experiment_id, run_id, scorer, count(value) AS n_scored, count(*) - count(value) AS n_errors,
       count(*) FILTER (value = 1) / nullif(count(value), 0) AS pass_rate, max(time) AS finished_at
FROM annotations WHERE run_id IS NOT NULL GROUP BY ALL
