WITH runs AS (
    SELECT experiment_id, run_id,
           lag(run_id) OVER (PARTITION BY experiment_id ORDER BY min(time), run_id) AS previous_run_id
    FROM annotations WHERE run_id IS NOT NULL GROUP BY experiment_id, run_id
),
verdicts AS (
    SELECT experiment_id, run_id, trace_id, scorer,
           last(value ORDER BY time, annotation_id) = 1 AS passed
    FROM annotations WHERE value IS NOT NULL GROUP BY ALL
)
SELECT later.experiment_id, later.run_id, later.scorer, previous_run_id, count(*) AS common_traces,
       count(*) FILTER (earlier.passed > later.passed) AS regressed,
       count(*) FILTER (earlier.passed < later.passed) AS improved,
       (improved - regressed) / common_traces AS pass_rate_change
FROM verdicts later
JOIN runs USING (experiment_id, run_id)
JOIN verdicts earlier ON earlier.experiment_id = later.experiment_id AND earlier.run_id = previous_run_id
                     AND earlier.trace_id = later.trace_id AND earlier.scorer = later.scorer
GROUP BY 1, 2, 3, 4
