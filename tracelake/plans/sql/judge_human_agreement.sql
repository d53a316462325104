WITH verdicts AS (
    SELECT DISTINCT ON (trace_id, scorer, source) trace_id, scorer, source, (value = 1)::INT AS passed
    FROM annotations WHERE value IS NOT NULL
    ORDER BY trace_id, scorer, source, time DESC, annotation_id DESC
),
counted AS (
    SELECT scorer, count(*) AS pairs,
           count(*) FILTER (j.passed + h.passed = 2) AS both_pass,
           count(*) FILTER (j.passed + h.passed = 0) AS both_fail,
           count(*) FILTER (j.passed > h.passed) AS judge_only,
           count(*) FILTER (j.passed < h.passed) AS human_only,
           (both_pass + both_fail) / pairs AS agreement,
           avg(j.passed) * avg(h.passed) + (1 - avg(j.passed)) * (1 - avg(h.passed)) AS chance
    FROM verdicts j JOIN verdicts h USING (trace_id, scorer)
    WHERE j.source = 'judge' AND h.source = 'human' GROUP BY scorer
)
SELECT * EXCLUDE (chance), round((agreement - chance) / nullif(1 - chance, 0), 6) AS kappa FROM counted
