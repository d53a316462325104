SELECT trace_id, experiment_id, failed, count(*) OVER stratum AS stratum_size,
       stratum_size / ((stratum_size + 9) // 10) AS weight
FROM roots WINDOW stratum AS (PARTITION BY experiment_id, failed)
QUALIFY row_number() OVER (stratum ORDER BY sha256(trace_id)) <= (stratum_size + 9) // 10
