WITH timed AS (FROM spans WHERE ns >= 0),
medians AS (
    SELECT name, list(ns ORDER BY ns)[(count(*) + 1) // 2] AS middle
    FROM timed GROUP BY name HAVING count(*) >= 30
),
spreads AS (
    SELECT name, middle, list_sort(list(abs(ns - middle)))[(count(*) + 1) // 2] AS spread
    FROM timed JOIN medians USING (name) GROUP BY name, middle
)
SELECT trace_id, span_id, name, ms AS duration_ms, middle / 1e6 AS median_ms,
       spread / 1e6 AS mad_ms, (ns - middle) / spread AS score
FROM timed JOIN spreads USING (name)
WHERE spread > 0 AND ns - middle > 10 * spread
