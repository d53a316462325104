WITH merged AS (
    SELECT experiment_id, name, time::DATE AS day, bounds, count(*) AS points,
           list_reduce(list(bucket_counts),
                       lambda a, b: list_transform(list_zip(a, b), lambda p: p[1] + p[2])) AS counts
    FROM points
    WHERE metric_type = 'histogram' AND list_count(bounds) = len(bounds)
      AND len(bucket_counts) = len(bounds) + 1
      AND len(list_filter(bucket_counts, lambda n: n >= 0)) = len(bucket_counts)
    GROUP BY experiment_id, name, time::DATE, bounds
)
SELECT * EXCLUDE (counts), counts AS bucket_counts, list_sum(counts)::BIGINT AS observations,
       CASE WHEN list_sum(counts) > 0 THEN
           list_filter(bounds, lambda edge, i: list_sum(counts[:i]) >= 0.95 * list_sum(counts)::BIGINT)[1]
       END AS p95_upper_bound
FROM merged
