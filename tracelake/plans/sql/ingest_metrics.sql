WITH exports AS (
    SELECT min(batch_id) AS batch_id, experiment_id,
           json_extract(try_cast(payload AS JSON), '$.resourceMetrics[*]') AS resources
    FROM export_batches WHERE signal_type = 'metrics' GROUP BY experiment_id, payload
),
sent AS (
    SELECT *, row_number() OVER (PARTITION BY batch_id ORDER BY i, j, k)::INT - 1 AS point_index
    FROM exports,
         unnest(resources) WITH ORDINALITY r(resource, i),
         unnest(json_extract(resource, '$.scopeMetrics[*].metrics[*]')) WITH ORDINALITY m(metric, j),
         unnest(json_extract(metric, '$.*.dataPoints[*]')) WITH ORDINALITY p(point, k)
)
SELECT batch_id, point_index, experiment_id,
       list_filter(json_extract(resource, '$.resource.attributes[*]'),
                   lambda a: (a ->> 'key') = 'service.instance.id')[-1]
           ->> '$.value.stringValue' AS instance_id,
       metric ->> 'name' AS name,
       CASE WHEN json_exists(metric, '$.sum') THEN 'counter'
            WHEN json_exists(metric, '$.gauge') THEN 'gauge' ELSE 'histogram' END AS metric_type,
       make_timestamptz(try_cast(point ->> 'timeUnixNano' AS BIGINT) // 1000) AS time,
       coalesce(point ->> 'asDouble', point ->> 'asInt')::DOUBLE AS value,
       (point ->> 'count')::BIGINT AS count, (point ->> 'sum')::DOUBLE AS sum,
       json_extract(point, '$.explicitBounds')::DOUBLE[] AS bounds,
       json_extract(point, '$.bucketCounts')::BIGINT[] AS bucket_counts
FROM sent WHERE regexp_full_match(point ->> 'timeUnixNano', '-?[0-9]+') AND time IS NOT NULL
