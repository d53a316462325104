WITH calls AS (
    SELECT coalesce(r.attributes['feature.flag'], 'unknown') AS feature_flag, s.tokens_in, s.tokens_out,
           s.tokens_in * input_micros + s.tokens_out * output_micros AS price
    FROM spans s
    LEFT JOIN roots r USING (trace_id)
    LEFT JOIN model_registry m ON m.model = s.attributes['model']
    WHERE s.span_type = 'LLM'
)
SELECT feature_flag, count(*) AS calls, count(*) - count(price) AS unpriced_calls,
       coalesce(sum(tokens_in) FILTER (price IS NOT NULL), 0)::BIGINT AS input_tokens,
       coalesce(sum(tokens_out) FILTER (price IS NOT NULL), 0)::BIGINT AS output_tokens,
       coalesce(sum(price), 0)::BIGINT AS cost_micros
FROM calls GROUP BY feature_flag
