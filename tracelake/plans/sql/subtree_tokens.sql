WITH RECURSIVE placed AS (
    SELECT trace_id, span_id, [span_id] AS lineage, tokens_in, tokens_out FROM spans WHERE is_root
    UNION ALL
    SELECT s.trace_id, s.span_id, list_append(lineage, s.span_id), s.tokens_in, s.tokens_out
    FROM placed p JOIN spans s ON s.trace_id = p.trace_id AND s.parent_span_id = p.span_id
    WHERE NOT is_root
)
SELECT trace_id, span_id, name, count(*) AS subtree_spans,
       coalesce(sum(below.tokens_in), 0)::BIGINT AS input_tokens,
       coalesce(sum(below.tokens_out), 0)::BIGINT AS output_tokens
FROM (SELECT trace_id, unnest(lineage) AS span_id, tokens_in, tokens_out FROM placed) below
JOIN spans USING (trace_id, span_id)
WHERE span_type IN ('AGENT', 'CHAIN') GROUP BY ALL
