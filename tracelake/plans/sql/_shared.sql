WITH
-- Every stored row with the facts that most reports use.
span_rows AS (
    SELECT *,
           coalesce(parent_span_id, '') = '' AS is_root,
           coalesce(status.code = 'STATUS_CODE_ERROR', false) AS failed,
           end_time_unix_nano - start_time_unix_nano AS ns,
           (end_time_unix_nano - start_time_unix_nano) / 1e6 AS ms,
           attributes['span.type'] AS span_type,
           attributes['span.inputs'] AS inputs,
           attributes['span.outputs'] AS outputs,
           CASE WHEN regexp_full_match(attributes['tokens.input'], '[0-9]{1,9}')
                THEN attributes['tokens.input']::BIGINT END AS tokens_in,
           CASE WHEN regexp_full_match(attributes['tokens.output'], '[0-9]{1,9}')
                THEN attributes['tokens.output']::BIGINT END AS tokens_out
    FROM otel_spans
),
spans AS (SELECT DISTINCT ON (trace_id, span_id) * FROM span_rows),
roots AS (SELECT DISTINCT ON (trace_id) * FROM spans WHERE is_root ORDER BY trace_id, span_id),
annotations AS (SELECT DISTINCT * FROM otel_annotations),
points AS (SELECT DISTINCT ON (experiment_id, instance_id, name, time) * FROM otel_metrics),
-- The elements of all retrievers' outputs.
retrieved AS (
    SELECT trace_id, span_id, time, start_time_unix_nano, place,
           CASE WHEN json_type(element, '$.id') = 'VARCHAR' THEN element ->> '$.id' END AS id,
           CASE WHEN json_type(element, '$.text') = 'VARCHAR' THEN element ->> '$.text' END AS text
    FROM (SELECT *, unnest(elements) AS element, generate_subscripts(elements, 1) AS place
          FROM (SELECT *, json_extract(try_cast(outputs AS JSON), '$[*]') AS elements
                FROM spans WHERE span_type = 'RETRIEVER'))
),
-- The records of all trace exports.
span_records AS (
    SELECT batch_id, workspace_id, experiment_id, received_at, record_index, record,
           record ->> 'traceId' AS trace_id,
           record ->> 'spanId' AS span_id,
           record ->> 'parentSpanId' AS parent_span_id,
           try_cast(regexp_extract(record ->> 'startTimeUnixNano', '^-?[0-9]+$') AS BIGINT) AS start_ns,
           try_cast(regexp_extract(record ->> 'endTimeUnixNano', '^-?[0-9]+$') AS BIGINT) AS end_ns,
           CASE WHEN coalesce(trace_id, '') = '' OR coalesce(span_id, '') = '' THEN 'missing_id'
                WHEN start_ns IS NULL OR end_ns IS NULL THEN 'missing_time'
                WHEN end_ns < start_ns THEN 'end_before_start'
                WHEN parent_span_id = span_id THEN 'self_parent' END AS reject_reason
    FROM (SELECT * EXCLUDE (payload, records), unnest(records) AS record,
                 generate_subscripts(records, 1)::INT - 1 AS record_index
          FROM (SELECT *, json_extract(try_cast(payload AS JSON),
                                       '$.resourceSpans[*].scopeSpans[*].spans[*]') AS records
                FROM export_batches WHERE signal_type = 'traces'))
),
first_records AS (
    SELECT DISTINCT ON (trace_id, span_id) * FROM span_records WHERE reject_reason IS NULL
    ORDER BY trace_id, span_id, batch_id, record_index
),
binding_requests AS (
    SELECT request_id, experiment_id,
           [trim(catalog_name), trim(schema_name), trim(table_prefix)] AS location,
           coalesce(trim(catalog_name) <> '' AND trim(schema_name) <> ''
                    AND trim(table_prefix) <> '' AND trim(warehouse_id) <> '', false) AS complete
    FROM experiment_bindings
),
bindings AS (
    SELECT DISTINCT ON (experiment_id) * FROM binding_requests WHERE complete
    ORDER BY experiment_id, request_id
),
-- Every question tested against every passage of its knowledge base.
keyword_hits AS (
    SELECT question_id, experiment_id, question, pos,
           coalesce(passage_id, 'fallback') AS passage_id,
           coalesce(text, '(no relevant context found)') AS text,
           row_number() OVER (PARTITION BY question_id ORDER BY pos)::INT AS rank
    FROM questions LEFT JOIN (
        SELECT question_id, pos, passage_id, text
        FROM questions JOIN kb_passages USING (kb_id)
        WHERE len(list_filter(regexp_extract_all(lower(question), '[^\t-\r\x{85}\pZ]+'),
                              lambda t: contains(lower(text), t) OR contains(passage_id, t))) > 0
    ) USING (question_id)
    QUALIFY rank <= 2
),
stand_in_answers AS (
    SELECT *, CASE WHEN length(question) > 500 THEN NULL
                   WHEN pos IS NULL THEN 'I do not know.'
                   ELSE split_part(text, chr(10), 1) END AS answer
    FROM keyword_hits WHERE rank = 1
),
vector_hits AS (
    SELECT question_id, pos, passage_id,
           list_cosine_similarity(q.embedding::DOUBLE[], p.embedding::DOUBLE[]) AS similarity,
           row_number() OVER (PARTITION BY question_id ORDER BY round(similarity, 9) DESC, pos)::INT AS rank
    FROM (FROM questions WHERE len(embedding) = 32
                           AND len(list_filter(embedding, lambda x: isfinite(x))) = 32
                           AND len(list_filter(embedding, lambda x: x <> 0)) > 0) q
    JOIN (FROM kb_passages WHERE len(embedding) = 32
                             AND len(list_filter(embedding, lambda x: isfinite(x))) = 32
                             AND len(list_filter(embedding, lambda x: x <> 0)) > 0) p USING (kb_id)
    QUALIFY rank <= 2
)
