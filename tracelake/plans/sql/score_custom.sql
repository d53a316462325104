WITH responses AS (
    SELECT trace_id, try_cast(outputs AS JSON) AS parsed,
           coalesce(CASE WHEN json_type(parsed) = 'VARCHAR' THEN parsed ->> '$' END, outputs, '') AS said,
           regexp_extract_all(lower(said), '[^\t-\r\x{85}\pZ]+') AS words
    FROM roots
)
SELECT trace_id, 'concise' AS scorer, (len(words) <= 60)::DOUBLE AS value, false AS failed FROM responses
UNION ALL
SELECT trace_id, 'variety', list_unique(words) / nullif(len(words), 0), len(words) = 0 FROM responses
