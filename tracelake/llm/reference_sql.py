"""Independent DuckDB SQL reference implementations of two jobs, used to compute expected results in tests.

The queries favor clarity over scalability. They require the views ``documents`` and ``benchmark``.
"""

BENCHMARK_OVERLAP = r"""
WITH words AS (
    SELECT is_item, id,
           regexp_extract_all(
               translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
               '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM (SELECT false AS is_item, doc_id AS id, text FROM documents
          UNION ALL SELECT true, item_id, text FROM benchmark)
), item_windows AS (
    SELECT id AS item_id, least(len(words), 13) AS size, array_to_string(words[first:first + 12], ' ') AS gram
    FROM words, unnest(range(1, greatest(len(words) - 11, 2))) AS starts(first)
    WHERE is_item AND len(words) > 0
), document_windows AS (
    SELECT id, size, unnest(range(len(words))) AS first,
           unnest([array_to_string(words[k + 1:k + size], ' ') FOR k IN range(len(words))]) AS gram
    FROM words, (SELECT DISTINCT size FROM item_windows)
    WHERE NOT is_item
), hits AS (
    SELECT id, count(DISTINCT place) AS n_hit, list_sort(list(DISTINCT item_id::VARCHAR)) AS items
    FROM (SELECT id, item_id, unnest(range(first, first + size)) AS place
          FROM document_windows JOIN item_windows USING (gram, size))
    GROUP BY id
)
SELECT id AS doc_id, len(words) AS n_words, coalesce(hits.n_hit, 0) AS n_hit,
       coalesce(len(items), 0) AS n_items, sha256(coalesce(array_to_string(items, ','), '')) AS items_sha256,
       coalesce(20 * hits.n_hit >= len(words), false) AS contaminated
FROM words LEFT JOIN hits USING (id)
WHERE NOT is_item
"""

REPEATED_PASSAGES = """
WITH suffixes AS (
    SELECT doc_id, unnest(range(size)) AS place,
           unnest([substr(digits, 2 * k + 1, 100) FOR k IN range(size)]) AS ahead
    FROM (SELECT doc_id, strlen(text) AS size, hex(encode(text)) AS digits FROM documents)
), repeats AS (
    SELECT doc_id, place, ahead[:2] AS octet,
           length(ahead) = 100 AND doc_id > min(doc_id) OVER (PARTITION BY ahead) AS is_repeat
    FROM suffixes
), octets AS (
    SELECT *, bool_or(is_repeat) OVER (PARTITION BY doc_id ORDER BY place ROWS 49 PRECEDING) AS is_gone
    FROM repeats
), runs AS (
    SELECT *, is_gone AND NOT lag(is_gone, 1, false) OVER (PARTITION BY doc_id ORDER BY place) AS begins_run
    FROM octets
)
SELECT doc_id, count(place) AS n_bytes, count(*) FILTER (is_gone) AS n_removed,
       count(*) FILTER (begins_run) AS n_spans,
       sha256(unhex(coalesce(string_agg(octet, '' ORDER BY place) FILTER (NOT is_gone), ''))) AS kept_sha256
FROM documents LEFT JOIN runs USING (doc_id)
GROUP BY doc_id
"""
