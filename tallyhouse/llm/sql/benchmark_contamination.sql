-- The words of each document that lie in ten-word quotes of benchmark items, and the items quoted.
WITH texts AS (
    SELECT doc_id, NULL AS item_id, text, true AS is_document FROM documents
    UNION ALL
    SELECT NULL, item_id::VARCHAR, text, false FROM benchmark
),
split AS (
    SELECT *,
           regexp_extract_all(
               translate(coalesce(text, ''),
                         'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
               '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM texts
),
quotes AS (
    SELECT item_id, least(len(words), 10) AS width,
           array_to_string(words[start:start + width - 1], ' ') AS phrase
    FROM split, unnest(generate_series(1, greatest(len(words) - 9, 1))) AS starts(start)
    WHERE NOT is_document AND len(words) > 0
),
runs AS (
    SELECT doc_id, unnest(starts) AS start,
           unnest([array_to_string(words[s:s + width - 1], ' ') FOR s IN starts]) AS phrase
    FROM (
        SELECT *, generate_series(1, len(words) - width + 1) AS starts
        FROM split, (SELECT DISTINCT width FROM quotes)
        WHERE is_document
    )
),
hits AS (
    SELECT doc_id, count(DISTINCT place) AS n_hit, count(DISTINCT item_id) AS n_items,
           string_agg(DISTINCT item_id, ',' ORDER BY item_id) AS items
    FROM (
        SELECT *, unnest(range(start, start + width)) AS place FROM runs JOIN quotes USING (phrase)
    )
    GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words, coalesce(n_hit, 0) AS n_hit, coalesce(n_items, 0) AS n_items,
       sha256(coalesce(items, '')) AS items_sha256, hits.n_hit IS NOT NULL AS contaminated
FROM split LEFT JOIN hits USING (doc_id)
WHERE is_document
