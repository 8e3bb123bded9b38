WITH split AS (
    SELECT doc_id, item_id,
           regexp_extract_all(
               translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ',
                         'abcdefghijklmnopqrstuvwxyz'),
               '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM (SELECT doc_id, text FROM documents UNION ALL BY NAME SELECT item_id, text FROM benchmark)
), item_windows AS (
    SELECT item_id, least(len(words), 10) AS width,
           unnest([words[n:n + 9] FOR n IN range(1, greatest(len(words) - 9, 1) + 1)]) AS run
    FROM split
    WHERE doc_id IS NULL AND len(words) > 0
), document_windows AS (
    SELECT doc_id, generate_subscripts(words, 1) AS place,
           unnest([words[n:n + width - 1] FOR n IN range(1, len(words) + 1)]) AS run
    FROM (SELECT *, unnest((SELECT list(DISTINCT width) FROM item_windows)) AS width FROM split)
    WHERE doc_id IS NOT NULL
), hits AS (
    SELECT doc_id, count(DISTINCT covered) AS n_hit, list_sort(list(DISTINCT item)) AS items
    FROM (SELECT doc_id, CAST(item_id AS VARCHAR) AS item,
                 unnest(range(place, place + width)) AS covered
          FROM document_windows JOIN item_windows USING (run))
    GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words, coalesce(n_hit, 0) AS n_hit,
       coalesce(len(items), 0) AS n_items,
       sha256(coalesce(array_to_string(items, ','), '')) AS items_sha256,
       items IS NOT NULL AS contaminated
FROM split LEFT JOIN hits USING (doc_id)
WHERE doc_id IS NOT NULL
