WITH texts AS (
    SELECT true AS is_item, item_id AS id, text FROM benchmark
    UNION ALL
    SELECT false, doc_id, text FROM documents
),
worded AS (
    SELECT is_item, id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+'
    ) AS words
    FROM texts
),
widths AS (SELECT list(DISTINCT least(len(words), 10)) FROM worded WHERE is_item AND len(words) > 0),
runs AS (
    SELECT is_item, id, width, unnest([
        {'start': n, 'run': array_to_string(words[n:n + width - 1], ' ')}
        FOR n IN range(1, len(words) - width + 2)
    ], recursive := true)
    FROM (SELECT *, unnest((FROM widths)) AS width FROM worded)
),
hits AS (
    SELECT doc.id, item.id::varchar AS item, unnest(range(doc.start, doc.start + doc.width)) AS word
    FROM runs AS doc JOIN runs AS item USING (run)
    WHERE item.is_item AND NOT doc.is_item
)
SELECT
    id AS doc_id,
    n_words,
    count(DISTINCT word) AS n_hit,
    count(DISTINCT item) AS n_items,
    sha256(coalesce(string_agg(DISTINCT item, ',' ORDER BY item), '')) AS items_sha256,
    count(word) > 0 AS contaminated
FROM (SELECT id, len(words) AS n_words FROM worded WHERE NOT is_item) LEFT JOIN hits USING (id)
GROUP BY id, n_words
