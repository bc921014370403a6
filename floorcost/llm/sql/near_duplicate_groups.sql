WITH RECURSIVE worded AS (
    SELECT doc_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x20\x09-\x0D]+'
    ) AS words
    FROM documents
),
sets AS (
    SELECT doc_id, if(
        len(words) < 2,
        words,
        list_distinct([words[n] || ' ' || words[n + 1] FOR n IN range(1, len(words))])
    ) AS shingles
    FROM worded
),
members AS (SELECT doc_id, len(shingles) AS size, unnest(shingles) AS shingle FROM sets),
links AS (
    SELECT a.doc_id AS a, b.doc_id AS b
    FROM members AS a JOIN members AS b USING (shingle)
    GROUP BY a.doc_id, b.doc_id, a.size, b.size
    HAVING 100 * count(*) >= 80 * (a.size + b.size - count(*))
),
reachable AS (
    SELECT doc_id, doc_id AS other FROM sets
    UNION
    SELECT doc_id, b FROM reachable JOIN links ON other = a
)
SELECT
    doc_id,
    any_value(len(shingles)) AS n_shingles,
    min(other) AS component_id,
    doc_id = min(other) AS kept
FROM sets JOIN reachable USING (doc_id)
GROUP BY doc_id
