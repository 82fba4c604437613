-- uses: document_words
WITH RECURSIVE shingles AS (
    SELECT DISTINCT doc_id,
           concat_ws(' ', word, lead(word, 1) OVER text, lead(word, 2) OVER text,
                     lead(word, 3) OVER text, lead(word, 4) OVER text) AS shingle
    FROM (
        SELECT doc_id, len(words) AS n_words, unnest(range(len(words))) AS place,
               unnest(regexp_extract_all(lowered, '[^\x20\x09-\x0D]+')) AS word
        FROM document_words
    )
    WINDOW text AS (PARTITION BY doc_id ORDER BY place)
    QUALIFY place <= greatest(n_words - 5, 0)
), sized AS (
    SELECT *, count(*) OVER (PARTITION BY doc_id) AS size FROM shingles
), links AS MATERIALIZED (
    SELECT a.doc_id, b.doc_id AS other
    FROM sized a
    JOIN sized b ON a.shingle = b.shingle AND a.doc_id <> b.doc_id
    GROUP BY a.doc_id, b.doc_id, a.size, b.size
    HAVING 100 * count(*) >= 75 * (a.size + b.size - count(*))
), reachable(doc_id, other) AS (
    SELECT doc_id, doc_id FROM documents
    UNION
    SELECT r.doc_id, l.other FROM reachable r JOIN links l ON l.doc_id = r.other
)
SELECT doc_id,
       (SELECT count(*) FROM shingles s WHERE s.doc_id = r.doc_id) AS n_shingles,
       min(other) AS component_id,
       (SELECT count(*) FROM links l WHERE l.doc_id = r.doc_id) AS n_links
FROM reachable r
GROUP BY doc_id
