-- Where each text names one of the three main licenses.
-- uses: document_words
WITH split AS (
    SELECT doc_id, regexp_extract_all(lowered, '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM document_words
), places AS (
    SELECT doc_id, start,
           lead(word, 1) OVER text AS second, lead(word, 2) OVER text AS third,
           CASE
               WHEN word IN ('mit', 'apache') AND second = 'license' THEN word
               WHEN word = 'general' AND second = 'public' AND third = 'license' THEN 'gpl'
           END AS name
    FROM (SELECT doc_id, unnest(words) AS word, unnest(range(len(words))) AS start FROM split)
    WINDOW text AS (PARTITION BY doc_id ORDER BY start)
    QUALIFY name IS NOT NULL
)
SELECT doc_id, any_value(len(words)) AS n_words, count(start) AS n_base,
       min(start) AS first_word, max(start) AS last_word,
       coalesce(string_agg(DISTINCT name, ',' ORDER BY name), '') AS base_labels
FROM split
LEFT JOIN places USING (doc_id)
GROUP BY doc_id
