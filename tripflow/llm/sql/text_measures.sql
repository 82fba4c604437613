-- What the quality rules measure of each text before its lines are judged.
-- uses: document_words
WITH windows AS (
    SELECT doc_id, start, count(*) OVER eight AS size, string_agg(word, ' ') OVER eight AS content
    FROM (
        SELECT doc_id, unnest(words) AS word, unnest(range(len(words))) AS start FROM document_words
    )
    WINDOW eight AS (PARTITION BY doc_id ORDER BY start ROWS BETWEEN CURRENT ROW AND 7 FOLLOWING)
), repeated_windows AS (
    SELECT doc_id, start FROM windows WHERE size = 8
    QUALIFY count(*) OVER (PARTITION BY doc_id, content) > 1
), repeated_words AS (
    SELECT DISTINCT doc_id, unnest(range(start, start + 8)) FROM repeated_windows
)
SELECT doc_id,
       len(words) AS n_words,
       length(regexp_replace(content, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
       len(regexp_extract_all(content, '[#*$%&|<>]')) AS n_symbols,
       len(lines) - len(list_distinct(lines)) AS n_dup_lines,
       (SELECT count(*) FROM repeated_words r WHERE r.doc_id = d.doc_id) AS n_repeat_words
FROM (
    SELECT *,
           [l FOR l IN string_split(content, chr(10)) IF regexp_matches(l, '[^\x20\x09-\x0D]')]
               AS lines
    FROM document_words
) d
