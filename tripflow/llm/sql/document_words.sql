SELECT doc_id, source, coalesce(text, '') AS content,
       regexp_extract_all(content, '[^\x20\x09-\x0D]+') AS words,
       translate(content, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS lowered
FROM documents
