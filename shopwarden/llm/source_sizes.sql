-- Each document's number of words, and that of its whole source.
SELECT doc_id, size, (sum(size) OVER (PARTITION BY source))::BIGINT AS source_size
FROM (SELECT *, len(regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+')) AS size FROM documents)
