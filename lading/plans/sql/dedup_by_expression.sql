-- Per distinct exact text (null text as one key): lowest doc_id and row count.
SELECT min(doc_id) AS doc_id, count(*) AS copies
FROM documents
GROUP BY md5(text)
